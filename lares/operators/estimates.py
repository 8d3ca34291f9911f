"""Design-based estimates: totals, ratios and means with bootstrap intervals.

Every estimate first reduces sample rows to one total per group and PSU (a
grouped sum with partial aggregation), then joins those PSU totals to the
packed replicates on ``(stratum, psu)`` and sums per group and replicate.
Groups can be as fine as one household: nothing is collected per group and
no group ever meets all replicates of all PSUs in one task.

Replicate variance: ``var = sum_r (T_r - mean(T))^2 / (R - 1)`` over all ``R``
replicates, where a group absent from a replicate has ``T_r = 0``. With ``k``
replicates present (mean ``m``, population variance ``v``) the sum of squares is
``k*v + m^2 * k * (R - k) / R``, so the zero replicates need no rows.
Intervals are ``estimate -/+ t * se`` with ``t`` the 0.975 quantile of Student's
t on ``df = min(R - 1, PSUs - strata)`` degrees of freedom; bounds are not clipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.functions.stats import student_t_quantile
from lares.operators.design import SurveyDesign
from lares.operators.replicates import DEFAULT_REPLICATES, DEFAULT_SEED, packed_replicates, packed_sums, with_multipliers
from lares.session import stored


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the result keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("full", "outer", "right"):
        out = out.withColumns({k: F.coalesce(left[k], r[f"_r_{k}"]) for k in keys})
    return out.drop(*[f"_r_{k}" for k in keys])


def psu_totals(rows: DataFrame, groups: Sequence[str], values: dict[str, Column],
               stratum: str = "stratum", psu: str = "household_id") -> DataFrame:
    """One row per group and PSU: ``(groups..., stratum, psu, values...)`` sums."""
    return rows.groupBy(*groups, F.col(stratum).alias("stratum"), F.col(psu).alias("psu")).agg(
        *[F.sum(v).alias(k) for k, v in values.items()])


def multiplied(totals: DataFrame, reps: DataFrame) -> DataFrame:
    """PSU totals once for each replicate that drew the PSU, with its ``multiplier``.

    ``reps`` has a row per PSU and replicate, or is packed, with a row per PSU; then the join
    moves no more rows than there are totals.
    """
    rows = totals.join(reps, ["stratum", "psu"], "inner")
    return rows if "replicate" in reps.columns else with_multipliers(rows)


def replicate_sums(totals: DataFrame, reps: DataFrame, groups: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Sparse replicate sums ``(groups..., replicate, values...)``: groups without a
    drawn PSU in a replicate have no row."""
    if "replicate" not in reps.columns:
        return packed_sums(totals, reps, groups, values)
    return multiplied(totals, reps).groupBy(*groups, "replicate").agg(
        *[F.sum(F.col(v) * F.col("multiplier")).alias(v) for v in values])


def dense_replicate_sums(totals: DataFrame, reps: DataFrame, groups: Sequence[str],
                         values: Sequence[str], replicates: int) -> DataFrame:
    """Replicate sums with a row for every group and replicate 1..R (0 when undrawn)."""
    return with_undrawn(replicate_sums(totals, reps, groups, values), totals, groups, values, replicates)


def with_undrawn(sparse: DataFrame, totals: DataFrame, groups: Sequence[str],
                 values: Sequence[str], replicates: int) -> DataFrame:
    """Replicate sums of the groups of ``totals``, with 0 where a group has none."""
    grid = totals.select(*groups).distinct().withColumn(
        "replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    dense = null_safe_join(grid, sparse, [*groups, "replicate"], "left")
    return dense.withColumns({v: F.coalesce(F.col(v), F.lit(0.0)) for v in values})


def zero_filled_variance(sparse: DataFrame, groups: Sequence[str], value: str,
                         replicates: int) -> DataFrame:
    """``(groups..., var)`` of ``value`` over all R replicates, absent ones counting 0."""
    k, m, v = F.count(F.lit(1)), F.avg(value), F.var_pop(value)
    stats = sparse.groupBy(*groups).agg(k.alias("_k"), m.alias("_m"), v.alias("_v"))
    ss = F.col("_k") * F.col("_v") + F.col("_m") * F.col("_m") * F.col("_k") * (
        replicates - F.col("_k")) / replicates
    return stats.select(*groups, (ss / (replicates - 1)).alias("var"))


def multiplier_variance(draws: DataFrame) -> DataFrame:
    """``(stratum, psu, var)`` of each PSU's multiplier over all replicates, from the packed ones.

    The draws are whole numbers, so their sums are exact; the only PSU of a stratum has variance 0.
    """
    r = F.size("drawn")
    total = F.aggregate("drawn", F.lit(0).cast("long"), lambda s, k: s + k)
    squares = F.aggregate("drawn", F.lit(0).cast("long"), lambda s, k: s + k.cast("long") * k)
    scale = F.col("n") / F.greatest(F.col("n") - 1, F.lit(1))
    return draws.select("stratum", "psu", (scale * scale * (r * squares - total * total) / (r * (r - 1))).alias("var"))


class ReplicateEstimator:
    """Bootstrap estimates over one design (replicates drawn once per instance)."""

    def __init__(self, design: SurveyDesign, replicates: int = DEFAULT_REPLICATES,
                 seed: int = DEFAULT_SEED, df: float | None = None, level: float = 0.95):
        self.design = design
        self.replicates = replicates
        self.seed = seed
        self._df = df
        self.level = level

    @cached_property
    def draws(self) -> DataFrame:
        """The replicates in packed form: one row per PSU."""
        d = self.design
        return packed_replicates(d.psus(), d.stratum, d.psu, self.replicates, self.seed)

    @cached_property
    def reps(self) -> DataFrame:
        """Multipliers, one row per replicate and PSU drawn in it."""
        return with_multipliers(self.draws)

    @cached_property
    def degrees_of_freedom(self) -> float:
        if self._df is not None:
            return self._df
        row = self.design.degrees_of_freedom().first()
        return float(min(self.replicates - 1, row["design_df"]))

    @cached_property
    def t(self) -> float:
        """Two-sided critical value of Student's t, computed once on the driver."""
        return student_t_quantile(0.5 + self.level / 2, max(self.degrees_of_freedom, 1.0))

    def psu_totals(self, rows: DataFrame, groups: Sequence[str], values: dict[str, Column]):
        return psu_totals(rows, groups, values, self.design.stratum, self.design.psu)

    def with_interval(self, df: DataFrame, estimate: str, se: str = "se") -> DataFrame:
        return df.withColumns({"low": F.col(estimate) - self.t * F.col(se),
                               "high": F.col(estimate) + self.t * F.col(se)})

    def total(self, rows: DataFrame, groups: Sequence[str], value: Column | None = None,
              name: str = "total") -> DataFrame:
        """Weighted totals with standard error and interval: ``groups, name, se, low, high``."""
        w = F.col(self.design.weight)
        return self.total_of(self.psu_totals(rows, groups, {"t": w if value is None else w * value}), groups, name)

    def total_of(self, tot: DataFrame, groups: Sequence[str], name: str = "total") -> DataFrame:
        """As ``total``, from PSU totals ``(groups..., stratum, psu, t)``."""
        full = tot.groupBy(*groups).agg(F.sum("t").alias(name))
        var = zero_filled_variance(replicate_sums(tot, self.draws, groups, ["t"]), groups, "t",
                                   self.replicates)
        out = null_safe_join(full, var, groups, "left").withColumn(
            "se", F.sqrt(F.coalesce(F.col("var"), F.lit(0.0))))
        return self.with_interval(out, name).select(*groups, name, "se", "low", "high")

    def ratio(self, rows: DataFrame, groups: Sequence[str], numerator: Column,
              denominator: Column, name: str = "ratio") -> DataFrame:
        """Ratio of two weighted totals per group with replicate standard error.

        A replicate whose denominator is 0 is left out of that group's variance.
        """
        w = F.col(self.design.weight)
        return self.ratio_of(self.psu_totals(rows, groups, {"num": w * numerator, "den": w * denominator}), groups, name)

    def ratio_of(self, tot: DataFrame, groups: Sequence[str], name: str = "ratio") -> DataFrame:
        """As ``ratio``, from PSU totals ``(groups..., stratum, psu, num, den)``."""
        full = tot.groupBy(*groups).agg(
            F.try_divide(F.sum("num"), F.sum("den")).alias(name))
        dense = dense_replicate_sums(tot, self.draws, groups, ["num", "den"], self.replicates)
        rep = dense.withColumn("_r", F.try_divide(F.col("num"), F.col("den")))
        se = rep.groupBy(*groups).agg(F.stddev_samp("_r").alias("se"))
        out = null_safe_join(full, se, groups, "left")
        return self.with_interval(out, name).select(*groups, name, "se", "low", "high")


def single_psu_adjustment(totals: DataFrame, reps: DataFrame, strata_sizes: DataFrame,
                          groups: Sequence[str], replicates: int) -> DataFrame:
    """Totals with replicate variance, plain (``var``) and adjusted for single-PSU strata.

    ``totals`` are PSU totals ``(groups..., stratum, psu, t)``; ``strata_sizes`` has one
    row per design stratum with its PSU count ``n``. The adjustment adds, for each
    stratum with one PSU, ``(t - total / P)^2``, ``t`` being that PSU's total in the
    group (0 if absent) and ``P`` the number of PSUs in the design.
    """
    design = strata_sizes.agg(F.sum("n").alias("_p"),
                              F.count(F.when(F.col("n") == 1, True)).alias("_l"))
    sums = totals.groupBy(*groups).agg(F.sum("t").alias("total"))
    var = zero_filled_variance(replicate_sums(totals, reps, groups, ["t"]), groups, "t",
                               replicates)
    # stored, since both the adjustment's terms and the result need it
    base = stored(null_safe_join(sums, var, groups, "left"), "replicate-variance")
    # the design's PSU count and single-PSU stratum count form one row
    base = base.withColumn("_one", F.lit(1)).join(
        F.broadcast(design.withColumn("_one", F.lit(1))), "_one").drop("_one")
    lonely = totals.join(strata_sizes.where(F.col("n") == 1).select("stratum"), "stratum",
                         "left_semi")
    terms = null_safe_join(lonely, base.select(*groups, "total", "_p"), groups, "inner") \
        .groupBy(*groups).agg(
            F.sum(F.pow(F.col("t") - F.col("total") / F.col("_p"), 2)).alias("_ss"),
            F.count(F.lit(1)).alias("_c"))
    out = null_safe_join(base, terms, groups, "left")
    mean_sq = F.pow(F.col("total") / F.col("_p"), 2)
    adjust = (F.col("var") + F.coalesce("_ss", F.lit(0.0))
              + (F.col("_l") - F.coalesce("_c", F.lit(0))) * mean_sq)
    return out.select(*groups, "total", "var", adjust.alias("var_adjust"))


def recalibrated_replicate_totals(sample: DataFrame, domain: DataFrame, reps: DataFrame,
                                  controls: DataFrame, groups: Sequence[str],
                                  stratum: str = "stratum", psu: str = "household_id",
                                  post_stratum: str = "post_stratum",
                                  base_weight: str = "base_weight") -> DataFrame:
    """Sparse replicate totals ``(groups..., replicate, t)`` of ``domain`` rows where
    each replicate's weights are post-stratified again to ``controls``.

    In replicate ``r`` a row weighs ``base * m_r(psu) * N_g / S_gr`` with ``S_gr``
    the replicate's base-weight sum of post-stratum ``g`` over all ``sample`` rows.
    Both tables are first reduced to one base-weight sum per PSU (and group and
    post-stratum), so the replicate multipliers meet PSU rows, never person rows;
    ``S_gr`` is one row per post-stratum and replicate. A group whose PSUs are not
    drawn in a replicate has no row there (its total is 0).
    """
    keys = [F.col(stratum).alias("stratum"), F.col(psu).alias("psu")]
    cells = [*groups, *([] if post_stratum in groups else [post_stratum])]
    s = sample.groupBy(post_stratum, *keys).agg(F.sum(base_weight).alias("_b"))
    d = domain.groupBy(*cells, *keys).agg(F.sum(base_weight).alias("_d"))
    s_r = multiplied(s, reps).groupBy(post_stratum, "replicate").agg(
        F.sum(F.col("_b") * F.col("multiplier")).alias("_s"))
    d_r = multiplied(d, reps).groupBy(*cells, "replicate").agg(
        F.sum(F.col("_d") * F.col("multiplier")).alias("_t"))
    return recalibrated_sums(s_r, d_r, controls, groups, post_stratum)


def recalibrated_sums(sample: DataFrame, domain: DataFrame, controls: DataFrame, groups: Sequence[str],
                      post_stratum: str = "post_stratum") -> DataFrame:
    """As ``recalibrated_replicate_totals``, from base-weight sums per post-stratum and replicate:
    ``_s`` of the whole sample, ``_t`` of the domain's groups."""
    j = domain.join(sample, [post_stratum, "replicate"], "inner").join(
        controls.select(post_stratum, "control"), post_stratum, "inner")
    return j.groupBy(*groups, "replicate").agg(
        F.sum(F.col("_t") * F.col("control") / F.col("_s")).alias("t"))

"""Bootstrap and design-based uncertainty of the housing analysis' estimates.

All estimates use one set of Rao-Wu replicates drawn over the whole design
(every calibrated person's PSU), seed 42 and 50 replicates by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.aggregates import strict_sum
from lares.operators.calibration import frame_controls
from lares.operators.estimates import (ReplicateEstimator, dense_replicate_sums, multiplier_variance, null_safe_join,
                                       psu_totals, recalibrated_sums, replicate_sums,
                                       single_psu_adjustment, zero_filled_variance)
from lares.plans.analysis_sql import analysis_ctes
from lares.plans.demand_intervals import TOTALS, demand_and_replicates, estimator, estimator_of, psu_cells
from lares.plans.survey import CELL, SurveyAnalysis, is_candidate, rate_of
from lares.session import stored

REPLICATES = 50
SEED = 42

BOOTSTRAP_CTES = analysis_ctes() + """,
psu_keys AS (SELECT DISTINCT stratum, household_id AS psu FROM calibrated),
numbered AS (
  SELECT stratum, psu, row_number() OVER (PARTITION BY stratum ORDER BY psu) AS psu_no,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM psu_keys
),
draws AS (
  SELECT s.stratum, s.n, r.replicate,
         1 + ('0x' || substr(md5('42:' || s.stratum || ':' || r.replicate || ':' || s.psu_no), 1, 15))::BIGINT % s.n AS pick
  FROM numbered s, generate_series(1, 50) AS r(replicate)
  WHERE s.n > 1 AND s.psu_no < s.n
),
reps AS (
  SELECT d.stratum, u.psu, CAST(d.replicate AS INTEGER) AS replicate,
         count(*) * d.n / (d.n - 1) AS multiplier
  FROM draws d JOIN numbered u ON u.stratum = d.stratum AND u.psu_no = d.pick
  GROUP BY d.stratum, u.psu, d.replicate, d.n
  UNION ALL
  SELECT stratum, psu, CAST(r.replicate AS INTEGER), 1.0
  FROM numbered, generate_series(1, 50) AS r(replicate) WHERE n = 1
)
"""

BOOTSTRAP_REPLICATES_SQL = BOOTSTRAP_CTES + "SELECT stratum, psu, replicate, multiplier FROM reps"

REPLICATE_ESTIMATES_SQL = BOOTSTRAP_CTES + """,
cand_psu AS (
  SELECT region_code, stratum, household_id AS psu, sum(weight) AS t FROM domain
  WHERE role IS NOT NULL AND role NOT IN (1, 2, 3) GROUP BY ALL
),
regions AS (SELECT DISTINCT region_code FROM cand_psu),
sparse AS (
  SELECT c.region_code, r.replicate, sum(c.t * r.multiplier) AS estimate
  FROM cand_psu c JOIN reps r USING (stratum, psu) GROUP BY ALL
)
SELECT g.region_code, CAST(g.replicate AS INTEGER) AS replicate, coalesce(s.estimate, 0.0) AS estimate
FROM (SELECT region_code, replicate FROM regions, generate_series(1, 50) AS t(replicate)) g
LEFT JOIN sparse s ON g.region_code IS NOT DISTINCT FROM s.region_code AND g.replicate = s.replicate
"""

CLOSED_FORM_VARIANCE_SQL = analysis_ctes() + """,
stratum_n AS (SELECT stratum, count(DISTINCT household_id) AS n FROM calibrated GROUP BY stratum),
cand_psu AS (
  SELECT region_code, stratum, household_id AS psu, sum(weight) AS t FROM domain
  WHERE role IS NOT NULL AND role NOT IN (1, 2, 3) GROUP BY ALL
),
per_stratum AS (
  SELECT c.region_code, c.stratum, n.n, count(*) AS k, sum(c.t) AS s, sum(c.t * c.t) AS ss
  FROM cand_psu c JOIN stratum_n n USING (stratum) GROUP BY ALL
)
SELECT region_code, sum(s) AS total,
       sum(CASE WHEN n > 1 THEN n / (n - 1.0) * (ss - s * s / n) ELSE 0 END) AS var,
       sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1.0) * (ss - s * s / n) ELSE 0 END)) AS se
FROM per_stratum GROUP BY region_code
"""

LONELY_PSU_VARIANCE_SQL = BOOTSTRAP_CTES + """,
stratum_n AS (SELECT stratum, count(DISTINCT household_id) AS n FROM calibrated GROUP BY stratum),
design AS (SELECT sum(n) AS p, count(*) FILTER (WHERE n = 1) AS lonely FROM stratum_n),
grp_psu AS (
  SELECT region_code, stratum, household_id AS psu, sum(weight) AS t FROM domain GROUP BY ALL
),
totals AS (SELECT region_code, sum(t) AS total FROM grp_psu GROUP BY region_code),
rep AS (
  SELECT g.region_code, r.replicate, sum(g.t * r.multiplier) AS tr
  FROM grp_psu g JOIN reps r USING (stratum, psu) GROUP BY ALL
),
dense AS (
  SELECT t.region_code, s.replicate, coalesce(r.tr, 0.0) AS tr
  FROM totals t CROSS JOIN generate_series(1, 50) AS s(replicate)
  LEFT JOIN rep r ON r.region_code IS NOT DISTINCT FROM t.region_code AND r.replicate = s.replicate
),
var AS (SELECT region_code, var_samp(tr) AS var FROM dense GROUP BY region_code),
lonely_terms AS (
  SELECT t.region_code,
         sum(power(g.t - t.total / d.p, 2)) AS present_ss, count(*) AS present
  FROM totals t JOIN grp_psu g ON g.region_code IS NOT DISTINCT FROM t.region_code
  JOIN stratum_n n ON n.stratum = g.stratum AND n.n = 1, design d
  GROUP BY t.region_code
)
SELECT t.region_code, t.total, sqrt(v.var) AS se_certainty,
       sqrt(v.var + coalesce(l.present_ss, 0) + (d.lonely - coalesce(l.present, 0)) * power(t.total / d.p, 2)) AS se_adjust
FROM totals t JOIN var v ON v.region_code IS NOT DISTINCT FROM t.region_code
LEFT JOIN lonely_terms l ON l.region_code IS NOT DISTINCT FROM t.region_code, design d
"""


def bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rao-Wu multipliers per stratum, PSU and replicate."""
    a = SurveyAnalysis(spark, data_dir)
    return estimator_of(a, a.psu_keys).reps


def _cells_setup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ReplicateEstimator]:
    """The stored totals per PSU and cell, and the estimator of their design."""
    a = SurveyAnalysis(spark, data_dir)
    cells = psu_cells(a)
    return cells.where("universe"), estimator(a)


def by_class(total: str) -> Column:
    """A cell's heads and non-heads as two rows ``(role_class, total)``."""
    return F.explode(F.create_map(F.lit("head"), "heads", F.lit("non_head"), "non_heads")).alias("role_class", total)


def survey_total_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted heads and non-heads per age band with bootstrap standard errors and intervals."""
    cells, est = _cells_setup(spark, data_dir)
    tot = cells.select("age_band", "stratum", "psu", by_class("t")).where("t IS NOT NULL")
    return est.total_of(tot, ["age_band", "role_class"])


def survey_total_by_psu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates per household and cell with bootstrap intervals (groups grow with the data).

    A group lies in one PSU, so its variance is that of the PSU's multiplier times the squared
    total, and no group meets the replicates.
    """
    cells, est = _cells_setup(spark, data_dir)
    spread = multiplier_variance(est.draws)
    out = cells.where("candidates IS NOT NULL").join(spread, ["stratum", "psu"], "left").select(
        F.col("psu").alias("household_id"), "region_code", "income_band", "age_band", F.col("candidates").alias("total"),
        (F.col("candidates") * F.sqrt(F.coalesce("var", F.lit(0.0)))).alias("se"))
    return est.with_interval(out, "total")


def replicate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate population per region and replicate (0 when no PSU of the region was drawn)."""
    cells, est = _cells_setup(spark, data_dir)
    tot = cells.where("candidates IS NOT NULL").select("region_code", "stratum", "psu", F.col("candidates").alias("t"))
    dense = dense_replicate_sums(tot, est.draws, ["region_code"], ["t"], REPLICATES)
    return dense.select("region_code", F.col("replicate").cast("int"),
                        F.col("t").alias("estimate"))


def closed_form_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between-PSU variance of regional candidate totals within strata (no replicates).

    ``var = sum_h n_h/(n_h - 1) * sum_j (t_hj - mean_h)^2`` over strata with more than
    one PSU, the design's PSUs without group rows counting 0.
    """
    a = SurveyAnalysis(spark, data_dir)
    n = a.design.psus().groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
    tot = psu_totals(a.domain.where(is_candidate()), ["region_code"], {"t": F.col("weight")})
    per = tot.groupBy("region_code", "stratum").agg(
        F.count(F.lit(1)).alias("k"), F.sum("t").alias("s"),
        F.sum(F.col("t") * F.col("t")).alias("ss"))
    per = per.join(n, "stratum", "inner")
    # sum over all n_h PSUs of (t - mean)^2 = ss - s^2 / n (absent PSUs are zeros)
    term = F.when(F.col("n") > 1, F.col("n") / (F.col("n") - 1) *
                  (F.col("ss") - F.col("s") * F.col("s") / F.col("n"))).otherwise(F.lit(0.0))
    out = per.groupBy("region_code").agg(F.sum("s").alias("total"), F.sum(term).alias("var"))
    return out.withColumn("se", F.sqrt(F.greatest(F.col("var"), F.lit(0.0))))


def lonely_psu_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional totals with replicate variance, plain and with the single-PSU adjustment.

    Adjustment: for each stratum with one PSU add ``(t - total / P)^2``, ``t`` the PSU's
    total in the group (0 if absent) and ``P`` the number of PSUs in the design.
    """
    cells, est = _cells_setup(spark, data_dir)
    n = est.design.psus().groupBy("stratum").agg(F.count(F.lit(1)).alias("n"))
    tot = stored(psu_totals(cells, ["region_code"], {"t": F.col("weight")}, psu="psu"), "region-totals")
    out = single_psu_adjustment(tot, est.draws, n, ["region_code"], REPLICATES)
    return out.select("region_code", "total", F.sqrt("var").alias("se_certainty"),
                      F.sqrt("var_adjust").alias("se_adjust"))


def headship_rate_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rate per age band with bootstrap standard error and interval."""
    cells, est = _cells_setup(spark, data_dir)
    values = ["heads", "non_heads"]
    tot = cells.select("age_band", "stratum", "psu", *values)
    rates = tot.groupBy("age_band").agg(rate_of(F.sum("heads"), F.sum("non_heads")).alias("rate"))
    dense = dense_replicate_sums(tot.fillna(0.0, values), est.draws, ["age_band"], values, REPLICATES)
    se = dense.groupBy("age_band").agg(F.stddev_samp(rate_of(F.col("heads"), F.col("non_heads"))).alias("se"))
    out = null_safe_join(rates, se, ["age_band"], "left")
    return est.with_interval(out, "rate").select("age_band", "rate", "se", "low", "high")


def mean_real_income_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean real income per region (adults 24 to 64) with bootstrap interval."""
    cells, est = _cells_setup(spark, data_dir)
    tot = cells.select("region_code", "stratum", "psu", F.col("income").alias("num"), F.col("weight").alias("den"))
    return est.ratio_of(tot, ["region_code"], name="mean")


def base_replicates(a: SurveyAnalysis, est: ReplicateEstimator) -> DataFrame:
    """Base-weight sums per post-stratum, cell and replicate, stored: as many rows whatever the size of the data."""
    return stored(replicate_sums(a.psu_sums, est.draws, ["post_stratum", *CELL], ["everyone", "heads", "non_heads", "candidates"]),
                  "base-replicates")


def calibrated_replicates(a: SurveyAnalysis, base: DataFrame) -> DataFrame:
    """Replicate sums per cell with the sample's own calibration, from those of base weights."""
    return base.join(F.broadcast(a.ratios), "post_stratum").groupBy(*CELL, "replicate").agg(
        *[F.sum(F.col(c) * F.col("_ratio")).alias(c) for c in TOTALS])


def sample_sums(base: DataFrame) -> DataFrame:
    return base.groupBy("post_stratum", "replicate").agg(F.sum("everyone").alias("_s"))


def recalibrated_population_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate population per region with bootstrap intervals whose replicates are
    post-stratified again to the population controls.

    ``se_plain`` is the interval's standard error without recalibration (as the
    other interval queries compute it); ``se``, ``low`` and ``high`` carry
    calibration's effect on variance, which for totals near a post-stratum's
    control is a large reduction.
    """
    a = SurveyAnalysis(spark, data_dir)
    cells = psu_cells(a)
    est = estimator(a)
    base = base_replicates(a, est)
    drawn = calibrated_replicates(a, base).where("candidates IS NOT NULL").groupBy("region_code", "replicate").agg(
        F.sum("candidates").alias("t"))
    plain = null_safe_join(
        cells.where("candidates IS NOT NULL").groupBy("region_code").agg(F.sum("candidates").alias("population")),
        zero_filled_variance(drawn, ["region_code"], "t", REPLICATES), ["region_code"]).select(
        "region_code", "population", F.sqrt(F.coalesce("var", F.lit(0.0))).alias("se_plain"))
    reps = recalibrated_sums(sample_sums(base), base.where("candidates IS NOT NULL").withColumnRenamed("candidates", "_t"),
                             frame_controls(a.psu_sums), ["region_code"])
    var = zero_filled_variance(reps, ["region_code"], "t", REPLICATES)
    out = null_safe_join(plain, var, ["region_code"], "left").withColumn(
        "se", F.sqrt(F.coalesce(F.col("var"), F.lit(0.0))))
    return est.with_interval(out, "population").select(
        "region_code", "population", "se_plain", "se", "low", "high")


def recalibrated_demand_replicates(a: SurveyAnalysis, est: ReplicateEstimator, base: DataFrame | None = None) -> DataFrame:
    """``(region_code, replicate, demand)`` for replicates 1..R, each replicate's
    weights post-stratified again: age-band rates and cell populations are both
    recalibrated replicate totals. A region without a drawn candidate has demand 0;
    a needed rate that is undefined in a replicate makes that replicate's demand NULL.
    ``base`` are the ``base_replicates`` where they are stored already.
    """
    controls = frame_controls(a.psu_sums)
    base = base_replicates(a, est) if base is None else base
    sample = sample_sums(base)
    roles = base.select("post_stratum", "age_band", "replicate", by_class("_t")).where("_t IS NOT NULL")
    hn = recalibrated_sums(sample, roles, controls, ["age_band", "role_class"])
    rates = hn.groupBy("age_band", "replicate").agg(
        F.sum(F.when(F.col("role_class") == "head", F.col("t"))).alias("_h"),
        F.sum("t").alias("_all")).select(
        "age_band", "replicate", F.try_divide(F.col("_h"), F.col("_all")).alias("_rate"))
    candidates = base.where("candidates IS NOT NULL").withColumnRenamed("candidates", "_t")
    pops = recalibrated_sums(sample, candidates, controls, CELL)
    # replicate rates: one row per age band and replicate, a bounded table
    j = pops.join(F.broadcast(rates), ["age_band", "replicate"], "left")
    sparse = j.groupBy("region_code", "replicate").agg(
        strict_sum(F.col("t") * F.col("_rate")).alias("demand"), F.lit(True).alias("_drawn"))
    grid = a.psu_sums.where("candidates IS NOT NULL").select("region_code").distinct().withColumn(
        "replicate", F.explode(F.sequence(F.lit(1), F.lit(est.replicates))))
    dense = null_safe_join(grid, sparse, ["region_code", "replicate"], "left")
    return dense.select("region_code", F.col("replicate").cast("int"),
                        F.when(F.col("_drawn").isNull(), F.lit(0.0)).otherwise(F.col("demand"))
                        .alias("demand"))


def recalibrated_demand_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand per region with bootstrap intervals whose replicates are
    post-stratified again, for both the headship rates and the candidate population.

    ``se_plain`` is the standard error of the plain demand interval (replicates not
    recalibrated); replicates with an undefined rate are left out, as there.
    """
    a = SurveyAnalysis(spark, data_dir)
    cells = psu_cells(a)
    est = estimator(a)
    base = base_replicates(a, est)
    reps = recalibrated_demand_replicates(a, est, base)
    se = reps.groupBy("region_code").agg(F.stddev_samp("demand").alias("se"))
    demand, by_replicate = demand_and_replicates(cells, est, sums=calibrated_replicates(a, base))
    plain = by_replicate.groupBy("region_code").agg(F.stddev_samp("demand").alias("se_plain"))
    out = null_safe_join(null_safe_join(demand, se, ["region_code"], "left"), plain,
                         ["region_code"], "left")
    return est.with_interval(out, "demand").select("region_code", "demand", "se_plain", "se",
                                                   "low", "high")

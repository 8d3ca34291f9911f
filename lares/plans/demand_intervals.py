"""Bootstrap intervals of regional housing demand and headship rates, all from one table of PSU totals.

Persons are read once and summed per PSU and cell. The design's PSUs, the estimates and their replicates
all come from that stored table, so the person join, the calibration and the prices are computed once for them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lares.functions.aggregates import strict_sum
from lares.operators.design import SurveyDesign
from lares.operators.estimates import ReplicateEstimator, dense_replicate_sums, null_safe_join, replicate_sums, with_undrawn
from lares.plans.survey import CELL, CELL_SUMS, SurveyAnalysis, rate_of
from lares.session import stored

TOTALS = ["heads", "non_heads", "candidates"]
REPLICATES, SEED = 50, 42


def psu_cells(a: SurveyAnalysis) -> DataFrame:
    """Calibrated weights per PSU and cell: (stratum, psu, universe, cell columns, ``CELL_SUMS``), and by price series if there are several.

    ``weight`` and ``income`` are those of all persons of the cell, whatever their role.

    Persons outside the universe only leave a row without cell, so that every PSU of the design is there.
    """
    return a.psu_sums.where("persons > 0").join(F.broadcast(a.ratios), "post_stratum").select(
        "stratum", "psu", "universe", *a.keys, *CELL, *[(F.col(c) * F.col("_ratio")).alias(c) for c in CELL_SUMS])


def estimator(a: SurveyAnalysis) -> ReplicateEstimator:
    """The estimator of the design behind ``psu_cells``."""
    return estimator_of(a, a.psu_sums.where("persons > 0").select("stratum", F.col("psu").alias("household_id")).distinct())


def estimator_of(a: SurveyAnalysis, psus: DataFrame) -> ReplicateEstimator:
    """The estimator of a design with these PSU keys, stored: their order, their strata's sizes and the degrees of freedom all need them."""
    return ReplicateEstimator(SurveyDesign(a.real_income, psu_keys=stored(psus, "psus")), REPLICATES, SEED)


def demand_and_replicates(cells: DataFrame, est: ReplicateEstimator, keys: Sequence[str] = (),
                          sums: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Demand per region as (keys, region_code, demand), and the same for each replicate with a ``replicate`` column.

    Both the age bands' rates and the cells' populations are those of the replicate. Its demand is null where a rate that a cell
    needs has a zero denominator. ``sums`` are the cells' replicate sums where they are known already.
    """
    cells = cells.where("universe")
    band = Window.partitionBy(*keys, "age_band")
    whole = cells.groupBy(*keys, *CELL).agg(*[F.sum(c).alias(c) for c in TOTALS])
    whole = whole.withColumn("rate", rate_of(F.sum("heads").over(band), F.sum("non_heads").over(band))) \
        .where("candidates IS NOT NULL")
    demand = whole.groupBy(*keys, "region_code").agg(strict_sum(F.col("candidates") * F.col("rate")).alias("demand"))

    if sums is None:
        sums = replicate_sums(cells, est.draws, [*keys, *CELL], TOTALS)
    sums = with_undrawn(sums, cells, [*keys, *CELL], TOTALS, est.replicates)
    # As many rows as cells times replicates, whatever the size of the data.
    sums = stored(sums, "replicate-cells")
    rates = sums.groupBy(*keys, "age_band", "replicate").agg(
        F.try_divide(F.sum("heads"), F.sum("heads") + F.sum("non_heads")).alias("rate"))
    needed = null_safe_join(sums, whole.select(*keys, *CELL), [*keys, *CELL], "inner")
    by_replicate = needed.join(rates, [*keys, "age_band", "replicate"]).groupBy(*keys, "region_code", "replicate").agg(
        strict_sum(F.col("candidates") * F.col("rate")).alias("demand"))
    return demand, by_replicate


def housing_demand_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional housing demand with intervals that carry the uncertainty of both the rates and the populations."""
    a = SurveyAnalysis(spark, data_dir)
    cells = psu_cells(a)
    est = estimator(a)
    demand, by_replicate = demand_and_replicates(cells, est)
    se = by_replicate.groupBy("region_code").agg(F.stddev_samp("demand").alias("se"))
    return est.with_interval(null_safe_join(demand, se, ["region_code"]), "demand").select("region_code", "demand", "se", "low", "high")


def demand_by_series_ci(spark: SparkSession, data_dir: str, base: str = "general") -> DataFrame:
    """Regional demand under each price series, and its gap to the ``base`` series, both with intervals.

    The gap's standard error compares the two series within the same replicate, so what sampling does to both alike
    doesn't count. It shows whether the choice of prices matters beyond sampling.
    """
    a = SurveyAnalysis(spark, data_dir, series=None)
    cells = psu_cells(a)
    est = estimator(a)
    demand, by_replicate = demand_and_replicates(cells, est, ["series"])

    def with_gap(rows: DataFrame, by: list[str]) -> DataFrame:
        other = rows.where(F.col("series") == base).select(*by, F.col("demand").alias("_base"))
        return null_safe_join(rows, other, by).withColumn("gap", F.col("demand") - F.col("_base")).drop("_base")

    spread = with_gap(by_replicate, ["region_code", "replicate"]).groupBy("series", "region_code").agg(
        F.stddev_samp("demand").alias("se"), F.stddev_samp("gap").alias("gap_se"))
    out = null_safe_join(with_gap(demand, ["region_code"]), spread, ["series", "region_code"])
    out = est.with_interval(out.withColumn("gap_se", F.when(F.col("gap").isNotNull(), F.col("gap_se"))), "demand")
    return out.select("series", "region_code", "demand", "se", "low", "high", "gap", "gap_se",
                      (F.col("gap") - est.t * F.col("gap_se")).alias("gap_low"), (F.col("gap") + est.t * F.col("gap_se")).alias("gap_high"))


def headship_rate_by_region_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rate per region and age band with intervals, beside the whole territory's rate.

    A replicate in which nobody of the group is drawn is left out.
    """
    a = SurveyAnalysis(spark, data_dir)
    cells = psu_cells(a)
    est = estimator(a)
    groups, values = ["region_code", "age_band"], ["heads", "non_heads"]
    totals = cells.where("universe").groupBy("stratum", "psu", *groups).agg(*[F.sum(v).alias(v) for v in values])
    rates = totals.groupBy(*groups).agg(*[F.sum(v).alias(v) for v in values])
    band = Window.partitionBy("age_band")
    rates = rates.select(*groups, rate_of(F.col("heads"), F.col("non_heads")).alias("rate"),
                         rate_of(F.sum("heads").over(band), F.sum("non_heads").over(band)).alias("territory_rate"))
    sums = dense_replicate_sums(totals.fillna(0.0, values), est.draws, groups, values, est.replicates)
    se = sums.groupBy(*groups).agg(F.stddev_samp(F.try_divide(F.col("heads"), F.col("heads") + F.col("non_heads"))).alias("se"))
    out = null_safe_join(rates, se, groups).withColumn("se", F.when(F.col("rate").isNotNull(), F.col("se")))
    return est.with_interval(out, "rate").select(*groups, "rate", "se", "low", "high", "territory_rate")

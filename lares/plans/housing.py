"""Housing demand: who may form new households, by region, income and age.

``demand(r, y, a) = candidates(r, y, a) * rate(a)``: candidates are weighted
adults aged 24 to 64 with known real income who are neither head nor partner;
``rate(a)`` is the weighted share of household heads among all such adults of
age band ``a`` over the whole territory. All estimates are grouped sums:
partial aggregation keeps a dominant region or stratum from loading one task,
and the results are at most regions x 5 income bands x 3 age bands rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.aggregates import strict_sum
from lares.operators.reshape import complete_grid, pivot_wider, unpivot_longer
from lares.plans.analysis_sql import analysis_ctes
from lares.plans.survey import SurveyAnalysis
from lares.session import stored
from lares.sources.export import write_locale_csv
from lares.sources.published import published

INCOME_BANDS = (1, 2, 3, 4, 5)

HOUSING_DEMAND_SQL = analysis_ctes() + "SELECT * FROM demand"
HEADSHIP_RATE_SQL = analysis_ctes() + "SELECT age_band, heads, non_heads, rate FROM rates"
CANDIDATE_POPULATION_SQL = analysis_ctes() + "SELECT * FROM cands"
HOUSING_DEMAND_LITERAL_SQL = analysis_ctes(literal=True) + "SELECT * FROM demand"
DEMAND_BY_REGION_SQL = analysis_ctes() + """
SELECT region_code, region_name,
       CASE WHEN count(demand) = count(*) THEN sum(demand) END AS demand
FROM demand GROUP BY region_code, region_name"""
DEMAND_BY_REGION_INCOME_SQL = analysis_ctes() + """,
regions AS (SELECT DISTINCT region_code, region_name FROM demand),
sums AS (
  SELECT region_code, income_band,
         CASE WHEN count(demand) = count(*) THEN sum(demand) END AS d
  FROM demand WHERE income_band IS NOT NULL GROUP BY region_code, income_band
)
SELECT r.region_code, r.region_name, b.income_band, coalesce(s.d, 0.0) AS demand
FROM regions r CROSS JOIN (VALUES (1), (2), (3), (4), (5)) AS b(income_band)
LEFT JOIN sums s ON s.region_code IS NOT DISTINCT FROM r.region_code
                AND s.income_band = b.income_band"""


def demand_by_region_table(demand: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Demand per region; one unknown cell makes the region's demand unknown."""
    return demand.groupBy(*keys, "region_code", "region_name").agg(
        strict_sum("demand").alias("demand"))


def demand_by_region_income_table(demand: DataFrame, keys: list[str] = (),
                                  levels=INCOME_BANDS) -> DataFrame:
    """Demand per region and income band, every band present for every region (0 if none)."""
    sums = demand.where(F.col("income_band").isNotNull()).groupBy(
        *keys, "region_code", "income_band").agg(strict_sum("demand").alias("demand"))
    regions = demand.select(*keys, "region_code", "region_name").distinct()
    return complete_grid(regions, sums, [*keys, "region_code"], "income_band", levels,
                         "demand", 0.0).select(*keys, "region_code", "region_name",
                                               "income_band", "demand")


# -- queries ------------------------------------------------------------------

def housing_demand(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Demand for new households per region, income band and age band.

    Published as a table and, as ``housing_demand_text``, in a text file for spreadsheets.
    """
    # A few thousand rows at most, stored so that both forms come from one computation.
    demand = stored(SurveyAnalysis(spark, data_dir).housing_demand().coalesce(1), "demand")
    return published(spark, folder, {"housing_demand": demand, "housing_demand_text": demand},
                     {"housing_demand_text": write_locale_csv})


def headship_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of heads among adults 24 to 64 per age band, territory-wide."""
    return SurveyAnalysis(spark, data_dir).headship_rates()


def candidate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted candidates by region, income band and age band."""
    return SurveyAnalysis(spark, data_dir).candidate_population()


def demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total housing demand per region."""
    return demand_by_region_table(SurveyAnalysis(spark, data_dir).housing_demand())


def demand_by_region_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand per region and income band, zero-filled to all five bands."""
    return demand_by_region_income_table(SurveyAnalysis(spark, data_dir).housing_demand())


def headship_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headship rate per region and age band."""
    a = SurveyAnalysis(spark, data_dir)
    return a.headship_rates(by=("region_code",)).select(
        "region_code", "age_band", "heads", "non_heads", "rate")


def headship_totals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted heads and non-heads per age band, one column per role class."""
    rates = SurveyAnalysis(spark, data_dir).headship_rates()
    return rates.select("age_band", F.col("heads").alias("head"),
                        F.col("non_heads").alias("non_head"))


def demand_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand recomputed with every price series as deflator, in one plan."""
    out = SurveyAnalysis(spark, data_dir, series=None).housing_demand()
    return out.select("series", "region_code", "income_band", "age_band", "rate",
                      "population", "demand")


def demand_convention_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per region and income band under both price conventions, and the gap."""
    inc = demand_by_region_income_table(SurveyAnalysis(spark, data_dir).housing_demand())
    chn = demand_by_region_income_table(
        SurveyAnalysis(spark, data_dir, convention="chained").housing_demand())
    a = inc.select("region_code", "income_band", F.col("demand").alias("inclusive"))
    b = chn.select(F.col("region_code").alias("_r"), F.col("income_band").alias("_y"),
                   F.col("demand").alias("chained"))
    j = a.join(b, a.region_code.eqNullSafe(b._r) & (a.income_band == b._y), "full")
    inclusive = F.coalesce("inclusive", F.lit(0.0))
    chained = F.coalesce("chained", F.lit(0.0))
    return j.select(F.coalesce("region_code", "_r").alias("region_code"),
                    F.coalesce("income_band", "_y").alias("income_band"),
                    inclusive.alias("inclusive"), chained.alias("chained"),
                    (chained - inclusive).alias("gap"))


def housing_demand_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand where persons alike on household, role, age and raw incomes
    count once per alike person (as a join of income back on those columns would)."""
    return SurveyAnalysis(spark, data_dir, literal=True).housing_demand()


def demand_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per region with one column per income band, NULL where the region has none."""
    demand = SurveyAnalysis(spark, data_dir).housing_demand()
    long = demand.where(F.col("income_band").isNotNull()).groupBy(
        "region_code", "region_name", "income_band").agg(strict_sum("demand").alias("demand"))
    wide = pivot_wider(long, ["region_code", "region_name"], "income_band", list(INCOME_BANDS),
                       "demand")
    return wide.select("region_code", "region_name",
                       *[F.col(str(b)).alias(f"band_{b}") for b in INCOME_BANDS])


def demand_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide demand table back to one row per region and income band, NULLs kept."""
    wide = demand_wide(spark, data_dir)
    long = unpivot_longer(wide, ["region_code"], [f"band_{b}" for b in INCOME_BANDS],
                          "band", "demand")
    return long.select("region_code",
                       F.substring("band", 6, 2).cast("int").alias("income_band"), "demand")


def top_demand_regions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` regions with the highest demand in each income band.

    The ranking window runs per income band over one row per region.
    """
    from pyspark.sql import Window
    cells = demand_by_region_income_table(SurveyAnalysis(spark, data_dir).housing_demand()) \
        .where(F.col("region_code").isNotNull())
    w = Window.partitionBy("income_band").orderBy(F.desc("demand"), F.asc("region_code"))
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("income_band", "rank", "region_code",
                                                  "region_name", "demand")


def demand_revision(spark: SparkSession, data_dir: str,
                    cutoff: str = "2018-10-01 00:00:00") -> DataFrame:
    """Regional demand of an early release (rows received by ``cutoff``) against the final."""
    early = demand_by_region_table(SurveyAnalysis(spark, data_dir, cutoff=cutoff).housing_demand())
    final = demand_by_region_table(SurveyAnalysis(spark, data_dir).housing_demand())
    e = early.select(F.col("region_code").alias("_r"), F.col("demand").alias("early"))
    f = final.select("region_code", F.col("demand").alias("final"))
    j = f.join(e, f.region_code.eqNullSafe(e._r), "full")
    return j.select(F.coalesce("region_code", "_r").alias("region_code"), "early", "final",
                    (F.col("final") - F.col("early")).alias("change"))

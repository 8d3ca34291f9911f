"""Housing demand carried from the survey year to later years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.aggregates import strict_sum
from lares.operators.estimates import null_safe_join
from lares.plans.survey import SurveyAnalysis

SURVEY_YEAR = 2018


def project_demand(demand: DataFrame, projections: DataFrame, base_year: int = SURVEY_YEAR) -> DataFrame:
    """(region_code, region_name, year, demand) for every projected year from ``base_year`` on.

    Each cell of ``demand`` grows with the projected population of its region and age band. Where this is not known in either
    year, the region's demand isn't either. Rates and incomes stay as surveyed.
    """
    base = projections.where(F.col("year") == base_year).select("region_code", "age_band", F.col("population").alias("_base"))
    growth = projections.where(F.col("year") >= base_year).join(base, ["region_code", "age_band"]).select(
        "region_code", "age_band", "year", F.try_divide("population", "_base").alias("growth"))
    years = projections.where(F.col("year") >= base_year).agg(F.collect_set("year").alias("years"))
    # Regions times bands, each with every projected year.
    cells = demand.groupBy("region_code", "region_name", "age_band").agg(strict_sum("demand").alias("demand")) \
        .withColumn("_one", F.lit(1)).join(F.broadcast(years.withColumn("_one", F.lit(1))), "_one") \
        .withColumn("year", F.explode("years"))
    grown = null_safe_join(cells, growth, ["region_code", "age_band", "year"])
    return grown.groupBy("region_code", "region_name", "year").agg(strict_sum(F.col("demand") * F.col("growth")).alias("demand"))


def demand_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional housing demand for every projected year from the survey year on."""
    a = SurveyAnalysis(spark, data_dir)
    return project_demand(a.housing_demand(), a.table("population_projections"))

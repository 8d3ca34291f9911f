"""Person weights that agree with the post-strata's populations and the territory's ages at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.bands import band_ranges
from lares.operators.calibration import frame_controls
from lares.operators.raking import rake
from lares.plans.survey import SurveyAnalysis

SURVEY_YEAR = 2018
UNKNOWN = "unknown"


def age_group(labels: list[str]) -> Column:
    """The band of ``labels`` (such as ``24-29``, both ends included, or ``65+``) that an age lies in, else ``unknown``."""
    bands = []
    for label in sorted(labels):
        low, _, high = label.rstrip("+").partition("-")
        bands.append((int(low), int(high) if high else 2**62, label))
    return F.coalesce(band_ranges("age", bands), F.lit(UNKNOWN)) if bands else F.lit(UNKNOWN)


def rake_to_ages(persons: DataFrame, controls: DataFrame, projections: DataFrame, year: int = SURVEY_YEAR) -> DataFrame:
    """Weights for ``persons`` whose sums equal ``controls`` per post-stratum and the projected shares per age group.

    Persons of unknown age keep the sum that post-strata alone would give them; the rest of the population is divided
    by the shares of ``projections`` in ``year``. Fails if no such weights exist.
    """
    # All three tables are small: one row per age group, per post-stratum and age group, and per post-stratum.
    people = {r[0]: r[1] for r in projections.where(F.col("year") == year).groupBy("age_band").agg(F.sum("population")).collect()
              if r[1] is not None}
    labels = [r[0] for r in projections.select("age_band").distinct().collect()]
    rows = persons.withColumn("age_group", age_group(labels))
    sums = rows.groupBy("post_stratum").agg(
        F.sum("base_weight").alias("all"), F.sum(F.when(F.col("age_group") == UNKNOWN, F.col("base_weight"))).alias("unknown"))
    strata = sums.join(controls, "post_stratum", "left").collect()
    populations = {r["post_stratum"]: r["control"] for r in strata}
    if missing := [g for g, n in populations.items() if n is None]:
        raise ValueError(f"no population for post-stratum {missing[0]}")
    unknown = sum(r["control"] * r["unknown"] / r["all"] for r in strata if r["unknown"])
    known = sum(populations.values()) - unknown
    if strata and not sum(people.values()):
        raise ValueError(f"no projected population for {year}")
    ages = {label: known * n / sum(people.values()) for label, n in people.items()} | ({UNKNOWN: unknown} if unknown else {})
    return rake(rows, "post_stratum", populations, "age_group", ages if strata else {}).select(
        "household_id", "person_no", "post_stratum", "age_group", "base_weight", "weight")


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's weight under both the post-strata's populations and the age structure of the survey year."""
    a = SurveyAnalysis(spark, data_dir)
    return rake_to_ages(a.persons, frame_controls(a.frame), a.table("population_projections"))

"""Household deliveries: deduplication, validation and the sampling frame.

A household may be delivered several times. Identical deliveries count once;
among differing ones the latest ``received_at`` wins. The winner is chosen by a
grouped ``max`` over a struct that starts with ``received_at``: a hash aggregate
with map-side partial aggregation, so a household delivered very many times
never gathers all its copies in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUSEHOLD_COLUMNS = ("household_id", "region_code", "stratum", "base_weight", "post_stratum",
                     "population", "visit_date", "received_at")


class HouseholdLoad(NamedTuple):
    """Result of loading household deliveries."""

    households: DataFrame   # one valid current row per household
    rejects: DataFrame      # winning rows that failed validation, with ``reason``
    repeats: DataFrame      # one row: delivered rows, households, repeated rows removed


def latest_per_household(raw: DataFrame, key: str = "household_id",
                         order: str = "received_at") -> DataFrame:
    """One row per key: the row with the latest ``order`` value.

    Rows identical in every column collapse; ties between differing rows at the
    same instant resolve deterministically by the remaining columns.
    """
    others = [c for c in raw.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return raw.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c)
                                                   for c in [order, *others]])


def household_problem() -> Column:
    """Why a household row cannot enter the sampling frame, or NULL when it can."""
    base_weight = F.col("base_weight")
    return (F.when(base_weight.isNull() | F.isnan(base_weight) | (base_weight <= 0),
                   F.lit("invalid_base_weight"))
            .when(F.col("stratum").isNull(), F.lit("missing_stratum"))
            .when(F.col("post_stratum").isNull(), F.lit("missing_post_stratum"))
            .when(F.col("population").isNull(), F.lit("missing_population")))


def clean_visit_text(c: Column) -> Column:
    """Trim white space around a text field; empty text becomes NULL."""
    return F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit(""))


def load_households(raw: DataFrame) -> HouseholdLoad:
    """Deduplicate and validate raw household rows into the sampling frame."""
    current = latest_per_household(raw.select(*HOUSEHOLD_COLUMNS))
    current = current.withColumn("visit_date", clean_visit_text(F.col("visit_date")))
    flagged = current.withColumn("reason", household_problem())
    households = flagged.where(F.col("reason").isNull()).select(*HOUSEHOLD_COLUMNS)
    rejects = flagged.where(F.col("reason").isNotNull()).select(*HOUSEHOLD_COLUMNS, "reason")
    repeats = raw.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("household_id").alias("households")) \
        .withColumn("repeats_removed", F.col("rows") - F.col("households"))
    return HouseholdLoad(households, rejects, repeats)


def households_as_of(raw: DataFrame, cutoff: str) -> HouseholdLoad:
    """The sampling frame as it stood at ``cutoff`` (UTC): only rows received by then count."""
    return load_households(raw.where(F.col("received_at") <= F.to_timestamp(F.lit(f"{cutoff} UTC"))))

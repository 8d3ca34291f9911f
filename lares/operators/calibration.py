"""Population controls and post-stratification of sampling weights.

Post-stratification rescales weights so that each post-stratum adds up to its
known population: ``w_i = base_i * N_g / S_g`` with ``S_g`` the sum of base
weights of the sample rows in ``g``. ``S_g`` is a grouped sum (partial
aggregation, so a large post-stratum costs no skew) and the per-stratum ratio,
one row per post-stratum, is joined back; AQE broadcasts it by its runtime size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.functions.aggregates import strict_max


def control_totals(households: DataFrame, post_stratum: str = "post_stratum",
                   population: str = "population") -> DataFrame:
    """One control per post-stratum: the maximum population repeated on its rows
    (NULL if any row has none), with the row count and the number of distinct values."""
    return households.groupBy(post_stratum).agg(
        strict_max(population).alias("population"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(population).alias("distinct_values"))


def frame_controls(households: DataFrame, post_stratum: str = "post_stratum",
                   population: str = "population") -> DataFrame:
    """Controls ``(post_stratum, control)`` from the validated household frame."""
    return households.groupBy(post_stratum).agg(F.max(population).alias("control"))


def calibration_ratios(rows: DataFrame, controls: DataFrame, weight: Column,
                       post_stratum: str = "post_stratum") -> DataFrame:
    """``(post_stratum, _ratio)``: the control over the sum of ``weight``, one row per post-stratum of ``rows``.

    A post-stratum with no control, or a NULL control, fails the job.
    """
    sums = rows.groupBy(post_stratum).agg(F.sum(weight).alias("_sample_weight"))
    return sums.join(controls.select(post_stratum, "control"), post_stratum, "left").select(
        post_stratum,
        F.when(F.col("control").isNull(),
               F.raise_error(F.concat(F.lit("post-stratum without population control: "),
                                      F.col(post_stratum).cast("string"))))
        .otherwise(F.col("control") / F.col("_sample_weight")).cast("double").alias("_ratio"))


def post_stratify(rows: DataFrame, controls: DataFrame, post_stratum: str = "post_stratum",
                  base_weight: str = "base_weight", out: str = "weight",
                  copies: str | None = None) -> DataFrame:
    """Add calibrated weight ``out`` to every row.

    ``controls`` has columns ``post_stratum`` and ``control``. A post-stratum of
    the sample with no control, or a NULL control, fails the job. ``copies``
    optionally names a column counting how many times each row stands in the
    sample (1 when absent).
    """
    mult = F.col(base_weight) * (F.col(copies) if copies else F.lit(1))
    ratio = calibration_ratios(rows, controls, mult, post_stratum)
    # One row per post-stratum; without the broadcast, few keys would gather all rows.
    return (rows.join(F.broadcast(ratio), post_stratum, "left")
            .withColumn(out, F.col(base_weight) * F.col("_ratio")).drop("_ratio"))


def calibration_audit(rows: DataFrame, controls: DataFrame, post_stratum: str = "post_stratum",
                      base_weight: str = "base_weight", weight: str = "weight") -> DataFrame:
    """Per post-stratum: sample size, base weight sum, control, ratio, calibrated sum
    and a problem flag ('no_sample' or 'no_control')."""
    sample = rows.groupBy(post_stratum).agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(base_weight).alias("base_weight_sum"),
        F.sum(weight).alias("calibrated_sum"))
    ctrl = controls.select(post_stratum, F.col("population").alias("control"),
                           F.lit(True).alias("_has_control"))
    out = sample.join(ctrl, post_stratum, "full")
    return out.select(
        post_stratum,
        F.coalesce(F.col("persons"), F.lit(0)).cast("bigint").alias("persons"),
        "base_weight_sum", "control",
        F.try_divide(F.col("control"), F.col("base_weight_sum")).alias("ratio"),
        "calibrated_sum",
        F.when(F.col("persons").isNull(), F.lit("no_sample"))
         .when(F.col("control").isNull(), F.lit("no_control")).alias("problem"))

"""Weighted Gini index and top share per group, over one order of all values.

A group's rows are first summed per value. Running sums of weight over the ordered values then give every
pair's difference without forming pairs, and a large group's order spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.operators.ordering import running_sum_within_groups


def inequality(rows: DataFrame, group: str, value: str, weight: str, top: float = 0.1) -> DataFrame:
    """(``group``, population, mean, gini, top_share) of each group; no column is ever null.

    ``gini`` is the mean difference of two members, over twice the mean. ``top_share`` is the part of
    all value held by the richest ``top`` of the population; who stands on its edge counts in part. Both are null unless
    the mean is above 0.
    """
    levels = rows.groupBy(group, F.col(value).alias("_v")).agg(F.sum(weight).alias("_w"))
    levels = running_sum_within_groups(levels, group, "_v", "_w", out="_up_to")
    totals = levels.groupBy(group).agg(F.sum("_w").alias("_all"))
    w, v, up_to, whole = F.col("_w"), F.col("_v"), F.col("_up_to"), F.col("_all")
    at_top = F.greatest(F.lit(0.0), F.least(w, up_to - (1 - top) * whole))
    sums = levels.join(totals, group).select(
        group, w, (w * v).alias("_wv"), (w * v * (2 * up_to - w - whole)).alias("_apart"), (at_top * v).alias("_top")) \
        .groupBy(group).agg(F.sum("_w").alias("population"), *[F.sum(c).alias(c) for c in ("_wv", "_apart", "_top")])
    positive = F.col("_wv") > 0
    return sums.select(group, "population", F.try_divide("_wv", "population").alias("mean"),
                       F.when(positive, F.col("_apart") / (F.col("population") * F.col("_wv"))).alias("gini"),
                       F.when(positive, F.col("_top") / F.col("_wv")).alias("top_share"))

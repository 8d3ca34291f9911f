"""Weighted quantiles per group, computed exactly and without per-group tasks.

Rows are first reduced to one weight per ``(group, value)`` (partial
aggregation collapses ties, however many rows share a value). Running weights
come from :func:`lares.operators.ordering.running_sum_within_groups`, which
spreads a large group over many range partitions. The ``q`` quantile of a
group is the smallest value whose running weight reaches ``q`` of the group's
total: the share of weight strictly below it is under ``q`` and the share at
or below it is at least ``q``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.operators.ordering import running_sum_within_groups


def weighted_quantiles(df: DataFrame, group: str, value: str, weight: str,
                       qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """``(group, q, value)`` for every group and requested ``q``; NULL values are ignored."""
    cells = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.sum(weight).alias("_w"))
    cum = running_sum_within_groups(cells, group, value, "_w", out="_cum")
    totals = cells.groupBy(group).agg(F.sum("_w").alias("_total"))
    t = totals.select(F.col(group).alias("_g"), "_total")
    j = cum.join(t, cum[group].eqNullSafe(t["_g"]), "inner").drop("_g")
    j = j.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    reached = j.where(F.col("_cum") >= F.col("q") * F.col("_total") * (1 - 1e-12))
    return reached.groupBy(group, "q").agg(F.min(value).alias("value"))

"""Numbering rows within groups without gathering a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in
a single task, which fails when one group (a dominant stratum, say) holds a
large share of all rows. Here the rows are range-partitioned on ``(g, k)``
instead, so a large group spreads over many sorted partitions; each row's
position inside its partition comes from ``monotonically_increasing_id``, and
a small table of per-partition run lengths (one row per partition and group)
gives the offset of every run within its group. The partitioned table is
checkpointed so that partition ids and positions are fixed before they are
reused, also when tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, group: str, order: str, out: str = "row_no",
                         size: str = "group_size", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n by ascending ``order`` within each ``group`` and ``size`` = n.

    ``(group, order)`` must be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, group, order).sortWithinPartitions(group, order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    placed = placed.checkpoint(eager=True)
    runs = placed.groupBy("_part", group).agg(F.min("_pos").alias("_first"),
                                              F.count(F.lit(1)).alias("_len"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({
        "_before": F.coalesce(F.sum("_len").over(earlier), F.lit(0)),
        size: F.sum("_len").over(Window.partitionBy(group)),
    })
    numbered = placed.join(runs, ["_part", group], "inner")
    return numbered.withColumn(out, F.col("_pos") - F.col("_first") + F.col("_before") + 1) \
        .drop("_part", "_pos", "_first", "_len", "_before")


def running_sum_within_groups(df: DataFrame, group: str, order: str, value: str,
                              out: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the group up to and including this one,
    by ascending ``order``; ``(group, order)`` must be unique.

    The rows are range-partitioned on ``(group, order)`` and checkpointed; the running
    sum inside each partition's run of a group is a window over that run only, and
    a small table of run totals (one row per partition and group) adds the sums of
    the group's earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, group, order)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    within = Window.partitionBy("_part", group).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    local = placed.withColumn("_local", F.sum(value).over(within))
    runs = placed.groupBy("_part", group).agg(F.sum(value).alias("_run"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_run").over(earlier), F.lit(0.0)))
    joined = local.join(runs.select(F.col("_part").alias("_rp"), F.col(group).alias("_rg"),
                                    "_before"),
                        (local["_part"] == F.col("_rp")) & local[group].eqNullSafe(F.col("_rg")),
                        "inner")
    return joined.withColumn(out, F.col("_local") + F.col("_before")) \
        .drop("_part", "_local", "_rp", "_rg", "_before")

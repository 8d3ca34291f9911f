"""Connected components of a graph of links, with the smallest id of each as its name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b), where ``component`` is the smallest id reachable.

    Each round hangs every id's larger neighbours on its smallest one, then does the same from
    the other side, until all ids hang on the smallest of their component. The number of rounds grows
    with the logarithm of the longest chain, and no id's neighbours are gathered in one place.
    """
    pairs = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = saved(small.where("a != b").unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")

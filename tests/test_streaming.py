"""Streaming and incremental jobs: several micro-batches, stops and restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from lares.sources.tables import read_table
from lares.streaming.arrivals import ArrivalMonitor
from tests.conftest import data_dir
from tests.oracle import rows_of


def split_table(src: str, out_dir: str, parts: int, order: list[str], start: int = 0,
                stop: int | None = None) -> None:
    """Write row ranges of a table, in ``order``, as separate files (arrival chunks)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    size = -(-table.num_rows // parts)
    for k in range(start, parts if stop is None else stop):
        chunk = table.slice(k * size, size)
        pq.write_table(chunk, os.path.join(out_dir, f"part-{k:03d}.parquet"))


def same_rows(a, b):
    cols = a.columns
    return rows_of([r.asDict() for r in a.collect()], cols, 6) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols, 6)


def test_arrival_counts_over_batches(spark, tmp_path):
    d = data_dir("odd")
    src, out = tmp_path / "hh", tmp_path / "out"
    src.mkdir()
    split_table(f"{d}/households.parquet", str(src), 4, ["received_at"])
    job = ArrivalMonitor(spark, str(src), str(out), max_files_per_trigger=1)
    job.run()
    hh = read_table(spark, d, "households")
    # equal arrival times of one household are broken by region code, nulls last
    order = Window.partitionBy("household_id").orderBy("received_at",
                                                       F.col("region_code").asc_nulls_last())
    first = hh.withColumn("k", F.row_number().over(order)).filter("k = 1")
    want = first.groupBy("region_code", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("households"))
    assert same_rows(job.counts(), want)


def test_earliest_arrival_counts_whatever_came_first(spark, tmp_path):
    rows = [(1, 5, "2018-05-02 01:00:00"), (1, 5, "2018-05-01 23:59:59"), (2, 5, "2018-05-01 12:00:00"),
            (2, 6, "2018-05-01 12:00:00"), (3, None, None), (3, 7, "2018-05-03 00:00:00"), (4, 7, None)]
    job = ArrivalMonitor(spark, str(tmp_path / "hh"), str(tmp_path / "out"))
    for row in rows:
        spark.createDataFrame([row], "household_id long, region_code long, day string").selectExpr(
            "household_id", "region_code", "to_timestamp(day || ' UTC') AS received_at") \
            .write.mode("append").parquet(str(tmp_path / "hh"))
        if row[0] in (1, 3):
            job.run()
    job.run()
    got = {(r["region_code"], str(r["day"])): r["households"] for r in job.counts().collect()}
    assert got == {(5, "2018-05-01"): 2, (7, "2018-05-03"): 1, (7, "None"): 1}

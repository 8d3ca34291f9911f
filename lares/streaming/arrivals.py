"""Fieldwork monitor: households received per region and arrival day, from a stream.

A household delivered again later must not be counted again, so the stream
keeps one state entry per household, its earliest arrival, in a streaming
aggregate keyed by ``household_id``: only the households of a micro-batch touch
their state. Each batch writes the present state of its households to its own
folder, which a repeated batch replaces. The daily counts take each household's
earliest arrival from there, also if it came in later than another. No watermark
drops late rows: a household received months after its interview counts on its
arrival day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from lares.functions.dates import utc_day
from lares.streaming.common import file_stream, read_batches, run_available, write_batch

ARRIVAL_SCHEMA = StructType([StructField("household_id", LongType()), StructField("region_code", LongType()),
                             StructField("received_at", TimestampType())])


def first_arrivals(households: DataFrame) -> DataFrame:
    """The earliest arrival of each household; of equal times the lowest region code, missing values last."""
    order = F.struct(F.col("received_at").isNull(), "received_at", F.col("region_code").isNull(), "region_code")
    first = households.groupBy("household_id").agg(F.min(order).alias("first"))
    return first.select("household_id", "first.region_code", "first.received_at")


def daily_counts(arrivals: DataFrame) -> DataFrame:
    """Households first received per region and UTC arrival day."""
    return arrivals.groupBy("region_code", utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("households"))


class ArrivalMonitor:
    """Runs the first-arrival stream from ``source`` into ``out``."""

    def __init__(self, spark: SparkSession, source: str, out: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.max_files = max_files_per_trigger

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.out}/arrivals/batch={batch_id}")

    def run(self) -> None:
        """Process every household file available now, resuming from the checkpoint."""
        stream = file_stream(self.spark, self.source, ARRIVAL_SCHEMA, self.max_files)
        query = (first_arrivals(stream).writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", f"{self.out}/_checkpoint")
                 .outputMode("update").trigger(availableNow=True).start())
        run_available(query)

    def counts(self) -> DataFrame:
        arrivals = read_batches(self.spark, f"{self.out}/arrivals", ARRIVAL_SCHEMA)
        return daily_counts(first_arrivals(arrivals))

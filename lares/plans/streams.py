"""The streaming and incremental jobs run to completion over a data folder.

Each query runs its job over every file available now, into a fresh folder
under the session's shared scratch storage, and returns the job's output
table. Running the job again on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.session import scratch_path
from lares.sources.tables import read_table
from lares.streaming.arrivals import ArrivalMonitor
from lares.streaming.common import table_glob
from lares.streaming.live_demand import LiveDemand
from lares.streaming.person_ingest import PersonLineIngest
from lares.streaming.upsert import HouseholdUpserts

# Arrival batch boundaries of the household upsert: the first day of each
# fieldwork month (UTC); rows after the last boundary form the final batch.
MONTH_BOUNDARIES = ("2018-04-01 00:00:00", "2018-05-01 00:00:00", "2018-06-01 00:00:00",
                    "2018-07-01 00:00:00", "2018-08-01 00:00:00", "2018-09-01 00:00:00",
                    "2018-10-01 00:00:00", "2018-11-01 00:00:00", "2018-12-01 00:00:00",
                    "2019-01-01 00:00:00")


STREAMING_ARRIVAL_COUNTS_SQL = """
SELECT region_code, CAST(received_at AS DATE) AS day, count(*) AS households
FROM (SELECT household_id, region_code, received_at FROM households
      QUALIFY row_number() OVER (PARTITION BY household_id
                                 ORDER BY received_at, region_code NULLS LAST) = 1)
GROUP BY ALL
"""


def streaming_person_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records ingested from the line table as a stream (exactly once)."""
    job = PersonLineIngest(spark, table_glob(data_dir, "person_lines"),
                           scratch_path(spark, "person-ingest"))
    job.run()
    return job.records()


def streaming_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households first received per region and arrival day, from the household stream."""
    job = ArrivalMonitor(spark, table_glob(data_dir, "households"),
                         scratch_path(spark, "arrivals"))
    job.run()
    return job.counts()


def streaming_housing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing demand recomputed as person and household rows stream in; the final version."""
    schemas = {k: read_table(spark, data_dir, k).schema for k in ("persons", "households")}
    sources = {k: table_glob(data_dir, k) for k in schemas}
    job = LiveDemand(spark, data_dir, sources, scratch_path(spark, "live-demand"), schemas)
    job.run()
    return job.demand()


def incremental_household_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household deliveries merged in monthly arrival batches; the merged, validated table."""
    job = HouseholdUpserts(spark, scratch_path(spark, "household-upserts"))
    job.merge(read_table(spark, data_dir, "households"), MONTH_BOUNDARIES)
    return job.current().households

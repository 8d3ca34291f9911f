"""Merging household deliveries into a keyed household table, batch by batch.

Deliveries are taken in arrival batches (``received_at`` up to each boundary).
Each batch is written once as a delta of the table and recorded in a commit
log with its last arrival time; a restart skips committed batches and a
replayed batch overwrites its own delta. Deliveries that came after their batch
was committed are told by their rows and make a further batch. The current table is read by merging
the deltas: per household the row with the latest ``received_at`` wins (an
older or equal arrival never replaces a newer one), then rows are validated
as in the household loader. :meth:`HouseholdUpserts.compact` rewrites the
merged state as a new base so reads stay bounded as deltas accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.sources.households import HOUSEHOLD_COLUMNS, HouseholdLoad, latest_per_household, \
    load_households

COMMIT_SCHEMA = "batch int, last_received_at timestamp"


class HouseholdUpserts:
    """A household table under ``root`` kept as a base plus committed deltas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def committed_batches(self) -> set[int]:
        """Numbers of committed batches (a small log, one row per batch)."""
        return {r["batch"] for r in self.commits().select("batch").collect()}

    def merge_batch(self, batch_no: int, rows: DataFrame) -> None:
        """Write one arrival batch as a delta and commit it."""
        delta = rows.select(*HOUSEHOLD_COLUMNS)
        delta.write.mode("overwrite").parquet(f"{self.root}/deltas/batch={batch_no}")
        last = delta.agg(F.max("received_at").alias("last_received_at")).select(
            F.lit(batch_no).alias("batch"), "last_received_at")
        last.write.mode("overwrite").json(f"{self.root}/_commits/batch={batch_no}")

    def merge(self, raw: DataFrame, boundaries: Sequence[str]) -> None:
        """Merge ``raw`` deliveries in batches cut at ``boundaries`` (timestamps, ascending).

        The last batch takes every row after the last boundary, the first also
        those without a time. Committed batches are skipped, so the call can be
        repeated after a stop. Rows that no batch holds by then, whatever their
        arrival time, are merged as one more batch.
        """
        done = self.committed_batches()
        edges = [None, *boundaries, None]
        for i in range(len(edges) - 1):
            if i in done:
                continue
            lo, hi = edges[i], edges[i + 1]
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("received_at") > F.to_timestamp(F.lit(lo)))
            if hi is not None:
                cond = cond & (F.col("received_at") <= F.to_timestamp(F.lit(hi)))
            if lo is None:
                cond = cond | F.col("received_at").isNull()
            self.merge_batch(i, raw.where(cond))
        if done:
            self._merge_later_rows(raw)

    def _merge_later_rows(self, raw: DataFrame) -> None:
        """Merge the rows of ``raw`` that are in no committed batch."""
        done = self.committed_batches()
        merged = self.spark.read.parquet(f"{self.root}/deltas").where(F.col("batch").isin(*done))
        later = raw.select(*HOUSEHOLD_COLUMNS).exceptAll(merged.select(*HOUSEHOLD_COLUMNS)).persist()
        if later.count():
            self.merge_batch(max(done) + 1, later)
        later.unpersist()

    def _compacted_upto(self) -> int | None:
        """Highest batch folded into a base table, from the compaction log."""
        try:
            log = self.spark.read.schema("upto int").json(f"{self.root}/_compactions")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        return log.agg(F.max("upto")).first()[0]

    def _merged_input(self) -> DataFrame:
        """Latest base (if any) plus the committed deltas not folded into it."""
        commits = self.commits().select("batch")
        deltas = self.spark.read.parquet(f"{self.root}/deltas").join(commits, "batch", "left_semi")
        upto = self._compacted_upto()
        if upto is None:
            return deltas.drop("batch")
        base = self.spark.read.parquet(f"{self.root}/base/upto={upto}")
        return base.select(*HOUSEHOLD_COLUMNS).unionByName(
            deltas.where(F.col("batch") > upto).drop("batch").select(*HOUSEHOLD_COLUMNS))

    def current(self) -> HouseholdLoad:
        """The merged table: latest row per household, validated, with rejects."""
        return load_households(self._merged_input())

    def compact(self) -> None:
        """Fold every committed delta into a new base table, so reads stay bounded."""
        upto = self.commits().agg(F.max("batch")).first()[0]
        if upto is None:
            return
        merged = latest_per_household(self._merged_input())
        merged.write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")
        self.spark.createDataFrame([(int(upto),)], "upto int").write.mode("overwrite").json(
            f"{self.root}/_compactions/upto={upto}")

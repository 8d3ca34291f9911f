"""Housing demand kept current while person and household records arrive.

Persons and households arrive as two streams, in any order relative to each
other: a person may come before its household, and a household may be
delivered again with other values. Both streams are merged into one, so a
single checkpoint orders them.

The demand table follows from two small tables: base-weight sums per
post-stratum and cell, and the number of households per population control. Each
micro-batch stores its rows, takes what its households gave to these tables
before out of them, and adds what they give now. Other households are neither
joined nor summed again: their stored rows are only passed over by a join on
the batch's household ids. Person counts beside each sum tell when a cell has
become empty, whatever rounding leaves of its sum.

Everything of batch ``N`` is written to folders ``.../batch=N``, from those of
``N - 1``; a batch that is repeated after a stop replaces its own folders.
Prices and region names must stay the same as long as a folder is in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lares.plans.survey import SurveyAnalysis, calibrated_cells, stratum_cell, weighed_classes
from lares.streaming.common import file_stream, latest_batch, read_batches, run_available, write_batch

KINDS = ("persons", "households")
CELL_KEYS = ("post_stratum", "region_code", "income_band", "age_band", "_universe")
CONTROL_KEYS = ("post_stratum", "population")


class LiveDemand:
    """Streams ``persons`` and ``households`` from their sources into ``out``."""

    def __init__(self, spark: SparkSession, data_dir: str, sources: dict[str, str], out: str,
                 schemas: dict[str, StructType], max_files_per_trigger: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.sources = sources
        self.schemas = schemas
        self.out = out.rstrip("/")
        self.max_files = max_files_per_trigger

    def analysis(self, tables: dict[str, DataFrame]) -> SurveyAnalysis:
        return SurveyAnalysis(self.spark, self.data_dir, tables=tables)

    def rows_of_households(self, batch_id: int) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        """Stored rows of the batch's households: those of earlier batches, and all."""
        new = {k: self.spark.read.schema(self.schemas[k]).parquet(f"{self.out}/{k}/batch={batch_id}")
               for k in KINDS}
        ids = new["persons"].select("household_id").union(new["households"].select("household_id")).distinct()
        old = {}
        for kind in KINDS:
            stored = self.spark.read.schema(self.schemas[kind]).option("basePath", f"{self.out}/{kind}") \
                .parquet(f"{self.out}/{kind}").where(F.col("batch") < batch_id).drop("batch")
            old[kind] = stored.join(ids, "household_id", "left_semi").select(stored.columns)
        return old, {k: old[k].unionByName(new[k]) for k in KINDS}

    def update(self, name: str, batch_id: int, keys: tuple[str, ...], changes: list[DataFrame]) -> DataFrame:
        """Add ``changes`` to the table that the batch before left, and drop what no row stands for any more."""
        if batch_id > 0:
            changes = [self.spark.read.parquet(f"{self.out}/{name}/batch={batch_id - 1}"), *changes]
        rows = changes[0]
        for more in changes[1:]:
            rows = rows.unionByName(more)
        total = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])
        write_batch(total.where("n_all > 0").coalesce(1), f"{self.out}/{name}/batch={batch_id}")
        return self.spark.read.parquet(f"{self.out}/{name}/batch={batch_id}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        for kind in KINDS:
            write_batch(batch.where(F.col("kind") == kind).select(f"{kind}.*"), f"{self.out}/{kind}/batch={batch_id}")
        before, after = map(self.analysis, self.rows_of_households(batch_id))
        signed = [(after, 1), (before, -1)] if batch_id > 0 else [(after, 1)]
        sums = self.update("sums", batch_id, CELL_KEYS, [weight_sums(a, sign) for a, sign in signed])
        held = self.update("controls", batch_id, CONTROL_KEYS, [
            a.frame.groupBy(*CONTROL_KEYS).agg((F.count(F.lit(1)) * sign).alias("n_all")) for a, sign in signed])
        known = sums.select(*CELL_KEYS, *[F.when(F.col(f"n{name}") > 0, F.col(name)).alias(name)
                                          for name in weighed_classes()])
        controls = held.groupBy("post_stratum").agg(F.max("population").alias("control"))
        demand = after.demand_of(calibrated_cells(known, controls, []))
        write_batch(demand.coalesce(1), f"{self.out}/demand/batch={batch_id}")

    def run(self) -> None:
        """Consume every file available now on both streams, resuming from the checkpoint."""
        tagged = None
        for kind in KINDS:
            s = file_stream(self.spark, self.sources[kind], self.schemas[kind], self.max_files)
            s = s.select(F.lit(kind).alias("kind"), F.struct(*s.columns).alias(kind))
            tagged = s if tagged is None else tagged.unionByName(s, allowMissingColumns=True)
        query = (tagged.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", f"{self.out}/_checkpoint")
                 .trigger(availableNow=True).start())
        run_available(query)

    def accumulated(self, kind: str) -> DataFrame:
        """All rows received so far."""
        return read_batches(self.spark, f"{self.out}/{kind}", self.schemas[kind])

    def demand(self) -> DataFrame:
        """The current demand table (the latest version written)."""
        return latest_batch(self.spark, f"{self.out}/demand")


def weight_sums(analysis: SurveyAnalysis, sign: int) -> DataFrame:
    """Base-weight sums and person counts per post-stratum and cell, to be added (1) or taken out (-1)."""
    sums = []
    for name, member in weighed_classes().items():
        sums += [F.coalesce(F.sum(F.when(member, F.col("base_weight") * sign)), F.lit(0.0)).alias(name),
                 (F.count(F.when(member, F.lit(1))) * sign).alias(f"n{name}")]
    return analysis.priced.groupBy(*stratum_cell()).agg(*sums)

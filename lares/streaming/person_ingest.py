"""Continuous ingest of raw person lines with exactly-once output.

Lines arrive in micro-batches; a file's lines may span batches, its header
arriving no later than its records. Each batch:

1. appends the header lines it holds to the ``headers`` table;
2. parses its record lines (plus lines held back earlier) against all headers
   seen so far, writing typed records and rejects;
3. holds back lines whose file header has not arrived yet.

Every output of batch ``N`` goes to folders ``.../batch=N`` written in
overwrite mode, and the stream's checkpoint fixes which input belongs to
batch ``N``, so a restart replays at most the last batch and replaces its
output: no line is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lares.sources.person_lines import PERSON_LINE_FIELDS, file_headers, parse_person_lines
from lares.streaming.common import file_stream, read_batches, run_available, write_batch

LINE_SCHEMA = StructType([StructField("file_name", StringType()),
                          StructField("line_no", LongType()),
                          StructField("line", StringType())])
HEADER_SCHEMA = StructType([StructField("file_name", StringType()),
                            StructField("_names", ArrayType(StringType()))])
RECORD_SCHEMA = StructType([StructField("file_name", StringType()),
                            StructField("line_no", LongType())] +
                           [StructField(f, LongType()) for f in PERSON_LINE_FIELDS])
REJECT_SCHEMA = StructType([StructField("file_name", StringType()),
                            StructField("line_no", LongType()),
                            StructField("reason", StringType()),
                            StructField("line", StringType())])


class PersonLineIngest:
    """Streaming ingest of person lines from ``source`` into ``out``."""

    def __init__(self, spark: SparkSession, source: str, out: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.out = out.rstrip("/")
        self.max_files = max_files_per_trigger

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(file_headers(batch), f"{self.path('headers')}/batch={batch_id}")
        headers = read_batches(spark, self.path("headers"), HEADER_SCHEMA)
        held = read_batches(spark, f"{self.path('held')}/batch={batch_id - 1}", LINE_SCHEMA) \
            if batch_id > 0 else spark.createDataFrame([], LINE_SCHEMA)
        lines = batch.where(F.col("line_no") != 1).unionByName(held)
        known = lines.join(headers.select("file_name"), "file_name", "left_semi")
        waiting = lines.join(headers.select("file_name"), "file_name", "left_anti")
        parsed = parse_person_lines(known, headers)
        write_batch(parsed.records, f"{self.path('records')}/batch={batch_id}")
        write_batch(parsed.rejects, f"{self.path('rejects')}/batch={batch_id}")
        write_batch(waiting, f"{self.path('held')}/batch={batch_id}")

    def run(self) -> None:
        """Process every file available now, resuming from the checkpoint."""
        stream = file_stream(self.spark, self.source, LINE_SCHEMA, self.max_files)
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.path("_checkpoint"))
                 .trigger(availableNow=True).start())
        run_available(query)

    def records(self) -> DataFrame:
        return read_batches(self.spark, self.path("records"), RECORD_SCHEMA)

    def rejects(self) -> DataFrame:
        return read_batches(self.spark, self.path("rejects"), REJECT_SCHEMA)

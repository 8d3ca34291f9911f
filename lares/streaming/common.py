"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_glob(data_dir: str, name: str) -> str:
    """Path pattern matching the one file ``<data_dir>/<name>.parquet``.

    A file stream source watches a directory or a pattern, not a single file;
    the one-character class makes the file name a pattern.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or pattern) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed batch folders ``<path>/batch=N`` as one table (without ``batch``)."""
    cols = [f.name for f in schema.fields]
    try:
        return spark.read.parquet(path).select(*cols)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(query) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest-numbered batch folder under ``path``."""
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch").alias("batch"))
    return df.join(last, "batch", "left_semi").drop("batch")

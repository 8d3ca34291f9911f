"""Result tables that are published together or not at all.

Each table is written to a folder of its own and then noted. Once all are there, one list is written that names them; readers
go by this list alone. A run that stopped can be started again with the same folder: tables that
were finished are kept, and what was left half written is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lares.session import scratch_path

WRITTEN, PUBLISHED = "_lists/written", "_lists/published"


def _names(spark: SparkSession, path: str) -> dict[str, str]:
    try:
        return {r["name"]: r["place"] for r in spark.read.schema("name string, place string").json(path).collect()}
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _note(spark: SparkSession, path: str, names: Mapping[str, str]) -> None:
    spark.createDataFrame(list(names.items()), "name string, place string").coalesce(1).write.mode("append").json(path)


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame],
            writers: Mapping[str, Callable[[DataFrame, str], None]] | None = None) -> dict[str, str]:
    """Write all ``tables`` under ``folder`` and publish them; returns each one's path.

    Tables are Parquet files unless ``writers`` has another way to write one. A folder is published once: later calls
    change nothing in it.
    """
    places = _names(spark, f"{folder}/{PUBLISHED}")
    if not places:
        places = _names(spark, f"{folder}/{WRITTEN}")
        for name in [n for n in tables if n not in places]:
            place = f"{name}-{uuid.uuid4().hex}"
            write = (writers or {}).get(name, lambda df, path: df.write.parquet(path))
            write(tables[name], f"{folder}/{place}")
            _note(spark, f"{folder}/{WRITTEN}", {name: place})
            places[name] = place
        _note(spark, f"{folder}/{PUBLISHED}", places)
    return {name: f"{folder}/{place}" for name, place in places.items()}


def published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a published folder; fails if the folder isn't published or doesn't hold it."""
    places = _names(spark, f"{folder}/{PUBLISHED}")
    if name not in places:
        raise FileNotFoundError(f"{name} is not published in {folder}")
    return spark.read.parquet(f"{folder}/{places[name]}")


def published(spark: SparkSession, folder: str | None, tables: Mapping[str, DataFrame],
              writers: Mapping[str, Callable[[DataFrame, str], None]] | None = None) -> DataFrame:
    """Publish ``tables`` and read the first one back; without a ``folder``, in a new one of the shared scratch folder."""
    first = next(iter(tables))
    path = publish(spark, folder or scratch_path(spark, first), tables, writers)[first]
    return spark.read.schema(tables[first].schema).parquet(path)

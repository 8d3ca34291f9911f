"""Intermediate tables in the shared folder, and bounded samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch storage and read it from there.

    Later steps then start from files that every executor sees: they do not compute the
    rows again, and a lost executor costs only its own tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_texts(docs: DataFrame, label: str, limit: int, usable: Column | None = None,
                   labels: DataFrame | None = None) -> DataFrame:
    """(doc_id, text, ``label``) of at most ``limit`` labelled documents, the same on every run.

    ``label`` is a column of ``docs``, or of ``labels`` by ``doc_id``; ``usable`` says which of these
    rows may be learned from. The rows with the smallest hashes of their id are taken, so the
    sample is spread over the whole corpus. A repeated id counts once; rows with a null id, label
    or text are left out.
    """
    rows = (docs if labels is None else labels).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        rows = rows.where(usable)
    chosen = (rows.groupBy("doc_id").agg(F.max(label).alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    # At most `limit` ids, a bound that the caller sets.
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

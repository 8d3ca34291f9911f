"""Corpus jobs over the tables of a data folder, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.llm import (benchmark_overlap, html_text, jaccard_join, language, line_labels,
                       packing, quality_model, sharding, source_divergence, token_counts, toxicity)
from lares.sources.tables import read_table


def fold(parts: int) -> Column:
    """The part of the corpus that a document is dealt to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_filter(docs, fold(4) != 2)
    return _with_fold(language.identify_language(docs, model), fold(4) == 2)


def _with_fold(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         *[c for c in scored.columns if c != "doc_id"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, by its id alone, and its shard once there are 25."""
    tree = sharding.even_tree(regions=2, racks=3, shards=4)
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), tree,
                                      sharding.with_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(docs, read_table(spark, data_dir, "labels"), fold(5) != 0)
    return _with_fold(quality_model.score_quality(docs, model), fold(5) == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    index = toxicity.fit_examples(docs, read_table(spark, data_dir, "labels"), fold(5) != 0)
    return _with_fold(toxicity.score_toxicity(docs, index), fold(5) == 0)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's words, signs and repeats, and whether its lines are mostly content."""
    docs = read_table(spark, data_dir, "documents")
    model = line_labels.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return line_labels.judge_lines(docs, model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under links of 85 percent shared four-word shingles."""
    return jaccard_join.link_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    return benchmark_overlap.benchmark_overlap(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use is from each other source's of its language, and its most typical words."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))

"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. All but the
last return rows of ``documents`` with their columns unchanged; the last returns pieces of training
sequences. A row without a ``doc_id`` can't be told from others and is passed on by the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lares.llm.benchmark_overlap import benchmark_overlap
from lares.llm.jaccard_join import link_documents
from lares.llm.line_labels import fit_line_model, judge_lines
from lares.llm.packing import pack_documents
from lares.llm.tables import saved
from lares.llm.toxicity import fit_examples, score_toxicity
from lares.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``rejected``; the ids are written first, so that Spark knows their size."""
    return docs.join(saved(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti") \
        .select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled examples don't show to be toxic."""
    examples = fit_examples(docs, read_table(spark, data_dir, "labels"))
    return without(docs, score_toxicity(docs, examples).where("predicted = 1"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of 50 words or more that are mostly content and don't repeat themselves."""
    model = fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return without(docs, judge_lines(docs, model).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that near copies link.

    Near copies share 80 percent of their five-word shingles. A row delivered twice stays once.
    """
    first = without(docs, link_documents(docs, size=5, percent=80).where("doc_id != component_id"))
    twice = saved(first.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "twice")
    return first.join(twice, "doc_id", "left_anti").unionByName(
        first.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, benchmark_overlap(docs, read_table(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

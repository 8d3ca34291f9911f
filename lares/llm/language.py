"""Language identification with Bloom filters that hold a bit for each language.

All languages share one table of bit masks, with one more row of masks for every 64 languages. An n-gram's hashes pick some of its masks, and the
bits that are set in all of them name the languages whose n-grams include it: one
lookup answers for every language. A text gets, for each language, the share of its n-grams that are
found, less what false positives alone would give; the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.llm.tables import labelled_texts
from lares.llm.words import IN_LETTERS, LOWER, U64, Chunk, mix, text_chunks

#: Bytes of an n-gram. Short texts are also judged by short ones, which say less.
N, SHORT_N = 5, 3
#: Bytes up to which a text is short.
SHORT = 40
LETTER = regex.compile(r"\p{L}")
BLANK = 32
#: Letters as they are counted: lower case, all else a blank.
FOLD = np.where(IN_LETTERS, LOWER, BLANK).astype(np.uint8)
UNKNOWN = "und"
#: Languages in a row of masks.
ROW = 64
#: Documents that a language is learned from at least, if it has so many.
LEAST_TEXTS = 100


class LanguageFilter(NamedTuple):
    languages: list[str]
    masks: np.ndarray
    hashes: int
    false_positives: np.ndarray  # the chance for each language


def grams(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, and where each text's begin (with the end of the last).

    A blank stands before and after each text. Windows with more than one blank don't count, but for single words.
    """
    length = np.diff(chunk.bounds)
    row = np.repeat(np.arange(len(length)), length)
    folded = np.full(len(row) + 2 * len(length), BLANK, np.uint8)
    folded[np.arange(len(row)) + 2 * row + 1] = FOLD[chunk.data]
    bounds = chunk.bounds + 2 * np.arange(len(chunk.bounds))
    m = max(0, len(folded) - size + 1)
    value, blanks = np.full(m, size, U64), np.zeros(m, np.uint8)
    for k in range(size):
        part = folded[k:k + m]
        value = value << U64(8) | part
        blanks += part == BLANK
    counts = (blanks <= 1) | (blanks == 2) & (folded[:m] == BLANK) & (folded[size - 1:size - 1 + m] == BLANK)
    # Windows that reach into the next text.
    for back in range(1, size):
        at = bounds[1:-1] - back
        counts[at[(at >= 0) & (at < m)]] = False
    return value[counts], np.concatenate([[0], np.cumsum(counts)])[np.minimum(bounds, m)]


def places(value: np.ndarray, hashes: int, size: int) -> Iterator[np.ndarray]:
    """The table's places of each n-gram, one array for each hash; ``size`` is a power of two."""
    h = mix(value)
    step = (h >> U64(32)) | U64(1)
    for k in range(hashes):
        yield ((h + U64(k) * step) & U64(size - 1)).astype(np.int64)


def texts_by_language(docs: DataFrame, usable: Column | None, sample: int) -> DataFrame:
    """(doc_id, text, lang) of about ``sample`` documents, with an equal number for each language that has so many.

    A rare language gives all its documents. With very many languages the sample grows to ``LEAST_TEXTS`` for each.
    """
    rows = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    if usable is not None:
        rows = rows.where(usable)
    rows = rows.select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n")).collect()  # one row for each language
    if not sizes:
        return rows
    each = max(LEAST_TEXTS, sample // len(sizes))
    chances = docs.sparkSession.createDataFrame([(r["lang"], each / max(r["n"], 1)) for r in sizes],
                                                f"lang {docs.schema['lang'].dataType.simpleString()}, chance double")
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return labelled_texts(rows.join(F.broadcast(chances), "lang"), "lang", 2 * each * len(sizes), place <= F.col("chance"))


def fit_language_filter(docs: DataFrame, usable: Column | None = None, sample: int = 20_000,
                        per_language: int = 50_000, bits: int = 20, hashes: int = 3) -> LanguageFilter:
    """Learn every language from the texts and ``lang`` values of about ``sample`` documents.

    Spark counts the n-grams. The ``per_language`` most frequent of each language are kept, unless
    another language uses them over four times as often.
    """
    texts = texts_by_language(docs, usable, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                for size, chunk in ((n, c) for n in (N, SHORT_N) for c in text_chunks(batch.column(0).filter(pa.array(langs == lang)))):
                    gram, n = np.unique(grams(chunk, size)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    counted = texts.select("text", F.col("lang").cast("string")).mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = counted.persist()
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    top = [counted.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(per_language).select("gram", "n")
           .toPandas().assign(lang=np.int32(k)) for k, lang in enumerate(languages)]
    counted.unpersist()
    masks = np.zeros((max(1, -(-len(languages) // ROW)), 1 << bits), U64)
    if top:
        found = pd.concat(top, ignore_index=True)
        found["rate"] = found["n"] / np.array([totals[lang] for lang in languages])[found["lang"]]
        found = found[found["rate"] * 4 >= found.groupby("gram")["rate"].transform("max")]
        for k in range(len(languages)):
            gram = found.loc[found["lang"] == k, "gram"].to_numpy().astype(U64)
            for at in places(gram, hashes, masks.shape[1]):
                masks[k // ROW, at] |= U64(1 << k % ROW)
    filled = np.array([np.mean(masks[k // ROW] >> U64(k % ROW) & U64(1)) for k in range(len(languages))])
    kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= 8 * t().itemsize), U64)
    return LanguageFilter(languages, masks.astype(kind), hashes, filled**hashes)


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, over its whole text.

    ``lang_pred`` is a learned language, or ``und`` if the text is null or has no letter. ``score``
    is the winner's part of all languages' corrected shares; it is 0 for ``und``, and for a text
    of which nothing is known, which gets the first language. The model is broadcast: its size
    is fixed by its number of bits and of languages. Repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, masks, hashes, by_chance = shared.value
        for batch in batches:
            found, total = np.zeros((batch.num_rows, len(languages)), np.int64), np.zeros(batch.num_rows, np.int64)
            texts = batch.column(1)
            every = np.arange(batch.num_rows)
            short = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) <= SHORT)
            for size, own in ((N, every), (SHORT_N, short)):
                for chunk in text_chunks(texts.take(pa.array(own))):
                    value, ends = grams(chunk, size)
                    mask = None
                    for at in places(value, hashes, masks.shape[1]):
                        mask = masks[:, at] if mask is None else mask & masks[:, at]
                    text = own[chunk.first:chunk.first + len(ends) - 1]
                    total[text] += np.diff(ends)
                    for k in range(len(languages)):
                        seen = np.concatenate([[0], np.cumsum(
                            mask[k // ROW] >> mask.dtype.type(k % ROW) & mask.dtype.type(1), dtype=np.int64)])
                        found[text, k] += np.diff(seen[ends])
            shares = np.maximum(0, found / np.maximum(total, 1)[:, None] - by_chance) / (1 - by_chance)
            known = np.array([bool(LETTER.search(t.as_py() or "")) for t in batch.column(1)], bool)
            if not languages:
                known[:] = False
                shares = np.zeros((batch.num_rows, 1))
            best = shares.argmax(1)
            score = np.where(known, shares.max(1) / np.maximum(shares.sum(1), 1e-12), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")

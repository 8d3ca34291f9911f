"""Toxicity by the nearest labelled examples under TF-IDF cosine similarity.

All words of all examples are indexed. A word also weighs by its evidence: how surprising its share of toxic examples
would be if it had nothing to do with the label. So the examples near a text are those that are alike in what may
make it toxic, and not in topic. The examples' vectors lie in an inverted index whose postings are
cut into blocks of examples, with the largest weight of each word in each block. A search adds
these up to bounds, visits the blocks from the highest bound down, and stops when no block left can hold
a nearer example: its result is exact. Neighbours vote by similarity, the vote alone is turned
into a probability, and the neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.llm.calibration import fit_logistic, logistic
from lares.llm.tables import labelled_texts
from lares.llm.words import IN_LETTERS, LOWER, U64, Chunk, find_words, span_hashes, text_chunks

BLOCK = 256
NEIGHBOURS = 15
#: Blocks that a search looks at before it rules out others.
FIRST = 3


class Examples(NamedTuple):
    """Vectors of the examples by term: term ``t`` is in ``texts[t]`` of them, whose ``numbers`` and ``weights`` follow in order."""

    terms: np.ndarray
    idf: np.ndarray
    texts: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    scale: np.ndarray


class Blocks(NamedTuple):
    """Where the postings of each term and block begin, term by term, and their largest weights.

    This is larger than the vectors, so each task makes it from them.
    """

    starts: np.ndarray
    highest: np.ndarray


def word_counts(chunk: Chunk, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, occurrences) of each text's words, by text.

    A term is a word's hash, or with ``terms`` (sorted hashes) its place there; other words are left out.
    """
    words = find_words(chunk, IN_LETTERS)
    term, row = span_hashes(chunk.data, words.begin, words.end, LOWER), words.row
    if terms is not None:
        at = np.minimum(np.searchsorted(terms, term), max(0, len(terms) - 1))
        known = terms[at] == term if len(terms) else np.zeros(len(term), bool)
        term, row = at[known], row[known]
    order = np.lexsort((term, row))
    term, row = term[order], row[order]
    new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (row[1:] != row[:-1])])[:len(term)])
    return row[new], term[new], np.diff(np.append(new, len(term)))


def unit_vectors(row: np.ndarray, term: np.ndarray, times: np.ndarray, idf: np.ndarray, n: int) -> np.ndarray:
    """TF-IDF weights of each text's terms, of length 1 for each text."""
    weight = (1 + np.log(times)) * idf[term]
    return weight / np.sqrt(np.bincount(row, weights=weight**2, minlength=n))[row]


def evidence(toxic: np.ndarray, texts: np.ndarray, rate: float) -> np.ndarray:
    """For words in ``texts`` examples, ``toxic`` of them toxic: minus the log of a bound (Chernoff's) on the chance of that."""
    own = toxic / texts
    with np.errstate(divide="ignore", invalid="ignore"):
        return texts * (np.where(own > 0, own * np.log(own / rate), 0)
                        + np.where(own < 1, (1 - own) * np.log((1 - own) / (1 - rate)), 0))


def build_examples(ids: np.ndarray, toxic: np.ndarray, row: np.ndarray, word: np.ndarray,
                   times: np.ndarray) -> Examples:
    """Weigh the words and index the examples that have any."""
    n = len(ids)
    terms, term = np.unique(word, return_inverse=True)
    df = np.bincount(term, minlength=len(terms)).astype(float)
    rate = np.clip(toxic.sum() / max(n, 1), 1e-9, 1 - 1e-9)
    shown = evidence(np.bincount(term, weights=toxic[row], minlength=len(terms)), df, rate)
    idf = np.log((n + 1) / df) * (shown + 1e-6)
    weight = unit_vectors(row, term, times, idf, n)
    # Examples with the same leading term lie in the same blocks, which keeps the bounds tight.
    lead = np.full(n, len(terms))
    by_weight = np.lexsort((weight, row))
    lead[row[by_weight]] = term[by_weight]
    kept = np.flatnonzero(np.bincount(row, minlength=n) > 0)
    kept = kept[np.lexsort((ids[kept], lead[kept]))]
    number = np.zeros(n, np.int64)
    number[kept] = np.arange(len(kept))
    number = number[row]
    order = np.lexsort((number, term))
    return Examples(terms, idf, df.astype(np.int32), number[order].astype(np.int32), weight[order], toxic[kept], ids[kept], np.zeros(2))


def make_blocks(index: Examples) -> Blocks:
    blocks = -(-len(index.ids) // BLOCK)
    cell = np.repeat(np.arange(len(index.terms)) * blocks, index.texts) + index.numbers // BLOCK
    starts = np.zeros(len(index.terms) * blocks + 1, np.int32)
    np.cumsum(np.bincount(cell, minlength=len(starts) - 1), out=starts[1:])
    highest = np.zeros(len(starts) - 1, np.float32)
    np.maximum.at(highest, cell, np.nextafter(index.weights.astype(np.float32), np.float32(2)))
    return Blocks(starts, highest.reshape(len(index.terms), blocks))


def nearest(index: Examples, made: Blocks, term: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The examples nearest to a vector, with their similarities, nearest first; ``but`` is passed over.

    Examples that share no term are no neighbours. Of equally near ones the first in the index win.
    """
    bounds = weight @ made.highest[term]
    first = term[:, None] * made.highest.shape[1]
    found, near = np.zeros(0, np.int64), np.zeros(0)
    order = np.argsort(-bounds, kind="stable")
    order = order[bounds[order] > 0]
    # The most promising blocks first; they settle which of the others can hold a nearer example.
    for blocks in (order[:FIRST], order[FIRST:]):
        if len(near) == NEIGHBOURS:
            blocks = blocks[bounds[blocks] + 1e-5 >= near[-1]]
        low = made.starts[first + blocks]
        size = made.starts[first + blocks + 1] - low
        owner = np.repeat(weight, size.sum(1))
        low, size = low.ravel(), size.ravel()
        place = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        sums = np.bincount(index.numbers[place], weights=owner * index.weights[place], minlength=len(index.ids))
        number = np.flatnonzero(sums)
        number = number[number != but]
        found, near = np.concatenate([found, number]), np.concatenate([near, np.round(sums[number], 9)])
        if len(near) > NEIGHBOURS:
            last = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS]
            found, near = found[near >= last], near[near >= last]
        best = np.lexsort((found, -near))[:NEIGHBOURS]
        found, near = found[best], near[best]
    return found, near


def vote(index: Examples, found: np.ndarray, near: np.ndarray) -> float:
    """The toxic part of the neighbours' votes, weighted by similarity."""
    total = near.sum()
    return float(near @ index.toxic[found] / total) if total else 0.0


def fit_examples(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                 sample: int = 4000) -> Examples:
    """Index at most ``sample`` labelled documents (``labels.toxic``, 1 is toxic), half of them toxic if there are so many.

    The bounded sample is indexed in one task, which also lets every example be judged by the
    others to turn votes into probabilities. These are set to the share of toxic ones among all labels.
    """
    usable = F.lit(True) if usable is None else usable
    texts = labelled_texts(docs, "toxic", sample // 2, usable & F.col("toxic").eqNullSafe(1), labels).unionByName(
        labelled_texts(docs, "toxic", sample - sample // 2, usable & F.col("toxic").eqNullSafe(0), labels))
    n_labels, n_toxic = labels.where(usable & F.col("toxic").isNotNull()).agg(F.count("*"), F.sum("toxic")).first()
    fields = Examples._fields

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, toxic, parts, n = [], [], [], 0
        for batch in batches:
            ids += batch.column(0).to_pylist()
            toxic += batch.column(2).to_pylist()
            for chunk in text_chunks(batch.column(1)):
                row, word, times = word_counts(chunk)
                parts.append((row + n + chunk.first, word, times.astype(np.int32)))
            n += batch.num_rows
        row, word, times = (np.concatenate(x) for x in zip(*parts))
        ids, toxic = np.array(ids), np.array(toxic, float)
        index = build_examples(ids, toxic, row, word, times)
        made, owner = make_blocks(index), index.numbers
        term = np.repeat(np.arange(len(index.terms)), index.texts)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(index.ids) + 1))
        raw = []
        for k in range(len(index.ids)):
            own = order[ends[k]:ends[k + 1]]
            raw.append(vote(index, *nearest(index, made, term[own], index.weights[own], k)))
        rest = len(ids) - len(index.ids)
        x = np.array(raw + [0.0] * rest)
        y = np.concatenate([index.toxic, np.zeros(rest)])
        y[len(index.ids):][:int(toxic.sum() - index.toxic.sum())] = 1
        slope, constant = fit_logistic(x, y)
        odds = [(part + 0.5) / (whole - part + 0.5) for part, whole in ((n_toxic, n_labels), (toxic.sum(), len(toxic)))]
        index = index._replace(scale=np.array([slope, constant + np.log(odds[0] / odds[1])]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(fields)), pa.array([str(v.dtype) for v in index]), pa.array([v.shape for v in index], pa.list_(pa.int64())),
             pa.array([np.ascontiguousarray(v).tobytes() for v in index])], ["field", "kind", "shape", "data"])

    rows = texts.select(texts["doc_id"].cast("long"), "text", "toxic").repartition(1).sortWithinPartitions("doc_id").mapInArrow(
        fit, "field string, kind string, shape array<long>, data binary").collect()
    if not rows:
        none = np.zeros(0)
        return Examples(none.astype(U64), none, none.astype(int), none.astype(int), none, none, none.astype(int), np.zeros(2))
    return Examples(**{r["field"]: np.frombuffer(r["data"], r["kind"]).reshape(r["shape"]) for r in rows})


def score_toxicity(docs: DataFrame, index: Examples, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted, neighbours, similarities) of every document, over its whole text.

    ``score`` is the probability that the text is toxic, ``predicted`` is 1 from ``threshold`` on;
    ``neighbours`` are the ids of the nearest examples. A text without any of the index's words, a null or
    an empty one has no neighbours, so no vote for toxic. The index is broadcast; the
    size of the sample bounds it. Repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        made = make_blocks(index)
        for batch in batches:
            raw = np.zeros(batch.num_rows)
            neighbours, similarities = [[] for _ in raw], [[] for _ in raw]
            for chunk in text_chunks(batch.column(1)):
                row, term, times = word_counts(chunk, index.terms)
                weight = unit_vectors(row, term, times, index.idf, len(chunk.bounds) - 1)
                texts, first = np.unique(row, return_index=True)
                for text, low, high in zip(texts + chunk.first, first, np.append(first[1:], len(row))):
                    found, near = nearest(index, made, term[low:high], weight[low:high])
                    raw[text] = vote(index, found, near)
                    neighbours[text], similarities[text] = index.ids[found].tolist(), near.tolist()
            p = logistic(raw * index.scale[0] + index.scale[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32)),
                 pa.array(neighbours, pa.list_(pa.int64())), pa.array(similarities, pa.list_(pa.float64()))],
                ["doc_id", "score", "predicted", "neighbours", "similarities"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int, neighbours array<long>, similarities array<double>")

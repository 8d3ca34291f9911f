"""Text quality by a linear hinge-loss model over n-grams scaled by naive Bayes ratios.

A text is the set of its n-grams. Each n-gram's indicator is scaled by the logarithm of how
much more often it occurs in good than in bad texts, and a support vector machine is fitted to the
scaled indicators by dual coordinate descent. The margin is turned into a probability on
texts that the fit has not seen.

Two views of the words give the n-grams: the words themselves, and their shape, which is the kind of
letter, sign or digit that each of the last three bytes is. Shapes carry over to words that
were never seen, and so tell prose from tables, shouting and symbol noise. A word said twice or
three times in a row is an n-gram of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lares.llm.calibration import fit_logistic, logistic
from lares.llm.tables import labelled_texts
from lares.llm.words import LOWER, U64, Chunk, find_words, mix, span_hashes, text_chunks, window_hashes

BITS = 20
SHAPE = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
                  for b in range(256)], np.uint8)
#: N-grams in fewer learned texts than this have no weight.
LEAST_TEXTS = 4


class QualityModel(NamedTuple):
    weights: np.ndarray
    constant: float
    scale: np.ndarray


def text_ngrams(chunk: Chunk, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram number) of each different n-gram of each text, in order.

    With ``weights``, n-grams without a weight are left out.
    """
    words = find_words(chunk)
    kinds = [span_hashes(chunk.data, words.begin, words.end, LOWER)]
    tail = np.maximum(words.begin, words.end - 3)
    kinds.append(span_hashes(chunk.data, tail, words.end, SHAPE) ^ U64(1))
    grams, rows = [], []
    for kind, longest in zip(kinds, (2, 3)):
        for n in range(1, longest + 1):
            h, at = window_hashes(kind, words.row, n)
            grams.append(mix(h ^ U64(n)) >> U64(64 - BITS))
            rows.append(words.row[at])
    same = (kinds[0][1:] == kinds[0][:-1]) & (words.row[1:] == words.row[:-1])
    for n, found in enumerate((same, same[1:] & same[:-1])):
        found = np.flatnonzero(found)
        grams.append(np.full(len(found), n, U64))
        rows.append(words.row[found])
    gram, row = np.concatenate(grams).astype(np.int64), np.concatenate(rows)
    if weights is not None:
        used = weights[gram] != 0
        gram, row = gram[used], row[used]
    both = np.unique(row << BITS | gram)
    return both >> BITS, both & ((1 << BITS) - 1)


def hinge_weights(texts: list[np.ndarray], ratio: np.ndarray, good: np.ndarray, cost: float = 1.0,
                  rounds: int = 12) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss, one text's multiplier at a time."""
    w, constant = np.zeros(len(ratio)), 0.0
    sign = np.where(good, 1.0, -1.0)
    values = [ratio[t] for t in texts]
    norm = [v @ v + 1 + 0.5 / cost for v in values]
    alpha, draw = np.zeros(len(texts)), np.random.default_rng(0)
    for _ in range(rounds):
        for i in draw.permutation(len(texts)):
            margin = sign[i] * (w[texts[i]] @ values[i] + constant)
            new = max(0.0, alpha[i] - (margin - 1 + alpha[i] * 0.5 / cost) / norm[i])
            if change := (new - alpha[i]) * sign[i]:
                w[texts[i]] += change * values[i]
                constant += change
                alpha[i] = new
    return w * ratio, constant


def fit_on(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the texts and turn margins into probabilities on the rest."""
    held = np.arange(len(texts)) % 5 == 0
    size = 1 << BITS

    def counts(which: np.ndarray) -> np.ndarray:
        found = [t for t, k in zip(texts, which) if k]
        return np.bincount(np.concatenate([np.zeros(0, np.int64), *found]), minlength=size)

    ups, downs = counts(good & ~held), counts(~good & ~held)
    ratio = np.log((ups + 1) / (ups.sum() + size)) - np.log((downs + 1) / (downs.sum() + size))
    ratio[ups + downs < LEAST_TEXTS] = 0
    w, constant = hinge_weights([t[ratio[t] != 0] for t, k in zip(texts, held) if not k], ratio, good[~held])
    margins = np.array([w[t].sum() + constant for t, k in zip(texts, held) if k])
    return QualityModel(w.astype(np.float32), constant, fit_logistic(margins, good[held].astype(float)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                      sample: int = 8000) -> QualityModel:
    """Learn from the texts of at most ``sample`` labelled documents (``labels.quality``, 1 is good).

    The bounded sample is fitted in one task. With no labelled text every score is 0.5.
    """
    texts = labelled_texts(docs, "quality", sample, usable, labels)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, good, ids = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            good += batch.column(2).to_pylist()
            for chunk in text_chunks(batch.column(1)):
                row, gram = text_ngrams(chunk)
                found += np.split(gram, np.searchsorted(row, np.arange(1, len(chunk.bounds) - 1)))
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        model = fit_on([found[i] for i in order], np.array(good, np.int64)[order] == 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()]), pa.array([float(model.constant)]), pa.array([model.scale.tolist()])],
            ["weights", "constant", "scale"])

    row = texts.selectExpr("xxhash64(doc_id) id", "text", "quality").repartition(1).mapInArrow(
        fit, "weights binary, constant double, scale array<double>").first()
    if row is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, np.zeros(2))
    return QualityModel(np.frombuffer(row["weights"], np.float32), row["constant"], np.array(row["scale"]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) of every document, over its whole text.

    ``score`` is the probability that the text is good, ``predicted`` is 1 from ``threshold`` on. A
    null or empty text gets what the constant alone gives. The model is broadcast; its size
    is fixed. Repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant, scale = shared.value
        for batch in batches:
            margin = np.full(batch.num_rows, constant)
            for chunk in text_chunks(batch.column(1)):
                row, gram = text_ngrams(chunk, weights)
                margin[chunk.first:chunk.first + len(chunk.bounds) - 1] += np.bincount(
                    row, weights=weights[gram], minlength=len(chunk.bounds) - 1)
            p = logistic(margin * scale[0] + scale[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")

"""Short fingerprints of texts whose agreement estimates how much of their wording two texts share.

One-permutation MinHash: the hashes of a text's five-word shingles are dealt to bins once, and each bin keeps
its smallest. An empty bin borrows from another one, tried in an order that is the same for every text
(optimal densification). Only the low bits of each bin are stored; the estimate is corrected for bins that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lares.llm.words import LOWER, U64, Chunk, find_words, mix, span_hashes, text_chunks, window_hashes

SHINGLE = 5
BINS = 256
#: Bits kept of each bin: one hexadecimal digit.
BITS = 4
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
EMPTY = np.iinfo(np.uint64).max


def padded_shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each five words in a row, with four blank words before and after each text.

    The blank words give texts of a few words shingles that they can share. A text without words has none.
    """
    words = find_words(chunk)
    if not len(words.row):
        return np.zeros(0, np.int64), np.zeros(0, U64)
    texts, first, count = np.unique(words.row, return_index=True, return_counts=True)
    pad = SHINGLE - 1
    row = np.repeat(texts, count + 2 * pad)
    padded = np.zeros(len(row), U64)
    before = np.repeat(pad + 2 * pad * np.arange(len(texts)), count)
    padded[np.arange(len(words.row)) + before] = span_hashes(chunk.data, words.begin, words.end, LOWER)
    shingle, at = window_hashes(padded, row, SHINGLE)
    return row[at], shingle


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill each text's empty bins from its filled ones; texts without any stay empty."""
    filled = bins != EMPTY
    text, to = np.nonzero(~filled & filled.any(1)[:, None])
    full, attempt = bins.copy(), 0
    while len(text):
        attempt += 1
        source = (mix(np.arange(BINS, dtype=U64) + U64(attempt * BINS)) % U64(BINS)).astype(np.int64)[to]
        found = filled[text, source]
        full[text[found], to[found]] = bins[text[found], source[found]]
        text, to = text[~found], to[~found]
    return full


def fingerprints(texts: pa.Array) -> pa.Array:
    bins = np.full((len(texts), BINS), EMPTY, U64)
    for chunk in text_chunks(texts):
        row, shingle = padded_shingles(chunk)
        place = (row + chunk.first) * BINS + (shingle % U64(BINS)).astype(np.int64)
        np.minimum.at(bins.reshape(-1), place, shingle // U64(BINS))
    kept = densify(bins)
    kept[kept == EMPTY] = 0
    digits = DIGITS[(kept & U64(2**BITS - 1)).astype(np.uint8)]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((np.arange(len(texts) + 1) * BINS).astype(np.int32)),
                                       pa.py_buffer(digits.tobytes()))


def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    def digits(column: pa.Array) -> np.ndarray:
        return np.frombuffer("".join(column.fill_null("-" * BINS).to_pylist()).encode(), np.uint8).reshape(-1, BINS)

    equal, chance = (digits(a) == digits(b)).mean(1), 2.0**-BITS
    known = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(np.clip((equal - chance) / (1 - chance), 0, 1), mask=~known)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, ``BINS`` hexadecimal digits.

    Equal texts have equal fingerprints; so have texts that differ in white space or in the case of A-Z only. A null text
    counts as empty. Texts without words agree with each other and with no others but by chance.
    """
    return F.arrow_udf(fingerprints, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints; null if one is null.

    The standard error is 0.035 at most for texts with many more shingles than ``BINS``.
    """
    return F.arrow_udf(agreement, "double")(a, b)

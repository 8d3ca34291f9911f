"""Word spans and hashes of text batches, computed on Arrow buffers with numpy.

A batch of texts is cut into chunks of whole texts, about ``CHUNK`` bytes each, so
that the working arrays stay small whatever the batch size; one text longer than
that makes a chunk of its own. All positions are byte positions in the chunk.

Hashes are 64-bit polynomial hashes with a final mix: equal byte strings have equal
hashes in every task, and two different strings share one with a chance of about
1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64

#: Bytes that separate words: space and the controls from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
IN_WORD = np.ones(256, bool)
IN_WORD[list(SPACES)] = False
#: Bytes of letters: ASCII letters and every byte of a longer UTF-8 sequence.
IN_LETTERS = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
SAME = np.arange(256, dtype=np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = [np.ones(1, U64), np.ones(1, U64)]


class Chunk(NamedTuple):
    """Texts ``first`` to ``first + len(bounds) - 1`` of a batch, end to end."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in order: their text's number in the chunk, and their first and past-last byte."""

    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK) -> Iterator[Chunk]:
    """Chunks of whole texts of a string column; a null counts as an empty text."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def find_words(chunk: Chunk, inside: np.ndarray = IN_WORD) -> Words:
    """Longest runs of bytes marked in ``inside``, none reaching over two texts."""
    kept = inside[chunk.data]
    apart = np.zeros(len(kept) + 1, bool)
    apart[chunk.bounds] = True
    first, last = kept.copy(), kept.copy()
    first[1:] &= ~kept[:-1] | apart[1:-1]
    last[:-1] &= ~kept[1:] | apart[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(chunk.bounds, begin, "right") - 1, begin, end)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(29))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                fold: np.ndarray = SAME) -> np.ndarray:
    """Hash of each byte span, after ``fold`` has mapped each byte."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, U64)
    np.cumsum((fold[data].astype(U64) + U64(1)) * up[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def window_hashes(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n`` words in a row of one text, and the number of its first word."""
    m = max(0, len(hashes) - n + 1)
    at = np.flatnonzero(row[:m] == row[n - 1:n - 1 + m])
    h = hashes[at]
    for k in range(1, n):
        h = h * U64(BASE) + hashes[at + k]
    return mix(h), at


def per_text(values: np.ndarray | None, row: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` (without them, the count) for each of ``n`` texts, as whole numbers."""
    return np.bincount(row, weights=values, minlength=n).astype(np.int64)

"""Packing of tokenized documents into fixed-length training sequences.

Each task keeps a fixed number of open windows. A document goes into the window that
it leaves the least room in; when it fits none, the fullest window is closed and the
document starts a new one. Documents longer than a window are cut at its length. Windows
still open at the end of a task are merged afterwards: their pieces are laid end to end, cut where
a sequence is full, so that only one sequence of a merging task stays partly empty.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lares.llm.tables import saved

#: How the vocabulary's tokenizer splits an ASCII text before it merges letters.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Words kept in each of two stores; when the newer one is full, it replaces the older.
KEPT_WORDS = 250_000
PROBE = "They've 12 OK's; don't: a_b (c)... Été 3x"
ID_BYTES = 4
#: Open windows that one merging task lays end to end, about.
MERGED_TOGETHER = 4096
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordIds(dict):
    """Maps a word between blanks to its token ids, as little-endian 32-bit numbers.

    The tokenizer must lower-case texts and never join letters over white space or over the
    borders of ``PARTS``, so that the ids of a text are those of its parts in order.
    """

    def __init__(self, file: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(file)
        self.merge = self.tokenizer.model.tokenize
        if b"".join(map(self.__getitem__, PROBE.split(" "))) != self.encoded(PROBE):
            raise ValueError(f"{file} doesn't tokenize word by word")

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is not None:
            pass
        elif word.isascii() and word.isprintable() and "<|" not in word:
            ids = array("I", [token.id for part in PARTS.findall(word.lower()) for token in self.merge(part)]).tobytes()
        else:
            ids = self.encoded(word)
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    return WordIds(file)


class Packer:
    """Places pieces in at most ``windows`` open windows of ``length`` tokens."""

    def __init__(self, length: int, windows: int, first_id: int):
        self.length, self.windows, self.next_id = length, windows, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence), ascending
        self.held: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, size: int) -> list[tuple] | None:
        """Place a piece; the pieces of the window that this closes, if any."""
        closed = None
        at = bisect_left(self.room, (size, -1))
        if at < len(self.room):
            free, sequence = self.room.pop(at)
        else:
            if len(self.room) == self.windows:
                closed = self.held.pop(self.room.pop(0)[1])
            free, sequence = self.length, self.next_id
            self.next_id += 1
            self.held[sequence] = []
        self.held[sequence].append((*piece, sequence, self.length - free))
        if free > size:
            insort(self.room, (free - size, sequence))
        else:
            assert closed is None or size == self.length
            full = self.held.pop(sequence)
            closed = full if closed is None else closed + full
        return closed


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2,
                   length: int = 4096, windows: int = 64) -> DataFrame:
    """Pieces of sequences of at most ``length`` tokens that hold every document once.

    A document's tokens are those of its text followed by ``end_id``; a null text counts as empty.
    ``tokenizer`` is a tokenizer file that every executor can read, by default the 49k
    vocabulary in the folder named by ``TOKENIZER_DIR``.

    One row is returned per piece: ``doc_id``; ``start``, the document's tokens before it;
    ``length``; ``doc_tokens``, those of the whole document; ``sequence_id`` and ``offset``, its
    place; and ``ids``, its token ids as little-endian 32-bit numbers. Offsets of a sequence
    start at 0 and leave no gap. Repeated rows are packed as often as they occur, other columns
    are ignored, and an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()
    doc_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {doc_type.simpleString()}, {PIECE}"
    names = ["doc_id", *(x.split()[0] for x in PIECE.split(", "))]

    def batch_of(pieces: list[tuple], kind: pa.DataType, **more: pa.Array) -> pa.RecordBatch:
        ids, start, size, total, data, sequence, offset = zip(*pieces)
        arrays = [pa.array(ids, kind), *(pa.array(x, pa.int64()) for x in (start, size, total, sequence, offset)),
                  pa.array(data, pa.binary())]
        return pa.RecordBatch.from_arrays([*arrays, *more.values()], [*names, *more])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        ids_of = word_ids(tokenizer)
        packer = Packer(length, windows, TaskContext.get().partitionId() << 32)
        ready, kind = [], None

        def out(pieces: list[tuple], closed: bool) -> pa.RecordBatch:
            return batch_of(pieces, kind, closed=pa.array([closed] * len(pieces)))

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(ids_of.__getitem__, words)) + end
                total = len(ids) // ID_BYTES
                for start in range(0, total, length):
                    piece = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                    size = len(piece) // ID_BYTES
                    ready += packer.add((doc_id, start, size, total, piece), size) or ()
                    if len(ready) >= 500:
                        yield out(ready, True)
                        ready = []
        if ready:
            yield out(ready, True)
        if left := [piece for pieces in packer.held.values() for piece in pieces]:
            yield out(left, False)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = (1 << 62) + (TaskContext.get().partitionId() << 32), 0
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            pieces = []
            for row in batch.to_pylist():
                start, data = row["start"], row["ids"]
                while data:
                    part = data[:(length - used) * ID_BYTES]
                    size = len(part) // ID_BYTES
                    pieces.append((row["doc_id"], start, size, row["doc_tokens"], part, sequence, used))
                    start, data, used = start + size, data[len(part):], used + size
                    if used == length:
                        sequence, used = sequence + 1, 0
            if pieces:
                yield batch_of(pieces, batch.schema.field(0).type)

    packed = saved(docs.select("doc_id", "text").mapInArrow(pack, f"{schema}, closed boolean"), "packed")
    left = packed.where(~F.col("closed")).drop("closed")
    n_open = left.where(F.col("offset") == 0).count()
    merged = (left.repartition(-(-n_open // MERGED_TOGETHER) or 1, "sequence_id")
              .sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, schema))
    return packed.where("closed").drop("closed").unionByName(merged)

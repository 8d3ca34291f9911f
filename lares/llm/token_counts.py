"""Token counts of texts by greedy longest match, without building the pieces.

The vocabulary is held as a trie. Every node has a failure link and the number of
tokens that are complete once the link is followed, both worked out when the trie
is built. A word is then read once, letter by letter, and its count is the sum of the
numbers met on the way: time is linear in its length, however many pieces overlap.

Each word carries the mark ``▁`` in front, as in the vocabularies of
sentence-piece models. A letter that no piece covers counts as its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
START = "▁"
#: Words kept with their counts in each task before the store starts anew.
KEPT_WORDS = 500_000


class PieceCounter(dict):
    """Maps a word to its number of tokens; counts are kept for words seen before."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        known = {p for p in pieces if p}
        self.step: dict[tuple[int, str], int] = {}
        ends, order = [0], []
        for piece in sorted(known | {c for p in known for c in p}, key=len):
            node = 0
            for depth, letter in enumerate(piece):
                if (child := self.step.get((node, letter))) is None:
                    child = self.step[node, letter] = len(ends)
                    ends.append(0)
                    order.append((depth, child, node, letter))
                node = child
            ends[node] = 1 if piece in known else len(piece.encode())
        self.popped, self.link = [0] * len(ends), [0] * len(ends)
        for _, node, parent, letter in sorted(order):
            if ends[node]:
                self.popped[node] = ends[node]
                continue
            done, at = self.popped[parent], self.link[parent]
            while (ahead := self.step.get((at, letter))) is None:
                done, at = done + self.popped[at], self.link[at]
            self.popped[node], self.link[node] = done, ahead

    def __missing__(self, word: str) -> int:
        step, popped, link = self.step, self.popped, self.link
        node = count = 0
        for letter in START + word:
            while (ahead := step.get((node, letter))) is None and node:
                count += popped[node]
                node = link[node]
            if ahead is None:
                count += len(letter.encode())
            else:
                node = ahead
        while node:
            count += popped[node]
            node = link[node]
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def counter_of(model: str) -> PieceCounter:
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(vocabulary.get_piece_size())
    return PieceCounter(vocabulary.id_to_piece(i) for i in ids
                        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i)
                                or vocabulary.is_byte(i)))


def token_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document, over its whole text.

    ``model`` is a sentence-piece model file that every executor can read; by default the
    32k vocabulary in the folder named by ``TOKENIZER_DIR``. Words are separated by white
    space (ASCII). A null or blank text has no words and no tokens; repeated rows each
    give a row; other columns are ignored.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(model)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = WORD.findall(text.as_py() or "")
                n_words.append(len(words))
                n_tokens.append(sum(map(counter.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_words long, n_tokens long")

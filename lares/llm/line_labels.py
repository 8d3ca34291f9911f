"""Content and boilerplate lines, told apart by a linear-chain conditional random field.

Each line of a text that has a word is described by figures about its letters, signs and repeats. The
field weighs these figures and how labels follow each other; Viterbi decoding finds the likeliest
labels of all lines of a text together. The share of words in content lines then decides
whether the text is kept. Plain counts that rule out a text beforehand come with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lares.llm.calibration import fit_logistic, logistic
from lares.llm.tables import labelled_texts
from lares.llm.words import Chunk, find_words, mix, per_text, span_hashes, text_chunks, window_hashes

NEWLINE = 10
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
NOISE = SYMBOL | np.isin(np.arange(256), list(b"!=~^_{}[]\\/+@"))
UPPER = np.isin(np.arange(256), range(65, 91))
DIGIT = np.isin(np.arange(256), range(48, 58))
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
ENDINGS = np.isin(np.arange(256), list(b".?!:\"'"))
#: Texts with more lines are labelled like any other, but not learned from.
MOST_LEARNED_LINES = 300
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class LineModel(NamedTuple):
    weights: np.ndarray  # how much each figure speaks for content
    follow: np.ndarray  # [label before, label]; 1 is content


class Lines(NamedTuple):
    """Lines that have a word, in order: text number, line number in the text, words, figures."""

    row: np.ndarray
    number: np.ndarray
    words: np.ndarray
    figures: np.ndarray


def describe(chunk: Chunk) -> tuple[Lines, dict[str, np.ndarray]]:
    """The lines of a chunk and the counts of each of its texts."""
    data, bounds, n = chunk.data, chunk.bounds, len(chunk.bounds) - 1
    words = find_words(chunk)
    breaks = np.flatnonzero(data == NEWLINE)
    begin = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    owner = np.sort(np.concatenate([np.arange(n), np.searchsorted(bounds, breaks, "right") - 1]), kind="stable")
    end = np.append(begin[1:], len(data))
    end[np.append(owner[1:] == owner[:-1], False)] -= 1  # the line break itself
    number = np.arange(len(begin)) - np.searchsorted(owner, np.arange(n))[owner]
    line_of = np.searchsorted(begin, words.begin, "right") - 1
    in_line = np.bincount(line_of, minlength=len(begin))

    held = np.flatnonzero(in_line > 0)
    line_hash = mix(span_hashes(data, begin[held], end[held]) + owner[held].astype(np.uint64))
    order = np.argsort(line_hash, kind="stable")
    repeated = np.zeros(len(held), bool)
    repeated[order[1:][line_hash[order][1:] == line_hash[order][:-1]]] = True

    word_hash = span_hashes(data, words.begin, words.end)
    three, at = window_hashes(word_hash, words.row, 3)
    three = mix(three + words.row[at].astype(np.uint64))
    order = np.argsort(three)
    same = three[order][1:] == three[order][:-1]
    again = np.zeros(len(word_hash), bool)
    for found in (at[order[1:][same]], at[order[:-1][same]]):
        for k in range(3):
            again[found + k] = True
    twice = np.zeros(len(word_hash), bool)
    twice[1:] = (word_hash[1:] == word_hash[:-1]) & (line_of[1:] == line_of[:-1])

    def spans(mark: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mark[data], dtype=np.int64)])
        return total[high] - total[low]

    low, high, count = begin[held], end[held], in_line[held]
    chars = np.maximum(spans(FIRST_BYTE, low, high), 1)
    last = np.zeros(len(begin), np.int64)
    last[line_of] = words.end - 1
    first = np.zeros(len(begin), np.int64)
    first[line_of[::-1]] = words.begin[::-1]
    of_words = lambda mark: np.bincount(line_of, weights=mark, minlength=len(begin))[held] / count
    figures = np.column_stack([
        np.log1p(count) / 3, count <= 2, np.minimum(1, 5 * spans(NOISE, low, high) / chars),
        spans(UPPER, low, high) / chars, spans(DIGIT, low, high) / chars, np.minimum(chars / count, 20) / 10,
        of_words(twice), of_words(again), repeated, ENDINGS[data[last[held]]], UPPER[data[first[held]]]]).astype(float)

    char_sum = np.concatenate([[0], np.cumsum(FIRST_BYTE[data], dtype=np.int64)])
    counts = {"n_words": per_text(None, words.row, n),
              "word_chars": per_text(char_sum[words.end] - char_sum[words.begin], words.row, n),
              "n_symbols": spans(SYMBOL, bounds[:-1], bounds[1:]),
              "n_dup_lines": per_text(repeated, owner[held], n),
              "n_repeat_words": per_text(again, words.row, n)}
    return Lines(owner[held], number[held], count, figures), counts


def in_steps(row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lines sorted by text: each text's first line and length, longest text first, and how many
    texts have a first, second, third ... line. Texts are then worked on together, line by line."""
    _, first, length = np.unique(row, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    return first, length, active


def decode(lines: Lines, model: LineModel) -> np.ndarray:
    """The likeliest labels of each text's lines: true is content."""
    score = lines.figures @ model.weights[:-1] + model.weights[-1]
    first, length, active = in_steps(lines.row)
    came = np.zeros((len(score), 2), np.int8)
    best = np.zeros((len(first), 2))
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            ways = best[:n, :, None] + model.follow
            came[at] = ways.argmax(1)
            best[:n] = ways.max(1)
        best[:n, 1] += score[at]
    label = np.zeros(len(score), np.int8)
    now = best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        label[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return label == 1


def fit_chain(lines: Lines, content: np.ndarray, ridge: float = 1.0, rounds: int = 150) -> LineModel:
    """Maximum likelihood of the labels under the chain, by gradient ascent on adaptive steps."""
    x = np.column_stack([lines.figures, np.ones(len(content))])
    y = content.astype(int)
    first, length, active = in_steps(lines.row)
    inner = np.flatnonzero(lines.row[1:] == lines.row[:-1])
    seen_pairs = np.bincount(y[inner] * 2 + y[inner + 1], minlength=4).reshape(2, 2)
    theta = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        follow = theta[-4:].reshape(2, 2)
        local = np.column_stack([np.zeros(len(y)), x @ theta[:-4]])
        ahead, back = np.zeros((len(y), 2)), np.zeros((len(y), 2))
        for t, n in enumerate(active):
            at = first[:n] + t
            ahead[at] = local[at]
            if t:
                ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + follow, axis=1)
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            back[at - 1] = np.logaddexp.reduce(follow + (local[at] + back[at])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead + back, axis=1)
        p = np.exp(ahead[:, 1] + back[:, 1] - whole)
        pairs = np.exp(ahead[inner][:, :, None] + follow + (local + back)[inner + 1][:, None, :]
                       - whole[inner][:, None, None]).sum(0)
        slope = np.concatenate([x.T @ (y - p), (seen_pairs - pairs).ravel()]) - ridge * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def fit_line_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   sample: int = 3000) -> LineModel:
    """Learn from at most ``sample`` documents labelled by ``labels.quality`` (1 is good).

    All lines of good texts count as content. A bad text may still hold some prose, so its lines are
    first judged one by one: those that look like lines of bad texts count as
    boilerplate, the others as content. The bounded sample is fitted in one task. Without
    labels every line is content.
    """
    texts = labelled_texts(docs, "quality", sample, usable, labels)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            good = np.array(batch.column(1).to_pylist(), np.int64) == 1
            for chunk in text_chunks(batch.column(0)):
                lines, _ = describe(chunk)
                short = (np.bincount(lines.row, minlength=len(chunk.bounds)) <= MOST_LEARNED_LINES)[lines.row]
                parts.append((lines.row[short] + n + chunk.first, lines.figures[short],
                              good[lines.row[short] + chunk.first]))
            n += batch.num_rows
        row, figures, good = (np.concatenate(x) for x in zip(*parts))
        alone = fit_logistic(figures, good.astype(float))
        content = good | (logistic(figures @ alone[:-1] + alone[-1]) >= 0.5)
        model = fit_chain(Lines(row, row, row, figures), content)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tolist()]), pa.array([model.follow.ravel().tolist()])],
                                         ["weights", "follow"])

    row = texts.repartition(1).sortWithinPartitions("doc_id").select("text", "quality").mapInArrow(
        fit, "weights array<double>, follow array<double>").first()
    if row is None:
        figures = describe(Chunk(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))[0].figures.shape[1]
        return LineModel(np.append(np.zeros(figures), 1.0), np.zeros((2, 2)))
    return LineModel(np.array(row["weights"]), np.array(row["follow"]).reshape(2, 2))


def judge_lines(docs: DataFrame, model: LineModel, least_words: int = 50, most_repeated: int = 50,
                least_content: float = 0.5) -> DataFrame:
    """One row for every document, over its whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` count words
    (between ASCII white space), their code points, characters of ``#*$%&|<>``, lines equal to an earlier one,
    and words in runs of three that the text has more than once. ``base_failed`` tells texts of under
    ``least_words`` words or with over ``most_repeated`` percent of such words. ``content_share`` is the
    part of words in content lines, ``boilerplate`` the numbers of the other lines (from 0; lines without
    a word have no label). ``kept`` is false if ``base_failed``, else true if the share is at least
    ``least_content``. Null and blank texts have no words and fail. Repeated rows each give a
    row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: np.zeros(batch.num_rows, np.int64) for name in COUNTS}
            share = np.zeros(batch.num_rows)
            numbers, size = [np.zeros(0, np.int64)], np.zeros(batch.num_rows, np.int64)
            for chunk in text_chunks(batch.column(1)):
                lines, counts = describe(chunk)
                content = decode(lines, shared.value)
                n = len(chunk.bounds) - 1
                at = slice(chunk.first, chunk.first + n)
                for name in COUNTS:
                    found[name][at] = counts[name]
                share[at] = per_text(lines.words * content, lines.row, n) / np.maximum(counts["n_words"], 1)
                numbers.append(lines.number[~content])
                size[at] = np.bincount(lines.row[~content], minlength=n)
            words = found["n_words"]
            failed = (words < least_words) | (100 * found["n_repeat_words"] > most_repeated * words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, found.values()), pa.array(failed), pa.array(share),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                          pa.array(np.concatenate(numbers))),
                 pa.array(~failed & (share >= least_content))],
                ["doc_id", *COUNTS, "base_failed", "content_share", "boilerplate", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, "
               "content_share double, boilerplate array<long>, kept boolean")

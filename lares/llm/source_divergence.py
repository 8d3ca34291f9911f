"""How far the word use of a language's sources differs, from one frequent-pattern tree of term rows.

Each kept term has a row: its counts in the sources that use it, in the order of the sources. Sorted rows
are a tree written in order, for equal beginnings lie side by side. What two sources' counts add to the
distance of the two depends on these counts alone, so it is computed once for each pair of a tree node and
an ancestor, and counts as often as rows pass through the node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lares.llm.tables import saved
from lares.llm.words import IN_LETTERS, LOWER, find_words, span_hashes, text_chunks

#: Probabilities are whole billionths, after this has been added to each count.
UNIT, ADDED = 1_000_000_000, 5
#: Cells (rows times sources) of the tree that a task looks at together.
CELLS = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of each term, and the documents that have it.

    A term is a run of letters (A-Z in lower case, and all characters beyond ASCII). Each batch of texts adds up
    its own counts before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).dictionary_encode()
            place = group.indices.to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(1), 1 << 22):
                words = find_words(chunk, IN_LETTERS)
                if not len(words.row):
                    continue
                term = span_hashes(chunk.data, words.begin, words.end, LOWER)
                order = np.lexsort((words.row, term, place[words.row + chunk.first]))
                term, row = term[order], words.row[order]
                own = place[row + chunk.first]
                new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (own[1:] != own[:-1])]))
                new_doc = np.concatenate([[True], row[1:] != row[:-1]])
                new_doc[new] = True
                first = order[new]
                text = LOWER[chunk.data].tobytes()
                yield pa.RecordBatch.from_arrays([
                    group.dictionary.take(pa.array(own[new])),
                    pa.array([text[a:b] for a, b in zip(words.begin[first].tolist(), words.end[first].tolist())],
                             pa.binary()).cast(pa.string()),
                    pa.array(np.diff(np.append(new, len(term)))), pa.array(np.add.reduceat(new_doc.astype(np.int64), new))],
                    ["names", "term", "n", "n_docs"])

    names = F.struct(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    # One string stands for both names while texts are counted.
    counted = docs.select(F.to_json(names).alias("names"), "text").mapInArrow(
        count, "names string, term string, n long, n_docs long").groupBy("names", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return counted.select(F.from_json("names", "lang string, source string").alias("names"), "term", "n", "n_docs") \
        .select("names.*", "term", "n", "n_docs")


def share(count: Column | str, total: str = "total", terms: str = "n_terms") -> Column:
    """1 + floor(UNIT * (count + ADDED) / (total + ADDED * terms)), exact also beyond 64 bits on the way."""
    count = F.col(count) if isinstance(count, str) else count
    return F.call_function("div", (count + ADDED).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                           (F.col(total) + ADDED * F.col(terms)).cast("decimal(28,0)")) + 1


def tree_corrections(paths: DataFrame) -> DataFrame:
    """(lang, a, b, value): what terms that two sources share add to the sources' distance beyond each source's own part.

    ``paths`` has a row for each term: lang, and the arrays ``sources`` (ascending), ``shares`` and ``zeros``, a source's
    share of the term and of a term that it doesn't use.
    """
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.diff(batch.column(1).offsets.to_numpy())
            step = max(1, CELLS // max(1, int(length.max(initial=0))))
            for low in range(0, batch.num_rows, step):
                yield correct_part(batch.slice(low, step))

    def correct_part(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang = batch.column(0).dictionary_encode()
        own = lang.indices.to_numpy()
        ends = batch.column(1).offsets.to_numpy()
        length, n = np.diff(ends), batch.num_rows
        inside = np.arange(length.max(initial=0)) < length[:, None]
        source, used, unused = (np.full(inside.shape, -1, np.int64) for _ in range(3))
        for table, column in zip((source, used, unused), batch.columns[1:]):
            table[inside] = column.flatten().to_numpy()
        totals: dict[tuple[int, int, int], int] = {}
        # A row opens a new node at each depth from the first where it differs from the row before.
        opens = np.ones(n, bool)
        opens[1:] = own[1:] != own[:-1]
        for depth in range(inside.shape[1]):
            opens[1:] |= (source[1:, depth] != source[:-1, depth]) | (used[1:, depth] != used[:-1, depth])
            node = np.flatnonzero(opens)
            passing = np.diff(np.append(node, n))
            held = inside[node, depth]
            node, passing = node[held], passing[held]
            if not depth or not len(node):
                continue
            p, p0 = used[node, depth, None], unused[node, depth, None]
            q, q0 = used[node, :depth], unused[node, :depth]
            value = (np.abs(p - q) - np.abs(p - q0) - np.abs(p0 - q) + np.abs(p0 - q0)) * passing[:, None]
            keys = np.stack([np.repeat(own[node], depth), source[node, :depth].ravel(), np.repeat(source[node, depth], depth)])
            order = np.lexsort(keys)
            keys = keys[:, order]
            new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
            for key, add in zip(zip(*keys[:, new].tolist()), np.add.reduceat(value.ravel()[order], new).tolist()):
                totals[key] = totals.get(key, 0) + add
        columns = list(zip(*totals)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.int64()), pa.array(totals.values(), pa.int64())], ["lang", "a", "b", "value"])

    return paths.select("lang", "sources", "shares", "zeros").mapInArrow(
        correct, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language in ``docs`` (text, lang, source).

    Each language keeps the terms of at least ``least_docs`` of its documents. A source's share of a term is
    1 + floor(10^9 * (count + 5) / (total + 5 * terms)) over the kept terms.

    * ``part`` ``pair``: ``item`` is another source of the language, ``value`` the sum of the differences of their shares.
    * ``part`` ``term``: ``item`` is one of the ``top`` terms whose share is most above the whole language's, ``value`` by how much.

    Ranks go by falling value, then by name. A null text, language or source counts as empty. A source without kept terms
    is still compared. Rows count as often as they come; other columns are ignored.
    """
    counts = saved(term_counts(docs), "term-counts")
    terms = saved(counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("n_docs") >= least_docs).drop("n_docs"), "kept-terms")
    uses = terms.select("lang", "term", "in_lang", F.explode("uses").alias("use")).select("lang", "term", "in_lang", "use.*")

    # One row for each language and source, numbered in order; the result has as many rows as there are pairs of them.
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long")
    zero = F.when(F.col("n_terms") > 0, share(F.lit(0))).otherwise(0)
    groups = saved(groups.withColumns({"number": number, "zero": zero}), "source-groups")

    shares = saved(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", "zero", share("n").alias("share"),
        share("in_lang", "lang_total").alias("lang_share")), "term-shares")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= top)

    path = F.array_sort(F.collect_list(F.struct("number", "share", "zero")))
    paths = shares.groupBy("lang", "term").agg(path.alias("path")).select(
        "lang", F.col("path.number").alias("sources"), F.col("path.share").alias("shares"), F.col("path.zero").alias("zeros"))
    corrections = tree_corrections(paths.repartitionByRange("lang", "sources", "shares")
                                   .sortWithinPartitions("lang", "sources", "shares"))
    return pair_distances(groups, shares, corrections).withColumn("rank", F.row_number().over(best)).unionByName(typical) \
        .select("lang", "source", "part", "item", "value", "rank")


def pair_distances(groups: DataFrame, shares: DataFrame, corrections: DataFrame) -> DataFrame:
    """(lang, source, part, item, value) for each source and each other one of its language.

    The distance is what it would be if no term were used, plus each source's own part (its used terms against the
    other's unused ones), plus the corrections for terms that both use.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("item_number"), F.col("zero").alias("item_zero"))
    pairs = groups.select("lang", "source", "number", "zero", "n_terms").join(other, "lang").where("number != item_number")
    # Terms with the same share are alike here: there are far fewer shares than terms.
    levels = saved(shares.groupBy("lang", "number", "zero", "share").agg(F.count("*").alias("times")), "share-levels")
    own = levels.join(other, "lang").where("number != item_number").groupBy("lang", "number", "item_number").agg(
        F.sum((F.abs(F.col("share") - F.col("item_zero")) - F.abs(F.col("zero") - F.col("item_zero"))) * F.col("times"))
        .alias("value"))
    named = corrections.select("lang", F.col("a").alias("number"), F.col("b").alias("item_number"), "value")
    parts = own.unionByName(named)
    parts = parts.union(parts.select("lang", "item_number", "number", "value"))
    added = parts.groupBy("lang", "number", "item_number").agg(F.sum("value").alias("added"))
    value = F.col("n_terms") * F.abs(F.col("zero") - F.col("item_zero")) + F.coalesce("added", F.lit(0))
    return pairs.join(added, ["lang", "number", "item_number"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

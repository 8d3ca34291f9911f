"""The trie of conversation prefixes: which beginnings conversations share, and the words that sharing saves.

Equal conversations are collapsed into one sequence with a weight, and only one of each is looked at further.
A sequence that is no proper prefix of another is a leaf, and every node of the trie lies on the path to a
leaf. So each node is given to one leaf below it, and the sums over a subtree become sums along the paths to
its leaves: the work grows with the conversations' turns, not with the square of their length.

Nodes are told apart by depth and two 64-bit marks, each the exclusive or of the hashes of all turns with their place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lares.llm.tables import saved

NODE = ["depth", "mark_a", "mark_b"]
WORD = r"[^\x20\x09-\x0D]+"
#: Characters of a text that order turns with the same number; after them its hash does.
BEGINNING = 64
#: Ids that are joined to one piece of text before a node's ids are hashed in order.
PIECE = 200


def prefix_steps(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, mark_a, mark_b, n_words, last) of every turn: its conversation up to it, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, BEGINNING).alias("beginning"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "beginning", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marked.withColumn("depth", F.row_number().over(order).cast("long"))
    return placed.select("conv_id", "depth", F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("mark_a"),
                         F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("mark_b"), "n_words",
                         F.lead("depth").over(order).isNull().alias("last"))


def end_lists(sequences: DataFrame) -> DataFrame:
    """(node, ends_sha256) for each node where conversations end: the hash of their ids, ascending, joined by commas.

    ``sequences`` has a row (node, conv_id) for each conversation. The ids are sorted over all tasks and
    joined to pieces there, so that a node with very many ids leaves only the hashing, which has an order, to one task.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [], [], [], [], []
            for node, members in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:3]):
                ids = [row[3] for row in members]
                for k in range(0, len(ids), PIECE):
                    for column, value in zip(rows, (*node, ids[k], ",".join(map(str, ids[k:k + PIECE])))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in rows[:4]), pa.array(rows[4], pa.string())],
                                             [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(node: tuple, state: hashlib._Hash) -> tuple:
            return *node, state.hexdigest()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else ([],) * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])

        node, state = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4))):
                if own == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append(result(node, state))
                node, state = own, hashlib.sha256(ids.encode())
            yield batch_of(done)
        if node is not None:
            yield batch_of([result(node, state)])

    pieces = (sequences.select(*NODE, F.col("conv_id").cast("long")).repartitionByRange(*NODE, "conv_id")
              .sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, "depth long, mark_a long, mark_b long, first long, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        digest, "depth long, mark_a long, mark_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at ``depth`` d stands for the first d turns (role and text), its members are the conversations that begin so:

    * ``conv_id``: the smallest member; ``parent_conv_id``: that of the node one turn shorter (null for the root)
    * ``n_convs``, ``n_children``: members, and nodes one turn longer
    * ``n_leaves``: nodes without children in the subtree, itself included
    * ``saved_tokens``: over the subtree, the words of each node's last turn times its members but one
    * ``ends_sha256``: hash of the ids of members that end here, joined by commas

    Turns are ordered by ``turn``, null first; equal numbers by role and text. A null role or text counts as
    empty. ``conversations`` (conv_id) may name conversations that have no turns; they end at the root. Rows
    without a ``conv_id`` belong to no conversation. Without conversations there are no nodes. Ids are whole numbers,
    other columns are ignored.
    """
    steps = saved(prefix_steps(turns), "prefix-steps")
    ends = steps.where("last").select(*NODE, "conv_id")
    if conversations is not None:
        root = [F.lit(0).cast("long").alias(c) for c in NODE]
        ends = ends.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
                                .join(ends, "conv_id", "left_anti").select(*root, "conv_id"))
    ends = saved(ends, "conversation-ends")

    sequences = saved(ends.groupBy(*NODE).agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight")),
                      "weighted-sequences")
    one_of_each = sequences.select("sequence", "weight", F.col("depth").alias("length"))
    longer = steps.withColumnRenamed("conv_id", "sequence").join(one_of_each, "sequence")
    zero = F.lit(0).cast("long")
    prefixes = longer.select("sequence", "weight", "length", *NODE, "n_words").unionByName(one_of_each.select(
        "*", *[zero.alias(c) for c in NODE], zero.alias("n_words")))
    prefixes = saved(prefixes, "prefixes")
    continued = prefixes.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("sequence", F.lit(True).alias("leaf"))

    flagged = saved(prefixes.join(leaves, "sequence", "left"), "prefixes-of-leaves")
    nodes = saved(flagged.groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.min(F.when(F.col("leaf"), F.col("sequence"))).alias("owner")), "prefix-nodes")
    # Many paths may meet in one node; Spark splits such a partition of paths over several tasks.
    paths = flagged.where("leaf").select("sequence", *NODE, "n_words").join(nodes, NODE)
    own = F.col("sequence") == F.col("owner")
    from_end = Window.partitionBy("sequence").orderBy(F.desc("depth"))
    below = from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = paths.select(
        *NODE, "conv_id", "n_convs", F.lead("conv_id").over(from_end).alias("parent_conv_id"),
        F.when(F.lag(own).over(from_end), 1).otherwise(0).alias("child"),
        F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("n_words")).otherwise(0)).over(below).alias("saved"))
    trie = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.count("*").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return trie.join(end_lists(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

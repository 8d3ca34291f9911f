"""Placement of documents in a tree of regions, racks and shards by weighted hash draws.

At each level of the tree every child draws a number from the hash of the document's
key and the child's name, scaled by the child's weight (the number of shards below
it), and the highest draw wins. Children whose weights stay the same keep their
relative order, so when shards are added, rows move only into subtrees whose weight grew.

A shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.operators.ordering import number_within_groups

#: region -> rack -> shards
Tree = dict[str, dict[str, list[int]]]


def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> Tree:
    """A tree with the same number of racks in each region and of shards in each rack."""
    return {f"region-{r}": {f"region-{r}/rack-{k}": [(r * racks + k) * shards + s
                                                     for s in range(shards)]
                            for k in range(racks)} for r in range(regions)}


def with_region(tree: Tree, name: str = "region-new") -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {name: {f"{name}/rack-0": [shard]}}


def weighted_draw(key: Column, children: list[tuple[str, int, Column]]) -> Column:
    """The result of the child (name, weight, result) with the highest weighted draw."""
    if len(children) == 1:
        return children[0][2]
    draws = []
    for name, weight, result in children:
        # The top 53 bits of the hash as a number in (0, 1).
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append((F.log(uniform) / F.lit(float(weight)), result))
    best = F.greatest(*[draw for draw, _ in draws])
    return reduce(lambda rest, x: F.when(x[0] == best, x[1]).otherwise(rest),
                  draws[-2::-1], draws[-1][1])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key: one draw among the regions, its racks and their shards."""
    def rack(shards: list[int]) -> Column:
        return weighted_draw(key, [(f"shard-{s}", 1, F.lit(s)) for s in shards])

    def region(racks: dict[str, list[int]]) -> Column:
        return weighted_draw(key, [(name, len(shards), rack(shards)) for name, shards in racks.items()])

    return weighted_draw(key, [(name, sum(map(len, racks.values())), region(racks))
                               for name, racks in tree.items()])


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every document.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` numbers each shard's rows from 0
    without gaps, by hash of the id; ``grown_shard`` is the shard in the tree ``grown``. The
    key is ``doc_id``: rows with the same id, or with a null id, share a shard. A null
    text counts as empty. Only ids and figures are shuffled, never texts, and a shard is
    numbered in many sorted runs at once, so no task handles a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    numbered = number_within_groups(placed.withColumn("_order", F.xxhash64("doc_id", "text_crc32")),
                                    "shard", "_order", out="_number", size="_rows")
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           (F.col("_number") - 1).alias("slot"), "grown_shard")

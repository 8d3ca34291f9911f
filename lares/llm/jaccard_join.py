"""Documents linked by the Jaccard similarity of their word shingles, joined exactly.

Jaccard distance is a metric, and the join works by pivots:

1. Documents with equal shingle sets form a class; only one of each class goes on.
2. Two linked sets share one of their first shingles in any fixed order of all shingles. Documents
   that share one make up a region around a pivot, the one that shares most with others. The order puts
   shingles that many documents have last, so unrelated documents seldom meet.
3. In a large region, each document is compared with the pivot. Two documents can only be linked if their
   distances to the pivot differ by the radius at most, so the region is cut into shells of that width,
   and each document is also copied to the next shell.
4. A shell is joined recursively, on what sets its documents apart from the pivot. Two documents
   that aren't both linked to the pivot share one of these differences, again among the first few.
5. What is left lies together in small groups. Short sketches first rule out documents that can't be linked with any other
   of their group: they bound the distance of two sets from below. The others are compared in full.

No step drops a pair that could be linked, and none makes all pairs of a region's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lares.llm.components import connected_components
from lares.llm.tables import saved
from lares.llm.words import LOWER, U64, Chunk, find_words, mix, span_hashes, text_chunks, window_hashes

#: Documents of a region, or of a part of one, that are compared in one task.
TOGETHER = 1000
#: Shingles that count as common: those that the most documents have. They only set the order.
MOST_COMMON = 200_000
#: Percent of a document's shingles that are looked at beyond those of which linked documents share one.
MORE = 4
#: Members of a large region that are compared with the pivot in one task.
DEALT = 200
#: Bits of a set's sketch; each tells whether an odd number of items fell to it.
SKETCH = 2048


def shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of the different shingles of each text, in order.

    A shingle is a 62-bit hash of ``size`` words, A-Z in lower case. A text with fewer words has one, of all.
    """
    words = find_words(chunk)
    h = span_hashes(chunk.data, words.begin, words.end, LOWER)
    found, at = window_hashes(h, words.row, size)
    parts, rows = [found], [words.row[at]]
    count = np.bincount(words.row, minlength=len(chunk.bounds))
    for n in range(1, size):
        few = count[words.row] == n
        found, at = window_hashes(h[few], words.row[few], n)
        parts.append(mix(found ^ U64(n)))
        rows.append(words.row[few][at])
    shingle, row = (np.concatenate(parts) >> U64(2)).astype(np.int64), np.concatenate(rows)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return row[new], shingle[new]


def lists(values: np.ndarray, row: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(values))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The ``MOST_COMMON`` shingles found in the most documents, rarest first.

    Each batch of documents reports those that at least one in 200 of its documents has, so that few are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(chunk, size)[1] for chunk in text_chunks(batch.column(0))]
            shingle, n = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_counts=True)
            often = n >= max(3, batch.num_rows / 200)
            yield pa.RecordBatch.from_arrays([pa.array(shingle[often]), pa.array(n[often])], ["shingle", "n"])

    top = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()
    return top["shingle"].to_numpy(np.int64)[::-1]


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def linked_in_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a group that links connect; others between them are left out."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    again = times[element] > 1
    owner, element = owner[again], (np.cumsum(times > 1) - 1)[element[again]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared, step = np.zeros((n, n), np.float32), 4096
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        part = slice(*np.searchsorted(element, [low, low + step]))
        has = np.zeros((n, step), np.float32)
        has[owner[part], element[part] - low] = 1
        shared += has @ has.T
    close = similar(shared, size[:, None], size, percent)
    links, waiting = [], set(range(n))
    while waiting:
        reached = [waiting.pop()]
        while reached:
            at = reached.pop()
            for other in [k for k in np.flatnonzero(close[at]).tolist() if k in waiting]:
                waiting.discard(other)
                reached.append(other)
                links.append((at, other))
    return links


def near_in_size(shared: DataFrame, percent: int) -> DataFrame:
    """(id, item) of the first items that documents share with others of like size, if they share enough of them.

    ``shared`` has (id, item, place, n_shingles); in the result ``item`` also stands for the size. The number of items is
    a document's distance from the empty set, and linked documents' numbers differ by the factor
    ``percent`` / 100 at most. Sizes are cut into steps of that factor, and each document is also copied to the next step.

    Each first item that is looked at beyond the least number must be shared too, so within one step a linked document
    shares about ``MORE`` percent of its items. A phrase that unrelated documents have in common is less. Where just
    two documents meet, what they don't share before the item mustn't be too much already.
    """
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(-np.log(percent / 100) + 1e-9))
    sized = shared.withColumn("step", F.explode(F.array(step, step + 1))).select(
        "id", "step", "place", "n_shingles", F.xxhash64("item", "step").alias("item"))
    groups = sized.groupBy("item").agg(F.count("*").alias("n"))
    sized = sized.join(groups.where("n > 1").select("item"), "item")
    enough = sized.groupBy("id", "step").agg(F.count("*").alias("n"), F.max("n_shingles").alias("size")) \
        .where(f"n >= 1 + floor(floor(size * {percent} / 100) * {MORE} / 100)").select("id", "step")
    sized = saved(sized.join(enough, ["id", "step"]), "sharing")
    groups = sized.groupBy("item").agg(F.count("*").alias("n"), F.sum("place").alias("before"), F.sum("n_shingles").alias("size"))
    meet = groups.where(f"n > 2 OR n = 2 AND before * {100 + percent} <= size * {100 - percent}").select("item")
    return sized.join(meet, "item").select("id", "item")


def jaccard_links(sets: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents that similarity connects.

    ``sets`` has (id, n_items, sketch, items): different documents with their items in the common order. ``shared`` has
    (id, item): the first items that are shared.
    """
    radius = 1 - percent / 100
    # The same few documents should be the pivots of a group of near copies, and lie in its middle: those that share most.
    middle = shared.groupBy("id").agg((-F.count("*")).alias("rank"))
    pivots = shared.join(middle, "id").groupBy("item").agg(F.min(F.struct("rank", "id")).getField("id").alias("pivot"))
    regions = saved(shared.join(pivots, "item").select("pivot", "id").distinct(), "regions")
    sizes = regions.groupBy("pivot").agg(F.count("*").alias("members")).where("members > 1")
    small = regions.join(sizes.where(f"members <= {TOGETHER}"), "pivot").select(
        F.col("pivot").alias("part"), "id", F.lit(1).alias("blocks"))
    # The members of a large region are dealt over several tasks, each with the pivot's set.
    large = saved(sizes.where(f"members > {TOGETHER}").withColumn("deals", F.ceil(F.col("members") / DEALT).cast("int")), "large-regions")
    dealt = regions.where("id != pivot").join(large, "pivot").withColumn("deal", F.pmod(F.xxhash64("id"), "deals").cast("int"))
    pivot_sets = sets.select(F.col("id").alias("pivot"), F.col("items").alias("pivot_items")).join(large, "pivot") \
        .select("pivot", "pivot_items", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"))
    rows = dealt.join(sets.select("id", F.col("items").alias("own")), "id").join(pivot_sets, ["pivot", "deal"]) \
        .select("pivot", "id", "own", "pivot_items")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            linked, shells, apart = [], [], []
            for own, pivot in zip(batch.column(2), batch.column(3)):
                own, pivot = own.values.to_numpy(), pivot.values.to_numpy()
                both = len(np.intersect1d(own, pivot, assume_unique=True))
                linked.append(bool(similar(both, len(own), len(pivot), percent)))
                distance = 1 - both / (len(own) + len(pivot) - both)
                shells.append(int(distance / (radius + 1e-9)))
                # Linked sets differ in so many items at most.
                most = int(len(own) * (100 - percent) / percent + 1e-9)
                apart.append(np.setxor1d(own, pivot, assume_unique=True)[:most + 1].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked), pa.array(shells, pa.int32()),
                 pa.array(apart, pa.list_(pa.int64()))], ["pivot", "id", "linked", "shell", "apart"])

    compared = saved(rows.mapInArrow(
        compare, "pivot long, id long, linked boolean, shell int, apart array<long>"), "compared")
    parts = (compared.select("pivot", "id", "linked", "apart", F.explode(F.array("shell", F.col("shell") + 1)).alias("shell"))
             .select("pivot", "id", "linked", "shell", F.explode("apart").alias("item"))
             .select(F.xxhash64("pivot", "shell", "item").alias("part"), "id", "linked"))
    # Documents that are all linked to the pivot are connected already.
    open_parts = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("linked").alias("done")) \
        .where("n > 1 AND NOT done").select("part", F.ceil(F.col("n") / TOGETHER).cast("int").alias("blocks"))
    return compared.where("linked").select(F.col("pivot").alias("a"), F.col("id").alias("b")).unionByName(
        compare_parts(small.unionByName(parts.join(open_parts, "part").select("part", "id", "blocks")), sets, percent))


def compare_parts(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) in each part (part, id, blocks); a large part is compared block by block.

    Two sets differ in at least as many items as their sketches differ in bits. Only documents that this allows a link
    with another of their group have their sets sent there.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (parts.select("part", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id").distinct())

    def partners(group: pa.Table) -> pa.Table:
        size = group.column("n_items").to_numpy()
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), U64).reshape(len(size), -1)
        near = np.zeros(len(size), bool)
        for k in range(len(size) - 1):
            apart = np.bitwise_count(sketch[k + 1:] ^ sketch[k]).sum(1, dtype=np.int64)
            close = (100 + percent) * apart <= (100 - percent) * (size[k + 1:] + size[k])
            near[k + 1:] |= close
            near[k] |= close.any()
        return group.select(["part", "low", "high", "id"]).filter(pa.array(near))

    tasks = saved(tasks.join(sets.select("id", "n_items", "sketch"), "id").groupBy("part", "low", "high").applyInArrow(
        partners, "part long, low int, high int, id long"), "possible-links").join(sets.select("id", "items"), "id")

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        items = [x.values.to_numpy() for x in group.column("items")]
        links = np.array(linked_in_group(items, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return tasks.groupBy("part", "low", "high").applyInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_copies) of every document.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the smallest id that links lead to, ``n_copies`` the number of
    rows with the same set. A text without words, empty or null, has no shingles and is linked with nothing. Ids are
    whole numbers, and rows with the same id have the same text; each gives a row. A row with a null id is linked with
    nothing but its copies. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = common_shingles(docs, size)
    by_hash = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_hash], by_hash | 1 << 62))

    def sets_of(column: pa.Array) -> Iterator[tuple[Chunk, np.ndarray, np.ndarray]]:
        """Each text's shingles as numbers that sort rare ones first."""
        known, rank = shared.value
        for chunk in text_chunks(column):
            row, item = shingles(chunk, size)
            if len(known):
                at = np.minimum(np.searchsorted(known, item), len(known) - 1)
                item = np.where(known[at] == item, rank[at], item)
                order = np.lexsort((item, row))
                item = item[order]
            yield chunk, row, item

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, row, item in sets_of(batch.column(1)):
                n = len(chunk.bounds) - 1
                count = np.bincount(row, minlength=n)
                place = np.arange(len(row)) - np.searchsorted(row, np.arange(n))[row]
                first = place <= (count - -(-percent * count // 100) + count * MORE // 100)[row]
                total = np.concatenate([np.zeros(1, U64), np.cumsum(mix(item.astype(U64) + U64(1)), dtype=U64)])
                ends = np.searchsorted(row, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, n), pa.array(count.astype(np.int64)),
                     pa.array((total[ends[1:]] - total[ends[:-1]]).astype(np.int64)), lists(item[first], row[first], n)],
                    ["doc_id", "n_shingles", "mark", "first_items"])

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, row, item in sets_of(batch.column(1)):
                n = len(chunk.bounds) - 1
                odd = np.zeros((n, SKETCH), np.uint8)
                np.add.at(odd, (row, item % SKETCH), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, n), pa.array(np.bincount(row, minlength=n).astype(np.int64)),
                     pa.array(list(map(bytes, np.packbits(odd & 1, axis=1))), pa.binary()), lists(item, row, n)],
                    ["id", "n_items", "sketch", "items"])

    described = saved(docs.mapInArrow(
        describe, "doc_id long, n_shingles long, mark long, first_items array<long>"), "shingles")
    one = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = one.groupBy("mark", "n_shingles").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"))
    copies = saved(classes.where("n_copies > 1"), "copies")
    # Of each class the smallest id goes on; classes of one need no look-up.
    later = one.join(copies, ["mark", "n_shingles"], "left").where("id IS NULL OR id = doc_id")
    firsts = later.select(F.col("doc_id").alias("id"), "n_shingles", F.posexplode("first_items").alias("place", "item"))
    # A window counts and keeps the rows in one exchange, where a grouping and a join would need two.
    often = firsts.withColumn("n", F.count("*").over(Window.partitionBy("item"))).where("n > 1").drop("n")
    meeting = saved(near_in_size(saved(often.distinct(), "meeting"), percent), "meeting-sizes")
    # Written first, so that Spark knows their size and need not shuffle the texts if they are few.
    candidates = saved(meeting.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    sets = docs.join(candidates, "doc_id", "left_semi").select("doc_id", "text")
    twice = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    sets = saved(sets.join(twice, "doc_id", "left_anti").unionByName(sets.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
                 .mapInArrow(items, "id long, n_items long, sketch binary, items array<long>"), "sets")
    found = saved(connected_components(jaccard_links(sets, meeting, percent)), "components")
    of_copies = copies.join(found, "id", "left").select(
        "mark", "n_shingles", "n_copies", F.coalesce("component", "id").alias("of_copies"))
    return (described.join(of_copies, ["mark", "n_shingles"], "left")
            .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("of_copies", "component", "doc_id").alias("component_id"),
                    F.coalesce("n_copies", F.lit(1)).alias("n_copies")))

"""Documents that contain questions of a benchmark, also with other numbers, names or units.

Texts are turned into templates: words in lower case, with a placeholder for each number, each unit after a
number, and each name (a capitalised word inside a sentence). Windows of template words are looked up
among those of the benchmark by hash. Where a window has placeholders, the values behind them are
compared: a question that was copied with other values puts the same new value wherever the
old one stood, and text that only happens to fit the template doesn't.

All steps are built-in column functions. Spark broadcasts the benchmark's hashes if their table is small enough,
and shuffles the windows otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.llm.tables import saved

#: Placeholders are characters for private use, so no word of a text equals one.
NAME, NUMBER, UNIT = "", "", ""
DIGITS = r"\d+(?:[.,:/]\d+)*"
UNITS = ("mm cm km ft mi mg kg lb oz ml sec min hr hrs day days hour hours minute minutes second seconds week weeks month "
         "months year years meter meters metre metres mile miles foot feet inch inches gram grams kilogram kilograms "
         "kilometer kilometers liter liters litre litres pound pounds ounce ounces dollar dollars euro euros cent cents "
         "percent degrees mph kmh")
#: Words that an occurrence's windows may lie beside their place.
SHIFT = 3
WORD = rf"[a-z\p{{L}}][a-z\p{{L}}\p{{M}}]*+|{DIGITS}|[{NAME}-{UNIT}]"


def template_words(text: Column) -> Column:
    """The words of a text as an array, with placeholders; as many as :func:`plain_words` gives."""
    text = F.regexp_replace(text, rf"(?<=[\p{{Ll}},] )\p{{Lu}}\p{{Ll}}[\p{{L}}\p{{M}}]*", NAME)
    text = F.regexp_replace(F.lower(text), DIGITS, NUMBER)
    text = F.regexp_replace(text, rf"(?<={NUMBER} ?)(?:{'|'.join(UNITS.split())})(?![\p{{L}}\p{{M}}])", UNIT)
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def window_hashes(words: Column, size: int | Column) -> Column:
    """The hash of every ``size`` words in a row."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, size)))


def benchmark_windows(benchmark: DataFrame, size: int, least_literal: int) -> DataFrame:
    """(hash, item_id, at, has_slots, literal, template, values) of the windows of every item.

    Each window is there with its plain words, and once more as a template if it has placeholders and at least
    ``least_literal`` other words; ``literal`` says whether it has so many. An item of fewer than ``size`` words is one
    window.
    """
    words = benchmark.where("text IS NOT NULL").select(
        "item_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("item_words")) \
        .where(F.size("item_words") > 0).withColumn("size", F.least(F.lit(size), F.size("item_words")))
    cut = (words.select("*", F.posexplode(window_hashes(F.col("item_words"), F.col("size"))).alias("at", "hash"))
           .select("item_id", "at", "hash", F.slice("words", F.col("at") + 1, F.col("size")).alias("template"),
                   F.slice("item_words", F.col("at") + 1, F.col("size")).alias("values")))
    n_literal = F.size(F.filter("template", lambda w: ~w.isin(NAME, NUMBER, UNIT)))
    cut = cut.withColumn("n_literal", n_literal).withColumn("literal", F.col("n_literal") >= least_literal)
    columns = ["item_id", "at", "has_slots", "literal", "template", "values"]
    plain = cut.withColumn("has_slots", F.lit(False)).select("hash", *columns)
    slotted = (cut.where(F.col("literal") & (F.col("n_literal") < F.size("template"))).withColumn("has_slots", F.lit(True))
               .select(F.xxhash64("template").alias("hash"), *columns))
    return plain.unionByName(slotted).distinct()


def document_windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(doc_id, place, hash) of every document's windows: of plain words in all ``sizes``, and of templates where these
    have placeholders."""
    hashes = []
    for n in sizes:
        plain, template = window_hashes(F.col("plain"), n), window_hashes(F.col("words"), n)
        hashes += [plain, F.zip_with(template, plain, lambda t, p: F.when(t != p, t))]
    # The words are columns of their own, so that they are split off once and not for every window.
    return (docs.select("doc_id", template_words(F.col("text")).alias("words"), plain_words(F.col("text")).alias("plain"))
            .select("doc_id", F.explode(F.array(*hashes)).alias("hashes"))
            .select("doc_id", F.posexplode("hashes").alias("place", "hash")).where("hash IS NOT NULL"))


def with_slots(found: DataFrame, docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``found`` with the values behind each window's placeholders as ``slots``: of the item and of the document."""
    slotted = found.where("has_slots")
    texts = docs.join(slotted.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", plain_words(F.col("text")).alias("words"))
    own = F.slice("words", F.col("place") + 1, F.size("template"))
    slots = F.filter(F.arrays_zip("template", F.col("values").alias("old"), own.alias("new")),
                     lambda slot: slot["template"].isin(NAME, NUMBER, UNIT))
    slotted = (slotted.join(windows.where("has_slots").select("item_id", "at", "template", "values"), ["item_id", "at"])
               .join(texts, "doc_id")
               .select(*found.columns, F.transform(slots, lambda slot: F.struct(
                   slot["old"].alias("old"), slot["new"].alias("new"))).alias("slots")))
    return slotted.unionByName(found.where("NOT has_slots"), allowMissingColumns=True)


def occurrences(found: DataFrame) -> DataFrame:
    """(doc_id, item_id, windows, literals, changed) of every place where a document may hold an item.

    An occurrence has the windows that lie where the item's order wants them, or up to ``SHIFT`` words beside it, as
    after an added word. All windows of a document together are one more, for items in scattered parts.
    Windows with placeholders count if each value of the item has one value in the occurrence. ``literals`` are the
    windows with enough plain words.
    """
    start = F.col("place") - F.col("at")
    starts = F.concat(F.array(F.lit(None).cast("int")), F.sequence(start - SHIFT, start + SHIFT))
    near = (found.withColumn("start", F.explode(starts))
            .groupBy("doc_id", "item_id", "start", "at", "has_slots", "literal")
            .agg(F.min(F.struct(F.abs(start - F.col("start")).alias("beside"), "place", "slots")).alias("best")))
    # An occurrence has each window of its item once at most, so these arrays are no longer than the item.
    slots = F.array_distinct(F.flatten(F.collect_list("best.slots")))
    consistent = F.size("slots") == F.size(F.array_distinct("slots.old"))
    return (near.groupBy("doc_id", "item_id", "start")
            .agg(slots.alias("slots"), F.collect_set(F.when(~F.col("has_slots"), F.col("at"))).alias("plain"),
                 F.collect_set(F.when(F.col("has_slots"), F.col("at"))).alias("slotted"),
                 F.collect_set(F.when(F.col("literal"), F.col("at"))).alias("literals"))
            .withColumn("windows", F.when(consistent, F.array_union("plain", "slotted")).otherwise(F.col("plain")))
            .select("doc_id", "item_id", "windows", F.array_intersect("windows", "literals").alias("literals"),
                    (consistent & F.exists("slots", lambda slot: slot["old"] != slot["new"])).alias("changed")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_windows: int = 6,
                      least_share: float = 0.5, least_literal: int = 5, most_items: int = 2) -> DataFrame:
    """(doc_id, item_id, n_windows, share, changed) of every document that contains an item.

    A document contains an item if it has at least ``least_windows`` of its windows of ``size`` words, or the part
    ``least_share`` of them, or of those with ``least_literal`` words besides placeholders. Other windows count only with
    the item's own values, and windows with placeholders only if their values fit. Each occurrence is judged by itself, and the longest
    one is given. ``changed`` tells items with other values than in the benchmark. An item of fewer than ``size`` words is one window of its full length.
    Windows in more than ``most_items`` items, such as those of an instruction that opens many of them, count only towards the
    share, and don't suffice if the item has others. Null or empty texts and rows with null ids
    match nothing; repeated rows count once; other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    windows = saved(benchmark_windows(benchmark.where("item_id IS NOT NULL").select("item_id", "text"), size, least_literal),
                    "benchmark-windows")
    hashes = saved(windows.select("hash").distinct(), "benchmark-hashes")
    # One size, and one more for each length of shorter items.
    sizes = sorted(r[0] for r in windows.select(F.size("template")).distinct().collect()) or [size]
    met = document_windows(docs, sizes).join(hashes, "hash")
    found = saved(saved(met, "met").join(windows.select("hash", "item_id", "at", "has_slots", "literal"), "hash")
                  .select("doc_id", "item_id", "place", "at", "has_slots", "literal"), "found")
    # An item's windows are no more than its words.
    shared = windows.groupBy("hash").agg(F.count_distinct("item_id").alias("n")).where(F.col("n") > most_items)
    shared = windows.join(shared, "hash").groupBy("item_id").agg(F.collect_set("at").alias("shared"))
    of_item = windows.groupBy("item_id").agg(F.size(F.collect_set("at")).alias("of_item"),
                                             F.size(F.collect_set(F.when(F.col("literal"), F.col("at")))).alias("of_literal"))
    # Windows of few plain words are found only with the item's own values, so they don't lower the share of others.
    share = F.greatest(F.col("n_windows") / F.col("of_item"),
                       F.when(F.col("of_literal") > 0, F.size("literals") / F.col("of_literal")))
    # Of equally long occurrences one with the item's own values comes first.
    best = F.max(F.struct("n_windows", "share", (~F.col("changed")).alias("same"))).alias("best")
    return (occurrences(with_slots(found, docs, windows)).withColumn("n_windows", F.size("windows").cast("long"))
            .join(of_item.join(shared, "item_id", "left"), "item_id").withColumn("share", share)
            .withColumn("shared", F.coalesce("shared", F.array().cast("array<int>")))
            .withColumn("own", F.size(F.array_except("windows", "shared")))
            .where((F.col("own") >= least_windows) | (F.col("share") >= least_share)
                   & ((F.col("own") > 0) | (F.size("shared") == F.col("of_item"))))
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.n_windows", "best.share", (~F.col("best.same")).alias("changed")))

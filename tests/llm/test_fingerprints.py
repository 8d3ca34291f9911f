"""Fingerprints against the exact similarity of texts' shingles."""

import random

from pyspark.sql import functions as F

from lares.llm.fingerprints import BINS, fingerprint, likeness


def exact(a, b):
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)}
            for w in ([""] * 4 + t.split() + [""] * 4 for t in (a, b))]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def compared(spark, pairs):
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, a string, b string")
    marked = rows.select("k", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    return marked.select("x", "y", likeness("x", "y").alias("near")).orderBy("k").collect()


def test_likeness_estimates_similarity(spark):
    draw = random.Random(5)
    pairs = []
    for n in [3, 10, 60, 400, 3000] * 40:
        words = [f"w{draw.randrange(10**6)}" for _ in range(n)]
        cut = draw.randrange(n + 1)
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{draw.randrange(10**6)}" for _ in range(n - cut)])))
    errors = [row.near - exact(*pair) for row, pair in zip(compared(spark, pairs), pairs)]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert max(map(abs, errors)) < 0.16


def test_odd_texts(spark):
    long = "very long text " * 100_000
    empty, null, copy, case, huge, apart = compared(spark, [
        ("", " \n"), (None, ""), ("one two", "one two"), ("One\ttwo", "one two"), (long, long), ("", "one two three four five six")])
    assert all(r.x == r.y and r.near == 1 for r in (empty, null, copy, case, huge))
    assert apart.near < 0.15 and all(len(r.x) == BINS for r in (empty, apart))


def test_missing_fingerprints_have_no_likeness(spark):
    rows = spark.range(1).select(fingerprint(F.lit("a b c")).alias("x"), F.lit(None).cast("string").alias("y"))
    assert rows.select(likeness("x", "y")).first()[0] is None
    assert rows.limit(0).select(likeness("x", fingerprint("y"))).collect() == []

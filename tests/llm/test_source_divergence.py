"""Distances between sources against counts made with dictionaries."""

import random
import re
from collections import Counter, defaultdict

from lares.llm.source_divergence import source_divergence

SCHEMA = "text string, lang string, source string, term int, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_divergence(docs, least_docs, top):
    counts, seen, result = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least_docs]
        sources = [s for own, s in counts if own == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                result |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(found[:most], 1)}
    return result


def test_divergence_equals_plain_counts(spark):
    draw = random.Random(3)
    words = ["Alpha", "beta", "éta", "ÉTA", "漢字", "x", "delta", "omega", "rare", "It's", "a1b"]
    docs = [(" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.choice([1, 3, 40]))),
             draw.choice(["en", "fr", None]), draw.choice(["a", "a", "a", "b", "c", "é", None])) for _ in range(300)]
    docs += [(None, "en", "silent"), ("", "de", "a"), ("12 34", "de", "b"), ("once", "xx", "only"), *[docs[0]] * 5, ("x " * 50_000, "en", "a")]
    rows = spark.createDataFrame([(*d, 1, "other") for d in docs], SCHEMA)
    found = source_divergence(rows, least_docs=8, top=3).collect()
    expected = plain_divergence(docs, 8, 3)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_documents_have_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

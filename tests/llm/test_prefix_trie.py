"""The trie of conversation prefixes against one built with dictionaries."""

import hashlib
import re
from collections import defaultdict

from lares.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, n_convs int"
# Made-up chat turns: copies, shared beginnings, one conversation that is the beginning of another, nulls, ties, repeats.
TURNS = [
    (1, 0, "user", "hello there"), (1, 1, "assistant", "how can I help you"),
    (2, 0, "user", "hello there"), (2, 1, "assistant", "how can I help you"),
    (3, 1, "assistant", "how can I help you"), (3, 0, "user", "hello there"), (3, 2, "user", "sing a song"),
    (4, 0, "user", "hello there"), (4, 1, "assistant", "no"),
    (5, 0, "assistant", "hello there"), (6, None, None, None), (6, 0, "user", "hello there"), (7, 0, None, ""),
    (8, 0, "user", "b"), (8, 0, "user", "a"), (9, 0, "user", "a"), (9, 0, "user", "b"), (10, 0, "user", "x"), (10, 0, "user", "x"),
    *((11 + c, t, "user", f"word {t} \t\n end") for c in range(3) for t in range(40 + c)), (None, 0, "user", "lost"),
]


def plain_trie(turns, ids):
    conversations = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in conversations.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, rows in conversations.items():
        for d in range(len(rows) + 1):
            members[rows[:d]].append(c)
            if d:
                children[rows[:d - 1]].add(rows[:d])
    leaves, spared = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        spared[node] = (len(members[node]) - 1) * words + sum(spared[k] for k in children[node])
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node],
             spared[node], hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node))
                                          .encode()).hexdigest()) for node, m in members.items()}


def test_trie_equals_plain_trie(spark):
    turns = spark.createDataFrame([(*t, "other", 1) for t in TURNS], SCHEMA)
    silent = [(3,), (50,), (51,), (50,), (None,)]
    found = prefix_trie(turns, spark.createDataFrame(silent, "conv_id long")).collect()
    expected = plain_trie(TURNS, {50, 51})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain_trie(TURNS, ())


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_silent_conversations_end_at_the_root(spark):
    rows = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(2,), (10,)], "conv_id long")).collect()
    assert [tuple(r) for r in rows] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,10").hexdigest())]

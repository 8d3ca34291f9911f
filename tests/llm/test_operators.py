"""Corpus operators against brute force on small made-up rows, with odd rows among them."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lares.llm import (benchmark_overlap, html_text, jaccard_join, language, line_labels, packing, quality_model,
                       sharding, token_counts, toxicity)

GOOD = "The river runs slowly past the old mill, and children play along its banks until evening comes. "
BAD = "BUY!! NOW$$$ | 99% | OFF*** ### "
# Made-up texts; the insults stand for what labelled toxic texts contain.
TEXTS = [(1, GOOD * 5), (2, GOOD * 5), (3, None), (4, ""), (5, "word"), (6, "é " * 3000), (6, "é " * 3000),
         (None, "no id"), (7, (GOOD * 5).replace("old mill", "new mill", 1)), (8, "x" * 9000), (9, " \n\t ")]


@pytest.fixture(scope="module")
def docs(spark):
    # Clashing names of other columns must not matter.
    return spark.createDataFrame([(*row, "n", 1.0) for row in TEXTS], "doc_id long, text string, item string, score double")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, f"{GOOD * 4} number {i}" + (" you stupid clown" if i % 4 == 0 else "") if i % 3 else BAD * 12 + str(i))
            for i in range(240)]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0 and i % 3 > 0)) for i, _ in rows] + [(None, 1, None)],
                                  "doc_id long, quality int, toxic int"))


def test_packed_pieces_rebuild_every_document(docs):
    pieces = packing.pack_documents(docs, length=64, windows=4).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own = Counter()
    for doc_id, text in TEXTS:
        own[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert own == Counter({d: sum(p.length for p in pieces if p.doc_id == d) for d in own})
    for sequence in {p.sequence_id for p in pieces}:
        used = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == used and len(p.ids) == 4 * p.length
            used += p.length
        assert used <= 64
    first = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == 1), key=lambda p: p.start))
    assert np.frombuffer(first, "<u4").tolist() == tokenizer.encode(TEXTS[0][1], add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("text", ["don'T 'S it's", "İstanbul ΣΑΣ ß", "J̌ é", "a\x1cb x\x85y", "<|endoftext|> a", "漢字 12３", ""])
def test_word_ids_equal_the_tokenizer(text):
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert b"".join(map(ids.__getitem__, text.split(" "))) == ids.encoded(text)


def test_token_counts_equal_greedy_longest_match():
    pieces = ["▁a", "ab", "abc", "b", "bcd", "cd", "▁abcx", "▁", "dd"]
    counter = token_counts.PieceCounter(pieces)

    def greedy(word):
        word, n = "▁" + word, 0
        while word:
            best = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            n += 1 if best else len(word[0].encode())
            word = word[best or 1:]
        return n

    draw = np.random.default_rng(1)
    for _ in range(3000):
        word = "".join(draw.choice(list("abcdxé"), draw.integers(0, 12)))
        assert counter[word] == greedy(word), word


def test_near_copies_share_a_component(docs):
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in jaccard_join.link_documents(docs, 4, 70).collect()}
    assert found[1][0] == found[2][0] == found[7][0] == 1
    assert found[3] == (3, 0) and found[4] == (4, 0) and found[9] == (9, 0) and found[5] == (5, 1) and found[6] == (6, 1)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TOGETHER", 5)  # so that regions are also joined recursively
    draw = np.random.default_rng(2)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(60):
        words = list(base)
        for k in draw.integers(0, 60, draw.integers(0, 5)):
            words[k] = f"v{draw.integers(40)}"
        texts.append(words)
    sets = [{tuple(t[k:k + 4]) for k in range(57)} for t in texts]
    name = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows).collect()} == dict(enumerate(name))


def test_benchmark_items_with_other_values(spark, docs):
    item = "Tom has 12 apples and gives Bob 5 apples, then Tom runs 3 km with the other 12 boys of his class."
    new = "Sue has 77 apples and gives Ann 8 apples, then Sue runs 9 km with the other 77 boys of his class."
    rows = spark.createDataFrame([(1, f"Well. {item} End"), (2, new), (3, new.replace("other 77", "other 55")), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None)], "item_id long, text string")
    found = benchmark_overlap.benchmark_overlap(rows, items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, False), (2, 1, True)}
    assert benchmark_overlap.benchmark_overlap(docs, items).count() == 0


def test_each_occurrence_of_a_benchmark_item_is_judged_by_itself(spark):
    item = "Tom has 12 apples and gives Bob 5 apples, then Tom runs 3 km with the other 14 boys of his class."
    new = "Sue has 77 apples and gives Ann 8 apples, then Sue runs 9 km with the other 66 boys of his class."
    other = "Kim has 31 apples and gives Lee 2 apples, then Kim runs 7 km with the other 44 boys of his class."
    rows = [(1, f"Well. {item}"), (2, f"Well. {item} {new}"), (3, f"{new} {other}"), (4, f"{new} {GOOD * 9} {item}"),
            (5, new.replace("then", "and then"))]
    found = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert {d: r.changed for d, r in found.items()} == {1: False, 2: False, 3: True, 4: False, 5: True}
    assert found[1].n_windows == found[2].n_windows == found[4].n_windows


def test_an_instruction_that_many_items_share_is_no_item(spark):
    opening = "Read the following passage with care and then answer the question below in one short sentence of your own. "
    ends = ["Which river did the old miller cross that night?", "Why did the captain burn all of his letters?",
            "How many lanterns hung over the long stone bridge?"]
    rows = [(1, GOOD + opening + GOOD), (2, GOOD + opening + ends[1]), (3, GOOD)]
    found = benchmark_overlap.benchmark_overlap(spark.createDataFrame(rows, "doc_id long, text string"),
                                                spark.createDataFrame([(k, opening + e) for k, e in enumerate(ends)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect() if r.share == 1} == {(2, 1)}
    assert {r.doc_id for r in found.collect()} == {2}


def test_short_and_number_dense_benchmark_items(spark):
    items = {1: "What is the capital of France?", 2: "What is 12 + 7 * 3 - 5 / 2 + 9 * 4 - 8 + 6?", 3: "Who wrote Hamlet?", 4: "?!"}
    rows = [(1, f"{GOOD}{items[1]} {GOOD}"), (2, GOOD + items[2]), (3, items[2].replace("12", "13").replace("9", "1")),
            (4, f"{items[3]} {items[1]}"), (5, "What is the weather of France?"), (6, "Who wrote"), (7, "")]
    found = benchmark_overlap.benchmark_overlap(spark.createDataFrame(rows, "doc_id long, text string"),
                                                spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == \
        {(1, 1, False), (2, 2, False), (4, 1, False), (4, 3, False)}


def test_classifiers_learn_and_take_odd_rows(docs, labelled):
    texts, labels = labelled
    quality = quality_model.score_quality(texts, quality_model.fit_quality_model(texts, labels))
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in quality.collect())
    index = toxicity.fit_examples(texts, labels)
    assert all(r.predicted == int(r.doc_id % 4 == 0 and r.doc_id % 3 > 0) for r in toxicity.score_toxicity(texts, index).collect())
    lines = line_labels.fit_line_model(texts, labels)
    kept = {r.doc_id: r.content_share >= 0.5 for r in line_labels.judge_lines(texts, lines).collect()}
    assert all(kept[i] == (i % 3 > 0) for i in kept)
    assert toxicity.score_toxicity(docs, index).count() == line_labels.judge_lines(docs, lines).count() == len(TEXTS)


def test_neighbours_alone_decide_on_toxicity(labelled):
    texts, labels = labelled
    index = toxicity.fit_examples(texts, labels)
    turned = index._replace(toxic=1 - index.toxic)
    before, after = ({r.doc_id: r.predicted for r in toxicity.score_toxicity(texts, i).collect()} for i in (index, turned))
    assert {d for d, p in before.items() if p} == {d for d, p in after.items() if not p}


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(1)
    n, n_words = 700, 300
    row = np.repeat(np.arange(n), 12)
    word = (n_words * draw.random(len(row))**2).astype(np.uint64)
    row, word = np.array(sorted(set(zip(row.tolist(), word.tolist())))).T
    index = toxicity.build_examples(np.arange(n), (np.arange(n) % 3 == 0).astype(float), row, word.astype(np.uint64), np.ones(len(row)))
    blocks = toxicity.make_blocks(index)
    place = np.searchsorted(index.terms, word.astype(np.uint64))
    vectors = np.zeros((n, len(index.terms)))
    vectors[row, place] = toxicity.unit_vectors(row, place, np.ones(len(row)), index.idf, n)
    similar = vectors @ vectors.T
    for k in range(0, n, 7):
        own = np.flatnonzero(vectors[k])
        found, near = toxicity.nearest(index, blocks, own, vectors[k, own])
        assert np.allclose(near, np.sort(similar[k])[::-1][:len(near)], atol=1e-6) and len(near) == toxicity.NEIGHBOURS
        assert np.allclose(similar[k, index.ids[found]], near, atol=1e-6)


def test_empty_tables(spark, docs, labelled):
    none, no_labels = docs.limit(0), labelled[1].limit(0)
    assert packing.pack_documents(none).count() == jaccard_join.link_documents(none).count() == 0
    items = docs.selectExpr("doc_id as item_id", "text")
    assert benchmark_overlap.benchmark_overlap(none, items).count() == benchmark_overlap.benchmark_overlap(docs, items.limit(0)).count() == 0
    for fit, use in ((quality_model.fit_quality_model, quality_model.score_quality),
                     (toxicity.fit_examples, toxicity.score_toxicity), (line_labels.fit_line_model, line_labels.judge_lines)):
        assert use(docs, fit(docs, no_labels)).count() == len(TEXTS)


def test_languages(spark):
    rows = [(i, (GOOD if i % 2 else "Der alte Mann geht langsam durch den Wald und sieht die Vögel. ") + str(i),
             "en" if i % 2 else "de") for i in range(40)] + [(90, None, "en"), (91, "123 !", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(texts, language.fit_language_filter(texts)).collect()}
    assert found == {i: lang if i < 90 else "und" for i, _, lang in rows}


def test_single_words(spark):
    rows = [(i, "The cat of the house and the dog in the garden " if i % 2 else "Der Hund und die Katze in dem Haus ", "en" if i % 2 else "de")
            for i in range(40)]
    model = language.fit_language_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    words = {"the": "en", "of": "en", "AND": "en", "und": "de", "der": "de", "": "und"}
    found = language.identify_language(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"), model)
    assert {list(words)[r.doc_id]: r.lang_pred for r in found.collect()} == words


def test_more_languages_than_a_mask_has_bits(spark):
    # Made-up languages, each with words of its own; the last one is rare.
    letters = "abcdefghij"
    words = {k: " ".join(letters[k // 10] + letters[k % 10] + x * 3 for x in "klmnopqrst") for k in range(70)}
    rows = [(100 * k + i, f"{words[k]} " * 3, f"l{k:02}") for k in range(70) for i in range(1 if k == 69 else 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(2)
    found = language.identify_language(docs, language.fit_language_filter(docs, sample=70)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {r[0]: r[2] for r in rows}


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree()
    rows = spark.range(5000).select("id", "id").toDF("doc_id", "n").selectExpr("doc_id", "cast(n as string) text")
    placed = sharding.shard_documents(rows, tree, sharding.with_region(tree)).collect()
    assert all(r.grown_shard in (r.shard, 24) and r.text_crc32 == zlib.crc32(str(r.doc_id).encode()) for r in placed)
    for shard in range(24):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 300


@pytest.mark.parametrize("tag", ["<svg-icon name='a'></svg-icon>", "<template-x>", "<svg class='a>b' />", "<svg/>", "<title-bar/>"])
def test_text_after_a_tag_like_a_skipped_one(tag):
    page = f"<body><article><p>{GOOD}</p>{tag}<p>{GOOD * 2}</p><svg><text>no</text></svg><p>{GOOD}</p></article></body>"
    assert html_text.main_text(page) == (GOOD * 4).strip()


@pytest.mark.parametrize("start, end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div id=main class=no-comments><article>", "</article></div>"),
    ("<form action=/ method=post><div>", "</div></form>"), ("<div class='page with-header'><form><div>", "</div></form></div>")])
def test_an_article_in_an_element_named_like_something_else(start, end):
    article = f"<p>{GOOD * 2}</p><p>{GOOD * 3}</p>"
    page = f"<body><p>Our site</p>{start}{article}<div class=sidebar><p>Most read, today.</p></div>{end}</body>"
    text = html_text.main_text(page)
    assert (GOOD * 5).strip() in text and "Most read" not in text


@pytest.mark.parametrize("start", ["<div class='overflow-hidden'>", "<div style='overflow:hidden'>", "<div class='hidden-print'>",
                                   "<div hidden=until-found>", '<div class="a"">', "<div class=a'>", '<div title="a > b" class=\'x\'>'])
def test_an_article_in_an_element_that_seems_hidden_or_broken(start):
    page = f"<body>{start}<p>{GOOD * 2}</p><p title=\"x\">{GOOD * 3}</p></div></body>"
    assert html_text.main_text(page) == (GOOD * 5).strip()


@pytest.mark.parametrize("attributes", ["hidden", "class=a hidden=''", "aria-hidden='true'", "style='display: none'", 'style="visibility:hidden"'])
def test_hidden_elements_are_left_out(attributes):
    page = f"<body><p>{GOOD * 2}</p><div {attributes}><p>{GOOD * 9} unseen</p></div><p>{GOOD * 3}</p></body>"
    assert html_text.main_text(page) == (GOOD * 5).strip()


def test_many_comments_do_not_outweigh_the_article():
    comments = f"<div class=comments>{f'<p>{GOOD}</p>' * 300}</div>"
    assert html_text.main_text(f"<body><div><p>{GOOD * 3}</p><p>{GOOD * 2}</p></div>{comments}</body>") == (GOOD * 5).strip()


def test_main_text_of_a_page():
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>"
            "We use cookies, ok?</div><div id=main><h2>Head&amp;line</h2><p>First <b>para</b>graph, long enough to count.<p>Second one, "
            "also long enough, with more words.<script>var a='<p>';</script><form>Mail <input></form></div><div class=comments><p>I disagree, "
            "sir, with all of this!</p></div><footer>(c)</footer></body></html>")
    assert html_text.main_text(page) == ("Head&line First paragraph, long enough to count. Second one, also long enough, "
                                         "with more words.")
    assert html_text.main_text("") == html_text.main_text("<p>") == ""

import random

import pytest

from classpulse.llm.spot_join import similar_documents
from classpulse.llm.spotsigs import (_common_words, _word_shares, learn_anchors, likeness, set_likeness, signatures,
                                     spot_fingerprint)
from tests.llm.test_duplicates import components

ANCHORS = frozenset("the a is and on in by".split())


def made_up_texts(seed, families, copies, words=60):
    """Invented prose in two languages, each text with altered copies."""
    draw = random.Random(seed)
    common = {"x": ["the", "of", "is", "and"], "y": ["der", "von", "ist", "und"]}
    texts = []
    for family in range(families):
        lang = "xy"[family % 5 == 0]
        text = [draw.choice(common[lang]) if draw.random() < 0.4 else f"{lang}{draw.randrange(3000)}"
                for _ in range(words)]
        for _ in range(copies):
            texts.append(" ".join(text))
            text = list(text)
            text[draw.randrange(words)] = f"new{draw.randrange(10 ** 6)}"
    return texts


def test_anchors_are_the_common_words_of_every_language(spark, no_docs):
    texts = made_up_texts(1, 300, 1) + ["7 8 9"]
    docs = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",)], "text string")
    assert learn_anchors(docs) == set("the of is and der von ist und".split())
    assert learn_anchors(no_docs) == frozenset()


def test_fingerprints_follow_the_prose(spark, odd_docs):
    rows = odd_docs.select("text", spot_fingerprint(odd_docs.text, ANCHORS).alias("f")).collect()
    by_text = {r.text: r.f for r in rows}
    assert by_text[None] == by_text[""] == ""
    long = "The cat sat on a mat while the dog slept and the bird sang in the tall tree by the river"
    texts = spark.createDataFrame([(long, long + " menu login", "Ein Haus ist alt und der Wald ist dunkel")],
                                  "a string, b string, c string")
    prints = texts.select(*[spot_fingerprint(texts[c], ANCHORS).alias(c) for c in "abc"])
    near, far = prints.select(likeness(prints.a, prints.b), likeness(prints.a, prints.c)).first()
    assert near > 0.6 > far


def test_an_inserted_word_changes_few_signatures_of_a_list():
    words = [f"w{k}" for k in range(2000)]
    before, after = (signatures(" ".join(w), ANCHORS) for w in (words, [*words[:50], "new", *words[50:]]))
    assert len(before) > 100 and len(before ^ after) < 20


def test_likeness_is_jaccard_at_any_lengths():
    a, b = "".join(f"{k:08x}" for k in range(10)), "".join(f"{k:08x}" for k in range(5, 20))
    assert set_likeness(a, b) == 5 / 20
    assert set_likeness(b, "".join(f"{k:08x}" for k in range(5, 6))) == 1 / 15
    assert set_likeness("", "") == 1 and set_likeness("", a) == 0


@pytest.mark.parametrize("least, block", [(0.8, 128), (0.5, 3)])
def test_similar_documents_equal_all_comparisons(spark, odd_docs, least, block):
    texts = made_up_texts(2, 12, 9) + made_up_texts(3, 3, 2, words=8)
    docs = spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.union(odd_docs.where("doc_id > 1").select("doc_id", "text")).repartition(3)
    prints = docs.select("doc_id", spot_fingerprint(docs.text, learn_anchors(docs)).alias("f")).collect()
    nodes = {k: r.f for k, r in enumerate(sorted(prints, key=lambda r: r.doc_id))}
    ids = sorted(r.doc_id for r in prints)

    def alike(a, b):
        return set_likeness(nodes[a], nodes[b]) >= least

    roots = components(list(nodes), alike)
    wanted = sorted((ids[k], ids[roots[k]], sum(alike(k, m) for m in nodes) - 1) for k in nodes)
    got = similar_documents(docs, least, block=block).collect()
    assert sorted(map(tuple, got)) == wanted
    assert max(links for *_, links in wanted) > 2


def test_similar_documents_of_odd_tables(spark, odd_docs, no_docs):
    rows = similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.class_id for r in rows if r.doc_id in (4, 5, 6)} == {4}
    assert {(r.class_id, r.links) for r in rows if r.doc_id is None} == {(None, 1)}
    assert similar_documents(no_docs).count() == 0


def test_common_words_are_counted_in_every_text(spark):
    # Made-up words: five make up just over 1 in 100 words of the texts, five just under.
    above, below = [f"over{k}" for k in range(5)], [f"under{k}" for k in range(5)]
    texts = []
    for n in range(4000):
        words = [w for k, w in enumerate(above) if (n + 97 * k) % 4000 < 808]
        words += [w for k, w in enumerate(below) if (n + 389 * k) % 4000 < 792]
        texts.append((" ".join(["the", "the", *words, *[f"w{n}x{k}" for k in range(18 - len(words))]]),))
    # Copies of one text count once.
    docs = spark.createDataFrame(texts + [("only copies here",)] * 3000, "text string")
    assert learn_anchors(docs) == {"the", *above}


def test_searches_for_common_words_look_up_no_copies(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(t,) for t in made_up_texts(4, 40, 1) * 2], "text string")
    searched, search = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, *args: searched.append(rows) or search(rows, *args))
    assert learn_anchors(docs) >= {"the", "of", "is", "and"}
    for rows in searched:
        rows.explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Join" not in plans and "Exchange" not in plans


@pytest.mark.parametrize("copies", [1, 30])
def test_tasks_hand_on_only_words_that_may_be_common(spark, copies):
    # Made-up words: "here" is common in half of the parts only, every other word is in one text.
    texts = [(f"the {'here' if n < 500 else f'x{n}'} " + " ".join(f"w{n}x{k}" for k in range(48)), 1.0)
             for n in range(1000)]
    texts = [t for t in texts for _ in range(copies)] + [(t, 1.0 - copies) for t, _ in texts if copies > 1]
    rows = spark.createDataFrame(texts, "text string, weight double").coalesce(4)
    assert _common_words(rows, frozenset(), 0.1, 0.0099) == (1000, {"the", "here"})
    assert _common_words(rows, frozenset(), 0.1, 0.0101) == (1000, {"the"})
    if copies == 1:
        sums = rows.mapInArrow(_word_shares(frozenset(), 0.1, 0.0005),
                               "word string, share double, texts double, read long")
        assert {r.word for r in sums.collect()} == {"", "the", "here"}

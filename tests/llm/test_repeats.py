import hashlib
import random

import numpy as np
import pytest

from classpulse.llm import repeats


def directly(docs):
    """Every 50-byte string looked up in all documents with a smaller id."""
    data = [((-1 << 63) if i is None else i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, t in data:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(first.get(t[k:k + 50], i), i)
    rows = []
    for (doc_id, _), (i, t) in zip(docs, data):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        left = bytes(b for b, g in zip(t, gone) if not g)
        rows.append((doc_id, len(t), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return sorted(rows, key=str)


def made_up_docs(seed):
    """Texts that share passages of many lengths, also over repeated letters and letters of several bytes."""
    draw = random.Random(seed)
    words = ["the", "of", "a", "straße", "漢字", "tion", "and", "x"]
    passages = [" ".join(draw.choice(words) for _ in range(draw.randrange(5, 60))) for _ in range(12)]
    passages += ["a" * 60, "ab" * 40, "-" * 49, "-" * 51]
    docs = []
    for i in range(60):
        text = "".join(draw.choice(passages)[draw.randrange(9):] + str(draw.random())
                       for _ in range(draw.randrange(6)))
        docs.append((draw.randrange(1000) * 10 + i % 10, text))
    return list({d[0]: d for d in docs}.values()) + [(99_999, docs[0][1]), (99_998, docs[0][1])]


@pytest.mark.parametrize("seed", range(3))
def test_removed_bytes_match_a_direct_search(spark, seed):
    docs = made_up_docs(seed) + [(-3, None), (None, "q" * 70), (100_000, "q" * 70), (100_001, "é" * 25)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted((tuple(r) for r in repeats.remove_repeats(df).collect()), key=str) == directly(docs)


def test_every_string_has_one_anchor_chosen_by_its_bytes():
    draw = np.random.default_rng(1)
    text = draw.integers(97, 100, 3000).astype(np.uint8)
    text[700:1300] = text[2000:2600]
    text[100:260] = 97
    ends = np.array([30, 80, 81, 1500, 3000])
    anchors, _, first, last = repeats.find_anchors(text, ends)
    chosen, seen = {}, []
    for anchor, a, b in zip(anchors, first, last):
        for start in range(a, b + 1):
            assert start <= anchor <= start + repeats.LENGTH - repeats.CONTEXT
            seen.append(start)
            assert chosen.setdefault(text[start:start + 50].tobytes(), anchor - start) == anchor - start
    begins = np.append(0, ends[:-1])
    assert seen == [s for a, b in zip(begins, ends) for s in range(a, b - 49)]


def test_repeated_ids_and_missing_rows(spark, odd_docs, no_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted((tuple(r) for r in repeats.remove_repeats(odd_docs).collect()), key=str) == directly(docs)
    assert repeats.remove_repeats(no_docs).count() == 0

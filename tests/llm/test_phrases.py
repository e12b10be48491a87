import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classpulse.llm import phrases


def directly(docs, least, top, covered=80):
    """Collocations counted phrase by phrase."""
    found = []
    for lang in {d[1] or "und" for d in docs}:
        counts, total = Counter(), 0
        for text in (d[0] or "" for d in docs if (d[1] or "und") == lang):
            text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            for piece in re.split("[.,;:!?\n-\r]", text):
                words = re.findall("[^ \t]+", piece)
                total += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 5)
                              for i in range(len(words) - k + 1))
        frequent = {p: c for p, c in counts.items() if c >= least}
        rows = []
        for phrase, a in frequent.items():
            around = [c for p, c in frequent.items() if len(p) > len(phrase) and any(
                p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if len(phrase) < 2 or any(100 * c >= covered * a for c in around):
                continue
            parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(parts))
            rows.append((-score, -a, " ".join(phrase).encode(), *parts[k]))
        found += [(lang, n, name.decode(), -a, left, right, total, -score)
                  for n, (score, a, name, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up_docs(seed):
    draw = random.Random(seed)
    words = ["Of", "the", "und", "ß", "é'x", "extraordinarily-long-word", "a", "b", "c1", "\x1c", "漢字"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ";", "!?"]
    docs = [("".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))),
             draw.choice(["en", "en", "de", None])) for _ in range(80)]
    return docs + [("New York City hall " * 9, "en"), (None, "en"), ("", None), (" .\n", "fr"), ("x", "fr")]


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_match_counts_of_every_phrase(spark, seed):
    docs = made_up_docs(seed)
    counted = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(counted, least=5, top=40).collect())
    assert got == directly(docs, 5, 40)


def test_shards_hold_every_text_of_their_language():
    docs = [((t or "").encode(), lang or "und") for t, lang in made_up_docs(3)]
    batches = pa.table({"text": [t for t, _ in docs], "lang": [lang for _, lang in docs]}).to_batches(7)
    shards = list(phrases._shards(batches, 500))
    for lang in {d[1] for d in docs}:
        held = b"\n".join(text.tobytes() for name, text in shards if name == lang)
        assert held == b"\n".join(t for t, name in docs if name == lang).lower()
    assert len(shards) > 4


def test_index_lists_every_phrase():
    rng = np.random.default_rng(5)
    words = np.append(0, rng.integers(0, 4, 300))
    index = phrases.WordIndex(words)
    start, size, first = index.single_words()
    phrase = [first]
    for length in range(1, 5):
        wanted = Counter(tuple(words[i:i + length].tolist()) for i in range(len(words) - length + 1))
        wanted = {p: c for p, c in wanted.items() if 0 not in p}
        assert dict(zip(zip(*(p.tolist() for p in phrase)), size.tolist())) == wanted
        start, size, word, owner = index.extend_left(start, size)
        phrase = [word, *(p[owner] for p in phrase)]


def test_no_documents_give_no_phrases(spark, no_docs):
    assert phrases.collocations(no_docs).count() == 0

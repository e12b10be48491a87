import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from classpulse.llm import packing, records
from classpulse.llm.token_counts import encoded_lengths, length_histogram
from classpulse.llm.tokens import TextEncoder, default_tokenizer, text_encoder


def plain_ids(texts):
    tokenizer = text_encoder(default_tokenizer()).tokenizer
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_equals_plain_tokenizer():
    draw = random.Random(3)
    texts = ["".join(draw.choice(" \n\tab'.!s\x1c\x85 é漢　 A²") for _ in range(draw.randint(0, 25)))
             for _ in range(5000)] + [None, "it's.\nx", "one two. Three,\nfour"]
    made = text_encoder(default_tokenizer()).encode(pa.array(texts))
    assert [m.tolist() for m in made] == plain_ids(texts)


def test_encoder_keeps_little_between_tasks():
    encoder = TextEncoder(default_tokenizer())
    for start in range(0, 800_000, 200_000):  # made-up words, each of them new
        encoder.encode(pa.array([" ".join(f"w{k}" for k in range(n, n + 500)) for n in range(start, start + 200_000, 500)]))
    held = [encoder.pieces, encoder.ids.flat, encoder.ids.lengths, encoder.ids.starts]
    assert sum(part.nbytes for part in held) < 10_000_000


def test_histogram_answers_every_limit(spark, odd_docs, no_docs):
    lengths = np.array([len(x) for x in plain_ids([r.text for r in odd_docs.collect()])])
    rows = length_histogram(encoded_lengths(odd_docs, default_tokenizer())).collect()
    assert {r.length for r in rows} == set(lengths.tolist())
    for r in rows:
        assert r.documents == (lengths == r.length).sum()
        assert r.tokens_within == np.minimum(lengths, r.length).sum()
        assert r.tokens_lost == (lengths - np.minimum(lengths, r.length)).sum()
        assert r.share_within == pytest.approx((lengths <= r.length).mean())
    assert length_histogram(encoded_lengths(no_docs, default_tokenizer())).count() == 0


def test_records_round_trip(spark, odd_docs, scratch):
    records.write_token_records(odd_docs, f"{scratch}/r", default_tokenizer(), end_id=0)
    index = records.read_index(spark, f"{scratch}/r")
    read = records.read_token_records(index.orderBy("offset"), f"{scratch}/r").collect()
    rows = odd_docs.collect()
    wanted = sorted((r.doc_id or 0, tuple(ids + [0]))
                    for r, ids in zip(rows, plain_ids([r.text for r in rows])))
    assert sorted((r.doc_id or 0, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in read) == wanted
    at = 0
    for r in sorted(read, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids) // 4
    ids = [r.doc_id or 0 for r in sorted(read, key=lambda r: r.start)]
    assert ids == sorted(ids)


def test_damaged_record_is_noticed():
    whole = records.frame(b"payload")
    assert records.unframe(whole) == b"payload"
    for at in range(len(whole)):
        with pytest.raises(records.CorruptRecord):
            records.unframe(whole[:at] + bytes([whole[at] ^ 1]) + whole[at + 1:])


def test_pieces_and_packing(spark, odd_docs, no_docs):
    pieces = packing.token_pieces(odd_docs, default_tokenizer(), 64, 2)
    packed = packing.pack_pieces(pieces, 64, group_rows=50).toPandas()
    rows = odd_docs.collect()
    wanted = sorted(zlib.crc32(np.array(ids + [2], "<u4").tobytes())
                    for ids in plain_ids([r.text for r in rows]) if len(ids) < 64)
    whole = packed[(packed.start == 0) & (packed.length < 64)].merge(
        packed.groupby("doc_id", dropna=False).size().rename("n").reset_index(), on="doc_id")
    assert set(wanted) >= {zlib.crc32(i) for i in whole[whole.n == 1].ids}
    assert packed.length.sum() == sum(len(x) + 1 for x in plain_ids([r.text for r in rows]))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 64
    assert packing.pack_pieces(packing.token_pieces(no_docs, default_tokenizer(), 64, 2), 64).count() == 0


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(4)
    for _ in range(200):
        lengths = draw.integers(1, 33, draw.integers(1, 40))
        bins, _ = packing.best_fit_decreasing(lengths, 32)
        assert np.bincount(bins, weights=lengths).max() <= 32
        assert -(-lengths.sum() // 32) <= packing.least_bins(lengths, 32) <= bins.max() + 1
    assert packing.least_bins(np.array([17] * 5), 32) == 5


def test_packing_over_several_rounds_keeps_every_piece(spark):
    draw = np.random.default_rng(8)
    lengths = [int(n) for n in draw.choice([23, 29, 31, 37, 41], 1500)]
    pieces = spark.createDataFrame([(n,) for n in lengths], "length long")
    packed = packing.pack_pieces(pieces, 100, group_rows=12).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    assert packed.groupby("sequence_id").length.sum().max() <= 100
    assert (packed.sequence_id // 2 ** 48).max() > 1

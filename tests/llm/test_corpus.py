import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from classpulse.llm import warc
from classpulse.llm.jobs import held_out
from classpulse.llm.language import codewords, identify_languages, learn_languages
from classpulse.llm.mixing import mix_sources, temperature_weights
from classpulse.llm.sharding import shard_by_size


def test_temperature_weights():
    shares = [0.8, 0.15, 0.05]
    even = temperature_weights(shares, target_entropy=0.9)
    assert -sum(w * np.log(w) for w in even) / np.log(3) == pytest.approx(0.9, abs=1e-9)
    limited = temperature_weights(shares, max_repeats=2)
    repeats = [w / s for w, s in zip(limited, shares)]
    assert max(repeats) / min(repeats) == pytest.approx(2)


def test_mixing_meets_weights_and_keeps_all(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', 5 + cast(id % 7 as int)) as text",
                                        "if(id % 10 < 8, 'big', 'small') as source")
    rows = mix_sources(docs, max_repeats=2.5).select("row.doc_id", "source", "tokens", "weight").toPandas()
    assert rows.doc_id.nunique() == 3000
    held = rows.groupby("source").tokens.sum() / rows.tokens.sum()
    for source, weight in rows.groupby("source").weight.first().items():
        assert held[source] == pytest.approx(weight, abs=0.01)
    assert {r.row.rank for r in mix_sources(odd_docs, max_repeats=2).collect()} == set(range(14))
    assert mix_sources(no_docs, max_repeats=2).count() == 0


@pytest.mark.parametrize("max_rows", [40, 500_000])
def test_shards_are_even_and_gapless(spark, odd_docs, no_docs, max_rows):
    docs = spark.range(900).selectExpr("if(id < 300, 7, id) as doc_id", "repeat('é', cast(id % 50 as int)) as text")
    rows = shard_by_size(docs, 8, max_rows=max_rows).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 900 and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    ordered = rows.sort_values(["shard", "slot"]).doc_id
    assert ordered.is_monotonic_increasing
    assert shard_by_size(odd_docs, 4).count() == 14
    assert shard_by_size(no_docs, 4).count() == 0


def test_languages(spark, odd_docs, no_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(docs.doc_id)))
    found = identify_languages(docs.where(held_out(docs.doc_id)), model).select("row.lang", "lang_pred")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = identify_languages(odd_docs, model).collect()
    assert {r.row.doc_id for r in odd if r.lang_pred == "und"} == {4, 5, 6}
    assert all(0 <= r.score <= 1 for r in odd)
    nothing = identify_languages(odd_docs, learn_languages(no_docs)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_codewords_differ():
    for languages in (2, 4, 6, 30):
        codes = codewords(languages)
        distances = (codes[:, None] != codes).sum(axis=2) + np.eye(languages) * codes.shape[1]
        assert distances.min() >= max(1, codes.shape[1] // 5)


def test_warc_round_trip_in_ranges(spark, scratch):
    # Made up for the test: payloads that hold gzip's first bytes and a whole gzip member.
    inner = warc.encode_record(99, None, b"inner", "0", None, "1970-01-01T00:00:00Z").decode("latin-1")
    pages = [(1, "http://x/a b", "é" * 600), (2, None, "é" * 600), (3, "http://x/\r\nX: 1", None),
             (4, "http://x", "\x1f\x8b\x08" + inner), (-5, "u", "short"), (6, "u", "short")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_warc(rows, f"{scratch}/w")
    for split_bytes in (50, 1 << 20):
        got = {r.page_id: r for r in warc.read_warc(spark, f"{scratch}/w", split_bytes).collect()}
        assert len(got) == 6
        for page_id, _, html in pages:
            payload = (html or "").encode()
            assert got[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
            assert got[page_id].payload_bytes == len(payload)
            assert got[page_id].payload == (None if page_id == 1 else payload)
        assert (got[1].record_type, got[1].refers_to) == ("revisit", 2)


def test_cut_off_record_is_an_error():
    whole = warc.encode_record(1, "u", bytes(range(256)) * 50, "0", None, "1970-01-01T00:00:00Z")
    source = pa.BufferReader(b"junk" + whole + whole[:-9])
    with pytest.raises(warc.DamagedArchive):
        list(warc.records_in(source, 0, 10_000))


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, "").columns == odd_docs.columns
        assert stage(spark, no_docs, "").count() == 0
    packed = corpus_pipeline.packed(spark, odd_docs, "")
    assert packed.select("doc_id").distinct().count() == odd_docs.select("doc_id").distinct().count()
    assert corpus_pipeline.packed(spark, no_docs, "").count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_mixing_reads_every_document_at_least_once(spark, seed):
    # The sizes are such that the largest source is read a little less than once by rounding.
    rng = np.random.default_rng(seed)
    docs = [(k, "word " * int(rng.choice([0, 0, 1, 7])), "ab"[int(k % 3 == 0)]) for k in range(1700 + seed)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    assert mix_sources(df, max_repeats=2.0).select("row.doc_id").distinct().count() == len(docs)


def test_numerals_are_not_letters(spark, odd_docs):
    model = learn_languages(odd_docs)
    assert model.languages
    assert [model.predict(t)[0] for t in ("² ½", "①", "12", "")] == ["und"] * 4
    assert model.predict("漢字 und Straße")[0] != "und"


def test_no_pages_give_an_empty_archive(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/none")
    assert warc.read_warc(spark, f"{scratch}/none").count() == 0


def test_a_corpus_without_labels_is_kept(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == odd_docs.count()

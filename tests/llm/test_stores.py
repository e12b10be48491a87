import pytest

from classpulse.llm import records, warc
from classpulse.llm.stores import open_store, store_address


@pytest.mark.parametrize("path, address", [
    ("/data/run", "/data/run"), ("file:/data/run", "file:///data/run"),
    ("file:///data/run", "file:///data/run"), ("s3a://corpus/run", "s3://corpus/run"),
    ("hdfs://name:8020/run", "hdfs://name:8020/run"), ("gs://corpus/run", "gs://corpus/run")])
def test_addresses_that_spark_takes(path, address):
    assert store_address(path) == address


def test_local_paths_open(scratch):
    assert open_store(f"file:{scratch}")[1] == open_store(scratch)[1] == scratch


def test_unknown_stores_fail_before_any_work(spark, no_docs):
    path = "wasbs://corpus@account/run"
    for job in (lambda: records.write_token_records(no_docs, path, "no such tokenizer"),
                lambda: records.read_token_records(no_docs, path),
                lambda: warc.write_warc(no_docs, path), lambda: warc.read_warc(spark, path)):
        with pytest.raises(ValueError, match="wasbs"):
            job()

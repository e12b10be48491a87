"""Corpus jobs: each applies one operator to a whole table under ``data_dir``.

``tokenizer`` is the path of a byte-level BPE file; by default the one in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.exact_dedup import find_exact_duplicates
from classpulse.llm.language import identify_languages, learn_languages
from classpulse.llm.mixing import mix_sources
from classpulse.llm.packing import pack_pieces, token_pieces
from classpulse.llm.phrases import collocations
from classpulse.llm.records import read_index, read_token_records, write_token_records
from classpulse.llm.repeats import remove_repeats
from classpulse.llm.sharding import shard_by_size
from classpulse.llm.simhash import group_near_duplicates
from classpulse.llm.token_counts import encoded_lengths, length_histogram
from classpulse.llm.tokens import default_tokenizer
from classpulse.llm.warc import read_warc, write_warc
from classpulse.session import fresh_path, shared_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def mixed_sources(spark: SparkSession, data_dir: str, max_repeats: float = 2.0) -> DataFrame:
    """The training order of documents when small sources are read up to ``max_repeats`` times."""
    mixed = mix_sources(read_documents(spark, data_dir), max_repeats=max_repeats)
    return mixed.select("row.doc_id", "source", "tokens", "weight", "pass", "position")


def token_records(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                  path: str | None = None) -> DataFrame:
    """Write the corpus as token records, then describe each document from the files."""
    path = path or fresh_path(spark, "token-records")
    write_token_records(read_documents(spark, data_dir), path, tokenizer or default_tokenizer(),
                        end_id=0)
    index = read_index(spark, path)
    files = max(1, index.select("file").distinct().count())
    in_order = index.repartitionByRange(files, "file").sortWithinPartitions("file", "offset")
    return read_token_records(in_order, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return find_exact_duplicates(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_length_histogram(spark: SparkSession, data_dir: str,
                           tokenizer: str | None = None) -> DataFrame:
    """How many tokens the corpus has, whole or cut to any context limit."""
    return length_histogram(encoded_lengths(read_documents(spark, data_dir),
                                            tokenizer or default_tokenizer()))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """A shard of near-equal bytes and a place in it for every document."""
    return shard_by_size(read_documents(spark, data_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return group_near_duplicates(read_documents(spark, data_dir), shingle=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store all pages in WARC archives, then describe each page from its record."""
    path = path or fresh_path(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                     capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as possible."""
    return pack_documents(read_documents(spark, data_dir), tokenizer, capacity, end_id)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Where every piece of ``docs`` lies: sequence, offset, and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer or default_tokenizer(), capacity, end_id)
    return pack_pieces(pieces.select("doc_id", "piece", "start", F.col("length").cast("long"),
                                     F.crc32("ids").alias("ids_crc32")), capacity)


def held_out(doc_id: Column) -> Column:
    """Documents kept from training: a third by checksum of the id, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"),
        "lang_pred", "score", "ambiguous")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return remove_repeats(read_documents(spark, data_dir))

"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.exact_dedup import find_exact_duplicates
from classpulse.llm.jobs import pack_documents, read_documents
from classpulse.llm.language import identify_languages, learn_languages
from classpulse.llm.mixing import mix_sources
from classpulse.llm.simhash import drop_near_duplicates
from classpulse.session import fresh_path, shared_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit two languages nearly as well.

    Languages are learned from the documents' own labels; without any, all documents stay.
    """
    shared_root(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return (identify_languages(docs, model)
            .where(~F.col("ambiguous")).select("row.*"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with equal text."""
    shared_root(spark)
    return find_exact_duplicates(docs).where("kept").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with nearly the same three-word shingles."""
    shared_root(spark)
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat part of the small sources, so that large ones weigh less; none is thinned out."""
    shared_root(spark)
    return mix_sources(docs, max_repeats=1.25).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    shared_root(spark)
    return pack_documents(docs)


STAGES = [("language ID", known_language), ("exact dedup", without_copies),
          ("near-dedup", without_near_copies), ("source mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the packed sequences' contents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Readers for the session export and its lookup tables.

Each table is read with its declared schema from a Parquet path. Any connector that
yields the same columns can stand in: the operators only see DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.sources.schemas import (CATALOG_SCHEMA, HOLIDAY_SCHEMA, RULES_SCHEMA,
                                        SESSION_COLUMNS, SESSION_SCHEMA)


def nan_to_null(column: str) -> F.Column:
    """NaN becomes null: in Spark NaN compares greater than any number and is not null."""
    return F.when(F.isnan(F.col(column)), F.lit(None).cast("double")).otherwise(F.col(column))


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Every saved version of every session, repeats included; NaN counts become null."""
    raw = spark.read.schema(SESSION_SCHEMA).parquet(path)
    return raw.withColumn("head_count", nan_to_null("head_count")).select(*SESSION_COLUMNS)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOLIDAY_SCHEMA).parquet(path)


@dataclass(frozen=True)
class SessionTables:
    """The four inputs of a scoring run."""

    sessions: DataFrame
    catalog: DataFrame
    rules: DataFrame
    holidays: DataFrame


def read_tables(spark: SparkSession, folder: str) -> SessionTables:
    """Read ``class_sessions``, ``class_catalog``, ``cleaning_rules`` and
    ``holiday_calendar`` from ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")
    return SessionTables(
        sessions=read_sessions(spark, f"{folder}/class_sessions.parquet"),
        catalog=read_catalog(spark, f"{folder}/class_catalog.parquet"),
        rules=read_rules(spark, f"{folder}/cleaning_rules.parquet"),
        holidays=read_holidays(spark, f"{folder}/holiday_calendar.parquet"),
    )

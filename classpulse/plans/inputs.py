"""Shared inputs of the jobs: the tables of a data folder and their current states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import versions
from classpulse.sources.readers import SessionTables, read_tables


def tables(spark: SparkSession, data_dir: str) -> SessionTables:
    return read_tables(spark, data_dir)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every session in the export of ``data_dir``."""
    return versions.current_sessions(tables(spark, data_dir).sessions)

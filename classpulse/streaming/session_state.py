"""Current session states kept up to date from the export read as a stream.

The export folder is read with Structured Streaming and each micro-batch is upserted
into a ``LatestStateTable`` keyed by ``session_id``: a row replaces the stored one
only when its version is higher. Offsets are checkpointed, so the job can be stopped
after any batch and restarted; a replayed batch is harmless because the upsert is
idempotent. The stored table then equals the batch computation of current states,
whatever the batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.sources.readers import nan_to_null
from classpulse.sources.schemas import SESSION_COLUMNS, SESSION_SCHEMA
from classpulse.sources.tables import LatestStateTable


def session_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The export at ``source`` (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).withColumn("head_count", nan_to_null("head_count"))


def state_table(spark: SparkSession, table_path: str) -> LatestStateTable:
    return LatestStateTable(spark, table_path, SESSION_SCHEMA)


def run_session_state(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Consume everything available at ``source`` into the state table, then stop.

    Call again with the same ``checkpoint`` to pick up files added since.
    """
    table = state_table(spark, table_path)
    query = (session_stream(spark, source, files_per_batch).select(*SESSION_COLUMNS)
             .writeStream.foreachBatch(lambda batch, _: table.upsert(batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()

"""Continuous ingestion of delivered archives.

Each micro-batch of archive rows is unpacked and typed exactly like the batch
ingestion, then added to the tables ``responses`` and ``quarantine`` of a
database as one partition. Spark replays an uncommitted batch with the same
batch id and the same files, so a restart replaces that batch's partition
instead of adding to it: no archive's records appear twice and none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from qualis.schema import SURVEY_SCHEMA
from qualis.sources import archives as Z
from qualis.sources.catalog import ensure_batch_table, read_table, store_batch
from qualis.streaming.sources import with_trigger

_ACCEPTED = "archive_id bigint, record_number bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SURVEY_SCHEMA.fields)
_REJECTED = "archive_id bigint, record_number bigint, reason string, column_name string"


def _ensure_tables(spark: SparkSession, database: str) -> None:
    ensure_batch_table(spark, f"{database}.responses", _ACCEPTED)
    ensure_batch_table(spark, f"{database}.quarantine", _REJECTED)


def start_archive_ingest(stream: DataFrame, database: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion query; accepted rows go to ``<database>.responses``, rejects to ``<database>.quarantine``."""
    _ensure_tables(stream.sparkSession, database)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = Z.type_records(Z.unpack_archives(batch)).persist()
        try:
            store_batch(Z.accepted_records(typed), f"{database}.responses", batch_id)
            store_batch(Z.rejected_records(typed), f"{database}.quarantine", batch_id)
        finally:
            typed.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def read_ingested(spark: SparkSession, database: str) -> DataFrame:
    """All accepted records ingested so far."""
    _ensure_tables(spark, database)
    return read_table(spark, f"{database}.responses").drop("batch_id")


def read_quarantined(spark: SparkSession, database: str) -> DataFrame:
    """All records rejected so far."""
    _ensure_tables(spark, database)
    return read_table(spark, f"{database}.quarantine").drop("batch_id")

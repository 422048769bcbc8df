"""Archive ingestion jobs: unpack delivered zip extracts into a typed raw
response table, a quarantine of rejected records and a per-archive inventory.

A rerun replaces the table that it stores; re-delivered archives are read again under
their own archive_id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from qualis.operators.cleaning import clean
from qualis.operators.panel import latest_versions, version_history
from qualis.schema import ID_COLUMN, SURVEY_CLEANING, SURVEY_COLUMNS
from qualis.session import shared_result, write_once
from qualis.sources import archives as Z
from qualis.sources.catalog import read_parts, read_table, store_by_part, write_table
from qualis.sources.csvfiles import CSV_MISSING_TOKENS, unpack_extracts
from qualis.sources.tables import read_table as read_parquet
from qualis.sources.tables import read_survey, table_path


@dataclass(frozen=True)
class IngestTargets:
    responses: str = "ingest.survey_responses"
    quarantine: str = "ingest.quarantine"
    inventory: str = "ingest.archive_inventory"
    extract_quarantine: str = "ingest.extract_quarantine"
    merged: str = "ingest.merged_responses"
    history: str = "ingest.response_history"
    clean: str = "ingest.clean_responses"


DEFAULT_TARGETS = IngestTargets()


def _unpacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archives' records, unpacked once per session and input version for all outputs."""
    return shared_result(spark, "unpacked_archives", table_path(data_dir, "survey_archives"),
                         lambda: Z.unpack_archives(read_parquet(spark, data_dir, "survey_archives")))


def _stored(df: DataFrame, name: str) -> DataFrame:
    write_table(df, name)
    return read_table(df.sparkSession, name)


def ingest_survey_archives(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """Every accepted response record of every readable archive, typed, keyed by (archive_id, record_number)."""
    return _stored(Z.accepted_records(Z.type_records(_unpacked(spark, data_dir))), targets.responses)


def quarantined_survey_records(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """Every rejected record with its reason and, for bad values, the first offending column."""
    return _stored(Z.rejected_records(Z.type_records(_unpacked(spark, data_dir))), targets.quarantine)


def archive_inventory(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """Per delivered archive: readable, member path and accepted / rejected record counts."""
    unpacked = _unpacked(spark, data_dir)
    archives = read_parquet(spark, data_dir, "survey_archives")
    return _stored(Z.inventory(archives, unpacked, Z.type_records(unpacked)), targets.inventory)


def survey_csv_extract_read(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """Every accepted record of the loose CSV extracts, typed, keyed by (extract_id, record_number).

    Rejected records, those of files with a wrong header included, go to the
    extracts' own quarantine table with their reason. A file with a wrong header
    and no records, or an empty one, has one row there without a record number.
    """
    unpacked = write_once(unpack_extracts(read_parquet(spark, data_dir, "survey_extracts")), "extracts")
    typed = Z.type_records(unpacked, missing_tokens=CSV_MISSING_TOKENS)
    rejected = Z.rejected_records(typed).unionByName(Z.files_without_records(unpacked))
    write_table(rejected.withColumnRenamed("archive_id", "extract_id"), targets.extract_quarantine)
    return Z.accepted_records(typed).withColumnRenamed("archive_id", "extract_id")


def _versions(spark: SparkSession, data_dir: str, targets: IngestTargets) -> DataFrame:
    """All stored and newly delivered versions of the responses; records without a response id are left out."""
    delivered = survey_csv_extract_read(spark, data_dir, targets).drop("extract_id", "record_number")
    return read_survey(spark, data_dir).unionByName(delivered).where(f"{ID_COLUMN} IS NOT NULL")


def merge_survey_extracts(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """The survey brought up to date with the CSV extracts: each response once, in its latest version.

    Versions are taken whole, from whichever source holds the latest, so files
    may arrive in any order or twice. Records without a response id are left out.
    The stored table is divided by quarter, and only quarters that changed are
    written again.
    """
    store_by_part(latest_versions(_versions(spark, data_dir, targets), [ID_COLUMN], "received_at"), targets.merged, "quarter")
    return read_parts(spark, targets.merged)


def response_history(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """Every version of each response with the period in which it was current, stored as a table.

    The survey as it stood at a moment is the rows whose period holds it. Files
    delivered twice and repeated rows add no version.
    """
    return _stored(version_history(_versions(spark, data_dir, targets), ID_COLUMN, "received_at"), targets.history)


def refresh_clean_survey(spark: SparkSession, data_dir: str, targets: IngestTargets = DEFAULT_TARGETS) -> DataFrame:
    """The daily refresh: clean the newest version of each response from all sources, stored by quarter.

    Sources are the stored responses, the delivered archives and the loose
    extracts. Rejected records go to the quarantine tables and archives that
    don't open show in the inventory. Only quarters whose clean rows changed are
    written again.
    """
    archived = ingest_survey_archives(spark, data_dir, targets)
    quarantined_survey_records(spark, data_dir, targets)
    archive_inventory(spark, data_dir, targets)
    extracts = survey_csv_extract_read(spark, data_dir, targets)
    versions = read_survey(spark, data_dir).select(*SURVEY_COLUMNS)
    for delivered in (archived, extracts):
        versions = versions.unionByName(delivered.select(*SURVEY_COLUMNS))
    latest = write_once(latest_versions(versions.where(f"{ID_COLUMN} IS NOT NULL"), [ID_COLUMN], "received_at"), "latest")
    store_by_part(write_once(clean(latest, SURVEY_CLEANING), "clean"), targets.clean, "quarter")
    return read_parts(spark, targets.clean)

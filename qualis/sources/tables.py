"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; filters and projections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey responses, as delivered."""
    return read_table(spark, data_dir, "survey_responses")

"""The same operators on other tables, to show they are column-agnostic:
``events.value`` (right-skewed, grouped by event_type) and
``documents.n_chars`` (long-tailed, grouped by lang)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualis.operators import aggregates as A
from qualis.operators import charts as V
from qualis.operators import outliers as O
from qualis.sources.tables import read_table


def events_value_describe_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events")
    return A.describe(events, ["value"], keys=["event_type"], name_col=None)


def events_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.histogram(read_table(spark, data_dir, "events"), {"value": 30}, name_col=None)


def events_value_iqr_fences_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    f = O.iqr_fences(read_table(spark, data_dir, "events"), ["value"], keys=["event_type"])
    return f.select("event_type", "count", "q1", "q3", "lower", "upper", "flagged")


def documents_length_describe_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("lang", "n_chars")
    return A.describe(docs, ["n_chars"], keys=["lang"], with_skewness=True, name_col=None)


def documents_length_iqr_fences_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("lang", "n_chars")
    f = O.iqr_fences(docs, ["n_chars"], keys=["lang"])
    return f.select("lang", "count", "q1", "q3", "lower", "upper", "flagged")

"""The whole survey study in one job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.columns import col_of
from qualis.plans import survey
from qualis.plans.loads import ETL_CLEAN
from qualis.sources.catalog import read_table, write_table

REPORT_TABLE = "audit.survey_report"
# Each report with the columns that identify its rows.
REPORTS = (
    (survey.raw_audit_summary, ()),
    (survey.missing_counts, ("column_name",)),
    (survey.column_ranges, ("column_name",)),
    (survey.stage_counts_raw, ("stage",)),
    (survey.describe_raw, ("column_name",)),
    (survey.cleaning_audit, ()),
    (survey.describe_clean, ("column_name",)),
    (survey.skewness_summary, ("column_name",)),
    (survey.high_adoption_share, ("high_adoption",)),
    (survey.raw_vs_clean_ranges, ("column_name",)),
    (survey.iqr_fences, ("column_name",)),
    (survey.iqr_outlier_count, ()),
    (survey.investment_zscore_outliers, ()),
    (survey.high_adoption_rate_by_size, ("company_size",)),
    (survey.correlation_matrix, ("col_a", "col_b")),
    (survey.stage_counts_clean, ("stage",)),
    (survey.stage_profile, ("stage",)),
    (survey.standardized_stage_profile, ("stage", "measure")),
    (survey.welch_t_test_maturity, ()),
    (survey.size_adoption_crosstab, ("company_size", "high_adoption")),
    (survey.expected_counts, ("company_size", "high_adoption")),
    (survey.chi_square_size_adoption, ()),
)


def report_figures(report: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row per figure of a report: each numeric or boolean column outside ``keys``, for each of its rows."""
    figures = [f.name for f in report.schema if f.name not in keys and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    item = F.concat_ws(", ", *[col_of(k).cast("string") for k in keys]) if keys else F.lit("")
    pairs = F.array(*[F.struct(F.lit(c).alias("figure"), col_of(c).cast("double").alias("value")) for c in figures])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(pairs))


def survey_report(spark: SparkSession, data_dir: str, clean_target: str = ETL_CLEAN, target: str = REPORT_TABLE) -> DataFrame:
    """Every figure of the survey study, from the raw audit to the hypothesis tests, in one stored table.

    The cleaned survey that the figures describe is stored beside it.
    """
    write_table(survey.shared_clean_survey(spark, data_dir), clean_target)
    figures = [report_figures(build(spark, data_dir), build.__name__, keys) for build, keys in REPORTS]
    write_table(reduce(DataFrame.unionByName, figures), target)
    return read_table(spark, target)

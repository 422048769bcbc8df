"""How the survey's columns relate, and how certain its figures are when companies answer repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.functions.columns import is_missing
from qualis.operators.certainty import median_intervals, rate_intervals
from qualis.operators.dependencies import column_dependencies as dependencies
from qualis.operators.multivariate import clustered_regression, unusual_rows
from qualis.plans.panel import ANONYMOUS_COMPANY
from qualis.plans.survey import shared_clean_survey
from qualis.session import write_once
from qualis.sources.catalog import write_table

UNUSUAL_DISTANCE = 24.3219  # exceeded by one in a thousand rows of seven normally distributed measures
PRODUCTIVITY = "productivity_change_percent"
BREAKING_TABLE = "audit.dependency_exceptions"


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned responses that lack none of the correlated measures."""
    clean = shared_clean_survey(spark, data_dir)
    for c in S.CORRELATION_COLUMNS:
        clean = clean.where(~is_missing(F.col(c), clean.schema[c].dataType))
    return clean


def unusual_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose adoption and outcome measures are unusual together, even where each one looks normal."""
    rows = _complete_rows(spark, data_dir).select("company_id", "quarter", "received_at", *S.CORRELATION_COLUMNS)
    return unusual_rows(rows, S.CORRELATION_COLUMNS, UNUSUAL_DISTANCE)


def productivity_drivers(spark: SparkSession, data_dir: str, anonymous_company: int = ANONYMOUS_COMPANY) -> DataFrame:
    """How much each adoption measure goes along with productivity change, the others being equal."""
    others = [c for c in S.CORRELATION_COLUMNS if c != PRODUCTIVITY]
    company = F.when(F.col("company_id") != anonymous_company, F.col("company_id"))
    return clustered_regression(_complete_rows(spark, data_dir), PRODUCTIVITY, others, company)


def adoption_confidence_intervals(spark: SparkSession, data_dir: str, anonymous_company: int = ANONYMOUS_COMPANY) -> DataFrame:
    """95% limits of each company size's high-adoption rate and median productivity change.

    Companies answer repeatedly, so the limits allow for whole companies being
    in the survey or not. Anonymous responses count as a company each.
    """
    by = "company_size"
    clean = shared_clean_survey(spark, data_dir)
    company = F.when(F.col("company_id") != anonymous_company, F.col("company_id"))
    rates = write_once(rate_intervals(clean, by, company, S.TARGET_COLUMN), "rates")
    medians = rates.select(by, "clusters").join(median_intervals(clean, by, company, PRODUCTIVITY), by, "left")
    both = rates.withColumn("statistic", F.lit("high_adoption_rate")).unionByName(
        medians.withColumn("statistic", F.lit(f"median_{PRODUCTIVITY}")))
    return both.select(by, "statistic", F.col("clusters").alias("companies"), "estimate", "lower", "upper")


def column_dependencies(spark: SparkSession, data_dir: str, anonymous_company: int = ANONYMOUS_COMPANY,
                        target: str = BREAKING_TABLE) -> DataFrame:
    """Survey columns that determine others, such as a country its region.

    The responses that break such a rule are stored in the table ``target``.
    """
    named = shared_clean_survey(spark, data_dir).where(F.col("company_id") != anonymous_company)
    columns = [c for c in named.columns if c in (*S.CATEGORICAL_COLUMNS, "company_id", "company_age")]
    found, breaking = dependencies(named, columns)
    write_table(breaking, target)
    return found

"""Panel views of the survey: latest submission per response and stage
transitions of companies from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.operators.cleaning import clean
from qualis.operators.dedup import split_by_repeats
from qualis.operators.panel import carried_forward, event_study, latest_versions, stage_transitions
from qualis.plans.survey import shared_clean_survey
from qualis.session import shared_result, write_once
from qualis.sources.tables import read_survey, table_path

# The survey's anonymous-respondent placeholder: its rows belong to many
# unnamed respondents, so they form no company history.
ANONYMOUS_COMPANY = 9000000


def latest_response_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response_id once: its latest submission by received_at, so corrections replace originals."""
    alone, shared = split_by_repeats(read_survey(spark, data_dir), [S.ID_COLUMN])
    return alone.unionByName(latest_versions(shared, [S.ID_COLUMN], "received_at"))


def clean_latest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned survey from the latest version of each response, so corrections replace what they correct."""
    latest = write_once(latest_response_versions(spark, data_dir), "latest")
    return clean(latest, S.SURVEY_CLEANING)


def _shared_clean_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_result(spark, "clean_latest_survey", table_path(data_dir, "survey_responses"),
                         lambda: clean_latest_survey(spark, data_dir))


def company_panel(spark: SparkSession, data_dir: str, anonymous_company: int = ANONYMOUS_COMPANY) -> DataFrame:
    """Every company in each quarter since its first answer, with its last answers carried over skipped quarters."""
    named = _shared_clean_latest(spark, data_dir).where(F.col("company_id") != F.lit(anonymous_company))
    return carried_forward(named, "company_id", "quarter", "received_at", "quarters_carried")


def company_stage_transitions(spark: SparkSession, data_dir: str, anonymous_company: int = ANONYMOUS_COMPANY) -> DataFrame:
    """How companies move between adoption stages from one quarter to the next."""
    raw = read_survey(spark, data_dir).where(F.col("company_id") != F.lit(anonymous_company))
    return stage_transitions(raw, "company_id", "quarter", S.STAGE_COLUMN, "received_at")


def adoption_event_study(spark: SparkSession, data_dir: str, anonymous_company: int = ANONYMOUS_COMPANY) -> DataFrame:
    """Companies' mean outcomes by quarters before and after they first reach high adoption."""
    named = shared_clean_survey(spark, data_dir).where(F.col("company_id") != F.lit(anonymous_company))
    return event_study(named, "company_id", "quarter", S.TARGET_COLUMN, S.OUTCOME_MEASURES, "quarters_since_adoption", "companies")


def correction_effect_on_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-adoption rate per company size over all submissions and over latest versions only, and the change."""
    latest = _shared_clean_latest(spark, data_dir)
    rows = [df.select("company_size", F.col(S.TARGET_COLUMN).cast("int").alias("high"), F.lit(is_latest).alias("is_latest"))
            for df, is_latest in ((shared_clean_survey(spark, data_dir), False), (latest, True))]
    corrected = F.col("is_latest")
    rates = rows[0].unionByName(rows[1]).where("company_size IS NOT NULL").groupBy("company_size").agg(
        F.count_if(~corrected).alias("all_responses"), F.count_if(corrected).alias("latest_responses"),
        F.avg(F.when(~corrected, F.col("high"))).alias("all_rate"), F.avg(F.when(corrected, F.col("high"))).alias("latest_rate"))
    return rates.withColumn("change", F.col("latest_rate") - F.col("all_rate"))

"""Data model of the quarterly AI-adoption survey and the column groups the
analyses use.

Survey-specific names live here and in ``qualis.plans``; the operators take
column names as arguments and work on any table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 43 columns of a raw survey response, in stored order, with Spark types.
SURVEY_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("response_id", T.LongType()),
    ("company_id", T.LongType()),
    ("quarter", T.StringType()),
    ("survey_date", T.StringType()),
    ("country", T.StringType()),
    ("region", T.StringType()),
    ("industry", T.StringType()),
    ("company_size", T.StringType()),
    ("company_age", T.LongType()),
    ("company_age_group", T.StringType()),
    ("num_employees", T.LongType()),
    ("annual_revenue_usd_millions", T.DoubleType()),
    ("ai_adoption_stage", T.StringType()),
    ("ai_adoption_rate", T.DoubleType()),
    ("ai_maturity_score", T.DoubleType()),
    ("years_using_ai", T.LongType()),
    ("ai_primary_tool", T.StringType()),
    ("ai_use_case", T.StringType()),
    ("ai_budget_percentage", T.DoubleType()),
    ("ai_investment_per_employee", T.DoubleType()),
    ("ai_training_hours", T.DoubleType()),
    ("ai_projects_active", T.LongType()),
    ("ai_vendor_count", T.LongType()),
    ("ai_failure_rate", T.DoubleType()),
    ("ai_incidents_reported", T.LongType()),
    ("has_ai_strategy", T.BooleanType()),
    ("data_privacy_level", T.StringType()),
    ("ai_ethics_committee", T.StringType()),
    ("regulatory_pressure_score", T.DoubleType()),
    ("data_quality_score", T.DoubleType()),
    ("productivity_change_percent", T.DoubleType()),
    ("revenue_growth_percent", T.DoubleType()),
    ("cost_reduction_percent", T.DoubleType()),
    ("jobs_displaced", T.LongType()),
    ("jobs_created", T.LongType()),
    ("reskilling_budget_usd", T.DoubleType()),
    ("remote_work_percent", T.DoubleType()),
    ("employee_satisfaction_score", T.DoubleType()),
    ("customer_satisfaction", T.DoubleType()),
    ("survey_source", T.StringType()),
    ("data_collection_method", T.StringType()),
    ("respondent_notes", T.StringType()),
    ("received_at", T.TimestampType()),
)

SURVEY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SURVEY_FIELDS])
SURVEY_COLUMNS: tuple[str, ...] = tuple(n for n, _ in SURVEY_FIELDS)

# The thirteen unordered categorical columns of the survey.
CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "country", "region", "industry", "company_size", "quarter",
    "ai_adoption_stage", "ai_primary_tool", "ai_use_case",
    "company_age_group", "data_privacy_level", "ai_ethics_committee",
    "survey_source", "data_collection_method",
)

ID_COLUMN = "response_id"
STAGE_COLUMN = "ai_adoption_stage"
TARGET_COLUMN = "high_adoption"

# Key raw columns whose ranges expose impossible values.
RANGE_COLUMNS = ("num_employees", "annual_revenue_usd_millions", "ai_adoption_rate", "ai_maturity_score")
# Columns shown beside each rule violation for review.
REVIEW_COLUMNS = ("company_id", "company_age", "years_using_ai", "ai_adoption_rate", "ai_adoption_stage")
# Headline measures summarised after cleaning.
HEADLINE_MEASURES = ("ai_adoption_rate", "ai_maturity_score", "employee_satisfaction_score",
                     "productivity_change_percent")
# Raw against clean range comparison.
COMPARED_RANGE_COLUMNS = ("num_employees", "annual_revenue_usd_millions", "ai_adoption_rate")
# Firmographic columns checked for outliers and capped in the sensitivity view.
FIRMOGRAPHIC_COLUMNS = ("annual_revenue_usd_millions", "num_employees", "ai_investment_per_employee")
# Measures correlated with each other.
CORRELATION_COLUMNS = ("ai_adoption_rate", "ai_maturity_score", "ai_training_hours", "ai_budget_percentage",
                       "productivity_change_percent", "employee_satisfaction_score", "revenue_growth_percent")
# Outcome measures profiled per adoption stage.
PROFILE_MEASURES = ("ai_maturity_score", "ai_training_hours", "productivity_change_percent",
                    "employee_satisfaction_score", "cost_reduction_percent")
# Outcomes followed from before to after a company's adoption.
OUTCOME_MEASURES = ("productivity_change_percent", "cost_reduction_percent", "revenue_growth_percent",
                    "employee_satisfaction_score")
# Measures of the sampled pair grid.
PAIR_GRID_COLUMNS = ("ai_maturity_score", "ai_training_hours", "productivity_change_percent",
                     "employee_satisfaction_score")

# Display names of the four adoption stages.
STAGE_DISPLAY_NAMES = {
    "none": "No adoption",
    "pilot": "Pilot",
    "partial": "Partial rollout",
    "full": "Fully scaled",
}

# Chart labels and colours of the binary adoption groups.
GROUP_LABELS = {True: "Partial/full adoption", False: "Low/no adoption"}
GROUP_COLORS = {True: "orange", False: "teal"}


@dataclass(frozen=True)
class Rule:
    """A logical consistency rule: ``kind`` is 'gt' (left > right) or 'le0' (left <= 0)."""

    name: str
    left: str
    kind: str
    right: str | None = None


# Logical rules a valid response satisfies; a row breaking any is invalid.
SURVEY_RULES: tuple[Rule, ...] = (
    Rule("age", "years_using_ai", "gt", "company_age"),
    Rule("employees", "num_employees", "le0"),
    Rule("revenue", "annual_revenue_usd_millions", "le0"),
)


@dataclass(frozen=True)
class CleaningSpec:
    """Everything the fixed cleaning sequence needs to know about a table."""

    ratio_name: str = "revenue_per_employee"
    ratio_numerator: str = "annual_revenue_usd_millions"
    ratio_denominator: str = "num_employees"
    ratio_scale: float = 1e6
    rules: tuple[Rule, ...] = SURVEY_RULES
    imputed_columns: tuple[str, ...] = ("ai_maturity_score", "employee_satisfaction_score",
                                        "customer_satisfaction")
    dropped_columns: tuple[str, ...] = (ID_COLUMN,)
    flag_name: str = TARGET_COLUMN
    flag_source: str = STAGE_COLUMN
    flag_values: tuple[str, ...] = ("partial", "full")


SURVEY_CLEANING = CleaningSpec()

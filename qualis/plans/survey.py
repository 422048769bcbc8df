"""Survey audit, cleaning and exploration jobs.

Each function reads ``survey_responses`` from a data folder and returns one
report as a lazy DataFrame. Reports on the cleaned survey read one written copy
of it (``shared_clean_survey``), made once per session and input version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.functions.columns import is_missing, numeric_columns
from qualis.operators import aggregates as A
from qualis.operators import charts as V
from qualis.operators import cleaning as C
from qualis.operators import outliers as O
from qualis.operators import profiling as Q
from qualis.operators import rules as R
from qualis.operators.attach import attach_scalars
from qualis.operators.drift import category_drift
from qualis.operators.sampling import sample_n
from qualis.operators.transforms import map_values
from qualis.operators.weighting import mix_adjusted_rates
from qualis.session import shared_result, write_once
from qualis.sources.tables import read_survey, table_path

SAMPLE_SIZE = 3000
SAMPLE_SEED = 42
JITTER_WIDTH = 0.08


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_survey(spark, data_dir)


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned survey: ratio, rule removal, median fill, identifier drop, dedup, target flag."""
    return C.clean(_raw(spark, data_dir), S.SURVEY_CLEANING)


def shared_clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned survey, written once per session and input version and shared by the reports."""
    return shared_result(spark, "clean_survey", table_path(data_dir, "survey_responses"),
                               lambda: clean_survey(spark, data_dir))


# ---- raw audit -------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_shape(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_profile(_raw(spark, data_dir))


def dtype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dtype_counts(_raw(spark, data_dir), S.CATEGORICAL_COLUMNS)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_counts(_raw(spark, data_dir))


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_percent(_raw(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_row_count(_raw(spark, data_dir))


def duplicate_response_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_key_count(_raw(spark, data_dir), [S.ID_COLUMN])


def duplicate_response_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(_raw(spark, data_dir), [S.ID_COLUMN])


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_ranges(_raw(spark, data_dir), S.RANGE_COLUMNS)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_violations(_raw(spark, data_dir), S.SURVEY_RULES, (S.ID_COLUMN,) + S.REVIEW_COLUMNS)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_violation_counts(_raw(spark, data_dir), S.SURVEY_RULES)


def investment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reconcile(_raw(spark, data_dir), "annual_revenue_usd_millions", "ai_budget_percentage",
                       "num_employees", "ai_investment_per_employee")


def raw_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report: shape, repeats, gaps, rule violations and reconciliation mismatches."""
    raw = _raw(spark, data_dir)
    mismatch, _ = R.reconciliation_flags("annual_revenue_usd_millions", "ai_budget_percentage",
                                         "num_employees", "ai_investment_per_employee")
    anym = F.lit(False)
    for f in raw.schema.fields:
        anym = anym | is_missing(F.col(f.name), f.dataType)
    # Row-level counts in one scan; the two repeat counts each need their own grouping.
    scan = raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                   F.count_if(anym).cast("bigint").alias("rows_with_missing"),
                   F.count_if(R.any_violation(S.SURVEY_RULES)).cast("bigint").alias("rule_violation_rows"),
                   F.count_if(mismatch).cast("bigint").alias("investment_mismatches"))
    out = attach_scalars(attach_scalars(scan, Q.duplicate_row_count(raw)),
                         Q.duplicate_key_count(raw, [S.ID_COLUMN]))
    return out.select("row_count", F.lit(len(raw.columns)).cast("bigint").alias("column_count"),
                      "duplicate_rows", "duplicate_ids", "rows_with_missing", "rule_violation_rows",
                      "investment_mismatches")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_value_counts(_raw(spark, data_dir), S.CATEGORICAL_COLUMNS)


def category_drift_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each categorical column's mix of answers moved from one survey quarter to the next."""
    return category_drift(_raw(spark, data_dir), [c for c in S.CATEGORICAL_COLUMNS if c != "quarter"], "quarter")


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.categorical_levels(_raw(spark, data_dir), S.CATEGORICAL_COLUMNS)


def preview_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.head(_raw(spark, data_dir), 5, ["received_at", S.ID_COLUMN])


def stage_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.value_counts(_raw(spark, data_dir), S.STAGE_COLUMN, name="stage")


def describe_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return A.describe(raw, numeric_columns(raw))


def histograms_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.histogram(_raw(spark, data_dir), {c: 30 for c in S.FIRMOGRAPHIC_COLUMNS})


# ---- cleaning --------------------------------------------------------------

def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = C.rows_after_rules(_raw(spark, data_dir), S.SURVEY_CLEANING)
    return C.column_medians(valid, S.SURVEY_CLEANING.imputed_columns)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return C.cleaning_audit(raw, shared_clean_survey(spark, data_dir), S.SURVEY_CLEANING)


def mean_adoption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    clean = shared_clean_survey(spark, data_dir)
    r = A.means(raw, ["ai_adoption_rate"]).select(F.col("ai_adoption_rate").alias("raw_mean"))
    c = A.means(clean, ["ai_adoption_rate"]).select(F.col("ai_adoption_rate").alias("clean_mean"))
    return attach_scalars(r, c)


def raw_vs_clean_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return Q.compare_ranges(raw, shared_clean_survey(spark, data_dir), S.COMPARED_RANGE_COLUMNS)


def stage_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per stage over the raw stage levels (emptied levels show 0), with display names."""
    raw = _raw(spark, data_dir)
    clean = shared_clean_survey(spark, data_dir)
    levels = raw.select(S.STAGE_COLUMN)
    counts = Q.value_counts(clean, S.STAGE_COLUMN, name="stage", levels=levels)
    return map_values(counts, "display_name", "stage", S.STAGE_DISPLAY_NAMES).select("stage", "display_name", "responses", "rank")


# ---- exploration on the cleaned survey -------------------------------------

def describe_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.describe(shared_clean_survey(spark, data_dir), S.HEADLINE_MEASURES)


def skewness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.skewness_summary(shared_clean_survey(spark, data_dir), S.HEADLINE_MEASURES)


def high_adoption_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.value_shares(shared_clean_survey(spark, data_dir), S.TARGET_COLUMN)


def _rate(spark: SparkSession, data_dir: str, by: str, order: str) -> DataFrame:
    return A.rate_by_group(shared_clean_survey(spark, data_dir), by, S.TARGET_COLUMN, order)


def high_adoption_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of high-adoption responses per company size, lowest rate first (the flagship report)."""
    return _rate(spark, data_dir, "company_size", "rate_asc")


def high_adoption_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "quarter", "key")


def high_adoption_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "industry", "rate_desc")


def high_adoption_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(spark, data_dir, "region", "rate_desc")


def mix_adjusted_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-adoption rate per quarter, as it is and with each quarter weighted to the whole survey's mix of companies."""
    return mix_adjusted_rates(shared_clean_survey(spark, data_dir), "quarter", ("company_size", "region", "industry"), S.TARGET_COLUMN)


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.group_profile(shared_clean_survey(spark, data_dir), S.STAGE_COLUMN, S.PROFILE_MEASURES, name="stage")


def standardized_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.standardized_profile(stage_profile(spark, data_dir), "stage", S.PROFILE_MEASURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_matrix(shared_clean_survey(spark, data_dir), S.CORRELATION_COLUMNS)


def strongest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.strongest_correlation(correlation_matrix(spark, data_dir), S.CORRELATION_COLUMNS)


def size_adoption_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crosstab(shared_clean_survey(spark, data_dir), "company_size", S.TARGET_COLUMN)


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.expected_counts(size_adoption_crosstab(spark, data_dir), "company_size", S.TARGET_COLUMN)


def chi_square_size_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    from qualis.operators.inference import chi_square_test

    return chi_square_test(expected_counts(spark, data_dir), "company_size", S.TARGET_COLUMN)


def welch_t_test_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    from qualis.operators.inference import welch_t_test

    return welch_t_test(shared_clean_survey(spark, data_dir), "ai_maturity_score", S.TARGET_COLUMN)


# ---- outliers ----------------------------------------------------------------

def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    f = O.iqr_fences(shared_clean_survey(spark, data_dir), S.FIRMOGRAPHIC_COLUMNS)
    return f.select("column_name", "q1", "q3", "iqr", "lower", "upper", "flagged")


_FLAG_NAMES = ("revenue_flag", "employees_flag", "investment_flag")


def _flagged_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.with_iqr_flags(shared_clean_survey(spark, data_dir), S.FIRMOGRAPHIC_COLUMNS, _FLAG_NAMES)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged_clean(spark, data_dir)
    return flagged.where(F.col("revenue_flag") | F.col("employees_flag") | F.col("investment_flag"))


def iqr_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged_clean(spark, data_dir)
    anyf = F.col("revenue_flag") | F.col("employees_flag") | F.col("investment_flag")
    return flagged.agg(F.count_if(anyf).cast("bigint").alias("flagged_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("clean_rows"))


def investment_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.zscore_outliers(shared_clean_survey(spark, data_dir), "ai_investment_per_employee")


def sensitivity_capped_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.cap_at_fences(shared_clean_survey(spark, data_dir), S.FIRMOGRAPHIC_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    series = ["ai_investment_per_employee"] + [c + "_capped" for c in S.FIRMOGRAPHIC_COLUMNS]
    return V.box_stats(write_once(sensitivity_capped_view(spark, data_dir).select(*series), "series"), series)


def histograms_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.histogram(shared_clean_survey(spark, data_dir), {"ai_adoption_rate": 20, "revenue_per_employee": 30})


# ---- chart sample --------------------------------------------------------------

def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(3000, rows) cleaned responses, the same ones on every run."""
    return sample_n(shared_clean_survey(spark, data_dir), SAMPLE_SIZE, SAMPLE_SEED)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    s = chart_sample(spark, data_dir)
    flag = F.col(S.TARGET_COLUMN)
    return s.select(F.col("ai_maturity_score").alias("x"), F.col("productivity_change_percent").alias("y"),
                    flag.alias("high_adoption"), V.group_label(flag, S.GROUP_LABELS).alias("group_label"),
                    V.group_label(flag, S.GROUP_COLORS).alias("color"))


def jitter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    s = chart_sample(spark, data_dir)
    flag = F.coalesce(F.col(S.TARGET_COLUMN), F.lit(False))
    u = V.uniform_hash(SAMPLE_SEED, s.columns)
    return s.select(F.col("company_age").alias("x"), flag.cast("int").alias("flag"),
                    V.jitter(flag, u, JITTER_WIDTH).alias("y"),
                    V.group_label(flag, S.GROUP_COLORS).alias("color"))


def pair_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.pair_grid_points(chart_sample(spark, data_dir), S.PAIR_GRID_COLUMNS, [S.TARGET_COLUMN])


def pair_grid_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    # The histogram reads its input twice (extent, then bins): write the small sample once.
    return V.histogram(write_once(chart_sample(spark, data_dir)), {c: 20 for c in S.PAIR_GRID_COLUMNS})

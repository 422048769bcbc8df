"""The fixed cleaning sequence and its audit.

Order matters and is kept: derive the ratio, drop invalid rows, take medians on
what is left (repeats included), fill, drop the identifier, deduplicate, then
flag the target. Medians taken after deduplication, or an identifier dropped
after it, would change both the fill values and the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import col_of, is_missing, nan_to_null, null_false, safe_ratio
from qualis.operators.attach import attach_scalars, scalar_struct
from qualis.operators.dedup import distinct_rows
from qualis.operators.profiling import duplicate_row_count
from qualis.operators.quantiles import long_values, quantile_summary
from qualis.operators.rules import any_violation
from qualis.schema import CleaningSpec, Rule


def add_ratio(df: DataFrame, name: str, numerator: str, denominator: str, scale: float = 1.0) -> DataFrame:
    """name = numerator * scale / denominator; null for a missing operand or a zero divisor."""
    return df.withColumn(name, safe_ratio(col_of(numerator) * F.lit(scale), col_of(denominator)))


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows breaking a rule; a rule with a missing operand does not fire."""
    return df.where(~any_violation(rules))


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact medians of ``columns`` (null or NaN skipped) and the gap count of each.

    Rows: column_name, median_value (null if the column has no values), filled.
    """
    long = long_values(df, columns)
    summary = quantile_summary(long, ["column_name"], "value", [0.5], few_groups=True)
    gaps = df.agg(*[F.count_if(is_missing(col_of(c), df.schema[c].dataType)).alias(c) for c in columns])
    gaps_long = gaps.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("filled")) for c in columns])))
    return (gaps_long.join(summary.select("column_name", F.col("q0").alias("median_value")), "column_name", "left")
                     .select("column_name", "median_value", "filled"))


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null or NaN in ``columns`` with each column's median over ``df``.

    The medians are one small aggregate, attached to the rows as a scalar
    subquery; an all-null column stays null.
    """
    summary = quantile_summary(long_values(df, columns), ["column_name"], "value", [0.5], few_groups=True)
    one_row = summary.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q0"))).alias(c) for c in columns])
    s = scalar_struct(one_row)
    filled = {c: F.coalesce(nan_to_null(col_of(c), df.schema[c].dataType), s.getField(c)) for c in columns}
    return df.select(*[filled[c].cast(df.schema[c].dataType).alias(c) if c in filled else col_of(c)
                       for c in df.columns])


def add_membership_flag(df: DataFrame, name: str, source: str, values: Sequence[str]) -> DataFrame:
    """name = source is one of ``values`` (exact match); a missing value gives false."""
    return df.withColumn(name, null_false(col_of(source).isin(list(values))))


def rows_after_rules(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Steps 1-2 of the sequence: derive the ratio, then drop invalid rows."""
    with_ratio = add_ratio(raw, spec.ratio_name, spec.ratio_numerator, spec.ratio_denominator, spec.ratio_scale)
    return drop_invalid(with_ratio, spec.rules)


def clean(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Run the whole cleaning sequence; output has one row per distinct cleaned row."""
    valid = rows_after_rules(raw, spec)
    imputed = impute_median(valid, spec.imputed_columns)
    trimmed = imputed.drop(*spec.dropped_columns)
    return add_membership_flag(distinct_rows(trimmed), spec.flag_name, spec.flag_source, spec.flag_values)


def cleaning_audit(raw: DataFrame, clean_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """One row verifying the cleaning: shapes, rows removed, schema checks, repeats left."""
    # Rule removal keeps exactly the rows without a violation, so one scan gives both counts.
    raw_counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                         F.count_if(~any_violation(spec.rules)).alias("rows_after_rules"))
    clean_counts = clean_df.agg(F.count(F.lit(1)).alias("clean_rows"))
    repeats = duplicate_row_count(clean_df)
    cols = clean_df.columns
    out = attach_scalars(attach_scalars(raw_counts, clean_counts), repeats)
    return out.select(
        F.col("raw_rows").cast("bigint"),
        F.lit(len(raw.columns)).cast("bigint").alias("raw_columns"),
        F.col("rows_after_rules").cast("bigint"),
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.lit(len(cols)).cast("bigint").alias("clean_columns"),
        (F.col("raw_rows") - F.coalesce(F.col("clean_rows"), F.lit(0))).cast("bigint").alias("rows_removed"),
        F.lit(all(c not in cols for c in spec.dropped_columns)).alias("id_dropped"),
        F.col("duplicate_rows").cast("bigint").alias("duplicates_left"),
        F.lit(spec.ratio_name in cols).alias("feature_added"),
        F.lit(not any(c.endswith("_capped") for c in cols)).alias("capped_absent"),
    )

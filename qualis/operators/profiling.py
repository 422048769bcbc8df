"""Profiling and data-quality checks: shape, per-column profile, kinds, gaps,
repeats, ranges, category frequencies and levels, ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.columns import col_of, is_missing, nan_to_null, sql_type_name
from qualis.operators.attach import attach_by_keys
from qualis.operators.dedup import candidate_rows
from qualis.operators.ranking import rank_few, rank_rows
from qualis.operators.transforms import drop_missing, sort_by


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count (repeats included) and column_count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                  F.lit(len(df.columns)).cast("bigint").alias("column_count"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position (1-based), name, SQL type and non-missing count, from one aggregation."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~is_missing(col_of(f.name), f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(sql_type_name(f.dataType)).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(fields)])))


def column_kind(dtype: T.DataType, name: str, categorical: Sequence[str]) -> str:
    """Logical kind of a column: categorical, integer, float, boolean, timestamp, date or text."""
    if name in categorical:
        return "categorical"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.DateType):
        return "date"
    return "text"


def dtype_counts(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Columns per logical kind (a schema-level count; no data is scanned)."""
    kinds = [column_kind(f.dataType, f.name, categorical) for f in df.schema.fields]
    spark = df.sparkSession
    rows = sorted({k: kinds.count(k) for k in kinds}.items())
    return spark.createDataFrame(rows, "kind string, column_count bigint")


def _missing_wide(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    return df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(col_of(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)])


def _missing_long(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    wide = _missing_wide(df)
    return wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("missing"))
        for i, f in enumerate(fields)])))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column with gaps (null, or NaN in a float column): missing count and rank, most first."""
    long = _missing_long(df).where(F.col("missing") > 0).select("column_name", "missing")
    return rank_few(long, [F.col("missing").desc(), F.col("column_name").asc()])


def missing_percent(df: DataFrame) -> DataFrame:
    """Per column with gaps: 100 * missing / rows, ranked descending."""
    long = _missing_long(df).where(F.col("missing") > 0)
    pct = (F.lit(100.0) * F.col("missing") / F.col("_rows")).alias("missing_percent")
    long = long.select("column_name", pct)
    return rank_few(long, [F.col("missing_percent").desc(), F.col("column_name").asc()])


def rows_with_missing(df: DataFrame) -> DataFrame:
    """One row: rows holding at least one missing value in any column."""
    anym = F.lit(False)
    for f in df.schema.fields:
        anym = anym | is_missing(col_of(f.name), f.dataType)
    return df.agg(F.count_if(anym).cast("bigint").alias("rows_with_missing"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns, null equal to null (0 when empty).

    Only rows that may repeat (those sharing a row hash) are grouped on their
    full content.
    """
    cand = candidate_rows(df)
    grouped = cand.groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str], name: str = "duplicate_ids") -> DataFrame:
    """Rows minus distinct values of ``keys``: repeats beyond the first, whatever else differs."""
    grouped = df.groupBy(*[col_of(k) for k in keys]).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each repeated key with its copies and the number of distinct full rows among them.

    Copies come from grouping on the key alone; only rows of repeated keys are
    then grouped on their full content to count versions.
    """
    key_cols = [col_of(k) for k in keys]
    copies = (df.groupBy(*key_cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
                .where(F.col("copies") > 1))
    repeated = attach_by_keys(df, copies.select(*keys), list(keys), how="left_semi")
    versions = repeated.distinct().groupBy(*key_cols).agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    return copies.join(versions, list(keys), "inner").select(*keys, "copies", "versions")


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min_value and max_value (as double) over non-missing values."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(col_of(c).cast("double"), df.schema[c].dataType)
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"))
        for i, c in enumerate(columns)])))


def compare_ranges(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min and max before and after a transformation."""
    b = column_ranges(before, columns).withColumnsRenamed({"min_value": "raw_min", "max_value": "raw_max"})
    a = column_ranges(after, columns).withColumnsRenamed({"min_value": "clean_min", "max_value": "clean_max"})
    return b.join(a, "column_name", "inner").select("column_name", "raw_min", "raw_max", "clean_min", "clean_max")


def _categorical_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    parts = [F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*parts))).where(F.col("value").isNotNull())


def category_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value (as stored): responses and share of the column's non-null rows."""
    counts = _categorical_long(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"))
    # Column totals: one row per requested column, joined back by name.
    totals = counts.groupBy("column_name").agg(F.sum("responses").alias("_total"))
    joined = attach_by_keys(counts, totals, ["column_name"], how="inner", few=True)
    return joined.select("column_name", "value", "responses", (F.col("responses") / F.col("_total")).alias("share"))


def categorical_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted level set (binary code-point order) of each column, with a 0-based level_index."""
    levels = _categorical_long(df, columns).distinct().withColumnRenamed("value", "level")
    ranked = rank_rows(levels, [F.col("level").asc()], name="_r", partition_by=["column_name"])
    return ranked.select("column_name", "level", (F.col("_r") - 1).cast("int").alias("level_index"))


def value_counts(df: DataFrame, column: str, name: str = "value", levels: DataFrame | None = None) -> DataFrame:
    """Rows per non-null value, ranked by count descending then value.

    With ``levels`` (a one-column DataFrame of expected values), levels without
    rows are listed with 0.
    """
    counts = drop_missing(df, column).groupBy(col_of(column).alias(name)).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"))
    if levels is not None:
        lv = levels.select(F.col(levels.columns[0]).alias(name)).where(F.col(name).isNotNull()).distinct()
        counts = lv.join(counts, name, "left").select(name, F.coalesce("responses", F.lit(0)).cast("bigint")
                                                      .alias("responses"))
    return rank_rows(counts.select(name, "responses"), [F.col("responses").desc(), F.col(name).asc()])


def head(df: DataFrame, n: int, order_by: Sequence[str], rank_name: str = "row_rank") -> DataFrame:
    """The first ``n`` rows by ``order_by`` ascending, with a 1-based rank (a top-n, not a full sort)."""
    top = sort_by(df, *order_by).limit(n)
    w = Window.orderBy(*[col_of(c).asc_nulls_last() for c in order_by])
    return top.select("*", F.row_number().over(w).cast("int").alias(rank_name))

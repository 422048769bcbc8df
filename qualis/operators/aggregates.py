"""Summary statistics, group rates and profiles, contingency tables and
correlations. Results are long-form tables, one row per cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.functions.columns import col_of, nan_to_null
from qualis.operators.quantiles import long_values, quantile_summary
from qualis.operators.ranking import rank_rows

DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def adjusted_skewness(v: Column) -> Column:
    """Bias-adjusted sample skewness G1 = g1 * sqrt(n (n - 1)) / (n - 2).

    0 when all values are equal, null below three values.
    """
    n = F.count(v).cast("double")  # n * (n - 1) exceeds a long above three billion values
    g1 = F.skewness(v)
    return (F.when(n < 3, F.lit(None).cast("double"))
             .when(F.max(v) == F.min(v), F.lit(0.0))
             .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def describe(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
             with_skewness: bool = False, name_col: str | None = "column_name") -> DataFrame:
    """count, mean, std (n - 1), min, exact q25/q50/q75 and max per column (and per group of ``keys``).

    Values are null or NaN-free; statistics are null when a column has no
    values and std is null below two. Quartiles interpolate at p * (n - 1).
    """
    keys = list(keys)
    present = df.where(_keys_present(keys)) if keys else df
    long = long_values(present, columns, keys)
    group = keys + ["column_name"]
    extras = [F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
              F.min("_v").alias("min"), F.max("_v").alias("max")]
    if with_skewness:
        extras.append(adjusted_skewness(F.col("_v")).alias("skewness"))
    summary = quantile_summary(long, group, "value", DESCRIBE_PROBS, extra_aggs=extras,
                               few_groups=not keys)
    # Every (group, column) appears, with count 0 and null statistics when it has no values.
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    if keys:
        grid = present.select(*[col_of(k) for k in keys]).distinct().select(*keys, names)
    else:
        grid = df.sparkSession.range(1).select(names)
    out = grid.join(summary, group, "left")
    cols = [F.col(k) for k in keys]
    if name_col:
        cols.append(F.col("column_name").alias(name_col))
    cols += [F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
             F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"]
    if with_skewness:
        cols.append("skewness")
    return out.select(*cols)


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & col_of(k).isNotNull()
    return cond


def means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the mean of each column over non-missing values."""
    return df.agg(*[F.avg(nan_to_null(col_of(c).cast("double"))).alias(c) for c in columns])


def skewness_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n and bias-adjusted sample skewness (one aggregation)."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(col_of(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), adjusted_skewness(v).alias(f"s{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
                 F.col(f"s{i}").alias("skewness")) for i, c in enumerate(columns)])))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (nulls included as a value) and its share of all rows."""
    counts = df.groupBy(col_of(column)).agg(F.count(F.lit(1)).cast("bigint").alias("responses"))
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.select(col_of(column), "responses", (F.col("responses") / total).alias("share"))


def rate_by_group(df: DataFrame, by: str, flag: str, order: str = "rate_asc") -> DataFrame:
    """Per non-null group: responses, flagged responses and their rate, with a rank.

    ``order`` is 'rate_asc' (lowest rate first), 'rate_desc' (highest first) or
    'key' (group value ascending); ties go to the group value ascending.
    """
    g = df.where(col_of(by).isNotNull()).groupBy(col_of(by).alias(by)).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(col_of(flag)).cast("bigint").alias(f"{flag}_responses"))
    g = g.withColumn("rate", F.col(f"{flag}_responses").cast("double") / F.col("responses"))
    ordering = {"rate_asc": [F.col("rate").asc(), F.col(by).asc()],
                "rate_desc": [F.col("rate").desc(), F.col(by).asc()],
                "key": [F.col(by).asc()]}[order]
    return rank_rows(g, ordering)


def group_profile(df: DataFrame, by: str, columns: Sequence[str], name: str | None = None) -> DataFrame:
    """Per non-null group: responses and the mean of each column over non-missing values."""
    return df.where(col_of(by).isNotNull()).groupBy(col_of(by).alias(name or by)).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        *[F.avg(nan_to_null(col_of(c).cast("double"))).alias(c) for c in columns])


def standardized_profile(profile: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """(group, measure, group_mean, z): each group mean standardised across the group means.

    Every group weighs the same; z is null with fewer than two groups, zero
    spread or a null mean.
    """
    long = profile.select(col_of(by), F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), col_of(c).alias("stage_mean")) for c in columns])))
    w = Window.partitionBy("measure")
    z = F.try_divide(F.col("stage_mean") - F.avg("stage_mean").over(w), F.stddev_samp("stage_mean").over(w))
    return long.select(col_of(by), "measure", "stage_mean", z.alias("z"))


def crosstab(df: DataFrame, row: str, col: str, count_name: str = "responses") -> DataFrame:
    """Counts over the full grid of observed ``row`` x ``col`` values (non-null rows), zeros included.

    The column variable's levels are collected once (a small scalar subquery)
    and exploded beside each row level, so the grid needs no cartesian join.
    """
    present = df.where(col_of(row).isNotNull() & col_of(col).isNotNull())
    observed = present.groupBy(col_of(row).alias(row), col_of(col).alias(col)).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name))
    col_levels = observed.agg(F.array_sort(F.collect_set(col)).alias("levels")).scalar()
    grid = observed.select(row).distinct().select(row, F.explode(col_levels).alias(col))
    return grid.join(observed, [row, col], "left").select(
        row, col, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def expected_counts(table: DataFrame, row: str, col: str, count_name: str = "responses") -> DataFrame:
    """Observed and expected (row total * column total / grand total) per grid cell."""
    r = Window.partitionBy(row)
    c = Window.partitionBy(col)
    everything = Window.partitionBy()
    # Totals multiply as doubles: two row counts of 1e10 would overflow a long.
    expected = (F.sum(count_name).over(r).cast("double") * F.sum(count_name).over(c).cast("double")
                / F.sum(count_name).over(everything))
    return table.select(row, col, F.col(count_name).cast("bigint").alias("observed"), expected.alias("expected"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (col_a, col_b), over rows where both are present.

    One aggregation computes the co-moments of all pairs; r is null with fewer
    than two complete rows or zero variance.
    """
    cols = list(columns)
    vals = {c: nan_to_null(col_of(c).cast("double")) for c in cols}
    aggs, cells = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = vals[a], vals[b]
            r = F.when(F.regr_count(y, x) < 2, F.lit(None).cast("double")).otherwise(
                F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))
            if i == j:
                r = F.when(r.isNull(), F.lit(None).cast("double")).otherwise(F.lit(1.0))
            aggs.append(r.alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"r_{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def strongest_correlation(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The pair i < j (in ``columns`` order) with the largest |r|; ties to smaller i, then j."""
    idx = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    pairs = matrix.select("col_a", "col_b", "r", idx[F.col("col_a")].alias("i"), idx[F.col("col_b")].alias("j"))
    pairs = pairs.where((F.col("i") < F.col("j")) & F.col("r").isNotNull())
    best = pairs.orderBy(F.abs("r").desc(), F.col("i").asc(), F.col("j").asc()).limit(1)
    return best.select("col_a", "col_b", "r")

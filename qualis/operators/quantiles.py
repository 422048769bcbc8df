"""Exact and approximate quantiles that stay distributed at any scale.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, so a hot group (a third of all rows) would land in a single task.
``quantile_summary`` computes the same exact, linearly interpolated quantiles
(position p * (n - 1), as pandas and NumPy do) in bounded steps:

1. One aggregation per group: count and a mergeable ``percentile_approx``
   sketch at p - d and p + d (d = 3 / accuracy). The sketch's rank error is at
   most n / accuracy, so the two sketch values bracket the wanted ranks.
2. While a bracket may still hold more than ``FEW_VALUES`` values, a sketch of
   the values inside it narrows it to about 1 / 250 of them.
3. One aggregation folds, per group and target, the values below the bracket
   into one counted row that keeps their maximum, the values above it into one
   that keeps their minimum, and the values inside it into (value, copies)
   pairs. So the rows that remain per target don't grow with the table, however
   the data is skewed.
4. A running sum over those rows locates the two order statistics around each
   target position and interpolates.

A bracket that misses its target (which the sketch guarantee rules out) raises
an error rather than returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.operators.attach import attach_by_keys
from qualis.session import write_once

DEFAULT_ACCURACY = 10_000
APPROX_ACCURACY = 10_000
FEW_VALUES = 1_000_000
_GRID = 1000  # equal steps in which a bracket's values are sketched to narrow it
_BELOW, _INSIDE, _ABOVE = 0, 1, 2


def _values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return (df.select(*[F.col(k) for k in keys], v.alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan(F.col("_v"))))


def _narrowed(vals: DataFrame, stats: DataFrame, keys: Sequence[str], probs: Sequence[float], few_groups: bool) -> DataFrame:
    """``stats`` with tighter brackets around the same target ranks.

    The values inside a bracket are sketched on a grid of ranks. The target's
    rank among them is known from the count below the bracket, and lies between
    the grid values one step away on either side.
    """
    k = len(probs)
    targets = F.array(*[F.struct(F.lit(i).alias("_i"), F.col("_sketch")[i].alias("_low"), F.col("_sketch")[k + i].alias("_high"))
                        for i in range(k)])
    placed = attach_by_keys(vals, stats.where("n > 0").select(*keys, "n", targets.alias("_targets")), keys, how="inner",
                            few=few_groups).select(*keys, "n", "_v", F.inline("_targets"))
    inside = F.when(F.col("_v").between(F.col("_low"), F.col("_high")), F.col("_v"))
    grid = [step / _GRID for step in range(_GRID + 1)]
    sketched = placed.groupBy(*keys, "_i").agg(
        F.first("n").alias("n"), F.count_if(F.col("_v") < F.col("_low")).alias("_below"), F.count(inside).alias("_held"),
        F.percentile_approx(inside, grid, 10 * _GRID).alias("_grid"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    rank = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1) * (F.col("n") - 1) - F.col("_below")

    def edge(place: Column, steps: int) -> Column:
        """The grid value ``steps`` away from the target, itself inside the old bracket."""
        return F.col("_grid")[F.greatest(F.lit(0), F.least(F.lit(_GRID), place + steps)).cast("int")]

    low, high = edge(F.floor(F.floor(rank) / F.col("_held") * _GRID), -2), edge(F.ceil((F.ceil(rank) + 1) / F.col("_held") * _GRID), 2)
    bounds = sketched.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", low.alias("_low"), high.alias("_high")))).alias("_b"))
    tighter = bounds.select(*keys, F.concat(F.col("_b._low"), F.col("_b._high")).alias("_sketch"))
    rest = stats.drop("_sketch")
    return rest.join(tighter, list(keys), "left") if keys else attach_by_keys(rest, tighter, [])


def quantile_summary(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY, extra_aggs: Sequence[Column] = (),
                     few_groups: bool = False) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``.

    Returns one row per group (one row in total without keys) with ``n`` (the
    count of non-null, non-NaN values), ``q0..q{k-1}`` aligned with ``probs``
    (null when n = 0) and any ``extra_aggs`` computed in the same first pass.
    ``few_groups`` says that the call itself fixes the number of groups.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    k, d = len(probs), 3.0 / accuracy
    vals = _values(df, keys, value)
    sketch_at = [max(p - d, 0.0) for p in probs] + [min(p + d, 1.0) for p in probs]
    stats = vals.groupBy(*keys).agg(F.count("_v").alias("n"),
                                    F.percentile_approx("_v", sketch_at, accuracy).alias("_sketch"), *extra_aggs)
    stats = write_once(stats, "quantile_brackets")
    held = (stats.agg(F.max("n")).first()[0] or 0) * 2 * d
    while held > FEW_VALUES:
        stats = write_once(_narrowed(vals, stats, keys, probs, few_groups), "quantile_brackets")
        held *= 5 / _GRID
    joined = attach_by_keys(vals, stats.where("n > 0").select(*keys, "n", "_sketch"), keys, how="inner", few=few_groups)

    def place(i: int) -> Column:
        v = F.col("_v")
        zone = (F.when(v < F.col("_sketch")[i], _BELOW).when(v > F.col("_sketch")[k + i], _ABOVE).otherwise(_INSIDE))
        return F.struct(F.lit(i).alias("_i"), zone.alias("_zone"), F.when(zone == _INSIDE, v).alias("_x"))

    placed = joined.select(*keys, "n", "_v", F.inline(F.array(*[place(i) for i in range(k)])))
    cells = placed.groupBy(*keys, "_i", "_zone", "_x").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_most"), F.first("n").alias("n"))
    w = (Window.partitionBy(*keys, "_i").orderBy("_zone", "_x").rowsBetween(Window.unboundedPreceding, 0))
    position = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1) * (F.col("n") - 1)
    ranked = (cells.select("*", F.sum("_c").over(w).alias("_end"), position.alias("_pos"))
                   .select("*", (F.col("_end") - F.col("_c")).alias("_start")))

    def value_at(rank: Column) -> Column:
        """The value of the given 0-based rank, from the row that covers it."""
        known = (F.when(F.col("_zone") == _INSIDE, F.col("_x"))
                  .when((F.col("_zone") == _BELOW) & (rank == F.col("_end") - 1), F.col("_most"))
                  .when((F.col("_zone") == _ABOVE) & (rank == F.col("_start")), F.col("_least")))
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), known))

    picked = ranked.groupBy(*keys, "_i").agg(F.first("_pos").alias("_pos"), value_at(F.floor("_pos")).alias("_lo"),
                                             value_at(F.ceil("_pos")).alias("_hi"))
    exact = F.when(F.col("_lo").isNull() | F.col("_hi").isNull(),
                   F.raise_error(F.lit("quantile bracket missed its target rank"))) \
             .otherwise(F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
    wide = picked.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_i") == i, exact)).cast("double").alias(f"q{i}") for i in range(k)])

    base = stats.drop("_sketch")
    result = base.join(wide, keys, "left") if keys else attach_by_keys(base, wide, [])
    return result.select(*keys, "n", *[F.col(f"q{i}") for i in range(k)],
                         *[c for c in base.columns if c not in set(keys) | {"n"}])


def approx_quantile_summary(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                            accuracy: int = APPROX_ACCURACY,
                            extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Approximate quantiles from one mergeable sketch per group (rank error <= n / accuracy).

    Every returned value is one of the data values. Same output shape as
    ``quantile_summary``.
    """
    keys = list(keys)
    k = len(probs)
    vals = _values(df, keys, value)
    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_qa"),
        *extra_aggs,
    )
    extras = [c for c in stats.columns if c not in set(keys) | {"n", "_qa"}]
    return stats.select(*keys, "n", *[F.col("_qa")[i].alias(f"q{i}") for i in range(k)], *extras)


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double, NaN as null) into (keys, name, value) rows."""
    from qualis.functions.columns import present_value

    parts = [F.struct(F.lit(c).alias(name_col), present_value(c, df.schema[c].dataType).alias(value_col))
             for c in columns]
    return df.select(*[F.col(k) for k in keys], F.inline(F.array(*parts)))

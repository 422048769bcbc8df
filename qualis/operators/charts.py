"""Chart data: the numbers behind histograms, box plots, scatter, jitter and
pair-grid plots, returned as tables instead of drawn."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import col_of, nan_to_null
from qualis.operators.attach import scalar_struct
from qualis.operators.quantiles import long_values, quantile_summary


def _bin_guess(x: Column, lo: Column, w: Column, bins: int) -> Column:
    return F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), F.lit(bins - 1))


def _bin_from_guess(x: Column, lo: Column, w: Column, i0: Column, bins: int) -> Column:
    """0-based equal-width bin of x: [lo + i w, lo + (i + 1) w), the last bin closed.

    The guess ``i0`` is corrected against the bin edges themselves, so values
    on an edge land where the edge arithmetic puts them. Pass plain column
    references: the arguments appear several times in the expression.
    """
    n = F.lit(bins)
    i1 = (F.when(x < lo + i0 * w, i0 - 1)
           .when((i0 < n - 1) & (x >= lo + (i0 + 1) * w), i0 + 1)
           .otherwise(i0))
    # greatest/least skip nulls, so a missing value is kept out explicitly.
    return F.when(x.isNotNull() & lo.isNotNull(), F.least(F.greatest(i1, F.lit(0)), n - 1)).cast("int")


def histogram(df: DataFrame, bins: Mapping[str, int], name_col: str | None = "column_name") -> DataFrame:
    """Equal-width histograms: one row per (column, bin), empty bins included.

    lo and hi are the column's min and max over non-missing values (lo - 0.5 and
    hi + 0.5 when equal). Bin edges come from one small aggregate attached as a
    scalar subquery; counting is a partial aggregation on (column, bin).
    """
    cols = list(bins)
    vals = {c: nan_to_null(col_of(c).cast("double")) for c in cols}
    ext = df.agg(*[a for c in cols for a in (F.min(vals[c]).alias(f"{c}__lo"), F.max(vals[c]).alias(f"{c}__hi"))])

    def edges(src) -> dict:
        out = {}
        for c in cols:
            mn, mx = src(f"{c}__lo"), src(f"{c}__hi")
            lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
            hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
            out[c] = (lo, hi, (hi - lo) / F.lit(float(bins[c])))
        return out

    s = scalar_struct(ext)
    row_edges = edges(s.getField)
    # Staged projections: each column's value, edges and first bin guess are
    # computed once per row and referenced by name afterwards.
    staged = df.select(*[a for i, c in enumerate(cols) for a in (
        vals[c].alias(f"_x{i}"), row_edges[c][0].alias(f"_lo{i}"), row_edges[c][2].alias(f"_w{i}"))])
    staged = staged.select("*", *[_bin_guess(F.col(f"_x{i}"), F.col(f"_lo{i}"), F.col(f"_w{i}"), bins[c])
                                  .alias(f"_g{i}") for i, c in enumerate(cols)])
    parts = [F.struct(F.lit(c).alias("_name"),
                      _bin_from_guess(F.col(f"_x{i}"), F.col(f"_lo{i}"), F.col(f"_w{i}"), F.col(f"_g{i}"), bins[c])
                      .alias("_bin")) for i, c in enumerate(cols)]
    binned = staged.select(F.inline(F.array(*parts))).where(F.col("_bin").isNotNull())
    counts = binned.groupBy("_name", "_bin").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    grid_edges = edges(F.col)
    grid_parts = [F.when(grid_edges[c][0].isNotNull(), _bin_grid(c, bins[c], *grid_edges[c])) for c in cols]
    grid = ext.select(F.inline(F.flatten(F.array_compact(F.array(*grid_parts)))))
    out = grid.join(counts, ["_name", "_bin"], "left")
    cols_out = ([F.col("_name").alias(name_col)] if name_col else []) + [
        F.col("_bin").alias("bin"), "bin_start", "bin_end", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")]
    return out.select(*cols_out)


def _bin_grid(name: str, bins: int, lo: Column, hi: Column, w: Column) -> Column:
    """Array of (name, bin, bin_start, bin_end) for every bin of one column."""
    def cell(i: Column) -> Column:
        end = F.when(i == bins - 1, hi).otherwise(lo + (i + 1) * w)
        return F.struct(F.lit(name).alias("_name"), i.cast("int").alias("_bin"),
                        (lo + i * w).alias("bin_start"), end.alias("bin_end"))
    return F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), cell)


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: q1, median, q3, whiskers (most extreme values inside the fences, never
    inside the box) and the count of fliers beyond the whiskers."""
    long = long_values(df, columns)
    summ = quantile_summary(long, ["column_name"], "value", [0.25, 0.5, 0.75], few_groups=True)
    iqr = F.col("q2") - F.col("q0")
    bounds = summ.select("column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                         F.col("q2").alias("q3"), (F.col("q0") - F.lit(k) * iqr).alias("_lower"),
                         (F.col("q2") + F.lit(k) * iqr).alias("_upper"))
    # bounds holds one row per requested column, a size fixed by the call.
    joined = long.where(F.col("value").isNotNull()).join(F.broadcast(bounds), "column_name", "inner")
    whiskers = joined.groupBy("column_name").agg(
        F.least(F.min(F.when(F.col("value") >= F.col("_lower"), F.col("value"))), F.first("q1")).alias("whisker_low"),
        F.greatest(F.max(F.when(F.col("value") <= F.col("_upper"), F.col("value"))), F.first("q3")).alias("whisker_high"))
    fl = joined.join(F.broadcast(whiskers), "column_name", "inner").groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high")))
         .cast("bigint").alias("fliers"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    out = names.join(bounds, "column_name", "left").join(whiskers, "column_name", "left").join(fl, "column_name", "left")
    return out.select(F.col("column_name").alias("series"), "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.coalesce("fliers", F.lit(0)).cast("bigint").alias("fliers"))


def group_label(flag: Column, labels: Mapping[bool, str]) -> Column:
    """Text for a boolean flag (a missing flag reads as false)."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit(labels[True])).otherwise(F.lit(labels[False]))


def uniform_hash(seed: int, columns: Sequence[str]) -> Column:
    """A value in [0, 1) from a salted 64-bit hash of the row: the same row gives the same value."""
    h = F.xxhash64(F.lit(f"jitter:{seed}"), *[col_of(c) for c in columns])
    return F.pmod(h, F.lit(1 << 32)).cast("double") / F.lit(float(1 << 32))


def jitter(flag: Column, u: Column, width: float) -> Column:
    """flag as 0/1 plus a uniform offset in [-width, width)."""
    return flag.cast("int") + (F.lit(2.0) * u - F.lit(1.0)) * F.lit(width)


def pair_grid_points(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Off-diagonal pair-grid points: for each row and ordered pair i != j, x = column j, y = column i."""
    cells = [F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"),
                      col_of(b).cast("double").alias("x"), col_of(a).cast("double").alias("y"))
             for a in columns for b in columns if a != b]
    return df.select(*[col_of(c) for c in keep], F.inline(F.array(*cells))).select(
        "row_var", "col_var", "x", "y", *keep)

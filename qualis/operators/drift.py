"""Shifts in the mix of a categorical column from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.functions.columns import col_of
from qualis.session import write_once


def category_drift(df: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """Per column and period: the distance to the previous period that has rows, and the number of new values.

    The distance is half the summed absolute difference of the values' shares
    of rows (null counts as a value): 0 for the same mix, 1 if nothing is
    shared. A value is new in the first period in which it occurs. The first
    period has no row; rows without a period are left out.

    Rows are counted first; everything else works on one row per value.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("value")) for c in columns]
    counts = write_once(df.where(col_of(period).isNotNull()).select(col_of(period).alias(period), F.inline(F.array(*cells)))
                          .groupBy("column_name", period, "value").agg(F.count(F.lit(1)).alias("n")), "category_counts")

    periods = counts.groupBy("column_name", period).agg(F.sum("n").alias("rows"))
    by_time = Window.partitionBy("column_name").orderBy(period)
    periods = periods.select("*", F.lag(period).over(by_time).alias(f"previous_{period}"), F.lead(period).over(by_time).alias("_next"))
    shares = counts.join(periods, ["column_name", period]).withColumn("share", F.col("n") / F.col("rows"))

    # Each share counts for its own period and, negated, for the next one.
    earlier = shares.select("column_name", F.col("_next").alias(period), "value", (-F.col("share")).alias("share"))
    moved = (shares.select("column_name", period, "value", "share").unionByName(earlier.where(col_of(period).isNotNull()))
                   .groupBy("column_name", period, "value").agg(F.sum("share").alias("change"))
                   .groupBy("column_name", period).agg((F.sum(F.abs("change")) / 2).alias("distance")))

    first_seen = counts.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.min(period).alias(period))
    new = first_seen.groupBy("column_name", period).agg(F.count(F.lit(1)).alias("new_values"))
    return (periods.where(F.col(f"previous_{period}").isNotNull()).join(moved, ["column_name", period])
                   .join(new, ["column_name", period], "left")
                   .select("column_name", period, f"previous_{period}", "distance", F.coalesce("new_values", F.lit(0)).alias("new_values")))

"""Row numbers and running totals over a total order, without one task that sees all rows.

The rows are range-partitioned on the order and written once. Each range is
then numbered on its own and shifted by the sizes of the ranges before it, so
a task holds no more than one range. Both steps read the written copy: Spark
samples the range bounds anew each time it evaluates a range partitioning, so
two evaluations may cut the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualis.session import write_once


def running_totals(df: DataFrame, order: Sequence[Column], totals: Sequence[str] = (),
                   position: str = "position") -> DataFrame:
    """Append each row's 0-based place in ``order`` and, per column of ``totals``, ``<column>_before``.

    ``<column>_before`` is the sum of the column over all earlier rows. The
    order must be total (end it with a unique column), or equal rows are
    numbered arbitrarily.
    """
    ranged = write_once(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    measures = {position: F.lit(1), **{f"{c}_before": F.col(c) for c in totals}}
    numbered = ranged.select("*", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_in_{name}")
                                    for name, m in measures.items()])
    # One row per range: as many as there are shuffle partitions.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(*[F.sum(m).alias(f"_off_{name}") for name, m in measures.items()])
                     .select("_range", *[F.coalesce(F.sum(f"_off_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
                                         for name in measures]))
    return numbered.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_in_{name}") + F.col(f"_off_{name}")).alias(name) for name in measures])


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
              partition_by: Sequence[str] = ()) -> DataFrame:
    """Append a 1-based row number following ``order`` (a total order), per group of ``partition_by``."""
    keys = [F.col(c) for c in partition_by]
    placed = running_totals(df, [*keys, *order], position="_place")
    if not keys:
        return placed.select(*df.columns, (F.col("_place") + 1).cast("int").alias(name))
    starts = placed.groupBy(*[F.col(k).alias(f"_group_{k}") for k in partition_by]).agg(F.min("_place").alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in partition_by]
    return placed.join(starts, same).select(
        *df.columns, (F.col("_place") - F.col("_start") + 1).cast("int").alias(name))


def rank_few(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rank_rows`` for a result whose row count the call itself fixes, such as one row per column."""
    return df.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias(name))

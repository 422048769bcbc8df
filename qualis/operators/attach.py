"""Attach small statistics tables to row-level data.

Statistics are computed by aggregation and reach the rows without a trip
through the driver: a single-row result becomes a scalar subquery (one small
job, its value inlined into the row plan), and per-group results are joined on
the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def scalar_struct(one_row: DataFrame):
    """A struct column holding the single row of ``one_row`` (a scalar subquery)."""
    return one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("s")).scalar()


def attach_scalars(df: DataFrame, one_row: DataFrame, prefix: str = "") -> DataFrame:
    """Append every column of a one-row DataFrame to each row of ``df``."""
    s = scalar_struct(one_row)
    return df.select("*", *[s.getField(c).alias(prefix + c) for c in one_row.columns])


def attach_by_keys(df: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "left",
                   few: bool = False) -> DataFrame:
    """Join per-group ``stats`` onto ``df`` by ``keys``.

    With no keys, ``stats`` must hold one row and is attached as a scalar
    subquery. Otherwise Spark picks the join from the measured size of the
    statistics, and splits skewed keys when both sides are shuffled. ``few``
    says that the call itself fixes the number of statistics rows (such as one
    per summarised column): they are then always broadcast.
    """
    if not keys:
        return attach_scalars(df, stats)
    return df.join(F.broadcast(stats) if few else stats, list(keys), how)

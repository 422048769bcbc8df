"""Exact duplicate detection that shuffles whole rows only when they may repeat.

Every row gets a 64-bit hash of all its columns. A row whose hash occurs once
is certainly distinct, so only rows sharing a hash with another row (a small
set in practice: the repeats plus rare collisions) are compared on their full
content. The first pass shuffles 8 bytes per row instead of the row itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.columns import col_of
from qualis.session import write_once

_H = "_row_hash"


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """64-bit hash of the row; floats are normalised so values Spark groups together hash alike."""
    parts = []
    for name in columns or df.columns:
        c = col_of(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        parts.append(c)
    return F.xxhash64(*parts)


def split_by_repeats(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows that are certainly alone with their values in ``columns`` (all by default), and those that may share them.

    The hashes that occur more than once are written first: as long as they
    are few, Spark sees their size and sends them to the rows, which stay where they are.
    """
    hashed = df.select("*", row_hash(df, columns).alias(_H))
    repeated = write_once(hashed.groupBy(_H).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(_H), "repeated")
    return hashed.join(repeated, _H, "left_anti").drop(_H), hashed.join(repeated, _H, "left_semi").drop(_H)


def candidate_rows(df: DataFrame) -> DataFrame:
    """Rows that may have an exact repeat (all repeats included)."""
    return split_by_repeats(df)[1]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, null equal to null; a negative zero becomes zero, as in Spark's own grouping."""
    alone, shared = split_by_repeats(df.select(*[
        (col_of(f.name) + F.lit(0.0)).cast(f.dataType).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else col_of(f.name) for f in df.schema.fields]))
    return alone.unionByName(shared.dropDuplicates())

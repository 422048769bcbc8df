"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is quantised at equal-mass boundaries, the codes are combined
into the row's index on a Hilbert curve, and the rows, sorted by that index,
are cut into consecutive runs. Rows close in every dimension end up in the
same run, so the minimum and maximum of each column per file let a reader skip
most files whichever dimension it filters on. Within a run the rows may stand
in any order, so a corpus that comes in training order keeps it there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.operators.ranking import running_totals
from qualis.session import write_once

BITS = 5
DIMENSIONS = ("lang", "source", "size")


def hilbert_index(codes: list[np.ndarray], bits: int) -> np.ndarray:
    """Index on the Hilbert curve of points whose coordinates are ``bits`` wide (Skilling's transform)."""
    x = [np.asarray(c, dtype=np.int64).copy() for c in codes]
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            inverted = (x[i] & q) > 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
        q >>= 1
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> bit) & 1)
    return index


def _as_number(df: DataFrame, column: str) -> Column:
    """An order-preserving number for a column: text by the seven bytes after the prefix all values share."""
    if not isinstance(df.schema[column].dataType, T.StringType):
        return F.col(column).cast("double")
    least, most = df.agg(F.min(column), F.max(column)).first()
    shared = 0
    for a, b in zip((least or "").encode(), (most or "").encode()):
        if a != b:
            break
        shared += 1
    after = F.substring(F.encode(column, "UTF-8"), shared + 1, 7)
    return F.conv(F.rpad(F.hex(after), 14, "0"), 16, 10).cast("double")


def _curve_index(df: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """Each row's Hilbert index, for ``df`` and tables that hold the same columns.

    A null value takes the lowest code of its dimension.
    """
    numbers = [_as_number(df, c) for c in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = [np.array(c or [], dtype=float) for c in df.agg(*[F.percentile_approx(n, steps) for n in numbers]).first()]

    @F.pandas_udf("long")
    def index(*values: pd.Series) -> pd.Series:
        codes = [np.where(v.isna(), 0, np.searchsorted(c, v.fillna(0), side="right")) for c, v in zip(cuts, values)]
        return pd.Series(hilbert_index(codes, bits))

    return index(*numbers)


def _metadata(dimensions: Sequence[str]) -> list[Column]:
    """What the curve and the cuts need to know of each document."""
    return [F.col("doc_id"), *[F.col(c) for c in dimensions if c != "size"],
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")]


_ORDER = ("curve", "text_crc32", "doc_id")


def _placed(slim: DataFrame, curve: Column, shards: int, law: str) -> DataFrame:
    """Metadata rows with their place along the curve and their shard."""
    placed = write_once(running_totals(slim.withColumn("curve", curve), [F.col(c) for c in _ORDER], ["size"]), "placed")
    rows, size = placed.agg(F.count(F.lit(1)), F.sum("size")).first()
    if law == "rows":
        shard = F.floor(F.col("position") * shards / F.lit(max(rows, 1)))
    elif law == "bytes":
        middle = F.col("size_before") + F.col("size") / 2
        shard = F.least(F.floor(middle * shards / F.lit(size or 1)), F.lit(shards - 1))
    else:
        raise ValueError(f"unknown law {law!r}: use 'rows' or 'bytes'")
    return placed.withColumn("shard", shard.cast("int"))


def assign_shards(docs: DataFrame, shards: int = 16, law: str = "rows",
                  dimensions: Sequence[str] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """One row per document: its shard and its place in it.

    ``dimensions`` are columns of ``docs``, or ``size`` for the text's UTF-8
    bytes plus one (1 for a null or empty text). Under the law ``rows`` the
    shards' row counts differ by one at most; under ``bytes`` their sizes
    differ by about one document. Equal texts with equal metadata are
    neighbours, and equal rows are interchangeable.

    Returns doc_id, size, text_crc32, curve, law, shard and slot (gapless from 0).
    """
    slim = write_once(docs.select(*_metadata(dimensions)), "metadata")
    sharded = _placed(slim, _curve_index(slim, dimensions, bits), shards, law)
    starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return sharded.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "curve", F.lit(law).alias("law"), "shard",
        (F.col("position") - F.col("first")).alias("slot"))


def _arrival_order(docs: DataFrame) -> list[Column]:
    """Columns that sort the rows as they came: by file and row number, or as Spark holds them if they aren't from files."""
    stored = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    try:
        docs.select(*stored).schema
    except AnalysisException:
        return [F.monotonically_increasing_id(), F.lit(0)]
    return stored


def documents_in_shards(docs: DataFrame, shards: int = 16, law: str = "bytes",
                        dimensions: Sequence[str] = DIMENSIONS, bits: int = BITS) -> DataFrame:
    """The rows of ``docs`` by shard, with its number in ``shard``, ready to be written.

    Each shard is a run along the curve. Inside it the rows keep the order in
    which they stand in ``docs``: copies that a mix spread over the training
    stay apart.

    The cuts come from the metadata alone: each shard's first key goes to every
    task, which compares its documents with it, so texts are shuffled once.
    Rows that repeat a ``doc_id`` and its text share a shard. A column ``shard``
    in ``docs`` is replaced.
    """
    slim = write_once(docs.select(*_metadata(dimensions)), "metadata")
    curve = _curve_index(slim, dimensions, bits)
    key = F.struct(*[F.col(c) for c in _ORDER])
    firsts = _placed(slim, curve, shards, law).groupBy("shard").agg(F.min(key).alias("key")).orderBy("shard").collect()
    came = F.struct(*[c.alias(f"at{i}") for i, c in enumerate(_arrival_order(docs))])
    keyed = docs.select(F.struct("*").alias("row"), came.alias("came"), *_metadata(dimensions)).withColumn("curve", curve)

    def reached(first) -> Column:
        start = F.struct(*[F.lit(first.key[c]).cast("long").alias(c) for c in _ORDER])
        return F.when(key >= start, F.lit(first.shard))

    shard = F.greatest(F.lit(0), F.lit(0), *[reached(first) for first in firsts])
    ordered = keyed.withColumn("shard", shard).repartitionByRange("shard", "came").sortWithinPartitions("shard", "came")
    return ordered.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "shard"], "shard")

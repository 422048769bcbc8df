"""Null-safe column expressions.

Spark treats a comparison with a null operand as null and drops such rows under
``filter(~p)``; the analyses here treat a missing operand as "test not met", so
predicates are wrapped in ``coalesce(p, false)``. Floating NaN is read as missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def col_of(name: str | Column) -> Column:
    """Column for a name; names with dots or spaces are quoted."""
    if isinstance(name, Column):
        return name
    return F.col(f"`{name}`")


def null_false(predicate: Column) -> Column:
    """A predicate that is false, never null, when an operand is missing."""
    return F.coalesce(predicate, F.lit(False))


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES + FRACTIONAL_TYPES)


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def nan_to_null(c: Column, dtype: T.DataType | None = None) -> Column:
    """Turn floating NaN into null; other types pass through."""
    if dtype is not None and not is_float_type(dtype):
        return c
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is null, or NaN in a floating column."""
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(name: str, dtype: T.DataType) -> Column:
    """The value as double, null when missing (null or NaN)."""
    c = col_of(name).cast(T.DoubleType())
    return nan_to_null(c) if is_float_type(dtype) else c


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Integer and floating columns (booleans and timestamps excluded)."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; null when an operand is null or the divisor is 0."""
    return F.try_divide(numerator, denominator)


def sql_type_name(dtype: T.DataType) -> str:
    """The SQL name of a type: bigint, double, string, boolean, timestamp, ..."""
    return dtype.simpleString()

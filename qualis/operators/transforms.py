"""Column typing and value mapping used before analysis and charting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import col_of


def as_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark ``columns`` as unordered categories: text values with field metadata role=categorical."""
    out = df
    for c in columns:
        out = out.withColumn(c, col_of(c).cast("string")).withMetadata(c, {"role": "categorical"})
    return out


def categorical_columns(df: DataFrame) -> list[str]:
    """Columns carrying the categorical role."""
    return [f.name for f in df.schema.fields if f.metadata.get("role") == "categorical"]


def encode_levels(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Replace each value of the categorical columns by its ``level_index`` in ``levels``; null stays null.

    ``levels`` holds (column_name, level, level_index) with every value that
    occurs. Spark picks each join from the size of the level table, so a
    column with very many levels is no special case.
    """
    out = df
    for c in categorical_columns(df):
        codes = levels.where(F.col("column_name") == c).select(F.col("level").alias("_level"), F.col("level_index").alias("_code"))
        coded = out.join(codes, out[c] == codes["_level"], "left")
        out = coded.select(*[F.col("_code").alias(c) if c == name else col_of(name) for name in df.columns])
    return out


def map_values(df: DataFrame, name: str, column: str, mapping: Mapping[str, str], strict: bool = False) -> DataFrame:
    """name = mapping[column]; unknown values give null, or fail the job when ``strict``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    looked = F.try_element_at(m, col_of(column))
    if strict:
        looked = F.when(col_of(column).isNotNull() & looked.isNull(),
                        F.raise_error(F.concat(F.lit("no mapping for value: "), col_of(column).cast("string")))
                        ).otherwise(looked)
    return df.withColumn(name, looked)


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is present (not null, not NaN)."""
    c = col_of(column)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        return df.where(c.isNotNull() & ~F.isnan(c))
    return df.where(c.isNotNull())


def sort_by(df: DataFrame, column: str, *tie_breakers: str, ascending: bool = True) -> DataFrame:
    """Sort on ``column`` in either direction, then up by ``tie_breakers``, missing values last."""
    first = col_of(column).asc_nulls_last() if ascending else col_of(column).desc_nulls_last()
    return df.orderBy(first, *[col_of(t).asc_nulls_last() for t in tie_breakers])


def split_by_flag(value: str, flag: str) -> tuple:
    """(value where flag is true, value where flag is false) as two columns, so one scan serves both groups."""
    f = col_of(flag)
    return F.when(f, col_of(value)), F.when(~f, col_of(value))

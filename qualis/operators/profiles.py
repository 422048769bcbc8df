"""Column profiles that can be stored per part of a table and merged without reading its rows again.

A profile holds counts, extremes, a sum, and two mergeable sketches: KLL for
quantiles and HyperLogLog for the number of different values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.operators.quantiles import long_values

QUANTILE_SIZE = 1600  # ranks are off by about 0.2% of the values
DISTINCT_BITS = 13  # counts are off by about 1%
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def profile_columns(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """One mergeable profile per value of ``by`` and numeric column; null and NaN count as missing."""
    value = F.col("value") + 0.0  # turns -0.0 into 0.0
    return long_values(df, columns, [by]).groupBy(by, "column_name").agg(
        F.count(F.lit(1)).alias("responses"), F.count("value").alias("present"), F.min("value").alias("minimum"),
        F.max("value").alias("maximum"), F.sum("value").alias("total"),
        F.kll_sketch_agg_double("value", F.lit(QUANTILE_SIZE)).alias("ranks"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias("different"))


def merge_profiles(profiles: DataFrame, by: str, name: str) -> DataFrame:
    """The profiles of all parts together, with ``name`` in column ``by``."""
    return profiles.groupBy("column_name").agg(
        F.sum("responses").alias("responses"), F.sum("present").alias("present"), F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"), F.sum("total").alias("total"),
        F.kll_merge_agg_double("ranks", F.lit(QUANTILE_SIZE)).alias("ranks"),
        F.hll_union_agg("different").alias("different")).select(F.lit(name).alias(by), "*")


def profile_figures(profiles: DataFrame, by: str) -> DataFrame:
    """What the profiles say: counts, range, mean, approximate quartiles and number of different values."""
    some = F.col("present") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(p))).alias(name) for name, p in QUARTILES.items()]
    return profiles.select(
        by, "column_name", "responses", (F.col("responses") - F.col("present")).alias("missing"), "minimum", "maximum",
        F.when(some, F.col("total") / F.col("present")).alias("mean"), *quantiles,
        F.when(some, F.hll_sketch_estimate("different")).otherwise(0).cast("bigint").alias("distinct_values"))

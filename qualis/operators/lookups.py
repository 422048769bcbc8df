"""Joining reference lookups onto survey results, and finding spellings that
fail to match them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.columns import col_of
from qualis.operators.attach import attach_by_keys
from qualis.session import write_once

MAX_EDITS = 2


@F.pandas_udf(T.StringType())
def normalized_text(s: pd.Series) -> pd.Series:
    """Trimmed, NFC-normalised, case-folded text (null stays null)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).casefold())


def attach_lookup(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, columns: list[str]) -> DataFrame:
    """Left-join ``columns`` of ``lookup`` by exact key text, with ``matched`` telling whether a row exists."""
    side = lookup.select(col_of(lookup_key).alias(key), F.lit(True).alias("matched"), *[col_of(c) for c in columns])
    out = attach_by_keys(df, side, [key], how="left")
    return out.withColumn("matched", F.coalesce("matched", F.lit(False)))


def attach_lookup_by_spelling(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Append the columns of ``lookup`` to the rows whose ``key`` matches its key but for case, outer space or Unicode form.

    An exactly equal key comes first, else the smallest one, so no row is
    doubled. Rows without a match, or without a ``key``, get nulls. Only the
    distinct spellings are normalised and compared; their matches are written
    once and joined back to the rows.
    """
    spellings = df.select(col_of(key).alias("_spelling")).where("_spelling IS NOT NULL").distinct()
    entries = lookup.where(col_of(lookup_key).isNotNull()).select(
        normalized_text(col_of(lookup_key)).alias("_norm"), F.struct("*").alias("_entry"))
    best = F.min_by("_entry", F.struct(F.col("_entry")[lookup_key] != F.col("_spelling"), F.col("_entry")[lookup_key]))
    matches = (spellings.withColumn("_norm", normalized_text(F.col("_spelling"))).join(entries, "_norm")
                        .groupBy("_spelling").agg(best.alias("_entry")).select("_spelling", "_entry.*"))
    return df.join(write_once(matches, "spellings"), col_of(key) == F.col("_spelling"), "left").drop("_spelling")


def unmatched_values(df: DataFrame, column: str, lookup: DataFrame, lookup_key: str) -> DataFrame:
    """Distinct non-null values of ``column`` with no exactly equal lookup key.

    Counting happens first, so only the distinct values (not the rows) are
    compared and normalised; ``normalized_key`` is the smallest lookup key whose
    normalised form equals the value's.
    """
    values = df.where(col_of(column).isNotNull()).groupBy(col_of(column).alias("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"))
    keys = lookup.select(col_of(lookup_key).alias("value")).where(F.col("value").isNotNull()).distinct()
    missing = values.join(keys, "value", "left_anti")
    norm_keys = keys.groupBy(normalized_text(F.col("value")).alias("_norm")).agg(F.min("value").alias("normalized_key"))
    out = missing.withColumn("_norm", normalized_text(F.col("value"))).join(norm_keys, "_norm", "left")
    return out.select(F.lit(column).alias("column_name"), "value", "responses",
                      F.col("normalized_key").isNotNull().alias("normalized_match"), "normalized_key")


def _with_deletions(text: Column, edits: int) -> Column:
    """``text`` and every text that deleting up to ``edits`` of its characters gives."""
    found = F.array(text)
    for _ in range(edits):
        shorter = F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(0), F.length(t)),  # 0 deletes nothing
            lambda i: F.concat(F.substring(t, F.lit(1), F.greatest(i - 1, F.lit(0))),
                               F.when(i == 0, t).otherwise(F.substring(t, i + 1, F.length(t)))))))
        found = F.array_distinct(shorter)
    return found


def misspelt_values(df: DataFrame, column: str, lookup: DataFrame, lookup_key: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """Distinct values of ``column`` that match no lookup key, with the keys that are a few typing errors away.

    Values and keys are compared trimmed, NFC-normalised and case-folded. Two
    texts that differ by up to ``max_edits`` inserted, deleted or replaced
    characters have a text in common once up to that many characters are deleted
    from each. So values meet keys by an equality join on those shortened
    texts, and only pairs that meet are measured.

    Returns column_name, value, responses, edits (null if no key is near) and
    suggestions (the nearest keys as stored, sorted).
    """
    spellings = df.where(col_of(column).isNotNull()).groupBy(col_of(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    keys = lookup.where(col_of(lookup_key).isNotNull()).select(col_of(lookup_key).alias("key")).distinct().withColumn(
        "key_text", normalized_text(F.col("key")))
    values = write_once(spellings.groupBy(normalized_text(F.col("spelling")).alias("value")).agg(F.sum("n").alias("responses"))
                                 .join(keys, F.col("value") == F.col("key_text"), "left_anti"), "unmatched")
    longest = keys.agg(F.max(F.length("key_text"))).first()[0] or 0  # longer values can't be near, and have many shortened texts
    near = values.where(F.length("value") <= longest + max_edits).select(
        "value", F.explode(_with_deletions(F.col("value"), max_edits)).alias("short")).join(
        keys.select("key", "key_text", F.explode(_with_deletions(F.col("key_text"), max_edits)).alias("short")), "short")
    measured = near.select("value", "key", F.levenshtein("value", "key_text").alias("edits")).distinct().where(F.col("edits") <= max_edits)
    best = measured.groupBy("value", "edits").agg(F.array_sort(F.collect_list("key")).alias("suggestions")).groupBy("value").agg(
        F.min(F.struct("edits", "suggestions")).alias("best"))
    return values.join(best, "value", "left").select(
        F.lit(column).alias("column_name"), "value", "responses", F.col("best.edits").alias("edits"),
        F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"))

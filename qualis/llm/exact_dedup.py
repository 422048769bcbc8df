"""Exact deduplication that keeps very frequent texts out of the shuffle.

Texts are compared by SHA-256. A boilerplate text that makes up a large share
of the corpus would put all its copies into one task, so digests are split:
a Misra-Gries pass (Spark's ``freqItems``) names every digest above a share of
all rows, an exact count verifies them, and their copies are marked on the map
side from a broadcast table of at most ``1 / share`` rows. The other digests go
through an ordinary shuffle: they are counted, and the repeated ones are joined
back, so no task holds the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.session import write_once

HEAVY_SHARE = 0.001


def mark_exact_copies(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Reads ``doc_id`` and ``text``; a null text counts as empty, and all empty
    texts form one group. The document with the largest ``doc_id`` stays, so
    rows that repeat a ``doc_id`` stay or go together. An empty table gives an
    empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    digests = write_once(docs.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")), "digests")
    group = (F.max("doc_id"), F.count(F.lit(1)))
    frequent = digests.freqItems(["text_sha256"], heavy_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = write_once(
        digests.join(F.broadcast(frequent), "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(group[0].alias("keep_id"), group[1].alias("group_size"))
               .where(F.col("group_size") > 1), "heavy_digests")
    heavy = digests.join(F.broadcast(winners), "text_sha256")
    light = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    repeated = write_once(light.groupBy("text_sha256").agg(group[0].alias("keep_id"), group[1].alias("group_size"))
                               .where(F.col("group_size") > 1), "repeated_digests")
    rest = light.join(repeated, "text_sha256", "left").withColumns({
        "keep_id": F.coalesce("keep_id", "doc_id"), "group_size": F.coalesce("group_size", F.lit(1))})
    return heavy.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")

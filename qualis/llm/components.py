"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.session import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` holds undirected links in the columns ``a`` and ``b``. Each round
    hangs every node's neighbours on the smallest node next to it, first the
    larger neighbours, then the smaller ones, until nothing changes; the number
    of rounds grows with the logarithm of the component's size. A round keeps
    at most as many links as there were, so a component may be as large as the
    table. Every round is written to the shared folder, which cuts the lineage.

    Returns node and root; nodes without links do not appear.
    """
    edges = write_once(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = write_once(larger.distinct(), "stars")
        down = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(down, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = write_once(smaller.unionByName(down.withColumnRenamed("low", "b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        before = now

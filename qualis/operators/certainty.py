"""How certain a group's rate and median are when some respondents answer many times.

The limits are those of a bootstrap that draws whole clusters (all rows of one
respondent) with replacement. They come without drawing anything: at a
candidate value, the drawn clusters' total is a sum of independent terms, whose
quantiles follow from the first three moments of the clusters. So one pass
gives the same limits at every run and size.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import col_of, present_value
from qualis.operators.ranking import running_totals
from qualis.session import write_once

_STEPS = 12  # of the fixed-point search for a rate's limit; each one shrinks the error several times


def _per_cluster(df: DataFrame, sums: list[str]) -> DataFrame:
    """Sums per (group, cluster); rows without a cluster stay single."""
    known = df.where("cluster IS NOT NULL").groupBy("group", "cluster").agg(*[F.sum(c).alias(c) for c in sums])
    return known.select("group", *sums).unionByName(df.where("cluster IS NULL").select("group", *sums))


def rate_intervals(df: DataFrame, by: str, cluster: Column, flag: str, level: float = 0.95) -> DataFrame:
    """Per non-null group: the share of rows with ``flag``, its limits and the number of clusters.

    Returns the group, ``clusters``, ``estimate``, ``lower`` and ``upper``.
    """
    rows = df.where(col_of(by).isNotNull()).select(
        col_of(by).alias("group"), cluster.alias("cluster"), F.lit(1.0).alias("n"),
        F.coalesce(col_of(flag), F.lit(False)).cast("double").alias("x"))
    powers = {f"x{i}n{j}": F.sum(F.pow("x", F.lit(i)) * F.pow("n", F.lit(j))) for i in range(4) for j in range(4 - i)}
    moments = _per_cluster(rows, ["n", "x"]).groupBy("group").agg(*[total.alias(name) for name, total in powers.items()])
    m, x, n = F.col("x0n0"), F.col("x1n0"), F.col("x0n1")
    tail = NormalDist().inv_cdf(0.5 + level / 2)

    def limit(z: float) -> Column:
        """The rate at which the drawn clusters' surplus, x - rate * n, is zero at its ``z`` quantile."""
        def step(rate: Column, _: Column) -> Column:
            mean = (x - rate * n) / m
            square = F.col("x2n0") - 2 * rate * F.col("x1n1") + rate * rate * F.col("x0n2")
            cube = (F.col("x3n0") - 3 * rate * F.col("x2n1") + 3 * rate * rate * F.col("x1n2")
                    - rate * rate * rate * F.col("x0n3"))
            variance = F.greatest(square - m * mean * mean, F.lit(0.0))
            third = cube - 3 * mean * square + 2 * m * mean * mean * mean
            skew = F.coalesce(F.try_divide(third, variance), F.lit(0.0))  # times the standard deviation
            return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x + z * F.sqrt(variance) + (z * z - 1) / 6 * skew) / n))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), x / n, step)

    found = moments.select("group", m.cast("long").alias("clusters"), (x / n).alias("estimate"),
                           limit(-tail).alias("_a"), limit(tail).alias("_b"))
    return found.select(F.col("group").alias(by), "clusters", "estimate",
                        F.least("_a", "_b").alias("lower"), F.greatest("_a", "_b").alias("upper"))


def median_intervals(df: DataFrame, by: str, cluster: Column, value: str, level: float = 0.95) -> DataFrame:
    """Per non-null group with values: the exact median of ``value`` and its limits.

    One sort ranks the values. How unevenly the clusters fall on the two sides
    of the median says how far its rank may move; the limits are the values at
    the ends of that range. Returns the group, ``estimate``, ``lower`` and
    ``upper``.
    """
    rows = df.select(col_of(by).alias("group"), cluster.alias("cluster"), present_value(value, df.schema[value].dataType).alias("v"))
    rows = rows.where("group IS NOT NULL AND v IS NOT NULL")
    placed = write_once(running_totals(rows, [F.col("group"), F.col("v"), F.col("cluster")], position="place"), "ranked_values")
    groups = write_once(placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")), "groups")
    sided = placed.join(groups, "group").select(
        "group", "cluster", F.signum(F.col("place") - F.col("first") - (F.col("n") - 1) / 2).alias("side"))
    spread = _per_cluster(sided, ["side"]).groupBy("group").agg(
        (F.sum(F.col("side") * F.col("side")) - F.sum("side") * F.sum("side") / F.count(F.lit(1))).alias("square"))
    # Half the sides' deviation is the share's at the median; it shrinks towards the ends as that of any share does.
    reach = NormalDist().inv_cdf(0.5 + level / 2) * F.sqrt(F.greatest("square", F.lit(0.0))) / F.col("n") / 2
    shift = reach / F.sqrt(1 + 4 * reach * reach)
    ranks = groups.join(spread, "group").select("group", "first", F.inline(F.array(*[
        F.struct(F.lit(name).alias("what"), ((0.5 + side * shift) * (F.col("n") - 1)).alias("rank"))
        for name, side in (("estimate", 0), ("lower", -1), ("upper", 1))])))
    wanted = ranks.select("group", "what", "rank", F.explode(F.array_distinct(F.array(F.floor("rank"), F.ceil("rank")))).alias("at"),
                          "first").withColumn("place", F.col("first") + F.col("at"))
    weight = F.when(F.col("rank") == F.col("at"), 1.0).otherwise(1 - F.abs(F.col("rank") - F.col("at")))
    found = wanted.join(placed.select("place", "v"), "place").groupBy("group", "what").agg(F.sum(F.col("v") * weight).alias("v"))
    return found.groupBy(F.col("group").alias(by)).agg(*[
        F.max(F.when(F.col("what") == name, F.col("v"))).alias(name) for name in ("estimate", "lower", "upper")])

"""Several measures at once: unusual combinations of values, and a regression with clustered errors.

Each job reduces the rows to a small matrix of sums on Spark; only matrices as
wide as the list of measures reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _standardised(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray | None]:
    """Rows, means, standard deviations, and the inverse of the correlation matrix (None if there is none)."""
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = df.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.covar_samp(columns[i], columns[j]) for i, j in pairs]).first()
    n, means, spread = sums[0], sums[1:k + 1], np.zeros((k, k))
    if n < 2:
        return n, np.zeros(k), np.ones(k), None
    for (i, j), value in zip(pairs, sums[k + 1:]):
        spread[i, j] = spread[j, i] = value
    deviations = np.sqrt(np.diag(spread))
    if not deviations.all():
        return n, np.array(means), deviations, None
    correlation = spread / np.outer(deviations, deviations)
    regular = n > k and np.linalg.matrix_rank(correlation, tol=1e-10, hermitian=True) == k
    return n, np.array(means), deviations, np.linalg.inv(correlation) if regular else None


def _total(terms: Sequence[Column]) -> Column:
    return reduce(Column.__add__, terms)


def unusual_rows(df: DataFrame, columns: Sequence[str], min_distance: float) -> DataFrame:
    """Rows whose squared Mahalanobis distance over ``columns`` exceeds ``min_distance``.

    ``columns`` must hold no missing values. Adds ``distance`` and ``largest_z``,
    the largest standardised value of a single column. Without any spread, or
    with columns that determine each other, no row is returned.
    """
    _, means, deviations, inverse = _standardised(df, columns)
    if inverse is None:
        return df.select("*", F.lit(0.0).alias("distance"), F.lit(0.0).alias("largest_z")).limit(0)
    z = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(columns, means, deviations)]
    scored = df.select("*", F.array(*z).alias("_z"))
    at = [F.col("_z")[i] for i in range(len(columns))]
    distance = _total([at[i] * _total([at[j] * float(inverse[i, j]) for j in range(len(at))]) for i in range(len(at))])
    return scored.select(*df.columns, distance.alias("distance"), F.greatest(*[F.abs(v) for v in at]).alias("largest_z")) \
                 .where(F.col("distance") > min_distance)


def clustered_regression(df: DataFrame, outcome: str, columns: Sequence[str], cluster: Column) -> DataFrame:
    """Least squares of ``outcome`` on ``columns`` and an intercept, with errors that allow for clusters.

    ``outcome`` and ``columns`` must hold no missing values. Rows with a null
    ``cluster`` are each a cluster of their own. Returns term, coefficient,
    std_error, t_stat, responses and companies (the number of clusters); the
    figures are null if the columns determine each other or the rows are too few.
    """
    terms = ["intercept", *columns]
    k = len(terms)
    n, means, deviations, inverse = _standardised(df, columns)
    size = df.agg(F.count_distinct(cluster) + F.count_if(cluster.isNull())).first()[0]
    schema = "term string, coefficient double, std_error double, t_stat double, responses bigint, companies bigint"
    if n <= k or size < 2 or inverse is None:
        return df.sparkSession.createDataFrame([(t, None, None, None, n, size) for t in terms], schema)

    # Fitted on standardised columns, which keeps the sums accurate whatever the columns' units.
    z = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(columns, means, deviations)]
    level, *slopes = df.agg(F.avg(outcome), *[F.covar_samp(outcome, c) for c in columns]).first()
    fitted = inverse @ (np.array(slopes) / deviations)
    residual = F.col(outcome) - level - _total([v * float(b) for v, b in zip(z, fitted)])
    scores = df.select(cluster.alias("cluster"), residual.alias("s0"), *[(v * residual).alias(f"s{i + 1}") for i, v in enumerate(z)])
    names = scores.columns[1:]
    summed = scores.where("cluster IS NOT NULL").groupBy("cluster").agg(*[F.sum(s).alias(s) for s in names])
    products = summed.select(names).unionByName(scores.where("cluster IS NULL").select(names)).agg(
        *[F.sum(F.col(a) * F.col(b)) for a in names for b in names]).first()
    bread = np.zeros((k, k))
    bread[0, 0], bread[1:, 1:] = 1 / n, inverse / (n - 1)
    spread = bread @ np.array(products).reshape(k, k) @ bread * size / (size - 1) * (n - 1) / (n - k)
    back = np.eye(k)  # from standardised columns to the given ones
    back[1:, 1:] = np.diag(1 / deviations)
    back[0, 1:] = -means / deviations
    coefficients = back @ np.array([level, *fitted])
    errors = np.sqrt(np.diag(back @ spread @ back.T))
    return df.sparkSession.createDataFrame(
        [(t, float(b), float(e), float(b / e) if e else None, n, size) for t, b, e in zip(terms, coefficients, errors)], schema)

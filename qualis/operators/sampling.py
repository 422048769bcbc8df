"""Fixed-size, repeatable sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import col_of

# Hash thresholds tried in one counting pass: row hashes below the k-th bound
# make up about 2^-k of all rows.
_LADDER = 48


def sample_n(df: DataFrame, n: int, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows: those with the smallest seeded hash of ``key`` (the whole row by default).

    The choice depends only on row content and the seed, never on
    partitioning, so reruns pick the same rows. A plain top-n would merge n
    rows from every input partition in one task; instead one counting pass
    finds the smallest hash bound below which at least n rows fall, and only
    those rows (about n to 2n of them) reach the final top-n.
    """
    cols = list(key) if key else df.columns
    salt = F.lit(f"sample:{seed}")
    h1 = F.xxhash64(salt, *[col_of(c) for c in cols])
    h2 = F.hash(salt, *[col_of(c) for c in cols])
    # Bound k keeps hashes in [-2^63, -2^63 + 2^(64 - k)), about 2^-k of all rows.
    bounds = [(-(1 << 63)) + (1 << (64 - k)) for k in range(1, _LADDER)]
    counts = df.select(h1.alias("_h1")).agg(
        F.count(F.lit(1)).alias("all"),
        *[F.count_if(F.col("_h1") < F.lit(b)).alias(f"b{k}") for k, b in enumerate(bounds)]).first()
    chosen = None
    for k, b in enumerate(bounds):
        if counts[f"b{k}"] >= n:
            chosen = b
    ordered = df.select("*", h1.alias("_h1"), h2.alias("_h2"))
    if chosen is not None:
        ordered = ordered.where(F.col("_h1") < F.lit(chosen))
    return ordered.orderBy("_h1", "_h2").limit(n).drop("_h1", "_h2")

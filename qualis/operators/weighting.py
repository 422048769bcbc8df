"""Rates of each period weighted to the mix of all periods together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.columns import col_of
from qualis.session import write_once

_SETTLED = 1e-10


@F.pandas_udf(T.StringType())
def _folded(values: pd.Series) -> pd.Series:
    """Trimmed and case-folded text."""
    return values.map(lambda v: None if v is None else v.strip().casefold())


def raked_weights(shares: np.ndarray, members: np.ndarray, targets: np.ndarray) -> np.ndarray | None:
    """Weighted shares of the cells, such that every level has its target share; None if there are none.

    ``members`` has a row for each cell and a column for each level, 1 where the
    cell belongs to the level. A cell's weight is the product of one positive
    factor for each of its levels. The logarithms of the factors minimise a
    convex function, found by Newton steps that change no weight more than
    e-fold. If no positive factors exist, some weights shrink without end.
    """
    logs = np.zeros(len(shares))
    for _ in range(500):
        weighted = shares * np.exp(logs)
        miss = targets - members.T @ weighted
        step = members @ np.linalg.lstsq(members.T @ (weighted[:, None] * members), miss, rcond=None)[0]
        largest = np.abs(step).max()
        if largest < _SETTLED:
            vanished = (weighted < 1e-12) & (logs < -9)
            return None if vanished.any() or np.abs(miss).max() > 1e-9 else weighted
        logs = logs + step / max(1.0, largest)
    return None


def mix_adjusted_rates(df: DataFrame, period: str, mix: Sequence[str], flag: str) -> DataFrame:
    """Per period: its rows, the share of them with ``flag`` true, and that share under the mix of all periods.

    The weighted rows of a period have the same share of every value of each
    ``mix`` column as all rows together. The adjusted rate is null where no such
    weights exist, for instance because a value doesn't occur in the period.
    Values compare without outer white space and case; rows lacking one are left
    out. Only the counts of combinations that occur are weighted, a period at a time.

    Returns ``period``, responses, raw_rate, adjusted_rate.
    """
    counts = (F.sum("n").alias("n"), F.sum("flagged").alias("flagged"))
    spelt = df.select(col_of(period).alias("period"), *[col_of(c).alias(f"m{i}") for i, c in enumerate(mix)], col_of(flag).alias("flag"))
    levels = [f"m{i}" for i in range(len(mix))]
    cells = spelt.dropna(subset=levels).groupBy("period", *levels).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flag").alias("flagged"))
    cells = write_once(cells.withColumns({c: _folded(c) for c in levels}).groupBy("period", *levels).agg(*counts), "cells")
    shaped = cells
    for c in levels:
        shaped = shaped.join(cells.groupBy(c).agg(F.sum("n").alias(f"all_{c}")), c)
    total = cells.agg(F.sum("n")).first()[0]

    def adjusted(rows: pd.DataFrame) -> pd.DataFrame:
        members, targets = [], []
        for c in levels:
            codes, found = pd.factorize(rows[c])
            members.append(np.eye(len(found))[codes])
            targets.append(rows.groupby(codes)[f"all_{c}"].first().to_numpy())
        n, flagged = rows["n"].sum(), rows["flagged"].sum()
        weighted = None
        if all(t.sum() == total for t in targets):  # every value occurs in this period
            weighted = raked_weights(rows["n"].to_numpy() / n, np.hstack(members), np.concatenate(targets) / total)
        rate = None if weighted is None else float((weighted * rows["flagged"] / rows["n"]).sum())
        return pd.DataFrame({"period": rows["period"].iloc[:1], "responses": n, "raw_rate": flagged / n,
                             "adjusted_rate": pd.Series([rate], index=rows.index[:1], dtype=object)})

    kind = cells.schema["period"].dataType.simpleString()
    return shaped.groupBy("period").applyInPandas(
        adjusted, f"period {kind}, responses long, raw_rate double, adjusted_rate double").withColumnRenamed("period", period)

"""Confidence limits against drawn bootstraps, and column dependencies against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.operators.certainty import median_intervals, rate_intervals
from qualis.operators.dependencies import column_dependencies
from qualis.plans import relations, survey
from tests.conftest import data_dir


def drawn_limits(rows: pd.DataFrame, statistic, draws: int = 3000) -> np.ndarray:
    """The 2.5th and 97.5th percentile over samples of whole clusters."""
    rng = np.random.default_rng(1)
    parts = [part for _, part in rows.groupby("cluster")]
    values = [[part[c].to_numpy() for c in ("flag", "v")] for part in parts]
    found = []
    for _ in range(draws):
        drawn = rng.integers(0, len(parts), len(parts))
        found.append(statistic(*[np.concatenate([values[i][k] for i in drawn]) for k in (0, 1)]))
    return np.percentile(found, [2.5, 97.5])


@pytest.mark.parametrize("rate", [0.04, 0.5])
def test_limits_agree_with_drawn_companies(spark, rate):
    rng = np.random.default_rng(7)
    cluster = np.repeat(np.arange(150), rng.integers(1, 9, 150))
    own = rng.normal(size=150)[cluster]
    rows = pd.DataFrame({"size": "s", "cluster": cluster, "flag": rng.random(len(cluster)) < rate * np.exp(own / 2),
                         "v": np.round(own + rng.normal(size=len(cluster)), 1)})
    df = spark.createDataFrame(rows)
    got = {"rate": rate_intervals(df, "size", F.col("cluster"), "flag").first(),
           "median": median_intervals(df, "size", F.col("cluster"), "v").first()}
    for name, statistic in (("rate", lambda flag, v: flag.mean()), ("median", lambda flag, v: np.median(v))):
        low, high = drawn_limits(rows, statistic)
        assert np.isclose(got[name].estimate, statistic(rows["flag"], rows["v"]))
        assert max(abs(got[name].lower - low), abs(got[name].upper - high)) <= 0.2 * (high - low)


def test_survey_limits(spark):
    for scale in ("sf0.001", "odd"):
        rates = {r.company_size: r.rate for r in survey.high_adoption_rate_by_size(spark, data_dir(scale)).collect()}
        got = relations.adoption_confidence_intervals(spark, data_dir(scale)).collect()
        assert len(got) == 2 * len(rates)
        assert all(r.lower <= r.estimate <= r.upper for r in got if r.estimate is not None)
        assert {r.company_size: r.estimate for r in got if r.statistic == "high_adoption_rate"} == pytest.approx(rates)


def plain_dependencies(rows: list[dict], columns: list[str]) -> dict:
    def check(determinant, dependent):
        groups = defaultdict(Counter)
        for r in rows:
            values = [r[c] for c in (*determinant, dependent)]
            if None not in values:
                values = [v.strip().lower() if isinstance(v, str) else v for v in values]
                groups[tuple(values[:-1])][values[-1]] += 1
        often = [g for g in groups.values() if g.total() > 1]
        checked, breaking = sum(g.total() for g in often), sum(g.total() - max(g.values()) for g in often)
        return (checked, breaking) if checked and breaking * 100 <= checked else None

    found = {}
    for n in (1, 2):
        for determinant in combinations(columns, n):
            for dependent in columns:
                if dependent not in determinant and not any(((c,), dependent) in found for c in determinant):
                    if result := check(determinant, dependent):
                        found[determinant, dependent] = result
    return {(", ".join(k), d): v for (k, d), v in found.items()}


def test_planted_dependencies_and_the_rows_that_break_them(spark):
    rng = np.random.default_rng(2)
    rows = [{"id": i, "town": f"t{t}", "country": f" C{t % 5}" if i % 2 else f"c{t % 5}", "year": int(y), "price": int(t % 5 * 10 + y),
             "free": int(f)} for i, (t, y, f) in enumerate(zip(rng.integers(0, 20, 900), rng.integers(0, 9, 900), rng.integers(0, 3, 900)))]
    rows[5]["country"], rows[6]["town"], rows[7]["price"] = "elsewhere", None, -1
    columns = ["town", "country", "year", "price", "free"]
    df = spark.createDataFrame(rows, "id long, town string, country string, year long, price long, free long")
    found, breaking = column_dependencies(df, columns)
    got = {(r.determinant, r.dependent): (r.rows_checked, r.rows_breaking) for r in found.collect()}
    assert got == plain_dependencies(rows, columns)
    assert ("town", "country") in got and ("country, year", "price") in got
    broken = breaking.collect()
    assert Counter((r.determinant, r.dependent) for r in broken) == {k: bad for k, (_, bad) in got.items() if bad}
    assert [r.id for r in broken if (r.determinant, r.dependent) == ("town", "country")] == [5]
    assert column_dependencies(df.limit(0), columns)[0].isEmpty()


def test_survey_dependencies(spark):
    d = data_dir("odd")
    got = {(r.determinant, r.dependent): (r.rows_checked, r.rows_breaking) for r in relations.column_dependencies(spark, d).collect()}
    clean = survey.shared_clean_survey(spark, d).where("company_id != 9000000")
    columns = [c for c in clean.columns if c in (*S.CATEGORICAL_COLUMNS, "company_id", "company_age")]
    assert got == plain_dependencies([r.asDict() for r in clean.select(columns).collect()], columns)
    assert spark.table(relations.BREAKING_TABLE).count() == sum(bad for _, bad in got.values())


def test_a_part_of_the_rows_disproves_rules(spark):
    from qualis.operators.dependencies import _part, _undecided

    coded = spark.range(20000).selectExpr("array(id % 5000, id % 5000 % 7, pmod(xxhash64(id), 3)) AS codes").localCheckpoint()
    part = _part(coded, 3)
    assert 0 < part.count() < 2500
    assert _undecided(coded, part, [(0, 1), (0, 2), (1, 2)], 0.01) == [(0, 1)]
    assert _undecided(coded, part, [(0, 2, 1), (1, 2, 0)], 0.01) == [(0, 2, 1)]
    assert _undecided(coded, part.limit(0), [(0, 1), (0, 2)], 0.01) == [(0, 1), (0, 2)]  # nothing seen disproves nothing

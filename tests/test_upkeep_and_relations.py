"""Refreshed, profiled and exported tables, unusual rows and regression, against plain Python and NumPy."""

import os

import numpy as np
import pandas as pd
import pytest

from qualis import schema as S
from qualis.operators.multivariate import clustered_regression, unusual_rows
from qualis.plans import ingest, loads, panel, relations
from qualis.sources import catalog, csvfiles
from qualis.sources.csvfiles import CSV_MISSING_TOKENS
from qualis.sources.tables import read_survey
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarter_profiles_hold_their_error_bounds(spark, scale, monkeypatch):
    d = data_dir(scale)
    raw = read_survey(spark, d).toPandas()
    got = {(r.quarter, r.column_name): r for r in loads.quarterly_survey_profiles(spark, d).collect()}
    columns = {name for _, name in got}
    assert columns == {c for c, kind in S.SURVEY_FIELDS if kind.simpleString() in ("bigint", "double")} - {"response_id", "company_id"}
    for (quarter, name), r in got.items():
        rows = raw if quarter == "all" else raw[raw["quarter"] == quarter]
        values = np.sort(pd.to_numeric(rows[name]).dropna().to_numpy(float))
        n, slack = len(values), 0.01 * len(values) + 1
        assert (r.responses, r.missing) == (len(rows), len(rows) - n)
        if not n:
            assert r.distinct_values == 0 and r.median is None and r.minimum is None
            continue
        assert (r.minimum, r.maximum) == (values[0], values[-1]) and np.isclose(r.mean, values.mean())
        for p, q in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            assert q in values and (values < q).sum() <= p * n + slack and (values <= q).sum() >= p * n - slack
        different = len(np.unique(values))
        assert abs(r.distinct_values - different) <= max(0.1 * different, 1)

    changed = []
    store = catalog.store_by_part
    monkeypatch.setattr(loads, "store_by_part", lambda *args: changed.append(store(*args)))
    loads.quarterly_survey_profiles(spark, d)
    assert changed == [[]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_export_loses_nothing(spark, scale):
    from pyspark.sql import functions as F
    raw = read_survey(spark, data_dir(scale))
    texts = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    expected = raw.withColumns({c: F.when(~F.col(c).isin(list(CSV_MISSING_TOKENS)), F.col(c)) for c in texts})
    got = loads.survey_csv_export(spark, data_dir(scale))
    assert got.schema.simpleString() == raw.schema.simpleString()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_refresh_equals_cleaning_all_sources(spark, monkeypatch):
    d = data_dir("sf0.001")
    refreshed = ingest.refresh_clean_survey(spark, d).cache()
    assert refreshed.count() > panel.clean_latest_survey(spark, d).count()
    assert refreshed.columns == panel.clean_latest_survey(spark, d).columns
    changed = []
    store = catalog.store_by_part
    monkeypatch.setattr(ingest, "store_by_part", lambda *args: changed.append(store(*args)))
    again = ingest.refresh_clean_survey(spark, d)
    assert changed == [[]]
    assert again.exceptAll(refreshed).isEmpty() and refreshed.exceptAll(again).isEmpty()
    # Without deliveries, only the stored responses are left to clean.
    nothing = lambda spark, data_dir, targets: read_survey(spark, data_dir).limit(0)
    monkeypatch.setattr(ingest, "ingest_survey_archives", nothing)
    monkeypatch.setattr(ingest, "survey_csv_extract_read", nothing)
    alone, latest = ingest.refresh_clean_survey(spark, d), panel.clean_latest_survey(spark, d)
    assert alone.exceptAll(latest).isEmpty() and latest.exceptAll(alone).isEmpty()


def made_up_measures(n: int = 400) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    a = rng.normal(50, 10, n)
    table = pd.DataFrame({"company": rng.integers(0, 40, n), "a": a, "b": 1e6 * (a + rng.normal(0, 1, n)), "c": rng.normal(size=n)})
    return table.assign(y=3 + 0.5 * table["a"] - table["c"] + table["company"] % 5 + rng.normal(size=n))


def test_unusual_rows_are_found_by_their_combination(spark):
    table = made_up_measures()
    table.loc[0, ["a", "b"]] = [60.0, 40e6]  # each value alone is ordinary
    x = table[["a", "b", "c"]].to_numpy()
    centred = x - x.mean(axis=0)
    expected = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x.T)), centred)
    got = unusual_rows(spark.createDataFrame(table), ["a", "b", "c"], 9.0).toPandas()
    assert np.allclose(np.sort(got["distance"]), np.sort(expected[expected > 9]))
    assert got.sort_values("distance").iloc[-1][["a", "largest_z"]].tolist()[0] == 60.0 and got["largest_z"].iloc[0] < 9
    assert unusual_rows(spark.createDataFrame(table.assign(c=1.0)), ["a", "b", "c"], 0.0).isEmpty()


def test_regression_equals_the_matrix_formula(spark):
    table = made_up_measures()
    from pyspark.sql import functions as F
    single = 7
    got = clustered_regression(spark.createDataFrame(table), "y", ["a", "b", "c"],
                               F.when(F.col("company") != single, F.col("company"))).toPandas().set_index("term")
    x, y = np.column_stack([np.ones(len(table)), table[["a", "b", "c"]]]), table["y"].to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    cluster = np.where(table["company"] == single, 1000 + np.arange(len(table)), table["company"])
    sums = pd.DataFrame(x * (y - x @ beta)[:, None]).groupby(cluster).sum().to_numpy()
    n, k, g = len(table), x.shape[1], len(sums)
    errors = np.sqrt(np.diag(inverse @ sums.T @ sums @ inverse * g / (g - 1) * (n - 1) / (n - k)))
    assert np.allclose(got.loc[["intercept", "a", "b", "c"], "coefficient"], beta, rtol=1e-6)
    assert np.allclose(got.loc[["intercept", "a", "b", "c"], "std_error"], errors, rtol=1e-6)
    assert set(got["companies"]) == {g} and set(got["responses"]) == {n}
    twice = spark.createDataFrame(table.assign(b=2 * table["a"]))
    assert clustered_regression(twice, "y", ["a", "b"], F.col("company"))["std_error"] is not None
    assert clustered_regression(twice, "y", ["a", "b"], F.col("company")).where("coefficient IS NOT NULL").isEmpty()


def test_relation_jobs_run_on_the_survey(spark):
    d = data_dir("odd")
    assert relations.unusual_combinations(spark, d).where("distance <= 24.3219").isEmpty()
    assert relations.productivity_drivers(spark, d).count() == len(S.CORRELATION_COLUMNS)


def test_csv_export_divides_large_parts_into_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csvfiles, "FILE_RECORDS", 100)
    path = csvfiles.write_csv(spark.range(1000).coalesce(1), scratch_dir)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 10
    assert csvfiles.read_csv_export(spark, path, spark.range(1).schema).agg({"id": "sum"}).first()[0] == 499500

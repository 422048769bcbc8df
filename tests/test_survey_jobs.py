"""Jobs without reference SQL, checked against plain pandas/NumPy on the same rows."""

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from qualis.plans import lookups, survey
from qualis.plans.sql import reference_sql
from tests.conftest import data_dir
from tests.frames import duckdb_result, spark_result

D = data_dir("sf0.01")


@pytest.fixture(scope="module")
def clean_pd():
    return duckdb_result(reference_sql()["clean_survey"], D)


@pytest.fixture(scope="module")
def raw_pd():
    return pd.read_parquet(f"{D}/survey_responses.parquet")


def _within_rank_bound(values, v, p):
    s = np.sort(np.asarray(values, dtype=float))
    n, a = len(s), 0.001 * len(s)
    return v in set(s) and np.sum(s < v) <= p * n + a and np.sum(s <= v) >= p * n - a


def _np_hist(x, bins):
    x = np.asarray(x, dtype=float)
    lo, hi = x.min(), x.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return np.histogram(x, bins=bins, range=(lo, hi))[0].tolist()


def _box(x):
    x = np.sort(np.asarray(x, dtype=float))
    q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    wl, wh = min(x[x >= lo].min(), q1), max(x[x <= hi].max(), q3)
    return q1, med, q3, wl, wh, int(((x < wl) | (x > wh)).sum())


def test_outlier_rows_agree_with_count(spark):
    rows = spark_result(survey.iqr_outlier_rows(spark, D))
    cnt = spark_result(survey.iqr_outlier_count(spark, D)).iloc[0]
    assert len(rows) == cnt.flagged_rows and (rows.revenue_flag | rows.employees_flag | rows.investment_flag).all()


def _norm(s):
    return unicodedata.normalize("NFC", s.strip()).casefold()


def test_unmatched_lookup_values(spark, raw_pd):
    got = spark_result(lookups.unmatched_lookup_values(spark, D))
    for col, table in [("country", "country_index"), ("industry", "industry_summary")]:
        keys = pd.read_parquet(f"{D}/{table}.parquet")[col].dropna()
        by_norm = {}
        for k in sorted(keys):
            by_norm.setdefault(_norm(k), k)
        counts = raw_pd[col].dropna().value_counts()
        expected = {v: (n, by_norm.get(_norm(v))) for v, n in counts.items() if v not in set(keys)}
        sub = got[got.column_name == col]
        assert {r.value: (r.responses, r.normalized_key) for r in sub.itertuples()} == expected
        assert (sub.normalized_match == sub.normalized_key.notna()).all()


def test_preview_and_profile(spark, raw_pd):
    prev = spark_result(survey.preview_raw_rows(spark, D))
    exp = raw_pd.sort_values(["received_at", "response_id"]).head(5)
    assert prev.row_rank.tolist() == [1, 2, 3, 4, 5]
    assert prev.response_id.tolist() == exp.response_id.tolist()
    prof = spark_result(survey.column_profile(spark, D))
    assert prof.column_name.tolist() == list(raw_pd.columns)
    assert prof.non_null.tolist() == raw_pd.notna().sum().tolist()
    kinds = dict(spark_result(survey.dtype_counts(spark, D)).values.tolist())
    assert sum(kinds.values()) == 43 and kinds["categorical"] == 13
    mp = spark_result(survey.missing_percent(spark, D))
    exp_pct = (raw_pd.isna().mean() * 100)
    for r in mp.itertuples():
        assert math.isclose(r.missing_percent, exp_pct[r.column_name], rel_tol=1e-12)
    assert len(mp) == int((exp_pct > 0).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_histogram_matches_numpy(spark, folder):
    import os

    from qualis.plans import shared

    d = os.path.join(os.path.dirname(D), folder)
    got = spark_result(shared.events_value_histogram(spark, d)).sort_values("bin")
    values = pd.read_parquet(f"{d}/events.parquet")["value"].dropna()
    assert got.rows.tolist() == _np_hist(values, 30)
    assert got.bin.tolist() == list(range(30)) and got.bin_end.iloc[-1] == values.max()

"""Operator behaviour on small frames built here, including nulls and edge values."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from qualis.operators import aggregates as A
from qualis.operators import charts as V
from qualis.operators import cleaning as C
from qualis.operators import profiling as Q
from qualis.operators import rules as R
from qualis.operators.inference import chi_square_test, welch_t_test
from qualis.operators.quantiles import approx_quantile_summary, quantile_summary
from qualis.schema import CleaningSpec, Rule


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_null_operand_keeps_row(spark):
    df = spark.createDataFrame([(None, 3, 10, 1.0), (5, 3, 10, 1.0), (1, 3, None, 1.0), (1, 3, 0, 1.0)],
                               "years_using_ai long, company_age long, num_employees long, annual_revenue_usd_millions double")
    kept = C.drop_invalid(df, CleaningSpec().rules).collect()
    assert len(kept) == 2
    assert {r.num_employees for r in kept} == {10, None}


def test_membership_flag_missing_is_false(spark):
    df = spark.createDataFrame([(None,), ("partial",), ("Partial",), ("full",)], "s string")
    got = {r.s: r.f for r in C.add_membership_flag(df, "f", "s", ["partial", "full"]).collect()}
    assert got == {None: False, "partial": True, "Partial": False, "full": True}


def test_ratio_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 4), (None, 2)], "r double, e long")
    got = [r.x for r in C.add_ratio(df, "x", "r", "e", 1e6).collect()]
    assert got == [None, 500000.0, None]


def test_reconciliation_divisor_cases(spark):
    rows = [(1.0, 100.0, 0, 5.0),      # non-zero / 0 with a reported value: mismatch
            (0.0, 100.0, 0, 5.0),      # 0 / 0: no mismatch
            (1.0, 100.0, None, 5.0),   # missing divisor: no mismatch
            (1.0, 100.0, 0, None),     # nothing reported: no mismatch
            (1.0, 1.0, 1, 10000.0),    # expected 10000: matches
            (1.0, 1.0, 1, 10002.0),    # off by 2: mismatch
            (1.0, 1.0, 1, float("nan"))]
    df = spark.createDataFrame(rows, "rev double, pct double, emp long, rep double")
    r = one(R.reconcile(df, "rev", "pct", "emp", "rep"))
    assert (r.mismatches, r.zero_divisor_mismatches, r.row_count) == (2, 1, 7)


def test_median_taken_before_dedup_and_after_rules(spark):
    # Valid rows differing only in the identifier, plus one invalid row that must not count.
    rows = [(i, 1, 1.0, 10, s) for i, s in enumerate([1.0, 1.0, 1.0, 9.0, None])] + [(99, 1, 1.0, 0, 500.0)]
    df = spark.createDataFrame(rows, "response_id long, c long, annual_revenue_usd_millions double, "
                                     "num_employees long, score double")
    spec = CleaningSpec(rules=(Rule("employees", "num_employees", "le0"),), imputed_columns=("score",),
                        flag_source="c", flag_values=())
    out = C.clean(df.withColumn("c", F.col("c").cast("string")), spec).collect()
    assert sorted(r.score for r in out) == [1.0, 9.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, s double")
    assert [r.s for r in C.impute_median(df, ["s"]).collect()] == [None, None]


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "x long")
    assert one(Q.duplicate_row_count(df)).duplicate_rows == 1
    assert one(Q.duplicate_row_count(df.where("false"))).duplicate_rows == 0


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    r = one(quantile_summary(df, [], "v", [0.25, 0.5, 0.75]))
    assert (r.q0, r.q1, r.q2) == (1.75, 2.5, 3.25)
    empty = one(quantile_summary(df.where("v > 9"), [], "v", [0.5]))
    assert (empty.n, empty.q0) == (0, None)


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles_match_numpy_under_skew(spark, accuracy):
    rng = np.random.default_rng(7)
    n = 30_000
    g = rng.choice(["hot", "warm", "cold"], size=n, p=[0.8, 0.15, 0.05])
    x = np.where(rng.random(n) < 0.4, np.round(rng.random(n) * 3), rng.pareto(2.0, n))
    x[rng.random(n) < 0.02] = np.nan
    pdf = pd.DataFrame({"g": g, "x": x})
    df = spark.createDataFrame(pdf).repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = quantile_summary(df, ["g"], "x", probs, accuracy=accuracy).toPandas().set_index("g")
    for key, sub in pdf.groupby("g"):
        expected = sub["x"].dropna().quantile(probs).to_numpy()
        actual = got.loc[key, [f"q{i}" for i in range(len(probs))]].to_numpy(dtype=float)
        assert np.allclose(expected, actual, rtol=1e-12, atol=0)


def test_approx_quantiles_meet_rank_bound(spark):
    rng = np.random.default_rng(3)
    vals = rng.lognormal(size=20_000)
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    probs = [0.01, 0.25, 0.5, 0.99]
    r = one(approx_quantile_summary(df, [], "v", probs))
    s = np.sort(vals)
    n, a = len(s), 0.001 * len(s)
    for i, p in enumerate(probs):
        v = r[f"q{i}"]
        assert v in set(vals)
        assert np.sum(s < v) <= p * n + a and np.sum(s <= v) >= p * n - a


def test_skewness_adjusted_constant_and_short(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 2.0, 2.0), (3.0, 2.0, None), (4.0, None, None),
                                (100.0, None, None)], "a double, b double, c double")
    got = {r.column_name: r.skewness for r in A.skewness_summary(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got["a"], 2.232395911636, rel_tol=1e-9)
    assert got["b"] == 0.0 and got["c"] is None


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 5.0, 7.0), (4.0, 9.0, 7.0), (None, 50.0, 7.0)],
                               "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in A.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(m[("a", "b")], 0.964763821238, rel_tol=1e-9) and m[("a", "b")] == m[("b", "a")]
    assert m[("a", "c")] is None and m[("c", "c")] is None and m[("a", "a")] == 1.0
    best = one(A.strongest_correlation(A.correlation_matrix(df, ["a", "b", "c"]), ["a", "b", "c"]))
    assert (best.col_a, best.col_b) == ("a", "b")


def test_box_stats_whiskers_are_data_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    r = one(V.box_stats(df, ["x"]))
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.fliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


@pytest.mark.parametrize("values,bins,expected,lo,hi", [
    ([0, 1, 2, 3, 4], 4, [1, 1, 1, 2], 0.0, 4.0),
    ([5, 5], 4, [0, 0, 2, 0], 4.5, 5.5),
    ([i / 100 for i in range(101)], 20, [5, 5, 6, 4, 5, 6, 5, 4, 5, 5, 5, 6, 4, 6, 4, 5, 6, 4, 6, 5], 0.0, 1.0),
])
def test_histogram_edges(spark, values, bins, expected, lo, hi):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    rows = sorted(V.histogram(df, {"x": bins}).collect(), key=lambda r: r.bin)
    assert [r.rows for r in rows] == expected
    assert rows[0].bin_start == lo and rows[-1].bin_end == hi


def test_welch_matches_formula(spark):
    rows = [(float(v), True) for v in [1, 2, 3, 4, 5]] + [(float(v), False) for v in [2, 4, 6, 8, 10, 12]]
    r = one(welch_t_test(spark.createDataFrame(rows, "x double, f boolean"), "x", "f"))
    assert math.isclose(r.t_stat, -2.376354103, rel_tol=1e-8)
    assert math.isclose(r.dof, 6.972255730, rel_tol=1e-8)
    assert math.isclose(r.p_value, 0.049284338, rel_tol=1e-6) and r.reject_h0


def test_welch_degenerate_groups(spark):
    rows = [(1.0, True), (2.0, False), (3.0, False)]
    r = one(welch_t_test(spark.createDataFrame(rows, "x double, f boolean"), "x", "f"))
    assert r.t_stat is None and r.p_value is None and r.reject_h0 is False and r.mean_high == 1.0


def _table(spark, cells):
    rows = [(str(i), j == 1) for i, row in enumerate(cells) for j, n in enumerate(row) for _ in range(n)]
    return spark.createDataFrame(rows, "g string, f boolean")


def test_chi_square_with_continuity_correction(spark):
    t = A.crosstab(_table(spark, [[10, 20], [30, 40]]), "g", "f")
    e = A.expected_counts(t, "g", "f")
    assert sorted(r.expected for r in e.collect()) == [12.0, 18.0, 28.0, 42.0]
    r = one(chi_square_test(e, "g", "f"))
    assert math.isclose(r.chi2, 0.446428571, rel_tol=1e-8) and r.dof == 1
    assert math.isclose(r.p_value, 0.504035866, rel_tol=1e-7) and not r.reject_h0


def test_chi_square_three_by_two(spark):
    e = A.expected_counts(A.crosstab(_table(spark, [[10, 20], [20, 20], [30, 10]]), "g", "f"), "g", "f")
    r = one(chi_square_test(e, "g", "f"))
    assert math.isclose(r.chi2, 12.527777778, rel_tol=1e-8) and r.dof == 2
    assert math.isclose(r.p_value, 0.001903828, rel_tol=1e-6) and r.reject_h0


def test_crosstab_fills_empty_cells(spark):
    rows = [("a", True), ("a", False), ("b", True), (None, True)]
    t = {(r.g, r.f): r.responses for r in A.crosstab(spark.createDataFrame(rows, "g string, f boolean"), "g", "f").collect()}
    assert t == {("a", True): 1, ("a", False): 1, ("b", True): 1, ("b", False): 0}


def test_missing_counts_include_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x"), (None, None)], "a double, b string")
    got = {r.column_name: (r.missing, r.rank) for r in Q.missing_counts(df).collect()}
    assert got == {"a": (2, 1), "b": (2, 2)}


def test_categorical_levels_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), (" a",), ("b",), (None,)], "c string")
    got = [(r.level, r.level_index) for r in Q.categorical_levels(df, ["c"]).orderBy("level_index").collect()]
    assert got == [(" a", 0), ("B", 1), ("b", 2)]


def test_value_counts_keep_emptied_levels(spark):
    levels = spark.createDataFrame([("x",), ("y",), (None,)], "s string")
    df = spark.createDataFrame([("x",), ("x",)], "s string")
    got = [(r.value, r.responses, r.rank) for r in Q.value_counts(df, "s", levels=levels).orderBy("rank").collect()]
    assert got == [("x", 2, 1), ("y", 0, 2)]


def test_standardized_profile_unweighted(spark):
    prof = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None)], "g string, m double")
    got = {r.g: r.z for r in A.standardized_profile(prof, "g", ["m"]).collect()}
    assert math.isclose(got["a"], -1 / math.sqrt(2)) and math.isclose(got["b"], 1 / math.sqrt(2)) and got["c"] is None


def test_rank_rows_matches_pandas(spark):
    from qualis.operators.ranking import rank_rows

    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 3000), "k": np.arange(3000),
                        "v": rng.integers(0, 50, 3000)})
    df = spark.createDataFrame(pdf).repartition(7)
    out = rank_rows(df, [F.col("v").desc(), F.col("k").asc()], partition_by=["g"]).toPandas()
    exp = pdf.sort_values(["g", "v", "k"], ascending=[True, False, True])
    exp["rank"] = exp.groupby("g").cumcount() + 1
    merged = out.merge(exp, on=["g", "k", "v"], suffixes=("", "_exp"))
    assert len(merged) == 3000 and (merged["rank"] == merged["rank_exp"]).all()
    glob = rank_rows(df, [F.col("v").asc(), F.col("k").asc()]).toPandas()
    assert sorted(glob["rank"]) == list(range(1, 3001))
    assert (glob.sort_values("rank")[["v", "k"]].to_numpy() == pdf.sort_values(["v", "k"])[["v", "k"]].to_numpy()).all()


def test_rank_rows_over_a_million_groups(spark):
    from qualis.operators.ranking import rank_rows

    n = 1_200_000
    df = spark.range(n).select(F.col("id").alias("k"), (F.hash("id") % 1000).alias("v"), F.lit("extra").alias("x"))
    ranks = rank_rows(df, [F.col("v").desc(), F.col("k").asc()]).agg(
        F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count("x")).first()
    assert tuple(ranks) == (n, 1, n, n)


def test_candidate_rows_hold_every_repeat(spark):
    from qualis.operators.dedup import candidate_rows

    rows = [(i % 50, float(i % 7) if i % 11 else None, "x" if i % 3 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "a long, b double, c string").repartition(5)
    got = Counter(map(tuple, candidate_rows(df).collect()))
    assert got == {r: n for r, n in Counter(rows).items() if n > 1}


def test_fingerprint_tells_microseconds_apart(spark):
    from qualis.streaming.monitors import row_fingerprint

    df = spark.sql("SELECT timestamp_micros(id) AS t FROM range(5)")
    assert df.select(row_fingerprint(df)).distinct().count() == 5


def test_quantile_brackets_narrow_until_few_values_remain(spark, monkeypatch):
    import numpy as np
    import pandas as pd

    from qualis.operators import quantiles

    rng = np.random.default_rng(5)
    values = np.concatenate([rng.lognormal(0, 2, 30_000), np.full(9_000, 3.0), rng.integers(0, 9, 6_000)])
    table = pd.DataFrame({"g": rng.integers(0, 2, len(values)), "x": values})
    probs = [0.0, 0.01, 0.5, 0.999, 1.0]
    passes = []
    narrowed = quantiles._narrowed
    monkeypatch.setattr(quantiles, "FEW_VALUES", 1)
    monkeypatch.setattr(quantiles, "_narrowed", lambda *args: passes.append(1) or narrowed(*args))
    got = quantile_summary(spark.createDataFrame(table), ["g"], "x", probs, accuracy=100).toPandas().set_index("g")
    assert len(passes) > 1
    for g, rows in table.groupby("g"):
        assert np.allclose(got.loc[g, [f"q{i}" for i in range(5)]].astype(float), np.quantile(rows["x"], probs), rtol=1e-12)


def test_distinct_rows_shuffle_hashes_not_rows(spark):
    from qualis.operators.dedup import distinct_rows

    df = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, "a", float("nan")), (None, "a", float("nan")), (2, "b", None), (3, "c", -0.0)],
                               "id long, name string, x double")
    alone = distinct_rows(df)
    assert Counter(map(str, alone.collect())) == Counter(map(str, df.dropDuplicates().collect()))
    plan = alone._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan

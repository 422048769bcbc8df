"""Version history, company panel, mix-adjusted rates and the whole report, against plain Python."""

import math
from collections import defaultdict

import numpy as np
import pytest

from qualis import schema as S
from qualis.operators.weighting import mix_adjusted_rates, raked_weights
from qualis.plans import ingest, panel, report, survey
from qualis.sources.tables import read_survey
from tests.conftest import data_dir


def _rank(value):
    """Nulls smallest, NaN largest; text by code point."""
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def _ranks(row):
    return tuple(map(_rank, row))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_keeps_each_version_with_its_period(spark, scale):
    d = data_dir(scale)
    others = [c for c in S.SURVEY_COLUMNS if c not in ("response_id", "received_at")]
    moments = defaultdict(dict)
    for r in read_survey(spark, d).collect() + ingest.survey_csv_extract_read(spark, d).select(*S.SURVEY_COLUMNS).collect():
        if r.response_id is not None:
            values = tuple(r[c] for c in others)
            known = moments[r.response_id].get(r.received_at)
            moments[r.response_id][r.received_at] = values if known is None else max(known, values, key=_ranks)
    expected = []
    for key, rows in moments.items():
        kept = []
        for at in sorted(rows, key=_rank):
            changed = [c for c, a, b in zip(others, rows[at], kept[-1][2]) if _rank(a) != _rank(b)] if kept else []
            if changed or not kept:
                kept.append((at, changed, rows[at]))
        until = [k[0] for k in kept[1:]] + [None]
        expected += [(key, i + 1, at, end, changed, *map(_rank, values)) for i, ((at, changed, values), end) in enumerate(zip(kept, until))]
    history = ingest.response_history(spark, d)
    got = [(*r[:5], *map(_rank, r[5:])) for r in history.collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert any(r[1] > 1 for r in got)
    newest = history.where("valid_to IS NULL").select("response_id", *others)
    merged = ingest.merge_survey_extracts(spark, d).select("response_id", *others)
    assert newest.exceptAll(merged).isEmpty() and merged.exceptAll(newest).isEmpty()


def _quarter_number(quarter):
    return int(quarter[:4]) * 4 + int(quarter[-1]) - 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panel_carries_answers_over_skipped_quarters(spark, scale):
    d = data_dir(scale)
    clean = panel.clean_latest_survey(spark, d)
    others = [c for c in clean.columns if c not in ("company_id", "quarter")]
    standing = defaultdict(dict)
    for r in clean.collect():
        if r.company_id != panel.ANONYMOUS_COMPANY:
            quarters, at = standing[r.company_id], _quarter_number(r.quarter)
            quarters[at] = max(quarters.get(at, r), r, key=lambda row: (_rank(row.received_at), _ranks(row)))
    last = max(max(q) for q in standing.values())
    expected = {}
    for company, quarters in standing.items():
        for at in range(min(quarters), last + 1):
            own = max(q for q in quarters if q <= at)
            expected[company, f"{at // 4}-Q{at % 4 + 1}"] = (at - own, *_ranks(quarters[own][c] for c in others))
    got = panel.company_panel(spark, d).collect()
    assert {(r.company_id, r.quarter): (r.quarters_carried, *_ranks(r[c] for c in others)) for r in got} == expected
    assert len(got) == len(expected)


def test_adjusted_trend_equals_repeated_proportional_fitting(spark):
    d = data_dir("odd")
    mix = ("company_size", "region", "industry")
    rows = [(r.quarter, tuple(r[c].strip().casefold() for c in mix), r.high_adoption)
            for r in survey.clean_survey(spark, d).collect() if all(r[c] is not None for c in mix)]
    overall = [defaultdict(float) for _ in mix]
    for _, values, _ in rows:
        for shares, value in zip(overall, values):
            shares[value] += 1 / len(rows)
    got = {r.quarter: r for r in survey.mix_adjusted_adoption_trend(spark, d).collect()}
    assert got.keys() == {r[0] for r in rows}
    for quarter, found in got.items():
        own = [r for r in rows if r[0] == quarter]
        assert (found.responses, found.raw_rate) == (len(own), pytest.approx(sum(r[2] for r in own) / len(own)))
        if any({r[1][i] for r in own} != set(overall[i]) for i in range(len(mix))):
            assert found.adjusted_rate is None
            continue
        weights = np.full(len(own), 1 / len(own))
        for _ in range(300):
            for i, shares in enumerate(overall):
                sums = defaultdict(float)
                for w, r in zip(weights, own):
                    sums[r[1][i]] += w
                weights = np.array([w * shares[r[1][i]] / sums[r[1][i]] for w, r in zip(weights, own)])
        assert found.adjusted_rate == pytest.approx(weights @ [r[2] for r in own], abs=1e-7)


def test_mix_without_positive_weights_has_no_adjusted_rate(spark):
    # Made-up answers: t1 has the mix of all, t2 lacks 'b', t3 could only reach the mix by a weight of zero.
    rows = [("t1", "a", "x", True), ("t1", " A", "y", False), ("t1", "b", "X", False), ("t1", "b", "y", True), ("t1", None, "x", True),
            ("t2", "a", "x", True), ("t2", "a", "y", True), ("t2", "a", "y", True), ("t2", "a", "x", None)]
    got = {r.t: r for r in mix_adjusted_rates(spark.createDataFrame(rows, "t string, p string, q string, f boolean"), "t", ["p", "q"], "f").collect()}
    assert (got["t2"].responses, got["t2"].raw_rate, got["t2"].adjusted_rate) == (4, 0.75, None)
    assert got["t1"].responses == 4 and got["t1"].adjusted_rate == pytest.approx(0.5)
    members = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 0, 1]])  # no cell joins the second and the third level
    assert raked_weights(np.array([0.4, 0.3, 0.3]), members, np.array([0.5, 0.5, 0.5, 0.5])) is None
    assert raked_weights(np.array([0.4, 0.3, 0.3]), members, np.array([0.6, 0.4, 0.3, 0.7])) == pytest.approx([0.3, 0.3, 0.4])


def test_empty_table_has_no_adjusted_rates(spark):
    none = spark.createDataFrame([], "t string, p string, f boolean")
    assert mix_adjusted_rates(none, "t", ["p"], "f").collect() == []


def test_report_repeats_the_figures_of_every_report(spark):
    d = data_dir("sf0.001")
    table = report.survey_report(spark, d)
    got = {(r.report, r.item, r.figure): r.value for r in table.collect()}
    assert table.count() == len(got) and {k[0] for k in got} == {build.__name__ for build, _ in report.REPORTS}
    for build, keys in report.REPORTS:
        for row in build(spark, d).collect():
            item = ", ".join(str(row[k]).lower() if isinstance(row[k], bool) else row[k] for k in keys)
            figures = {c: v for c, v in row.asDict().items() if c not in keys and not isinstance(v, str)}
            for c, v in figures.items():
                assert got[build.__name__, item, c] == (None if v is None else pytest.approx(float(v), nan_ok=True))

"""Merging deliveries and lookups into the survey, corrected rates and predictions, against plain Python."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.plans import ingest, loads, lookups, panel, prediction, survey
from qualis.sources.catalog import read_table as read_stored
from qualis.sources.tables import read_survey, read_table
from tests.conftest import data_dir


def _rank(value):
    """Nulls smallest; text by code point."""
    return (value is not None, value if value is not None else 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_keeps_the_latest_version_of_each_response(spark, scale):
    d = data_dir(scale)
    versions = read_survey(spark, d).collect() + ingest.survey_csv_extract_read(spark, d).select(*S.SURVEY_COLUMNS).collect()
    latest = {}
    for row in versions:
        if row.response_id is not None:
            key = (_rank(row.received_at), tuple(map(_rank, row)))
            latest[row.response_id] = max(latest.get(row.response_id, (key, row)), (key, row), key=lambda x: x[0])
    merged = ingest.merge_survey_extracts(spark, d)
    assert {r.response_id: r for r in merged.collect()} == {i: row for i, (_, row) in latest.items()}
    assert merged.count() == len(latest) and merged.columns == list(S.SURVEY_COLUMNS)


def _norm(text):
    return unicodedata.normalize("NFC", text.strip()).casefold()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookups_match_despite_spelling(spark, scale):
    d = data_dir(scale)
    merged = lookups.survey_with_lookups(spark, d)
    clean = survey.clean_survey(spark, d)
    assert merged.select(*clean.columns).exceptAll(clean).isEmpty() and clean.exceptAll(merged.select(*clean.columns)).isEmpty()
    for table, key, found in (("country_index", "country", "index_country"), ("industry_summary", "industry", "summary_industry")):
        keys = sorted(r[key] for r in read_table(spark, d, table).select(key).collect())
        pairs = merged.select(key, found).distinct().collect()
        assert any(r[0] != r[1] and r[1] is not None for r in pairs)
        for value, match in pairs:
            same = [k for k in keys if value is not None and _norm(k) == _norm(value)]
            assert match == (value if value in same else next(iter(same), None))


def test_corrections_change_rates_only_through_repeated_ids(spark):
    d = data_dir("odd")
    counted = {}
    for i, df in enumerate((survey.clean_survey(spark, d), panel.clean_latest_survey(spark, d))):
        for size, high in df.select("company_size", "high_adoption").where("company_size IS NOT NULL").collect():
            counted.setdefault(size, ([], []))[i].append(high)
    got = {r.company_size: r for r in panel.correction_effect_on_rates(spark, d).collect()}
    assert got.keys() == counted.keys()
    for size, (every, latest) in counted.items():
        rates = sum(every) / len(every), sum(latest) / len(latest)
        assert got[size][1:3] == (len(every), len(latest))
        assert got[size][3:] == pytest.approx((*rates, rates[1] - rates[0]))


def test_stored_levels_decode_the_typed_survey(spark):
    d = data_dir("odd")
    typed, raw = loads.categorize_survey(spark, d), read_survey(spark, d)
    levels = {(r.column_name, r.level_index): r.level for r in read_stored(spark, loads.TYPED_LEVELS).collect()}
    decoded = [tuple(levels[c, v] if c in S.CATEGORICAL_COLUMNS and v is not None else v for c, v in r.asDict().items())
               for r in typed.collect()]
    assert sorted(decoded, key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_predictions_rank_high_adopters_first_and_ignore_the_outcome(spark, monkeypatch):
    d = data_dir("sf0.01")
    scored = prediction.predict_high_adoption(spark, d).toPandas()
    clean = survey.clean_survey(spark, d)
    newest = F.col("quarter") >= prediction.FIRST_SCORED_QUARTER
    assert len(scored) == clean.where(newest).count() and scored["probability"].between(0, 1).all()
    high = scored["high_adoption"]
    ranks, n = scored["probability"].rank(), high.sum()
    assert (ranks[high].sum() - n * (n + 1) / 2) / (n * (len(scored) - n)) > 0.9

    hidden = clean.withColumns({"high_adoption": F.col("high_adoption") & ~newest, "ai_adoption_rate": F.when(~newest, F.col("ai_adoption_rate")),
                                "ai_adoption_stage": F.when(~newest, F.col("ai_adoption_stage"))})
    monkeypatch.setattr(prediction, "shared_clean_survey", lambda *_: hidden)
    again = prediction.predict_high_adoption(spark, d).toPandas()
    assert sorted(again["probability"]) == pytest.approx(sorted(scored["probability"]), abs=1e-6)
    monkeypatch.setattr(prediction, "shared_clean_survey", lambda *_: clean.where(newest))
    assert set(prediction.predict_high_adoption(spark, d).toPandas()["probability"]) == {0.5}


def _edits(a, b):
    """Edit distance of two texts, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_values_get_the_nearest_keys(spark):
    from qualis.operators.lookups import misspelt_values

    keys = ["Norway", "Norwey", "Österland", "a", "ab", None, "Two Words"]
    values = ["NORWAY ", "norwai", "Norwa", "xNorwayx", "osterlund", "Osterland", "", "b", "zzz", "zzz", " ZZZ", None, "tow words", "x" * 3000]
    got = {r.value: (r.responses, r.edits, r.suggestions) for r in misspelt_values(
        spark.createDataFrame([(v,) for v in values], "v string"), "v",
        spark.createDataFrame([(k,) for k in keys], "k string"), "k").collect()}
    expected = {}
    for value in {_norm(v) for v in values if v is not None} - {_norm(k) for k in keys if k}:
        near = sorted((_edits(value, _norm(k)), k) for k in keys if k and len(value) < 100)
        least = near[0][0] if near and near[0][0] <= 2 else None
        expected[value] = (sum(v is not None and _norm(v) == value for v in values), least, [k for e, k in near if e == least])
    assert got == expected


def test_misspelt_lookup_values_cover_both_columns(spark):
    d = data_dir("odd")
    got = {(r.column_name, r.value): r.responses for r in lookups.misspelt_lookup_values(spark, d).collect()}
    expected = {}
    for column, table in (("country", "country_index"), ("industry", "industry_summary")):
        keys = {_norm(r[column]) for r in read_table(spark, d, table).select(column).collect() if r[column]}
        for (value,) in read_survey(spark, d).select(column).collect():
            if value is not None and _norm(value) not in keys:
                expected[column, _norm(value)] = expected.get((column, _norm(value)), 0) + 1
    assert got == expected

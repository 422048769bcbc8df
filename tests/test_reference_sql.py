"""Each job that has reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from qualis.plans import loads, lookups, panel, shared, survey
from qualis.plans.sql import reference_sql
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_result, spark_result

JOBS = {}
for module in (survey, lookups, shared, panel, loads):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    actual = spark_result(JOBS[name](spark, d))
    expected = duckdb_result(SQL[name], d)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    import os

    d = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    assert_same_rows(spark_result(JOBS[name](spark, d)), duckdb_result(SQL[name], d))


_DUCK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
               "INTEGER": "int", "TIMESTAMP WITH TIME ZONE": "timestamp"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_reference_sql_column_types(spark, name):
    import duckdb

    d = data_dir("sf0.001")
    con = duckdb.connect()
    for t in ("survey_responses", "country_index", "industry_summary", "events", "documents"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    sql_types = [(r[0], _DUCK_TYPES.get(r[1], r[1])) for r in con.execute(f"DESCRIBE {SQL[name]}").fetchall()]
    job_types = [(f.name, f.dataType.simpleString()) for f in JOBS[name](spark, d).schema.fields]
    assert sql_types == job_types

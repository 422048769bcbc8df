"""ETL and ELT store the same clean table; reruns replace instead of appending."""

from concurrent.futures import ThreadPoolExecutor

from qualis.plans import ingest, loads
from qualis.sources.catalog import read_table
from tests.conftest import data_dir


def test_etl_equals_elt_and_reruns_replace(spark):
    d = data_dir("sf0.001")
    etl = loads.etl_clean_load(spark, d)
    elt = loads.elt_load_and_transform(spark, d)
    assert etl.exceptAll(elt).count() == 0 and elt.exceptAll(etl).count() == 0
    n = etl.count()
    loads.etl_clean_load(spark, d)
    assert read_table(spark, "etl.clean").count() == n
    shapes = {r.table_name: (r.row_count, r.column_count) for r in loads.compare_loads(spark, d).collect()}
    raw_rows = spark.read.parquet(f"{d}/survey_responses.parquet").count()
    assert shapes == {"etl.clean": (n, 44), "elt.raw": (raw_rows, 43), "elt.clean": (n, 44)}
    tables = {(r.database, r.table_name) for r in loads.list_stored_tables(spark, d).collect()}
    assert tables == {("etl", "clean"), ("elt", "clean"), ("elt", "raw")}


def test_raw_round_trip_is_unchanged(spark):
    d = data_dir("sf0.001")
    back = loads.raw_table_round_trip(spark, d)
    raw = spark.read.parquet(f"{d}/survey_responses.parquet")
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_ingest_rerun_replaces(spark):
    d = data_dir("sf0.001")
    first = ingest.ingest_survey_archives(spark, d).count()
    assert ingest.ingest_survey_archives(spark, d).count() == first
    inv = ingest.archive_inventory(spark, d).collect()
    assert sum(r.accepted for r in inv) == first


def test_jobs_that_store_the_same_tables_run_together(spark):
    d = data_dir("sf0.001")
    jobs = [ingest.ingest_survey_archives, ingest.quarantined_survey_records, ingest.archive_inventory,
            loads.etl_clean_load, loads.etl_clean_load]
    alone = [job(spark, d).count() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        assert list(pool.map(lambda job: job(spark, d).count(), jobs)) == alone

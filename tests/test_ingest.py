"""Archive ingestion against a plain-Python reading of the same archives."""

import csv
import datetime as dt
import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.schema import SURVEY_FIELDS
from qualis.sources import archives as Z
from qualis.sources.tables import read_table
from tests.conftest import data_dir

NULLS = {"", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A", "<NA>", "-nan"}
NAMES = [n for n, _ in SURVEY_FIELDS]


def _parse(text, dtype):
    if text in NULLS:
        return True, None
    if isinstance(dtype, T.StringType):
        return True, text
    if isinstance(dtype, T.LongType):
        return (True, int(text)) if re.fullmatch(r"[+-]?\d+", text) else (False, None)
    if isinstance(dtype, T.DoubleType):
        ok = re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text)
        return (True, float(text)) if ok else (False, None)
    if isinstance(dtype, T.BooleanType):
        return {"True": (True, True), "False": (True, False)}.get(text, (False, None))
    try:
        return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return False, None


def expected_records(archive_id, content):
    """(accepted, rejected) read record by record with the csv module."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = next((i for i in zf.infolist() if i.filename.split("/")[-1] == "responses.csv"), None)
        data = zf.read(member) if member else None
    except (zipfile.BadZipFile, OSError, EOFError):
        return {}, {}
    if data is None:
        return {}, {}
    rows = [r for r in csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""))]
    header, body = rows[0], [r for r in rows[1:] if r]
    accepted, rejected = {}, {}
    types = dict(SURVEY_FIELDS)
    for number, rec in enumerate(body, start=1):
        key = (archive_id, number)
        if len(rec) != len(header):
            rejected[key] = ("field_count", None)
            continue
        values, bad = {}, None
        for name, text in zip(header, rec):
            ok, v = _parse(text, types[name])
            if not ok and bad is None:
                bad = name
            values[name] = v
        if bad:
            rejected[key] = ("bad_value", bad)
        else:
            accepted[key] = tuple(values[n] for n in NAMES)
    return accepted, rejected


def _as_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_reading(spark, folder):
    d = os.path.join(os.path.dirname(data_dir("sf0.01")), folder)
    archives = read_table(spark, d, "survey_archives")
    exp_acc, exp_rej = {}, {}
    for row in archives.select("archive_id", "content").toLocalIterator():
        a, r = expected_records(row.archive_id, bytes(row.content))
        exp_acc.update(a)
        exp_rej.update(r)
    typed = Z.type_records(Z.unpack_archives(archives)).persist()
    got_acc = {(r.archive_id, r.record_number): tuple(_as_utc(r[n]) for n in NAMES)
               for r in Z.accepted_records(typed).collect()}
    got_rej = {(r.archive_id, r.record_number): (r.reason, r.column_name) for r in Z.rejected_records(typed).collect()}
    assert got_rej == exp_rej
    assert got_acc.keys() == exp_acc.keys()
    for k, v in exp_acc.items():
        assert got_acc[k] == v, k
    inv = {r.archive_id: r for r in Z.inventory(archives, Z.unpack_archives(archives), typed).collect()}
    assert sum(r.accepted for r in inv.values()) == len(exp_acc)
    assert all(r.records == r.accepted + r.rejected for r in inv.values())
    typed.unpersist()


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_odd_records_in_hand_built_archives(spark):
    # Made-up survey records for the test: quoting, line breaks, a BOM, CRLF, junk and short rows.
    header = ",".join(reversed(NAMES))
    good = {n: "1" for n, t in SURVEY_FIELDS if isinstance(t, T.LongType)}
    good.update({n: "2.5" for n, t in SURVEY_FIELDS if isinstance(t, T.DoubleType)})
    good.update({n: "x" for n, t in SURVEY_FIELDS if isinstance(t, T.StringType)})
    good.update({"has_ai_strategy": "True", "received_at": "2024-02-29 23:59:59", "ai_adoption_stage": "none",
                 "respondent_notes": '"He said ""hi""\r\nthen left, twice"'})

    def line(values):
        return ",".join(values[n] for n in reversed(NAMES))

    junk = dict(good, num_employees="12 000", ai_failure_rate="?")
    short = ",".join(["1"] * 10)
    body = "\r\n".join([header, line(good), line(junk), short, line(dict(good, ai_adoption_stage="None"))]) + "\r\n"
    content = _zip({"drop/responses.csv": b"\xef\xbb\xbf" + body.encode("utf-8"), "manifest.txt": b"rows=4"})
    rows = [(1, "a.zip", content), (2, "b.zip", content[: len(content) // 2]), (3, "c.zip", _zip({"x.txt": b"1"}))]
    archives = spark.createDataFrame(rows, "archive_id long, file_name string, content binary")
    unpacked = Z.unpack_archives(archives)
    typed = Z.type_records(unpacked)
    acc = Z.accepted_records(typed).orderBy("record_number").collect()
    assert [r.record_number for r in acc] == [1, 4]
    assert acc[0].respondent_notes == 'He said "hi"\r\nthen left, twice'
    assert acc[0].ai_adoption_stage == "none" and acc[1].ai_adoption_stage is None
    assert acc[0].received_at == dt.datetime(2024, 2, 29, 23, 59, 59)
    rej = {r.record_number: (r.reason, r.column_name) for r in Z.rejected_records(typed).collect()}
    first_bad = [n for n in reversed(NAMES) if n in ("num_employees", "ai_failure_rate")][0]
    assert rej == {2: ("bad_value", first_bad), 3: ("field_count", None)}
    inv = {r.archive_id: (r.readable, r.member_path, r.records, r.accepted, r.rejected)
           for r in Z.inventory(archives, unpacked, typed).collect()}
    assert inv == {1: (True, "drop/responses.csv", 4, 2, 2), 2: (False, None, 0, 0, 0), 3: (True, None, 0, 0, 0)}


def test_one_bad_record_spoils_nothing_else(spark):
    # Made-up survey records for the test: a huge cell, wrong bytes, a number with a line break, an open quote.
    from qualis.sources.csvfiles import unpack_extracts

    row = {n: "" for n in NAMES}

    def line(**cells):
        return ",".join((row | cells)[n] for n in NAMES)

    huge = "y" * 300_000
    body = "\n".join([",".join(NAMES), line(company_id="1", respondent_notes=huge), line(company_id="2", country="\udcff"),
                      line(company_id='"3\n"'), line(company_id="4"), line(company_id="5", respondent_notes='"never closed'),
                      line(company_id="6")]).encode("utf-8", "surrogateescape")
    archives = spark.createDataFrame([(1, "a.zip", _zip({"responses.csv": body})), (2, "b.zip", _zip({"responses.csv": body}))],
                                     "archive_id long, file_name string, content binary")
    extracts = spark.createDataFrame([(1, body), (2, body)], "extract_id long, content binary")
    for unpacked in (Z.unpack_archives(archives), unpack_extracts(extracts)):
        typed = Z.type_records(unpacked)
        assert {(r.archive_id, r.company_id) for r in Z.accepted_records(typed).collect()} == {(a, c) for a in (1, 2) for c in (1, 4)}
        rejected = {(r.archive_id, r.record_number): r.reason for r in Z.rejected_records(typed).collect()}
        assert rejected == {(a, n): why for a in (1, 2)
                            for n, why in ((2, "bad_encoding"), (3, "bad_value"), (5, "field_count"))}


def test_files_with_a_wrong_header_and_no_records_are_reported(spark):
    from qualis.sources.csvfiles import unpack_extracts
    header = ",".join(NAMES)
    files = {1: header, 2: "a,b\n", 3: "", 4: "a,b\n1,2\n"}  # made up for the test
    extracts = spark.createDataFrame([(i, bytearray(text.encode())) for i, text in files.items()], "extract_id long, content binary")
    got = Z.files_without_records(unpack_extracts(extracts)).collect()
    assert sorted((r.archive_id, r.record_number, r.reason) for r in got) == [(2, None, "bad_header"), (3, None, "bad_header")]


def test_a_task_holds_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(Z, "TASK_BYTES", 1000)
    files = spark.range(200).selectExpr("id AS archive_id", "cast(repeat('x', 500) AS binary) AS content")
    held = Z.spread_files(files, "archive_id").groupBy(F.spark_partition_id()).agg(F.sum(F.length("content")).alias("held"))
    assert held.agg(F.max("held")).first()[0] < 5000

"""Ingestion of delivered zip archives holding survey CSV extracts.

Spark reads the archives as rows of bytes. Unzipping and CSV tokenising are the
only steps Spark has no operator for, so ``mapInPandas`` does just that: per
archive it opens the zip, picks the first member named ``responses.csv`` (in
any folder), checks it decompresses cleanly, and streams its records as arrays
of raw text cells in the canonical column order. Everything else — null
tokens, type checks, rejection reasons, counts — is ordinary Spark expressions
on those arrays.
"""

from __future__ import annotations

import csv
import io
import math
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.schema import SURVEY_FIELDS

# The unpacking helpers travel with each task, so executors need only the
# standard library, pandas and pyspark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_NAME = "responses.csv"

# Cell texts read as missing values (exact, case-sensitive match).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A", "<NA>", "-nan")

# Records handed to Spark per Arrow batch.
BATCH_RECORDS = 2000

# Bytes of files that one task holds, unless a single file is larger.
TASK_BYTES = 16 << 20

UNPACKED_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("header_ok", T.BooleanType()),
    T.StructField("record_number", T.LongType()),
    T.StructField("field_count_ok", T.BooleanType()),
    T.StructField("encoding_ok", T.BooleanType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("header_pos", T.ArrayType(T.IntegerType())),
])

# What an undecodable byte becomes when a text is read.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _find_member(zf: zipfile.ZipFile, member: str) -> zipfile.ZipInfo | None:
    for info in zf.infolist():
        if not info.is_dir() and info.filename.rsplit("/", 1)[-1] == member:
            return info
    return None


def _decompresses(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Read the member through once so a truncated or corrupt member yields nothing."""
    try:
        with zf.open(info) as fh:
            while fh.read(1 << 20):
                pass
        return True
    except (zipfile.BadZipFile, OSError, EOFError, ValueError, RuntimeError):
        return False


def _marker(archive_id: int, readable: bool, member_path: str | None, header_ok: bool | None) -> dict:
    return {"archive_id": archive_id, "readable": readable, "member_path": member_path, "header_ok": header_ok,
            "record_number": None, "field_count_ok": None, "encoding_ok": None, "cells": None, "header_pos": None}


def unpack_archive(archive_id: int, content: bytes, columns: Sequence[str],
                   member: str = MEMBER_NAME) -> Iterator[list[dict]]:
    """Batches of record dicts for one archive: a marker row, then one row per data record."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        info = _find_member(zf, member)
    except (zipfile.BadZipFile, OSError, EOFError, ValueError):
        yield [_marker(archive_id, False, None, None)]
        return
    if info is None:
        yield [_marker(archive_id, True, None, None)]
        return
    if not _decompresses(zf, info):
        yield [_marker(archive_id, False, None, None)]
        return
    with zf.open(info) as raw:
        yield from csv_records(archive_id, info.filename, raw, columns)


class _Lines:
    """Lines of a text, remembering those that the current record took."""

    def __init__(self, text: io.TextIOWrapper) -> None:
        self.text, self.quotes, self.ended = text, 0, False

    def __iter__(self) -> "_Lines":
        return self

    def __next__(self) -> str:
        line = self.text.readline()
        if not line:
            self.ended = True
            raise StopIteration
        self.quotes += line.count('"')
        return line


def csv_records(file_id: int, path: str | None, raw, columns: Sequence[str]) -> Iterator[list[dict]]:
    """Batches of record dicts for one CSV file: a marker row, then one row per data record.

    Cells may have any length. A quote that is never closed makes the rest of
    the file one record with a wrong field count; bytes that are not UTF-8
    spoil only their own record.
    """
    csv.field_size_limit(sys.maxsize)
    lines = _Lines(io.TextIOWrapper(raw, encoding="utf-8-sig", errors="surrogateescape", newline=""))
    reader = csv.reader(lines)
    header = next(reader, None)
    header_ok = header is not None and len(header) == len(columns) and set(header) == set(columns)
    yield [_marker(file_id, True, path, header_ok)]
    if header is None:
        return
    index = {name: i for i, name in enumerate(header)}
    positions = [index.get(c, -1) for c in columns]
    batch: list[dict] = []
    number = 0
    lines.quotes = 0
    for record in reader:
        open_quote = lines.ended and lines.quotes % 2 == 1
        lines.quotes = 0
        if not record:
            continue
        number += 1
        readable = not any(_ESCAPED_BYTE.search(cell) for cell in record)
        count_ok = header_ok and len(record) == len(header) and not open_quote
        ok = count_ok and readable
        batch.append({"archive_id": file_id, "readable": True, "member_path": path, "header_ok": header_ok,
                      "record_number": number, "field_count_ok": count_ok, "encoding_ok": readable,
                      "cells": [record[p] for p in positions] if ok else None, "header_pos": positions if ok else None})
        if len(batch) >= BATCH_RECORDS:
            yield batch
            batch = []
    if batch:
        yield batch


def spread_files(files: DataFrame, key: str) -> DataFrame:
    """Deal rows that hold a file in ``content`` over tasks of about ``TASK_BYTES`` each.

    Python gets thousands of rows at once, so all files of a task are in its memory together.
    """
    held = files.agg(F.sum(F.length("content").cast("bigint"))).first()[0] or 0
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, math.ceil(held / TASK_BYTES)), key)


def unpack_archives(archives: DataFrame, columns: Sequence[str] = tuple(n for n, _ in SURVEY_FIELDS),
                    member: str = MEMBER_NAME) -> DataFrame:
    """One row per archive marker and per CSV record, produced on the executors.

    Each archive is one unit of work (a zip member is one compressed stream and
    cannot be split); repartitioning by archive_id spreads archives over tasks
    before unpacking, and the records are hashed over tasks again afterwards so
    that one very large archive does not leave all later work to one task.
    """
    cols = list(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for aid, content in zip(pdf["archive_id"], pdf["content"]):
                for rows in unpack_archive(int(aid), bytes(content), cols, member):
                    yield pd.DataFrame(rows, columns=UNPACKED_SCHEMA.fieldNames())

    unpacked = spread_files(archives.select("archive_id", "content"), "archive_id").mapInPandas(run, UNPACKED_SCHEMA)
    return unpacked.repartition("archive_id", "record_number")


def typed_cell(cell: Column, dtype: T.DataType, missing_tokens: Sequence[str] = MISSING_TOKENS) -> tuple[Column, Column]:
    """(typed value, is_bad) for one raw text cell."""
    missing = cell.isNull() | cell.isin(list(missing_tokens))
    if isinstance(dtype, T.StringType):
        return F.when(~missing, cell), F.lit(False)
    if isinstance(dtype, T.LongType):
        value = F.when(cell.rlike(_INTEGER), cell.try_cast("bigint"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(cell == "True", F.lit(True)).when(cell == "False", F.lit(False))
    elif isinstance(dtype, T.TimestampType):
        value = F.when(cell.rlike(_TIMESTAMP),
                       F.try_to_timestamp(F.concat(cell, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    else:
        value = cell.try_cast(dtype)
    value = F.when(~missing, value)
    return value, ~missing & value.isNull()


def type_records(unpacked: DataFrame, fields: Sequence[tuple[str, T.DataType]] = SURVEY_FIELDS,
                 missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Typed records with their verdict.

    Adds the typed columns, ``status`` and ``bad_column`` (the first unparseable
    column in header order) to every record row; marker rows are dropped. The
    status is 'accepted', 'bad_header' (the file's header does not name the
    expected columns), 'field_count', 'bad_encoding' (bytes that are not UTF-8)
    or 'bad_value'.
    """
    recs = unpacked.where(F.col("record_number").isNotNull())
    typed, bad = [], []
    for i, (name, dtype) in enumerate(fields):
        value, is_bad = typed_cell(F.col("cells")[i], dtype, missing_tokens)
        typed.append(value.cast(dtype).alias(name))
        bad.append(F.when(is_bad, F.struct(F.col("header_pos")[i].alias("pos"), F.lit(name).alias("name"))))
    first_bad = F.array_min(F.array_compact(F.array(*bad)))
    out = recs.select("archive_id", "record_number", "header_ok", "field_count_ok", "encoding_ok", first_bad.alias("_bad"), *typed)
    status = (F.when(~F.col("header_ok"), F.lit("bad_header"))
               .when(~F.col("field_count_ok"), F.lit("field_count"))
               .when(~F.col("encoding_ok"), F.lit("bad_encoding"))
               .when(F.col("_bad").isNotNull(), F.lit("bad_value"))
               .otherwise(F.lit("accepted")))
    return out.select("archive_id", "record_number", status.alias("status"),
                      F.when(F.col("field_count_ok"), F.col("_bad.name")).alias("bad_column"),
                      *[name for name, _ in fields])


def accepted_records(typed: DataFrame, fields: Sequence[tuple[str, T.DataType]] = SURVEY_FIELDS) -> DataFrame:
    return typed.where(F.col("status") == "accepted").select("archive_id", "record_number",
                                                             *[n for n, _ in fields])


def rejected_records(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("status") != "accepted").select(
        "archive_id", "record_number", F.col("status").alias("reason"), F.col("bad_column").alias("column_name"))


def files_without_records(unpacked: DataFrame) -> DataFrame:
    """Files whose header does not name the expected columns and that hold no record, as rejected records without a number."""
    markers = unpacked.where("record_number IS NULL AND NOT header_ok").select("archive_id")
    records = unpacked.where("record_number IS NOT NULL").select("archive_id").distinct()
    return markers.join(records, "archive_id", "left_anti").select(
        "archive_id", F.lit(None).cast("bigint").alias("record_number"), F.lit("bad_header").alias("reason"),
        F.lit(None).cast("string").alias("column_name"))


def inventory(archives: DataFrame, unpacked: DataFrame, typed: DataFrame) -> DataFrame:
    """Per archive: readable, member path and record counts split into accepted and rejected."""
    markers = unpacked.where(F.col("record_number").isNull()).select("archive_id", "readable", "member_path")
    counts = typed.groupBy("archive_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("status") == "accepted").cast("bigint").alias("accepted"))
    out = (archives.select("archive_id", "file_name").join(markers, "archive_id", "left")
                   .join(counts, "archive_id", "left"))
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    accepted = F.coalesce("accepted", F.lit(0)).cast("bigint")
    return out.select("archive_id", "file_name", F.coalesce("readable", F.lit(False)).alias("readable"),
                      "member_path", records.alias("records"), accepted.alias("accepted"),
                      (records - accepted).alias("rejected"))

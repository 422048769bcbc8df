"""CSV files with a header row, read the way analysts expect.

Every cell is read as text first (doubled quotes unescaped, quoted line breaks
allowed), the usual missing-value tokens become null (case-sensitive, so the
stage 'none' stays text), and only then are columns typed: by a given schema,
or by inferring integer, decimal, boolean or text from the values in one
aggregation.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.schema import SURVEY_FIELDS
from qualis.sources.archives import UNPACKED_SCHEMA, csv_records, spread_files, typed_cell

# Cell texts of loose CSV files that mean a missing value (exact, case-sensitive match).
CSV_MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                      "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_KINDS = (("bigint", T.LongType()), ("double", T.DoubleType()), ("boolean", T.BooleanType()))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """All columns as strings, missing tokens as null."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
                .option("inferSchema", False).option("nullValue", None).option("emptyValue", "")
                .option("encoding", "UTF-8").csv(path))
    raw = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(list(CSV_MISSING_TOKENS)), F.col(f"`{c}`")).alias(c)
                        for c in raw.columns])


def infer_types(text: DataFrame) -> dict[str, T.DataType]:
    """Narrowest of bigint, double, boolean or string that every non-null value of a column parses as."""
    aggs = []
    for c in text.columns:
        for kind, dtype in _KINDS:
            _, bad = typed_cell(F.col(f"`{c}`"), dtype)
            aggs.append(F.count_if(bad).alias(f"{c}\u0001{kind}"))
    counts = text.agg(*aggs).first().asDict()
    out = {}
    for c in text.columns:
        out[c] = next((dtype for kind, dtype in _KINDS if counts[f"{c}\u0001{kind}"] == 0), T.StringType())
    return out


def read_csv(spark: SparkSession, path: str, fields: Sequence[tuple[str, T.DataType]] | None = None,
             multi_line: bool = True, unreadable: str | None = None) -> DataFrame:
    """Read a headed CSV; cells that do not parse as their column's type become null.

    ``unreadable`` names an extra column that lists, per row, the columns with such a cell.
    """
    text = read_csv_text(spark, path, multi_line)
    types = dict(fields) if fields else infer_types(text)
    cells = {c: typed_cell(F.col(f"`{c}`"), types.get(c, T.StringType())) for c in text.columns}
    cols = [value.cast(types.get(c, T.StringType())).alias(c) for c, (value, _) in cells.items()]
    if unreadable:
        cols.append(F.array_compact(F.array(*[F.when(bad, F.lit(c)) for c, (_, bad) in cells.items()])).alias(unreadable))
    return text.select(*cols)


FILE_RECORDS = 50_000  # most records in one written file: a file with line breaks in its cells is read by one task


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV files with a header to a new folder below ``folder``; return its path.

    Every value reads back exactly, but for text that spells a missing value:
    timestamps carry their offset, and text is quoted with its white space.
    """
    def text(field: T.StructField):
        cell = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.BooleanType):
            cell = F.when(cell, "True").when(~cell, "False")
        elif isinstance(field.dataType, T.TimestampType):
            cell = F.date_format(cell, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return cell.cast("string").alias(field.name)

    path = f"{folder.rstrip('/')}/csv-{uuid.uuid4().hex}"
    df.select(*[text(f) for f in df.schema.fields]).write.option("maxRecordsPerFile", FILE_RECORDS).csv(
        path, header=True, quoteAll=True, escape='"', nullValue="", emptyValue="", encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the files that ``write_csv`` wrote, with the columns and types of ``schema``."""
    as_text = [(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema.fields]
    return read_csv(spark, path, as_text).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def unpack_extracts(extracts: DataFrame, columns: Sequence[str] = tuple(n for n, _ in SURVEY_FIELDS)) -> DataFrame:
    """The records of CSV files held in a table (extract_id, content), in the form that archives unpack to.

    A file is one unit of work, since a quoted cell may span any of its lines;
    its records are spread over tasks afterwards.
    """
    cols = list(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for extract, content in zip(batch["extract_id"], batch["content"]):
                for rows in csv_records(int(extract), None, io.BytesIO(bytes(content)), cols):
                    yield pd.DataFrame(rows, columns=UNPACKED_SCHEMA.fieldNames())

    files = spread_files(extracts.select("extract_id", "content"), "extract_id")
    return files.mapInPandas(run, UNPACKED_SCHEMA).repartition("archive_id", "record_number")

"""CSV reading and column typing."""

import os

import pytest
from pyspark.sql import types as T

from qualis.operators.transforms import as_categorical, categorical_columns, map_values
from qualis.sources.csvfiles import read_csv


def test_csv_tokens_quotes_and_inference(spark, scratch_dir):
    # A made-up extract: 'none' is a real stage, 'None' and 'NA' are missing, one quoted cell spans lines.
    path = os.path.join(scratch_dir, "extract.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeffid,stage,note,rate,flag\r\n")
        fh.write('1,none,"x ""y""",1.5,True\r\n')
        fh.write('2,None,"two\nlines",NA,False\r\n')
        fh.write("3,full,,7,\r\n")
    df = read_csv(spark, path)
    assert [f.dataType for f in df.schema.fields] == [T.LongType(), T.StringType(), T.StringType(),
                                                       T.DoubleType(), T.BooleanType()]
    rows = {r.id: r for r in df.collect()}
    assert rows[1].stage == "none" and rows[2].stage is None
    assert rows[1].note == 'x "y"' and rows[2].note == "two\nlines" and rows[3].note is None
    assert rows[2].rate is None and rows[3].rate == 7.0 and rows[3].flag is None


def test_categorical_metadata_and_strict_mapping(spark):
    df = as_categorical(spark.createDataFrame([("a", 1), ("b", 2)], "s string, n long"), ["s", "n"])
    assert categorical_columns(df) == ["s", "n"] and df.schema["n"].dataType == T.StringType()
    mapped = map_values(df, "m", "s", {"a": "A"})
    assert {r.s: r.m for r in mapped.collect()} == {"a": "A", "b": None}
    with pytest.raises(Exception):
        map_values(df, "m", "s", {"a": "A"}, strict=True).collect()


def test_csv_with_given_schema_nulls_bad_cells(spark, scratch_dir):
    # Made-up rows: a junk number and a lowercase boolean are not of their column's type.
    path = os.path.join(scratch_dir, "typed.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("n,x,b\n1,2.5,True\n12 000,abc,true\n")
    df = read_csv(spark, path, [("n", T.LongType()), ("x", T.DoubleType()), ("b", T.BooleanType())])
    assert [tuple(r) for r in df.collect()] == [(1, 2.5, True), (None, None, None)]
    df = read_csv(spark, path, [("n", T.LongType()), ("x", T.DoubleType()), ("b", T.BooleanType())], unreadable="bad")
    assert [r.bad for r in df.collect()] == [[], ["n", "x", "b"]]


def test_sort_by_missing_last_and_drop_missing(spark):
    from qualis.operators.transforms import drop_missing, sort_by

    df = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan")), (4, 1.0)], "k long, v double")
    assert [r.k for r in sort_by(df, "v", "k", ascending=False).collect()][-1] == 2
    assert [r.k for r in sort_by(df.where("k <> 3"), "v").collect()] == [4, 1, 2]
    assert sorted(r.k for r in drop_missing(df, "v").collect()) == [1, 4]

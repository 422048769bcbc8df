"""Sampling and chart-point jobs: exact size, repeatability, partition independence."""

from pyspark.sql import functions as F

from qualis.operators.charts import jitter, pair_grid_points, uniform_hash
from qualis.operators.sampling import sample_n


def test_sample_size_and_repeatability(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 1013).alias("a"), (F.col("id") % 17).alias("b")).distinct()
    n_rows = df.count()
    s1 = sorted(map(tuple, sample_n(df, 300, 42).collect()))
    s2 = sorted(map(tuple, sample_n(df.repartition(13), 300, 42).collect()))
    assert len(s1) == 300 and s1 == s2
    assert len(set(s1)) == 300
    assert set(s1) <= set(map(tuple, df.collect()))
    assert len(sample_n(df, n_rows + 10, 42).collect()) == n_rows


def test_jitter_within_width(spark):
    df = spark.range(2000).select((F.col("id") % 2 == 0).alias("f"), F.col("id"))
    out = df.select(F.col("f").cast("int").alias("flag"), jitter(F.col("f"), uniform_hash(42, ["id", "f"]), 0.08).alias("y"))
    rows = out.collect()
    assert all(abs(r.y - r.flag) <= 0.08 for r in rows)
    assert len({round(r.y, 9) for r in rows}) > 1900


def test_pair_grid_points_twelve_per_row(spark):
    df = spark.createDataFrame([(1.0, 2.0, None, 4.0, True)], "a double, b double, c double, d double, h boolean")
    pts = pair_grid_points(df, ["a", "b", "c", "d"], ["h"]).collect()
    assert len(pts) == 12
    p = [x for x in pts if x.row_var == "a" and x.col_var == "b"][0]
    assert (p.x, p.y, p.h) == (2.0, 1.0, True)

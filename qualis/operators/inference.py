"""Hypothesis tests: Welch's two-sample t-test and the chi-square test of
independence, computed from aggregates with p-values evaluated on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import nan_to_null
from qualis.functions.distributions import chi_square_upper_p, student_t_two_sided_p
from qualis.operators.attach import attach_scalars
from qualis.operators.transforms import split_by_flag


def welch_t_test(df: DataFrame, value: str, flag: str, alpha: float = 0.05) -> DataFrame:
    """Welch's t-test of ``value`` between rows with ``flag`` true (group 1) and false (group 2).

    One aggregation gives both groups' n, mean and sample variance. With fewer
    than two values in a group, or no variance in either, t, dof and p are null
    and the null hypothesis is kept.
    """
    g1, g2 = (nan_to_null(g.cast("double")) for g in split_by_flag(value, flag))
    s = df.agg(F.count(g1).alias("n1"), F.count(g2).alias("n2"), F.avg(g1).alias("m1"), F.avg(g2).alias("m2"),
               F.var_samp(g1).alias("v1"), F.var_samp(g2).alias("v2"))
    s1 = F.col("v1") / F.col("n1")
    s2 = F.col("v2") / F.col("n2")
    valid = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    t = F.when(valid, (F.col("m1") - F.col("m2")) / F.sqrt(s1 + s2))
    dof = F.when(valid, (s1 + s2) * (s1 + s2) /
                 (s1 * s1 / (F.col("n1") - 1) + s2 * s2 / (F.col("n2") - 1)))
    out = s.select("n1", "n2", "m1", "m2", t.alias("t_stat"), dof.alias("dof"))
    out = out.withColumn("p_value", F.when(F.col("t_stat").isNotNull(),
                                           student_t_two_sided_p(F.col("t_stat"), F.col("dof"))))
    return out.select(F.col("n1").cast("bigint").alias("n_high"), F.col("n2").cast("bigint").alias("n_low"),
                      F.col("m1").alias("mean_high"), F.col("m2").alias("mean_low"), "t_stat", "dof", "p_value",
                      F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("reject_h0"))


def chi_square_test(expected: DataFrame, row: str, col: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence over all grid cells (observed, expected).

    dof = (rows - 1)(columns - 1); at one degree of freedom each |O - E| is
    reduced by 0.5 (not below 0), the continuity correction. At dof = 0 the
    statistic is 0 and p = 1.
    """
    shape = expected.agg(F.count_distinct(F.col(row)).alias("r"), F.count_distinct(F.col(col)).alias("c"))
    dof_v = shape.select(((F.col("r") - 1) * (F.col("c") - 1)).alias("dof"))
    d = F.abs(F.col("observed") - F.col("expected"))
    cells = expected.select("observed", "expected")
    joined = attach_scalars(cells, dof_v)
    d_adj = F.when(F.col("dof") == 1, F.greatest(d - F.lit(0.5), F.lit(0.0))).otherwise(d)
    stat = joined.agg(F.sum(d_adj * d_adj / F.col("expected")).alias("chi2"))
    res = attach_scalars(dof_v, stat)
    chi2 = F.when(F.col("dof") <= 0, F.lit(0.0)).otherwise(F.coalesce("chi2", F.lit(0.0)))
    res = res.select(chi2.alias("chi2"), F.col("dof").cast("bigint").alias("dof"))
    p = F.when(F.col("dof") <= 0, F.lit(1.0)).otherwise(chi_square_upper_p(F.col("chi2"), F.col("dof")))
    res = res.select("chi2", p.alias("p_value"), "dof")
    return res.select("chi2", "p_value", "dof", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
                      .alias("reject_h0"))


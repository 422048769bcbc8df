"""Logical consistency rules and the investment reconciliation check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.columns import col_of, nan_to_null, null_false
from qualis.schema import Rule


def rule_test(rule: Rule) -> Column:
    """The rule's violation test; false (never null) when an operand is missing."""
    left = col_of(rule.left)
    if rule.kind == "gt":
        pred = left > col_of(rule.right)
    elif rule.kind == "le0":
        pred = left <= F.lit(0)
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return null_false(pred)


def any_violation(rules: Sequence[Rule]) -> Column:
    """True when at least one rule is broken."""
    test = F.lit(False)
    for r in rules:
        test = test | rule_test(r)
    return test


def rule_violations(df: DataFrame, rules: Sequence[Rule], columns: Sequence[str],
                    flag_suffix: str = "_rule") -> DataFrame:
    """Rows breaking at least one rule: ``columns`` plus one boolean per rule."""
    flags = [rule_test(r).alias(r.name + flag_suffix) for r in rules]
    return df.where(any_violation(rules)).select(*[col_of(c) for c in columns], *flags)


def rule_violation_counts(df: DataFrame, rules: Sequence[Rule], any_name: str = "any") -> DataFrame:
    """(rule, violations) for each rule and for 'any', in one aggregation."""
    aggs = [F.count_if(rule_test(r)).alias(r.name) for r in rules]
    aggs.append(F.count_if(any_violation(rules)).alias(any_name))
    names = [r.name for r in rules] + [any_name]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in names])))


def reconciliation_flags(revenue: str, budget_pct: str, employees: str, reported: str,
                         revenue_scale: float = 1e6, tolerance: float = 1.0) -> tuple[Column, Column]:
    """(mismatch, zero_divisor_mismatch) for expected = revenue * scale * budget / 100 / employees.

    A zero divisor with a non-zero numerator makes the expected value infinite,
    which mismatches any reported value; a missing operand, NaN or 0 / 0 never
    mismatches.
    """
    num = (nan_to_null(col_of(revenue).cast("double")) * F.lit(revenue_scale)
           * nan_to_null(col_of(budget_pct).cast("double")) / F.lit(100.0))
    den = nan_to_null(col_of(employees).cast("double"))
    rep = nan_to_null(col_of(reported).cast("double"))
    expected = F.try_divide(num, den)
    ordinary = null_false((den != 0) & (F.abs(expected - rep) > F.lit(tolerance)))
    zero_div = null_false((den == 0) & (num != 0) & rep.isNotNull())
    return ordinary | zero_div, zero_div


def reconcile(df: DataFrame, revenue: str, budget_pct: str, employees: str, reported: str,
              revenue_scale: float = 1e6, tolerance: float = 1.0) -> DataFrame:
    """One row: mismatches, zero_divisor_mismatches and row_count over all rows."""
    mismatch, zero_div = reconciliation_flags(revenue, budget_pct, employees, reported, revenue_scale, tolerance)
    return df.agg(F.count_if(mismatch).cast("bigint").alias("mismatches"),
                  F.count_if(zero_div).cast("bigint").alias("zero_divisor_mismatches"),
                  F.count(F.lit(1)).cast("bigint").alias("row_count"))

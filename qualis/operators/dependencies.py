"""Columns that determine others, but for a small share of the rows.

Counting the rows of each combination of two columns settles both rules
between them, and of three columns all three rules from a pair to the third.
Pairs are counted only where no single column already determines the third.

Rows that break a rule within a part of the table break it in the whole table
too. So a part of the rows already disproves most rules, and only the others
are counted over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.columns import col_of
from qualis.session import write_once

MAX_BREAKING = 0.01
PARTS = 16  # one of so many parts is tried first: it disproves rules that more than PARTS * MAX_BREAKING of the rows break


def _codes(df: DataFrame, columns: Sequence[str]) -> Column:
    """The row's values as numbers: text by the hash of its trimmed, case-folded form, null as null."""
    def code(name: str) -> Column:
        c = col_of(name)
        if isinstance(df.schema[name].dataType, T.StringType):
            c = F.xxhash64(F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")))
        return F.when(col_of(name).isNotNull(), c.cast("long"))
    return F.array(*[code(c) for c in columns])


def _table(rows: Sequence[Sequence[int | None]]) -> Column:
    """A constant array of rows of numbers."""
    return F.expr("array(" + ", ".join("array(" + ", ".join("null" if v is None else str(v) for v in r) + ")" for r in rows) + ")")


def _combinations(coded: DataFrame, sets: Sequence[tuple[int, ...]]) -> DataFrame:
    """Rows of each combination of values of some columns: set (its place in ``sets``), a, b, c (0 beyond its columns) and n."""
    width = len(sets[0])

    def held(s: Column, number: Column) -> Column:
        at = [F.get("codes", F.get(s, i)) if i < width else F.lit(0).cast("long") for i in range(3)]
        return F.struct(number.alias("set"), at[0].alias("a"), at[1].alias("b"), at[2].alias("c"))

    return (coded.select(F.inline(F.transform(_table(sets), held))).where("a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL")
                 .groupBy("set", "a", "b", "c").agg(F.count(F.lit(1)).alias("n")))


def _rules(coded: DataFrame, rules: Sequence[tuple[int, ...]]) -> DataFrame:
    """Per rule (columns by number, the dependent last) and determinant values: rows by dependent value.

    Columns: rule (its place in ``rules``), k1 and k2 (the determinant's values,
    k2 is 0 for a single column), value and n.
    """
    place = {rule: i for i, rule in enumerate(rules)}
    sets = sorted({tuple(sorted(r)) for r in rules})
    width = len(sets[0])

    counted = _combinations(coded, sets)
    # Each counted combination serves every rule over its columns: the dependent is its first, second or third.
    served = _table([[place.get((*s[:i], *s[i + 1:], s[i])) if i < width else None for i in range(3)] for s in sets])
    ways = (("b", "c", "a"), ("a", "c", "b"), ("a", "b", "c"))
    return counted.select("n", F.inline(F.array(*[
        F.struct(F.get(F.get(served, F.col("set")), F.lit(i)).cast("int").alias("rule"), F.col(k1).alias("k1"), F.col(k2).alias("k2"),
                 F.col(value).alias("value")) for i, (k1, k2, value) in enumerate(ways)]))).where("rule IS NOT NULL")


def _part(coded: DataFrame, width: int) -> DataFrame:
    """One of ``PARTS`` parts of the rows, with all rows of a value in the column of most values.

    Determinants with few rows for each value contain that column, so the part holds their groups whole.
    """
    spread = coded.agg(*[F.approx_count_distinct(F.get("codes", F.lit(i))) for i in range(width)]).first()
    widest = max(range(width), key=lambda i: spread[i])
    return coded.where(F.pmod(F.xxhash64(F.get("codes", F.lit(widest))), F.lit(PARTS)) == 0)


def _undecided(coded: DataFrame, part: DataFrame, rules: Sequence[tuple[int, ...]], max_breaking: float) -> list[tuple[int, ...]]:
    """The rules that the rows of ``part`` do not disprove.

    No more rows are checked for a rule than share their determinant values with another row.
    """
    if not rules:
        return []
    groups = _rules(part, rules).groupBy("rule", "k1", "k2").agg((F.sum("n") - F.max("n")).alias("breaking"))
    breaking = {rules[r.rule]: r.breaking for r in groups.groupBy("rule").agg(F.sum("breaking").alias("breaking")).collect()}
    rows = coded.count()
    left = [rule for rule in rules if breaking.get(rule, 0) <= max_breaking * rows]
    determinants = sorted({rule[:-1] for rule in left if breaking.get(rule, 0)})
    if not determinants:
        return left
    shared = {determinants[r.set]: r.rows for r in
              _combinations(coded, determinants).where("n > 1").groupBy("set").agg(F.sum("n").alias("rows")).collect()}
    return [rule for rule in left if breaking.get(rule, 0) <= max_breaking * shared.get(rule[:-1], 0)]


def _holding(coded: DataFrame, rules: Sequence[tuple[int, ...]], max_breaking: float) -> tuple[list[tuple], DataFrame | None]:
    """The rules that hold, as (rule, rows checked, rows breaking), and each determinant's most common value."""
    if not rules:
        return [], None
    groups = write_once(_rules(coded, rules).groupBy("rule", "k1", "k2").agg(
        F.sum("n").alias("rows"), F.max("n").alias("kept"), F.max_by("value", "n").alias("usual")).where("rows > 1"), "determinants")
    totals = groups.groupBy("rule").agg(F.sum("rows").alias("checked"), F.sum(F.col("rows") - F.col("kept")).alias("breaking"))
    held = [(rules[r.rule], r.checked, r.breaking) for r in totals.collect() if r.breaking <= max_breaking * r.checked]
    return held, groups.where("kept < rows").select("rule", "k1", "k2", "usual")


def column_dependencies(df: DataFrame, columns: Sequence[str], max_breaking: float = MAX_BREAKING) -> tuple[DataFrame, DataFrame]:
    """Rules by which one or two of ``columns`` determine another, and the rows that break them.

    ``columns`` hold text or whole numbers; text compares without outer white
    space and case. Only rows with no null in the rule's columns count, and
    only where determinant values occur at least twice. A row breaks a rule if
    its dependent value is not the most common one beside its determinant
    values (one of them, if several are equally common). A rule holds if at most a share ``max_breaking`` of the rows break
    it; a pair is left out if one of its columns alone determines the dependent.

    Returns (determinant, dependent, rows_checked, rows_breaking), and the
    breaking rows with their rule in ``determinant`` and ``dependent``.
    """
    coded = write_once(df.select(_codes(df, columns).alias("codes")), "codes")
    part = _part(coded, len(columns))
    numbers = range(len(columns))
    single = _undecided(coded, part, [(a, b) for a in numbers for b in numbers if a != b], max_breaking)
    held, broken = _holding(coded, single, max_breaking)
    alone = {rule for rule, _, _ in held}
    pairs = _undecided(coded, part, [(a, b, c) for a, b in combinations(numbers, 2) for c in numbers
                                     if c not in (a, b) and (a, c) not in alone and (b, c) not in alone], max_breaking)
    held_pairs, broken_pairs = _holding(coded, pairs, max_breaking)

    def named(rule: tuple[int, ...]) -> tuple[str, str]:
        return ", ".join(columns[i] for i in rule[:-1]), columns[rule[-1]]

    schema = "determinant string, dependent string, rows_checked bigint, rows_breaking bigint"
    found = df.sparkSession.createDataFrame([(*named(rule), n, bad) for rule, n, bad in held + held_pairs], schema)
    breaking = df.select(F.lit("").alias("determinant"), F.lit("").alias("dependent"), "*").limit(0)
    for rules, kept, groups in ((single, held, broken), (pairs, held_pairs, broken_pairs)):
        if kept := [rule for rule, _, bad in kept if bad]:
            breaking = breaking.unionByName(_breaking_rows(df, columns, rules, kept, groups, named))
    return found, breaking


def _breaking_rows(df: DataFrame, columns: Sequence[str], rules: Sequence[tuple[int, ...]], kept: Sequence[tuple[int, ...]],
                   groups: DataFrame, named) -> DataFrame:
    """The rows whose dependent value differs from the usual one of their determinant values."""
    number = {rule: i for i, rule in enumerate(rules)}

    def described(rule: tuple[int, ...]) -> Column:
        determinant, dependent = named(rule)
        return F.struct(F.lit(number[rule]).alias("rule"), F.lit(determinant).alias("determinant"), F.lit(dependent).alias("dependent"),
                        F.get("_codes", F.lit(rule[0])).alias("k1"),
                        (F.get("_codes", F.lit(rule[1])) if len(rule) > 2 else F.lit(0).cast("long")).alias("k2"),
                        F.get("_codes", F.lit(rule[-1])).alias("value"))

    rows = df.select(F.struct("*").alias("_row"), _codes(df, columns).alias("_codes"))
    rows = rows.select("_row", F.inline(F.array(*[described(rule) for rule in kept]))).where("value IS NOT NULL")
    odd = rows.join(groups, ["rule", "k1", "k2"]).where("value != usual")
    return odd.select("determinant", "dependent", "_row.*")

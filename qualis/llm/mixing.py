"""Mixing sources to target weights along a training curriculum.

Each source has a weight schedule: its weight moves in a straight line from a
start to an end value while training runs from 0 to 1. Integrating the
schedule gives the source's overall weight and hence its target in words;
inverting the integral turns a document's word offset within its source into
the moment of training at which the source's demand reaches it. Sorting all
documents by that moment yields the mix.

Everything is DataFrame expressions. A source may hold a large share of all
rows, so word offsets come from range-partitioned running totals, never from a
window over one source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.operators.ranking import running_totals
from qualis.session import write_once

WORD = r"[^\x20\x09-\x0D]+"
# (start, end) weights, dealt to the sources in code-point order and repeated; their means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
CLOSE_ENOUGH = 0.001  # of a source's words: a smaller gap to its target is left to one last document


def _water_level(sources: DataFrame, budget: float) -> float:
    """The level at which ``min(cap, level * weight)`` summed over the sources gives ``budget``.

    Each pass fixes the sources whose cap lies below the level and shares what
    they leave among the others by weight; the level only rises, and a pass
    that fixes no further source ends the search.
    """
    level = 0.0
    while True:
        capped = F.col("cap") <= F.lit(level) * F.col("weight")
        fixed, weight = sources.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        if not weight:
            return level
        risen = (budget - (fixed or 0)) / weight
        if risen <= level:
            return level
        level = risen


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: its number, size, schedule and target in words.

    ``sizes`` holds (source, size) rows. The targets share ``budget_share`` of
    all words by weight; no target exceeds ``max_repeats`` times its source's
    size, and what a capped source leaves goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = running_totals(per_source, [F.col("source").isNull(), F.col("source")], ["source_size"], "source_no")
    schedule = F.element_at(F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in schedules]),
                            (F.col("source_no") % len(schedules) + 1).cast("int"))
    sources = write_once(numbered.select(
        "source", "source_no", "source_size", F.col("source_size_before").alias("source_start"),
        schedule[0].alias("start_weight"), schedule[1].alias("end_weight"),
        ((schedule[0] + schedule[1]) / 2).alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _water_level(sources, budget_share * total)
    return sources.select("*", F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _moment(share: Column) -> Column:
    """When, in [0, 1], a source has received ``share`` of its words under its linear schedule."""
    a, b = F.col("start_weight"), F.col("end_weight")
    return F.coalesce(F.try_divide(share * (a + b), a + F.sqrt(a * a + (b * b - a * a) * share)), F.lit(0.0))


def _fill_gaps(rest: DataFrame, gaps: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Further documents that fit into the sources' gaps, and the gaps that remain.

    Each pass takes a source's fitting documents in their drawn order up to the
    first that is too large by then, until none fits or the gaps are small.
    """
    taken = None
    while not gaps.where(F.col("gap") > F.col("source_size") * CLOSE_ENOUGH).isEmpty():
        fitting = rest.join(gaps.where(F.col("gap") > F.col("source_size") * CLOSE_ENOUGH).select("source_no", "gap"), "source_no")
        placed = write_once(running_totals(fitting.where("size > 0 AND size <= gap"), [F.col(c) for c in ("source_no", "draw", "doc_id")],
                                           ["size"]), "placed")
        starts = placed.groupBy("source_no").agg(F.min("size_before").alias("start"))
        tried = write_once(placed.join(starts, "source_no").withColumn("fits", F.col("size_before") - F.col("start") + F.col("size") <= F.col("gap")),
                           "tried")
        found = tried.where("fits")
        if found.isEmpty():
            break
        taken = found.select("doc_id") if taken is None else taken.unionByName(found.select("doc_id"))
        filled = found.groupBy("source_no").agg(F.sum("size").alias("filled"))
        gaps = write_once(gaps.join(filled, "source_no", "left").select(
            "source_no", "source_size", (F.col("gap") - F.coalesce("filled", F.lit(0))).alias("gap")), "gaps")
        rest = tried.where("NOT fits").select("doc_id", "source_no", "size", "draw")
    return taken, gaps


def plan_mix(docs: DataFrame, seed: int = 17, schedules: Sequence[tuple[float, float]] = SCHEDULES,
             budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: how often the mix takes it, and when.

    Reads ``doc_id``, ``source`` and ``text``. A document's size is its number
    of words (0 for a null or empty text); null is a source of its own, last in
    order. A source is taken whole as often as its target allows. The rest of
    the target is filled with documents in a seeded order as long as any fits,
    and the last gap with the one remaining document whose size is nearest to
    it. If that is too much, the document nearest to the excess is left out. So
    the mix takes whole documents only. Documents of a source without
    words are taken once. Equal rows are interchangeable; reruns agree.

    Returns doc_id, source, size, source_size, target, copies, taken and
    ``moments``, one training moment in [0, 1] per copy.
    """
    sized = write_once(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "sizes")
    targets = source_targets(sized, schedules, budget_share, max_repeats)
    order = [F.col("source").isNull(), F.col("source"), F.col("draw"), F.col("doc_id")]
    placed = running_totals(sized, order, ["size"])
    joined = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    passes = F.when(F.col("source_size") == 0, 1).otherwise(F.floor(F.col("target") / F.col("source_size")))
    rows = write_once(joined.select(
        "doc_id", "source", "source_no", "size", "draw", "source_size", "target", "start_weight", "end_weight",
        (F.col("size_before") - F.col("source_start")).alias("offset"), passes.alias("passes"))
        .withColumn("need", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("fits", F.col("offset") + F.col("size") <= F.col("need")), "mix")

    # One row per source, written so that Spark knows their size and joins them without moving a large source's rows.
    gaps = write_once(rows.groupBy("source_no").agg(
        F.first("source_size").alias("source_size"), (F.first("need") - F.coalesce(F.max(F.when(F.col("fits"), F.col("offset") + F.col("size"))), F.lit(0)))
        .alias("gap")), "gaps")
    fills, gaps = _fill_gaps(rows.where("NOT fits").select("doc_id", "source_no", "size", "draw"), gaps)
    if fills is not None:
        fills = fills.distinct().withColumnRenamed("doc_id", "_filled")
        rows = write_once(rows.join(fills, F.col("doc_id") == F.col("_filled"), "left")
                              .withColumn("fits", F.col("fits") | F.col("_filled").isNotNull()).drop("_filled"), "mix")
    miss = F.abs(F.col("size") - F.col("gap"))
    fillers = write_once(
        rows.where("NOT fits").join(gaps.select("source_no", "gap"), "source_no").where(miss < F.col("gap"))
            .groupBy("source_no").agg(F.min(F.struct(miss.alias("miss"), "draw", "doc_id", (F.col("size") - F.col("gap")).alias("excess")))
                                           .alias("filler")), "fillers")
    excess = fillers.select("source_no", F.col("filler.excess").alias("excess")).where("excess > 0")
    miss = F.abs(F.col("size") - F.col("excess"))
    spared = write_once(
        rows.where("fits").join(excess, "source_no").where(miss < F.col("excess"))
            .groupBy("source_no").agg(F.min(F.struct(miss.alias("miss"), "draw", "doc_id")).alias("spared")), "spared")
    out = rows.join(fillers, "source_no", "left").join(spared, "source_no", "left")

    def is_the(chosen: str) -> Column:
        return F.coalesce((F.col(f"{chosen}.draw") == F.col("draw")) & (F.col(f"{chosen}.doc_id") == F.col("doc_id")), F.lit(False))

    in_rest = F.when(F.col("fits"), ~is_the("spared")).otherwise(is_the("filler"))
    copies = (F.col("passes") + in_rest.cast("long")).cast("int")

    def moment(copy: Column) -> Column:
        reached = F.try_divide(F.col("offset") + copy * F.col("source_size"), F.col("target"))
        return _moment(F.least(F.lit(1.0), F.coalesce(reached, F.lit(0.0))))

    return (out.withColumn("copies", copies)
               .withColumn("moments", F.transform(F.array_repeat(F.lit(0), F.col("copies")), lambda _, copy: moment(copy)))
               .select("doc_id", "source", "size", "source_size", "target", "copies",
                       (F.col("copies") * F.col("size")).alias("taken"), "moments"))


def mix_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, in training order.

    Keeps the columns of ``docs``. Rows that repeat a ``doc_id`` share one decision.
    """
    plan = plan_mix(docs, **parameters).groupBy("doc_id").agg(F.first("moments").alias("moments"))
    plan = plan.select(F.col("doc_id").alias("planned"), F.explode("moments").alias("moment"))
    taken = docs.join(plan, docs["doc_id"] == plan["planned"])
    ordered = taken.repartitionByRange(plan["moment"], plan["planned"]).sortWithinPartitions(plan["moment"], plan["planned"])
    return ordered.select(*[docs[c] for c in docs.columns])

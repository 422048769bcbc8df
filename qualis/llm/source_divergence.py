"""How far the wording of each source departs from the other sources and from its language as a whole.

1. Spark's ``CountVectorizer`` gives every language a vocabulary of its own: the
   terms that enough of its documents hold, however many they are. Terms are
   marked with their language, so one fit serves all languages.
2. Each task turns its whole documents into sparse term counts and sums them per
   source before anything is shuffled.
3. Sources are compared on sparse counts. A source's distance to terms that the
   other one lacks depends only on the count, so those terms are settled from a
   table of counts; only terms that both sources hold are compared one by one.

All figures are integers and exact, whatever the partitioning.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.llm.terms import LETTERS, split_terms
from qualis.session import shared_folder, write_once

MIN_DOCS = 10
TOP_TERMS = 10
_ALL_TERMS = 2**31 - 1
_DOCS_AT_A_TIME = 500
_MARK = "\x00"  # between a language and a term; no term contains it


def _counted(groups: np.ndarray, terms: pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each (group, term) pair once, with its occurrences; ``groups`` holds a number for every list."""
    words = terms.values.dictionary_encode()
    owner = groups[terms.value_parent_indices().to_numpy()]
    pairs, counts = np.unique(owner * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
    group, word = np.divmod(pairs, max(len(words.dictionary), 1))
    return group, words.dictionary.take(pa.array(word)), counts


def _slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """The columns a few documents at a time, which keeps the arrays of their terms small."""
    for start in range(0, len(columns[0]), _DOCS_AT_A_TIME):
        yield tuple(column.slice(start, _DOCS_AT_A_TIME) for column in columns)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _distinct_terms(lang: pa.Array, text: pa.Array) -> pa.Array:
    """The different terms of each text, each marked with the text's language."""
    found = [pa.array([], pa.list_(pa.string()))]
    for langs, texts in _slices(lang, text):
        doc, term, _ = _counted(np.arange(len(texts)), split_terms(texts, LETTERS))
        marked = pc.binary_join_element_wise(langs.take(pa.array(doc)), term, _MARK)
        found.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32()), marked))
    return pa.concat_arrays(found)


def _term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group, from documents (group, text) a few at a time."""
    for batch in batches:
        for groups, texts in _slices(batch["group"], batch["text"]):
            group, term, counts = _counted(groups.to_numpy(), split_terms(texts, LETTERS))
            yield pa.RecordBatch.from_arrays([pa.array(group), term, pa.array(counts)], ["group", "term", "n"])


def _vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term) of every term that at least ``min_docs`` documents of a language hold."""
    spark = docs.sparkSession
    # Rows with an empty, unmarked term: the fit fails if no term at all is frequent enough.
    filler = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    terms = docs.select(_distinct_terms("lang", "text").alias("terms")).unionByName(filler)
    model = CountVectorizer(inputCol="terms", minDF=min_docs, vocabSize=_ALL_TERMS).fit(terms)
    folder = f"{shared_folder(spark)}/vocabulary-{uuid.uuid4().hex}"
    model.save(folder)  # read back as a table, so that the terms don't pass through Python's driver process
    marked = spark.read.parquet(f"{folder}/data").select(F.explode("vocabulary").alias("marked")).where("marked <> ''")
    cut = F.length("marked") - F.length(F.substring_index("marked", _MARK, -1))
    return marked.select(F.substring("marked", F.lit(1), cut - 1).alias("lang"),
                         F.substring_index("marked", _MARK, -1).alias("term"))


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences, in billionths and at least 1."""
    whole = F.expr(f"(cast({count} + 2 as decimal(20,0)) * 1000000000BD) div greatest({total} + 2 * {terms}, 1)")
    return (whole + 1).cast("long")


def _apart(p: str, q: str) -> Column:
    """The distance that one term adds between shares ``p`` and ``q``."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _shared_term_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What terms held by both groups of a pair add to its distance, beyond their being absent.

    Rows (term_no, group, p, absent) arrive sorted by term and group; ``absent``
    is the group's share of a term that it lacks. Sums are kept per pair of groups.
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    sums: dict[tuple[int, int], int] = {}
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        unfinished = rows["term_no"] == rows["term_no"].iloc[-1]
        rest, rows = rows[unfinished], rows[~unfinished]
        _add_pairs(rows, apart, sums)
        if len(sums) > 1_000_000:
            yield _pair_rows(sums)
            sums.clear()
    if rest is not None:
        _add_pairs(rest, apart, sums)
    yield _pair_rows(sums)


def _add_pairs(rows: pd.DataFrame, apart, sums: dict[tuple[int, int], int]) -> None:
    term, group, p, absent = (rows[c].to_numpy() for c in ("term_no", "group", "p", "absent"))
    step = 1
    while (same := np.flatnonzero(term[step:] == term[:-step])).size:  # each row with the one `step` rows on
        a, b = same, same + step
        more = apart(p[a], p[b]) - apart(p[a], absent[b]) - apart(absent[a], p[b]) + apart(absent[a], absent[b])
        found = pd.Series(more).groupby([group[a], group[b]]).sum()
        for pair, value in found.items():
            sums[pair] = sums.get(pair, 0) + value
        step += 1


def _pair_rows(sums: dict[tuple[int, int], int]) -> pd.DataFrame:
    return pd.DataFrame([(a, b, v) for (a, b), v in sums.items()], columns=["a", "b", "value"], dtype="int64")


def divergence_audit(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty strings, and
    every row counts, repeated ones too. Terms are runs of letters (all non-ASCII
    characters are letters), with A-Z in lower case. A language keeps the terms
    that at least ``min_docs`` of its documents hold. A term's share in a group
    of documents is smoothed, so that it is never 0, and two shares p and q are
    (p - q)^2 / (p + q) apart.

    Returns lang, source, part, item, value and rank. In part ``pair`` item is
    each other source of the language and value the distance over all its terms
    (0 if it keeps none); in part ``term`` item is one of the ``top_terms``
    terms most overused by the source against the whole language. An empty table
    gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    named = write_once(docs.groupBy("lang", "source").count().select(
        F.monotonically_increasing_id().alias("group"), "lang", "source"), "groups")
    kept = write_once(_vocabulary(docs, min_docs).select(
        F.monotonically_increasing_id().alias("term_no"), "lang", "term"), "terms")

    sums = docs.join(named, ["lang", "source"]).select("group", "text").mapInArrow(_term_sums, "group long, term string, n long")
    counts = write_once(sums.groupBy("group", "term").agg(F.sum("n").alias("n"))
                            .join(named, "group").join(kept, ["lang", "term"]).select("lang", "group", "term_no", "n"), "counts")

    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("held"))
    groups = write_once(
        named.join(vocabulary, "lang", "left").join(totals, "group", "left").na.fill(0, ["terms", "total", "held"])
             .withColumn("zero", F.lit(0)).withColumn("absent", _share("zero", "total", "terms")).drop("zero"), "groups")
    shares = counts.join(groups.drop("lang"), "group").withColumn("p", _share("n", "total", "terms"))
    return _source_pairs(groups, shares).unionByName(_marking_terms(groups, shares, kept, top_terms))


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every source to each other source of its language."""
    other = groups.select("lang", F.col("group").alias("b"), F.col("source").alias("item"), F.col("absent").alias("q"),
                          F.col("held").alias("b_held"))
    pairs = groups.withColumnRenamed("group", "a").join(other, "lang").where("a <> b")
    both_lack = pairs.select("a", "b", ((F.col("terms") - F.col("held") - F.col("b_held")) * _apart("absent", "q")).alias("value"))
    levels = shares.groupBy("group", "p").agg(F.count(F.lit(1)).alias("n"))
    held_by_a = levels.withColumnRenamed("group", "a").join(pairs.select("a", "b", "q"), "a").groupBy("a", "b").agg(
        F.sum(F.col("n") * _apart("p", "q")).alias("value"))
    shared = shares.select("term_no", "group", "p", "absent").repartition("term_no").sortWithinPartitions("term_no", "group") \
                   .mapInPandas(_shared_term_sums, "a long, b long, value long")
    one_way = held_by_a.unionByName(shared)
    value = both_lack.unionByName(one_way).unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "value")) \
                     .groupBy("a", "b").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.join(value, ["a", "b"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.when(F.col("terms") > 0, F.col("value")).otherwise(0).alias("value")
    ).withColumn("rank", F.row_number().over(order))


def _marking_terms(groups: DataFrame, shares: DataFrame, kept: DataFrame, top_terms: int) -> DataFrame:
    """The terms that each source uses most above its language's share."""
    language = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = shares.groupBy("term_no").agg(F.sum("n").alias("lang_n")).join(kept, "term_no").join(language, "lang")
    overused = shares.drop("lang").join(usual, "term_no").withColumn("q", _share("lang_n", "lang_total", "terms")).where("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return overused.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           _apart("p", "q").alias("value")) \
                   .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

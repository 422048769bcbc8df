"""Ranked lexical search turned round: a few queries stay in memory while all documents stream past them.

1. The items' terms form an inverted index (term -> items that hold it), which
   every task receives. A large set of items is searched in blocks, so the index
   has a bounded size.
2. One pass over the texts notes, per document, its length and how often it
   holds each indexed term. Corpus statistics come from these notes.
3. A second pass sends every document's term counts through the index, adds up
   its score for each item, and keeps the best documents of each item in a list
   of bounded length. Spark merges the tasks' lists.

All arithmetic but a term's weight is on integers, so ranks don't depend on the
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.llm.terms import LETTERS_AND_DIGITS, split_terms
from qualis.session import write_once

BEST = 20
BLOCK_POSTINGS = 2_000_000  # (term, item) pairs of the index that a task holds at a time
_CELLS = 1_000_000  # scores that a task adds up at a time


@dataclass(frozen=True)
class _Index:
    """The inverted index of one block of items, numbered from 0: postings of term t lie at starts[t]:starts[t + 1]."""

    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    counts: np.ndarray
    n_items: int


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = split_terms(batch["text"], LETTERS_AND_DIGITS)
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(terms.value_parent_indices()), terms.values], ["item_id", "term"])


def _build_index(postings: pd.DataFrame) -> _Index:
    """Index of rows (item_no, term, count)."""
    term, names = pd.factorize(postings["term"], sort=True)
    order = np.argsort(term, kind="stable")
    return _Index(pa.array(names, pa.string()), np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(names))))),
                  postings["item_no"].to_numpy()[order], postings["count"].to_numpy()[order], int(postings["item_no"].max()) + 1)


def _note_documents(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document its number of terms, and the number and count of each of the given ``terms`` in it."""
    notes = T.StructType([T.StructField("length", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                          T.StructField("counts", T.ArrayType(T.LongType()))])
    known = docs.sparkSession.sparkContext.broadcast(terms)

    @F.arrow_udf(notes)
    def note(texts: pa.Array) -> pa.Array:
        found = split_terms(texts, LETTERS_AND_DIGITS)
        number = pc.index_in(found.values, known.value)
        listed = number.is_valid().to_numpy(zero_copy_only=False)
        owner = found.value_parent_indices().to_numpy()[listed]
        pairs, counts = np.unique(owner * len(known.value) + number.drop_null().to_numpy(), return_counts=True)
        doc, term = np.divmod(pairs, len(known.value))
        bounds = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays([found.value_lengths().cast(pa.int64()),
                                           pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                                           pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))], ["length", "terms", "counts"])

    return docs.select("doc_id", note(F.coalesce("text", F.lit(""))).alias("note")).select("doc_id", "note.*")


def _best(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` best documents of each item: highest score first, then lowest ``doc_id``."""
    rows = rows.sort_values(["item_no", "score", "doc_id"], ascending=[True, False, True], ignore_index=True)
    return rows[rows.groupby("item_no").cumcount() < n]


def _search(batches: Iterator[pa.RecordBatch], index: _Index, weights: np.ndarray, documents: int, length: int,
            n: int) -> Iterator[pd.DataFrame]:
    """The best documents of each item among the noted documents of one task."""
    best = pd.DataFrame({"item_no": [], "doc_id": [], "score": []}, dtype="int64")
    bar = np.ones(index.n_items, np.int64)  # the least score that can still enter an item's list
    step = max(_CELLS // index.n_items, 1)
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            ids, terms, counts = part["doc_id"].to_numpy(), part["terms"], part["counts"].flatten().to_numpy()
            doc, term = terms.value_parent_indices().to_numpy(), terms.flatten().to_numpy()
            norm = np.array([75 + 25 * own * documents // length for own in part["length"].to_pylist()], np.int64)
            value = weights[term] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[doc]))
            # Every term count meets the items on its posting list.
            held = index.starts[term + 1] - index.starts[term]
            entry = np.repeat(np.arange(len(term)), held)
            posting = np.arange(len(entry)) + np.repeat(index.starts[term] - np.cumsum(held) + held, held)
            scores = np.zeros((len(ids), index.n_items), np.int64)
            np.add.at(scores, (doc[entry], index.items[posting]), value[entry] * index.counts[posting])
            if len(ids) > n:
                bar = np.maximum(bar, np.partition(scores, len(ids) - n, axis=0)[len(ids) - n])
            row, item = np.nonzero(scores >= bar)
            best = _best(pd.concat([best, pd.DataFrame({"item_no": item, "doc_id": ids[row], "score": scores[row, item]})]), n)
            full = best.groupby("item_no")["score"].agg(["size", "min"]).query("size == @n")["min"]
            bar[full.index] = np.maximum(bar[full.index], full)
    yield best


def _no_ranks(docs: DataFrame, items: DataFrame) -> DataFrame:
    kind = items.schema["item_id"].dataType.simpleString()
    return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def _search_block(docs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Ranks (item_id, rank, doc_id, score) for a block of items, given as rows (item_id, term, count)."""
    spark = docs.sparkSession
    block = items.toPandas()  # at most BLOCK_POSTINGS rows or one item's terms
    if block.empty:
        return _no_ranks(docs, items)
    number, ids = pd.factorize(block["item_id"])
    index = _build_index(block.assign(item_no=number))
    notes = write_once(_note_documents(docs, index.terms), "notes")
    documents, length = notes.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = notes.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    frequency = np.zeros(len(index.terms), np.int64)
    frequency[held["term"]] = held["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _search(batches, *shared.value, documents, length, n):
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = notes.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item_no long, doc_id long, score long")
    names = spark.createDataFrame(pd.DataFrame({"item_no": range(len(ids)), "item_id": ids}))
    order = Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.join(names, "item_no").select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, n: int = BEST) -> DataFrame:
    """The ``n`` documents that match each item best, by a BM25-like score over whole texts.

    Reads ``doc_id`` (an integer) and ``text`` of ``docs``, and ``item_id`` and
    ``text`` of ``items``. Terms are runs of letters and digits with A-Z in lower
    case. Rows that share an ``item_id`` are one item; items and documents with
    a null text or without terms match nothing. Every row of ``docs`` is a
    document of its own, repeated ones too; rows without a ``doc_id`` count in
    the statistics but are not listed. Equal scores go by the lower ``doc_id``.
    Without documents or items the result is empty.

    Returns item_id, rank, doc_id and score, for scores above 0.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    terms = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text") \
                 .mapInArrow(_counted_terms, f"item_id {kind}, term string")
    postings = write_once(terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("count")), "postings")
    blocks = -(-postings.count() // BLOCK_POSTINGS)
    if not blocks:
        return _no_ranks(docs, postings)
    found = [_search_block(docs, postings.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), n) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)

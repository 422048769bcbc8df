"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

1. Shingles have one order for all documents, frequent ones last. Two sets that
   are similar enough share one of their first shingles, so only those enter
   the index. The order comes from counts in a table of fixed size.
2. Each index list is sorted by the shingle's position in the sets. A set skips
   the blocks of a list whose positions rule out enough shared shingles.
3. In every list, one set of each size class is compared with the others first.
   Its answers settle most of theirs: sets that it links form one class and need
   no further comparison with each other, and a set that is clearly nearer to it
   than another set can't be similar to that one. Only pairs that stay open are
   compared, on whole texts.

Equal texts are one set from the start, and a list never reports all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.llm.components import connected_components
from qualis.llm.terms import NON_SPACE, split_terms
from qualis.session import write_once

SHINGLE_WORDS = 4
MIN_PERCENT = 85
COUNTERS = 1 << 20
_PART = 1 << 14  # counters that travel in one row
_MEMBERS = 1000  # sets that one task compares with the same set
_TEXT_BYTES = 4 << 20  # text that is split into words at once, unless a single text is longer


def _mixed(codes: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit hash of each run of ``words`` word hashes."""
    mixed = np.full(max(len(codes) - words + 1, 0), words, np.uint64)
    for i in range(words):
        mixed = (mixed ^ codes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a shorter text is one shingle, one without words none.

    Splitting takes many times the memory of the texts, so a large batch is split in portions.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _TEXT_BYTES, side="right")))
        yield from _split_sets(texts[start:stop], words)
        start = stop


def _split_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    found = split_terms(texts, NON_SPACE)
    terms = found.values.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms.dictionary.to_pylist()), np.uint64, len(terms.dictionary))
    codes = hashes[terms.indices.to_numpy()]
    shingles, ends = _mixed(codes, words), found.offsets.to_numpy()
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= words:
            yield np.unique(shingles[start:end - words + 1])
        else:
            yield _mixed(codes[start:end], end - start) if end > start else shingles[:0]


def _frequency_classes(docs: DataFrame, words: int, counters: int) -> np.ndarray:
    """For each of ``counters`` hash buckets, the magnitude of the number of shingles that fall into it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], words):
                np.add.at(counts, shingles % np.uint64(counters), 1)
        parts = [(i, counts[i * _PART:(i + 1) * _PART]) for i in range(-(-counters // _PART))]
        yield from rows([(i, part) for i, part in parts if part.any()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from rows(list(sums.items()))

    def rows(parts: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for i, counts in parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": [counts.tobytes()]})

    schema = "part int, counts binary"
    classes = np.zeros(counters, np.uint8)
    for row in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        counts = np.frombuffer(row.counts, np.int64)
        classes[row.part * _PART:row.part * _PART + len(counts)] = np.log2(counts + 1)
    return classes


def _with_prefixes(docs: DataFrame, words: int, percent: int, counters: int) -> DataFrame:
    """Adds to each document the size of its shingle set and the shingles that it is indexed under, in order."""
    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(docs, words, counters))
    fields = T.StructType([T.StructField("size", T.LongType()), T.StructField("prefix", T.ArrayType(T.LongType()))])

    @F.arrow_udf(fields)
    def note(texts: pa.Array) -> pa.Array:
        sizes, prefixes = [], []
        for shingles in shingle_sets(texts, words):
            order = np.argsort(classes.value[shingles % np.uint64(counters)], kind="stable")
            sizes.append(len(shingles))
            prefixes.append(shingles[order[:len(shingles) - -(-percent * len(shingles) // 100) + 1]].view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *prefixes])))],
            ["size", "prefix"])

    return docs.select("doc_id", _text_key().alias("text_key"), note("text").alias("note")).select("doc_id", "text_key", "note.*")


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _whole_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroups rows sorted by ``shingle`` so that no list is cut between two frames."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        last = batch["shingle"].to_numpy() == batch["shingle"].iloc[-1]
        if last.all() and (not rest or rest[-1]["shingle"].iloc[-1] == batch["shingle"].iloc[-1]):
            rest.append(batch)
            continue
        yield pd.concat([*rest, batch[~last]], ignore_index=True)
        rest = [batch[last]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def _shared_postings(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The rows, sorted by ``shingle`` and ``size``, whose list holds another set of a size that allows a link."""
    for rows in _whole_lists(batches):
        shingle, size = rows["shingle"].to_numpy(), rows["size"].to_numpy()
        close = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:])
        yield rows[np.append(close, False) | np.append(False, close)]


def _open_pairs(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs of a list that the leading sets' answers leave open, from rows sorted by shingle and position."""
    for rows in _whole_lists(batches):
        shingle, size, at, number, standing, root, lead, near = (
            rows[c].to_numpy() for c in ("shingle", "size", "position", "number", "standing", "root", "lead", "similarity"))
        ends = size + 1 + -percent * size // 100  # the number of indexed shingles
        reach = size * (100 - percent) // percent  # a similar set holds the shingle at most so many positions on
        step, found = 1, []
        while step < len(rows):
            a = np.flatnonzero((shingle[step:] == shingle[:-step]) & (at[step:] - at[:-step] <= reach[:-step]))
            if not len(a):  # positions only grow along a list: all blocks further on are skipped
                break
            b = a + step
            most = at[a] + np.minimum(size[a] - at[a], size[b] - at[b])
            needed = -(-percent * (size[a] + size[b]) // (100 + percent))
            lists = needed + 1 + -percent * np.maximum(size[a], size[b]) // 100  # that similar sets have in common
            settled = (root[a] == root[b]) | (lead[a] == lead[b]) & (np.abs(near[a] - near[b]) > 1 - percent / 100 + 1e-9)
            # The first of those lists comes so early in both sets that the others still follow.
            early = np.minimum(ends[a] - at[a], ends[b] - at[b]) >= lists
            keep = early & (most >= needed) & (np.minimum(standing[a], standing[b]) >= lists) & ~settled
            found.append(np.stack([number[a[keep]], size[a[keep]], number[b[keep]], size[b[keep]]], axis=1))
            step += 1
        pairs = np.concatenate(found) if found else np.empty((0, 4), np.int64)
        turned = pairs[:, 0] > pairs[:, 2]
        pairs[turned] = pairs[turned][:, [2, 3, 0, 1]]
        yield pd.DataFrame(pairs, columns=["a", "a_size", "b", "b_size"]).drop_duplicates()


def _likely(met: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, a_size, b, b_size, lists) that meet in enough ``lists`` to be similar.

    Of two similar sets, the one whose indexed shingles end first in the common
    order has all that they share up to there in lists of both.
    """
    needed = F.ceil((F.col("a_size") + F.col("b_size")) * percent / (100 + percent) - 1e-9)
    beyond = F.ceil(F.greatest("a_size", "b_size") * percent / 100 - 1e-9) - 1
    return met.where(F.col("lists") >= needed - beyond).select("a", "b")


def _compare(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Similarity of the sets of each group (a, block), whose first row is the set ``a`` that the others are compared with."""
    lead, shingles = None, np.empty(0, np.uint64)
    for batch in batches:
        out = []
        for a, b, other in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), shingle_sets(batch["text"], words)):
            if b is None:
                lead, shingles = a, other
            else:
                shared = len(np.intersect1d(shingles, other, assume_unique=True))
                out.append((lead, b, shared, len(shingles) + len(other) - shared))
        columns = np.array(out, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "shared", "united"])


def _similarities(docs: DataFrame, texts: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """(a, b, shared, united): shingles in both and in either set of every pair of text numbers."""
    used = pairs.select(F.col("a").alias("number")).unionByName(pairs.select(F.col("b").alias("number"))).distinct()
    first = write_once(texts.join(used, "number").select("number", F.col("first_doc").alias("doc_id"), "text_key"), "used")
    contents = write_once(docs.withColumn("text_key", _text_key()).join(first, ["doc_id", "text_key"]).select("number", "text"), "contents")
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _MEMBERS).alias("blocks"))
    members = pairs.join(blocks, "a").select("a", F.pmod("b", "blocks").alias("block"), "b")
    leads = members.select("a", "block").distinct().withColumn("b", F.lit(None).cast("long"))
    rows = members.join(contents, members["b"] == contents["number"]).drop("number").unionByName(
        leads.join(contents, leads["a"] == contents["number"]).drop("number"))
    return rows.repartition("a", "block").sortWithinPartitions("a", "block", "b").mapInArrow(
        lambda batches: _compare(batches, words), "a long, b long, shared long, united long").distinct()


def similar_documents(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                      counters: int = COUNTERS) -> DataFrame:
    """One row per document: the size of its shingle set and its class of similar documents.

    Reads ``doc_id`` and ``text``. Words are separated by ASCII white space and
    compared with A-Z in lower case. Two documents are linked if at least
    ``min_percent`` percent of the shingles of either are in both; classes are
    the connected components of those links. A text shorter than a shingle is
    one shingle; a null, empty or blank text has none and is linked with
    nothing. Rows that repeat a ``doc_id`` are compared each by its own text;
    rows without one are left out. An empty table gives an empty result.

    ``counters`` sets the size of the frequency table; more of them keep index
    lists short on very large corpora. Results don't depend on it.

    Returns doc_id, n_shingles and component_id (the smallest ``doc_id`` of the class).
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = write_once(_with_prefixes(docs, words_per_shingle, min_percent, counters), "sets")
    texts = write_once(sets.where("size > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("first_doc"), F.first("size").alias("size"), F.first("prefix").alias("prefix"))
        .withColumn("number", F.monotonically_increasing_id()), "texts")

    postings = texts.select("number", "size", F.posexplode("prefix").alias("position", "shingle"))
    shared = write_once(postings.repartition("shingle").sortWithinPartitions("shingle", "size").mapInPandas(
        lambda batches: _shared_postings(batches, min_percent), "number long, size long, position int, shingle long"), "shared")
    standing = shared.groupBy("number").agg(F.count(F.lit(1)).alias("standing"))
    size_class = F.floor(F.log("size") / F.log(F.lit(100 / min_percent)))
    lists = write_once(shared.join(standing, "number").withColumn("size_class", size_class), "lists")

    # The set with the most shared shingles leads: copies resemble their original more than each other.
    leads = write_once(lists.groupBy("shingle", "size_class").agg(
        F.max_by(F.struct(F.col("number").alias("a"), F.col("size").alias("a_size")),
                 F.struct("standing", "number")).alias("lead")).select("shingle", "size_class", "lead.*"), "leads")
    members = lists.select("shingle", "size_class", F.col("number").alias("b"), F.col("size").alias("b_size"))
    of_next_class = leads.withColumn("size_class", F.col("size_class") + 1)
    led = members.join(leads.unionByName(of_next_class), ["shingle", "size_class"]).where("a <> b")
    led = led.groupBy("a", "a_size", "b", "b_size").agg(F.count(F.lit(1)).alias("lists"))
    answers = write_once(_similarities(docs, texts, write_once(_likely(led, min_percent), "pairs"), words_per_shingle), "answers")
    similar = f"100 * shared >= {int(min_percent)} * united"
    roots = connected_components(answers.where(similar))

    known = answers.select(F.col("a").alias("lead"), F.col("b").alias("number"), (F.col("shared") / F.col("united")).alias("similarity"))
    own_lead = leads.select("shingle", "size_class", F.col("a").alias("lead"))
    settled = lists.join(own_lead, ["shingle", "size_class"]).join(roots.withColumnRenamed("node", "number"), "number", "left") \
                   .join(known, ["lead", "number"], "left").withColumn("root", F.coalesce("root", "number")).withColumn(
        "similarity", F.coalesce("similarity", F.when(F.col("lead") == F.col("number"), 1.0), F.lit(float("nan"))))
    left = write_once(settled.repartition("shingle").sortWithinPartitions("shingle", "position").mapInPandas(
        lambda batches: _open_pairs(batches, min_percent), "a long, a_size long, b long, b_size long").distinct(), "open_pairs")
    for side in ("a", "b"):
        left = left.join(texts.select(F.col("number").alias(side), F.col("prefix").alias(f"{side}_prefix")), side)
    left = left.withColumn("lists", F.size(F.array_intersect("a_prefix", "b_prefix")))
    seen = answers.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _similarities(docs, texts, write_once(_likely(left, min_percent).join(seen, ["a", "b"], "left_anti"), "pairs"), words_per_shingle)
    links = answers.unionByName(write_once(more, "answers")).where(similar)

    classes = texts.join(connected_components(links).withColumnRenamed("node", "number"), "number", "left").select(
        "text_key", "first_doc", F.coalesce("root", "number").alias("root"))
    least = classes.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = write_once(classes.join(least, "root").select("text_key", "component_id"), "classes")
    return sets.join(named, "text_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))

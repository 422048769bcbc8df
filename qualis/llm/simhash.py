"""SimHash near-duplicates, found through an inverted index on byte positions.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Two fingerprints that differ in at most d bits differ in at most
d of their eight bytes, so they share at least 8 - d bytes at the same
positions. The index has one posting list per choice of 8 - d positions and
value of those bytes: fingerprints with enough shared bytes meet in a list.
There the shared positional bytes of each pair are tallied, the pair is kept
in the first list that it shares, and its bit distance is verified. (One list
per single byte would hold 1/256 of all fingerprints, and its pairs would grow
with the square of the corpus.) A long list is split in the same way by the
half bytes of its other positions, where near pairs still meet.

Equal fingerprints are one entry, so exact copies cost nothing, and a list
reports a spanning set of links rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.components import connected_components
from qualis.session import write_once

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LONG_LIST = 500  # fingerprints; longer lists are split


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, split at ASCII white space, 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words_per_shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):  # a bit takes a byte while it is counted
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed long with the fingerprint's bits) of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t or b"", words_per_shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


class _Forest:
    """Union-find over the fingerprints of one task: tells which links join two groups."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def spanning(self, links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        kept = []
        for a, b in links:
            x, y = self.find(a), self.find(b)
            if x != y:
                self.parent[x] = y
                kept.append((a, b))
        return kept


def half_byte_masks(shared: int, max_bits: int) -> list[np.uint64]:
    """The choices of half bytes outside the mask ``shared`` that any near pair agrees on in at least one choice."""
    free = [0xF << shift for shift in range(0, 64, 4) if not shared >> shift & 0xF]
    return [np.uint64(sum(chosen)) for chosen in combinations(free, len(free) - max_bits)]


def _links_in_lists(batches: Iterator[pd.DataFrame], masks: np.ndarray, first_list: np.ndarray,
                    max_bits: int) -> Iterator[pd.DataFrame]:
    """Verified links among rows (positions, fingerprint) that arrive sorted by posting list."""
    waiting: list[pd.DataFrame] = []

    def compared(forest: _Forest, which: np.ndarray, prints: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        step = 1
        while step < len(prints):  # compares each row with the one `step` rows on, while any list is that long
            together = np.flatnonzero((which[step:] == which[:-step]) & (keys[step:] == keys[:-step]))
            if not len(together):
                break
            a, b = prints[together], prints[together + step]
            differ = (a ^ b)
            shared = np.packbits(differ.view(np.uint8).reshape(-1, 8) == 0, axis=1, bitorder="little")[:, 0]
            near = (first_list[shared] == which[together]) & (np.bitwise_count(differ) <= max_bits)
            yield from forest.spanning(zip(a[near].view(np.int64).tolist(), b[near].view(np.int64).tolist()))
            step += 1

    def links(lists: pd.DataFrame) -> pd.DataFrame:
        which = lists["positions"].to_numpy()
        prints = lists["fingerprint"].to_numpy().view(np.uint64)
        keys = prints & masks[which]
        starts = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (keys[1:] != keys[:-1])])
        lengths = np.diff(np.r_[starts, len(prints)])
        short = np.repeat(lengths <= LONG_LIST, lengths)
        forest = _Forest()
        found = list(compared(forest, which[short], prints[short], keys[short]))
        for start, length in zip(starts[lengths > LONG_LIST], lengths[lengths > LONG_LIST]):
            rows = slice(start, start + length)
            for mask in half_byte_masks(int(masks[which[start]]), max_bits):
                part = prints[rows] & mask
                order = np.argsort(part)
                found += compared(forest, which[rows], prints[rows][order], part[order])
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    for batch in batches:
        # The last list of a batch may go on in the next one.
        key = batch["fingerprint"].to_numpy().view(np.uint64) & masks[batch["positions"].to_numpy()]
        last = (key == key[-1]) & (batch["positions"].to_numpy() == batch["positions"].iloc[-1])
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield links(pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True))
            waiting = []
        waiting.append(batch.iloc[cut:])
    if waiting:
        yield links(pd.concat(waiting, ignore_index=True))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds distinct values in ``fingerprint``. The links span every
    group: two fingerprints that close are joined directly or through others.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    positions = list(combinations(range(8), 8 - max_bits))
    masks = np.array([sum(0xFF << (8 * p) for p in chosen) for chosen in positions], dtype=np.uint64)
    first_list = np.full(256, -1)  # by the set of shared bytes: the first list that a pair with them meets in
    for shared in range(256):
        first_list[shared] = next((i for i, chosen in enumerate(positions) if all(shared >> p & 1 for p in chosen)), -1)
    signed = [int(m) for m in masks.view(np.int64)]
    postings = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("positions", "mask"))
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    lists = postings.withColumn("key", key).repartition("positions", "key").sortWithinPartitions("positions", "key")
    return lists.select("positions", "fingerprint").mapInPandas(
        lambda batches: _links_in_lists(batches, masks, first_list, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and its group of near-duplicates.

    Reads ``doc_id`` and ``text``. Documents are linked when their fingerprints
    differ in at most ``max_bits`` bits, and groups are the connected
    components of those links, whatever their size. A null, empty or blank text
    has the fingerprint 0, which is linked like any other; a text shorter than
    a shingle is one shingle. An empty table gives an empty result.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest
    ``doc_id`` of the group).
    """
    printed = write_once(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = write_once(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct")
    roots = write_once(connected_components(near_links(distinct, max_bits)), "roots")
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    firsts = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = write_once(linked.join(firsts, "root").select("fingerprint", "component_id"), "groups")
    return printed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay: of each group, the document with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and stay or go together.
    """
    groups = near_duplicates(docs, words_per_shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")

"""Benchmark decontamination: training documents that contain test items, copied or edited.

1. Every word n-gram of the corpus is looked up in a fixed-size bitmap of the
   items' n-grams. Each stretch of text around the hits becomes a passage.
2. Each passage meets every item that shares an n-gram (a seed) with it, however
   common that seed is: a widely copied item has common seeds as well. The items
   come to the passages in blocks of bounded size, so a phrase common to many
   texts and items never multiplies rows.
3. Smith-Waterman alignment of the two word sequences scores each pair, which
   tolerates replaced, inserted and dropped words. Pairs with too few words in
   common to reach the minimum score are not aligned, so a phrase that begins
   thousands of items costs little.

An item shorter than an n-gram is its own seed: only a whole copy counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.session import write_once

GRAM_WORDS = 5
MIN_SCORE = 0.5
BLOCK_SEEDS = 2_000_000  # of the items that a task holds at a time
BITMAP_BITS = 1 << 24
_SEGMENT_BITS = 1 << 15  # of one row of Spark's bitmap aggregate
_words = re.compile(r"\w+").findall


class _WordHashes(dict):
    """64-bit hashes of words, each computed once while at most a million are remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _gram_hashes(words: list[str], n: int, known: _WordHashes) -> np.ndarray:
    """A non-negative 63-bit hash of each run of ``n`` words (none for a shorter text)."""
    if not 0 < n <= len(words):
        return np.empty(0, np.int64)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ codes[i:len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(1)).astype(np.int64)


def _item_seeds(benchmark: DataFrame, n: int) -> DataFrame:
    """(item_id, item_words, seed): the distinct n-grams of every test item and the item's length."""
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = _words(text.lower())
                yield pd.DataFrame({"seed": np.unique(_gram_hashes(words, min(n, len(words)), known))}).assign(
                    item_id=item, item_words=len(words))

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").dropna().mapInPandas(seeds, f"seed long, item_id {kind}, item_words int")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The seeds' hashes as a bitmap of ``BITMAP_BITS`` bits (2 MB), whatever their number."""
    bit = F.col("seed") % BITMAP_BITS
    segments = seeds.groupBy(F.floor(bit / _SEGMENT_BITS).alias("segment")).agg(
        F.bitmap_construct_agg(bit % _SEGMENT_BITS).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS // _SEGMENT_BITS, _SEGMENT_BITS // 8), np.uint8)
    for row in segments:
        bitmap[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _passages(docs: DataFrame, bitmap: np.ndarray, widths: list[int], margin: int) -> DataFrame:
    """The stretches of text around runs of ``widths`` words that may be seeds, ``margin`` words to either side."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, bits = _WordHashes(), shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = _words(text.lower())
                found = []
                for width in widths:
                    bit = _gram_hashes(words, width, known) % BITMAP_BITS
                    found.append(np.flatnonzero(bits[bit >> 3] >> (bit & 7) & 1))
                hits = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
                if len(hits):
                    for near in np.split(hits, np.flatnonzero(np.diff(hits) > margin) + 1):
                        rows.append((doc, " ".join(words[max(0, int(near[0]) - margin):int(near[-1]) + max(widths) + margin])))
            yield pd.DataFrame(rows, columns=["doc_id", "passage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").dropna().mapInPandas(cut, f"doc_id {kind}, passage string")


def alignment_score(item: list[str], passage: list[str]) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the item's words.

    A matching word counts 1; a replaced, inserted or missing word costs 1.
    """
    if not item or not passage:
        return 0.0
    codes = {word: i for i, word in enumerate(dict.fromkeys(item))}
    text = np.array([codes.get(word, -1) for word in passage])
    places = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        step = np.zeros_like(row)
        step[1:] = np.maximum(row[:-1] + np.where(text == codes[word], 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(step + places) - places, 0)  # words inserted in the passage
        best = max(best, int(row.max()))
    return best / len(item)


class _Items:
    """Test items that can be looked up by their n-grams."""

    def __init__(self, items: pd.DataFrame, n: int) -> None:
        self.known = _WordHashes()
        split = [(item, words) for item, text in zip(items["item_id"], items["text"]) if (words := _words(text.lower()))]
        self.ids, self.words = [item for item, _ in split], [words for _, words in split]
        self.widths = sorted({min(n, len(words)) for words in self.words})
        seeds = [np.unique(_gram_hashes(words, min(n, len(words)), self.known)) for words in self.words]
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seeds = np.concatenate([np.empty(0, np.int64), *seeds])
        order = np.argsort(seeds)
        self.seeds, self.owners = seeds[order], owners[order]
        # All items' words one after the other, as numbers.
        self.numbers = {word: i for i, word in enumerate(dict.fromkeys(word for words in self.words for word in words))}
        self.flat = np.array([self.numbers[word] for words in self.words for word in words], np.int64)
        self.lengths = np.array([len(words) for words in self.words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.present = np.zeros(len(self.numbers), bool)

    def _in_common(self, words: list[str], items: np.ndarray) -> np.ndarray:
        """How many of each item's words occur among ``words``."""
        there = [self.numbers[word] for word in set(words) if word in self.numbers]
        self.present[there] = True
        lengths = self.lengths[items]
        firsts = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(self.starts[items] - firsts, lengths)
        common = np.add.reduceat(self.present[self.flat[places]], firsts, dtype=np.int64)
        self.present[there] = False
        return common

    def found_in(self, passage: str, min_score: float) -> list[tuple[object, float]]:
        """(item_id, score) of each item that shares an n-gram with the passage and scores at least ``min_score``."""
        words = passage.split(" ")
        grams = np.unique(np.concatenate([np.empty(0, np.int64), *[_gram_hashes(words, width, self.known) for width in self.widths]]))
        ranges = zip(np.searchsorted(self.seeds, grams), np.searchsorted(self.seeds, grams, "right"))
        sharing = [self.owners[first:end] for first, end in ranges if first < end]
        if not sharing:
            return []
        items = np.unique(np.concatenate(sharing))
        # No alignment matches more words than the two have in common.
        items = items[self._in_common(words, items) / self.lengths[items] >= min_score]
        scored = [(self.ids[i], alignment_score(self.words[i], words)) for i in items]
        return [(item, score) for item, score in scored if score >= min_score]


def _leaks(passages: DataFrame, items: DataFrame, n: int, min_score: float) -> DataFrame:
    """(doc_id, item_id, score) of the items found in each passage; ``items`` must fit in a task's memory."""
    shared = passages.sparkSession.sparkContext.broadcast(items.toPandas())

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _Items(shared.value, n)
        found_in = lru_cache(20_000)(lambda passage: index.found_in(passage, min_score))  # copies are aligned once
        for batch in batches:
            yield pd.DataFrame([(doc, item, score) for doc, passage in zip(batch["doc_id"], batch["passage"])
                                for item, score in found_in(passage)], columns=["doc_id", "item_id", "score"])

    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((passages, "doc_id"), (items, "item_id"))]
    return passages.mapInPandas(find, "doc_id {}, item_id {}, score double".format(*kinds))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, gram_words: int = GRAM_WORDS,
                           min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of a training document and a test item that it contains, with the alignment score.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Texts are compared as lower-cased words. A document counts as
    contaminated by an item when the best local alignment scores at least
    ``min_score`` of the item's length. Items of fewer than ``gram_words`` words
    are found where all of them occurs. Null texts and ids, and items without
    words, match nothing; repeated rows give one pair, and empty tables none.

    Returns doc_id, item_id, score.
    """
    seeds = write_once(_item_seeds(benchmark, gram_words), "seeds")
    margin, n_seeds, widths = seeds.agg(F.max("item_words"), F.count("seed"), F.collect_set(F.least("item_words", F.lit(gram_words)))).first()
    # Dealt out evenly: aligning takes longer than reading, and passages may come from few of the files.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passages = write_once(_passages(docs, _bitmap(seeds), sorted(widths) or [gram_words], margin or 0), "passages").repartition(tasks)
    items = benchmark.select("item_id", "text").dropna().distinct()
    blocks = n_seeds // BLOCK_SEEDS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [write_once(_leaks(passages, items.where(block == i), gram_words, min_score), "leaks") for i in range(blocks)]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_item_words: int = 3, **parameters) -> DataFrame:
    """The rows of ``docs`` that contain no test item.

    Items of fewer than ``min_item_words`` words, such as the answer "yes", occur
    in ordinary texts and cost no document its place.
    """
    telling = benchmark.where(F.regexp_count("text", F.lit(r"(?U)\w+")) >= min_item_words)
    found = contaminated_documents(docs, telling, **parameters).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(found, docs["doc_id"] == found["leaked"], "left_anti")

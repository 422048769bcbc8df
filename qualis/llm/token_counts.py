"""Token counts of whole texts without building token ids.

A byte-level BPE tokenizer splits a text into pre-tokens (words, numbers,
punctuation, white space) and encodes each on its own. Words repeat, so each
distinct pre-token is encoded once per task; a document's count is the sum of
its pre-token frequencies times their numbers of pieces. The join of the two
happens in the task that holds the text: nothing is shuffled.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How a byte-level tokenizer of this family splits text.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_KNOWN = 1_000_000


def _unassigned() -> str:
    """Ranges (for a character class) of the code points that Python's Unicode tables leave unassigned."""
    free = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
    starts = [c for c, before in zip(free, [-2, *free]) if c != before + 1]
    ends = [c for c, after in zip(free, [*free[1:], -2]) if c != after - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


class PieceCounter:
    """Counts a text's tokens; remembers the number of pieces of up to ``max_known`` distinct pre-tokens."""

    def __init__(self, definition: str, max_known: int = MAX_KNOWN) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.pre_tokenizer = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.max_known = max_known
        self.pieces: dict[str, int] = {}
        self.split = regex.compile(PRE_TOKEN).findall
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Special strings inside a text, and characters on which two versions of Unicode may
        # disagree, are left to the tokenizer itself.
        self.special = regex.compile("|".join(map(regex.escape, added)) or r"(?!)").search
        self.beyond_common = regex.compile(r"[^\x00-ԯ]").search
        self.unsure = regex.compile(f"[{_unassigned()}]").search

    def _encode(self, pre_token: str) -> int:
        return sum(len(self.model.tokenize(part)) for part, _ in self.pre_tokenizer.pre_tokenize_str(pre_token))

    def count(self, text: str) -> int:
        if self.special(text) or self.beyond_common(text) and self.unsure(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        frequencies = Counter(self.split(text))
        if len(self.pieces) > self.max_known:
            self.pieces.clear()
        for new in [pre_token for pre_token in frequencies if pre_token not in self.pieces]:
            self.pieces[new] = self._encode(new)
        return sum(self.pieces[pre_token] * n for pre_token, n in frequencies.items())


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """One row per document: its size in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Reads ``doc_id`` and ``text``; a null text counts as empty (0 tokens).
    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer
    without normaliser; the caller's process reads it and ships it to the
    tasks. No begin, end or padding tokens are added and nothing is truncated.

    Returns doc_id, n_bytes, n_tokens, over_limit.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(definition.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")) \
               .withColumn("over_limit", F.col("n_tokens") > limit)

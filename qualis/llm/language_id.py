"""Language of each text by a linear-chain conditional random field over its words.

Every word is scored per language from its affixes, character n-grams and the
word itself, and learned transition weights say how readily a text switches
language between two words. Forward-backward turns both into the probability
of each language at each word, so code-switched texts are labelled word by
word; a text's language is the one with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 150
LANGUAGES = 200
EPOCHS = 6
CHUNK_WORDS = 500_000
_words = regex.compile(r"\p{L}+").findall


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words, and which word each belongs to.

    A word's features are the word itself, its affixes (the first and last
    three bytes) and its n-grams of two and three bytes, edges included.
    """
    marked = [b"^" + w.encode("utf-8", "replace") + b"$" for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    owner, ends = np.repeat(np.arange(len(marked)), lengths), np.cumsum(lengths)

    def grams(n: int, at: np.ndarray, kind: int) -> np.ndarray:
        return sum((text[at + i] << np.uint64(8 * i) for i in range(n)), np.uint64(kind << 40))

    pairs = np.flatnonzero(owner[:-1] == owner[1:])
    triples = np.flatnonzero(owner[:-2] == owner[2:])
    long = np.flatnonzero(lengths >= 4)
    whole = np.fromiter(map(crc32, marked), np.uint64, len(marked)) | np.uint64(1 << 40)
    values = np.concatenate([whole, grams(2, pairs, 2), grams(3, triples, 3), grams(4, (ends - lengths)[long], 4),
                             grams(4, ends[long] - 4, 5)])
    buckets = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return buckets, np.concatenate([np.arange(len(marked)), owner[pairs], owner[triples], long, long])


def _word_scores(weights: np.ndarray, features: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    """Per word and language, the sum of the weights of the word's features."""
    return np.stack([np.bincount(owner, column[features], words) for column in weights.T], axis=1)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray):
    """Label probabilities of each word, and a function for those of neighbouring words.

    ``scores`` holds the words of all texts one after another (words x labels),
    ``lengths`` the number of words of each text (1 at least). All texts advance
    together, the longest first, so one step handles every text that goes on.
    """
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")  # texts longer than t
    move, emit = np.exp(transitions, dtype=float), np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[begin] = state = emit[begin]
    for t in range(1, len(going)):
        at = begin[:going[t]] + t
        state = (state[:going[t]] @ move) * emit[at]
        if t % 4 == 0:  # often enough to stay within a double's range
            state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    state = np.ones((len(lengths), scores.shape[1]))
    for t in range(len(going) - 1, 0, -1):
        n = going[t]
        at = begin[:n] + t
        before = (emit[at] * state[:n]) @ move.T
        if t % 4 == 0:
            before /= before.sum(axis=1, keepdims=True)
        behind[at - 1] = state[:n] = before
    labels = ahead * behind
    labels /= labels.sum(axis=1, keepdims=True)

    def moves() -> np.ndarray:
        """Expected number of moves from each label to each other."""
        later = np.ones(len(scores), bool)
        later[begin] = False
        at = np.flatnonzero(later)
        left, right = ahead[at - 1], emit[at] * behind[at]
        return left.T @ (right / ((left @ move) * right).sum(axis=1, keepdims=True)) * move

    return labels, moves


@dataclass
class LanguageModel:
    """Languages, feature weights (buckets x languages) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _switching_sequences(texts: list[list[int]], labels: list[int], rng: np.random.Generator, length: int = 32):
    """Training sequences: stretches of the texts, some of them continued in another language."""
    stretches = [(np.array(t[i:i + length // 2]), label) for t, label in zip(texts, labels)
                 for i in range(0, len(t), length // 2)]
    order = rng.permutation(len(stretches))
    for i in range(0, len(order), 2):
        pair = [stretches[k] for k in order[i:i + 2]]
        if rng.random() < 0.5:  # as many texts stay in one language
            for words, label in pair:
                yield words, np.full(len(words), label)
        else:
            yield np.concatenate([w for w, _ in pair]), np.concatenate([np.full(len(w), label) for w, label in pair])


def fit(labelled: pd.DataFrame, epochs: int = EPOCHS, batch: int = 256, rate: float = 0.3, seed: int = 5) -> LanguageModel:
    """Fit the model to rows (text, lang) by stochastic gradient ascent on the likelihood."""
    rng = np.random.default_rng(seed)
    languages = sorted(labelled["lang"].unique())
    vocabulary: dict[str, int] = {}
    texts = [[vocabulary.setdefault(w, len(vocabulary)) for w in _words(t.lower())] for t in labelled["text"]]
    spelled = np.array(list(vocabulary), object)
    labels = [languages.index(lang) for lang in labelled["lang"]]
    n = len(languages)
    weights, transitions = np.zeros((BUCKETS, n)), np.zeros((n, n))
    seen, seen_moves = np.full((BUCKETS, n), 1e-6), np.full((n, n), 1e-6)  # squared gradients, for the step sizes
    for _ in range(epochs):
        sequences = list(_switching_sequences(texts, labels, rng))
        for i in range(0, len(sequences), batch):
            words = np.concatenate([w for w, _ in sequences[i:i + batch]])
            truth = np.concatenate([y for _, y in sequences[i:i + batch]])
            lengths = np.array([len(w) for w, _ in sequences[i:i + batch]])
            distinct, place = np.unique(words, return_inverse=True)
            features, owner = word_features(list(spelled[distinct]))
            scores = _word_scores(weights, features, owner, len(distinct))[place]
            expected, moves = forward_backward(scores, lengths, transitions)
            wrong = np.eye(n)[truth] - expected
            gradient = np.stack([np.bincount(features, np.bincount(place, column, len(distinct))[owner], BUCKETS)
                                 for column in wrong.T], axis=1)
            seen += gradient ** 2
            weights += rate * gradient / np.sqrt(seen)
            inside = np.ones(len(words), bool)
            inside[np.cumsum(lengths) - lengths] = False
            after = np.flatnonzero(inside)
            observed = np.bincount(truth[after - 1] * n + truth[after], minlength=n * n).reshape(n, n)
            missing = observed - moves()
            seen_moves += missing ** 2
            transitions += rate * missing / np.sqrt(seen_moves)
    return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32))


def training_sample(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, languages: int = LANGUAGES) -> DataFrame:
    """The labelled documents a model learns from: doc_id, text, lang.

    These are at most ``docs_per_language`` whole documents, chosen by a hash of
    their ids, of each of the ``languages`` most frequent languages. Of rows that
    repeat a ``doc_id`` and language, the smallest text counts.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").join(F.broadcast(frequent), "lang", "left_semi")
                      .withColumn("n", F.dense_rank().over(drawn))
                      .where(F.col("n") <= docs_per_language).select("doc_id", "lang").distinct())
    return labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").groupBy("doc_id", "lang").agg(F.min("text").alias("text"))


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, languages: int = LANGUAGES) -> LanguageModel | None:
    """Fit a model to the ``training_sample`` of ``docs``; None if no row has a text and a language."""
    sample = training_sample(docs, docs_per_language, languages).toPandas()
    sample = sample[sample["text"].map(_words).map(bool).astype(bool)].sort_values(["doc_id", "lang"])
    return fit(sample) if len(sample) else None


class _Labeller:
    """Applies a model to batches of texts; remembers the scores of up to a million distinct words."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.places = model, {}
        self.scores = np.empty((0, len(model.languages)), np.float32)

    def _scores_of(self, words: list[str]) -> np.ndarray:
        if len(self.places) > 1_000_000:
            self.places, self.scores = {}, self.scores[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new:
            scores = _word_scores(self.model.weights, *word_features(new), len(new)).astype(np.float32)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.scores = np.concatenate([self.scores, scores])
        return self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """Per text (one word at least), the mean probability of each language over its words."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        labels, _ = forward_backward(self._scores_of([w for t in texts for w in t]), lengths, self.model.transitions)
        return np.add.reduceat(labels, np.cumsum(lengths) - lengths) / lengths[:, None]

    def label(self, texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        waiting, total = [], 0
        for i, text in enumerate([*texts, None]):
            if text and (words := _words(text.lower())):
                waiting.append((i, words))
                total += len(words)
            if waiting and (total >= CHUNK_WORDS or i == len(texts)):
                shares = self.shares([words for _, words in waiting])
                rows = [i for i, _ in waiting]
                out.loc[rows, "lang_pred"] = np.array(self.model.languages, object)[shares.argmax(axis=1)]
                out.loc[rows, "score"] = np.minimum(shares.max(axis=1).astype(float), 1.0)
                waiting, total = [], 0
        return out


def language(docs: DataFrame, model: LanguageModel | None):
    """A column with the predicted language and its score, for the column ``text`` of ``docs``.

    The score is the language's share of the text's words. A null text, one
    without letters, and every text if there is no model, is undetermined with
    score 0.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _Labeller(shared.value)
        for texts in batches:
            yield labeller.label(texts)

    return label(docs["text"])


def keep_determined(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose language is determined and makes up at least ``min_score`` of the text.

    Short texts of few common words score low without being bad, so the default
    turns away only texts without letters and mixtures without a main language.
    Without a model, only texts without letters go.
    """
    if model is None:
        return docs.where("text RLIKE '\\\\p{L}'")
    found = language(docs, model)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))

"""Ready-made jobs over a folder of corpus tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.llm import (decontamination, exact_dedup, html_text, jaccard_join, language_id, lexical_search, mixing, pii, sharding,
                        simhash, source_divergence, token_counts, url_filter)
from qualis.llm.url_filter import Rule
from qualis.sources.tables import table_path

URL_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
EXACT_COPIES_SQL = Path(__file__).with_name("exact_dedup.sql")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, copied or edited."""
    return decontamination.contaminated_documents(_table(spark, data_dir, "documents"),
                                                  _table(spark, data_dir, "benchmark"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text, and the one that stays of each."""
    return exact_dedup.mark_exact_copies(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and the target of its source."""
    return mixing.plan_mix(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by rules for its url or else by the trust in its host."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with almost the same fingerprint."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced, under ``key`` or the one in ``PSEUDONYM_KEY``.

    Without either, a random key is drawn, so the pseudonyms of two runs differ.
    """
    return pii.pseudonymise(_table(spark, data_dir, "documents"), key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts along a curve over language, source and size.

    A shard is cut from a sorted run, so no shard can be added without moving
    rows: ``grown_shard`` is null.
    """
    return sharding.assign_shards(_table(spark, data_dir, "documents")).withColumn("grown_shard", F.lit(None).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, by the tokenizer in ``TOKENIZER_DIR`` unless another file is given."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                     tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the third of them held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs, model).alias("found")) \
               .select("doc_id", "held_out", "found.lang_pred", "found.score")


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's wording is from the other sources of its language, and the terms that mark it."""
    return source_divergence.divergence_audit(_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, by their words."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most of their word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))

"""A corpus from raw documents to training shards, one stage after another.

``run(spark, data_dir)`` reads ``documents`` (and ``benchmark``) from
``data_dir`` and returns the sharded corpus. Each stage's result is written to
the cluster's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualis.llm import decontamination, language_id, mixing, sharding, simhash
from qualis.session import write_once
from qualis.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and, if any document names its language, those whose language stays unclear."""
    return language_id.keep_determined(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights, in training order."""
    return mixing.mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the corpus into shards along a curve over its metadata; each keeps the training order."""
    return sharding.documents_in_shards(docs)


STAGES = [("language ID", keep_known_languages), ("near-dedup", drop_near_copies), ("decontamination", drop_benchmark_leaks),
          ("mixing", mix_sources), ("sharding", cut_shards)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

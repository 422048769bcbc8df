"""Running per-quarter monitors over a stream of survey responses.

No watermark is set: responses arriving months after their quarter still
count. Aggregation state lives in the query's checkpoint, and each micro-batch
rewrites the (small) complete result, so a restart from the checkpoint neither
loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qualis import schema as S
from qualis.functions.columns import is_missing
from qualis.operators.rules import any_violation
from qualis.streaming.sources import start_with_state_partitions, with_trigger


def _start(result: DataFrame, output_dir: str, checkpoint: str, available_now: bool,
           processing_time: str | None, state_partitions: int | None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = (result.writeStream.outputMode("complete").foreachBatch(write_batch)
                    .option("checkpointLocation", checkpoint))
    return start_with_state_partitions(with_trigger(writer, available_now, processing_time), result.sparkSession,
                                       state_partitions)


def start_stage_counts(stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running responses per (quarter, stage), null quarter or stage excluded.

    ``state_partitions`` sets the width of the aggregation state when the
    query first starts (the session's shuffle partitions otherwise).
    """
    counts = (stream.where(F.col("quarter").isNotNull() & F.col(S.STAGE_COLUMN).isNotNull())
                    .groupBy(F.col("quarter"), F.col(S.STAGE_COLUMN).alias("stage"))
                    .agg(F.count(F.lit(1)).cast("bigint").alias("responses")))
    return _start(counts, output_dir, checkpoint, available_now, processing_time, state_partitions)


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of the whole row's JSON form: equal rows (nulls equal, -0.0 equal to 0.0) share it.

    Keeping 32 bytes per distinct row in state, instead of the row itself,
    bounds the state of the repeat counter.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)  # the JSON form would cut it to milliseconds
        cols.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def start_quality_monitor(stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None,
                          state_partitions: int | None = None) -> list[StreamingQuery]:
    """Two queries: per-quarter volume, rule violations and gaps; and distinct rows per quarter."""
    stage_missing = is_missing(F.col(S.STAGE_COLUMN), T.StringType())
    maturity_missing = is_missing(F.col("ai_maturity_score"), T.DoubleType())
    counts = stream.groupBy("quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(any_violation(S.SURVEY_RULES)).cast("bigint").alias("rule_violation_rows"),
        F.count_if(stage_missing).cast("bigint").alias("missing_stage"),
        F.count_if(maturity_missing).cast("bigint").alias("missing_maturity"))
    distinct = (stream.select("quarter", row_fingerprint(stream).alias("fp"))
                      .dropDuplicates(["quarter", "fp"])
                      .groupBy("quarter").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))
    return [_start(counts, f"{output_dir}/counts", f"{checkpoint}/counts", available_now, processing_time,
                   state_partitions),
            _start(distinct, f"{output_dir}/distinct", f"{checkpoint}/distinct", available_now, processing_time,
                   state_partitions)]


def read_stage_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir)


def read_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """The monitor's current table: per quarter, volume, repeats, rule violations and gaps."""
    counts = spark.read.parquet(f"{output_dir}/counts")
    distinct = spark.read.parquet(f"{output_dir}/distinct")
    out = counts.alias("c").join(distinct.alias("d"), F.col("c.quarter").eqNullSafe(F.col("d.quarter")), "left")
    out = out.select("c.*", "d.distinct_rows")
    return out.select("quarter", "responses",
                      (F.col("responses") - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("duplicate_rows"),
                      "rule_violation_rows", "missing_stage", "missing_maturity")

"""Streams over size requests: exactly-once delivery, hourly counts, advice.

Requests land as files; some rows repeat (same ``request_id``) minutes to
days after the first copy, and some arrive hours to days late.

* ``start_request_dedupe`` keeps one row per ``request_id`` and appends it
  once to a parquet table through Spark's exactly-once file sink.
* ``start_hourly_counts`` deduplicates the same way and adds each
  micro-batch's per-hour counts to a change log; late rows simply add to
  their (old) hour.  The table is the sum of the log per hour.
* ``start_recommendations`` answers each (shopper, product) pair once, with
  the batch recommender over precomputed bodies, charts and ease.

Deduplication state lives in the checkpoint (use the RocksDB state store for
large state).  Without ``dedupe_horizon`` every request id is remembered, which
is exact whatever the delay between repeats; with it, ids are forgotten once
the watermark passes ``requested_at`` plus the horizon, which bounds state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitweave import schemas
from fitweave.operators import recommend

BATCH = "batch_id"


def _source(spark: SparkSession, source_dir: str, files: str | None) -> DataFrame:
    """The request files of a folder; ``files`` is a name pattern if others lie there too."""
    reader = spark.readStream.schema(schemas.SIZE_REQUESTS)
    if files:
        reader = reader.option("pathGlobFilter", files)
    return reader.parquet(source_dir)


def _requests(spark: SparkSession, source_dir: str, files: str | None,
              dedupe_horizon: str | None) -> DataFrame:
    stream = _source(spark, source_dir, files)
    if dedupe_horizon:
        return (stream.withWatermark("requested_at", dedupe_horizon)
                .dropDuplicatesWithinWatermark(["request_id"]))
    return stream.dropDuplicates(["request_id"])


def _finish(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_request_dedupe(spark: SparkSession, source_dir: str, out_dir: str,
                         checkpoint_dir: str, dedupe_horizon: str | None = None,
                         available_now: bool = True, files: str | None = None) -> StreamingQuery:
    """Append each distinct request once to the parquet table at ``out_dir``."""
    unique = _requests(spark, source_dir, files, dedupe_horizon)
    writer = unique.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _finish(writer, checkpoint_dir, available_now)


def read_requests_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by the file sink (its log hides partial writes)."""
    return spark.read.parquet(out_dir)


def _hour_counts(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    counts = (batch.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"))
              .agg(F.count("*").alias("requests")))
    counts.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id:012d}")


def start_hourly_counts(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, dedupe_horizon: str | None = None,
                        available_now: bool = True, files: str | None = None) -> StreamingQuery:
    """Maintain hourly request counts; repeats count once, late rows count."""
    unique = _requests(spark, source_dir, files, dedupe_horizon)
    writer = unique.writeStream.foreachBatch(
        lambda df, bid: _hour_counts(df, bid, out_dir))
    return _finish(writer, checkpoint_dir, available_now)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly windows with their distinct request counts."""
    return (spark.read.parquet(out_dir).groupBy("window_start")
            .agg(F.sum("requests").alias("requests")))


def _answer(batch: DataFrame, batch_id: int, out_dir: str, bodies: DataFrame,
            charts: DataFrame, ease: DataFrame) -> None:
    recs = recommend.recommend_sizes(batch, bodies, charts, ease)
    recs.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id:012d}")


def start_recommendations(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, bodies: DataFrame, charts: DataFrame,
                          ease: DataFrame, available_now: bool = True,
                          files: str | None = None) -> StreamingQuery:
    """Answer each (user_id, key) pair once as requests stream in.

    ``bodies``, ``charts`` and ``ease`` are static tables (write them once and
    pass the tables read back, so every micro-batch sees the same inputs).
    Pairs are deduplicated in streaming state, so a pair asked again later
    is not answered twice; a replayed micro-batch overwrites its own output.
    """
    pairs = (_source(spark, source_dir, files)
             .select("user_id", "key").dropDuplicates(["user_id", "key"]))
    writer = pairs.writeStream.foreachBatch(
        lambda df, bid: _answer(df, bid, out_dir, bodies, charts, ease))
    return _finish(writer, checkpoint_dir, available_now)


def read_recommendations(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop(BATCH)

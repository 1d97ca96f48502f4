"""Keep the clean variant table current from the feed read as a stream.

Two streams read the landed feed files:

* the clean stream merges each micro-batch into the clean table, where the latest
  fetch of a variant stays. A variant whose latest fetch is invalid keeps a row
  without a product, so that a late row can't bring an earlier fetch back;
* the quarantine stream appends invalid rows, with a reason, as they arrive.

Progress is kept in the checkpoint folders. A micro-batch that a stop
cut short is run again with the same rows, which leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from fitweave import schemas
from fitweave.dimensions import BASE_NAMES
from fitweave.operators import feed as feedops
from fitweave.sources.keyed_tables import BUCKETS, merge_latest, read_keyed

CLEAN = StructType(
    [StructField("index", LongType()), StructField("key", LongType()),
     *(StructField(c, StringType()) for c in ["name", "gender", "category", "size", "brand"]),
     *(StructField(c, DoubleType()) for c in BASE_NAMES), StructField("fetched_at", TimestampType())])


def _source(spark: SparkSession, source_dir: str, files: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    """The feed files of a folder; ``files`` is a name pattern if others lie there too."""
    reader = spark.readStream.schema(schemas.FEED)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def write_clean(feed: DataFrame, clean_table: str, buckets: int = BUCKETS) -> None:
    """Merge feed rows into the clean table, normalised; an invalid one has no product."""
    valid = F.when(feedops.is_valid_feed_row(), F.struct(*feedops.normalized_columns()))
    rows = feedops.with_stripped_measures(feed).select("ProductUrlId", "fetched_at", valid.alias("_valid"))
    merge_latest(rows.select(F.col("ProductUrlId").alias("index"),
                             *[F.col(f"_valid.{c}").alias(c) for c in CLEAN.names[1:-1]], "fetched_at"),
                 clean_table, "index", "fetched_at", buckets=buckets)


def start_feed_stream(spark: SparkSession, source_dir: str, clean_table: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      files: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the clean stream; with ``available_now`` it stops when caught up."""
    feed = _source(spark, source_dir, files, max_files_per_trigger)
    writer = (feed.writeStream
              .foreachBatch(lambda rows, _: write_clean(rows, clean_table, buckets))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_quarantine_stream(spark: SparkSession, source_dir: str, quarantine_table: str, checkpoint_dir: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            files: str | None = None) -> StreamingQuery:
    """Append every invalid row once, raw values with a reason, through Spark's file sink."""
    invalid = feedops.quarantine_feed(_source(spark, source_dir, files, max_files_per_trigger))
    writer = (invalid.writeStream.format("parquet").option("path", quarantine_table)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_clean(spark: SparkSession, clean_table: str) -> DataFrame:
    """The normalised current row of every variant whose current row is valid."""
    return read_keyed(spark, clean_table, CLEAN).filter(F.col("key").isNotNull())

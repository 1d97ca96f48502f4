"""Building blocks shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitweave.operators.charts import size_charts
from fitweave.operators.feed import clean_variants
from fitweave.session import new_work_path
from fitweave.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "size_feed")


def charts_from_dir(spark: SparkSession, data_dir: str,
                    extended: bool = False) -> DataFrame:
    """Size charts of the current, valid, deduplicated feed."""
    variants = clean_variants(feed(spark, data_dir), extended=extended)
    return size_charts(variants, extended=extended)


def write_and_read(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table and return the table read back.

    Without a path the table goes to a fresh folder under the cluster's
    shared checkpoint folder.
    """
    spark = df.sparkSession
    target = path or new_work_path(spark, label)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)

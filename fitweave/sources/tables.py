"""Parquet table access and file-order columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def with_file_order(df: DataFrame, file_col: str = "_file",
                    row_col: str = "_row") -> DataFrame:
    """Attach the arrival order of each row: its file and its row in the file.

    ``_metadata.row_index`` is computed by the parquet reader inside each task,
    so the order survives any split of the files into partitions.  Sorting by
    ``(file, row)`` gives file order.
    """
    return df.select("*", F.col("_metadata.file_path").alias(file_col),
                     F.col("_metadata.row_index").alias(row_col))


def file_order_key(file_col: str = "_file", row_col: str = "_row") -> list[Column]:
    return [F.col(file_col), F.col(row_col)]

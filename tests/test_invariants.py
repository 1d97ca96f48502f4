"""Results do not depend on how input rows are ordered or partitioned."""

import os

from pyspark.sql import functions as F

from fitweave.operators import feed as feedops
from fitweave.operators.charts import size_charts
from fitweave.sources.json_feed import read_json_feed
from tests.conftest import assert_same_rows, rows_of_spark


def _feed(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "size_feed.parquet"))


def test_charts_ignore_row_order_and_partitioning(spark, odd_dir):
    feed = _feed(spark, odd_dir)
    shuffled = feed.withColumn("_r", F.rand(7)).repartition(13, "_r").drop("_r")
    a = size_charts(feedops.clean_variants(feed))
    b = size_charts(feedops.clean_variants(shuffled))
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))


def test_current_feed_is_idempotent(spark, odd_dir):
    once = feedops.current_feed(_feed(spark, odd_dir))
    twice = feedops.current_feed(once.unionByName(once))
    assert_same_rows(rows_of_spark(once), rows_of_spark(twice))


def test_json_lines_read(spark, small_dir, tmp_path):
    feed = _feed(spark, small_dir)
    path = str(tmp_path / "lines")
    feed.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_json_feed(spark, path, multi_line=False)
    assert_same_rows(rows_of_spark(back), rows_of_spark(feed))

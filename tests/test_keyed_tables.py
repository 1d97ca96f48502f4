"""Tables with one row per key: updates, repeats and late rows. All rows are made up for the tests."""

import os

from fitweave.operators import feed as feedops
from fitweave.plans.common import charts_from_dir
from fitweave.session import new_work_path
from fitweave.streaming import feed_stream
from tests.conftest import assert_same_rows, rows_of_spark

SCHEMA = "id long, at long, value string"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_the_feed_stream_restarts_with_rows_to_come(spark, odd_dir):
    """Three parts land one after the other, out of order in time; the stream stops after each."""
    feed = spark.read.parquet(f"{odd_dir}/size_feed.parquet")
    base = new_work_path(spark, "stream")
    for i in range(3):
        feed.filter(f"pmod(xxhash64(ProductUrlId, fetched_at), 3) = {i}").write.mode("append").parquet(f"{base}/in")
        feed_stream.start_feed_stream(spark, f"{base}/in", f"{base}/clean", f"{base}/ck", buckets=4).awaitTermination()
        feed_stream.start_quarantine_stream(spark, f"{base}/in", f"{base}/bad", f"{base}/ck-bad").awaitTermination()
    current = feedops.normalize_feed(
        feedops.validate_feed(feedops.current_feed(feed)), keep_fetched_at=True)
    assert_same_rows(rows_of_spark(feed_stream.read_clean(spark, f"{base}/clean")),
                     rows_of_spark(current.select(*feed_stream.CLEAN.names)))
    assert spark.read.parquet(f"{base}/bad").count() == feedops.quarantine_feed(feed).count()


def test_the_feed_stream_keeps_no_state(spark, odd_dir):
    """The clean table itself says which fetch of a variant is the latest."""
    base = new_work_path(spark, "stream")
    spark.read.parquet(f"{odd_dir}/size_feed.parquet").write.parquet(f"{base}/in")
    query = feed_stream.start_feed_stream(spark, f"{base}/in", f"{base}/clean", f"{base}/ck", buckets=4)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]

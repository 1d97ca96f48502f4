import os
import uuid
from fitweave.sources.json_feed import read_json_feed, write_json_arrays
from tests.conftest import assert_same_rows, check_against_sql, rows_of_spark


def test_json_arrays_have_a_size_limit(spark, tmp_path):
    rows = [(i, "é" * (i % 90)) for i in range(3_000)] + [(3_000, "x" * 9_000)]
    df = spark.createDataFrame(rows, "id long, text string")
    write_json_arrays(df.coalesce(1), str(tmp_path / "feed"), max_bytes=5_000)
    sizes = sorted(os.path.getsize(f) for f in (tmp_path / "feed").glob("part-*"))
    assert len(sizes) > 50 and sizes[-2] <= 5_001 and sizes[-1] > 9_000
    assert_same_rows(rows_of_spark(read_json_feed(spark, str(tmp_path / "feed"), df.schema)), rows)
    write_json_arrays(df.limit(0), str(tmp_path / "none"))
    assert read_json_feed(spark, str(tmp_path / "none"), df.schema).count() == 0


def test_json_arrays_can_be_compressed(spark, tmp_path):
    rows = [(i, "é, \"quoted\" and padded ") for i in range(2_000)]
    df = spark.createDataFrame(rows, "id long, text string")
    for kind in ("none", "gzip"):
        write_json_arrays(df.coalesce(1), str(tmp_path / kind), compression=kind)
        assert_same_rows(rows_of_spark(read_json_feed(spark, str(tmp_path / kind), df.schema)), rows)
    plain, packed = (sum(os.path.getsize(f) for f in (tmp_path / k).glob("part-*")) for k in ("none", "gzip"))
    assert packed < plain / 5

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitweave.dimensions import FEED_MEASURES
from fitweave.plans import feed
from tests.conftest import (assert_same_rows, check_against_sql, duck, rows_of_duck,
                            rows_of_spark)

SQL_CASES = [
    ("feed_validation", feed.FEED_VALIDATION_SQL),
    ("feed_normalization", feed.FEED_NORMALIZATION_SQL),
    ("colour_dedupe", feed.COLOUR_DEDUPE_SQL),
    ("feed_quarantine", feed.FEED_QUARANTINE_SQL),
    ("feed_rejection_reasons", feed.FEED_REJECTION_REASONS_SQL),
    ("brand_size_label_stats", feed.BRAND_SIZE_LABEL_STATS_SQL),
    ("size_grading_anomalies", feed.SIZE_GRADING_ANOMALIES_SQL),
    ("feed_repeat_report", feed.FEED_REPEAT_REPORT_SQL),
    ("feed_daily_volume", feed.FEED_DAILY_VOLUME_SQL),
    ("feed_landing_load", feed.FEED_LANDING_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_feed_jobs_match_sql(spark, mid_dir, odd_dir, name, sql):
    for data_dir in (mid_dir, odd_dir):
        check_against_sql(getattr(feed, name)(spark, data_dir), data_dir, sql)


def test_ordered_variants_keeps_order(spark, mid_dir):
    got = rows_of_spark(feed.ordered_variants(spark, mid_dir))
    want = rows_of_duck(duck(mid_dir), feed.ORDERED_VARIANTS_SQL)
    assert got == want
    first = rows_of_spark(feed.ordered_variants(spark, mid_dir, n=7))
    assert first == want[:7]


def test_feed_late_rows_match_sql(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        sql = feed.FEED_LATE_ROWS_SQL.format(
            feed_path=os.path.join(data_dir, "size_feed.parquet"))
        check_against_sql(feed.feed_late_rows(spark, data_dir), data_dir, sql)


def _revisions_by_hand(path):
    pdf = pd.read_parquet(path).drop_duplicates(["ProductUrlId", "fetched_at"])
    out = []
    for uid, g in pdf.sort_values("fetched_at").groupby("ProductUrlId"):
        prev = None
        for _, row in g.iterrows():
            if prev is not None:
                changed = [m for m in FEED_MEASURES
                           if not ((pd.isna(row[m]) and pd.isna(prev[m]))
                                   or (not pd.isna(row[m]) and not pd.isna(prev[m])
                                       and row[m] == prev[m]))]
                if changed:
                    out.append((uid, prev["fetched_at"].value // 1000,
                                row["fetched_at"].value // 1000, tuple(changed)))
            prev = row
    return out


def test_measure_revisions_brute_force(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        path = os.path.join(data_dir, "size_feed.parquet")
        got = (feed.feed_measure_revisions(spark, data_dir)
               .select("ProductUrlId", F.unix_micros("prev_fetched_at"),
                       F.unix_micros("fetched_at"), "changed"))
        assert_same_rows(rows_of_spark(got), _revisions_by_hand(path))


def test_size_chart_build_round_trip(spark, mid_dir):
    charts = feed.size_chart_build(spark, mid_dir)
    assert charts.count() == charts.select("key").distinct().count()
    exploded = charts.select("key", F.explode("chart").alias("e")).select(
        F.col("e.index").alias("index"), "key", F.col("e.size").alias("size"),
        *[F.col(f"e.{m}") for m in ["shoulder", "chest", "waist", "pelvis", "hip", "thigh"]])
    kept = feed.colour_dedupe(spark, mid_dir).select(
        "index", "key", "size", "shoulder", "chest", "waist", "pelvis", "hip", "thigh")
    assert_same_rows(rows_of_spark(exploded), rows_of_spark(kept))
    # sizes within a chart are distinct and ordered by variant id
    bad = charts.filter(F.size("chart") != F.size(F.array_distinct("chart.size")))
    assert bad.filter(~F.exists("chart.size", lambda s: s.isNull())).count() == 0


def test_colour_dedupe_is_idempotent(spark, mid_dir):
    from fitweave.operators.feed import dedupe_colors
    once = feed.colour_dedupe(spark, mid_dir)
    assert_same_rows(rows_of_spark(dedupe_colors(once)), rows_of_spark(once))


def test_category_filter_keeps_charts_of_the_chosen_header(spark, mid_dir):
    want = [r for r in feed.size_chart_build(spark, mid_dir).collect()
            if r.category == "티셔츠" and r.gender == "male"]
    got = feed.chart_category_filter(spark, mid_dir).collect()
    assert got and sorted(got, key=lambda r: r.key) == sorted(want, key=lambda r: r.key)

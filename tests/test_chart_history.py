"""Charts as of a past time, against charts rebuilt for each time."""

import re
from collections import defaultdict

import pytest

from fitweave.operators.chart_history import chart_history, current_charts
from fitweave.plans import feed, shoppers
from fitweave.plans.common import charts_from_dir
from tests.conftest import _norm, assert_same_rows, check_against_sql, duck, rows_of_duck, rows_of_spark


def rebuilt_spans(data_dir):
    """(key, valid_from, valid_to, header, chart), by comparing the charts rebuilt after each fetch."""
    charts = defaultdict(lambda: defaultdict(list))
    for key, at, index, *entry in rows_of_duck(duck(data_dir), feed.SIZE_CHARTS_AT_FETCHES_SQL):
        entries = charts[key][at]
        if index is not None:
            entries.append((index, *entry))
    found = []
    for key, at_times in charts.items():
        before = None
        for at in sorted(at_times):
            entries = sorted(at_times[at], key=lambda e: e[0])
            chart = (entries[0][-4:], tuple(e[:-4] for e in entries)) if entries else None
            if chart != before:
                if before:
                    found[-1][2] = at
                if chart:
                    found.append([key, at, None, *chart])
            before = chart
    return [tuple(f) for f in found]


@pytest.mark.parametrize("block_days", [30, 1])
def test_history_equals_charts_rebuilt_at_every_fetch(spark, small_dir, odd_dir, monkeypatch, block_days):
    monkeypatch.setattr("fitweave.operators.chart_history.BLOCK_DAYS", block_days)
    for data_dir in (small_dir, odd_dir):
        got = [(_norm(r.key), _norm(r.valid_from), _norm(r.valid_to), _norm((r.brand, r.gender, r.category, r.name)),
                _norm(r.chart)) for r in feed.size_chart_history(spark, data_dir).collect()]
        want = rebuilt_spans(data_dir)
        assert_same_rows(got, want)
        assert len(want) > len({w[0] for w in want})


def test_charts_that_still_hold_are_the_present_ones(spark, mid_dir):
    history = chart_history(spark.read.parquet(f"{mid_dir}/size_feed.parquet"))
    assert_same_rows(rows_of_spark(current_charts(history)), rows_of_spark(charts_from_dir(spark, mid_dir)))


def test_corrections_equal_advice_on_rebuilt_charts(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        assert check_against_sql(shoppers.advice_corrections(spark, data_dir), data_dir,
                                 shoppers.ADVICE_CORRECTIONS_SQL) > 0


def test_the_feed_is_read_once_for_a_history(spark, small_dir):
    """Variant versions are stored, so that later steps don't sort the raw feed again."""
    history = feed.size_chart_history(spark, small_dir)
    assert history.inputFiles() and not [f for f in history.inputFiles() if "size_feed" in f]


def test_charts_are_grouped_where_their_versions_are(spark, small_dir, capsys, monkeypatch):
    """Versions matched with each change aren't shuffled once more to group them into charts."""
    monkeypatch.setattr("fitweave.operators.chart_history.VERSIONS", 100, raising=False)
    feed.size_chart_history(spark, small_dir).explain()
    shuffled_by = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert any("block#" in columns for columns in shuffled_by)
    # Only the distinct times of change are dealt out by product and time.
    assert len([c for c in shuffled_by if re.search(r"key#\d+L, at#\d+, \d+$", c)]) == 1

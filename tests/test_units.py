"""Hand-built cases for the rules that are easy to get wrong."""

import datetime

from pyspark.sql import functions as F

from fitweave.dimensions import FEED_COLUMNS, FEED_MEASURES
from fitweave.functions.numbers import is_decimal_text
from fitweave.functions.text import strip_ws, title_suffix_label
from fitweave.operators import feed as feedops
from fitweave.operators import fit as fitops
from fitweave.operators.charts import size_charts
from fitweave.functions.material import material_code, outer_shares
from fitweave.schemas import FEED

T0 = datetime.datetime(2026, 1, 1, 0, 0, 0)


def _feed_row(url, product, size, color, measures, name="tee", gender="male",
              category="티셔츠", fetched=T0):
    m = dict(zip(FEED_MEASURES, [None] * len(FEED_MEASURES)))
    m.update(measures)
    values = {"ProductUrlId": url, "ProductId": product, "name": name, "gender": gender,
              "category": category, "size": size, "brand": " Brand ", "color": color,
              **m, "fetched_at": fetched}
    return tuple(values[c] for c in FEED_COLUMNS)


def _base(sw="0", cw="0", cr="0", ww="0", wr="0", pr="0", hw="0", hr="0", tw="0", tr="0"):
    return {"shoulderWidth": sw, "chestWidth": cw, "chestRound": cr, "waistWidth": ww,
            "waistRound": wr, "pelvisRound": pr, "hipWidth": hw, "hipRound": hr,
            "thighWidth": tw, "thighRound": tr}


def test_decimal_text_rules(spark):
    # made-up measure texts: padded, signed, exponent, and the rejected forms
    cases = [("45", True), (" 45.5　", True), ("\t-3", True), ("1e2", True),
             ("+0.5E-1", True), ("NaN", False), ("Infinity", False), ("1d", False),
             ("0x1p3", False), ("1,5", False), ("45cm", False), ("", False),
             ("n/a", False), ("-", False), ("１２", False), ("1e999", False), (None, False)]
    df = spark.createDataFrame(cases, "v string, ok boolean")
    got = df.select(is_decimal_text("v").alias("g"), "ok").collect()
    assert [r.g for r in got] == [r.ok for r in got]


def test_strip_ws_unicode(spark):
    # made-up padded labels with tab, no-break and ideographic spaces
    df = spark.createDataFrame([("  L\t",), ("　티셔츠",), ("a b",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["L", "티셔츠", "a b", None]


def test_title_suffix_examples(spark):
    df = spark.createDataFrame([("slim fit tee",), ("tee",), ("slim tee ",), ("a  b",)], "t string")
    got = [r[0] for r in df.select(title_suffix_label("t")).collect()]
    assert got == ["fit tee", "null", "tee ", " b"]


def test_rejection_reason_order(spark):
    rows = [
        _feed_row(1, 10, "95", "black", _base(sw="n/a"), name=None),
        _feed_row(2, 10, "95", "black", _base(sw="n/a"), gender=" male"),
        _feed_row(3, 10, "95", "black", _base(cw="1,5", tr="x")),
        _feed_row(4, 10, "95", "black", _base()),
    ]
    df = spark.createDataFrame(rows, FEED)
    got = {r.ProductUrlId: (r.reason, r.bad_column)
           for r in feedops.quarantine_feed(df).collect()}
    assert got == {1: ("null_name", None), 2: ("bad_gender", None),
                   3: ("bad_measure", "chestWidth")}


def test_hand_worked_residuals(spark):
    """Product 10: sizes 95 (two colours) and 100; row 4 fails validation."""
    rows = [
        _feed_row(1, 10, "95", "black", _base(sw="43", cw="50", cr="999", pr="96")),
        _feed_row(2, 10, "95 ", "white", _base(sw="44", cw="51", pr="96")),
        _feed_row(3, 10, "100", "black", _base(sw="45", cr="106", ww="48", pr="100")),
        _feed_row(4, 10, "110", "black", _base(sw="n/a", cw="56")),
    ]
    panel = spark.createDataFrame([
        (1, "m", 30, "95", 84.0, 94.0, 80.0, 90.0, None, None, None, None, None),
        (2, "m", 30, "100", 88.0, 100.0, 84.0, 92.0, None, None, None, None, None),
        (3, "f", 30, "95", 76.0, 86.0, 68.0, 88.0, None, None, None, None, None),
        (4, "m", 30, "110", 94.0, 108.0, 92.0, 98.0, None, None, None, None, None),
    ], "user_id long, sex string, age int, top_size string, shoulder double, chest double, "
       "waist double, pelvis double, hip double, thigh double, arm double, leg double, "
       "calf double")
    charts = size_charts(feedops.clean_variants(spark.createDataFrame(rows, FEED)))
    res = fitops.fit_residuals(fitops.match_worn_size(charts, panel)).orderBy("user_id")
    got = [(r.user_id, r.size, r.shoulder, r.chest, r.waist, r.pelvis, r.hip, r.thigh)
           for r in res.collect()]
    # hip and thigh are unmeasured (0); the pelvis uses the garment waist at 100
    assert got == [(1, "95", 2.0, 6.0, 0.0, 6.0, 0.0, 0.0),
                   (2, "100", 2.0, 6.0, 12.0, 4.0, 0.0, 0.0)]


def test_latest_fetch_wins_and_late_rows_do_not(spark):
    later = T0 + datetime.timedelta(days=3)
    rows = [
        _feed_row(1, 10, "95", "black", _base(sw="40"), fetched=later),
        _feed_row(1, 10, "95", "black", _base(sw="41"), fetched=T0),   # arrives late
        _feed_row(1, 10, "95", "black", _base(sw="40"), fetched=later),  # repeat
    ]
    cur = feedops.current_feed(spark.createDataFrame(rows, FEED)).collect()
    assert len(cur) == 1 and cur[0].shoulderWidth == "40"


def test_dedupe_groups_null_sizes(spark):
    rows = [_feed_row(5, 10, None, "black", _base(sw="40")),
            _feed_row(3, 10, None, "white", _base(sw="41")),
            _feed_row(4, 10, "M", "black", _base(sw="42"))]
    kept = feedops.clean_variants(spark.createDataFrame(rows, FEED))
    assert sorted(r["index"] for r in kept.collect()) == [3, 4]


def test_json_cells_are_parsed_strictly(spark):
    """Made-up material texts; only the first three are single JSON objects."""
    texts = ['{"겉감": {"면/코튼": 60}}', ' {"겉감": {"면/코튼": "60.5"}} ', '{"겉감": {"면/코튼": "60d", "실크": true}}',
             "{'겉감': {}}", '{"겉감": {}} xyz', '{"겉감": {}}] x', '{"겉감": {}},{"b": 2}', "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_id int, t string")
    got = [tuple(r) for r in rows.select(
        material_code("t"), F.transform(outer_shares("t"), lambda x: x["share"])).collect()]
    assert [c is not None for c, _ in got] == [True] * 3 + [False] * 7
    assert [s for _, s in got[:3]] == [[60.0], [60.5], []]


def test_no_python_udf_or_cartesian_in_headline_plans(spark, small_dir):
    from fitweave.plans import feed, fit, shoppers
    for df in [fit.tee_fit_residuals(spark, small_dir), fit.ease_learning(spark, small_dir),
               feed.colour_dedupe(spark, small_dir),
               shoppers.size_recommendation(spark, small_dir)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan

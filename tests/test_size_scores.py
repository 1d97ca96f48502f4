"""Counting best sizes in blocks gives what scoring every pair on its own gives."""

from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES
from fitweave.operators import size_scores
from fitweave.operators.recommend import best_in_chart

CHART = f"array<struct<index bigint, size string, {', '.join(f'{n} double' for n in BASE_NAMES)}>>"


def _charts(spark):
    # Made-up garments: some sizes measure alike (ties), some lack measures, some charts have one size.
    rows = []
    for key in range(40):
        sizes = [(key * 10 + i, size, *(0.0 if (key + i + d) % 7 == 0 else 40.0 + d + (i // 2) * (key % 5)
                                        for d in range(6))) for i, size in enumerate("SMLX"[:1 + key % 4])]
        rows.append((key, None if key % 3 == 0 else "top", "male" if key % 2 else "female", sizes))
    rows.append((99, "top", "male", [(990, None, *[50.0] * 6), (991, "M", *[0.0] * 6)]))
    return spark.createDataFrame(rows, f"key bigint, category string, gender string, chart {CHART}")


def _wearers(spark):
    rows = [(category, gender, worn, *(None if (w + d) % 5 == 0 else 38.0 + w % 9 + d for d in range(6)),
             *(None if d == 4 else 1.5 * d for d in range(6)))
            for category in (None, "top") for gender in ("male", "female")
            for w, worn in enumerate(["S", "M", "L", "X", None, "none"] * 5)]
    numbers = ", ".join(f"{p}_{n} double" for p in "ue" for n in BASE_NAMES)
    return spark.createDataFrame(rows, f"category string, gender string, worn string, {numbers}")


def test_blocks_count_what_single_pairs_give(spark, monkeypatch):
    charts, wearers = _charts(spark), _wearers(spark)
    pairs = (charts.withColumn("worn", F.explode("chart.size")).alias("c").join(
        wearers.alias("w"), F.expr("c.category <=> w.category and c.gender = w.gender and c.worn = w.worn"))
        .select("c.category", "c.gender", "c.worn", best_in_chart(BASE_NAMES).alias("best")))
    want = {(r.category, r.gender, r.pairs, r.hits) for r in pairs.groupBy("category", "gender").agg(
        F.count("best").alias("pairs"), F.count_if(F.col("best.size") == F.col("worn")).alias("hits")).collect()}
    assert len(want) == 4 and all(0 < hits < pairs for *_, pairs, hits in want)
    for charts_in_block, wearers_in_block in ((20_000, 20_000), (7, 20_000), (20_000, 30), (7, 30)):
        monkeypatch.setattr(size_scores, "CHARTS", charts_in_block)
        monkeypatch.setattr(size_scores, "WEARERS", wearers_in_block)
        got = size_scores.count_best_sizes(charts, wearers).collect()
        assert {(r.category, r.gender, r.pairs, r.hits) for r in got} == want

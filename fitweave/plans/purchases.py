"""Purchase jobs: how good size advice is, and advice and fit learned from purchases.

Each job takes a session and a folder holding ``purchases`` or ``panel_purchases``
and the tables that size advice needs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave.operators import purchases as ops
from fitweave.operators.feed_audit import utc_day
from fitweave.plans.common import charts_from_dir, write_and_read
from fitweave.plans.shoppers import (ADVICE_CTES, ALL_DIMS, EASE_CTES, charts_and_ease, mean_sq_sql,
                                     score_sql, size_advice)
from fitweave.plans.sql_parts import CHART_CTES, strip
from fitweave.session import new_work_path
from fitweave.sources.tables import read_table

PREDICT_FROM = datetime.date(2026, 5, 1)


def advice_purchase_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the advised size is the one the shopper bought and kept."""
    advice = size_advice(spark, data_dir, *charts_and_ease(spark, data_dir))
    return ops.advice_accuracy(read_table(spark, data_dir, "purchases"), advice)


def advice_kept_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice and the usual size, each compared with the sizes panel wearers kept."""
    return ops.kept_accuracy(read_table(spark, data_dir, "panel_purchases"),
                             read_table(spark, data_dir, "fit_panel"), *charts_and_ease(spark, data_dir))


def collaborative_size_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes kept by people who kept the same garments, else advice from body measures."""
    charts, ease = charts_and_ease(spark, data_dir)
    peers = write_and_read(ops.peer_sizes(read_table(spark, data_dir, "size_requests"),
                                          read_table(spark, data_dir, "purchases"), charts), "peer_sizes")
    return ops.collaborative_advice(peers, size_advice(spark, data_dir, charts, ease))


def purchase_fit_model(spark: SparkSession, data_dir: str,
                       predict_from: datetime.date = PREDICT_FROM) -> DataFrame:
    """Chance that a bought size is too small, fits or is too big, learned from earlier purchases."""
    charts = charts_from_dir(spark, data_dir)
    room = write_and_read(ops.purchase_room(read_table(spark, data_dir, "purchases"),
                                            read_table(spark, data_dir, "shopper_sizes"), charts), "room")
    later = utc_day("bought_at") >= F.lit(predict_from)
    folder = new_work_path(spark, "fit_model")
    ops.train_fit_model(room.filter(~later), folder)
    return ops.predict_fit(room.filter(later), folder)


# --- reference SQL (DuckDB) -------------------------------------------------

ADVICE_PURCHASE_ACCURACY_SQL = f"""
WITH {ADVICE_CTES},
bought AS (SELECT DISTINCT purchase_id, user_id, key, {strip('size')} AS bought, returned_at FROM purchases)
SELECT h.h_category AS category, h.h_gender AS gender, count(*) AS purchases,
       count(*) FILTER (WHERE bought = size) AS followed,
       count(*) FILTER (WHERE returned_at IS NULL) AS kept,
       count(*) FILTER (WHERE bought = size AND returned_at IS NULL) AS hits,
       count(*) FILTER (WHERE bought = size AND returned_at IS NULL)
         / nullif(count(*) FILTER (WHERE returned_at IS NULL), 0) AS hit_rate
FROM bought JOIN recs USING (user_id, key) JOIN head h USING (key) GROUP BY ALL
"""

ADVICE_KEPT_ACCURACY_SQL = f"""
WITH {CHART_CTES}, {EASE_CTES},
kept_sizes AS (SELECT purchase_id, key, user_id, {strip('size')} AS bought
               FROM panel_purchases WHERE returned_at IS NULL),
cand AS (SELECT k.purchase_id, k.bought, u.top_size, c.h_category, c.h_gender, c."index", c.size,
                {score_sql(ALL_DIMS, {d: f"u.{d}" for d in ALL_DIMS})}
         FROM kept_sizes k JOIN fit_panel u USING (user_id) JOIN entries c ON c.key = k.key
         WHERE EXISTS (FROM kept e WHERE e.key = k.key AND e.size = k.bought)),
scored AS (SELECT *, {mean_sq_sql(ALL_DIMS)} AS score FROM cand),
advised AS (SELECT * FROM scored WHERE score IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY score, "index") = 1)
SELECT h_category AS category, h_gender AS gender, count(*) AS kept,
       count(*) FILTER (WHERE size = bought) AS advised_hits,
       count(*) FILTER (WHERE top_size = bought) AS usual_hits,
       count(*) FILTER (WHERE size = bought) / count(*) AS advised_rate,
       count(*) FILTER (WHERE top_size = bought) / count(*) AS usual_rate
FROM advised GROUP BY ALL
"""

COLLABORATIVE_SIZE_ADVICE_SQL = f"""
WITH {ADVICE_CTES},
k AS (SELECT DISTINCT user_id, key, {strip('size')} AS size FROM purchases
      WHERE returned_at IS NULL AND size IS NOT NULL),
votes AS (SELECT r.user_id, r.key, peer.size, count(*) AS votes
          FROM req r JOIN k mine ON mine.user_id = r.user_id AND mine.key <> r.key
          JOIN k theirs ON theirs.key = mine.key AND theirs.size = mine.size AND theirs.user_id <> r.user_id
          JOIN k peer ON peer.user_id = theirs.user_id AND peer.key = r.key GROUP BY ALL),
history AS (SELECT v.user_id, v.key, v.size, v.votes
            FROM votes v JOIN entries e ON e.key = v.key AND e.size = v.size
            QUALIFY row_number() OVER (PARTITION BY v.user_id, v.key ORDER BY v.votes DESC, e."index") = 1)
SELECT user_id, key, size, votes, 'history' AS source FROM history
UNION ALL
SELECT user_id, key, size, 0, 'body' FROM recs ANTI JOIN history USING (user_id, key)
"""

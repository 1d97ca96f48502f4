"""Shopper, request and recommendation jobs.

Each job takes a session and a folder holding ``shoppers``,
``shopper_sizes``, ``size_requests`` and (for categories and charts)
``size_feed`` and ``fit_panel``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitweave.operators import fit as fitops
from fitweave.operators import recommend as rec
from fitweave.operators import requests as reqops
from fitweave.operators import shoppers as shopops
from fitweave.operators.chart_history import chart_history, current_charts
from fitweave.plans.common import charts_from_dir, feed, write_and_read
from fitweave.plans.sql_parts import CHART_CTES, CHARTS_AT_CTES, GENDER_PAIRS, long_residuals_sql, strip
from fitweave.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def adult_body_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body measures of shoppers aged 19 to 59, one row per size row."""
    return shopops.adult_body_sizes(_t(spark, data_dir, "shoppers"),
                                    _t(spark, data_dir, "shopper_sizes"))


def shopper_body_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nonzero body measures per gender and age decade of adults."""
    return shopops.body_profile(_t(spark, data_dir, "shoppers"),
                                _t(spark, data_dir, "shopper_sizes"))


def approx_body_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of body measures per gender."""
    return shopops.body_quantiles(_t(spark, data_dir, "shoppers"),
                                  _t(spark, data_dir, "shopper_sizes"))


def shopper_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with several body rows: how many, how many differ, known."""
    return shopops.size_conflicts(_t(spark, data_dir, "shoppers"),
                                  _t(spark, data_dir, "shopper_sizes"))


def request_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats and unknown shoppers or products among size requests."""
    return reqops.request_integrity(_t(spark, data_dir, "size_requests"),
                                    _t(spark, data_dir, "shoppers"), feed(spark, data_dir))


def request_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests and distinct shoppers per product category."""
    return reqops.daily_counts(_t(spark, data_dir, "size_requests"), feed(spark, data_dir))


def approx_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shoppers per day and category (within 5%)."""
    return reqops.approx_daily_requesters(_t(spark, data_dir, "size_requests"),
                                          feed(spark, data_dir))


def top_requested_products(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The products most shoppers asked size advice for, ranked."""
    return reqops.top_requested(_t(spark, data_dir, "size_requests"), n)


def learned_ease(spark: SparkSession, data_dir: str, charts: DataFrame) -> DataFrame:
    """Ease learned from the fit panel against the given charts."""
    return fitops.learn_ease(charts, _t(spark, data_dir, "fit_panel"))


def charts_and_ease(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Size charts and panel ease, each written once to the shared folder.

    Both feed several branches of the advice jobs; writing them cuts the
    lineage (a lost executor recomputes from the tables, not the raw feed)
    and makes the small ease table cheap to size-check before broadcasting.
    """
    charts = write_and_read(charts_from_dir(spark, data_dir), "size_charts")
    ease = write_and_read(learned_ease(spark, data_dir, charts), "ease")
    return charts, ease


def size_advice(spark: SparkSession, data_dir: str, charts: DataFrame, ease: DataFrame) -> DataFrame:
    """Advice on every distinct request, with the category and gender of its chart."""
    bodies = shopops.mean_bodies(_t(spark, data_dir, "shoppers"),
                                 _t(spark, data_dir, "shopper_sizes"))
    return rec.advise(_t(spark, data_dir, "size_requests"), bodies, charts, ease)


def size_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recommended size per distinct (shopper, product) request."""
    advice = size_advice(spark, data_dir, *charts_and_ease(spark, data_dir))
    return advice.select("user_id", "key", "size", "score")


def advice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that would get another size today, as the product's data changed since."""
    history = write_and_read(chart_history(feed(spark, data_dir)), "chart_history")
    ease = write_and_read(learned_ease(spark, data_dir, current_charts(history)), "ease")
    bodies = shopops.mean_bodies(_t(spark, data_dir, "shoppers"), _t(spark, data_dir, "shopper_sizes"))
    return rec.advice_corrections(_t(spark, data_dir, "size_requests"), bodies, history, ease)


def recommended_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each size label is recommended per category and gender."""
    return rec.size_mix(size_advice(spark, data_dir, *charts_and_ease(spark, data_dir)))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of panel pairs where the advised size is the size worn."""
    charts, ease = charts_and_ease(spark, data_dir)
    return rec.hit_rate(charts, _t(spark, data_dir, "fit_panel"), ease)


def recommendation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same share with each wearer kept out of the ease they are advised with."""
    charts = write_and_read(charts_from_dir(spark, data_dir), "size_charts")
    return rec.holdout_hit_rate(charts, _t(spark, data_dir, "fit_panel"))


# --- reference SQL (DuckDB) -------------------------------------------------

ADULT_BODY_SIZES_SQL = """
SELECT s.key, s.gender, s.age, z.shoulderM, z.chestM, z.waistM, z.hipM, z.thighM
FROM shoppers s JOIN shopper_sizes z ON s.key = z.userKey
WHERE s.age > 18 AND s.age < 60
"""

SHOPPER_BODY_PROFILE_SQL = """
SELECT s.gender, CAST(10 * floor(s.age / 10) AS INTEGER) AS band, count(*) AS rows,
       avg(CASE WHEN shoulderM <> 0 THEN shoulderM END) AS shoulderM,
       avg(CASE WHEN chestM <> 0 THEN chestM END) AS chestM,
       avg(CASE WHEN waistM <> 0 THEN waistM END) AS waistM,
       avg(CASE WHEN hipM <> 0 THEN hipM END) AS hipM,
       avg(CASE WHEN thighM <> 0 THEN thighM END) AS thighM
FROM shoppers s JOIN shopper_sizes z ON s.key = z.userKey
WHERE s.age > 18 AND s.age < 60 GROUP BY ALL
"""

SHOPPER_SIZE_CONFLICTS_SQL = """
SELECT userKey, sum(n) AS rows, count(*) AS distinct_rows,
       bool_or(userKey IN (SELECT key FROM shoppers)) AS known
FROM (SELECT userKey, shoulderM, chestM, waistM, hipM, thighM, count(*) AS n
      FROM shopper_sizes GROUP BY ALL)
GROUP BY userKey HAVING sum(n) >= 2
"""

REQUEST_INTEGRITY_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, key FROM size_requests)
SELECT (SELECT count(*) FROM size_requests) AS rows,
       count(*) AS requests,
       (SELECT count(*) FROM size_requests) - count(*) AS repeats,
       count(*) FILTER (WHERE user_id NOT IN (SELECT key FROM shoppers)) AS unknown_users,
       count(*) FILTER (WHERE key NOT IN (SELECT ProductId FROM size_feed))
         AS unknown_products
FROM r
"""

_PRODUCT_CATEGORY = f"""
pc AS (SELECT ProductId AS key, {strip('category')} AS category
       FROM (SELECT * FROM size_feed QUALIFY row_number() OVER
             (PARTITION BY ProductUrlId ORDER BY fetched_at DESC) = 1)
       QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY ProductUrlId) = 1)"""

REQUEST_DAILY_COUNTS_SQL = f"""
WITH {_PRODUCT_CATEGORY}
SELECT CAST(r.requested_at AS DATE) AS day, pc.category,
       count(DISTINCT r.request_id) AS requests, count(DISTINCT r.user_id) AS shoppers
FROM size_requests r LEFT JOIN pc USING (key) GROUP BY ALL
"""

TOP_REQUESTED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY shoppers DESC, key) AS INTEGER) AS rank, key, shoppers
FROM (SELECT key, count(DISTINCT user_id) AS shoppers FROM size_requests GROUP BY key)
ORDER BY shoppers DESC, key LIMIT 100
"""

EASE_CTES = f"""
{GENDER_PAIRS},
ease AS (SELECT category, gender, dimension, avg(r) AS mean
         FROM {long_residuals_sql()} GROUP BY ALL)"""


def score_sql(dims: list[str], body: dict[str, str], ease_of: str = "") -> str:
    parts = []
    for d in dims:
        if d == "shoulder":
            r = f"CASE WHEN c.shoulder <> 0 THEN 2 * c.shoulder - {body[d]} END"
        elif d == "pelvis":
            r = (f"CASE WHEN c.waist <> 0 THEN c.waist - {body[d]} "
                 f"WHEN c.pelvis <> 0 THEN c.pelvis - {body[d]} END")
        else:
            r = f"CASE WHEN c.{d} <> 0 THEN c.{d} - {body[d]} END"
        parts.append(f"(SELECT mean FROM ease x WHERE x.category IS NOT DISTINCT FROM c.h_category AND "
                     f"x.gender = c.h_gender AND x.dimension = '{d}' {ease_of}) AS e_{d}, "
                     f"{r} AS r_{d}")
    return ", ".join(parts)


def mean_sq_sql(dims: list[str]) -> str:
    terms = [f"CASE WHEN r_{d} IS NOT NULL AND e_{d} IS NOT NULL "
             f"THEN (r_{d} - e_{d}) * (r_{d} - e_{d}) END" for d in dims]
    n = " + ".join(f"CASE WHEN r_{d} IS NOT NULL AND e_{d} IS NOT NULL THEN 1 ELSE 0 END"
                   for d in dims)
    s = " + ".join(f"coalesce({t}, 0)" for t in terms)
    return f"CASE WHEN ({n}) > 0 THEN ({s}) / ({n}) END"


_SHOP_DIMS = ["shoulder", "chest", "waist", "hip", "thigh"]

ADVICE_CTES = f"""
{CHART_CTES}, {EASE_CTES},
body AS (SELECT userKey AS user_id, avg(shoulderM) AS shoulderM, avg(chestM) AS chestM,
                avg(waistM) AS waistM, avg(hipM) AS hipM, avg(thighM) AS thighM
         FROM shopper_sizes WHERE userKey IN (SELECT key FROM shoppers) GROUP BY userKey),
req AS (SELECT DISTINCT user_id, key FROM size_requests),
cand AS (SELECT q.user_id, q.key, c."index", c.size,
                {score_sql(_SHOP_DIMS, {d: f"b.{d}M" for d in _SHOP_DIMS})}
         FROM req q JOIN body b USING (user_id) JOIN entries c ON c.key = q.key),
scored AS (SELECT user_id, key, "index", size, {mean_sq_sql(_SHOP_DIMS)} AS score FROM cand),
recs AS (SELECT user_id, key, size, score FROM scored WHERE score IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY user_id, key ORDER BY score, "index") = 1)"""

SIZE_RECOMMENDATION_SQL = f"WITH {ADVICE_CTES} SELECT * FROM recs"

# Each request is advised anew on the chart built from the rows fetched until then.
ADVICE_CORRECTIONS_SQL = f"""
WITH {ADVICE_CTES},
points AS (SELECT DISTINCT key, requested_at AS known_at FROM size_requests),
{CHARTS_AT_CTES},
asked AS (SELECT DISTINCT request_id, user_id, key, requested_at AS known_at FROM size_requests),
cand_at AS (SELECT q.request_id, q.user_id, q.key, c."index", c.size,
                   {score_sql(_SHOP_DIMS, {d: f"b.{d}M" for d in _SHOP_DIMS})}
            FROM asked q JOIN body b USING (user_id) JOIN entries_at c ON c.key = q.key AND c.known_at = q.known_at),
scored_at AS (SELECT request_id, user_id, key, "index", size, {mean_sq_sql(_SHOP_DIMS)} AS score FROM cand_at),
recs_at AS (SELECT * FROM scored_at WHERE score IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score, "index") = 1)
SELECT t.request_id, t.user_id, t.key, t.size AS advised_then, n.size AS advised_now
FROM recs_at t LEFT JOIN recs n ON n.user_id = t.user_id AND n.key = t.key
WHERE t.size IS DISTINCT FROM n.size
"""

RECOMMENDED_SIZE_MIX_SQL = f"""
WITH {ADVICE_CTES}
SELECT h.h_category AS category, h.h_gender AS gender, recs.size, count(*) AS n
FROM recs JOIN head h USING (key) GROUP BY ALL
"""

ALL_DIMS = ["shoulder", "chest", "waist", "pelvis", "hip", "thigh"]


def _hit_rate_sql(ease: str, ease_of: str = "") -> str:
    return f"""
WITH {CHART_CTES}, {ease},
cand AS (SELECT p.user_id, p.key, p.h_category, p.h_gender, p.size AS worn, c."index",
                c.size, {score_sql(ALL_DIMS, {d: f"p.u_{d}" for d in ALL_DIMS}, ease_of)}
         FROM pairs p JOIN entries c ON c.key = p.key),
scored AS (SELECT *, {mean_sq_sql(ALL_DIMS)} AS score FROM cand),
advised AS (SELECT user_id, key, h_category, h_gender, worn, size
            FROM scored WHERE score IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY user_id, key ORDER BY score, "index") = 1)
SELECT h_category AS category, h_gender AS gender, count(*) AS pairs,
       count(*) FILTER (WHERE size = worn) AS hits,
       count(*) FILTER (WHERE size = worn) / count(*) AS hit_rate
FROM advised GROUP BY ALL
"""


RECOMMENDATION_HIT_RATE_SQL = _hit_rate_sql(EASE_CTES)

RECOMMENDATION_HOLDOUT_SQL = _hit_rate_sql(f"""
{GENDER_PAIRS},
own AS (SELECT user_id, category, gender, dimension, count(*) AS n, sum(r) AS s
        FROM {long_residuals_sql()} GROUP BY ALL),
total AS (SELECT category, gender, dimension, sum(n) AS n, sum(s) AS s FROM own GROUP BY ALL),
ease AS (SELECT u.user_id, t.category, t.gender, t.dimension,
                (t.s - coalesce(o.s, 0)) / (t.n - coalesce(o.n, 0)) AS mean
         FROM total t CROSS JOIN fit_panel u
         LEFT JOIN own o ON o.user_id = u.user_id AND o.category IS NOT DISTINCT FROM t.category
                        AND o.gender = t.gender AND o.dimension = t.dimension
         WHERE t.n > coalesce(o.n, 0))""", "AND x.user_id = p.user_id")

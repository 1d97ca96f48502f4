"""Fit jobs: residuals of garments against the fit panel, and what they teach.

Each job takes a session and a folder of parquet tables and returns a
DataFrame.  ``tee_fit_residuals`` is the flagship: how much room each men's
T-shirt leaves each male panel wearer in the size that wearer usually wears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitweave.dimensions import BASE_NAMES
from fitweave.operators import fit as fitops
from fitweave.operators.pipelines import fit_pipeline, monthly_ease
from fitweave.plans.common import charts_from_dir
from fitweave.plans.sql_parts import (CHART_CTES, GENDER_PAIRS, chart_ctes,
                                      long_residuals_sql, residual_sql)
from fitweave.sources.tables import read_table

TEE = "티셔츠"  # the T-shirt category


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_panel")


def tee_fit_residuals(spark: SparkSession, data_dir: str,
                      categories: list[str] | None = None,
                      genders: list[str] | None = None, sex: str = "m") -> DataFrame:
    """Residuals of the chosen charts (men's T-shirts) against wearers of ``sex``.

    Charts are filtered on their first-row category and gender after they are
    built, then paired with wearers by their usual size.
    """
    return fit_pipeline(read_table(spark, data_dir, "size_feed"), _panel(spark, data_dir),
                        categories or [TEE], genders or ["male"], sex)


def all_fit_residuals(spark: SparkSession, data_dir: str, sex: str = "m") -> DataFrame:
    """Residuals of every product against every wearer of ``sex``."""
    matches = fitops.match_worn_size(charts_from_dir(spark, data_dir),
                                     _panel(spark, data_dir), sex=sex)
    return fitops.fit_residuals(matches)


def extended_fit_residuals(spark: SparkSession, data_dir: str, sex: str = "m") -> DataFrame:
    """Nine-dimension residuals: the six base ones plus arm, leg and calf."""
    charts = charts_from_dir(spark, data_dir, extended=True)
    matches = fitops.match_worn_size(charts, _panel(spark, data_dir), sex=sex,
                                     extended=True)
    return fitops.fit_residuals(matches, extended=True)


def worn_size_matches(spark: SparkSession, data_dir: str, sex: str = "m",
                      size_col: str = "top_size") -> DataFrame:
    """Chart and wearer pairs with the 1-based chart position of the worn size."""
    matches = fitops.match_worn_size(charts_from_dir(spark, data_dir),
                                     _panel(spark, data_dir), sex=sex, size_col=size_col)
    return matches.select("key", "user_id", "size", "pos")


def _gender_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitops.match_by_gender(charts_from_dir(spark, data_dir),
                                  _panel(spark, data_dir))


def ease_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ease (count, mean, sd of residuals) per category, gender, dimension."""
    return fitops.learn_ease(charts_from_dir(spark, data_dir), _panel(spark, data_dir))


def ease_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ease per month of fetching, to see whether brands change their cut."""
    return monthly_ease(read_table(spark, data_dir, "size_feed"), _panel(spark, data_dir))


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals in 5 cm bins per category, gender and dimension."""
    return fitops.residual_histograms(_gender_pairs(spark, data_dir))


def wearer_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel wearer: fitting products and mean room per dimension."""
    return fitops.wearer_fit_summary(charts_from_dir(spark, data_dir), _panel(spark, data_dir))


def product_fit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart entry: panel wearers of the matching sex who wear that size."""
    return fitops.product_fit_coverage(charts_from_dir(spark, data_dir),
                                       _panel(spark, data_dir))


# --- reference SQL (DuckDB) -------------------------------------------------

TEE_FIT_RESIDUALS_SQL = f"""
WITH {CHART_CTES}
SELECT u.user_id, e.key, e.h_name AS name, e.h_gender AS gender, e.size,
       {residual_sql()}
FROM entries e JOIN fit_panel u ON u.top_size = e.size AND u.sex = 'm'
WHERE e.h_category = '티셔츠' AND e.h_gender = 'male'
"""

ALL_FIT_RESIDUALS_SQL = f"""
WITH {CHART_CTES}
SELECT u.user_id, e.key, e.h_name AS name, e.h_gender AS gender, e.size,
       {residual_sql()}
FROM entries e JOIN fit_panel u ON u.top_size = e.size AND u.sex = 'm'
"""

EXTENDED_FIT_RESIDUALS_SQL = f"""
WITH {chart_ctes(extended=True)}
SELECT u.user_id, e.key, e.h_name AS name, e.h_gender AS gender, e.size,
       {residual_sql()},
       CASE WHEN e.arm <> 0 THEN e.arm - u.arm ELSE 0.0 END AS arm,
       CASE WHEN e.leg <> 0 THEN e.leg - u.leg ELSE 0.0 END AS leg,
       CASE WHEN e.calf <> 0 THEN e.calf - u.calf ELSE 0.0 END AS calf
FROM entries e JOIN fit_panel u ON u.top_size = e.size AND u.sex = 'm'
"""

WORN_SIZE_MATCHES_SQL = f"""
WITH {CHART_CTES}
SELECT e.key, u.user_id, e.size, e.pos
FROM entries e JOIN fit_panel u ON u.top_size = e.size AND u.sex = 'm'
"""

EASE_LEARNING_SQL = f"""
WITH {CHART_CTES}, {GENDER_PAIRS}
SELECT category, gender, dimension, count(*) AS n, avg(r) AS mean,
       stddev_samp(r) AS sd
FROM {long_residuals_sql()} GROUP BY ALL
"""

RESIDUAL_HISTOGRAMS_SQL = f"""
WITH {CHART_CTES}, {GENDER_PAIRS}
SELECT category, gender, dimension, CAST(5 * floor(r / 5) AS DOUBLE) AS bin,
       count(*) AS n
FROM {long_residuals_sql()} GROUP BY ALL
"""

WEARER_FIT_SUMMARY_SQL = f"""
WITH {CHART_CTES}, {GENDER_PAIRS},
res AS (SELECT user_id, key, {residual_sql(True, e='pairs', u='pu')}
        FROM pairs JOIN (SELECT user_id AS uid, shoulder, chest, waist, pelvis, hip, thigh
                         FROM fit_panel) pu ON pu.uid = pairs.user_id)
SELECT user_id, count(key) AS products,
       {", ".join(f"avg({n}) AS mean_{n}" for n in BASE_NAMES)}
FROM res GROUP BY user_id
"""

PRODUCT_FIT_COVERAGE_SQL = f"""
WITH {CHART_CTES}
SELECT e.key, e.size, count(u.user_id) AS wearers
FROM entries e LEFT JOIN fit_panel u
  ON u.top_size = e.size
 AND u.sex = CASE e.h_gender WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' END
GROUP BY e.key, e.size, e."index"
"""


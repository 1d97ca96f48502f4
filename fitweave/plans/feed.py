"""Feed jobs: validation, normalisation, charts, quarantine and audits.

Each job takes a session and a folder of parquet tables (``size_feed`` and
friends) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave import schemas
from fitweave.operators import feed as feedops
from fitweave.operators import feed_audit
from fitweave.operators import charts as chartops
from fitweave.operators.chart_history import chart_history
from fitweave.plans.common import charts_from_dir, feed, write_and_read
from fitweave.plans.sql_parts import CHART_CTES, CHARTS_AT_CTES, NORMALISED, VALID_ROW, is_num, strip
from fitweave.dimensions import FEED_BASE_MEASURES
from fitweave.functions.text import strip_ws
from fitweave.session import new_work_path
from fitweave.sources.tables import table_path, with_file_order

TEE = "티셔츠"  # the T-shirt category

LANDED_COLUMNS = ["index", "key", "name", "gender", "category", "size", "brand",
                  "shoulder", "chest", "waist", "pelvis", "hip", "thigh", "fetched_at"]


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows that pass validation, unchanged, repeats kept."""
    return feedops.validate_feed(feed(spark, data_dir))


def feed_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows as variants with six numeric measures."""
    return feedops.normalize_feed(feedops.validate_feed(feed(spark, data_dir)))


def colour_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid variants, one per product and size."""
    return feedops.clean_variants(feed(spark, data_dir))


def ordered_variants(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    """Deduplicated variants in product, variant order; first ``n`` if n > 0."""
    return feedops.ordered_variants(feedops.clean_variants(feed(spark, data_dir)), n)


def size_chart_build(spark: SparkSession, data_dir: str,
                     target: str | None = None) -> DataFrame:
    """Build the size charts, write them as a table and return the table."""
    return write_and_read(charts_from_dir(spark, data_dir), "size_charts", target)


def chart_category_filter(spark: SparkSession, data_dir: str,
                          categories: list[str] | None = None,
                          genders: list[str] | None = None) -> DataFrame:
    """Charts of the chosen categories and genders (men's T-shirts by default)."""
    return chartops.filter_category(charts_from_dir(spark, data_dir),
                           categories or [TEE], genders or ["male"])


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing raw row with its reason and first bad measure column."""
    return feedops.quarantine_feed(feed(spark, data_dir))


def feed_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing raw rows counted per stripped brand and reason."""
    q = feedops.feed_rejections(feed(spark, data_dir)).select(
        strip_ws("brand").alias("brand"), "reason")
    return (q.filter(F.col("reason").isNotNull())
            .groupBy("brand", "reason").agg(F.count("*").alias("rows")))


def size_grading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart steps where a garment measure shrinks from one size to the next."""
    return chartops.grading_anomalies(charts_from_dir(spark, data_dir))


def brand_size_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chest per brand, category, gender and size label over kept variants."""
    return chartops.brand_size_label_stats(feedops.clean_variants(feed(spark, data_dir)))


def feed_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return feed_audit.repeated_rows(feed(spark, data_dir))


def feed_measure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure columns that changed between consecutive fetches of a variant."""
    return feed_audit.measure_revisions(feed(spark, data_dir))


def feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, variants, products and first-seen variants."""
    return feed_audit.daily_volume(feed(spark, data_dir))


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows more than a day behind the feed's progress in file order."""
    return feed_audit.late_rows(with_file_order(feed(spark, data_dir)))


def size_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose size run skips a grading step, which hints at an incomplete feed."""
    return feed_audit.size_run_gaps(feed(spark, data_dir))


def size_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every size chart a product has had, with the span of time in which it held."""
    return chart_history(feed(spark, data_dir))


def land_feed(spark: SparkSession, source: str, clean_path: str,
              quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Load landed feed files into a clean table and a quarantine table.

    The files are read with the declared feed schema (measures as text).  The
    latest fetch of each variant is validated: valid ones are normalised into
    ``clean_path``; failing ones go to ``quarantine_path`` with raw values and
    a reason.  Both writes overwrite their target, so a rerun after a stop
    leaves the same two tables.
    """
    raw = spark.read.schema(schemas.FEED).parquet(source)
    # both tables come from the same current rows: compute them once
    current = feedops.current_feed(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = (feedops.normalize_feed(feedops.validate_feed(current), keep_fetched_at=True)
                 .select(*LANDED_COLUMNS))
        clean.write.mode("overwrite").parquet(clean_path)
        feedops.quarantine_feed(current).write.mode("overwrite").parquet(quarantine_path)
    finally:
        current.unpersist()
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def feed_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed into fresh clean and quarantine tables; return the clean one."""
    base = new_work_path(spark, "feed_landing")
    clean, _ = land_feed(spark, table_path(data_dir, "size_feed"), f"{base}/clean",
                         f"{base}/quarantine")
    return clean


# --- reference SQL (DuckDB) -------------------------------------------------

# The entries of each product's chart after every fetch of one of its variants, spans not yet joined.
SIZE_CHARTS_AT_FETCHES_SQL = f"""
WITH points AS (SELECT DISTINCT v.ProductId AS key, f.fetched_at AS known_at
                FROM size_feed v JOIN size_feed f USING (ProductUrlId)),
{CHARTS_AT_CTES}
SELECT p.key, p.known_at, e.* EXCLUDE (key, known_at) FROM points p LEFT JOIN entries_at e ON e.key = p.key AND e.known_at = p.known_at
"""

FEED_VALIDATION_SQL = f"SELECT * FROM size_feed WHERE {VALID_ROW}"

FEED_NORMALIZATION_SQL = f"SELECT {NORMALISED} FROM size_feed WHERE {VALID_ROW}"

COLOUR_DEDUPE_SQL = f"""
WITH {CHART_CTES}
SELECT "index", key, brand, gender, category, size, name,
       shoulder, chest, waist, pelvis, hip, thigh FROM kept
"""

ORDERED_VARIANTS_SQL = COLOUR_DEDUPE_SQL + ' ORDER BY key, "index"'

FEED_LANDING_LOAD_SQL = f"""
WITH cur AS (SELECT * FROM size_feed
        QUALIFY row_number() OVER (PARTITION BY ProductUrlId ORDER BY fetched_at DESC) = 1)
SELECT "index", key, name, gender, category, size, brand,
       shoulder, chest, waist, pelvis, hip, thigh, fetched_at
FROM (SELECT {NORMALISED}, fetched_at FROM cur WHERE {VALID_ROW})
"""

_REASON = (f"CASE WHEN name IS NULL THEN 'null_name' "
           f"WHEN NOT coalesce(gender IN ('male', 'female'), false) THEN 'bad_gender' "
           f"WHEN NOT ({' AND '.join(is_num(c) for c in FEED_BASE_MEASURES)}) "
           f"THEN 'bad_measure' END")
_BAD_COLUMN = ("CASE " + " ".join(f"WHEN NOT {is_num(c)} THEN '{c}'"
                                  for c in FEED_BASE_MEASURES) + " END")

FEED_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN reason = 'bad_measure' THEN {_BAD_COLUMN} END AS bad_column
FROM (SELECT *, {_REASON} AS reason FROM size_feed) WHERE reason IS NOT NULL
"""

FEED_REJECTION_REASONS_SQL = f"""
SELECT brand, reason, count(*) AS rows FROM (
  SELECT {strip('brand')} AS brand,
         {_REASON} AS reason FROM size_feed)
WHERE reason IS NOT NULL GROUP BY ALL
"""

BRAND_SIZE_LABEL_STATS_SQL = f"""
WITH {CHART_CTES}
SELECT brand, category, gender, size, count(*) AS n, avg(chest) AS mean_chest,
       stddev_samp(chest) AS sd_chest
FROM kept WHERE chest <> 0 GROUP BY ALL
"""

SIZE_GRADING_ANOMALIES_SQL = f"""
WITH {CHART_CTES},
steps AS (SELECT key, size, lead(size) OVER w AS next_size,
                 shoulder, lead(shoulder) OVER w AS n_shoulder,
                 chest, lead(chest) OVER w AS n_chest,
                 waist, lead(waist) OVER w AS n_waist,
                 pelvis, lead(pelvis) OVER w AS n_pelvis,
                 hip, lead(hip) OVER w AS n_hip,
                 thigh, lead(thigh) OVER w AS n_thigh,
                 lead("index") OVER w AS n_index
          FROM kept WINDOW w AS (PARTITION BY key ORDER BY "index"))
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT key, '{d}' AS dimension, size, next_size, {d} AS value, n_{d} AS next_value "
    f"FROM steps WHERE n_index IS NOT NULL AND {d} <> 0 AND n_{d} <> 0 AND n_{d} < {d}"
    for d in ["shoulder", "chest", "waist", "pelvis", "hip", "thigh"]) + ")"

FEED_REPEAT_REPORT_SQL = """
SELECT ProductUrlId, fetched_at, count(*) AS copies FROM size_feed
GROUP BY ALL HAVING count(*) >= 2
"""

FEED_DAILY_VOLUME_SQL = """
WITH d AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS rows,
                  count(DISTINCT ProductUrlId) AS variants,
                  count(DISTINCT ProductId) AS products
           FROM size_feed GROUP BY 1),
n AS (SELECT CAST(f AS DATE) AS day, count(*) AS new_variants
      FROM (SELECT min(fetched_at) AS f FROM size_feed GROUP BY ProductUrlId) GROUP BY 1)
SELECT d.day, rows, variants, products, coalesce(new_variants, 0) AS new_variants
FROM d LEFT JOIN n USING (day)
"""

FEED_LATE_ROWS_SQL = """
WITH o AS (SELECT ProductUrlId, fetched_at,
                  max(fetched_at) OVER (ORDER BY file_row_number
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
           FROM read_parquet('{feed_path}', file_row_number = true))
SELECT ProductUrlId, fetched_at,
       (epoch_us(progress) - epoch_us(fetched_at)) / 1e6 AS lag_seconds
FROM o WHERE (epoch_us(progress) - epoch_us(fetched_at)) / 1e6 > 86400
"""

_GRADES = ", ".join(f"({scale}, {step}, '{label}')" for scale, order in enumerate(feed_audit.GRADING_ORDERS)
                    for step, label in enumerate(order))

SIZE_RUN_GAPS_SQL = f"""
WITH {CHART_CTES},
grades AS (SELECT * FROM (VALUES {_GRADES}) AS g(scale, step, label)),
held AS (SELECT kept.key, g.* FROM kept JOIN grades g ON g.label = kept.size),
gaps AS (SELECT h.key, g.label AS missing,
                arg_max(h.label, h.step) FILTER (WHERE h.step < g.step) AS below,
                arg_min(h.label, h.step) FILTER (WHERE h.step > g.step) AS above
         FROM held h JOIN grades g USING (scale) GROUP BY h.key, g.scale, g.label
         HAVING NOT bool_or(h.step = g.step))
SELECT key, missing, below, above,
       EXISTS (FROM cur WHERE cur.ProductId = gaps.key AND {strip('cur.size')} = gaps.missing) AS rejected
FROM gaps WHERE below IS NOT NULL AND above IS NOT NULL
"""

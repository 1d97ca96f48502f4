"""Size-request operators: integrity, demand and popular products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitweave.functions.text import strip_ws
from fitweave.operators.feed import current_feed
from fitweave.operators.feed_audit import utc_day


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (repeats of a request are identical copies)."""
    return (requests.groupBy("request_id")
            .agg(*[F.any_value(c).alias(c) for c in requests.columns
                   if c != "request_id"]))


def product_categories(feed: DataFrame) -> DataFrame:
    """Per product, the stripped category of its lowest current variant."""
    return (current_feed(feed).groupBy(F.col("ProductId").alias("key"))
            .agg(F.min_by(strip_ws("category"), F.col("ProductUrlId")).alias("category")))


def request_integrity(requests: DataFrame, shoppers: DataFrame,
                      feed: DataFrame) -> DataFrame:
    """One row: raw rows, distinct requests, repeats, unknown users and products."""
    unique = (requests.groupBy("request_id")
              .agg(F.count("*").alias("_copies"), F.any_value("user_id").alias("user_id"),
                   F.any_value("key").alias("key")))
    users = shoppers.select(F.col("key").alias("user_id"), F.lit(1).alias("_u"))
    products = feed.select(F.col("ProductId").alias("key")).distinct() \
        .withColumn("_p", F.lit(1))
    flagged = unique.join(users, "user_id", "left").join(products, "key", "left")
    return (flagged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("requests"),
        F.count(F.when(F.col("_u").isNull(), 1)).alias("unknown_users"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("unknown_products"))
        .select("rows", "requests", (F.col("rows") - F.col("requests")).alias("repeats"),
                "unknown_users", "unknown_products"))


def _with_category(requests: DataFrame, feed: DataFrame) -> DataFrame:
    return (requests.withColumn("day", utc_day("requested_at"))
            .join(product_categories(feed), "key", "left"))


def daily_counts(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct requests and shoppers per UTC day and product category."""
    return (_with_category(requests, feed).groupBy("day", "category")
            .agg(F.countDistinct("request_id").alias("requests"),
                 F.countDistinct("user_id").alias("shoppers")))


def approx_daily_requesters(requests: DataFrame, feed: DataFrame,
                            lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct shoppers per day and category.

    DataSketches HLL keeps small groups in an exact list or set mode and
    switches to a fixed-size sketch (relative error about 1.04 / sqrt(2^lg_k),
    0.8% at lg_k 14) for large ones.  Sketches merge map-side, so neither user
    ids nor memory that grows with a hot day are shuffled.  (The built-in
    HyperLogLog++ has no exact small mode and can miss one of eight.)
    """
    return (_with_category(requests, feed).groupBy("day", "category")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
                 .cast("double").alias("shoppers")))


def top_requested(requests: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products with the most distinct requesting shoppers.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per task.
    """
    per_key = requests.groupBy("key").agg(F.countDistinct("user_id").alias("shoppers"))
    top = per_key.orderBy(F.desc("shoppers"), F.asc("key")).limit(n)
    w = Window.orderBy(F.desc("shoppers"), F.asc("key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "shoppers")

"""End-to-end chains as DataFrame functions.

``fit_pipeline``: feed -> current rows -> validation -> normalisation ->
colour dedupe -> size charts -> category filter -> worn-size match ->
residuals.  ``grouping_pipeline``: catalog -> validation -> normalisation ->
shares -> size runs -> material code, predicted category, shape and gender
codes -> group code.  ``monthly_ease``: the first chain's charts per month ->
ease.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.operators.catalog import catalog_shapes, size_runs
from fitweave.operators.classifier import TitleModel
from fitweave.operators.charts import filter_category, size_charts
from fitweave.operators.feed import clean_variants
from fitweave.operators.feed_audit import utc_day
from fitweave.operators.fit import fit_residuals, learn_ease, match_worn_size
from fitweave.operators.grouping import group_codes

TEE = "티셔츠"  # the T-shirt category


def fit_pipeline(feed: DataFrame, wearers: DataFrame, categories: list[str] | None = None,
                 genders: list[str] | None = None, sex: str = "m") -> DataFrame:
    """Residuals of the chosen charts (men's T-shirts by default) per wearer."""
    charts = filter_category(size_charts(clean_variants(feed)),
                             categories or [TEE], genders or ["male"])
    return fit_residuals(match_worn_size(charts, wearers, sex=sex))


def monthly_ease(feed: DataFrame, wearers: DataFrame) -> DataFrame:
    """Ease learned from each UTC month's fetches alone, to show how cuts change.

    The month becomes part of the variant and product ids, so all months run as
    one job through the same steps as a whole feed.
    """
    month = F.trunc(utc_day("fetched_at"), "month").alias("month")
    dated = feed.withColumns({c: F.struct(month, c) for c in ["ProductUrlId", "ProductId"]})
    charts = size_charts(clean_variants(dated))
    ease = learn_ease(charts.withColumn("category", F.struct("key.month", "category")), wearers)
    return ease.select("category.month", "category.category", "gender", "dimension", "n", "mean", "sd")


def grouping_pipeline(catalog: DataFrame, model: TitleModel, products_path: str) -> DataFrame:
    """Group code of every catalog product, with its size run and material code.

    Products feed the codes and both codebooks, so they are written once to the new
    folder ``products_path``.
    """
    size_runs(catalog_shapes(catalog)).write.parquet(products_path)
    return group_codes(catalog.sparkSession.read.parquet(products_path), model)

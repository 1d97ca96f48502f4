"""Size charts: one row per product with its sizes and garment measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES, EXTENDED_NAMES

HEADER = ["brand", "gender", "category", "name"]


def size_charts(variants: DataFrame, extended: bool = False) -> DataFrame:
    """Group deduplicated variants into one chart per product.

    Brand, gender, category and name come from the product's lowest variant
    id.  ``chart`` lists the variants ordered by ``index``, each with its size
    and measures.  A chart is bounded by the product's distinct sizes, so the
    per-product list stays small however many rows the feed holds.
    """
    names = EXTENDED_NAMES if extended else BASE_NAMES
    return (variants.groupBy("key")
            .agg(F.min_by(F.struct(*HEADER), F.col("index")).alias("_h"),
                 F.array_sort(F.collect_list(F.struct("index", "size", *names)))
                 .alias("chart"))
            .select("key", *[F.col(f"_h.{c}").alias(c) for c in HEADER], "chart"))


def filter_category(charts: DataFrame, categories: list[str],
                    genders: list[str]) -> DataFrame:
    """Charts whose (first-row) category and gender are both listed."""
    return charts.filter(F.col("category").isin(list(categories))
                         & F.col("gender").isin(list(genders)))


def chart_entries(charts: DataFrame) -> DataFrame:
    """One row per chart size with its 1-based position ``pos``.

    Exploding the charts gives back exactly the deduplicated variants.
    """
    entry_fields = charts.schema["chart"].dataType.elementType.fieldNames()
    return (charts.select("key", *HEADER, F.posexplode("chart").alias("_p", "_e"))
            .select("key", *HEADER, (F.col("_p") + 1).cast("int").alias("pos"),
                    *[F.col(f"_e.{f}").alias(f) for f in entry_fields]))


def grading_anomalies(charts: DataFrame) -> DataFrame:
    """Consecutive chart sizes where a measure shrinks (both values nonzero).

    Works inside each chart array, so no shuffle is needed beyond the chart.
    """
    pairs = charts.select(
        "key",
        F.posexplode(F.arrays_zip(
            F.slice("chart", 1, F.greatest(F.size("chart") - 1, F.lit(0))),
            F.slice("chart", 2, F.greatest(F.size("chart") - 1, F.lit(0)))))
        .alias("_p", "_z"))
    stacked = pairs.select(
        "key",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"),
                     F.col("_z")["0"]["size"].alias("size"),
                     F.col("_z")["1"]["size"].alias("next_size"),
                     F.col("_z")["0"][d].alias("value"),
                     F.col("_z")["1"][d].alias("next_value"))
            for d in BASE_NAMES])).alias("_d"))
    return (stacked.select("key", "_d.*")
            .filter((F.col("value") != 0) & (F.col("next_value") != 0)
                    & (F.col("next_value") < F.col("value"))))


def brand_size_label_stats(variants: DataFrame) -> DataFrame:
    """Chest measure per brand, category, gender and size label."""
    return (variants.filter(F.col("chest") != 0)
            .groupBy("brand", "category", "gender", "size")
            .agg(F.count("*").alias("n"), F.avg("chest").alias("mean_chest"),
                 F.stddev_samp("chest").alias("sd_chest")))

"""Catalog operators: validation, shapes, size runs and derived views.

The catalog is an older export with one row per product and size, flat
widths and circumferences as doubles, a material JSON and per-size details.
A garment's *shape* is its five measures as shares of their total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import CATALOG_DIMENSIONS, CATALOG_MEASURES, SHAPE_NAMES
from fitweave.functions.numbers import is_finite, width_or_round
from fitweave.functions.text import title_suffix_label

GENDERS = ["male", "female"]
TEXT = ["row_id", "key", "brand", "category", "title", "gender", "size", "material"]

NULL_TITLE = "null_title"
BAD_GENDER = "bad_gender"
BAD_MEASURE = "bad_measure"
ZERO_SUM = "zero_sum"


def _nine_sum() -> Column:
    total = F.lit(0.0)
    for m in CATALOG_MEASURES:
        total = total + F.col(m)
    return total


def catalog_rejection_reason() -> Column:
    """First failed rule of a catalog row, or null when it is valid."""
    finite = F.lit(True)
    for m in CATALOG_MEASURES:
        finite = finite & is_finite(m)
    return (F.when(F.col("title").isNull(), F.lit(NULL_TITLE))
            .when(~F.coalesce(F.col("gender").isin(GENDERS), F.lit(False)),
                  F.lit(BAD_GENDER))
            .when(~finite, F.lit(BAD_MEASURE))
            .when(_nine_sum() == 0, F.lit(ZERO_SUM)))


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Rows with a title, a known gender and nine finite measures, sum nonzero."""
    return catalog.filter(catalog_rejection_reason().isNull())


def quarantine_catalog(catalog: DataFrame) -> DataFrame:
    """Failing rows, unchanged, with ``reason``."""
    return (catalog.withColumn("reason", catalog_rejection_reason())
            .filter(F.col("reason").isNotNull()))


def _five() -> list[Column]:
    out = []
    for name, width, round_ in CATALOG_DIMENSIONS:
        if width is None:
            out.append(F.col(round_).alias(name))
        else:
            out.append(width_or_round(F.col(width), F.col(round_)).alias(name))
    return out


def normalize_catalog(valid: DataFrame) -> DataFrame:
    """Five garment measures per valid row; text passes unchanged."""
    return valid.select(*TEXT, *_five())


def shape_proportions(normalized: DataFrame) -> DataFrame:
    """Each measure as a share of the five's total, rounded half up to 0.1.

    Spark's ``round`` rounds the shortest decimal form of the quotient, so
    0.15 gives 0.2.  Rows whose five measures sum to 0 are dropped.
    """
    total = sum((F.col(n) for n in SHAPE_NAMES[1:]), F.col(SHAPE_NAMES[0]))
    return (normalized.withColumn("_total", total)
            .filter(F.col("_total") != 0)
            .select(*TEXT, *[F.round(F.col(n) / F.col("_total"), 1).alias(n)
                             for n in SHAPE_NAMES]))


def catalog_shapes(catalog: DataFrame) -> DataFrame:
    """Valid rows with rounded shares: validate, normalise, divide."""
    return shape_proportions(normalize_catalog(validate_catalog(catalog)))


def select_tops(shapes: DataFrame) -> DataFrame:
    """Shapes like tops: rounded shoulder and chest nonzero, no waist."""
    return shapes.filter((F.col("shoulder") != 0) & (F.col("chest") != 0)
                         & (F.col("waist") == 0))


def filter_proportion_range(shapes: DataFrame, gender: str = "female",
                            dimension: str = "shoulder", lo: float = 0.2,
                            hi: float = 0.33) -> DataFrame:
    """One gender whose rounded share of ``dimension`` is in [lo, hi]."""
    return shapes.filter((F.col("gender") == gender)
                         & F.col(dimension).between(lo, hi))


def size_runs(shapes: DataFrame) -> DataFrame:
    """One row per product: its first row's attributes and all its sizes.

    Everything but ``size`` comes from the lowest ``row_id``; ``size`` lists
    every row's size in ``row_id`` order, repeats kept.  The list is as long
    as the product's size run, which the output itself has to hold.
    """
    head = [c for c in TEXT if c not in ("row_id", "key", "size")] + SHAPE_NAMES
    return (shapes.groupBy("key")
            .agg(F.min_by(F.struct(*head), F.col("row_id")).alias("_h"),
                 F.array_sort(F.collect_list(F.struct("row_id", "size"))).alias("_s"))
            .select("key", "_h.brand", "_h.category", "_h.title", "_h.gender",
                    F.col("_s.size").alias("size"), "_h.material",
                    *[F.col(f"_h.{n}").alias(n) for n in SHAPE_NAMES]))


def measure_count(normalized: DataFrame) -> DataFrame:
    """How many of the five measures are nonzero (0 to 5)."""
    count = sum((F.when(F.col(n) != 0, 1).otherwise(0) for n in SHAPE_NAMES), F.lit(0))
    return normalized.select("row_id", count.cast("int").alias("count"))


def size_counts(shapes: DataFrame) -> DataFrame:
    """Rows (sizes, repeats counted) per product."""
    return shapes.groupBy("key").agg(F.count("*").cast("int").alias("size_count"))


def identity_view(catalog: DataFrame) -> DataFrame:
    return catalog.select("key", "brand", "title", "gender")


def shape_view(products: DataFrame) -> DataFrame:
    return products.select("shoulder", "chest", "gender")


def title_suffix_labels(valid: DataFrame) -> DataFrame:
    """Weak category label per valid row: the title's last two words."""
    return valid.select("row_id", title_suffix_label("title").alias("label"))


def first_rows(catalog: DataFrame) -> DataFrame:
    """The lowest-``row_id`` row of every product, no validation."""
    return (catalog.groupBy("key")
            .agg(F.min_by(F.struct(*catalog.columns), F.col("row_id")).alias("_r"))
            .select("_r.*"))

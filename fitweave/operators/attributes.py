"""Catalog attributes from JSON cells: materials and per-size detail names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.functions.material import (json_value, outer_shares, with_material_code,
                                         with_material_issues)


def material_codes(catalog: DataFrame) -> DataFrame:
    """Material code of every catalog row (null for non-object material)."""
    return with_material_code(catalog.select("row_id", "material")).select(
        "row_id", "material_code")


def distinct_materials(products: DataFrame) -> DataFrame:
    """Distinct non-null material codes among products."""
    return (with_material_code(products.select("material")).select("material_code")
            .filter(F.col("material_code").isNotNull()).distinct())


def material_parse_issues(catalog: DataFrame) -> DataFrame:
    """One row per catalog row and problem found in its material text."""
    return (with_material_issues(catalog.select("row_id", "material"))
            .select("row_id", F.explode("issues").alias("issue")))


def material_mix_by_brand(first_rows: DataFrame) -> DataFrame:
    """Outer fibres per brand: products using each and their mean share."""
    entries = first_rows.select("key", "brand",
                                F.explode(outer_shares("material")).alias("_e"))
    return (entries.groupBy("brand", F.col("_e.fibre").alias("fibre"))
            .agg(F.countDistinct("key").alias("products"),
                 F.avg("_e.share").alias("mean_share")))


def _object_keys(element):
    """Keys of a JSON element parsed as variant; null unless it is an object."""
    return F.map_keys(F.try_variant_get(element, "$", "map<string,variant>"))


def _details(size_detail: str = "size_detail"):
    return F.try_variant_get(json_value(size_detail), "$", "array<variant>")


def size_detail_key_counts(catalog: DataFrame) -> DataFrame:
    """Measurement names across all per-size objects: objects and products."""
    keys = (catalog.select("key", F.explode(_details()).alias("_elem"))
            .select("key", F.explode(_object_keys(F.col("_elem"))).alias("name")))
    return (keys.groupBy("name")
            .agg(F.count("*").alias("objects"),
                 F.countDistinct("key").alias("products")))


def measurement_vocabulary(catalog: DataFrame) -> DataFrame:
    """Distinct keys of the first per-size object of each row, as ``cate``."""
    first = F.try_element_at(_details(), F.lit(1))
    return (catalog.select(F.explode(_object_keys(first)).alias("cate"))
            .distinct())

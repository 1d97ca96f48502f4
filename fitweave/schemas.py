"""Declared schemas of the raw inputs.

Readers use these instead of inference, so a landing file with a bad value
keeps the value as text for validation to decide on.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from fitweave.dimensions import CATALOG_MEASURES, FEED_BASE_MEASURES, FEED_MEASURES


def _fields(names, dtype):
    return [StructField(n, dtype, True) for n in names]


FEED = StructType(
    _fields(["ProductUrlId", "ProductId"], LongType())
    + _fields(["name", "gender", "category", "size", "brand", "color"], StringType())
    + _fields(FEED_MEASURES, StringType())
    + [StructField("fetched_at", TimestampType(), True)])

CATALOG = StructType(
    _fields(["row_id", "key"], LongType())
    + _fields(["brand", "category", "title", "gender", "size", "material",
               "size_detail"], StringType())
    + _fields(CATALOG_MEASURES, DoubleType()))

CLOTH_SIZES = StructType(
    [StructField("id", LongType(), True), StructField("size", StringType(), True)]
    + _fields(FEED_BASE_MEASURES, StringType()))

CLOTH_INFOS = StructType(
    [StructField("id", LongType(), True)]
    + _fields(["clothName", "clothGender", "clothCategory", "clothBrand"], StringType()))

CLOTHS = StructType(
    _fields(["id", "ClothInfoId", "ClothSizeId"], LongType())
    + [StructField("color", StringType(), True)])

SIZE_REQUESTS = StructType([
    StructField("request_id", LongType(), True),
    StructField("user_id", LongType(), True),
    StructField("key", LongType(), True),
    StructField("requested_at", TimestampType(), True),
])

TITLE_LABELS = StructType([
    StructField("row_id", LongType(), True),
    StructField("title", StringType(), True),
    StructField("label", IntegerType(), True),
])

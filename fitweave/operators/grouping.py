"""Group codes: gender, predicted category, shape and size count per product.

A group code such as ``m-3-012-4`` puts similar garments together: the
gender's first letter, the category the title classifier predicts, the shape
code and the number of sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import SHAPE_NAMES
from fitweave.functions.material import with_material_code
from fitweave.operators.classifier import TitleModel, predict_titles
from fitweave.operators.codebooks import gender_codebook, shape_codebook

OUTPUT = ["key", "brand", "category", "gender", "size", "material", *SHAPE_NAMES, "group"]


def group_codes(products: DataFrame, model: TitleModel,
                shapes: DataFrame | None = None,
                genders: DataFrame | None = None) -> DataFrame:
    """Attach a group code to every product (one row per key).

    Codebooks default to those of ``products``; pass saved ones to keep codes
    stable across runs.  A product whose gender or shape is missing from the
    codebooks gets a null group rather than a partial code.  Codebooks are
    joined after a size check (they are bounded by distinct values).
    """
    shapes = shapes if shapes is not None else shape_codebook(products)
    genders = genders if genders is not None else gender_codebook(products)
    predicted = predict_titles(model, products)
    with_shape = predicted.join(shapes.withColumnRenamed("code", "_shape"),
                                SHAPE_NAMES, how="left")
    with_gender = with_shape.join(
        genders.select(F.col("value").alias("gender"), F.col("code").alias("_gender")),
        ["gender"], how="left")
    group = F.concat(F.col("_gender"), F.lit("-"), F.col("prediction").cast("string"),
                     F.lit("-"), F.col("_shape"), F.lit("-"),
                     F.size("size").cast("string"))
    coded = with_material_code(with_gender.withColumn("group", group), "material", "_code")
    return coded.select("key", "brand", "category", "gender", "size",
                        F.col("_code").alias("material"), *SHAPE_NAMES, "group")

"""Group similar garments by clustering their shapes.

Exact shape codes split garments whose rounded shares differ by a single
0.1 step.  k-means over the five shares groups near shapes instead.  Spark
ML's k-means|| initialisation and Lloyd iterations are distributed jobs;
only the ``k`` centres travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import SHAPE_NAMES


def fit_shape_clusters(products: DataFrame, k: int = 8, seed: int = 42,
                       max_iter: int = 50) -> KMeansModel:
    """Fit k-means on the five shares of each product."""
    features = VectorAssembler(inputCols=SHAPE_NAMES, outputCol="_features").transform(
        products.select(*SHAPE_NAMES))
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                  predictionCol="_cluster").fit(features)


def assign_shape_clusters(products: DataFrame, model: KMeansModel) -> DataFrame:
    """Each product with its cluster id and squared distance to the centre."""
    features = VectorAssembler(inputCols=SHAPE_NAMES, outputCol="_features").transform(products)
    out = model.transform(features)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    point = vector_to_array("_features")
    centre = F.element_at(centres, F.col("_cluster") + 1)
    dist = F.aggregate(F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, x: acc + x)
    return out.select("key", "gender", *SHAPE_NAMES,
                      F.col("_cluster").cast("int").alias("cluster"),
                      dist.alias("distance"))


def shape_clusters(products: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    return assign_shape_clusters(products, fit_shape_clusters(products, k, seed))

"""Shopper operators: body measures of service users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import SHOPPER_MEASURES


def shopper_body_rows(shoppers: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every size row joined to its shopper (inner): key, gender, age, measures."""
    return (shoppers.join(sizes, shoppers["key"] == sizes["userKey"], "inner")
            .select(shoppers["key"], "gender", "age", *SHOPPER_MEASURES))


def adult_body_sizes(shoppers: DataFrame, sizes: DataFrame, lo: int = 18,
                     hi: int = 60) -> DataFrame:
    """Body rows of shoppers with lo < age < hi (both bounds exclusive)."""
    adults = shoppers.filter((F.col("age") > lo) & (F.col("age") < hi))
    return shopper_body_rows(adults, sizes)


def body_profile(shoppers: DataFrame, sizes: DataFrame, lo: int = 18,
                 hi: int = 60) -> DataFrame:
    """Rows and mean nonzero measures per gender and age decade of adults."""
    rows = adult_body_sizes(shoppers, sizes, lo, hi)
    return (rows.groupBy("gender", (F.floor(F.col("age") / 10) * 10).cast("int")
                         .alias("band"))
            .agg(F.count("*").alias("rows"),
                 *[F.avg(F.when(F.col(m) != 0, F.col(m))).alias(m)
                   for m in SHOPPER_MEASURES]))


def body_quantiles(shoppers: DataFrame, sizes: DataFrame,
                   probabilities: tuple[float, ...] = (0.1, 0.5, 0.9),
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each body measure per gender.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged map-side, so a large gender group costs no more
    memory than a small one.  Zero, null and NaN measures are left out.
    """
    rows = shopper_body_rows(shoppers, sizes)
    long = rows.select("gender", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("v"))
        for m in SHOPPER_MEASURES])).alias("_m")).select("gender", "_m.*")
    long = long.filter(F.col("v").isNotNull() & ~F.isnan("v") & (F.col("v") != 0))
    q = F.percentile_approx("v", list(probabilities), accuracy)
    return (long.groupBy("gender", "measure").agg(q.alias("_q"))
            .select("gender", "measure",
                    *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                      for i, p in enumerate(probabilities)]))


def size_conflicts(shoppers: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shoppers with two or more size rows: rows, distinct rows, known.

    Grouping treats nulls as equal and NaN as equal, so ``distinct_rows``
    counts the different measure tuples.
    """
    per_tuple = sizes.groupBy("userKey", *SHOPPER_MEASURES).agg(F.count("*").alias("_n"))
    per_user = (per_tuple.groupBy("userKey")
                .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
                .filter(F.col("rows") >= 2))
    known = shoppers.select(F.col("key").alias("userKey"), F.lit(True).alias("_k"))
    return (per_user.join(known, "userKey", "left")
            .select("userKey", "rows", "distinct_rows",
                    F.coalesce("_k", F.lit(False)).alias("known")))


def mean_bodies(shoppers: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per known shopper with size rows: the mean of each non-null measure."""
    known = shoppers.select(F.col("key").alias("userKey"))
    return (sizes.join(known, "userKey", "left_semi")
            .groupBy(F.col("userKey").alias("user_id"))
            .agg(*[F.avg(m).alias(m) for m in SHOPPER_MEASURES]))

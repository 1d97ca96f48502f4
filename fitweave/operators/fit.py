"""Fit residuals: how much room a garment leaves a wearer, per dimension.

A residual is garment minus body at the size the wearer usually wears.
Positive means the garment is larger.  Shoulder is a flat width in charts, so
its residual doubles it; the pelvis is compared with the garment waist when
that is measured, else with the garment pelvis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES, EXTENDED_NAMES, GENDER_TO_SEX
from fitweave.operators.charts import chart_entries


def sex_of_gender(gender: Column) -> Column:
    """Wearer sex code of a garment gender, null for any other gender."""
    expr = F.lit(None).cast("string")
    for g, sex in reversed(list(GENDER_TO_SEX.items())):
        expr = F.when(gender == F.lit(g), F.lit(sex)).otherwise(expr)
    return expr


def wearer_side(panel: DataFrame, size_col: str = "top_size",
                extended: bool = False) -> DataFrame:
    """Wearers with body measures prefixed ``u_`` and their usual size."""
    names = EXTENDED_NAMES if extended else BASE_NAMES
    return panel.select("user_id", F.col("sex"), F.col(size_col).alias("_worn"),
                        *[F.col(n).alias(f"u_{n}") for n in names])


def match_worn_size(charts: DataFrame, panel: DataFrame, sex: str = "m",
                    size_col: str = "top_size", extended: bool = False) -> DataFrame:
    """Pair each chart with each wearer of ``sex`` whose usual size it lists.

    One row per (product, wearer), carrying the chart entry at that size
    (``pos``, ``index``, garment measures) and the wearer's body.  Wearers
    whose size is in no chart are skipped.  Spark broadcasts the wearer side
    while its bytes allow, and splits the partitions of common sizes otherwise.
    """
    entries = chart_entries(charts)
    wearers = (wearer_side(panel, size_col, extended)
               .filter(F.col("sex") == F.lit(sex)).drop("sex"))
    return entries.join(wearers.withColumnRenamed("_worn", "size"), "size")


def match_by_gender(charts: DataFrame, panel: DataFrame, size_col: str = "top_size",
                    extended: bool = False) -> DataFrame:
    """Pair charts with wearers of the matching sex: male-m, female-f."""
    entries = (chart_entries(charts)
               .withColumn("sex", sex_of_gender(F.col("gender")))
               .filter(F.col("sex").isNotNull()))
    wearers = wearer_side(panel, size_col, extended).withColumnRenamed("_worn", "size")
    return entries.join(wearers, ["sex", "size"])


def residual(name: str, null_unmeasured: bool = False, garment=None) -> Column:
    """Residual expression of one dimension over a matched row.

    Garment measures are the chart entry's columns (or ``garment(name)``, e.g.
    fields of a chart element) and body measures the ``u_``-prefixed columns.
    Unmeasured garment dimensions give 0, or null when ``null_unmeasured``; a
    null body measure gives null.
    """
    garment = garment or F.col
    missing = F.lit(None).cast("double") if null_unmeasured else F.lit(0.0)
    g, u = garment(name), F.col(f"u_{name}")
    if name == "shoulder":
        return F.when(g != 0, g * 2 - u).otherwise(missing)
    if name == "pelvis":
        w = garment("waist")
        return (F.when(w != 0, w - u).when(g != 0, g - u).otherwise(missing))
    return F.when(g != 0, g - u).otherwise(missing)


def fit_residuals(matches: DataFrame, extended: bool = False,
                  null_unmeasured: bool = False) -> DataFrame:
    """Residual rows: wearer, product, its name, gender and the matched size."""
    names = EXTENDED_NAMES if extended else BASE_NAMES
    return matches.select("user_id", "key", "name", "gender", "size",
                          *[residual(n, null_unmeasured).alias(n) for n in names])


def long_residuals(matches: DataFrame, names: list[str] = BASE_NAMES) -> DataFrame:
    """One row per pair and dimension with a non-null residual ``r``.

    Unmeasured garment dimensions and missing body measures drop out.
    """
    stacked = matches.select(
        "user_id", "key", "category", "gender",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("dimension"),
                     residual(n, null_unmeasured=True).alias("r"))
            for n in names])).alias("_d"))
    return stacked.select("user_id", "key", "category", "gender", "_d.*") \
        .filter(F.col("r").isNotNull())


def garment_measure(name: str, garment=F.col) -> Column:
    """What a body measure is taken from to give the residual; null if unmeasured."""
    measured = F.when(garment(name) != 0, garment(name))
    if name == "shoulder":
        return measured * 2
    if name == "pelvis":
        return F.coalesce(F.when(garment("waist") != 0, garment("waist")), measured)
    return measured


def sized_garments(charts: DataFrame) -> DataFrame:
    """Chart entries with the sex that wears them and their garment measures."""
    entries = chart_entries(charts).withColumn("sex", sex_of_gender(F.col("gender")))
    return entries.filter(F.col("sex").isNotNull()).select(
        "key", "category", "gender", "sex", "size",
        *[garment_measure(n).alias(n) for n in BASE_NAMES])


def learn_ease(charts: DataFrame, panel: DataFrame, size_col: str = "top_size") -> DataFrame:
    """Ease per category, gender and dimension: count, mean and sample sd of residuals.

    Wearers are first reduced to count, mean and squared deviation per sex, size
    and dimension.  Each chart entry then adds one combined term, so the work
    grows with the charts and not with their pairs with wearers.
    """
    body = (panel.select("sex", F.col(size_col).alias("size"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(n).alias("u")) for n in BASE_NAMES])).alias("_d"))
        .select("sex", "size", "_d.*").filter(F.col("u").isNotNull())
        .groupBy("sex", "size", "dimension")
        .agg(F.count("u").alias("w"), F.avg("u").alias("body"), F.sum("u").alias("bodies"),
             (F.var_pop("u") * F.count("u")).alias("spread")))
    garments = sized_garments(charts).select("category", "gender", "sex", "size", F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(n).alias("g")) for n in BASE_NAMES])).alias("_d"))
    room = F.col("g") - F.col("body")
    sums = (garments.select("category", "gender", "sex", "size", "_d.*").filter(F.col("g").isNotNull())
            .join(body, ["sex", "size", "dimension"])
            .groupBy("category", "gender", "dimension")
            .agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("g") - F.col("bodies")).alias("_sum"),
                 F.sum(F.col("spread") + F.col("w") * room * room).alias("_squares")))
    mean = F.col("_sum") / F.col("n")
    deviation = F.greatest(F.col("_squares") - F.col("_sum") * mean, F.lit(0.0))
    return sums.select("category", "gender", "dimension", "n", mean.alias("mean"),
                       F.when(F.col("n") > 1, F.sqrt(deviation / (F.col("n") - 1))).alias("sd"))


def residual_histograms(matches: DataFrame, width: float = 5.0) -> DataFrame:
    """Residual counts in bins of ``width`` cm (bin = lower edge)."""
    return (long_residuals(matches)
            .withColumn("bin", (F.floor(F.col("r") / width) * width).cast("double"))
            .groupBy("category", "gender", "dimension", "bin")
            .agg(F.count("*").alias("n")))


def wearer_fit_summary(charts: DataFrame, panel: DataFrame, size_col: str = "top_size") -> DataFrame:
    """Per wearer: products in their usual size and mean residual per dimension.

    Garments are averaged per sex and size first, so a wearer meets one row.
    """
    garments = sized_garments(charts).groupBy("sex", "size").agg(
        F.count("key").alias("products"), *[F.avg(n).alias(n) for n in BASE_NAMES])
    wearers = wearer_side(panel, size_col).withColumnRenamed("_worn", "size")
    return wearers.join(garments, ["sex", "size"]).select(
        "user_id", "products", *[(F.col(n) - F.col(f"u_{n}")).alias(f"mean_{n}") for n in BASE_NAMES])


def product_fit_coverage(charts: DataFrame, panel: DataFrame,
                         size_col: str = "top_size") -> DataFrame:
    """Per chart entry, how many wearers of the matching sex wear that size.

    The wearer side is reduced to counts per (sex, size) first, a table
    bounded by the size labels, then left-joined to every chart entry.
    """
    counts = (panel.groupBy(F.col("sex"), F.col(size_col).alias("size"))
              .agg(F.count("*").alias("wearers")))
    entries = (chart_entries(charts).select("key", "size", "gender")
               .withColumn("sex", sex_of_gender(F.col("gender"))))
    return (entries.join(counts, ["sex", "size"], "left")
            .select("key", "size", F.coalesce("wearers", F.lit(0)).cast("bigint")
                    .alias("wearers")))

"""Size recommendation: pick the chart size whose room best matches learned ease.

For a shopper and a product, every chart size is scored by the mean squared
difference between the shopper's residual at that size and the ease people
usually leave in that category and gender.  The least score wins; ties go
to the earlier size (lower variant id).  Only dimensions the garment
measures, the shopper has, and the ease table knows take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES, SHOPPER_BODY
from fitweave.operators.fit import residual, sex_of_gender, sized_garments, wearer_side
from fitweave.operators.size_scores import count_best_sizes

SHOPPER_DIMS = [d for d, _ in SHOPPER_BODY]


def ease_columns(ease: DataFrame, dims: list[str]) -> DataFrame:
    """Ease means pivoted to one row per (category, gender): ``e_<dim>``.

    The table holds one row per category and gender.
    """
    return (ease.filter(F.col("dimension").isin(dims))
            .groupBy("category", "gender")
            .agg(*[F.max(F.when(F.col("dimension") == d, F.col("mean"))).alias(f"e_{d}")
                   for d in dims]))


def score(dims: list[str], garment=None) -> Column:
    """Mean of (residual - ease)^2 over counted dimensions; null if none count.

    Needs garment measures (columns, or ``garment(name)``), ``u_<dim>`` body
    columns and ``e_<dim>`` ease columns.
    """
    total, count = F.lit(0.0), F.lit(0)
    for d in dims:
        r, e = residual(d, null_unmeasured=True, garment=garment), F.col(f"e_{d}")
        gap = r - e  # null unless both the residual and the ease exist
        total = total + F.coalesce(gap * gap, F.lit(0.0))
        count = count + F.when(gap.isNotNull(), 1).otherwise(0)
    return F.when(count > 0, total / count)


def best_in_chart(dims: list[str], chart: str = "chart") -> Column:
    """The chart entry with the least score: struct(score, index, size).

    Scoring runs over the row's own chart array, so picking the best size
    needs no shuffle or sort of (pair, size) rows; ties go to the lower index
    because the struct compares score first, then index.
    """
    scored = F.transform(F.col(chart), lambda c: F.struct(
        score(dims, garment=lambda n: c[n]).alias("score"),
        c["index"].alias("index"), c["size"].alias("size")))
    return F.array_min(F.filter(scored, lambda x: x["score"].isNotNull()))


def with_ease(df: DataFrame, ease: DataFrame, dims: list[str]) -> DataFrame:
    """Rows with the ease means of their category and gender attached.

    The ease table has one row per category and gender, so Spark broadcasts it.
    Products without a category share an ease of their own.
    """
    table = ease_columns(ease, dims).withColumnsRenamed({"category": "_category", "gender": "_gender"})
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("gender") == F.col("_gender"))
    return df.join(table, same, "left").drop("_category", "_gender")


def advise(requests: DataFrame, bodies: DataFrame, charts: DataFrame, ease: DataFrame) -> DataFrame:
    """Advice per distinct (user_id, key) request, with the chart's category and gender.

    ``bodies`` has ``user_id`` and shopper measures (``shoulderM`` ...).
    Requests are reduced to distinct pairs, joined to the shopper's body and
    to the product's chart (one row per product, ease attached), and the best
    size is picked inside the chart array.  Nothing is aggregated after the
    join, so adaptive execution may split a popular product's partition of
    requests across tasks.
    """
    pairs = requests.select("user_id", "key").distinct()
    body = bodies.select("user_id", *[F.col(c).alias(f"u_{d}") for d, c in SHOPPER_BODY])
    chart = with_ease(charts, ease, SHOPPER_DIMS).select(
        "key", "category", "gender", "chart", *[f"e_{d}" for d in SHOPPER_DIMS])
    best = pairs.join(body, "user_id").join(chart, "key").select(
        "user_id", "key", "category", "gender", best_in_chart(SHOPPER_DIMS).alias("_b"))
    return (best.filter(F.col("_b").isNotNull())
            .select("user_id", "key", "category", "gender", F.col("_b.size").alias("size"),
                    F.col("_b.score").alias("score")))


def recommend_sizes(requests: DataFrame, bodies: DataFrame, charts: DataFrame,
                    ease: DataFrame) -> DataFrame:
    """The advised size and its score per distinct (user_id, key) request."""
    return advise(requests, bodies, charts, ease).select("user_id", "key", "size", "score")


def advice_corrections(requests: DataFrame, bodies: DataFrame, history: DataFrame, ease: DataFrame) -> DataFrame:
    """Requests whose advice would be another size with the product's present chart.

    ``history`` holds charts with the span in which each held. Only requests made
    in a span that is over can differ, so all others leave at the first join.
    ``advised_now`` is null if there is no advice any more; a request without
    advice then gives no row.
    """
    body = bodies.select("user_id", *[F.col(c).alias(f"u_{d}") for d, c in SHOPPER_BODY])
    charts = with_ease(history, ease, SHOPPER_DIMS).select(
        F.col("key").alias("_key"), "valid_from", "valid_to", "chart", *[f"e_{d}" for d in SHOPPER_DIMS])
    asked = requests.select("request_id", "user_id", "key", "requested_at").dropDuplicates(["request_id"])
    held = ((F.col("key") == F.col("_key")) & (F.col("valid_from") <= F.col("requested_at"))
            & (F.col("requested_at") < F.col("valid_to")))
    columns = ["request_id", "user_id", "key"]
    then = (asked.join(charts, held).join(body, "user_id")
            .select(*columns, *body.columns[1:], best_in_chart(SHOPPER_DIMS).alias("_then"))
            .filter(F.col("_then").isNotNull()))
    now = charts.filter(F.col("valid_to").isNull())
    return (then.join(now, F.col("key") == F.col("_key"), "left")
            .select(*columns, F.col("_then.size").alias("advised_then"),
                    best_in_chart(SHOPPER_DIMS)["size"].alias("advised_now"))
            .filter(~F.col("advised_then").eqNullSafe(F.col("advised_now"))))


def hit_rate(charts: DataFrame, panel: DataFrame, ease: DataFrame) -> DataFrame:
    """How often the advised size equals the size each panel wearer wears.

    Every product is paired with the wearers whose usual size it has, and each
    pair is scored at every size.
    """
    advised = ease_columns(ease, BASE_NAMES).withColumn("sex", sex_of_gender(F.col("gender")))
    return count_best_sizes(charts, wearer_side(panel).withColumnRenamed("_worn", "worn").join(advised, "sex"))


def holdout_hit_rate(charts: DataFrame, panel: DataFrame) -> DataFrame:
    """Like ``hit_rate``, but each wearer is scored with the ease of all others.

    A wearer's own share of an ease follows from the garments of their size: their
    number and sum per category and gender.  Taking it off the total leaves the
    others' mean, so no residuals of pairs are stored.
    """
    garments = sized_garments(charts).groupBy("category", "gender", "sex", "size").agg(
        *[F.count(d).alias(f"c_{d}") for d in BASE_NAMES], *[F.sum(d).alias(f"g_{d}") for d in BASE_NAMES])
    wearers = wearer_side(panel).withColumnRenamed("_worn", "size")
    own = garments.join(wearers, ["sex", "size"]).select(
        "category", "gender", F.col("size").alias("worn"), *[f"u_{d}" for d in BASE_NAMES],
        *[F.when(F.col(f"u_{d}").isNotNull(), F.col(f"c_{d}")).otherwise(0).alias(f"n_{d}") for d in BASE_NAMES],
        *[F.coalesce(F.col(f"g_{d}") - F.col(f"c_{d}") * F.col(f"u_{d}"), F.lit(0.0)).alias(f"s_{d}")
          for d in BASE_NAMES])
    totals = own.groupBy(F.col("category").alias("_category"), F.col("gender").alias("_gender")).agg(
        *[F.sum(f"{p}_{d}").alias(f"{p}t_{d}") for p in "ns" for d in BASE_NAMES])
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("gender") == F.col("_gender"))
    left = {d: F.col(f"nt_{d}") - F.col(f"n_{d}") for d in BASE_NAMES}
    held_out = own.join(totals, same).select(
        "category", "gender", "worn", *[f"u_{d}" for d in BASE_NAMES],
        *[F.when(left[d] > 0, (F.col(f"st_{d}") - F.col(f"s_{d}")) / left[d]).alias(f"e_{d}")
          for d in BASE_NAMES])
    return count_best_sizes(charts, held_out)


def size_mix(advice: DataFrame) -> DataFrame:
    """Count of each advised size label per chart category and gender."""
    return advice.groupBy("category", "gender", "size").agg(F.count("*").alias("n"))

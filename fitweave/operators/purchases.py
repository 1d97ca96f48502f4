"""What shoppers bought, sent back and kept, compared with and learned from.

Purchases tell whether size advice was right, which sizes people of like taste
keep, and how much room a body wants in a garment.  Bought size labels are
stripped of white space before they are compared with chart sizes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES, SHOPPER_BODY
from fitweave.functions.text import strip_ws
from fitweave.operators.charts import chart_entries
from fitweave.operators.fit import residual, wearer_side
from fitweave.operators.recommend import SHOPPER_DIMS, best_in_chart, with_ease


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``purchase_id`` with its size label stripped."""
    return purchases.dropDuplicates(["purchase_id"]).withColumn("size", strip_ws("size"))


def advice_accuracy(purchases: DataFrame, advice: DataFrame) -> DataFrame:
    """Per category and gender: purchases after advice, those that followed it and were kept.

    A purchase without a size label followed no advice.
    """
    bought = distinct_purchases(purchases).select(
        "user_id", "key", F.col("size").alias("_bought"), F.col("returned_at").isNull().alias("_kept"))
    followed = F.col("_bought") == F.col("size")
    return (bought.join(advice, ["user_id", "key"]).groupBy("category", "gender")
            .agg(F.count("*").alias("purchases"), F.count(F.when(followed, 1)).alias("followed"),
                 F.count(F.when(F.col("_kept"), 1)).alias("kept"),
                 F.count(F.when(F.col("_kept") & followed, 1)).alias("hits"))
            .withColumn("hit_rate", F.when(F.col("kept") > 0, F.col("hits") / F.col("kept"))))


def kept_accuracy(purchases: DataFrame, panel: DataFrame, charts: DataFrame,
                  ease: DataFrame) -> DataFrame:
    """How often advice, and the wearer's usual size, name the size a panel wearer kept.

    Purchases of a size the chart lacks, and those without a counted dimension, are left out.
    """
    kept = (purchases.filter(F.col("returned_at").isNull())
            .select("user_id", "key", strip_ws("size").alias("_kept")).filter(F.col("_kept").isNotNull()))
    chart = with_ease(charts, ease, BASE_NAMES).select(
        "key", "category", "gender", "chart", *[f"e_{d}" for d in BASE_NAMES])
    scored = (kept.join(wearer_side(panel).drop("sex"), "user_id").join(chart, "key")
              .filter(F.array_contains("chart.size", F.col("_kept")))
              .select("category", "gender", "_kept", "_worn", best_in_chart(BASE_NAMES).alias("_b")))
    usual = F.col("_b").isNotNull() & (F.col("_worn") == F.col("_kept"))
    return (scored.groupBy("category", "gender")
            .agg(F.count("_b").alias("kept"),
                 F.count(F.when(F.col("_b.size") == F.col("_kept"), 1)).alias("advised_hits"),
                 F.count(F.when(usual, 1)).alias("usual_hits"))
            .filter(F.col("kept") > 0)
            .withColumn("advised_rate", F.col("advised_hits") / F.col("kept"))
            .withColumn("usual_rate", F.col("usual_hits") / F.col("kept")))


PAIRED = 1_000  # garments of one person in a block


def peer_sizes(requests: DataFrame, purchases: DataFrame, charts: DataFrame) -> DataFrame:
    """The size of each requested product kept most by those who kept the asker's garments.

    A vote is another shopper who kept that size, counted once per garment (a size of
    another product) that both kept.  Votes come from one table that counts the
    people behind each two garments, so no pairs of people are formed; the asker's
    own purchase is taken off afterwards.  Ties go to the lower chart index.

    The work grows with the square of one person's kept garments. They are paired in
    blocks of about ``PAIRED``, each two blocks in a group of their own, so a
    person with very many garments loads no single task.
    """
    kept = (purchases.filter(F.col("returned_at").isNull())
            .select("user_id", "key", strip_ws("size").alias("size"))
            .filter(F.col("size").isNotNull()).distinct())
    blocks = kept.groupBy("user_id").agg(F.ceil(F.count("*") / PAIRED).cast("int").alias("_blocks"))
    each = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    own_block = F.pmod(F.xxhash64("key", "size"), F.col("_blocks")).cast("int")
    sized = kept.join(blocks, "user_id")
    left = sized.select("user_id", "key", "size", own_block.alias("_a"), each.alias("_b"))
    shared = sized.select("user_id", F.col("key").alias("_key"), F.col("size").alias("_size"), "_blocks",
                          own_block.alias("_b"))
    another = F.col("key") != F.col("_key")
    together = (left.join(shared.select("user_id", "_key", "_size", "_b", each.alias("_a")), ["user_id", "_a", "_b"])
                .filter(another).groupBy("key", "size", "_key", "_size").agg(F.count("*").alias("_people")))
    asked = requests.select("user_id", "key").distinct().join(blocks, "user_id").select("user_id", "key", each.alias("_b"))
    votes = (asked.join(shared, ["user_id", "_b"]).filter(another)
             .join(together, ["key", "_key", "_size"]).groupBy("user_id", "key", "size")
             .agg(F.sum("_people").alias("_people"), F.count("*").alias("_garments")))
    own = kept.withColumn("_own", F.lit(True))
    others = F.col("_people") - F.when(F.col("_own"), F.col("_garments")).otherwise(0)
    return (votes.join(own, ["user_id", "key", "size"], "left").withColumn("votes", others)
            .filter(F.col("votes") > 0)
            .join(chart_entries(charts).select("key", "size", "index"), ["key", "size"])
            .groupBy("user_id", "key")
            .agg(F.max_by(F.struct("size", "votes"), F.struct("votes", -F.col("index"))).alias("_b"))
            .select("user_id", "key", "_b.size", "_b.votes"))


def collaborative_advice(peers: DataFrame, body_advice: DataFrame) -> DataFrame:
    """Advice from purchase history, and from body measures where history says nothing."""
    rest = body_advice.join(peers, ["user_id", "key"], "left_anti").select(
        "user_id", "key", "size", F.lit(0).cast("bigint").alias("votes"), F.lit("body").alias("source"))
    return peers.withColumn("source", F.lit("history")).unionByName(rest)


# --- how a size fits a body ------------------------------------------------------

OUTCOMES = ["too small", "fits", "too big"]  # in order of growing room
GAPS = [f"gap_{d}" for d in SHOPPER_DIMS]


def purchase_room(purchases: DataFrame, sizes: DataFrame, charts: DataFrame) -> DataFrame:
    """Purchases with the room that the bought size leaves the buyer, as ``r_<dimension>``.

    ``outcome`` is the position in ``OUTCOMES``, null for returns for other or
    unknown reasons.  Dimensions that either side lacks are null.
    """
    body = sizes.groupBy(F.col("userKey").alias("user_id")).agg(
        *[F.avg(F.when(F.col(c) != 0, F.col(c))).alias(f"u_{d}") for d, c in SHOPPER_BODY])
    garments = chart_entries(charts).select("key", "size", "category", "gender", *BASE_NAMES)
    outcome = (F.when(F.col("returned_at").isNull(), 1)
               .when(F.col("return_reason") == OUTCOMES[0], 0).when(F.col("return_reason") == OUTCOMES[2], 2))
    return (distinct_purchases(purchases).join(body, "user_id").join(garments, ["key", "size"])
            .select("purchase_id", "bought_at", "category", "gender", outcome.alias("outcome"),
                    *[residual(d, null_unmeasured=True).alias(f"r_{d}") for d in SHOPPER_DIMS]))


def _with_gaps(room: DataFrame, usual: DataFrame) -> DataFrame:
    """Room beyond what kept garments of the category and gender leave; 0 if unknown."""
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("gender") == F.col("_gender"))
    gaps = [F.col(f"r_{d}") - F.col(f"e_{d}") for d in SHOPPER_DIMS]
    known = sum((F.when(g.isNotNull(), 1).otherwise(0) for g in gaps), F.lit(0))
    total = sum((F.coalesce(g, F.lit(0.0)) for g in gaps), F.lit(0.0))
    return room.join(usual, same, "left").select(
        *room.columns, F.when(known > 0, total / known).otherwise(0.0).alias("gap"),
        *[F.coalesce(g, F.lit(0.0)).alias(name) for g, name in zip(gaps, GAPS)])


def train_fit_model(room: DataFrame, folder: str) -> None:
    """Learn outcomes from purchases with a known one; save the model to a new ``folder``.

    Each outcome also counts as seen once with the usual room, so the model knows
    all three whatever the purchases hold, and gives equal chances without any.
    """
    known = room.filter(F.col("outcome").isNotNull())
    usual_path = f"{folder}/usual_room"
    (known.filter(F.col("outcome") == 1)
     .groupBy(F.col("category").alias("_category"), F.col("gender").alias("_gender"))
     .agg(*[F.avg(f"r_{d}").alias(f"e_{d}") for d in SHOPPER_DIMS]).write.parquet(usual_path))
    usual = room.sparkSession.read.parquet(usual_path)
    steps = [VectorAssembler(inputCols=["gap", *GAPS], outputCol="_features"),
             LogisticRegression(featuresCol="_features", labelCol="outcome", family="multinomial",
                                probabilityCol="_p", predictionCol="_best", rawPredictionCol="_raw")]
    columns = ["outcome", "gap", *GAPS]
    once = room.sparkSession.range(len(OUTCOMES)).select(
        F.col("id").cast("int").alias("outcome"), *[F.lit(0.0).alias(c) for c in columns[1:]])
    Pipeline(stages=steps).fit(_with_gaps(known, usual).select(*columns).unionByName(once)).save(f"{folder}/model")


def predict_fit(room: DataFrame, folder: str) -> DataFrame:
    """Chances of each outcome per purchase, from the model saved in ``folder``."""
    usual = room.sparkSession.read.parquet(f"{folder}/usual_room")
    scored = PipelineModel.load(f"{folder}/model").transform(_with_gaps(room, usual))
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    p = vector_to_array("_p")
    return scored.select("purchase_id", names[F.col("_best").cast("int")].alias("prediction"),
                         p[0].alias("p_small"), p[1].alias("p_fits"), p[2].alias("p_big"))

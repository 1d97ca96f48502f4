"""Title classifier: predict a category label from a product title.

Multinomial naive Bayes with add-one smoothing, kept as two tables: one with the
labels that each term was seen with, one with each label's totals. Training
counts and prediction joins, so neither the vocabulary nor the model has to fit
into one process.

A term never seen with a label adds log(1) = 0 to its score once the label's
own denominator is split off. A title is therefore scored with the labels of its
terms, and with the one label that is best for titles of its length otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave.functions.text import title_terms


class TitleModel(NamedTuple):
    """terms: term and array of (label, weight); labels: label, prior and cost of each known term."""

    terms: DataFrame
    labels: DataFrame


def term_counts(labelled: DataFrame) -> DataFrame:
    """Term counts per titled row: (row_id, term, count), counted inside the row."""
    return (labelled.filter(F.col("title").isNotNull())
            .select("row_id", title_terms("title").alias("_terms"))
            .select("row_id", "_terms", F.explode(F.array_distinct("_terms")).alias("term"))
            .select("row_id", "term", F.size(F.filter("_terms", lambda t: t == F.col("term"))).alias("count")))


def train_title_model(labelled: DataFrame, folder: str, smoothing: float = 1.0) -> None:
    """Learn from rows with a title and save the model to a new ``folder``."""
    titled = labelled.filter(F.col("title").isNotNull())
    counts = (titled.select("label", F.explode(title_terms("title")).alias("term"))
              .groupBy("term", "label").agg(F.count("*").alias("n")))
    weight = F.log((F.col("n") + smoothing) / smoothing)
    (counts.groupBy("term").agg(F.collect_list(F.struct("label", weight.alias("weight"))).alias("labels"),
                                F.sum("n").alias("n"))
     .write.parquet(f"{folder}/terms"))
    vocabulary = labelled.sparkSession.read.parquet(f"{folder}/terms").count()
    rows = titled.groupBy("label").agg(F.count("*").alias("rows"))
    total = rows.agg(F.sum("rows"), F.count("*")).first()
    prior = F.log((F.col("rows") + smoothing) / ((total[0] or 0) + smoothing * total[1]))
    seen = F.coalesce("n", F.lit(0)) + smoothing * vocabulary
    (rows.join(counts.groupBy("label").agg(F.sum("n").alias("n")), "label", "left")
     .select("label", prior.alias("prior"), F.log(seen / smoothing).alias("cost"))
     .write.parquet(f"{folder}/labels"))


def load_title_model(spark: SparkSession, folder: str) -> TitleModel:
    return TitleModel(spark.read.parquet(f"{folder}/terms"), spark.read.parquet(f"{folder}/labels"))


def _best_otherwise(labels: DataFrame, longest: int) -> DataFrame:
    """The best label for titles of ``size`` known terms, none of which was seen with it."""
    scored = labels.select("label", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("size"), "prior", "cost")
    score = F.col("prior") - F.col("size") * F.col("cost")
    return scored.groupBy("size").agg(F.max(F.struct(score.alias("score"), (-F.col("label")).alias("by"), "label"))
                                      .alias("otherwise"))


def predict_titles(model: TitleModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Predicted label per row with a title, with ``keep`` columns (all by default).

    Each distinct title is scored once. Terms that the model doesn't know don't
    count, and equal scores go to the lower label.
    """
    titled = rows.filter(F.col("title").isNotNull())
    titles = titled.select("title").distinct()
    longest = titles.agg(F.max(F.size(title_terms("title")))).first()[0] or 0
    known = (titles.select("title", F.explode(title_terms("title")).alias("term"))
             .join(model.terms.select("term", "labels"), "term")
             .groupBy("title").agg(F.count("*").cast("int").alias("size"), F.flatten(F.collect_list("labels")).alias("seen")))
    sized = titles.join(known, "title", "left").withColumn("size", F.coalesce("size", F.lit(0)))
    score = F.first("prior") - F.col("size") * F.first("cost") + F.sum("weight")
    by_terms = (sized.select("title", "size", F.inline("seen")).join(model.labels, "label")
                .groupBy("title", "size", "label").agg(score.alias("score"))
                .groupBy("title").agg(F.max(F.struct("score", (-F.col("label")).alias("by"), "label")).alias("best")))
    best = (sized.select("title", "size").join(_best_otherwise(model.labels, longest), "size")
            .join(by_terms, "title", "left")
            .select("title", F.greatest("best", "otherwise")["label"].cast("int").alias("prediction")))
    keep = keep or rows.columns
    return titled.join(best, "title").select(*keep, "prediction")

"""Turn raw documents into packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns
the documents it keeps with all their columns; the last returns the packed pieces.
``run`` applies them to the ``documents`` table and writes each step's result to
the shared checkpoint folder, so a failed run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave.llm import contamination, language_id, near_duplicates, packing, toxicity
from fitweave.llm.common import store
from fitweave.llm.jobs import TOXIC_FROM
from fitweave.llm.tokens import tokenizer_file
from fitweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score as not toxic; the model learns from all labels."""
    raw = read_table(spark, data_dir, "documents")
    model = toxicity.train(raw, read_table(spark, data_dir, "labels"), F.lit(True))
    return toxicity.filter_documents(docs, model, TOXIC_FROM)


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in an identifiable language."""
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    languages, probability = language_id.train(docs, F.lit(True), vocabulary)
    return language_id.filter_documents(docs, languages, probability, vocabulary)


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that don't repeat benchmark items."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences; each piece carries its token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unidentified),
    ("near-duplicate removal", drop_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

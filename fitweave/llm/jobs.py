"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave.llm import (contamination, huffman_files, language_id, language_model, metric_tree,
                          near_duplicates, packing, phrases, sharding, similar_vectors, toxicity)
from fitweave.llm.common import fold
from fitweave.llm.tokens import tokenizer_file
from fitweave.session import new_work_path
from fitweave.sources.tables import read_table

TOXIC_FROM = 0.3          # score from which a document counts as toxic
SHARD_BYTES = 32 << 20    # most text bytes of a shard


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a neural model and under word frequencies."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    scores = language_model.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th one."""
    points = metric_tree.prepare(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return metric_tree.top_k(points, F.col("vec_id") % 50 == 0, k=5)


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and checksum of every document's token ids, read back from coded files."""
    folder = new_work_path(spark, "coded")
    files = huffman_files.write_coded(
        read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return huffman_files.read_coded(files, folder)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    languages, probability = language_id.train(docs, ~held_out, vocabulary)
    return language_id.predict(docs, languages, probability, vocabulary).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = contamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, none with more text than ``SHARD_BYTES``."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), "doc_id", F.octet_length("text"), SHARD_BYTES)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each embedding has under its label, and the group they form."""
    return similar_vectors.link_similar(read_table(spark, data_dir, "embeddings"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))

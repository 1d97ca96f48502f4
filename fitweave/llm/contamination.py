"""Find benchmark passages in documents and remove them.

Benchmark texts become a hash set of normalised word n-grams, which is broadcast
after a check of its size. Each document's windows are hashed and looked up in
it. Documents with a hit, a small share, are then compared word by word, so a
hash collision never counts. All of it is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import store

WINDOW = 13
# Everything but ASCII letters and digits separates words; other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The hash set is broadcast up to this many n-grams (16 MB of hashes); beyond it the join shuffles.
MAX_BROADCAST = 1_000_000
PIECE = 4_096  # windows of a text that are built at once, for each length


def words_of(lowered: Column) -> Column:
    """The words of lower-case text; null has none."""
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _folded(text: Column) -> Column:
    """Lower case for hashing; a final sigma, which depends on its neighbours, is a plain one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _pieces(words: Column, starts: Column, window: int) -> Column:
    """Runs of words that hold the ``PIECE`` windows from each start (from 0) on."""
    return F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.slice(words, s + 1, PIECE + window - 1).alias("words")))


def _all_starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(PIECE))


def _positions(words: Column, length: int | Column) -> Column:
    """Start positions (from 1) of a piece's windows of ``length`` words."""
    last = F.least(F.size(words) - length + 1, F.lit(PIECE))
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct n-grams of ``benchmark(item_id, text)``: length, words and item ids.

    An item shorter than the window is one n-gram; one without words has none.
    """
    items = benchmark.select("item_id", words_of(ascii_lower(F.col("text"))).alias("_w"))
    size = F.least(F.size("_w"), F.lit(window))
    return (items.filter(F.size("_w") > 0)
            .select("item_id", size.alias("length"),
                    F.explode(_pieces(F.col("_w"), _all_starts(F.col("_w")), window)).alias("_p"))
            .select("item_id", "length", F.col("_p.words").alias("_w"))
            .select("item_id", "_w", "length",
                    F.explode(_positions(F.col("_w"), F.col("length"))).alias("_at"))
            .select("item_id", "length", F.slice("_w", F.col("_at"), F.col("length")).alias("gram"))
            .groupBy("length", "gram").agg(F.collect_set("item_id").alias("item_ids")))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where a benchmark n-gram occurs in ``docs(doc_id, text)``.

    Returns doc_id, text_hash, position (word number from 0), length and item_ids.
    """
    grams = store(benchmark_windows(benchmark, window), "grams")
    # Full lower case agrees wherever ASCII lower case does and is much faster to compute.
    lowered = grams.select("length", F.xxhash64(
        F.transform("gram", _folded)).alias("_gram_hash")).distinct()
    lengths = sorted(r[0] for r in lowered.select("length").distinct().collect())
    if lowered.count() <= MAX_BROADCAST:
        lowered = F.broadcast(lowered)

    words = F.col("_w")

    def hashed(n: int) -> Column:
        return F.transform(_positions(words, n), lambda i: F.struct(
            F.lit(n).alias("length"), F.xxhash64(F.slice(words, i, n)).alias("_gram_hash")))

    def placed(n: int) -> Column:
        return F.transform(_positions(words, n), lambda i: F.struct(
            (F.col("start") + i - 1).alias("position"), F.lit(n).alias("length"), F.slice(words, i, n).alias("gram")))

    hashes = [hashed(n) for n in lengths] or [F.array().cast("array<struct<length:int,_gram_hash:bigint>>")]
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    longest = max(lengths, default=1)
    key = ["doc_id", "text_hash"]

    def in_pieces(texts: DataFrame, starts: Column) -> DataFrame:
        """A row per piece, so that no text's windows have to fit into memory together."""
        return (texts.select(*key, F.explode(_pieces(words, starts, longest)).alias("_p"))
                .select(*key, "_p.start", F.col("_p.words").alias("_w")))

    suspects = store(
        in_pieces(keyed.select(*key, words_of(_folded(F.col("text"))).alias("_w")), _all_starts(words))
        .select(*key, "start", F.explode(F.concat(*hashes)).alias("_g"))
        .select(*key, "start", "_g.*")
        .join(lowered, ["length", "_gram_hash"], "left_semi")
        .groupBy(*key).agg(F.collect_set("start").alias("starts")), "suspects")

    # Word-by-word comparison, on the pieces with a hash hit only.
    exact = (keyed.join(suspects, key).dropDuplicates(key)
             .select(*key, "starts", words_of(ascii_lower(F.col("text"))).alias("_w")))
    places = [placed(n) for n in lengths] or [
        F.array().cast("array<struct<position:int,length:int,gram:array<string>>>")]
    return (in_pieces(exact, F.col("starts"))
            .select(*key, F.explode(F.concat(*places)).alias("_g"))
            .select(*key, "_g.*")
            .join(grams, ["length", "gram"])
            .select(*key, "position", "length", "item_ids"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, words inside benchmark n-grams, and their items.

    A document is contaminated if at least a twentieth of its words are hit. A
    null or empty text has no words and is clean; repeated rows give equal rows;
    items that are equal, empty or null do no harm.
    """
    hits = store(find_hits(docs, benchmark, window), "hits")
    key = ["doc_id", "text_hash"]
    covered = (hits.select(*key, F.explode(F.sequence(
        F.col("position"), F.col("position") + F.col("length") - 1)).alias("_word"))
        .distinct().groupBy(*key).agg(F.count("*").alias("n_hit")))
    items = (hits.select(*key, F.explode("item_ids").alias("item_id")).distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_list(F.col("item_id").cast("string")))
                                .alias("item_ids")))
    found = covered.join(items, key, "left")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.size(words_of(F.lower("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (counted.join(found, key, "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
                    "text_hash"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without its contaminated documents; all columns are kept."""
    judged = contamination(docs.select("doc_id", "text"), benchmark, window)
    bad = judged.filter("contaminated").select("doc_id", "text_hash").distinct()
    return docs.alias("d").join(
        bad.alias("b"), F.expr("d.doc_id = b.doc_id AND xxhash64(d.text) = b.text_hash"), "left_anti")

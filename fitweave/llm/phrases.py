"""Find phrases whose words occur together far more often than apart.

1. Every word leads one window: itself and the words behind it in its piece of
   text, up to the longest phrase, padded where the piece ends. Only these longest
   windows are counted; a ROLLUP over their columns then sums the counts of ever
   shorter beginnings, which are the counts of all phrases.
2. A phrase can't be frequent if two neighbours in it are not. Before the windows
   are formed, neighbours are counted by a hash, and windows are padded from the
   first rare pair on. Hashes that collide only leave windows longer than need be.
3. Frequent phrases are scored at each cut by the counts of their parts, and those
   that only occur inside a longer one are dropped.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitweave.llm.common import store, text_slices

LONGEST = 5            # words of the longest phrase
LEAST_COUNT = 100
TOP = 2_000
BLOCK_CHARS = 1_000_000
MAX_BITS = 1 << 28     # the set of frequent pairs is broadcast as at most this many bits (32 MB)
STOPS = ".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(f"[^ \t{STOPS}]+|[{STOPS}]+")
EDGE = re.compile(f"[ \t{STOPS}]")
FOLLOWING = re.compile(f"(?:[ \t]+[^ \t{STOPS}]+){{0,{LONGEST - 1}}}")


def _blocks(text: str) -> Iterator[tuple[str, str]]:
    """Cut a text between words; each block comes with the words that follow it in the same piece."""
    at = 0
    while at < len(text):
        edge = EDGE.search(text, at + BLOCK_CHARS)
        end = edge.start() if edge else len(text)
        yield text[at:end], FOLLOWING.match(text, end)[0]
        at = end


class _Words:
    """The words of some blocks of text, one after the other, as numbers into ``names``.

    ``follows`` tells whether a word stands right behind the one before it, in the same
    piece of text; ``leads`` whether its block counts the window that it leads.
    """

    def __init__(self, texts: list[str]):
        found, own = [], []
        for text in texts:
            for block, behind in _blocks(text):
                tokens, more = TOKEN.findall(block), TOKEN.findall(behind)
                found += [*tokens, *more, "\n"]
                own += [len(tokens), len(more) + 1]
        codes, names = pd.factorize(np.array(found, object))
        leads = np.repeat(np.arange(len(own)) % 2 == 0, own)
        word = np.array([n[0] not in STOPS for n in names], bool)[codes] if found else np.zeros(0, bool)
        self.names = names
        self.codes, self.leads = codes[word], leads[word]
        self.follows = np.append(False, word[:-1])[word]

    def pair_hashes(self) -> np.ndarray:
        """A hash of each word with the one before it, from 0 to 2**63 - 1."""
        each = pd.util.hash_array(self.names, categorize=False) if len(self.names) else np.zeros(0, np.uint64)
        hashes = each[self.codes]
        mixed = (np.append(hashes[:1], hashes[:-1]) * np.uint64(0x9E3779B97F4A7C15)) ^ hashes
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1)).astype(np.int64)


def _pair_counts(docs: DataFrame) -> DataFrame:
    """How often each hash of two neighbouring words occurs, in any language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                words = _Words(texts)
                # The pair of a block's last word and the first one behind it belongs to the block.
                led = np.append(False, words.leads[:-1])
                pairs, n = np.unique(words.pair_hashes()[words.follows & led], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A set of bits, at most ``MAX_BITS``, that holds the hash of every frequent pair."""
    pairs = store(_pair_counts(docs).filter(F.col("n") >= least).select("pair"), "frequent-pairs")
    bits = 1 << 16
    while bits < min(16 * pairs.count(), MAX_BITS):
        bits *= 2
    at = F.col("pair") % bits
    # One row per 64 bits, so what reaches the driver is bounded by MAX_BITS as well.
    words = pairs.groupBy(F.floor(at / 64).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pair % {bits} % 64 as int))")).alias("value")).toArrow()
    filled = np.zeros(bits // 64, np.int64)
    filled[words["word"].to_numpy()] = words["value"].to_numpy()
    return filled.view(np.uint64)


def _longest_windows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """lang, w1 to w5 and n: how often each longest window occurs; an empty string is padding."""
    columns = [f"w{i + 1}" for i in range(LONGEST)]
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                part = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                for _, texts in text_slices(part.column("text")):
                    words = _Words(texts)
                    at = words.pair_hashes() % (64 * len(bits))
                    known = bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
                    joined = np.append(words.follows & (known == 1), np.zeros(LONGEST, bool))
                    codes = np.append(words.codes, np.zeros(LONGEST, np.int64))
                    n, goes_on = len(words.codes), np.ones(len(words.codes), bool)
                    lead = [words.codes]
                    for i in range(1, LONGEST):
                        goes_on = goes_on & joined[i:i + n]
                        lead.append(np.where(goes_on, codes[i:i + n], -1))
                    counted = pa.table([x[words.leads] for x in lead], columns).group_by(
                        columns, use_threads=False).aggregate([([], "count_all")])
                    names = pa.array([*words.names, ""], pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(counted), pa.string()),
                         *(names.take(pa.array(np.where((c := counted[w].to_numpy()) < 0, len(names) - 1, c)))
                           for w in columns), counted["count_all"].combine_chunks()], ["lang", *columns, "n"])

    schema = f"lang string, {', '.join(f'{c} string' for c in columns)}, n long"
    return docs.mapInArrow(run, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, words and f of every single word and of every phrase that occurs ``least`` times.

    ``words`` is an empty array in the row that counts all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("text"))
    windows = _longest_windows(texts, _frequent_pairs(texts, least))
    columns = [f"w{i + 1}" for i in range(LONGEST)]
    # ROLLUP groups by lang and the first 0 to 5 words; a beginning that ends in padding is no phrase.
    kept = F.lit(LONGEST) - F.expr(f"bit_count(grouping_id(lang, {', '.join(columns)}))")
    words = F.array(*columns)
    return (windows.rollup("lang", *columns).agg(F.sum("n").alias("f"), kept.alias("size"))
            .filter("size >= 0").select("lang", F.slice(words, 1, F.col("size")).alias("words"), "f")
            .filter((F.size("words") == 0) | (F.element_at("words", -1) != ""))
            .filter((F.size("words") < 2) | (F.col("f") >= least)))


def _spelled(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, absorb: int = 100) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's strongest phrases.

    Words of ``docs(text, lang)`` are what spaces and tabs separate, with A to Z in lower
    case; a phrase of 2 to 5 words never reaches over a stop or a line's end. ``a``
    is its count, ``l`` and ``r`` those of its parts at the weakest cut, ``n``
    that of all words, and score is 1000 * a * n / (l * r), rounded down.
    A phrase is left out if a longer frequent one holds it and occurs at least
    ``absorb`` percent as often. Equal scores rank by count, then by phrase.

    A null text has no words and a null language is ``und``. A repeated row counts
    again. Other columns are ignored.
    """
    counts = store(phrase_counts(docs, least), "phrase-counts")
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    known = counts.select("lang", _spelled(F.col("words")).alias("part"), "f").filter("part <> ''")
    phrases = counts.filter(F.size("words") > 1).withColumnRenamed("f", "a")

    size = F.size("words")
    inner = phrases.filter(size > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
    holders = inner.groupBy("lang", _spelled(F.slice("words", F.col("at"), F.col("length"))).alias("phrase")).agg(
        F.max("a").alias("longer"))

    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", _spelled(F.col("words")).alias("phrase"), "a", "k",
        _spelled(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        _spelled(F.slice("words", F.col("k") + 1, size)).alias("right"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"],
                            exact["l"] * exact["r"])
    weakest = (cuts.join(known.withColumnsRenamed({"part": "left", "f": "l"}), ["lang", "left"])
               .join(known.withColumnsRenamed({"part": "right", "f": "r"}), ["lang", "right"])
               .join(totals, "lang").withColumn("score", score)
               .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(holders, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < absorb * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

"""Group documents whose word shingles are nearly the same.

1. Every text gets a ProbMinHash signature of its weighted shingles. Each shingle
   is a Poisson process whose rate is its weight; each arrival falls into one
   register, which keeps its earliest one. A process ends once its next arrival
   is later than every register's, so a shingle costs few arrivals. The share of
   equal registers estimates the probability Jaccard similarity.
   A text that repeats shingles gets a second signature in which all weigh the
   same, whose share of equal registers estimates the similarity of the sets.
2. Documents that agree in a band of registers are candidates. Bands only link
   them into neighbourhoods, so no pairs are listed.
3. Inside a neighbourhood the exact Jaccard similarity of shingle sets is computed
   for all pairs by matrix products over blocks of bounded size, and only the
   links of a spanning forest leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import WordMemo, per_worker, store, text_slices
from fitweave.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 6
BLOCK_SHINGLES = 2_000_000  # shingles of one block of documents
BLOCK_DOCS = 1_024

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(words: list[str]) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, object), categorize=False)


def _word_hashes() -> WordMemo:
    return per_worker("word hashes", "", lambda: WordMemo(_hash_words, limit=1_000_000))


def shingle_sets(texts: list[str], n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: its number, the shingle's hash, and its count.

    Words are what white space separates, in any case. A text of fewer than ``n``
    words is one shingle, one without words has none.
    """
    words = [t.lower().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    if not sizes.sum():
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = _word_hashes().rows([x for w in words for x in w])
    # n - 1 zeros after each text stand for missing words.
    starts = np.cumsum(sizes + n - 1) - (sizes + n - 1)
    padded = np.zeros(int((sizes + n - 1).sum()), np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = starts[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    padded[place] = hashes
    first = place[place - starts[owner] <= np.maximum(sizes - n, 0)[owner]]
    grams = np.zeros(len(first), np.uint64)
    for i in range(n):
        grams = _mix(grams * _MULTIPLIERS[0] + padded[first + i] * _MULTIPLIERS[i % 5])
    owner = owner[place - starts[owner] <= np.maximum(sizes - n, 0)[owner]]
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])])
    at = np.flatnonzero(new)
    return owner[at], grams[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, texts: int,
               registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash signatures, one row of register values per text; 0 for a text without shingles.

    A shingle's weight is 1 + ln(count), so that repeated lines count for more
    but don't drown the rest.
    """
    best = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    rate = 1 + np.log(counts)
    state, time = grams.copy(), np.zeros(len(grams))
    while len(grams):
        state = _mix(state + _MULTIPLIERS[0])
        time = time - np.log1p(-(state >> np.uint64(11)).astype(float) * 2.0 ** -53) / rate
        limit = best.reshape(texts, registers).max(axis=1)
        alive = time < limit[owner]
        owner, grams, rate, state, time = (x[alive] for x in (owner, grams, rate, state, time))
        slot = owner * registers + (_mix(state ^ _MULTIPLIERS[2]) % np.uint64(registers)).astype(np.int64)
        order = np.lexsort((grams, time))[::-1]  # the earliest arrival is written last
        order = order[time[order] < best[slot[order]]]
        best[slot[order]] = time[order]
        holder[slot[order]] = grams[order]
    return holder.reshape(texts, registers)


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_ROWS):
        out = _mix(out * _MULTIPLIERS[1] + bands[:, :, i])
    return out.view(np.int64)


def _bands(owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, texts: int) -> pa.ListArray:
    """Band hashes of each text: of its shingle set and, if it repeats some, of the weighted shingles.

    Without repeats both signatures are the same one.
    """
    again = np.zeros(texts, bool)
    again[owner[counts > 1]] = True
    rows, number = again[owner], np.cumsum(again) - 1
    hashes = np.concatenate([
        _band_hashes(signatures(owner, grams, np.ones_like(counts), texts)),
        _band_hashes(signatures(number[owner[rows]], grams[rows], counts[rows], int(again.sum())))])
    order = np.argsort(np.append(np.arange(texts), np.flatnonzero(again)), kind="stable")
    ends = np.append(0, np.cumsum(BANDS * (1 + again))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[order].ravel()))


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the shingle set, its size, and the band hashes of each document."""
    schema = "doc_id long, set_hash long, n_shingles long, bands array<long>"

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in text_slices(batch.column("text")):
                owner, grams, counts = shingle_sets(texts)
                n = np.bincount(owner, minlength=len(texts))
                with np.errstate(over="ignore"):
                    total = np.zeros(len(texts), np.uint64)
                    np.add.at(total, owner, _mix(grams))
                    bands = _bands(owner, grams, counts, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(total.view(np.int64)), pa.array(n), bands],
                    ["doc_id", "set_hash", "n_shingles", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _linked(sets: list[np.ndarray], other: list[np.ndarray] | None, least: float) -> np.ndarray:
    """Index pairs with a Jaccard similarity of ``least`` or more, within or across two blocks."""
    both = sets + (other or [])
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    grams, column, seen = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], column[shared]
    used, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    n = len(sets)
    common = np.zeros((n, len(other) if other else n), np.float32)
    width = 4096
    for lo in range(0, len(used), width):
        a, b = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((len(both), min(width, len(used) - lo)), np.float32)
        part[owner[a:b], column[a:b] - lo] = 1
        common += part[:n] @ (part[n:] if other else part).T
    size = np.array([len(s) for s in both], np.float32)
    union = size[:n, None] + size[None, n:] - common if other else size[:, None] + size[None] - common
    x, y = np.nonzero(common >= least * union - 1e-4)
    if other:
        return np.stack([x, y + n], 1)
    return np.stack([x, y], 1)[x < y]


def _forest(pairs: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The pairs that join two so far separate trees."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for x, y in pairs.tolist():
        a, b = find(x), find(y)
        if a != b:
            root[max(a, b)] = min(a, b)
            kept.append((x, y))
    return kept


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and group_id of every row of ``docs(doc_id, text)``.

    A group is a connected component of documents whose shingle sets have at least
    the given Jaccard similarity; its id is its smallest doc_id. Texts with equal
    shingle sets are in one group, also texts without words (null or blank).
    Repeated rows appear as often as they come.
    """
    sketched = store(sketch(docs), "sketches")
    same = ["set_hash", "n_shingles"]
    sets = sketched.groupBy(*same).agg(F.min("doc_id").alias("rep_id"), F.first("bands").alias("bands"))
    # Candidates: representatives that share a band's hash with another one.
    keys = sets.filter("n_shingles > 0").select("rep_id", F.explode(F.array_distinct("bands")).alias("band"))
    buckets = keys.groupBy("band").agg(F.min("rep_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    near = store(keys.join(buckets, "band").filter("rep_id <> hub")
                 .select(F.col("rep_id").alias("a"), F.col("hub").alias("b")).distinct(), "neighbours")
    places = connected_components(near).withColumnsRenamed({"node": "doc_id", "component": "place"})
    links = connected_components(store(_exact_links(docs, places, similarity), "links"))
    groups = sets.select(*same, "rep_id").join(
        links.withColumnRenamed("node", "rep_id"), "rep_id", "left").select(
        *same, F.coalesce("component", "rep_id").alias("group_id"))
    return sketched.select("doc_id", *same).join(groups, same).select("doc_id", "group_id")


def _exact_links(docs: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that span each group of similar documents."""

    def expand(batches):
        for batch in batches:
            ids, place = batch.column("doc_id"), batch.column("place")
            for first, texts in text_slices(batch.column("text")):
                owner, grams, _ = shingle_sets(texts)
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
                raw = [grams[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), place.slice(first, len(texts)), pa.array(raw, pa.binary())],
                    ["doc_id", "place", "grams"])

    sets = store(
        docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id")
        .dropDuplicates(["doc_id"])
        .mapInArrow(expand, "doc_id long, place long, grams binary"), "shingles")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS),
                        F.ceil(F.sum(F.length("grams")) / 8 / BLOCK_SHINGLES)).cast("int")
    sized = sets.join(sets.groupBy("place").agg(blocks.alias("blocks")), "place").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Each block meets every block of its neighbourhood once, in a task of its own.
    met = sized.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "doc_id", "place", "grams", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        if low == high:
            pairs = _linked(sets, None, similarity)
        else:
            mine = table.column("block").to_numpy() == low
            order = np.argsort(~mine, kind="stable")
            ids, sets = ids[order], [sets[i] for i in order]
            n = int(mine.sum())
            pairs = _linked(sets[:n], sets[n:], similarity) if 0 < n < len(sets) else np.empty((0, 2), int)
        kept = np.array(_forest(pairs, len(sets)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[kept[:, 0]], "b": ids[kept[:, 1]]})

    return met.groupBy("place", "low", "high").applyInArrow(compare, "a long, b long")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest doc_id."""
    kept = near_duplicate_groups(docs.select("doc_id", "text"), similarity).filter(
        "doc_id = group_id").select(F.col("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])

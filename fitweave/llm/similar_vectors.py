"""Group vectors that point in nearly the same direction, by passes over sorted projections.

1. Equal vectors of a label become one, with a count of its copies.
2. In each pass every vector gets a word of random hashes: the sides on which it
   lies of random planes, one bit each. Vectors are sorted by label and word, so
   similar ones tend to stand close together, and each is compared with at least
   ``WINDOW`` vectors behind it. Pairs of enough similarity are united over all
   passes. The number of passes follows from the largest label's size, so that a
   pair at the least similarity is found with a chance of ``RECALL`` at any size.
3. All links lie inside the groups found so. There every pair is compared, block
   by block, to count each vector's links; a group denser than the window
   loses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import in_order, store
from fitweave.llm.components import connected_components

SIMILARITY = 0.93
WINDOW = 512      # fewest following vectors that each one is compared with
BLOCK = 1_024     # consecutive vectors compared by one task at a time
RECALL = 0.995    # chance that some pass brings a pair together
HASHES = 64       # planes of a pass


def number_of_passes(n: int, similarity: float = SIMILARITY, window: int = WINDOW,
                     recall: float = RECALL) -> int:
    """Passes after which a pair of the given similarity among ``n`` vectors was compared.

    Two vectors that agree on their first log2(n / window) hashes stand within a
    window, as hashes halve the vectors. They agree on each with the chance that a random
    plane doesn't part them.
    """
    together = (1 - math.acos(similarity) / math.pi) ** max(0, math.ceil(math.log2(max(n, 1) / window)))
    return 1 if together >= recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosines of all rows; scaling by the largest component first keeps squares finite."""
    left, right = (x / np.abs(x).max(axis=1, keepdims=True) for x in (left, right))
    return left @ right.T / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))


def _hash_words(vectors: np.ndarray, number: int) -> np.ndarray:
    """The pass's hashes of each vector, as integers whose order is that of the bits."""
    planes = np.random.default_rng([number, vectors.shape[1]]).normal(size=(vectors.shape[1], HASHES))
    bits = np.packbits(vectors @ planes > 0, axis=1)
    return (bits.view(">u8").ravel().astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def _with_words(vectors: DataFrame, passes: int) -> DataFrame:
    """Each vector once per pass, with its hash word."""
    schema = "pass int, word long, id long, label string, dim int, vector array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                rows = _matrix(part.column("vector"))
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, np.int32)), pa.array(_hash_words(rows, number)),
                         *(part.column(c) for c in ("id", "label", "dim", "vector"))],
                        ["pass", "word", "id", "label", "dim", "vector"])

    return vectors.select("id", "label", "dim", "vector").mapInArrow(run, schema)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's component, from a matrix of links between rows."""
    root = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _window_links(vectors: DataFrame, passes: int, similarity: float) -> DataFrame:
    """Pairs (a, b) that join the similar vectors met in any window."""
    ordered = in_order(_with_words(vectors, passes), "sorted-vectors",
                       F.col("pass"), F.col("label"), F.col("dim"), F.col("word"))
    block = F.floor(F.col("place") / BLOCK)
    # A block's first rows also follow the block before.
    blocks = ordered.withColumn("block", F.explode(F.when(
        F.col("place") % BLOCK < WINDOW, F.array(block, block - 1)).otherwise(F.array(block))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        keys = table.select(["pass", "label", "dim"]).to_pylist()
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for lo, hi in zip(edges, edges[1:]):
            rows = _matrix(table.column("vector").slice(lo, hi - lo).combine_chunks())
            root = _roots(np.triu(_cosines(rows, rows) >= similarity, 1))
            ids = table.column("id").slice(lo, hi - lo).to_numpy()
            moved = np.flatnonzero(root != np.arange(len(root)))
            a.append(ids[moved])
            b.append(ids[root[moved]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return blocks.select("block", "place", "pass", "label", "dim", "id", "vector").groupBy("block").applyInArrow(
        compare, "a long, b long")


def _link_counts(vectors: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """id and links: how many vectors, copies included, each one of a group is linked with."""
    members = store(vectors.join(groups.withColumnsRenamed({"node": "id"}), "id"), "group-members")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sized = members.join(blocks, "component").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each block meets every block of its group once, in a task of its own.
    met = sized.select("component", "id", "copies", "vector", "own",
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "component", "id", "copies", "vector", "own",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low = table.column("own").to_numpy() == key[1].as_py()
        rows, ids = _matrix(table.column("vector").combine_chunks()), table.column("id").to_numpy()
        copies = table.column("copies").to_numpy()
        if low.all():
            linked = _cosines(rows, rows) >= similarity
            np.fill_diagonal(linked, False)
            return pa.table({"id": ids, "links": linked @ copies})
        linked = _cosines(rows[low], rows[~low]) >= similarity if low.any() else np.zeros((0, len(ids)), bool)
        return pa.table({"id": np.concatenate([ids[low], ids[~low]]),
                         "links": np.concatenate([linked @ copies[~low], copies[low] @ linked])})

    return met.groupBy("component", "low", "high").applyInArrow(count, "id long, links long").groupBy(
        "id").agg(F.sum("links").alias("links"))


def link_similar(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if they have the same label and length and a cosine of
    at least ``similarity`` in double precision. ``n_links`` counts the other vectors a row is
    linked with, ``component_id`` is the smallest vec_id reachable over links, and
    ``kept`` marks the vector that has it. A null label, a null or zero vector and
    one with null or non-finite components link with nothing. A repeated row
    counts as another vector. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = store(rows.filter("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("dim", F.size("vector")), "vectors")
    largest = distinct.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 0
    groups = connected_components(store(
        _window_links(distinct, number_of_passes(largest, similarity), similarity), "vector-links"))
    groups = store(groups, "vector-groups")
    found = (distinct.join(groups.withColumnsRenamed({"node": "id"}), "id", "left")
             .join(_link_counts(distinct, groups, similarity), "id", "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))

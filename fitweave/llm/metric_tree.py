"""Exact top-k search by inner product in an M-tree.

Vectors become points of a metric space: with one more coordinate all get the
same length, so the nearest point to a query has the highest inner product. An
M-tree's inner node keeps, for each child, a pivot, the radius that covers the
points below it, and the pivot's distance to the node's own pivot; a leaf keeps
points with their distance to its pivot. A query opens nodes in order of the
least distance that they could hold and stops when that exceeds its k-th best.
Stored distances and the triangle inequality rule out children and points before
their own distance is computed. Scores are compared as integers, so bounds only
save work and never decide a result.

The index is a stored table of trees, each over a bounded number of vectors and
built once. Queries go to every tree in blocks of bounded size, and each tree
answers with its k best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitweave.llm.common import store

PAGE = 128            # points of a leaf, at most
HALVINGS = 4          # an inner node has up to 2^4 children
TREE = 16_384         # vectors of a tree, about
QUERIES = 8_192       # queries of a block, about
SLACK = 1e-6          # relative room for rounding in distance bounds
NODE = ("node long, leaf boolean, length double, refs array<long>, to_pivot array<double>, "
        "radius array<double>, points binary")


def prepare(vectors: DataFrame, key: str, vector: str, scale: float = 256.0) -> DataFrame:
    """key and the integer components floor(scale * x) of each usable vector.

    Null vectors and those with a null, NaN or infinite component are left out.
    """
    x = F.col(vector)
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (
        F.abs(v) == F.lit(float("inf"))))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("point"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector lacks components, which count as 0."""
    out = np.zeros((len(column), width))
    for i, row in enumerate(column.to_pylist()):
        out[i, :len(row)] = row
    return out


def build(ids: np.ndarray, points: np.ndarray) -> list[dict]:
    """The nodes of an M-tree over the rows of ``points``, as rows of ``NODE``; the root is node 0.

    An entry of a leaf refers to a vector's id, one of an inner node to a child.
    """
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    square = (points ** 2).sum(axis=1)
    length = square.max(initial=0.0)
    lift = np.sqrt(length - square)  # the coordinate that makes all lengths equal
    nodes: list[dict] = []

    def distance(a: int, rows: np.ndarray) -> np.ndarray:
        dot = points[rows] @ points[a] + lift[rows] * lift[a]
        return np.sqrt(np.maximum(2 * (length - dot), 0))

    def halve(rows: np.ndarray) -> list[np.ndarray]:
        """The halves nearer to either of two far points; equal points split evenly too."""
        if len(rows) <= PAGE:
            return [rows]
        one = distance(rows[distance(rows[0], rows).argmax()], rows)
        other = distance(rows[one.argmax()], rows)
        order = np.argsort(one - other, kind="stable")
        return [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]

    def middle(rows: np.ndarray) -> int:
        """The point nearest to the rows' mean."""
        centre = points[rows].mean(axis=0), lift[rows].mean()
        return rows[(points[rows] @ centre[0] + lift[rows] * centre[1]).argmax()]

    def grow(rows: np.ndarray, pivot: int | None) -> int:
        number, leaf = len(nodes), len(rows) <= PAGE
        nodes.append({})
        if leaf:
            entries, refs, radius = rows, ids[rows], np.zeros(len(rows))
        else:
            parts = [rows]
            for _ in range(HALVINGS):
                parts = [half for part in parts for half in halve(part)]
            entries = np.array([middle(part) for part in parts])
            radius = np.array([distance(e, part).max() for e, part in zip(entries, parts)])
            refs = [grow(part, e) for e, part in zip(entries, parts)]
        nodes[number] = {
            "node": number, "leaf": leaf, "length": length, "refs": refs, "radius": radius,
            "to_pivot": np.zeros(len(entries)) if pivot is None else distance(pivot, entries),
            "points": points[entries].astype("<f8").tobytes()}
        return number

    grow(np.arange(len(ids)), None)
    return nodes


class Tree:
    """An M-tree read back from its nodes; ``computed`` counts the distances of all searches."""

    def __init__(self, nodes: list[dict], width: int):
        self.length = nodes[0]["length"]
        self.nodes = {n["node"]: (n["leaf"], *(np.asarray(n[c]) for c in ("refs", "to_pivot", "radius")),
                                  np.frombuffer(n["points"], "<f8").reshape(-1, width)) for n in nodes}
        self.computed = 0

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query_id, vec_id, score) of the query's k best, not counting itself."""
        square = float(query @ query)
        slack = SLACK * (np.sqrt(square) + np.sqrt(self.length) + 1)
        best, reach = np.empty((0, 2), np.int64), np.inf  # reach: the k-th best's distance, and slack
        queue = [(0.0, 0, 0.0)]  # least distance below a node, the node, distance to its pivot
        while queue and queue[0][0] <= reach:
            _, node, to_node = heapq.heappop(queue)
            leaf, refs, to_pivot, radius, points = self.nodes[node]
            near = np.flatnonzero(np.abs(to_node - to_pivot) - radius <= reach)
            self.computed += len(near)
            dot = points[near] @ query
            if leaf:
                new = np.stack([-dot.astype(np.int64), refs[near]], 1)[refs[near] != query_id]
                best = np.concatenate([best, new])
                best = best[np.lexsort((best[:, 1], best[:, 0]))[:k]]
                if len(best) == k:
                    reach = np.sqrt(max(square + self.length + 2.0 * best[-1, 0], 0)) + slack
                continue
            to_child = np.sqrt(np.maximum(square + self.length - 2 * dot, 0))
            least = np.maximum(to_child - radius[near], 0)
            for entry in zip(least.tolist(), refs[near].tolist(), to_child.tolist()):
                if entry[0] <= reach:
                    heapq.heappush(queue, entry)
        return [(int(query_id), int(i), int(-s)) for s, i in best]


def top_k(points: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest inner products of each query.

    ``points`` come from :func:`prepare`; queries are the rows where ``is_query``
    holds and never match their own id. Ties go to the smaller vec_id. Scores are
    exact while components stay below 2^20 and vectors below 2^12 components.
    Repeated rows of an id count once.
    """
    points = store(points.dropDuplicates(["vec_id"]), "points")
    n, width = points.agg(F.count("*"), F.max(F.size("point"))).first()
    width = max(width or 0, 1)
    n_queries = points.filter(is_query).count()
    trees, blocks = max(1, round(n / TREE)), max(1, round(n_queries / QUERIES))

    def deal(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def index(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        nodes = build(rows["vec_id"].to_numpy(), _matrix(rows["point"], width))
        return pa.Table.from_pylist([{"tree": key[0].as_py(), **n} for n in nodes], pa.schema(
            [("tree", pa.int32()), ("node", pa.int64()), ("leaf", pa.bool_()), ("length", pa.float64()),
             ("refs", pa.list_(pa.int64())), ("to_pivot", pa.list_(pa.float64())),
             ("radius", pa.list_(pa.float64())), ("points", pa.binary())]))

    indexed = store(points.select("vec_id", "point", deal(trees).alias("tree")).groupBy("tree")
                    .applyInArrow(index, f"tree int, {NODE}"), "trees")
    asked = points.filter(is_query).select(
        "vec_id", "point", deal(blocks).alias("block"), every(trees).alias("tree"))

    def search(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(nodes) and len(asked):
            tree = Tree(nodes.to_pylist(), width)
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["point"], width)):
                found += tree.search(query_id, query, k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    found = (indexed.withColumn("block", every(blocks)).groupBy("tree", "block")
             .cogroup(asked.groupBy("tree", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

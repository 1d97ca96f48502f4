"""Advised sizes of many charts for many wearers, counted block by block.

Every chart is scored for every wearer whose usual size it has. Spark brings
blocks of charts and blocks of wearers together, and each pair of blocks is scored as
arrays, so a pair of chart and wearer costs some arithmetic and no row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES
from fitweave.operators.fit import garment_measure

CHARTS = 20_000  # about as many charts in a block
WEARERS = 20_000  # about as many wearers in a block
CELLS = 16_384  # scores worked out at a time, which fit the processor's cache


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values, with 0 for nulls, and 1.0 where there is a value."""
    known = column.is_valid().to_numpy(zero_copy_only=False)
    return pc.fill_null(column, 0.0).to_numpy(zero_copy_only=False), known.astype(float)


def _hits(first: np.ndarray, length: np.ndarray, worn: np.ndarray, garments: list, bodies: list) -> tuple:
    """Scored wearers of each chart, and those for whom the worn size scores least.

    ``first`` and ``length`` say where a chart's sizes stand in ``garments``, longest charts
    first; ``worn`` is the place of the worn size in the chart. Ties go to the earlier size.
    """
    shape = (len(first), len(bodies[0][0]))
    best, chosen = np.full(shape, np.inf), np.full(shape, -1)
    for place in range(length[0]):
        charts = int(np.searchsorted(-length, -place))  # those that have a size at this place
        at = first[:charts] + place
        total, count = np.zeros((charts, shape[1])), np.zeros((charts, shape[1]))
        for (g, measured), (u, ease, known) in zip(garments, bodies):
            gap = g[at, None] - u
            gap -= ease
            gap *= gap
            both = measured[at, None] * known
            gap *= both
            total += gap
            count += both
        with np.errstate(invalid="ignore", divide="ignore"):
            score = total / count
        score[np.isnan(score)] = np.inf
        better = (count > 0) & ((score < best[:charts]) | (chosen[:charts] < 0))
        best[:charts][better] = score[better]
        chosen[:charts][better] = place
    return (chosen >= 0).sum(axis=1), (chosen == worn[:, None]).sum(axis=1)


def _count(key: tuple[pa.Scalar, ...], charts: pa.Table, wearers: pa.Table) -> pa.Table:
    """Pairs and hits of a block of charts of one category and gender with a block of wearers."""
    pairs = hits = 0
    if charts.num_rows and wearers.num_rows:
        lists = charts.combine_chunks().to_batches()[0]["sizes"]
        length = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(int)
        first, (names, *measures) = np.cumsum(length) - length, lists.flatten().flatten()
        chart = np.repeat(np.arange(len(length)), length)
        garments = [_numbers(m) for m in measures]
        people = wearers.combine_chunks().to_batches()[0]
        bodies = []
        for n in BASE_NAMES:
            (u, has_body), (ease, has_ease) = _numbers(people[f"u_{n}"]), _numbers(people[f"e_{n}"])
            bodies.append((u, ease, has_body * has_ease))
        labels = pc.unique(people["worn"])
        size = pc.fill_null(pc.index_in(names, value_set=labels), -1).to_numpy()
        usual = pc.index_in(people["worn"], value_set=labels).to_numpy()
        for label in range(len(labels)):
            who, at = np.flatnonzero(usual == label), np.flatnonzero(size == label)
            at = at[np.argsort(-length[chart[at]], kind="stable")]
            for w in range(0, len(who), 1024):
                some = [tuple(x[who[w:w + 1024]] for x in body) for body in bodies]
                step = max(1, CELLS // len(some[0][0]))
                for a in range(0, len(at), step):
                    own = chart[at[a:a + step]]
                    n, hit = _hits(first[own], length[own], at[a:a + step] - first[own], garments, some)
                    pairs, hits = pairs + int(n.sum()), hits + int(hit.sum())
    return pa.table({"category": pa.array([key[0].as_py()], pa.string()), "gender": pa.array([key[1].as_py()], pa.string()),
                     "pairs": pa.array([pairs], pa.int64()), "hits": pa.array([hits], pa.int64())})


def count_best_sizes(charts: DataFrame, wearers: DataFrame) -> DataFrame:
    """Per category and gender: scored pairs, and those whose best size is the one worn.

    ``wearers`` has a row for each wearer, category and gender they are advised in, with
    ``worn``, body measures ``u_<dim>`` and the ease ``e_<dim>`` to advise them with.
    Pairs without a counted dimension are skipped.
    """
    blocks, parts = 1 + charts.count() // CHARTS, 1 + wearers.count() // WEARERS
    sizes = F.transform("chart", lambda c: F.struct(
        c["size"].alias("size"), *[garment_measure(n, lambda m: c[m]).alias(n) for n in BASE_NAMES]))
    left = charts.select("category", "gender", sizes.alias("sizes"),
                         F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    numbers = [f"{p}_{n}" for p in "ue" for n in BASE_NAMES]
    right = wearers.filter(F.col("worn").isNotNull()).select(  # new names, as wearers may derive from the charts
        F.col("category").alias("_category"), F.col("gender").alias("_gender"), "worn", *[F.col(c).cast("double").alias(c) for c in numbers],
        F.pmod(F.xxhash64("worn", *numbers), F.lit(parts)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    keys = ["category", "gender", "block", "part"]
    counted = left.groupBy(*keys).cogroup(right.groupBy("_category", "_gender", "block", "part")).applyInArrow(
        _count, "category string, gender string, pairs long, hits long")
    return (counted.groupBy("category", "gender").agg(F.sum("pairs").alias("pairs"), F.sum("hits").alias("hits"))
            .filter(F.col("pairs") > 0).withColumn("hit_rate", F.col("hits") / F.col("pairs")))

"""Deal rows into shards under a byte limit by extendible hashing.

A shard is a prefix of hash bits. The directory starts with one shard that holds
everything; a shard over the limit, and only such a one, is split on its next
bit, until each fits. Instead of splitting row by row, Spark sums the bytes of
fine hash cells once, rolls them up over all shorter prefixes, and keeps the
shortest prefix that fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import store

SPARE_BITS = 3    # cells are this many splits finer than even shards would need
STEP_BITS = 8     # further splits looked at together for cells that are still too large


def _bits(depth: int, width: int) -> Column:
    """The next ``width`` bits of a row's hash after ``depth`` bits, as text of 0s and 1s."""
    text = F.concat(F.lpad(F.bin("_hash"), 64, "0"), F.lpad(F.bin("_salt"), 64, "0"))
    return F.substring(text, depth + 1, width)


def _leaves(cells: DataFrame, width: int, limit: int) -> DataFrame:
    """The shortest prefix that fits, for each cell; null for a cell that doesn't fit itself."""
    nodes = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(width))).alias("_depth"))
    node = F.struct("_parent", F.substring("_cell", F.lit(1), F.col("_depth")).alias("prefix"))
    sums = (nodes.withColumn("_node", node).groupBy("_node")
            .agg(F.sum("_bytes").alias("shard_bytes"), F.sum("_rows").alias("_n")))
    fits = sums.filter((F.col("shard_bytes") <= limit) | (F.col("_n") == 1))
    return (nodes.withColumn("_node", node).join(fits, "_node")
            .groupBy("_parent", "_cell")
            .agg(F.min_by(F.struct("_node.prefix", "shard_bytes"), "_depth").alias("_leaf")))


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """One row per row of ``rows``: its key, bytes, shard and the shard's bytes.

    The first bits come from a hash of the key, so a key's rows stay together
    while they fit. A key with more bytes than a shard holds is split on the bits
    of a hash of its rows. Only a single row larger than ``limit`` exceeds it, in
    a shard of its own. Null keys are a key like any other; an empty table gives
    no shard. A null size counts as 0 bytes.
    """
    # The salt tells equal rows apart. It is stored, so a retried task sees the same one.
    sized = store(rows.select(
        F.col(key), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(key).alias("_hash"),
        F.xxhash64(F.monotonically_increasing_id(), F.lit(1)).alias("_salt")), "sized")
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    width = min(60, math.ceil(math.log2(max(total / limit, 1))) + SPARE_BITS)
    open_rows = sized.withColumn("_parent", F.lit(""))
    depth, placed = 0, []
    while True:
        celled = open_rows.withColumn("_cell", _bits(depth, width))
        cells = store(celled.groupBy("_parent", "_cell").agg(
            F.sum("n_bytes").alias("_bytes"), F.count("*").alias("_rows")), "cells")
        leaves = store(_leaves(cells, width, limit), "leaves")
        found = celled.join(leaves, ["_parent", "_cell"])
        placed.append(found.select(
            key, "n_bytes", F.concat("_parent", "_leaf.prefix").alias("shard"),
            F.col("_leaf.shard_bytes").alias("shard_bytes")))
        too_large = cells.join(leaves, ["_parent", "_cell"], "left_anti")
        if too_large.isEmpty():
            break
        open_rows = store(
            celled.join(too_large.select("_parent", "_cell"), ["_parent", "_cell"], "left_semi")
            .withColumn("_parent", F.concat("_parent", "_cell")).drop("_cell"), "open-rows")
        # A key's own bits can't split it, so what is left goes on with the salt.
        depth, width = max(depth + width, 64), STEP_BITS
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out


def write_shards(rows: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` with one folder per shard; ``key`` must be unique."""
    (rows.join(shards.select(key, "shard"), key).repartition("shard")
     .write.partitionBy("shard").parquet(path))

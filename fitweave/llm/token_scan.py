"""Count the tokens of each document in flat, unindexed token files.

A flat file is nothing but token ids, each document's followed by an end id.
Tasks read fixed blocks of a file and find the end ids with one vectorised
comparison. A document may begin in an earlier block, so the blocks' last end
positions and counts go through a prefix scan, which places each block's first
document. Blocks, not files, are the unit of work, so one huge file is no problem.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitweave.llm.common import store
from fitweave.llm.huffman_files import file_system

BLOCK_BYTES = 16 << 20
BLOCKS_PER_SCAN = 4_096   # blocks that one task scans; longer files are scanned in two levels


def list_blocks(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, size and block number of every block of the files in ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
             .select("path", F.col("length").alias("size")).filter("size > 0"))
    last = F.floor((F.col("size") - 1) / block_bytes)
    return files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))


def document_lengths(blocks: DataFrame, end_id: int, width: int = 2,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, doc_no (from 0), start and n_tokens (with the end id) of every document.

    ``width`` is the bytes of an id. Ids after a file's last end id are a document
    that was not ended; it counts too. An empty file has no document.
    """

    def scan(batches):
        for batch in batches:
            for path, size, block in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "block"))):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - block * block_bytes),
                                                     block * block_bytes), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + 1
                if (block + 1) * block_bytes >= size and (not len(ends) or ends[-1] < len(ids)):
                    ends = np.append(ends, len(ids))
                ends += block * (block_bytes // width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([len(ends)]),
                     pa.array([int(ends[-1]) if len(ends) else None], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "n", "last", "ends"])

    n = max(1, min(blocks.count(), 100_000))
    found = store(blocks.repartition(n, "path", "block").mapInArrow(
        scan, "path string, block long, n long, last long, ends array<long>"), "ends")

    # Prefix scan: within groups of blocks, then over the groups' totals.
    small = found.select("path", "block", "n", "last", F.floor(F.col("block") / BLOCKS_PER_SCAN).alias("group"))
    earlier = (Window.unboundedPreceding, -1)
    inner = Window.partitionBy("path", "group").orderBy("block").rowsBetween(*earlier)
    outer = Window.partitionBy("path").orderBy("group").rowsBetween(*earlier)
    groups = small.groupBy("path", "group").agg(F.sum("n").alias("n"), F.max("last").alias("last")).select(
        "path", "group", F.sum("n").over(outer).alias("docs_before"), F.max("last").over(outer).alias("end_before"))
    placed = (small.select("path", "group", "block", F.sum("n").over(inner).alias("docs"),
                           F.max("last").over(inner).alias("end"))
              .join(groups, ["path", "group"])
              .select("path", "block",
                      (F.coalesce("docs", F.lit(0)) + F.coalesce("docs_before", F.lit(0))).alias("docs"),
                      F.coalesce("end", "end_before", F.lit(0)).alias("end")))
    starts = F.concat(F.array("end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    return (found.filter("n > 0").join(placed, ["path", "block"])
            .select("path", "docs", F.posexplode(F.arrays_zip(starts.alias("start"), "ends")).alias("i", "doc"))
            .select("path", (F.col("docs") + F.col("i")).alias("doc_no"), "doc.start",
                    (F.col("doc.ends") - F.col("doc.start")).alias("n_tokens")))

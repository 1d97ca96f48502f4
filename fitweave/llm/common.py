"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitweave.session import new_work_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The shuffle files behind it are of no more use and are freed at once.
    """
    spark, path = df.sparkSession, new_work_path(df.sparkSession, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The document's fold: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def slices(texts: list[str | None], max_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of whole texts of about ``max_chars``; null is the empty text.

    Yields the position of the run's first text and the run. A longer text is a
    run of its own, so no text is ever cut.
    """
    first, size = 0, 0
    for at, text in enumerate(texts):
        n = len(text or "")
        if at > first and size + n > max_chars:
            yield first, [t or "" for t in texts[first:at]]
            first, size = at, 0
        size += n
    if first < len(texts):
        yield first, [t or "" for t in texts[first:]]


_kept: list[tuple[str, str, object]] = []


def per_worker(name: str, version: str, make: Callable[[], object]) -> object:
    """An object that a Python worker keeps between tasks.

    A worker keeps only the one asked for last, so that the memos of a
    pipeline's earlier steps don't fill its memory.
    """
    if not _kept or _kept[0][:2] != (name, version):
        _kept.clear()
        _kept.append((name, version, make()))
    return _kept[0][2]


def sampled(key: Column, share: float) -> Column:
    """Whether a row belongs to a sample of about this share, decided by its key's hash."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))


class WordMemo:
    """Values of words, computed once per distinct word and Python worker.

    ``compute`` maps a list of distinct words to an array with one row each.
    Beyond ``limit`` words the memo starts anew, which bounds its memory and
    changes no result.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], limit: int = 500_000):
        self._compute, self._limit = compute, limit
        self._index: dict = {}
        self._values: np.ndarray | None = None

    def rows(self, words: list) -> np.ndarray:
        new = list(set(words).difference(self._index))
        if new and self._index and len(self._index) + len(new) > self._limit:
            self._index.clear()
            new = list(set(words))
        used = len(self._index)
        if new or self._values is None:
            values = self._compute(new)
            need = used + len(new)
            if self._values is None or need > len(self._values):
                grown = np.empty((max(need, 2 * used, 1024), *values.shape[1:]), values.dtype)
                if used:
                    grown[:used] = self._values[:used]
                self._values = grown
            self._values[used:need] = values
            self._index.update(zip(new, range(used, need)))
        at = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        return self._values[at]


def text_slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut an Arrow text column into runs of whole texts of about ``max_bytes``; null is the empty text.

    Like ``slices``, but only one run at a time becomes Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        base = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
        yield first, [t or "" for t in column.slice(first, last - first).to_pylist()]
        first = last


def in_order(df: DataFrame, label: str, *keys: Column) -> DataFrame:
    """``df``, stored, with each row's ``place`` (from 0, without gaps) in the order of ``keys``.

    The rows are range-partitioned, so no key or group has to fit into one task;
    ties are broken by the rows' place in the input, which also splits them.
    Only a row count per partition is broadcast.
    """
    marked = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = store(marked.orderBy(*keys, "_tie").drop("_tie")
                    .withColumn("_at", F.monotonically_increasing_id()), label)
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(part.alias("_part")).count()
               .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    return (ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("place", F.col("_before") + F.col("_at") - F.shiftleft("_part", 33))
            .drop("_part", "_before", "_at"))

"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; every piece is then an item of a bin
packing problem. The instance is a count per piece length, at most ``capacity``
numbers however large the corpus is. A dominance reduction first fixes item
sets that some best packing contains (two pieces that fill a sequence exactly,
or the only sets that could go with a piece). Best-fit decreasing packs the
rest. Both work on whole runs of equal sequences, so the plan stays small, and
Spark looks up each piece's place from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitweave.llm.common import store, text_slices
from fitweave.llm.tokens import encoder

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
ROWS_PER_BUCKET = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                 end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs(doc_id, text)``, append ``end_id``, cut what exceeds ``capacity``.

    All pieces of a cut document but the first are full. A null text is an empty
    one and still has its end id. With ``keep_ids`` a column ``ids`` holds each
    piece's token ids.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = PIECE + (", ids array<int>" if keep_ids else "")

    def cut(batches):
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                rows = []
                for doc_id, ids in zip(doc_ids[first:], encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    stop = (n - 1) % capacity + 1
                    start, piece = 0, 0
                    while start < n:
                        part = ids[4 * start:4 * stop]
                        row = (doc_id, piece, start, stop - start, zlib.crc32(part))
                        rows.append(row + ((np.frombuffer(part, "<i4"),) if keep_ids else ()))
                        start, stop, piece = stop, stop + capacity, piece + 1
                names = [c.split()[0] for c in schema.split(", ")]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                         pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


class Plan:
    """Runs of sequences that hold the same lengths at the same offsets."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self._placed: dict[int, int] = {}
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, n: int, first_sequence: int, offset: int) -> None:
        rank = self._placed.get(length, 0)
        self.runs.append((length, rank, first_sequence, offset))
        self._placed[length] = rank + n


def fix_dominant_sets(left: dict[int, int], plan: Plan) -> None:
    """Fix sequences that some best packing contains and take their pieces out of ``left``.

    For a piece j and the longest piece k that fits beside it, {j, k} dominates
    every other sequence with j if k fills the room exactly, if no two pieces fit
    beside j, or if no three do and k is at least as long as any two that fit.
    """
    cap = plan.capacity
    changed = True
    while changed:
        changed = False
        for j in sorted(left, reverse=True):
            while left.get(j):
                lengths = sorted(x for x, n in left.items() if n and (x != j or n > 1))
                at = bisect.bisect_right(lengths, cap - j)
                if not at:
                    first = plan.open(left[j])
                    plan.place(j, left.pop(j), first, 0)
                    changed = True
                    break
                k = lengths[at - 1]
                if k != cap - j and not _only_one_matters(left, lengths[:at], j, k, cap - j):
                    break
                n = left[j] // 2 if j == k else min(left[j], left[k])
                first = plan.open(n)
                plan.place(j, n, first, 0)
                left[j] -= n
                plan.place(k, n, first, j)
                left[k] -= n
                changed = True
        for x in [x for x, n in left.items() if not n]:
            del left[x]


def _only_one_matters(left: dict[int, int], fits: list[int], j: int, k: int, room: int) -> bool:
    shortest = [x for x in fits[:3] for _ in range(min(3, left[x] - (x == j)))][:3]
    if len(shortest) < 2 or shortest[0] + shortest[1] > room:
        return True
    if len(shortest) == 3 and sum(shortest) <= room:
        return False
    best, hi = 0, len(fits) - 1
    for lo, a in enumerate(fits):
        while hi > lo and a + fits[hi] > room:
            hi -= 1
        if hi > lo:
            best = max(best, a + fits[hi])
        if 2 * a <= room and left[a] - (a == j) > 1:
            best = max(best, 2 * a)
    return k >= best


def best_fit(left: dict[int, int], plan: Plan) -> None:
    """Best-fit decreasing over runs of sequences with equal room."""
    room_left: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in room_left:
                bisect.insort(rooms, room)
                room_left[room] = []
            room_left[room].append((first, n))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = room_left[room].pop()
                if not room_left[room]:
                    del room_left[room], rooms[at]
            else:
                room, count = plan.capacity, -(-n // (plan.capacity // length))
                first = plan.open(count)
            each = room // length
            used = min(count, n // each) if n >= each else 0
            if not used:  # the last few pieces share one sequence
                used, each = 1, n
            for slot in range(each):
                plan.place(length, used, first, plan.capacity - room + slot * length)
            n -= used * each
            keep(room - each * length, first, used)
            keep(room, first + used, count - used)
    left.clear()


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Plan the packing of ``counts[length]`` pieces of each length."""
    plan, left = Plan(capacity), {x: n for x, n in counts.items() if n}
    fix_dominant_sets(left, plan)
    best_fit(left, plan)
    return plan


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces(doc_id, piece, length, ...)``.

    Pieces lie in their sequence without gaps from offset 0. Equal pieces of
    repeated rows each get a place of their own.
    """
    columns = pieces.columns
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    keys = (runs[:, 0] << 44) + runs[:, 1]

    # Rank within a length in two steps, so that no task holds all pieces of a common one.
    buckets = max(1, sum(counts.values()) // ROWS_PER_BUCKET)
    dealt = pieces.withColumn(
        "_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1)
              .join(bases, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_base"))
              .select(*columns, "_rank"))

    def look_up(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            run = runs[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*columns, "sequence_id", "offset"])

    types = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(look_up, f"{types}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every piece of ``docs`` with its place in a sequence of at most ``capacity`` tokens."""
    pieces = store(token_pieces(docs, tokenizer_path, capacity, end_id, keep_ids), "pieces")
    return assign_sequences(pieces, capacity)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with ``keep_ids``."""
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                              lambda p: p["ids"])).alias("ids"))

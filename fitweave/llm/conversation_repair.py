"""Repair conversations so that user and assistant take turns, at the least cost.

Each message becomes one letter for its role and fault, and a conversation a string
of letters. The cheapest repair is a shortest path through the states of the
wanted order of roles. A run of equal letters moves the costs of all states
by a power of the letter's min-plus matrix, so a run of any length costs a
logarithm of matrix steps; powers are cached. The costs at the runs' borders
are found from the end; choices are then read off from the start.

Positions in conversations come from a sort over all rows, so a long conversation
is spread over many tasks. Only two things need it in one: its letters, a byte a
message like the audit that is returned, and the checksum, which reads the
texts as a stream.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import in_order, store

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5  # costs; keeping a message is free
SEGMENT = 4_096     # messages whose letters or edits travel in one row
FAR = 1 << 40       # no way

# States: nothing said yet, system spoke, user spoke, assistant spoke.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = np.array([0, FAR, FAR, 0])
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # whose turn it is
# One letter for each role (system, user, assistant, other) and fault, in this order.
FAULTS = {"": "suax", "blank": "bcde", "duplicate": "ijkl", "truncated": "SUAX"}
ROLE = {letter: role for letters in FAULTS.values() for letter, role in zip(letters, "suax")}
# Edits: keep, delete, give to user or assistant, insert user or assistant.
AUDIT = str.maketrans("UAua", "RRII")
SPACE = r"\x20\x09-\x0D"


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Min-plus product: the least cost of one step and then another."""
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), FAR)


@functools.cache
def _inserting() -> np.ndarray:
    """Least cost from state to state by insertions alone."""
    step = np.full((4, 4), FAR)
    np.fill_diagonal(step, 0)
    for state, after in NEXT.items():
        step[state, after] = INSERT
    return _then(_then(step, step), step)


@functools.cache
def _power(letter: str, exponent: int) -> np.ndarray:
    """Least cost from state to state over 2**exponent messages of a letter, with insertions before each."""
    if exponent:
        half = _power(letter, exponent - 1)
        return _then(half, half)
    step = np.full((4, 4), FAR)
    np.fill_diagonal(step, DELETE)
    if letter in FAULTS[""] + FAULTS["truncated"]:
        extra = TRUNCATED if letter in FAULTS["truncated"] else 0
        for state, after in NEXT.items():
            step[state, after] = REROLE + extra
        for state, after in KEPT.get(ROLE[letter], {}).items():
            step[state, after] = extra
    return _then(_inserting(), step)


def _before(letter: str, length: int, costs: np.ndarray) -> np.ndarray:
    """Costs to the end before a run, from those behind it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = (_power(letter, exponent) + costs).min(axis=1)
    return costs


def _inside(letter: str, length: int, costs: np.ndarray) -> list[list[int]]:
    """Costs to the end before each message of a run and behind the last, by doubling."""
    rows = costs[None]
    for exponent in range(length.bit_length()):
        rows = np.concatenate([rows, (rows[:, None, :] + _power(letter, exponent)[None]).min(axis=2)])
    return rows[length::-1].tolist()


def _unroll(letters: str) -> tuple[int, list[str]]:
    """Cost of the cheapest repair and its edits at each message; the audit is the ASCII-least."""
    runs = [(letter, sum(1 for _ in same)) for letter, same in groupby(letters)]
    behind = [(_inserting() + ENDS).min(axis=1)]
    for letter, length in reversed(runs):
        behind.append(_before(letter, length, behind[-1]))
    cost, state, edits = int(behind.pop()[START]), START, []
    for letter, length in runs:
        costs = _inside(letter, length, behind.pop())
        fixed = letter in FAULTS["blank"] + FAULTS["duplicate"]
        extra = TRUNCATED if letter in FAULTS["truncated"] else 0
        kept = KEPT.get(ROLE[letter], {})
        for now, later in zip(costs, costs[1:]):
            edit = ""
            while True:
                turn = NEXT[state]
                if now[state] == DELETE + later[state]:
                    edit += "D"
                elif now[state] == INSERT + now[turn]:
                    edit, state = edit + ("u" if turn == USER else "a"), turn
                    continue
                elif not fixed and state in kept and now[state] == extra + later[kept[state]]:
                    edit, state = edit + "K", kept[state]
                else:
                    edit, state = edit + ("U" if turn == USER else "A"), turn
                break
            edits.append(edit)
    while ENDS[state]:
        state = NEXT[state]
        edits[-1] += "u" if state == USER else "a"
    return cost, edits


_solved = functools.lru_cache(maxsize=50_000)(_unroll)


def cheapest_edits(letters: str) -> tuple[int, list[str]]:
    """Like ``_unroll``; most conversations are short and alike, so their repairs are remembered."""
    return _solved(letters) if len(letters) <= 16 else _unroll(letters)


def _letter(text: Column, role: Column, repeated: Column) -> Column:
    """The letter of a message's role and first fault."""
    last = F.right(F.regexp_replace(text, f"[{SPACE}]+$", ""), F.lit(1))
    fault = (F.when(last == "", "blank").when(repeated, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    place = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left(role, F.lit(1))), F.lit(0)), F.lit(4))
    place = F.when(role == "", 4).otherwise(place)
    letters = F.create_map(*(F.lit(x) for pair in FAULTS.items() for x in pair))
    return F.substring(F.element_at(letters, fault), place, F.lit(1))


def _marked(conversations: DataFrame) -> DataFrame:
    """Messages in order: conv_id, turn, role, text, place and letter."""
    spaced = conversations.select("conv_id", F.col("turn").cast("long"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    # Rows of one turn are ordered by role and text; long texts don't go into the sort's sample.
    placed = in_order(spaced, "messages", F.col("conv_id"), F.asc_nulls_first("turn"), F.left("role", F.lit(100)),
                      F.left("text", F.lit(100)), F.xxhash64("role", "text"))
    said = F.sha2(F.concat_ws("\n", F.sha2("role", 256), "text"), 256)
    first = placed.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select(
        "place", F.lit(False).alias("_again"))
    return store(placed.join(first, "place", "left").select(
        "conv_id", "turn", "role", "text", "place",
        _letter(F.col("text"), F.col("role"), F.coalesce("_again", F.lit(True))).alias("letter")), "marked-messages")


def _string(order: str, value: str) -> Column:
    """A group's strings joined in order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def _plans(marked: DataFrame) -> DataFrame:
    """The repair of each conversation, in rows of ``SEGMENT`` messages.

    place is that of the row's first message and edits has an entry for each;
    the counts and the audit stand in the conversation's first row.
    """
    letters = (marked.groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("segment"))
               .agg(F.min("place").alias("place"), _string("place", "letter").alias("letters"))
               .groupBy("conv_id").agg(F.min("place").alias("place"), _string("segment", "letters").alias("letters")))

    names = ["place", "edits", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def repair(place: int, letters: str) -> Iterator[tuple]:
        cost, edits = cheapest_edits(letters)
        roles = letters.translate(str.maketrans(ROLE))
        counts = [sum(map(letters.count, FAULTS[f])) for f in ("blank", "duplicate", "truncated")]
        illegal = len(edits) - 1 - sum(map(roles.count, ("su", "ua", "au")))
        yield place, edits[:SEGMENT], *counts, illegal, cost, "".join(edits).translate(AUDIT)
        for at in range(SEGMENT, len(edits), SEGMENT):
            yield place + at, edits[at:at + SEGMENT], None, None, None, None, None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for i, (place, letters) in enumerate(zip(batch.column("place").to_pylist(), batch.column("letters"))):
                for row in repair(place, letters.as_py()):
                    owner.append(i)
                    rows.append(row)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["conv_id", *names])

    types = [pa.int64(), pa.list_(pa.string()), *[pa.int64()] * 5, pa.string()]
    kind = marked.schema["conv_id"].dataType.simpleString()
    return letters.mapInArrow(run, f"conv_id {kind}, place long, edits array<string>, blank long, duplicate long, "
                                   "truncated long, illegal long, cost long, audit string")


def _repaired(marked: DataFrame, plans: DataFrame) -> DataFrame:
    edits = plans.select(F.col("place").alias("_first"), F.posexplode("edits").alias("_at", "_edits")).select(
        (F.col("_first") + F.col("_at")).alias("place"), "_edits")
    edit = F.col("edit")
    new = marked.join(edits, "place").select(
        "conv_id", "turn", "place", "role", "text", F.posexplode(F.split("_edits", "")).alias("step", "edit"))
    return new.filter(edit != "D").select(
        "conv_id", "place", "step", "turn",
        F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant").alias("role"),
        F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of every repaired conversation: conv_id, place, step, turn, role and text.

    (place, step) is their order. An inserted message is empty and has the turn of its neighbour.
    See ``repair_report`` for the rules.
    """
    marked = _marked(conversations)
    return _repaired(marked, _plans(marked))


def _checksums(messages: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines; a conversation passes as a stream."""
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest, type_ = None, None, None
        for batch in batches:
            ids, type_ = batch.column("conv_id").to_pylist(), batch.column("conv_id").type
            done = []
            for conv_id, line in zip(ids, batch.column("line")):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_buffer())
            yield pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in done], type_), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([open_id], type_), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = messages.select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(
        run, f"conv_id {kind}, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and checksum of every conversation in (conv_id, turn, role, text).

    A conversation's messages are taken by turn, those without one first, and within a turn by role
    and text. ``gaps`` counts missing turn numbers, ``illegal`` neighbouring
    messages whose roles don't follow each other. Each message has one fault at most: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no stop at its end).

    Repaired, a conversation is empty, or a system message may come first and then
    user and assistant take turns, ending with the assistant; only a role's first letter
    counts. ``audit`` lists the edits: K keeps a message, R gives it to user or
    assistant (1), D deletes it (2) and I inserts an empty one (5). Blank and duplicate messages must go,
    and a truncated one that stays costs 5 more. Of equally cheap audits the ASCII-least is
    taken. ``repaired_sha256`` is that of the repaired "role:text" lines.

    A null role or text is one space. A repeated row is a duplicate. Messages without a conv_id
    form one conversation. Other columns are ignored.
    """
    marked = _marked(conversations)
    plans = store(_plans(marked), "repairs")
    turns = marked.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    sums = _checksums(_repaired(marked, plans))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    # Grouping, unlike a join, also brings rows without a conv_id together.
    parts = (plans.filter("audit is not null").select("conv_id", F.lit(None).cast("long").alias("gaps"), *counts)
             .unionByName(turns, allowMissingColumns=True).unionByName(sums, allowMissingColumns=True))
    return parts.groupBy("conv_id").agg(
        *(F.max(c).alias(c) for c in ["gaps", *counts]),
        F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

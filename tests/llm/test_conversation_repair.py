"""Conversation repairs against a search through all edits. All messages are made up for the tests."""

import hashlib
import heapq
import random

from fitweave.llm import conversation_repair
from fitweave.llm.conversation_repair import cheapest_edits, repair_report, repaired_messages

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, letter string"
NAMES = {"u": "user", "a": "assistant"}


def search(rows):
    """Least cost, its least audit, and the repaired lines, by trying edits in order of cost."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, state, said = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return cost, audit, list(said)
        turn = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, turn, (*said, f"{NAMES[turn]}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, said))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, turn, (*said, f"{NAMES[turn]}:{text}")))
                if role[:1] == turn or role[:1] == "s" and not state:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*said, f"{role}:{text}")))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        found.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, said = search(found)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(f == name for _, _, f in found) for name in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:])),
            cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()), said


def conversations(seed, n, longest):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", None, "umpire", "User"]
    texts = ["Yes.", "No!", "What?", "cut off", "", None, " \t", "stop. \n", "ends oddly.\x1c", "¿Sí? ", "long " * 40]
    return {c: [(rng.choice([None, t, t, t, t + 3]), rng.choice(roles[:2] * 3 + roles), rng.choice(texts) if rng.random() < .5
                 else f"Number {rng.random()}.") for t in range(rng.randint(1, longest))] for c in [None, *range(n)]}


def rows_of(talks):
    return [(c, *m, "clash") for c, messages in talks.items() for m in messages]


def report(spark, talks):
    found = repair_report(spark.createDataFrame(rows_of(talks), SCHEMA).repartition(4)).collect()
    assert len(found) == len(talks)
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_repairs_equal_those_of_a_search(spark):
    talks = conversations(1, 150, 9)
    assert report(spark, talks) == {c: expected(m)[0] for c, m in talks.items()}


def test_long_conversations_are_cut_into_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT", 8)
    talks = conversations(2, 6, 90)
    talks[7] = [(i, "user", f"Again {i}.") for i in range(300)]
    assert report(spark, talks) == {c: expected(m)[0] for c, m in talks.items()}


def test_repaired_messages_are_the_lines_of_the_checksum(spark):
    talks = conversations(3, 20, 12)
    found = repaired_messages(spark.createDataFrame(rows_of(talks), SCHEMA)).orderBy("place", "step").collect()
    for conv_id, messages in talks.items():
        assert [f"{r.role}:{r.text}" for r in found if r.conv_id == conv_id] == expected(messages)[1]


def test_runs_of_any_length():
    """A million messages of one user: all but one go, and one answer is put in, or roles change."""
    cost, edits = cheapest_edits("u" * 1_000_001)
    assert cost == 500_000 + 2 and len(edits) == 1_000_001


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

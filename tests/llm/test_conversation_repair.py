"""Conversation repair against an exhaustive search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from aspectra.llm import conversation_repair
from aspectra.llm.conversation_repair import repair, repair_reports, repaired_turns

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try edits in the order of their cost, then of their initials, until the roles are right."""
    heap = [(0, "", 0, ())]
    seen = set()
    while True:
        cost, audit, i, done = heapq.heappop(heap)
        if (cost, audit, i, done) in seen:
            continue
        seen.add((cost, audit, i, done))
        roles = "".join((r or "-")[:1] for r, _ in done)
        pairs = roles.removeprefix("s")
        if pairs != ("ua" * len(pairs))[:len(pairs)] or len(audit) > 2 * len(turns) + 3:
            continue
        if i == len(turns) and len(pairs) % 2 == 0 and roles != "s":
            return cost, audit, list(done)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*done, (role, ""))))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, done))
        if text.strip(SPACE) and turns[i] not in turns[:i]:
            late = text.rstrip(SPACE)[-1] not in ".!?"
            heapq.heappush(heap, (cost + late, audit + "K", i + 1, (*done, (role, text))))
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, (*done, (new, text))))


def made_up_conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented turns in random order, with all kinds of faults."""
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "So. and", " ", "", "Well. \n", "x", "é."]
    return {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for c in range(n)}


def test_reports_and_turns_equal_an_exhaustive_search(spark):
    given = made_up_conversations(150)
    rows = [(c, 3 * i, *turn) for c, turns in given.items() for i, turn in enumerate(turns)]
    random.Random(4).shuffle(rows)
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", place int").repartition(3)
    reports = {r.conv_id: r for r in repair_reports(frame).collect()}
    mended = {c: [] for c in given}
    for r in sorted(repaired_turns(frame).collect(), key=lambda r: r.place):
        mended[r.conv_id].append((r.role, r.text))
    for c, turns in given.items():
        cost, audit, done = cheapest(turns)
        blank = [not t.strip(SPACE) for _, t in turns]
        again = [t in turns[:i] and not blank[i] for i, t in enumerate(turns)]
        late = [not blank[i] and not again[i] and t.rstrip(SPACE)[-1] not in ".!?" for i, (_, t) in enumerate(turns)]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        r = reports[c]
        assert (r.cost, r.audit, mended[c]) == (cost, audit, done), turns
        assert (r.blank, r.duplicate, r.truncated, r.illegal) == (sum(blank), sum(again), sum(late), illegal)
        assert r.gaps == 2 * (len(turns) - 1)
        text = "\n".join(f"{role}:{t}" for role, t in done)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("blocks", [1, 3])
def test_long_conversations_equal_their_solution_in_one_piece(monkeypatch, blocks):
    rng = np.random.default_rng(2)
    kinds = [rng.choice([0, 1, 0, 1, 2, 3, 4, 8, 9], n).astype(np.int8) for n in (3, 4, 5, 40, 41, 200)]
    whole = repair(kinds)
    monkeypatch.setattr(conversation_repair, "BLOCK", 4)
    monkeypatch.setattr(conversation_repair, "BLOCKS", blocks)
    for one, other in zip(whole, repair(kinds)):
        assert one[0] == other[0] and all((a == b).all() for a, b in zip(one[1:], other[1:]))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "a."), (1, 7, "assistant", "b."), (1, 9, "user", "c."),
            (None, 1, "user", "d."), (None, 2, "assistant", "e."), (2**60 + 1, 1, "user", "f.")]
    everyone = spark.createDataFrame([(c,) for c in (1, None, 2**60 + 1, 4, 4)], "conv_id long")
    got = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA), everyone).collect()}
    assert len(got) == 4
    assert (got[1].gaps, got[1].blank, got[1].cost, sorted(got[1].audit)) == (1, 1, 5, list("DIKKK"))
    assert (got[None].cost, got[None].audit) == (0, "KK") and got[2**60 + 1].audit == "KI"
    assert got[4].asDict() == {"conv_id": 4, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
                               "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_reports(empty).count() == 0 and repaired_turns(empty).count() == 0


def test_a_conversation_longer_than_an_arrow_batch(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(25000)] + [(2, 1, "user", "a."), (0, 1, "user", "a.")]
    reports = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert reports[1].audit == "K" * 25000 and reports[0].audit == reports[2].audit == "KI"
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:25000])
    assert reports[1].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()

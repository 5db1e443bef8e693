"""Repairing the turns of conversations so that roles alternate as training needs them.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn.  Damaged ones are mended by the cheapest edits: keep a turn,
give it another role, delete it, or insert an empty one.

1. A dynamic program runs from the last turn to the first and finds what each
   state of the repair still costs.  It leaves a graph of optimal edits.
2. Several repairs can be equally cheap.  The one whose edits read first in the
   alphabet is taken.  No two optimal edits of a state share an initial, so the
   least initial points from each state to the next.  States are ranked by
   audits of one edit, then of two, four, eight and so on: the rank of a longer
   audit is that of its first half, then of the half its doubled pointer leads
   to.  The doubled pointers also read out the path of every conversation.

Both work on all conversations of a batch at once, in blocks of bounded length.
Turns arrive sorted: first what the repair must know about each turn of a
conversation, in a few bytes, then their texts.  So texts stream by, and a task
holds some 20 bytes for each turn of its longest conversation, about as much as
that conversation's audit takes in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
#: Longer conversations are solved in blocks of so many turns, so many blocks at a time.
BLOCK, BLOCKS = 256, 128

#: Kinds of turns: the initial of the role, and flags.
INITIALS = {"u": 0, "a": 1, "s": 2}
OTHER, FAULTY, TRUNCATED = 3, 4, 8
END, PADDING = 16, 17

#: States of a repair: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: An inserted or renamed turn takes the role that is due.
DUE = np.array([USER, USER, ASSISTANT, USER])
#: Initials of roles that can follow each other.
LEGAL = {(INITIALS[a], INITIALS[b]) for a, b in ("su", "ua", "au")}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Edits in the order of their initials; the end of an audit comes before all.
EDITS = "EDIKR"
STOP, DELETE, INSERT, KEEP, RENAME = range(5)
NEVER = 1 << 40

#: What the repair must know of a turn, and what is reported of a conversation.
FACTS = ["id", "numbered", "turn", "digest", "initial", "blank", "open"]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = f"id string, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each edit costs for each kind of turn in each state, and the state after it."""
    cost = np.full((PADDING + 1, len(EDITS), 4), NEVER)
    after = np.zeros((PADDING + 1, len(EDITS), 4), np.int64)
    for kind in range(END):
        initial, late = kind % 4, int(bool(kind & TRUNCATED))
        for state in range(4):
            cost[kind, DELETE, state], after[kind, DELETE, state] = 3, state
            if kind & FAULTY:
                continue
            cost[kind, RENAME, state], after[kind, RENAME, state] = 2 + late, DUE[state]
            follows = SYSTEM if initial == INITIALS["s"] else USER if initial == INITIALS["u"] else ASSISTANT
            if initial != OTHER and (follows == DUE[state] or (state == START and follows == SYSTEM)):
                cost[kind, KEEP, state], after[kind, KEEP, state] = late, follows
    cost[END, STOP, [START, ASSISTANT]] = 0
    cost[PADDING, DELETE], after[PADDING, DELETE] = 0, range(4)
    return cost, after


COST, AFTER = _edit_tables()


def _with_insertions(cost: np.ndarray) -> np.ndarray:
    """Costs of the four states when empty turns can be inserted for 2 each."""
    user = np.minimum(cost[:, USER], 2 + cost[:, ASSISTANT])
    assistant = np.minimum(cost[:, ASSISTANT], 2 + cost[:, USER])
    return np.stack([np.minimum(cost[:, START], 2 + user), np.minimum(cost[:, SYSTEM], 2 + user),
                     user, assistant], axis=1)


def costs_before(kinds: np.ndarray, after: np.ndarray) -> np.ndarray:
    """What each state costs before the turns in each row of ``kinds``, given the costs after them."""
    rows = np.arange(len(kinds))[:, None, None]
    for i in range(kinds.shape[1] - 1, -1, -1):
        kind = kinds[:, i]
        after = _with_insertions((COST[kind] + after[rows, AFTER[kind]]).min(axis=1))
    return after


def best_edits(kinds: np.ndarray, after: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least of the cheapest edits of several conversations' blocks at once.

    Each row of ``kinds`` is one block, entered in its ``state``.  Returns the
    edits, the turn each is made at and the state after it, one row for each
    block; edits beyond its last one are :data:`STOP`.
    """
    n, width = kinds.shape
    rows = np.arange(n)[:, None, None]
    edit = np.zeros((n, width + 1, 4), np.int8)
    pointer = np.arange(n * (width + 1) * 4).reshape(n, width + 1, 4)
    for i in range(width - 1, -1, -1):
        kind = kinds[:, i]
        options = COST[kind] + after[rows, AFTER[kind]]
        here = _with_insertions(options.min(axis=1))
        options[:, INSERT] = 2 + here[:, DUE]
        edit[:, i] = first = (options == here[:, None]).argmax(axis=1)
        to = np.take_along_axis(AFTER[kind], first[:, None], 1)[:, 0]
        inserts = first == INSERT
        to = np.where(inserts, DUE, to)
        pointer[:, i] = (np.arange(n)[:, None] * (width + 1) + i + ~inserts) * 4 + to
        after = here

    label, step = edit.ravel().astype(np.int64), pointer.ravel()
    roots = (np.arange(n) * (width + 1)) * 4 + state
    ranks, doubled = label, [step]
    while ranks[doubled[-1][roots]].any():
        # Ranks of audits twice as long; 0 is the audit without edits.
        pairs = ranks * (int(ranks.max()) + 1) + ranks[doubled[-1]]
        ranks = np.unique(np.append(pairs, 0), return_inverse=True)[1][:-1]
        doubled.append(doubled[-1][doubled[-1]])
    path = roots[:, None]
    for jump in reversed(doubled):
        path = np.stack([path, jump[path]], axis=2).reshape(n, -1)
    reached = np.column_stack([path[:, 1:], step[path[:, -1]]])
    return label[path], path // 4 % (width + 1), reached % 4


def repair(kinds: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Cost, edits, their turns and the states after them, for each conversation's kinds of turns."""
    out: list = [None] * len(kinds)
    by_size: dict[int, list[int]] = {}
    for k, turns in enumerate(kinds):
        if len(turns) < BLOCK:
            by_size.setdefault(len(turns).bit_length(), []).append(k)
        else:
            out[k] = _repair_long(turns)
    for members in by_size.values():
        longest = max(len(kinds[k]) for k in members)
        table = np.full((len(members), longest + 1), PADDING, np.int8)
        for row, k in zip(table, members):
            row[longest - len(kinds[k]):] = np.append(kinds[k], END)
        ended = np.zeros((len(members), 4), np.int64)
        costs = costs_before(table, ended)[:, START]
        found = best_edits(table, ended, np.zeros(len(members), np.int64))
        for k, cost, edits, turns, states in zip(members, costs, *found):
            padding = longest - len(kinds[k])
            own = (edits != STOP) & (turns >= padding)
            out[k] = (int(cost), edits[own], turns[own] - padding, states[own])
    return out


def _repair_long(turns: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The same for one long conversation, whose blocks are solved side by side.

    First each block tells what it costs from each state to each other, which
    gives the costs behind every block.  Then the edits of each block are found
    from all four states, and the blocks before it say which one holds.
    """
    padding = -(len(turns) + 1) % BLOCK
    table = np.concatenate([np.full(padding, PADDING, np.int8), turns, [END]]).astype(np.int8).reshape(-1, BLOCK)
    leaving = np.where(np.eye(4, dtype=bool), 0, NEVER)
    behind = np.zeros((len(table) + 1, 4), np.int64)
    groups = range(0, len(table), BLOCKS)
    for at in reversed(groups):
        part = table[at:at + BLOCKS]
        between = costs_before(part.repeat(4, axis=0), np.tile(leaving, (len(part), 1))).reshape(-1, 4, 4)
        for i in range(len(part) - 1, -1, -1):
            behind[at + i] = (between[i] + behind[at + i + 1][:, None]).min(axis=0)
    state, found = START, []
    for at in groups:
        part = table[at:at + BLOCKS]
        edits, places, states = best_edits(part.repeat(4, axis=0), behind[at + 1:at + 1 + len(part)].repeat(4, axis=0),
                                           np.tile(np.arange(4), len(part)))
        for i in range(len(part)):
            row = 4 * i + state
            own = edits[row] != STOP
            found.append((edits[row][own], places[row][own] + (at + i) * BLOCK - padding, states[row][own]))
            state = states[row][-1]
    edits, places, states = map(np.concatenate, zip(*found))
    own = places >= 0
    return int(behind[0, START]), edits[own], places[own], states[own]


def _in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's turns twice, side by side: all of them as facts, then all with their texts.

    Turns go by their numbers, those without one first; turns that share a
    number go by a digest of role and text, so copies are neighbours.
    """
    plain = turns.select(F.col(id_col).cast("string").alias("id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    visible = F.rtrim("text", F.lit(SPACE))
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    twice = plain.select(
        "id", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.unhex(F.md5(whole.cast("binary"))).alias("digest"), F.substring("role", 1, 1).alias("initial"),
        (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("open"),
        "role", "text", F.explode(F.array(F.lit(False), F.lit(True))).alias("full"))
    return (
        twice.withColumns({c: F.when(F.col("full"), F.col(c)) for c in ("role", "text")})
        .repartition("id").sortWithinPartitions("id", "full", "numbered", "turn", "digest")
    )


class Conversation:
    """One conversation: its report, and its repaired turns as the original ones arrive."""

    def __init__(self, name: str | None, facts: pd.DataFrame):
        self.name = name
        self.given, self.digest = 0, hashlib.sha256()
        first = np.zeros(len(facts), bool)
        digests = np.frombuffer(b"".join(facts["digest"]), "V16")
        first[np.unique(digests, return_index=True)[1]] = True
        blank = facts["blank"].to_numpy(bool)
        repeated = ~blank & ~first
        late = facts["open"].to_numpy(bool) & ~blank & ~repeated
        initial = facts["initial"].map(INITIALS).fillna(OTHER).to_numpy(np.int8)
        self.kinds = (initial + FAULTY * (blank | repeated) + TRUNCATED * late).astype(np.int8)
        numbers = facts["turn"].to_numpy()[facts["numbered"].to_numpy(bool)]
        self.report = {
            "gaps": int(numbers[-1] - numbers[0] + 1 - len(np.unique(numbers))) if len(numbers) else 0,
            "blank": int(blank.sum()), "duplicate": int(repeated.sum()), "truncated": int(late.sum()),
            "illegal": sum((a, b) not in LEGAL for a, b in zip(initial[:-1].tolist(), initial[1:].tolist())),
        }

    def solved(self, cost: int, edits: np.ndarray, _: np.ndarray, states: np.ndarray) -> None:
        self.report |= {"cost": cost, "audit": "".join(EDITS[e] for e in edits)}
        self.edits = zip(edits.tolist(), states.tolist())
        self.left = len(self.kinds)

    def next_turns(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The repaired turns that the next original turn leads to; after the last one, all that are left."""
        self.left -= 1
        for edit, state in self.edits:
            if edit == INSERT:
                yield ROLE[state], ""
                continue
            if edit != DELETE:
                yield (ROLE[state] if edit == RENAME else role), text
            if self.left:
                return


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[Conversation, list[tuple[str, str]]]]]:
    """Per batch: the conversation of each original turn and the repaired turns it leads to."""
    waiting: list[pd.DataFrame] = []
    current: Conversation | None = None
    for batch in batches:
        full = batch["full"].to_numpy(bool)
        if not full.any():
            waiting.append(batch[FACTS])
            continue
        # Facts before the last text belong to conversations whose facts are complete.
        end = len(full) - int(full[::-1].argmax())
        facts = pd.concat([*waiting, batch[:end].loc[~full[:end], FACTS]])
        waiting = [batch[end:][FACTS]]
        names = pd.factorize(facts["id"])[0]
        starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(facts)] if len(facts) else [0]
        ready = [Conversation(facts["id"].iloc[a], facts[a:b]) for a, b in zip(starts, starts[1:])]
        for conversation, found in zip(ready, repair([c.kinds for c in ready])):
            conversation.solved(*found)
        queue, out = iter(ready), []
        for role, text in zip(batch["role"][full], batch["text"][full]):
            if current is None or not current.left:
                current = next(queue)
            out.append((current, list(current.next_turns(role, text))))
        yield out


def repaired_turns(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: id, ``place`` from 0 on, ``role`` and ``text`` of each turn.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` beside the id;
    others are ignored.  Blank and repeated turns always go.  A conversation of
    which nothing can stay has no rows.  Null roles and texts count as empty;
    a turn without a role can only stay under a new one.  Turns without an id
    are one conversation.  An empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _repaired(batches):
            rows = []
            for conversation, found in part:
                rows += [(conversation.name, conversation.given + i, *turn) for i, turn in enumerate(found)]
                conversation.given += len(found)
            yield pd.DataFrame(rows, columns=["id", "place", "role", "text"])

    kind = turns.schema[id_col].dataType
    return _in_order(turns, id_col).mapInPandas(run, "id string, place long, role string, text string").select(
        F.col("id").cast(kind).alias(id_col), "place", "role", "text")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired text.

    ``gaps`` are missing numbers between the first and the last turn.  Each
    turn counts for its first fault: ``blank``, ``duplicate`` (role and text
    were there before) or ``truncated`` (doesn't end with ``.``, ``!`` or
    ``?``).  ``illegal`` counts neighbours whose roles can't follow each other.
    ``cost`` is that of the repair, ``audit`` the initials of its edits, and
    ``repaired_sha256`` the digest of its lines ``role:text``.  Ids in
    ``conversations`` that have no turns get a row as well.  See
    :func:`repaired_turns` for what odd rows mean.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _repaired(batches):
            rows = []
            for conversation, found in part:
                for role, text in found:
                    line = f"{role}:{text}" if not conversation.given else f"\n{role}:{text}"
                    conversation.digest.update(line.encode("utf-8", "surrogatepass"))
                    conversation.given += 1
                if not conversation.left:
                    rows.append({"id": conversation.name, **conversation.report,
                                 "repaired_sha256": conversation.digest.hexdigest()})
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])

    kind = turns.schema[id_col].dataType
    reports = _in_order(turns, id_col).mapInPandas(run, REPORT).withColumn("id", F.col("id").cast(kind))
    if conversations is not None:
        expected = conversations.select(F.col(id_col).alias("expected")).distinct()
        reports = (
            expected.join(reports, F.col("expected").eqNullSafe(F.col("id")), "full")
            .withColumn("id", F.coalesce("id", "expected")).drop("expected")
            .fillna(0, COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
        )
    return reports.withColumnRenamed("id", id_col)

"""Packing documents into training sequences of several lengths.

Every document's ids end with an end token.  A document longer than the
longest window gives whole windows; what remains, like every shorter document,
goes to the tier of the smallest window that holds it.  Windows are opened
from the longest tier down.  The gap behind a document is filled with the
longest documents of shorter tiers that fit, and the last bit with the start
of another document, whose rest goes back to its tier.  So every window is
full.

A task packs its documents as they stream by, in blocks of bounded size; what
doesn't fill a window waits for the next block.  Only the end of a task leaves
ids over.  They are cut into shorter full windows, the last of which may be
padded.  Nothing is shuffled, and a task that is run again gives the same rows.

The windows of a block are dealt to training steps of about equal size, those
with the longest documents first, so that steps cost about the same.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aspectra.llm.rows import map_rows
from aspectra.llm.tokens import byte_encoder, in_small_batches, with_own_rows

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536
BLOCK_TOKENS = 2_000_000

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")


def pack_sequences(docs: DataFrame, tokenizer: str, *, end_id: int = 1, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in it and where it lies in a sequence.

    ``tokenizer`` is the text of a tokenizer file.  ``window`` is the length of
    the sequence, ``step_group`` the training step it belongs to.  Null and
    empty texts have only the end token.  Every row of ``docs`` is packed,
    also without an id or with a repeated one; other columns are ignored.  An
    empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer)
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 32)
        for batch in in_small_batches(batches, "text"):
            for doc, text in zip(batch["id"], batch["text"]):
                packer.add(doc, np.append(encode(text), np.uint32(end_id)))
                if packer.waiting >= BLOCK_TOKENS:
                    yield packer.pack()
        yield packer.pack(last=True)

    return map_rows(with_own_rows(docs, id_col, text_col), run, PIECES).withColumnRenamed("id", id_col)


class Packer:
    """Packs documents of one task; sequence and step numbers start at ``first``."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first: int):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.sequence = self.step = first
        self.docs: list[tuple[object, np.ndarray]] = []
        self.pool: list[tuple[int, int, int]] = []  # (length, document, start), by length
        self.windows: list[tuple[int, list[tuple[int, int, int]]]] = []
        self.waiting = 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        longest, n = self.tiers[-1], len(ids)
        k = len(self.docs)
        self.docs.append((doc, ids))
        self.waiting += n
        whole = n - n % longest
        self.windows += [(longest, [(longest, k, at)]) for at in range(0, whole, longest)]
        if n > whole:
            self.pool.append((n - whole, k, whole))

    def pack(self, last: bool = False) -> pd.DataFrame:
        """The pieces of all windows that can be filled; with ``last``, of everything."""
        self.pool.sort()
        left = sum(length for length, _, _ in self.pool)
        while self.pool:
            length = self.pool[-1][0]
            window = next(t for t in self.tiers if t >= length)
            if left < window:
                if not last:
                    break
                # The largest full window that the rest still fills, or else the smallest one.
                window = max([t for t in self.tiers if t <= left], default=self.tiers[0])
            pieces = self._fill(window)
            left -= sum(length for length, _, _ in pieces)
            self.windows.append((window, pieces))
        return self._rows()

    def _fill(self, window: int) -> list[tuple[int, int, int]]:
        gap, pieces = window, []
        while gap and self.pool:
            at = bisect_right(self.pool, (gap, len(self.docs), 0)) - 1
            length, doc, start = self.pool.pop(max(at, 0))
            if length > gap:  # none fits: the shortest one is cut
                insort(self.pool, (length - gap, doc, start + gap))
                length = gap
            pieces.append((length, doc, start))
            gap -= length
        return pieces

    def _rows(self) -> pd.DataFrame:
        steps = self._steps()
        rows = []
        for (window, pieces), step in zip(self.windows, steps):
            offset = 0
            for length, k, start in pieces:
                doc, ids = self.docs[k]
                crc = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
                rows.append((doc, start, length, crc, len(ids), self.sequence, offset, window, step))
                offset += length
            self.sequence += 1
        # Documents with a rest in the pool stay for the next block.
        kept = sorted({k for _, k, _ in self.pool})
        place = {k: i for i, k in enumerate(kept)}
        self.docs = [self.docs[k] for k in kept]
        self.pool = [(length, place[k], start) for length, k, start in self.pool]
        self.windows, self.waiting = [], sum(length for length, _, _ in self.pool)
        names = ["id", *(part.split()[0] for part in PIECES.split(", "))]
        return pd.DataFrame(rows, columns=names)

    def _steps(self) -> list[int]:
        """A step for each window: the costliest first, each to the step with the fewest tokens."""
        if not self.windows:
            return []
        n = -(-sum(window for window, _ in self.windows) // self.step_tokens)
        steps = [(0, 0, self.step + i) for i in range(n)]
        cost = [sum(length * length for length, _, _ in pieces) for _, pieces in self.windows]
        out = [0] * len(cost)
        for i in sorted(range(len(cost)), key=lambda i: (-self.windows[i][0], -cost[i], i)):
            tokens, spent, step = heapq.heappop(steps)
            out[i] = step
            heapq.heappush(steps, (tokens + self.windows[i][0], spent + cost[i], step))
        self.step += n
        return out

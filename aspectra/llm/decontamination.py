"""Removing benchmark text from training documents.

The benchmark's items are cut into windows of consecutive words.  The set of
all windows is sent to every task, which scans the windows of its documents
for them and verifies each find word by word.  Texts are never shuffled.  If
the benchmark has more windows than a task should hold, the documents are
scanned once for each part of the set, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.session import cut_lineage

WINDOW = 10
#: Windows that a task holds at once, about 300 bytes each.
MAX_WINDOWS = 500_000
#: Digits, a-z and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
REPORT = "id string, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW,
                   max_windows: int = MAX_WINDOWS, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", clean: bool = False) -> DataFrame:
    """One row per row of ``docs``: how much of it is benchmark text, and of which items.

    Columns: the id, ``n_words``, ``n_hit`` (words inside any occurring
    window), ``n_items``, ``items_sha256`` (of the item ids, sorted as strings
    and comma-joined), ``contaminated``; with ``clean`` also ``clean_text``,
    the text without the hit passages.  An item with fewer words than
    ``window`` is one window; one without words has none.  Null texts have no
    words.  Items without an id mark words but are not counted or listed.
    """
    windows = cut_lineage(_windows(benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col("text")), window))
    parts = max(1, -(-windows.count() // max_windows))
    # Ids travel as text, since pandas rounds large ones beside a null.
    # Documents carry their finds from one part of the set to the next.
    kind = docs.schema[id_col].dataType
    found = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                        F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"))
    part = F.pmod(F.xxhash64("words"), F.lit(parts))
    for i in range(parts - 1):
        found = cut_lineage(_scan(found, windows.where(part == i).toPandas()))
    # The last scan also reports, so that texts are handed to Python once.
    found = _scan(found, windows.where(part == parts - 1).toPandas(), lambda batch: _report(batch, clean),
                  REPORT + ", clean_text string" * clean)
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct pairs of ``item`` and the ``words`` of one of its windows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = _words(text)
                rows += [(item, b" ".join(words[i:i + size]))
                         for i in range(max(1, len(words) - size + 1)) if words]
            yield pd.DataFrame(rows, columns=["item", "words"])

    return items.mapInPandas(run, "item string, words binary").distinct()


class WindowSet:
    """Windows by length, looked up by a hash of word numbers and verified by the numbers."""

    def __init__(self, windows: pd.DataFrame):
        items = defaultdict(set)
        for item, words in zip(windows["item"], windows["words"]):
            items[tuple(bytes(words).split(b" "))].add(item)
        self.number: dict[bytes, int] = {}
        for words in items:
            for word in words:
                self.number.setdefault(word, len(self.number) + 1)
        self.by_length = {}
        for size in {len(words) for words in items}:
            own = [words for words in items if len(words) == size]
            ids = np.array([[self.number[w] for w in words] for words in own], np.uint64)
            keys = self._keys(ids.reshape(-1), size)[::size]
            table = defaultdict(list)
            for key, row, words in zip(keys.tolist(), ids.tolist(), own):
                table[key].append((row, items[words]))
            self.by_length[size] = (np.unique(keys), dict(table))

    @staticmethod
    def _keys(ids: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(ids) - size + 1, np.uint64)
        for k in range(size):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:len(ids) - size + 1 + k]
        return out

    def find(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Numbers of the words inside occurring windows, and the windows' items."""
        hit, found = set(), set()
        get = self.number.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        for size, (known, table) in self.by_length.items():
            if len(ids) < size:
                continue
            keys = self._keys(ids, size)
            at = np.searchsorted(known, keys)
            at[at == len(known)] = 0
            for i in np.flatnonzero(known[at] == keys).tolist():
                own = ids[i:i + size].tolist()
                for row, items in table[int(keys[i])]:
                    if row == own:
                        hit.update(range(i, i + size))
                        found |= items
        return hit, found


def _scan(docs: DataFrame, windows: pd.DataFrame, finish: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
          columns: str | None = None) -> DataFrame:
    """``docs`` with what is found of the windows, or the ``columns`` that ``finish`` makes of it."""
    sent = docs.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WindowSet(sent.value)
        for batch in batches:
            hits, items = [], []
            for text, hit, item in zip(batch["text"], batch["hit"], batch["items"]):
                more, names = known.find(_words(text))
                hits.append(sorted(more.union(hit)))
                items.append(sorted({n for n in names if n is not None}.union(item)))
            batch = batch.assign(hit=hits, items=items)
            yield finish(batch) if finish else batch

    return docs.mapInPandas(run, columns or docs.schema)


def _report(batch: pd.DataFrame, clean: bool) -> pd.DataFrame:
    out = pd.DataFrame({
        "id": batch["id"], "n_words": [len(_words(t)) for t in batch["text"]],
        "n_hit": batch["hit"].map(len), "n_items": batch["items"].map(len),
        "items_sha256": [hashlib.sha256(",".join(i).encode()).hexdigest() for i in batch["items"]],
    })
    out["contaminated"] = out["n_hit"] > 0
    if clean:
        out["clean_text"] = [without_words(t, h) for t, h in zip(batch["text"], batch["hit"])]
    return out


def without_words(text: str | None, hit: list[int]) -> str | None:
    """The text without the passages made of the numbered words."""
    if text is None or not len(hit):
        return text
    raw = text.encode("utf-8", "surrogatepass")
    spans = [m.span() for m in WORD.finditer(raw.lower())]
    out, at, last = [], 0, None
    for i in hit:
        if last is None or i != last + 1:
            out.append(raw[at:spans[i][0]])
        at, last = spans[i][1], i
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")

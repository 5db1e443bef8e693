"""Token ids of a corpus in shards, with Elias-Fano encoded document boundaries.

A shard holds the ids of consecutive documents in one array, two bytes each
where the vocabulary allows it.  Where the documents end is a rising sequence,
which Elias-Fano coding stores in about two bits plus log2(mean length) for
each document, instead of eight bytes.  Its select structure finds the end of
any document without decoding the others.  Shards are rows of Parquet files:
Spark writes and reads them on any file system, and a task that is run again
leaves no half-written shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectra.llm.tokens import byte_encoder, in_small_batches, with_own_rows

SHARD_TOKENS = 4_000_000
#: Bits of the upper part for which one running count is kept.
BLOCK = 512


def elias_fano(values: np.ndarray) -> bytes:
    """A rising sequence of integers from 0 on: lower bits as they are, upper bits in unary."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (top // max(n, 1)).bit_length() - 1)
    upper = np.zeros((top >> low) + n + 1, np.uint8)
    upper[(values >> np.uint64(low)).astype(np.int64) + np.arange(n)] = 1
    lower = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    head = np.array([n, low], "<u4").tobytes()
    return head + np.packbits(lower.astype(np.uint8)).tobytes() + np.packbits(upper).tobytes()


class EliasFano:
    """Reads what :func:`elias_fano` wrote."""

    def __init__(self, data: bytes):
        self.n, self.low = map(int, np.frombuffer(data, "<u4", 2))
        split = 8 + (self.n * self.low + 7) // 8
        self.lower = np.frombuffer(data, np.uint8, split - 8, 8)
        self.upper = np.frombuffer(data, np.uint8, offset=split)
        ones = np.bitwise_count(self.upper).astype(np.uint32)
        self.ranks = np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK // 8)), dtype=np.uint32)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The value at place ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.ranks, i, side="right"))
        before = int(self.ranks[block - 1]) if block else 0
        start = block * (BLOCK // 8)
        place = np.flatnonzero(np.unpackbits(self.upper[start:start + BLOCK // 8]))[i - before]
        high = block * BLOCK + int(place) - i
        at = i * self.low
        bits = np.unpackbits(self.lower[at // 8:(at + self.low + 7) // 8])[at % 8:at % 8 + self.low]
        return (high << self.low) | sum(int(b) << k for k, b in enumerate(bits))


def write_token_store(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int = 2,
                      shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of all rows of ``docs``, in the order of their ids, to a new ``folder``.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` closes every
    document.  Null texts are empty.  Rows without an id come first; rows that
    repeat an id stay side by side.  Other columns are ignored.  An empty table
    gives a store without documents.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer)
        shard = TaskContext.get().partitionId() << 32
        names, parts, waiting = [], [], 0

        def flush() -> pd.DataFrame:
            ids = np.concatenate(parts)
            kind = "<u2" if ids.max() < 2**16 else "<u4"
            ends = elias_fano(np.cumsum([len(p) for p in parts]))
            return pd.DataFrame({"shard": [shard], "n_tokens": [len(ids)], "width": [int(kind[-1])],
                                 "docs": [names], "ends": [ends], "ids": [ids.astype(kind).tobytes()]})

        for batch in in_small_batches(batches, "text"):
            for doc, text in zip(batch["id"], batch["text"]):
                names.append(doc)
                parts.append(np.append(encode(text), np.uint32(end_id)))
                waiting += len(parts[-1])
                if waiting >= shard_tokens:
                    yield flush()
                    names, parts, waiting, shard = [], [], 0, shard + 1
        if parts:
            yield flush()

    docs = with_own_rows(docs, id_col, text_col)
    kind = docs.schema["id"].dataType.simpleString()
    # The row's number splits an id that very many rows share.  Ids travel as
    # text, since pandas rounds large ones beside a null.
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    (rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row")
     .select(F.col("id").cast("string").alias("id"), "text")
     .mapInPandas(run, "shard long, n_tokens long, width int, docs array<string>, ends binary, ids binary")
     .withColumn("docs", F.col("docs").cast(f"array<{kind}>"))
     .withColumns({"first": F.array_min("docs"), "last": F.array_max("docs")})
     .write.option("compression", "zstd").parquet(folder))


def _documents(shard, places: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Where the documents at these places of a shard start, and their ids."""
    ids, ends = np.frombuffer(shard.ids, f"<u{shard.width}"), EliasFano(shard.ends)
    for i in places:
        start = ends.select(i - 1) if i else 0
        yield start, ids[start:ends.select(i)]


def find_documents(spark: SparkSession, folder: str, wanted: list, *, id_col: str = "doc_id") -> DataFrame:
    """The id and ``ids`` (its tokens) of each stored document with one of the ``wanted`` ids.

    Only shards whose range of ids holds a wanted one are read, and of their
    boundaries only those of the documents found.
    """
    shards = spark.read.parquet(folder)
    kind = shards.schema["docs"].dataType.elementType.simpleString()
    near = F.lit(False)
    for value in wanted:
        near = near | F.lit(value).between(F.col("first"), F.col("last"))
    names = {str(value) for value in wanted}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                places = [i for i, doc in enumerate(row.docs) if doc in names]
                yield pd.DataFrame({"id": [row.docs[i] for i in places],
                                    "ids": [ids.astype(np.int64) for _, ids in _documents(row, places)]})

    return shards.where(near).withColumn("docs", F.col("docs").cast("array<string>")).mapInPandas(
        run, "id string, ids array<long>").select(F.col("id").cast(kind).alias(id_col), "ids")


def read_token_store(spark: SparkSession, folder: str, *, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id, ``start`` in the whole corpus, ``n_tokens``, ``ids_crc32``."""
    shards = spark.read.parquet(folder)
    # One short row for each shard of millions of ids.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = list(_documents(row, range(len(row.docs))))
                yield pd.DataFrame({
                    "shard": row.shard, "id": row.docs, "start": [start for start, _ in found],
                    "n_tokens": [len(ids) for _, ids in found],
                    "ids_crc32": [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in found]})

    kind = shards.schema["docs"].dataType.elementType.simpleString()
    docs = shards.withColumn("docs", F.col("docs").cast("array<string>")).mapInPandas(
        run, "shard long, id string, start long, n_tokens long, ids_crc32 long")
    return docs.join(starts, "shard").select(
        F.col("id").cast(kind).alias(id_col), (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")

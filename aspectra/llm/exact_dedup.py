"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  The distinct blocks of the whole
corpus are sorted and each gets an integer name.  Then the names of adjacent
blocks are paired, the distinct pairs are sorted and named in turn, and so on
until one name is left for each document.  Two documents end with the same
name after the same number of levels exactly when their texts are equal: names
stand for contents, never for hashes of them.

Text crosses the network once, as distinct blocks.  Documents follow their
blocks by a 64-bit fingerprint; blocks that differ but share a fingerprint are
told apart by their content.  From the first level on only integers move, half
as many at each level.  The distinct blocks and pairs are found with map-side
aggregation and every join has a shuffle on both sides, so a text that makes
up a third of all rows is combined early or split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.session import cut_lineage

BLOCK_BYTES = 4096


def squeeze_spaces(text: Column) -> Column:
    """Null as the empty text, and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES,
                     fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Columns: the id column, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the compared text in
    UTF-8).  Texts are compared after :func:`squeeze_spaces`.  Null texts
    equal empty ones.  A row without an id stays only if no row of its group
    has one; rows that repeat an id share its verdict.  Other columns of
    ``docs`` are ignored, and an empty table gives no rows.

    ``fingerprint`` routes blocks to their names; it affects speed, not
    results.
    """
    # Rows are numbered before they are cut: a row's blocks share its number.
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       squeeze_spaces(F.col(text_col)).alias("text"))
    blocks = text.select(
        "row", "id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.posexplode(_blocks(F.col("text").cast("binary"), block_bytes)).alias("pos", "block"),
    ).withColumn("fingerprint", fingerprint(F.col("block")))

    names = cut_lineage(_name_blocks(blocks))
    first = F.col("pos") == 0
    placed = cut_lineage(_place_names(blocks.select(
        "row", "pos", "fingerprint", "block", F.when(first, F.col("id")).alias("id"),
        F.when(first, F.col("text_sha256")).alias("text_sha256")), names))

    identities = _name_documents(placed.select("row", "pos", "name"))
    rows = placed.where(first).select("row", "id", "text_sha256").join(identities, "row")
    rows = cut_lineage(rows.select("id", "text_sha256", "level", "name"))
    groups = cut_lineage(rows.groupBy("level", "name").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _blocks(content: Column, size: int) -> Column:
    """The binary ``content`` cut into blocks of ``size`` bytes; one empty block if it is empty."""
    last = F.greatest(F.ceil(F.octet_length(content) / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(content, i * size + 1, size))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """``fingerprint``, ``name`` and, only where blocks share a fingerprint, the ``block``.

    The name leads with the partition and counts the sorted blocks in it, so
    names differ across the cluster without a global sort.
    """
    distinct = blocks.groupBy("fingerprint").agg(F.array_sort(F.collect_set("block")).alias("same"))
    return (
        distinct.sortWithinPartitions("same")
        .select("fingerprint", (F.size("same") > 1).alias("shared"), F.explode("same").alias("block"))
        .select("fingerprint", F.when(F.col("shared"), F.col("block")).alias("block"),
                F.monotonically_increasing_id().alias("name"))
    )


def _place_names(blocks: DataFrame, names: DataFrame) -> DataFrame:
    """The blocks' places with names instead of contents."""
    plain = names.where("block IS NULL").select("fingerprint", "name")
    shared = names.where("block IS NOT NULL")
    if shared.isEmpty():
        return blocks.drop("block").join(plain, "fingerprint").drop("fingerprint")
    # Few blocks share a 64-bit fingerprint, whatever the size of the corpus:
    # about n * n / 2 ** 65 of n blocks.  Their contents decide.
    by_content = shared.select("fingerprint", "block", F.col("name").alias("exact"))
    return (
        blocks.join(by_content, ["fingerprint", "block"], "left").drop("block")
        .join(plain, "fingerprint", "left")
        .withColumn("name", F.coalesce("exact", "name")).drop("exact", "fingerprint")
    )


def _name_documents(places: DataFrame) -> DataFrame:
    """``row``, ``level`` and ``name``: pairs of adjacent names get names until one is left."""
    level = 0
    done = []
    while True:
        sizes = places.groupBy("row").agg(F.max("pos").alias("last"))
        places = cut_lineage(places.join(sizes, "row"))
        done.append(places.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        rest = places.where("last > 0")
        if rest.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = rest.groupBy("row", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = cut_lineage(pairs)
        names = cut_lineage(
            pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
            .withColumn("name", F.monotonically_increasing_id()))
        places = pairs.join(names, ["left", "right"]).select("row", "pos", "name")
        level += 1
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found

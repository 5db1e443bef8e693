"""Picking the rows whose keys are listed elsewhere, before anything is shuffled.

The listed keys are marked in a bitmap by their hashes.  The bitmap grows with
their number up to a fixed size, so it can always be sent to every task.  Rows
that pass by chance are few and only cost their transport: an exact join
follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for each listed key; one row in so many passes by chance.
PLACES_PER_KEY = 16
#: One row of the bitmap has so many places, in 4 KB.
ROW_PLACES = 32768
#: The largest bitmap takes 64 MB.
MAX_ROWS = 16384


def probably_listed(rows: DataFrame, key: Column, listed: DataFrame, listed_key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't among the keys of ``listed``.

    No row with a listed key is left out.  Rows with a null key are.  ``listed``
    should be a stored table, since it is read twice.
    """
    count = listed.count()
    if count == 0:
        return rows.limit(0)
    return _marked(rows, key, listed, listed_key, count).where("_listed").drop("_listed")


def not_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` isn't among the keys of ``listed``, which has a column of the same name.

    Rows with a null key stay.  Only those that are probably listed are
    shuffled.  Both tables should be stored ones, since they are read twice.
    """
    count = listed.count()
    if count == 0:
        return rows
    marked = _marked(rows, F.col(key), listed, key, count)
    doubtful = marked.where("_listed").join(listed.select(key), key, "left_anti")
    return marked.where(~F.col("_listed")).select(*rows.columns).union(doubtful.select(*rows.columns))


def _marked(rows: DataFrame, key: Column, listed: DataFrame, listed_key: str, count: int) -> DataFrame:
    """``rows`` with a column ``_listed``: whether the key is probably one of the ``count`` listed ones."""
    places = ROW_PLACES * min(MAX_ROWS, -(-count * PLACES_PER_KEY // ROW_PLACES))

    def place(value: Column) -> Column:
        # A null key has the hash seed as its hash, so it is told apart.
        return F.when(value.isNotNull(), F.pmod(F.xxhash64(F.lit("key filter"), value), F.lit(places)))

    maps = (
        listed.select(place(F.col(listed_key)).alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    )
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.lit([1, 2, 4, 8, 16, 32, 64, 128]),
                                                           (bit % 8 + 1).cast("int"))) > 0
    return (
        rows.withColumn("_row", F.bitmap_bucket_number(place(key))).join(F.broadcast(maps), "_row", "left")
        .withColumn("_listed", F.coalesce(marked, F.lit(False))).drop("_row", "_bits")
    )

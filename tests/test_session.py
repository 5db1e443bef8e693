"""Stored intermediate tables: same rows, true sizes, and gone when discarded."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aspectra.session import cut_lineage, discard


def estimate(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_estimates_stay_flat_over_many_rounds(spark):
    table = cut_lineage(spark.range(50).withColumn("n", F.lit(1)))
    first = estimate(table)
    for _ in range(30):
        again = cut_lineage(table.join(table.select("id", F.lit(1).alias("m")), "id").select("id", "n"))
        discard(table)
        table = again
    assert estimate(table) < 2 * first
    assert table.count() == 50


def test_discarded_tables_are_deleted_and_others_stay(spark, tmp_path):
    table = cut_lineage(spark.range(3))
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file:"))
    other = spark.range(3)
    other.write.parquet(str(tmp_path / "own"))
    discard(spark.read.parquet(str(tmp_path / "own")), table, table)
    assert not os.path.exists(folder)
    assert spark.read.parquet(str(tmp_path / "own")).count() == 3


def test_tables_without_rows_and_with_nested_columns(spark):
    rows = spark.createDataFrame([(1, [1, 2], (None, "x"))], "a int, b array<int>, c struct<d: int, e: string>")
    assert cut_lineage(rows).collect() == rows.collect()
    assert cut_lineage(rows.limit(0)).collect() == []

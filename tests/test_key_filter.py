"""The key filter loses no listed key and passes few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from aspectra.operators.key_filter import not_listed, probably_listed
from aspectra.session import cut_lineage


def test_listed_keys_pass_and_few_others(spark):
    rows = spark.range(40000).select(F.col("id"), F.concat(F.lit("k"), "id").alias("key"))
    listed = cut_lineage(rows.where("id % 10 = 3").select(F.col("key").alias("other")))
    got = {r.id for r in probably_listed(rows, F.col("key"), listed, "other").collect()}
    assert {i for i in range(40000) if i % 10 == 3} <= got
    assert len(got) < 4000 + 36000 * 0.1


def test_nulls_and_empty_lists(spark):
    rows = spark.createDataFrame([(1, None), (2, "a")], "id int, key string")
    listed = spark.createDataFrame([(None,), ("a",)], "key string")
    assert [r.id for r in probably_listed(rows, F.col("key"), listed, "key").collect()] == [2]
    assert probably_listed(rows, F.col("key"), listed.limit(0), "key").count() == 0


def test_rows_that_are_not_listed_stay_and_are_not_shuffled(spark):
    rows = cut_lineage(spark.range(40000).select(F.col("id"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("key")))
    listed = cut_lineage(rows.where("key % 10 = 3").select("key"))
    got = not_listed(rows, "key", listed)
    assert got.columns == rows.columns
    assert sorted(r.id for r in got.collect()) == [i for i in range(40000) if i % 7 == 0 or i % 10 != 3]
    assert not_listed(rows, "key", listed.limit(0)).count() == 40000

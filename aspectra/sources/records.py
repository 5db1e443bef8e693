"""The typed review feed: reviews delivered already split into fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.sources.lines import spread

RECORD_COLUMNS = ("id", "score", "time", "comment")


def read_review_records(spark: SparkSession, path: str, *, spread_small: bool = True) -> DataFrame:
    """A Parquet table ``id STRING, score INT, time STRING, comment STRING``."""
    df = spark.read.parquet(path).select(*RECORD_COLUMNS)
    return spread(df) if spread_small else df

"""One table of reviews from several sources, each review once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.parsing import review_day
from aspectra.operators.reviews import valid_records, valid_reviews

MERGED = ("id string, score int, review_day date, comment string, band string, "
          "line_copies bigint, record_copies bigint, review_month date")


def merge_reviews(lines: DataFrame, records: DataFrame, **thresholds) -> DataFrame:
    """Every valid review of both sources once, with how often each source holds it.

    Reviews are the same when id, score, day and comment are; a day counts as
    the same however it was written, and so do two days that can't be read.
    Copies are added up before the shuffle: a hot one costs one row per task.
    """
    def source(reviews: DataFrame, from_lines: int) -> DataFrame:
        return reviews.select(
            F.coalesce("id", F.lit("")).alias("id"), "score", review_day("time").alias("review_day"), "comment", "band",
            F.lit(from_lines).alias("line"), F.lit(1 - from_lines).alias("record"))

    both = source(valid_reviews(lines, **thresholds), 1).unionByName(source(valid_records(records, **thresholds), 0))
    return both.groupBy("id", "score", "review_day", "comment", "band").agg(
        F.sum("line").alias("line_copies"), F.sum("record").alias("record_copies"))


def write_merged_reviews(merged: DataFrame, table: str) -> DataFrame:
    """Write merged reviews to a new ``table`` by review month and read them back."""
    month = F.trunc("review_day", "month")
    merged.withColumn("review_month", month).hint("rebalance", "review_month").write.partitionBy(
        "review_month").parquet(table)
    return merged.sparkSession.read.schema(MERGED).parquet(table).drop("review_month")

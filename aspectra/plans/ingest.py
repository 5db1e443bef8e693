"""Ingest: landed review lines into a typed review table and a quarantine.

One scan classifies every line and one write stores both outcomes, in a
table partitioned by ``status`` (``valid`` or ``rejected``) and
``landing_day``.  The typed review table is the ``status=valid`` side and
the quarantine the ``status=rejected`` side, so no line is dropped silently
and the input is read once.

Each ingest is a version of its own, with the list of its files.  Readers take
every file from the last committed ingest that holds it: ingesting a file again
replaces that file alone, and an ingest that stopped halfway doesn't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions.parsing import BANDS, landing_day, review_day
from aspectra.operators.reviews import REJECT_COLUMNS, REVIEW_COLUMNS, classify_lines, records_validation, valid_reviews
from aspectra.plans.versions import commit_version, last_version
from aspectra.sources.lines import read_landed_files


def classified_for_storage(lines: DataFrame, **thresholds) -> DataFrame:
    """Every line with both the typed-review and the quarantine columns."""
    c = classify_lines(lines, **thresholds)
    valid = F.col("outcome").isin(*BANDS)
    return c.select(
        "file_name",
        "line_no",
        "id",
        "score",
        "time",
        "comment",
        F.when(valid, F.col("outcome")).alias("band"),
        F.when(~valid, F.col("value")).alias("value"),
        F.when(~valid, F.col("n_fields")).alias("n_fields"),
        F.when(~valid, F.col("outcome")).alias("reason"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        landing_day("file_name").alias("landing_day"),
    )


def write_ingest(classified: DataFrame, table: str, version: int) -> None:
    """Write one ingest with rows grouped by partition value (few files per landing day).

    ``rebalance`` lets adaptive execution split a hot landing day across
    several tasks and merge quiet days, instead of one task per day.
    """
    spark = classified.sparkSession
    lines = f"{table}/lines/ingest={version}"
    (
        classified.hint("rebalance", "status", "landing_day")
        .write.mode("overwrite").partitionBy("status", "landing_day").parquet(lines)
    )
    spark.read.schema(STORED).parquet(lines).select("file_name").distinct().write.mode("overwrite").parquet(
        f"{table}/files/ingest={version}")
    commit_version(spark, table, version)


#: The stored columns, so that a table without rows can be read as well.
STORED = ("file_name string, line_no bigint, id string, score int, time string, comment string, band string, "
          "value string, n_fields int, reason string, status string, landing_day date")


def current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The stored lines of each file as its last ingest left them."""
    last = last_version(spark, table)
    if not last:
        return spark.createDataFrame([], STORED)
    committed = F.col("ingest") <= last
    lines = spark.read.schema(f"{STORED}, ingest int").parquet(f"{table}/lines").where(committed)
    files = spark.read.schema("file_name string, ingest int").parquet(f"{table}/files").where(committed)
    again = files.groupBy("file_name").agg(F.max("ingest").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    if last > 1 and not again.isEmpty():
        # Mostly no file or few are ingested twice; their names alone move.
        lines = lines.join(again.drop("n"), "file_name", "left").where("latest IS NULL OR ingest = latest")
    return lines.drop("latest", "ingest")


def read_reviews_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed review table (file_name, line_no, id, score, time, comment, band)."""
    return current_lines(spark, table).where(F.col("status") == "valid").select(*REVIEW_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined lines (file_name, line_no, value, n_fields, reason)."""
    return current_lines(spark, table).where(F.col("status") == "rejected").select(*REJECT_COLUMNS)


def ingest_lines(lines: DataFrame, table: str, **thresholds) -> DataFrame:
    """Add the files of ``lines`` to ``table`` and return its typed valid-review side.

    A file that was ingested before is replaced; all others stay.
    """
    spark = lines.sparkSession
    write_ingest(classified_for_storage(lines, **thresholds), table, last_version(spark, table) + 1)
    return read_reviews_table(spark, table)


def quarantine_records(records: DataFrame, table: str) -> DataFrame:
    """Write typed-feed rows that cannot be scored to ``table`` and return them."""
    records_validation(records).write.mode("append").parquet(table)
    return records.sparkSession.read.parquet(table)


IMPORTED = "id string, score int, time string, comment string, band string, review_month date"


def import_reviews(spark: SparkSession, export: str, table: str, **thresholds) -> DataFrame:
    """Load the valid reviews of plain text exports of any name and size into a new ``table``.

    ``export`` is a file or a folder of files, which many tasks read in parts.
    An export knows no landing days, so the table is partitioned by
    ``review_month``, null where a review's day can't be read.
    """
    lines = read_landed_files(spark, export, numbered=False)
    month = F.trunc(review_day("time"), "month").alias("review_month")
    reviews = valid_reviews(lines, **thresholds).select("id", "score", "time", "comment", "band", month)
    # A hot month is split across several tasks.
    reviews.hint("rebalance", "review_month").write.partitionBy("review_month").parquet(table)
    return spark.read.schema(IMPORTED).parquet(table).select("review_month", "id", "score", "time", "comment", "band")

"""Parsing, validation and banding of review lines and typed review records.

A raw line is ``id,score,time,comment`` with no quoting.  It is a *valid
review* when, after stripping trailing ASCII commas and splitting at the
rest, it has exactly four fields and the score field is one or two ASCII
digits.  Everything else is rejected with a reason, never dropped silently:

* ``bad_arity`` - the line does not have four fields;
* ``bad_score`` - it has four fields but the score is not 0-99 in digits.

All steps are narrow projections and filters over the line frame, so they
fuse with the scan into one stage and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.functions.parsing import (
    BANDS,
    HIGH_FROM,
    LOW_UPTO,
    is_valid_line,
    landing_day,
    line_fields,
    review_day,
    score_band,
)

OUTCOMES = ("high", "middle", "low", "bad_arity", "bad_score")
REVIEW_COLUMNS = ("file_name", "line_no", "id", "score", "time", "comment", "band")
REJECT_COLUMNS = ("file_name", "line_no", "value", "n_fields", "reason")
RECORD_REASONS = ("null_score", "score_out_of_range", "null_comment", "empty_comment")


def split_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields`` (array of the line's fields) and ``n_fields``."""
    return lines.withColumn("fields", line_fields(value)).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def classify_lines(
    lines: DataFrame, *, high_from: int = HIGH_FROM, low_upto: int = LOW_UPTO
) -> DataFrame:
    """Every line with its parsed fields and its ``outcome``.

    ``outcome`` is a band for valid reviews and the rejection reason
    otherwise; ``id``, ``score``, ``time`` and ``comment`` are null for
    rejected lines.  Validity is one regular expression; the field count
    only decides between the two rejection reasons.  Each line is split once.
    """
    parsed = lines.select("*", line_fields("value").alias("_fields"), is_valid_line("value").alias("_valid"))
    fields, valid = F.col("_fields"), F.col("_valid")
    n_fields = F.size(fields).cast("int")
    score = F.get(fields, 1).try_cast("int")
    outcome = (
        F.when(valid, score_band(score, high_from, low_upto))
        .when(n_fields != 4, F.lit("bad_arity"))
        .otherwise(F.lit("bad_score"))
    )

    def when_valid(c: Column) -> Column:
        return F.when(valid, c)

    return parsed.select(
        *lines.columns,
        n_fields.alias("n_fields"),
        when_valid(F.get(fields, 0)).alias("id"),
        when_valid(score).alias("score"),
        when_valid(F.get(fields, 2)).alias("time"),
        when_valid(F.get(fields, 3)).alias("comment"),
        outcome.alias("outcome"),
    )


def filter_valid_reviews(lines: DataFrame, *, high_from: int = HIGH_FROM,
                         low_upto: int = LOW_UPTO) -> DataFrame:
    """Lines that are valid reviews, with all line columns kept and parsed fields added.

    Validity is one regular expression on the raw line, so the filter stays
    cheap wherever the optimizer places it; only kept lines are split.
    """
    fields = line_fields("value")
    score = F.get(fields, 1).try_cast("int")
    return lines.where(is_valid_line("value")).select(
        "*",
        F.lit(4).alias("n_fields"),
        F.get(fields, 0).alias("id"),
        score.alias("score"),
        F.get(fields, 2).alias("time"),
        F.get(fields, 3).alias("comment"),
        score_band(score, high_from, low_upto).alias("band"),
    )


def valid_reviews(lines: DataFrame, *, extra: tuple[str, ...] = (), **thresholds) -> DataFrame:
    """The typed valid-review table: file_name, line_no, id, score, time, comment, band."""
    return filter_valid_reviews(lines, **thresholds).select(*REVIEW_COLUMNS, *extra)


def project_score_comment(reviews: DataFrame) -> DataFrame:
    """Keep only what scoring needs: the score and the comment."""
    return reviews.select("score", "comment")


def filter_band(reviews: DataFrame, band: str, *, high_from: int = HIGH_FROM,
                low_upto: int = LOW_UPTO) -> DataFrame:
    """Reviews of one band, by score: high >= 8, middle 4-7, low <= 3."""
    s = F.col("score")
    cond = {
        "high": s >= high_from,
        "middle": (s > low_upto) & (s < high_from),
        "low": s <= low_upto,
    }[band]
    return reviews.where(cond)


def filter_high_band(reviews: DataFrame, **thresholds) -> DataFrame:
    return filter_band(reviews, "high", **thresholds)


def filter_middle_band(reviews: DataFrame, **thresholds) -> DataFrame:
    return filter_band(reviews, "middle", **thresholds)


def filter_low_band(reviews: DataFrame, **thresholds) -> DataFrame:
    return filter_band(reviews, "low", **thresholds)


def band_comments(reviews: DataFrame) -> DataFrame:
    """Each valid review's comment routed to exactly one band."""
    return reviews.select("file_name", "line_no", "band", "comment")


def rejected_lines(lines: DataFrame, **thresholds) -> DataFrame:
    """Every line that is not a valid review, with its field count and reason."""
    classified = classify_lines(lines, **thresholds)
    return classified.where(~F.col("outcome").isin(*BANDS)).select(
        "file_name", "line_no", "value", "n_fields", F.col("outcome").alias("reason")
    )


def validation_summary(lines: DataFrame, **thresholds) -> DataFrame:
    """Lines per outcome (each band, bad_arity, bad_score) and their share.

    Always five rows; the counting is one partial/final aggregate over five
    keys, and the five-row outcome list is a literal joined to it.
    """
    spark = lines.sparkSession
    counts = classify_lines(lines, **thresholds).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, ord int")
    joined = grid.join(counts, "outcome", "left").select(
        "outcome", "ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines")
    )
    total = F.sum("lines").over(Window.partitionBy())  # five rows
    share = F.try_divide(F.col("lines").cast("double"), F.nullif(total, F.lit(0)))
    return joined.select("outcome", "lines", share.alias("share"), "ord").orderBy("ord").drop("ord")


def with_days(reviews: DataFrame) -> DataFrame:
    """Add ``review_day`` (from time) and ``landing_day`` (from file_name)."""
    return reviews.withColumn("review_day", review_day("time")).withColumn(
        "landing_day", landing_day("file_name")
    )


def late_review_lines(lines: DataFrame, min_days: int = 2, **thresholds) -> DataFrame:
    """Valid reviews that landed ``min_days`` or more days after they were written."""
    days = with_days(valid_reviews(lines, **thresholds))
    late = F.datediff("landing_day", "review_day")
    return days.where(late >= min_days).select(
        "file_name", "line_no", "review_day", "landing_day", late.cast("int").alias("days_late")
    )


# -- the typed review feed ---------------------------------------------------

def _record_reason(score: Column, comment: Column) -> Column:
    return (
        F.when(score.isNull(), F.lit("null_score"))
        .when((score < 0) | (score > 99), F.lit("score_out_of_range"))
        .when(comment.isNull(), F.lit("null_comment"))
        .when(comment == F.lit(""), F.lit("empty_comment"))
    )


def valid_records(records: DataFrame, *, high_from: int = HIGH_FROM,
                  low_upto: int = LOW_UPTO) -> DataFrame:
    """Rows of the typed feed that can be scored, with ``band``.

    Valid when score is 0-99 and comment is neither null nor empty
    (whitespace-only is valid); an ASCII comma in a comment is ordinary text.
    """
    reason = _record_reason(F.col("score"), F.col("comment"))
    return records.where(reason.isNull()).withColumn(
        "band", score_band("score", high_from, low_upto)
    )


def records_validation(records: DataFrame) -> DataFrame:
    """Rows of the typed feed that cannot be scored, unchanged, with the first reason."""
    reason = _record_reason(F.col("score"), F.col("comment"))
    return records.select("id", "score", "time", "comment", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


__all__ = [
    "OUTCOMES",
    "band_comments",
    "classify_lines",
    "filter_band",
    "filter_high_band",
    "filter_low_band",
    "filter_middle_band",
    "filter_valid_reviews",
    "late_review_lines",
    "project_score_comment",
    "records_validation",
    "rejected_lines",
    "split_fields",
    "valid_records",
    "valid_reviews",
    "validation_summary",
    "with_days",
]

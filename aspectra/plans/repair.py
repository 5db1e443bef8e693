"""Recover reviews from rejected lines whose meaning is still clear.

Three faults can be mended: more separators in the comment, colons between the
fields, and a score written with spaces, full-width digits or a final ``.0``.
Each mended line becomes a typed review; all others stay in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions.parsing import is_score_text, score_band
from aspectra.operators.reviews import REJECT_COLUMNS, REVIEW_COLUMNS

STORED = ("file_name string, line_no bigint, value string, n_fields int, reason string, "
          "id string, score int, time string, comment string, band string, status string")


def mend_lines(rejected: DataFrame, **thresholds) -> DataFrame:
    """Rejected lines with the review each holds and a ``status``: repaired or rejected.

    The first comma or colon of a line is its separator, and all text after the
    third one is the comment.
    """
    line = F.rtrim("value", F.lit(","))
    separator = F.regexp_extract(line, "[,:]", 0)
    # A line without a separator is one field, as with any other separator.
    fields = F.split(line, F.when(separator == "", F.lit(",")).otherwise(separator), 4)
    digits = F.translate(F.trim(F.get(fields, 1)), "０１２３４５６７８９", "0123456789")
    score_text = F.regexp_replace(digits, r"\.0\z", "")
    comment = F.get(fields, 3)
    mended = is_score_text(score_text) & F.coalesce(comment != F.lit(""), F.lit(False))
    score = score_text.try_cast("int")
    found = {"id": F.get(fields, 0), "score": score, "time": F.get(fields, 2), "comment": comment,
             "band": score_band(score, **thresholds)}
    return rejected.select(
        *REJECT_COLUMNS, *[F.when(mended, c).alias(name) for name, c in found.items()],
        F.when(mended, F.lit("repaired")).otherwise(F.lit("rejected")).alias("status"))


def repair_lines(rejected: DataFrame, table: str, **thresholds) -> DataFrame:
    """Write rejected lines to a new ``table``, mended where possible, and return the repaired reviews."""
    mend_lines(rejected, **thresholds).write.partitionBy("status").parquet(table)
    return read_repaired(rejected.sparkSession, table)


def read_repaired(spark: SparkSession, table: str) -> DataFrame:
    """The repaired reviews, typed as any other review."""
    return spark.read.schema(STORED).parquet(table).where("status = 'repaired'").select(*REVIEW_COLUMNS)


def read_unrepaired(spark: SparkSession, table: str) -> DataFrame:
    """The lines that stay in quarantine."""
    return spark.read.schema(STORED).parquet(table).where("status = 'rejected'").select(*REJECT_COLUMNS)

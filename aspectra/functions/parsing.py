"""Column expressions for review lines: fields, validity, bands and dates.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and are safe under ANSI mode (``F.get`` and ``try_cast``
never throw on short rows or junk scores).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names in report order.
BANDS = ("high", "middle", "low")
# Default score thresholds: high is score >= 8, low is score <= 3.
HIGH_FROM = 8
LOW_UPTO = 3

# Whole-string patterns (\A and \z so a trailing line separator never passes).
SCORE_PATTERN = r"\A[0-9]{1,2}\z"
# A whole valid review line: three fields without commas around a one- or
# two-digit score, a non-empty comment without commas, then any trailing
# commas.  Equivalent to "four fields after stripping trailing commas, score
# of one or two ASCII digits", checked with one regular expression.
VALID_LINE_PATTERN = r"\A[^,]*,[0-9]{1,2},[^,]*,[^,]+,*\z"
# Review-day forms: T<yy>-<m>-<d>, <yy>/<m>/<d> and <yyyy>-<mm>-<dd>; any other text matches without its parts.
DAY_PATTERN = (r"\A(?:T([0-9]{2})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{2})/([0-9]{1,2})/([0-9]{1,2})"
               r"|([0-9]{4})-([0-9]{2})-([0-9]{2})|[\s\S]*)\z")
# Landing day inside a landed file name: .../dt=YYYY-MM-DD/...
LANDING_DAY_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(value: Column | str) -> Column:
    """Fields of a raw line: strip every trailing ASCII comma, split at commas.

    No quoting, trimming or other separators; an empty line is one empty
    field.  (Spark's ``split`` keeps trailing empty strings, hence the trim.)
    """
    return F.split(F.rtrim(_col(value), F.lit(",")), ",", -1)


def is_valid_line(value: Column | str) -> Column:
    """True when the raw line is a valid review (see :data:`VALID_LINE_PATTERN`)."""
    return F.coalesce(_col(value).rlike(VALID_LINE_PATTERN), F.lit(False))


def is_score_text(field: Column | str) -> Column:
    """True when the text is one or two ASCII digits and nothing else."""
    return F.coalesce(_col(field).rlike(SCORE_PATTERN), F.lit(False))


def score_band(score: Column | str, high_from: int = HIGH_FROM, low_upto: int = LOW_UPTO) -> Column:
    """'high' when score >= high_from, 'low' when score <= low_upto, else 'middle'."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= F.lit(high_from), F.lit("high"))
        .when(s <= F.lit(low_upto), F.lit("low"))
        .otherwise(F.lit("middle"))
    )


def band_order(band: Column | str) -> Column:
    """0, 1, 2 for high, middle, low: the order every report uses."""
    b = _col(band)
    return F.when(b == "high", 0).when(b == "middle", 1).when(b == "low", 2)


def review_day(time: Column | str) -> Column:
    """The day a review was written, from its free-text time field.

    Accepts exactly one of ``T<yy>-<m>-<d>``, ``<yy>/<m>/<d>`` (two-digit
    years mean 20yy) and ``<yyyy>-<mm>-<dd>``.  Anything else, or a date that
    names no real calendar day, gives null.
    """
    # The text is named once, because filters compute it anew each time, and a cast is faster than a date format.
    day = F.regexp_replace(_col(time), F.lit(DAY_PATTERN), F.lit("$1$4$7-$2$5$8-$3$6$9"))
    return F.regexp_replace(day, r"\A(?=[0-9]{2}-)", "20").try_cast("date")


def landing_day(file_name: Column | str) -> Column:
    """The landing day written after ``dt=`` in a landed file's name."""
    return F.regexp_extract(_col(file_name), LANDING_DAY_PATTERN, 1).try_cast("date")


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(text))

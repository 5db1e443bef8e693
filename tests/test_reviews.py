"""Parsing, validation and banding of review lines and records."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aspectra.functions.parsing import review_day
from aspectra.operators import reviews as rv
from tests.fixtures import LINES, line_frame


def test_every_line_gets_its_outcome(spark):
    lines = line_frame(spark, [v for v, _ in LINES])
    got = {r.line_no: r.outcome for r in rv.classify_lines(lines).collect()}
    assert [got[i + 1] for i in range(len(LINES))] == [o for _, o in LINES]


def test_valid_and_rejected_partition_the_lines(spark):
    lines = line_frame(spark, [v for v, _ in LINES])
    valid = {r.line_no for r in rv.valid_reviews(lines).collect()}
    rejected = {r.line_no for r in rv.rejected_lines(lines).collect()}
    assert valid.isdisjoint(rejected)
    assert valid | rejected == set(range(1, len(LINES) + 1))


def test_fields_are_verbatim_and_trailing_commas_dropped(spark):
    lines = line_frame(spark, ["8,08,t,爆笑,,,", ",10,,感人", "10,5,t, "])
    rows = {r.line_no: r for r in rv.valid_reviews(lines).collect()}
    assert (rows[1].score, rows[1].comment, rows[1].band) == (8, "爆笑", "high")
    assert (rows[2].id, rows[2].time, rows[2].comment) == ("", "", "感人")
    assert rows[3].comment == " "


def test_rejected_lines_report_field_counts(spark):
    lines = line_frame(spark, ["", "13,9,t,", "11,9,t,好看,导演好", "id,score,time,comment"])
    got = {r.line_no: (r.n_fields, r.reason) for r in rv.rejected_lines(lines).collect()}
    assert got == {1: (1, "bad_arity"), 2: (3, "bad_arity"), 3: (5, "bad_arity"),
                   4: (4, "bad_score")}


def test_band_edges(spark):
    lines = line_frame(spark, [f"1,{s},t,x" for s in (0, 3, 4, 7, 8, 10, 99)])
    got = [r.band for r in rv.valid_reviews(lines).orderBy("line_no").collect()]
    assert got == ["low", "low", "middle", "middle", "high", "high", "high"]


def test_band_filters_partition_valid_reviews(spark):
    reviews = rv.valid_reviews(line_frame(spark, [v for v, _ in LINES]))
    n = reviews.count()
    parts = [rv.filter_band(reviews, b).count() for b in ("high", "middle", "low")]
    assert sum(parts) == n and parts == [4, 4, 2]


def test_validation_summary_always_has_five_rows(spark):
    empty = line_frame(spark, [])
    rows = {r.outcome: (r.lines, r.share) for r in rv.validation_summary(empty).collect()}
    assert rows == {o: (0, None) for o in rv.OUTCOMES}
    lines = line_frame(spark, [v for v, _ in LINES])
    rows = {r.outcome: r.lines for r in rv.validation_summary(lines).collect()}
    assert rows == {"high": 4, "middle": 4, "low": 2, "bad_arity": 5, "bad_score": 7}


def test_review_day_forms(spark):
    values = ["T16-2-8", "T16-02-08", "16/2/8", "2016-02-08", "2016-2-8", "T16-2-30",
              "", None, "T16-13-1", " T16-2-8", "2016-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(review_day("t").alias("d")).collect()]
    d = dt.date(2016, 2, 8)
    assert got == [d, d, d, d, None, None, None, None, None, None, dt.date(2016, 2, 29)]


def test_late_review_lines(spark):
    values = ["1,8,T16-2-8,a", "2,8,T16-2-10,b", "3,8,T16-2-11,c", "4,8,junk,d", "5,8,T16-2-20,e"]
    lines = line_frame(spark, values)  # lands on 2016-02-11
    got = {r.line_no: r.days_late for r in rv.late_review_lines(lines).collect()}
    assert got == {1: 3}


def test_records_validation_and_validity(spark):
    rows = [("a", 8, "t", "好"), ("b", None, "t", "x"), ("c", 100, "t", "x"), ("d", -1, "t", None),
            ("e", 5, "t", None), ("f", 5, "t", ""), ("g", 5, "t", " "), ("h", 0, None, "a,b")]
    df = spark.createDataFrame(rows, "id string, score int, time string, comment string")
    reasons = {r.id: r.reason for r in rv.records_validation(df).collect()}
    assert reasons == {"b": "null_score", "c": "score_out_of_range", "d": "score_out_of_range",
                       "e": "null_comment", "f": "empty_comment"}
    valid = {r.id: r.band for r in rv.valid_records(df).collect()}
    assert valid == {"a": "high", "g": "middle", "h": "low"}


def _model_outcome(value: str) -> str:
    """The validity and band rules written in plain Python."""
    fields = value.rstrip(",").split(",")
    if len(fields) != 4:
        return "bad_arity"
    if re.fullmatch(r"[0-9]{1,2}", fields[1], flags=re.ASCII) is None:
        return "bad_score"
    score = int(fields[1])
    return "high" if score >= 8 else "low" if score <= 3 else "middle"


# Characters that stress the rules: commas, digits, full-width digits, spaces,
# a line separator and a full-width comma.
_alphabet = st.sampled_from(list(",,,0123456789 a:") + ["\uff18", "\u2028", "\uff0c"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=_alphabet, max_size=14), min_size=1, max_size=30))
def test_outcomes_match_plain_model(spark, values):
    lines = line_frame(spark, values)
    got = {r.line_no: r.outcome for r in rv.classify_lines(lines).collect()}
    want = [_model_outcome(v) for v in values]
    assert [got[i + 1] for i in range(len(values))] == want
    valid = {r.line_no: r.band for r in rv.valid_reviews(lines).collect()}
    assert valid == {i + 1: w for i, w in enumerate(want) if w in ("high", "middle", "low")}


def _splits(df) -> int:
    """How often the plan of ``df`` splits a line."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_lines_are_split_once_to_classify_them(spark):
    assert _splits(rv.classify_lines(line_frame(spark, ["1,9,16/2/1,好看"]))) == 1


def test_late_lines_are_found_with_few_splits(spark):
    late = rv.late_review_lines(line_frame(spark, ["1,9,16/2/1,好看", "2,9,2016-02-10,好看", "3,9,T16-2-9,好看"]))
    assert [(r.line_no, r.days_late) for r in late.orderBy("line_no").collect()] == [(1, 10), (3, 2)]
    assert _splits(late) <= 2  # to pick the lines and to show their days

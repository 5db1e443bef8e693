"""Reviews recovered from rejected lines, and reviews merged from two sources."""

from __future__ import annotations

import datetime as dt
import os

from aspectra.operators.reviews import rejected_lines, valid_reviews
from aspectra.plans.merging import merge_reviews, write_merged_reviews
from aspectra.plans.repair import read_unrepaired, repair_lines
from tests.fixtures import LINES, line_frame

# Made-up rejected lines: what each is repaired to, or None.
REJECTED = {
    "1,9,t,好看,导演好:棒,,": ("1", 9, "t", "好看,导演好:棒", "high"),
    "2:3:16:2:8": ("2", 3, "16", "2:8", "low"),
    "3, ７.0 ,t,一般": ("3", 7, "t", "一般", "middle"),
    "4,8.5,t,导演": None,
    "5,9,t,": None,
    "6,9.0.0,t,导演": None,
    "7;9;t;导演": None,
    ",:": None,
    "": None,
}


def test_clear_lines_are_repaired_and_others_kept(spark, scratch):
    lines = line_frame(spark, [*REJECTED, *(line for line, _ in LINES)])
    table = os.path.join(scratch, "repaired")
    got = repair_lines(rejected_lines(lines), table)
    first = {r.line_no: (r.id, r.score, r.time, r.comment, r.band) for r in got.collect() if r.line_no <= len(REJECTED)}
    assert first == {i: v for i, v in enumerate(REJECTED.values(), start=1) if v}
    assert got.count() + read_unrepaired(spark, table).count() == rejected_lines(lines).count()
    assert got.join(valid_reviews(lines), ["file_name", "line_no"]).isEmpty()


def test_each_review_is_merged_once(spark, scratch):
    lines = line_frame(spark, ["1,9,T16-2-8,好看", "1,9,2016-02-08,好看", "1,9,T16-2-8,好看 ", ",5,,一般", "x"])
    records = spark.createDataFrame(
        [("1", 9, "16/2/8", "好看"), (None, 5, None, "一般"), (None, 5, "?", "一般"), ("1", None, None, "好看")],
        "id string, score int, time string, comment string")
    merged = write_merged_reviews(merge_reviews(lines, records), os.path.join(scratch, "merged"))
    day = dt.date(2016, 2, 8)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([
        ("1", 9, day, "好看", "high", 2, 1), ("1", 9, day, "好看 ", "high", 1, 0),
        ("", 5, None, "一般", "middle", 1, 2)], key=str)

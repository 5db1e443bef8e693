"""Large review files: read in parts by many tasks, with exact line numbers, and ingested file by file."""

from __future__ import annotations

import re

import pytest

from aspectra.plans.ingest import import_reviews, ingest_lines, read_quarantine, read_reviews_table
from aspectra.sources.lines import read_landed_files
from tests.fixtures import LINES, line_frame


@pytest.fixture()
def small_parts(spark):
    """Parts of 1000 bytes, so that short files are cut as large ones are."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_file_in_many_parts_keeps_its_line_numbers(spark, tmp_path, small_parts):
    breaks = ["\n", "\r\n", "\r"]
    text = "".join(f"{i},9,t,{'好' * (i % 40)}{breaks[i % 3]}" for i in range(900)) + "last"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "bigdata.csv").write_bytes(text.encode())
    (tmp_path / "in" / "short.txt").write_bytes(b"one\n\ntwo\n")
    (tmp_path / "in" / "empty.txt").write_bytes(b"")
    want = list(enumerate(re.split("\r\n?|\n", text), 1))
    got = read_landed_files(spark, str(tmp_path / "in"), whole_file_bytes=100).collect()
    assert sorted((r.line_no, r.value) for r in got if r.file_name == "bigdata.csv") == want
    assert sorted((r.line_no, r.value) for r in got if r.file_name == "short.txt") == [(1, "one"), (2, ""), (3, "two")]
    assert len(got) == len(want) + 3
    plain = read_landed_files(spark, str(tmp_path / "in" / "bigdata.csv"), numbered=False)
    assert plain.rdd.getNumPartitions() > 20 and plain.count() == len(want)


def test_import_of_an_export(spark, tmp_path, small_parts):
    export = tmp_path / "bigdata.csv"
    export.write_text("\n".join(line for line, _ in LINES) + "\n1,9,T16-2-8,好看\r2,3,T16-3-1,\"难看", encoding="utf-8")
    rows = import_reviews(spark, str(export), str(tmp_path / "out")).collect()
    assert len(rows) == 2 + sum(outcome in ("high", "middle", "low") for _, outcome in LINES)
    assert sorted(str(r.review_month) for r in rows if r.comment in ("好看", '"难看')) == ["2016-02-01", "2016-03-01"]
    with pytest.raises(Exception, match="missing.csv"):
        import_reviews(spark, str(tmp_path / "missing.csv"), str(tmp_path / "none"))


def test_files_of_one_day_stay_when_others_are_ingested(spark, tmp_path):
    table = str(tmp_path / "table")  # made-up lines of three files of one day
    names = [f"reviews/dt=2016-02-11/part-{i}.txt" for i in range(3)]
    ingest_lines(line_frame(spark, ["1,9,t,a", "2,9,t,b", "x"], names[0]), table)
    ingest_lines(line_frame(spark, ["3,9,t,c"], names[1]), table)
    assert sorted(r.comment for r in read_reviews_table(spark, table).collect()) == ["a", "b", "c"]
    again = line_frame(spark, ["1,9,t,new"], names[0]).union(line_frame(spark, ["4,9,t,d"], names[2]))
    assert sorted(r.comment for r in ingest_lines(again, table).collect()) == ["c", "d", "new"]
    assert read_quarantine(spark, table).count() == 0
    # An ingest that stopped before its commit doesn't count, and its number is used again.
    (tmp_path / "table" / "commits" / "version=3").rename(tmp_path / "stopped")
    assert sorted(r.comment for r in read_reviews_table(spark, table).collect()) == ["a", "b", "c"]
    assert sorted(r.comment for r in ingest_lines(again, table).collect()) == ["c", "d", "new"]

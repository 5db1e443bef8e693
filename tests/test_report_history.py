"""Totals read back from appended reports, whether each run has its own file or not."""

from __future__ import annotations

import os

import pytest

from aspectra.functions.parsing import BANDS
from aspectra.plans.history import read_report_history
from aspectra.plans.report import append_report, report_lines
from aspectra.sources.taxonomy import Taxonomy

TAXONOMY = Taxonomy.default()


def totals(spark, base):
    rows = [(band, a.idx, base + 100 * b + a.idx) for b, band in enumerate(BANDS) for a in TAXONOMY.aspects]
    return spark.createDataFrame(rows, "band string, aspect_idx int, hits bigint")


def test_runs_come_back_in_order_with_changes(spark, scratch):
    for base in (5, 1005, 7):
        append_report(report_lines(totals(spark, base), TAXONOMY), scratch)
    rows = read_report_history(spark, scratch, TAXONOMY).collect()
    assert len(rows) == 3 * 72
    found = {(r.run, r.band, r.aspect_idx): (r.hits, r.change) for r in rows}
    assert found[1, "high", 0] == (5, None)
    assert found[2, "middle", 3] == (1108, 1000)
    assert found[3, "low", 23] == (230, -998)


def test_one_file_with_two_reports_and_a_foreign_line(spark, scratch):
    lines = [r.line for r in report_lines(totals(spark, 1), TAXONOMY).orderBy("line_no").collect()]
    path = os.path.join(scratch, "report.txt")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\r\n".join([*lines, *lines]) + "\r\n")
    rows = read_report_history(spark, path, TAXONOMY).collect()
    assert {(r.run, r.change) for r in rows} == {(1, None), (2, 0)}
    with open(path, "a", encoding="utf-8") as out:
        out.write("not a report\n")
    with pytest.raises(Exception, match="not a line of the report"):
        read_report_history(spark, path, TAXONOMY).collect()

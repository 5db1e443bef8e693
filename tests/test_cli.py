"""The command line runs the job end to end on landed files."""

from __future__ import annotations

import os

from aspectra.__main__ import main
from aspectra.plans.incremental import current_totals
from tests.fixtures import LINES, write_dictionaries, write_landed


def test_focus_command(spark, scratch, capsys):
    reviews = os.path.join(scratch, "landing")
    write_landed(reviews, [v for v, _ in LINES])
    dictionaries = os.path.join(scratch, "dictionaries")
    write_dictionaries(dictionaries)
    report = os.path.join(scratch, "report")
    assert main(["focus", "--reviews", reviews, "--dictionaries", dictionaries, "--report", report]) == 0
    out = [line.split("\t") for line in capsys.readouterr().out.strip().split("\n")]
    assert len(out) == 72
    assert ["high", "20", "male_lead", "3"] in out
    assert any(f.startswith("part-") for f in os.listdir(report))


def test_query_command(spark, scratch, sf001):
    out = os.path.join(scratch, "out")
    assert main(["query", "validation_summary", "--warehouse", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert main(["query", "no_such_query", "--warehouse", sf001, "--out", out]) == 2


def test_stream_command_processes_landed_files(spark, scratch):
    reviews = os.path.join(scratch, "landing")
    write_landed(reviews, [v for v, _ in LINES])
    dictionaries = os.path.join(scratch, "dictionaries")
    write_dictionaries(dictionaries)
    table = os.path.join(scratch, "totals")
    assert main(["stream", "focus", "--landing", reviews, "--dictionaries", dictionaries,
                 "--checkpoint", os.path.join(scratch, "ck"), "--table", table, "--once"]) == 0
    rows = {(r.band, r.aspect): r.hits for r in current_totals(spark, table).collect()}
    assert len(rows) == 72 and rows["high", "male_lead"] == 3

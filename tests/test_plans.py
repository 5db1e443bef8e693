"""Physical-plan properties of the flagship query."""

from __future__ import annotations

import os
import re

from aspectra import jobs
from aspectra.plans.focus import focus_by_band
from aspectra.sources.lines import read_line_table


def _formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _exchange_inputs(plan: str) -> list[str]:
    """The Input lists of every Exchange node in a formatted plan."""
    out = []
    for block in re.split(r"\n\(\d+\) ", plan):
        if block.startswith("Exchange") or block.startswith("BroadcastExchange"):
            m = re.search(r"Input \[\d+\]: \[(.*)\]", block)
            out.append(m.group(1) if m else "")
    return out


def test_flagship_scans_once_and_never_shuffles_text(spark, sf01, capsys):
    wh = jobs.Warehouse(spark, sf01)
    lines = read_line_table(spark, os.path.join(sf01, "review_lines.parquet"), spread_small=False)
    plan = _formatted_plan(focus_by_band(lines, wh.index(), wh.taxonomy), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    exchanges = _exchange_inputs(plan)
    assert exchanges, "the band sums are combined across tasks"
    for cols in exchanges:
        assert "comment" not in cols and "value" not in cols, cols
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, sf01, capsys):
    lines = read_line_table(spark, os.path.join(sf01, "review_lines.parquet"), spread_small=False)
    plan = _formatted_plan(lines.select("value").where("value <> ''"), capsys)
    assert re.search(r"ReadSchema: struct<value:string>", plan)
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,))]" in plan

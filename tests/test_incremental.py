"""Incremental totals: batches add up, reruns change nothing, a stop resumes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aspectra import jobs
from aspectra.plans.focus import focus_by_band
from aspectra.plans.incremental import committed_versions, merge_new_files


def _totals(df):
    return {(r.band, r.aspect_idx): r.hits for r in df.collect()}


def test_batches_reruns_and_resume(spark, sf001, scratch):
    wh = jobs.Warehouse(spark, sf001)
    lines, index, taxonomy = wh.lines(), wh.index(), wh.taxonomy
    whole = _totals(focus_by_band(lines, index, taxonomy))
    state = os.path.join(scratch, "state")

    first = _totals(merge_new_files(lines, index, taxonomy, state, days_per_batch=40, max_batches=2))
    assert first != whole and len(committed_versions(spark, state)) == 2
    resumed = _totals(merge_new_files(lines, index, taxonomy, state, days_per_batch=90))
    assert resumed == whole
    versions = committed_versions(spark, state)
    assert _totals(merge_new_files(lines, index, taxonomy, state)) == whole
    assert committed_versions(spark, state) == versions


def test_uncommitted_batch_is_redone(spark, sf001, scratch):
    wh = jobs.Warehouse(spark, sf001)
    lines, index, taxonomy = wh.lines(), wh.index(), wh.taxonomy
    state = os.path.join(scratch, "state")
    merge_new_files(lines, index, taxonomy, state, days_per_batch=100, max_batches=1)
    # A batch that wrote its totals and part of its file list, then stopped
    # before its commit marker.
    bogus = focus_by_band(lines, index, taxonomy).withColumn("hits", F.col("hits") * 1000)
    bogus.write.mode("overwrite").parquet(f"{state}/totals/version=2")
    lines.select("file_name").distinct().limit(5).write.mode("overwrite").parquet(
        f"{state}/merged/version=2")
    got = _totals(merge_new_files(lines, index, taxonomy, state, days_per_batch=100))
    assert got == _totals(focus_by_band(lines, index, taxonomy))

"""Incremental band totals: merge each new batch of review files into a table.

State lives in one folder:

``totals/version=<n>/``   the full band totals after batch n
``merged/version=<n>/``   the files merged by batch n
``commits/version=<n>/``  a one-row marker, written last: batch n is committed

A batch is every not-yet-merged file that landed on a run of consecutive
landing days.  Its totals are added to the last committed totals and
written as the next version, then its file list, then the commit marker.
Only versions with a marker count: a batch that stopped before its marker
is redone (its totals and file list are overwritten), and a file that a
committed batch merged is skipped, so reruns are idempotent and a stopped
job resumes from the last committed batch.  Totals are additive, so the result equals the
totals over all merged files however they were grouped into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators.matching import LexiconIndex
from aspectra.plans.focus import focus_by_band
from aspectra.plans.versions import commit_version, committed_versions, last_version, read_if_there
from aspectra.session import cut_lineage
from aspectra.sources.taxonomy import Taxonomy

TOTALS_COLUMNS = ("band", "aspect_idx", "aspect", "hits")


def merged_files(spark: SparkSession, state: str) -> DataFrame:
    """File names merged by committed batches."""
    versions = committed_versions(spark, state)
    merged = read_if_there(spark, f"{state}/merged") if versions else None
    if merged is None:
        return spark.createDataFrame([], "file_name string")
    return merged.where(F.col("version").isin(versions)).select("file_name")


def current_totals(spark: SparkSession, state: str) -> DataFrame | None:
    """The totals of the last committed version, or ``None`` before the first."""
    version = last_version(spark, state)
    if not version:
        return None
    return spark.read.parquet(f"{state}/totals/version={version}").select(*TOTALS_COLUMNS)


def add_totals(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert: add batch hits to existing keys, insert missing keys."""
    if current is None:
        return batch.select(*TOTALS_COLUMNS)
    a = current.select("band", "aspect_idx", "aspect", F.col("hits").alias("old"))
    b = batch.select("band", "aspect_idx", F.col("aspect").alias("aspect_new"), F.col("hits").alias("new"))
    return a.join(b, ["band", "aspect_idx"], "full").select(
        "band", "aspect_idx", F.coalesce("aspect", "aspect_new").alias("aspect"),
        (F.coalesce("old", F.lit(0)) + F.coalesce("new", F.lit(0))).cast("bigint").alias("hits"),
    )


def pending_days(lines: DataFrame, done: DataFrame) -> list[dt.date]:
    """Landing dates (of landed_at) that still have unmerged files; one row per day."""
    pending = lines.select("file_name", "landed_at").join(done, "file_name", "left_anti")
    days = pending.select(F.to_date("landed_at").alias("d")).distinct().collect()
    return sorted(r.d for r in days)


def merge_new_files(
    lines: DataFrame,
    index: LexiconIndex,
    taxonomy: Taxonomy,
    state: str,
    *,
    days_per_batch: int = 1,
    max_batches: int | None = None,
    method: str = "auto",
) -> DataFrame:
    """Merge every unmerged file of ``lines`` into the totals kept in ``state``.

    Returns the totals after the last committed batch.
    """
    spark = lines.sparkSession
    done = merged_files(spark, state)
    days = pending_days(lines, done)
    groups = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    if max_batches is not None:
        groups = groups[:max_batches]
    for group in groups:
        start = dt.datetime.combine(group[0], dt.time())
        end = dt.datetime.combine(group[-1] + dt.timedelta(days=1), dt.time())
        window = (F.col("landed_at") >= F.lit(start.isoformat()).cast("timestamp_ntz")) & (
            F.col("landed_at") < F.lit(end.isoformat()).cast("timestamp_ntz"))
        # The batch's file list is fixed (checkpointed) before anything is
        # written, so the merge log is never read and written by one plan.
        batch_files = cut_lineage(
            lines.where(window).join(merged_files(spark, state), "file_name", "left_anti")
            .select("file_name").distinct()
        )
        batch_lines = lines.where(window).join(batch_files, "file_name", "left_semi")
        version = last_version(spark, state) + 1
        totals = add_totals(current_totals(spark, state),
                            focus_by_band(batch_lines, index, taxonomy, method=method))
        totals.write.mode("overwrite").parquet(f"{state}/totals/version={version}")
        batch_files.write.mode("overwrite").parquet(f"{state}/merged/version={version}")
        commit_version(spark, state, version)
    result = current_totals(spark, state)
    if result is None:
        result = focus_by_band(lines.limit(0), index, taxonomy, method=method)
    return result

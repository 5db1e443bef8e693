"""Structured Streaming versions of the jobs, fed by files as they land.

Review files land under a folder (``reviews/dt=YYYY-MM-DD/part-*.txt``).  The
file source picks up new files in modification-time order and puts all lines of
a file into one micro-batch.  Every job keeps its progress in a checkpoint
folder; after a stop it resumes from the last committed batch, so no file is
counted twice or skipped.

Outputs are written from ``foreachBatch`` so that replaying a batch changes
nothing: as versions with commit markers (band totals, ingested reviews), or by
dynamic partition overwrite keyed by the batch id or by the updated days.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aspectra.functions.parsing import landing_day, review_day
from aspectra.operators import reviews as rv
from aspectra.operators.analytics import file_ingest_summary
from aspectra.operators.matching import LexiconIndex, score_and_sum, score_reviews
from aspectra.operators.totals import band_totals_from_sums, slot_sums, unpivot_slots
from aspectra.plans.ingest import classified_for_storage, write_ingest
from aspectra.plans.versions import commit_version, last_version
from aspectra.session import cut_lineage, discard
from aspectra.sources.lines import lines_of_splits, number_lines
from aspectra.sources.taxonomy import Taxonomy


#: A new job keeps its totals in so many partitions at most.  They are a few short
#: rows a day, and each partition costs every batch a task that reports on all of them.
STATE_PARTITIONS = 8


@dataclass(frozen=True)
class StreamOptions:
    """How a job reads its landing folder and where it keeps its progress."""

    landing: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    # The file source skips files older than this, relative to the newest one
    # it has seen.  The default is a century, so that backfills are read.
    max_file_age: str | None = None
    available_now: bool = True
    processing_time: str | None = None


def landed_lines_stream(spark: SparkSession, opts: StreamOptions, glob: str = "*") -> DataFrame:
    """The lines of the review files landing under ``opts.landing``, read in parts by many tasks.

    They have no numbers; jobs that need them number each batch.
    """
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("latestFirst", "false")
    )
    if opts.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", opts.max_files_per_trigger)
    reader = reader.option("maxFileAge", opts.max_file_age or "36500d")
    return lines_of_splits(reader.load(opts.landing), opts.landing).withColumn("line_no", F.lit(None).cast("bigint"))


def _start(writer, opts: StreamOptions, query_name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", opts.checkpoint).queryName(query_name)
    if opts.available_now:
        writer = writer.trigger(availableNow=True)
    elif opts.processing_time:
        writer = writer.trigger(processingTime=opts.processing_time)
    return writer.start()


@contextmanager
def _few_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started here get few partitions for their state; they keep the settings they start with."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _start_totals(sums: DataFrame, mode: str, write: Callable[[DataFrame, int], None], opts: StreamOptions,
                  query_name: str) -> StreamingQuery:
    """Start a job whose state is the totals ``sums``; ``write`` gets them after each batch."""
    with _few_partitions(sums.sparkSession):
        return _start(sums.writeStream.outputMode(mode).foreachBatch(write), opts, query_name)


def _overwrite_batch(df: DataFrame, table: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch so that a replay of the same batch replaces it."""
    grouped = df.hint("rebalance", *partitions) if partitions else df
    (
        grouped.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch")
        .parquet(table)
    )


# -- ingest, quarantine, lateness, per-file counts ------------------------------------

def _numbered(batch: DataFrame) -> DataFrame:
    return number_lines(batch.drop("line_no"))


def ingest_stream(spark: SparkSession, opts: StreamOptions, table: str) -> StreamingQuery:
    """Parse landing files into the typed review table and the quarantine, one ingest per batch.

    Read them with :func:`aspectra.plans.ingest.read_reviews_table` and
    :func:`aspectra.plans.ingest.read_quarantine`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > last_version(batch.sparkSession, table):  # else the batch is a replay
            write_ingest(classified_for_storage(_numbered(batch)), table, batch_id + 1)

    return _start(landed_lines_stream(spark, opts).writeStream.foreachBatch(write), opts, "ingest_reviews")


def _batches_of_lines(spark: SparkSession, opts: StreamOptions, table: str, name: str,
                      report: Callable[[DataFrame], DataFrame], *, numbered: bool = True) -> StreamingQuery:
    """Append ``report`` of each batch's lines to ``table``; see :func:`read_batches`.

    Numbers cost a stored copy of the lines, so only reports that show them get ``numbered`` ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(report(_numbered(batch) if numbered else batch), table, batch_id)

    return _start(landed_lines_stream(spark, opts).writeStream.foreachBatch(write), opts, name)


def rejected_lines_stream(spark: SparkSession, opts: StreamOptions, table: str) -> StreamingQuery:
    """Append every invalid line, with its reason, to a quarantine table."""
    return _batches_of_lines(spark, opts, table, "rejected_lines", rv.rejected_lines)


def late_lines_stream(spark: SparkSession, opts: StreamOptions, table: str,
                      min_days: int = 2) -> StreamingQuery:
    """Append valid reviews that land ``min_days`` or more after they were written."""
    return _batches_of_lines(spark, opts, table, "late_lines", lambda lines: rv.late_review_lines(lines, min_days))


def file_summary_stream(spark: SparkSession, opts: StreamOptions, table: str) -> StreamingQuery:
    """One summary row per landed file, written in the batch that reads the file."""
    return _batches_of_lines(spark, opts, table, "file_summary", file_ingest_summary, numbered=False)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """A table written batch by batch, without its bookkeeping column."""
    return spark.read.parquet(table).drop("batch")


# -- totals ------------------------------------------------------------------------------

def focus_stream(spark: SparkSession, opts: StreamOptions, index: LexiconIndex,
                 taxonomy: Taxonomy, table: str) -> StreamingQuery:
    """Keep the band totals in ``table`` current as files land.

    Hit vectors are summed per band inside the scoring tasks; the per-band
    sums are streaming state (a few rows); after each batch the full,
    zero-filled totals become the next version of ``table``, so that readers
    (:func:`aspectra.plans.incremental.current_totals`) always find whole ones.
    """
    reviews = rv.valid_reviews(landed_lines_stream(spark, opts)).select("band", "comment")
    sums = score_and_sum(reviews, index, taxonomy, ("band",))

    def write(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, batch_id + 1
        # Spark keeps the state of those partitions only that are read to their end.
        # A join with the bands may stop earlier, and a replay needs no totals at all.
        sums = cut_lineage(batch)
        if version > last_version(session, table):  # else the batch is a replay
            band_totals_from_sums(sums, taxonomy).write.mode("overwrite").parquet(f"{table}/totals/version={version}")
            commit_version(session, table, version)
        discard(sums)

    return _start_totals(sums, "complete", write, opts, "focus_by_band")


def landing_day_focus_stream(spark: SparkSession, opts: StreamOptions, index: LexiconIndex,
                             taxonomy: Taxonomy, table: str) -> StreamingQuery:
    """Band totals per landing day, updating only the days a batch touches.

    Each batch's updated (day, band) cells replace their own partitions of
    ``table``.  The day is the one in the file's path, whatever the file's
    modification time, and never closes, so files of past days still count.
    The state is one row per day and band.
    """
    reviews = rv.valid_reviews(landed_lines_stream(spark, opts)).select(
        landing_day("file_name").alias("landing_day"), "band", "comment")
    sums = score_and_sum(reviews, index, taxonomy, ("landing_day", "band"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = unpivot_slots(batch, ["landing_day", "band"], taxonomy,
                             extra=["reviews"])
        (
            # Each day and band is a few rows, so one task writes many of them.
            rows.hint("rebalance", "landing_day").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("landing_day", "band")
            .parquet(table)
        )

    return _start_totals(sums, "update", write, opts, "landing_day_focus")


def review_day_focus_stream(spark: SparkSession, opts: StreamOptions, index: LexiconIndex,
                            taxonomy: Taxonomy, table: str, lateness: str = "3 days") -> StreamingQuery:
    """Band totals per review day, current from a day's first review on until the day closes.

    The event time is the review day; the watermark trails the latest review
    day seen by ``lateness``.  A day closes once the watermark passes it; lines
    for a closed day are dropped.  Read the days with :func:`read_review_days`.
    A review dated after the day it landed counts as undated and is left out,
    so that a mistyped date can't close the days before it.
    """
    day = review_day("time")
    dated = F.when(F.coalesce(day <= landing_day("file_name"), F.lit(True)), day)
    reviews = rv.valid_reviews(landed_lines_stream(spark, opts)).select(
        dated.cast("timestamp").alias("review_ts"), "band", "comment")
    scored = score_reviews(reviews.where(F.col("review_ts").isNotNull()), index, taxonomy,
                           keep=("review_ts", "band"))
    sums = slot_sums(scored.withWatermark("review_ts", lateness), ["review_ts", "band"], taxonomy)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn("review_day", F.to_date("review_ts")).drop("review_ts")
        rows = unpivot_slots(days, ["review_day", "band"], taxonomy, extra=["reviews"])
        _overwrite_batch(rows, table, batch_id)

    return _start_totals(sums, "update", write, opts, "review_day_focus")


def read_review_days(spark: SparkSession, table: str, lateness: str = "3 days") -> DataFrame:
    """The latest totals of every review day and band; ``open`` ones can still change.

    ``lateness`` is that of the stream.
    """
    rows = spark.read.parquet(table)
    latest = rows.groupBy("review_day", "band").agg(F.max("batch").alias("batch"))
    newest = F.lit(rows.agg(F.max("review_day")).first()[0]).cast("timestamp")
    return rows.join(latest, ["review_day", "band", "batch"]).select(
        "review_day", "band", "aspect_idx", "aspect", "reviews", "hits",
        (F.col("review_day").cast("timestamp") > newest - F.expr(f"INTERVAL {lateness}")).alias("open"))

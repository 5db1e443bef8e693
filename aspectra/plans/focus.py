"""The focus analysis: aspect hits per score band, from lines and dictionaries.

One lazy plan: scan the review lines once, parse and band them, score each
comment against the lexicon in the same stage, partially sum the hit
vectors per band inside that stage, and shuffle only those partial sums.
The result always has one row per band and aspect (72 for the default
taxonomy), zero-filled.

:func:`run_focus_analysis` is the whole job as a data team schedules it:
locations in, totals out, report appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions.parsing import HIGH_FROM, LOW_UPTO
from aspectra.operators.matching import LexiconIndex, score_and_sum, score_reviews
from aspectra.operators.reviews import filter_valid_reviews, valid_records, valid_reviews
from aspectra.operators.totals import band_totals_from_sums, slot_sums
from aspectra.plans.report import append_report, report_lines
from aspectra.session import cut_lineage
from aspectra.sources.dictionaries import (
    collect_lexicon,
    current_manifest,
    load_lexicon,
    read_dictionary_files,
    read_dictionary_table,
    read_manifest,
)
from aspectra.sources.lines import read_landed_files, read_line_table
from aspectra.sources.taxonomy import Taxonomy


@dataclass(frozen=True)
class Thresholds:
    """Score bands: high is score >= high_from, low is score <= low_upto."""

    high_from: int = HIGH_FROM
    low_upto: int = LOW_UPTO

    def kwargs(self) -> dict:
        return {"high_from": self.high_from, "low_upto": self.low_upto}


def focus_from_reviews(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *,
                       normalize: bool = False, method: str = "auto") -> DataFrame:
    """Band totals of any frame with ``band`` and ``comment`` columns.

    Hit vectors are summed per band inside the scoring tasks, so only a few
    partial rows per task leave Python and cross the network.
    """
    sums = score_and_sum(reviews, index, taxonomy, ("band",), normalize=normalize, method=method)
    return band_totals_from_sums(sums, taxonomy)


def focus_by_band(lines: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *,
                  thresholds: Thresholds = Thresholds(), normalize: bool = False,
                  method: str = "auto") -> DataFrame:
    """Band totals from a line frame: band, aspect_idx, aspect, hits."""
    reviews = valid_reviews(lines, **thresholds.kwargs()).select("band", "comment")
    return focus_from_reviews(reviews, index, taxonomy, normalize=normalize, method=method)


def focus_by_band_records(records: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *,
                          thresholds: Thresholds = Thresholds(), method: str = "auto") -> DataFrame:
    """Band totals from the typed review feed."""
    reviews = valid_records(records, **thresholds.kwargs()).select("band", "comment")
    return focus_from_reviews(reviews, index, taxonomy, method=method)


def focus_by_band_all_sources(lines: DataFrame, records: DataFrame, index: LexiconIndex,
                              taxonomy: Taxonomy, *, thresholds: Thresholds = Thresholds(),
                              method: str = "auto") -> DataFrame:
    """Band totals over review lines and typed records as one bag (no dedup)."""
    kw = thresholds.kwargs()
    both = valid_reviews(lines, **kw).select("band", "comment").unionByName(
        valid_records(records, **kw).select("band", "comment")
    )
    return focus_from_reviews(both, index, taxonomy, method=method)


def focus_by_band_dedup(lines: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *,
                        thresholds: Thresholds = Thresholds(), method: str = "auto") -> DataFrame:
    """Band totals counting each distinct line value once.

    Reviews are scored where they are read.  Only a 128-bit digest of each
    line and its hits move on to be de-duplicated, never a comment, and a line
    copied a million times sends one row per task.
    """
    reviews = filter_valid_reviews(lines, **thresholds.kwargs()).select(
        "band", "comment", F.unhex(F.md5(F.col("value").cast("binary"))).alias("line"))
    scored = score_reviews(reviews, index, taxonomy, keep=("band", "line"), method=method)
    return band_totals_from_sums(slot_sums(scored.distinct(), ["band"], taxonomy), taxonomy)


# -- the scheduled job ------------------------------------------------------------

@dataclass(frozen=True)
class FocusInputs:
    """Where the job reads from.

    ``reviews`` is a folder of landed text files (``reviews_format='text'``)
    or a Parquet line table (``'table'``).  ``dictionaries`` is a folder
    holding ``dict/<parent>/<leaf>.txt`` (``'text'``) or a Parquet table of
    dictionary lines (``'table'``).  ``manifest`` and ``taxonomy`` are
    Parquet tables; without them every leaf reads its own file and the
    default taxonomy applies.
    """

    reviews: str
    dictionaries: str
    reviews_format: str = "text"
    dictionaries_format: str = "text"
    manifest: str | None = None
    taxonomy: str | None = None


def read_sources(spark: SparkSession, inputs: FocusInputs, manifest_name: str):
    """(line frame, dictionary lines, manifest, taxonomy) for the job's inputs."""
    taxonomy = (
        Taxonomy.from_frame(spark.read.parquet(inputs.taxonomy))
        if inputs.taxonomy else Taxonomy.default()
    )
    if inputs.reviews_format == "text":
        lines = read_landed_files(spark, inputs.reviews, numbered=False)
    elif inputs.reviews_format == "table":
        lines = read_line_table(spark, inputs.reviews)
    else:
        raise ValueError(f"unknown reviews format {inputs.reviews_format!r}")
    if inputs.dictionaries_format == "text":
        dictionary_lines = read_dictionary_files(spark, inputs.dictionaries)
    elif inputs.dictionaries_format == "table":
        dictionary_lines = read_dictionary_table(spark, inputs.dictionaries)
    else:
        raise ValueError(f"unknown dictionaries format {inputs.dictionaries_format!r}")
    manifest = (
        read_manifest(spark, inputs.manifest) if inputs.manifest
        else current_manifest(spark, taxonomy, name=manifest_name)
    )
    return lines, dictionary_lines, manifest, taxonomy


def read_inputs(spark: SparkSession, inputs: FocusInputs, manifest_name: str = "current"):
    """(line frame, lexicon frame, taxonomy) for the job's inputs."""
    lines, dictionary_lines, manifest, taxonomy = read_sources(spark, inputs, manifest_name)
    return lines, load_lexicon(dictionary_lines, manifest, taxonomy, manifest_name), taxonomy


def run_focus_analysis(
    spark: SparkSession,
    inputs: FocusInputs,
    report_dir: str | None,
    *,
    manifest_name: str = "current",
    thresholds: Thresholds = Thresholds(),
    method: str = "auto",
) -> DataFrame:
    """The whole analysis: read, validate, match, total, append the report.

    Fails before any review is read when a bound dictionary is missing or
    broken.  The 72 totals are checkpointed to the shared folder once, the
    report is rendered from them, and the checkpointed totals are returned.
    """
    lines, dictionary_lines, manifest, taxonomy = read_sources(spark, inputs, manifest_name)
    index = LexiconIndex.from_rows(
        collect_lexicon(dictionary_lines, manifest, taxonomy, manifest_name))
    totals = cut_lineage(focus_by_band(lines, index, taxonomy, thresholds=thresholds, method=method))
    if report_dir is not None:
        append_report(report_lines(totals, taxonomy), report_dir)
    return totals

"""Command line: run the focus analysis or a warehouse query.

    spark-submit aspectra/__main__.py focus --reviews <landing folder> \\
        --dictionaries <folder with dict/> --report <report folder>
    spark-submit aspectra/__main__.py query focus_by_band --warehouse <folder> --out <parquet>
    spark-submit aspectra/__main__.py stream focus --landing <folder> --dictionaries <folder> \\
        --checkpoint <folder> --table <folder>

``focus`` reads landed review files and dictionary files as plain text (or
Parquet line tables with ``--reviews-format table`` /
``--dictionaries-format table``), appends the report and prints the 72
totals.  ``query`` runs any function of :mod:`aspectra.jobs` over a
warehouse folder and writes its result as Parquet.  ``stream`` starts one
of the streaming jobs over a landing folder and runs until stopped (or,
with ``--once``, until the files present at start are processed).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from aspectra import jobs
from aspectra.operators.matching import LexiconIndex
from aspectra.plans.focus import FocusInputs, Thresholds, read_sources, run_focus_analysis
from aspectra.sources.dictionaries import collect_lexicon
from aspectra.streaming import jobs as streams

STREAMS = ("focus", "ingest", "rejected", "late", "files", "landing-day", "review-day")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aspectra", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    f = sub.add_parser("focus", help="band totals from review and dictionary files, report appended")
    f.add_argument("--reviews", required=True)
    f.add_argument("--dictionaries", required=True)
    f.add_argument("--report", required=True)
    f.add_argument("--reviews-format", choices=("text", "table"), default="text")
    f.add_argument("--dictionaries-format", choices=("text", "table"), default="text")
    f.add_argument("--manifest", help="Parquet manifest table (default: each leaf reads its own file)")
    f.add_argument("--manifest-name", default="current")
    f.add_argument("--taxonomy", help="Parquet taxonomy table (default: the built-in taxonomy)")
    f.add_argument("--high-from", type=int, default=Thresholds.high_from)
    f.add_argument("--low-upto", type=int, default=Thresholds.low_upto)

    st = sub.add_parser("stream", help="run a streaming job over a landing folder")
    st.add_argument("job", choices=STREAMS)
    st.add_argument("--landing", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--table", required=True)
    st.add_argument("--dictionaries", help="needed by focus, landing-day and review-day")
    st.add_argument("--dictionaries-format", choices=("text", "table"), default="text")
    st.add_argument("--manifest")
    st.add_argument("--taxonomy")
    st.add_argument("--max-files-per-trigger", type=int)
    st.add_argument("--max-file-age")
    st.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    st.add_argument("--once", action="store_true", help="process the files present now, then stop")

    q = sub.add_parser("query", help="run one warehouse query and write it as Parquet")
    q.add_argument("name")
    q.add_argument("--warehouse", required=True)
    q.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"aspectra-{args.command}").getOrCreate()
    if args.command == "focus":
        inputs = FocusInputs(
            reviews=args.reviews,
            dictionaries=args.dictionaries,
            reviews_format=args.reviews_format,
            dictionaries_format=args.dictionaries_format,
            manifest=args.manifest,
            taxonomy=args.taxonomy,
        )
        totals = run_focus_analysis(spark, inputs, args.report, manifest_name=args.manifest_name,
                                    thresholds=Thresholds(args.high_from, args.low_upto))
        for r in totals.orderBy("band", "aspect_idx").collect():
            print(f"{r.band}\t{r.aspect_idx}\t{r.aspect}\t{r.hits}")
        return 0
    if args.command == "stream":
        return _stream(spark, args)
    query = getattr(jobs, args.name, None)
    if query is None or args.name.startswith("_") or not callable(query):
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    query(spark, args.warehouse).write.mode("overwrite").parquet(args.out)
    return 0


def _stream(spark: SparkSession, args) -> int:
    opts = streams.StreamOptions(
        landing=args.landing, checkpoint=args.checkpoint,
        max_files_per_trigger=args.max_files_per_trigger, max_file_age=args.max_file_age,
        available_now=args.once, processing_time=None if args.once else args.trigger,
    )
    simple = {"ingest": streams.ingest_stream, "rejected": streams.rejected_lines_stream,
              "late": streams.late_lines_stream, "files": streams.file_summary_stream}
    if args.job in simple:
        query = simple[args.job](spark, opts, args.table)
    else:
        if not args.dictionaries:
            print(f"stream {args.job} needs --dictionaries", file=sys.stderr)
            return 2
        inputs = FocusInputs(reviews=args.landing, dictionaries=args.dictionaries,
                             dictionaries_format=args.dictionaries_format,
                             manifest=args.manifest, taxonomy=args.taxonomy)
        _, dictionary_lines, manifest, taxonomy = read_sources(spark, inputs, "current")
        index = LexiconIndex.from_rows(collect_lexicon(dictionary_lines, manifest, taxonomy))
        start = {"focus": streams.focus_stream, "landing-day": streams.landing_day_focus_stream,
                 "review-day": streams.review_day_focus_stream}[args.job]
        query = start(spark, opts, index, taxonomy, args.table)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

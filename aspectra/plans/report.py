"""The band totals as a text report, and appending it to a report folder.

Two layouts exist.  The *file* layout is what every run appends: for each
band a heading, then one ``<label><separator><hits>`` line per aspect in
taxonomy order (75 lines for 24 aspects).  The *console* layout is the
one printed for a quick look.  The report is a DataFrame
``(line_no INT, line STRING)``; appending writes it as one new text part file
per run, so earlier runs stay and the folder is created when absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.parsing import BANDS, band_order
from aspectra.sources.taxonomy import Taxonomy


@dataclass(frozen=True)
class Layout:
    headings: dict[str, str]
    separators: dict[str, str]


# The file layout: headings per band, and the text between label and count
# (four spaces for high, three for middle, none for low).
FILE_LAYOUT = Layout(
    headings={"high": "high score movie", "middle": "middle score movie", "low": "-low score movie"},
    separators={"high": "    ", "middle": "   ", "low": ""},
)

# The console layout: its own headings, and two spaces, a colon and three
# spaces between label and count for every band.
CONSOLE_LAYOUT = Layout(
    headings={
        "high": "highScore movies' fouce: -----------------------------------",
        "middle": "middle Score movies' fouce: -----------------------------------",
        "low": "low Score movies' fouce: -----------------------------------",
    },
    separators={"high": "  :   ", "middle": "  :   ", "low": "  :   "},
)

LAYOUTS = {"file": FILE_LAYOUT, "console": CONSOLE_LAYOUT}


def report_lines(totals: DataFrame, taxonomy: Taxonomy, layout: str | Layout = "file") -> DataFrame:
    """Label and order band totals (band, aspect_idx, hits) as numbered report lines.

    Band b (0 high, 1 middle, 2 low) starts with its heading at line
    ``b * (width + 1) + 1`` and aspect i follows at ``b * (width + 1) + i + 2``.
    """
    spec = LAYOUTS[layout] if isinstance(layout, str) else layout
    spark = totals.sparkSession
    block = taxonomy.width + 1
    labels = F.create_map(*[x for a in taxonomy.aspects for x in (F.lit(a.idx), F.lit(a.label))])
    separators = F.create_map(*[x for b in BANDS for x in (F.lit(b), F.lit(spec.separators[b]))])
    body = totals.where(F.col("band").isin(*BANDS)).select(
        (band_order("band") * block + F.col("aspect_idx") + 2).cast("int").alias("line_no"),
        F.concat(
            F.element_at(labels, F.col("aspect_idx")),
            F.element_at(separators, F.col("band")),
            F.col("hits").cast("string"),
        ).alias("line"),
    )
    headings = spark.createDataFrame(
        [(i * block + 1, spec.headings[b]) for i, b in enumerate(BANDS)], "line_no int, line string"
    )
    return headings.unionByName(body)


def append_report(report: DataFrame, folder: str) -> None:
    """Append the report's lines, in line_no order, as one new text part file.

    The folder is created when absent and earlier runs' files are kept.  A
    write error fails the run.
    """
    (
        report.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("append")
        .text(folder)
    )

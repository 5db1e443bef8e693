"""The history of the text report: totals per run, read back from the report itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectra.functions.parsing import BANDS, landing_day
from aspectra.operators.matching import LexiconIndex, score_and_sum
from aspectra.operators.reviews import valid_reviews
from aspectra.operators.totals import band_totals_from_sums
from aspectra.plans.report import FILE_LAYOUT, append_report, report_lines
from aspectra.session import cut_lineage
from aspectra.sources.taxonomy import Taxonomy


def append_monthly_reports(lines: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, folder: str) -> None:
    """Append one report per calendar month in which lines landed, oldest first.

    All months are scored in one pass; the loop over months only writes their
    72 totals each.
    """
    month = F.trunc(landing_day("file_name"), "month")
    months = [r.month for r in lines.select(month.alias("month")).distinct().where("month IS NOT NULL")
              .orderBy("month").collect()]
    reviews = valid_reviews(lines).withColumn("month", month)
    sums = cut_lineage(score_and_sum(reviews, index, taxonomy, ("month", "band")))
    for landed in months:
        totals = band_totals_from_sums(sums.where(F.col("month") == F.lit(landed)).drop("month"), taxonomy)
        append_report(report_lines(totals, taxonomy), folder)


def read_report_history(spark: SparkSession, folder: str, taxonomy: Taxonomy) -> DataFrame:
    """Totals per run, band and aspect from a folder of appended reports, with the change since the run before.

    Runs count from 1 in the order in which their files were written; a file may
    also hold several reports below each other.  A line's place in its report
    says what it counts.  A line that doesn't fit its place fails the query.
    """
    block = taxonomy.width + 1
    size = block * len(BANDS)
    # A report is a few lines, so a file is read as one text.
    files = spark.read.text(folder, wholetext=True).select(
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("written"),
        F.split(F.rtrim("value", F.lit("\r\n")), "\r?\n").alias("lines"))
    reports = files.select("written", "lines", F.explode(F.sequence(
        F.lit(0), F.ceil(F.size("lines") / size).cast("int") - 1)).alias("part"))
    runs = reports.select(
        F.row_number().over(Window.orderBy("written", "part")).alias("run"),
        F.slice("lines", F.col("part") * size + 1, F.lit(size)).alias("lines"))
    counted = runs.select("run", "lines", F.explode(F.sequence(
        F.lit(0), F.lit(len(BANDS) * taxonomy.width - 1))).alias("nth"))
    band_no, aspect_idx = F.floor(F.col("nth") / taxonomy.width).cast("int"), F.col("nth") % taxonomy.width
    line = F.get("lines", band_no * block + aspect_idx + 1)
    prefix = F.concat(F.get(F.lit([a.label for a in taxonomy.aspects]), aspect_idx),
                      F.get(F.lit([FILE_LAYOUT.separators[b] for b in BANDS]), band_no))
    number = F.when(F.startswith(line, prefix), F.substring(line, F.char_length(prefix) + 1, F.char_length(line)))
    hits = F.coalesce(number.try_cast("bigint"), F.raise_error(
        F.concat(F.lit("not a line of the report: "), F.coalesce(line, F.lit("missing")))).cast("bigint"))
    totals = counted.select(
        "run", F.get(F.lit(list(BANDS)), band_no).alias("band"), aspect_idx.alias("aspect_idx"),
        F.get(F.lit(list(taxonomy.keys)), aspect_idx).alias("aspect"), hits.alias("hits"))
    before = F.lag("hits").over(Window.partitionBy("band", "aspect_idx").orderBy("run"))
    return totals.withColumn("change", F.col("hits") - before)

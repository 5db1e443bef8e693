"""Review lines: landed text files or a table of their lines.

Every reader returns the same *line frame*::

    file_name STRING, landed_at TIMESTAMP_NTZ, line_no BIGINT, value STRING

``value`` is the line exactly as a line reader returns it.  Nothing is
parsed here: the positional schema is applied later by
:mod:`aspectra.operators.reviews`, never inferred, and quotes are never
honoured (a CSV reader would honour them and truncate long rows).
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.session import cut_lineage

LINE_COLUMNS = ("file_name", "landed_at", "line_no", "value")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Line breaks of review files, as line readers know them: LF, CR or both together.
REVIEW_LINE_BREAK = r"\r\n?|\n"
# Files up to this size are numbered as they are read, in one row each.
WHOLE_FILE_BYTES = 32 << 20


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A large input already has thousands of splits and is returned as is.  A
    small file with one or two row groups would otherwise be matched by one
    or two tasks, so it is spread round-robin across the cluster's default
    parallelism (a shuffle of a small input only).
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_line_table(spark: SparkSession, path: str, *, spread_small: bool = True) -> DataFrame:
    """A Parquet table of review lines (one row per physical line)."""
    df = spark.read.parquet(path).select(*LINE_COLUMNS)
    return spread(df) if spread_small else df


def relative_path(path_col, root: str):
    """Path of a file relative to ``root``, from a qualified file URI column."""
    parsed = urlparse(root)
    anchor = (parsed.path if parsed.scheme else root).rstrip("/") + "/"
    pos = F.instr(path_col, anchor)
    return F.when(pos > 0, F.substring_index(path_col, anchor, -1)).otherwise(path_col)


def split_file_lines(text, line_break: str):
    """Array of the lines of a whole file's text, as a line reader yields them.

    A final line break does not start another line, and an empty file has no
    lines at all.
    """
    parts = F.split(text, line_break, -1)
    n = F.size(parts)
    trailing_break = F.get(parts, n - 1) == F.lit("")
    return (
        F.when(text == F.lit(""), F.array().cast("array<string>"))
        .when(trailing_break, F.slice(parts, 1, n - 1))
        .otherwise(parts)
    )


def lines_of_whole_files(raw: DataFrame, root: str, line_break: str,
                         *, utf8_flag: bool = False) -> DataFrame:
    """Line frame from a whole-file text read (batch or stream) of ``root``.

    With ``utf8_flag`` a ``valid_utf8`` column tells whether the whole file
    was valid UTF-8 (splitting repairs invalid bytes, so it is checked first).
    """
    extra = [F.is_valid_utf8("value").alias("valid_utf8")] if utf8_flag else []
    files = raw.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        split_file_lines(F.col("value"), line_break).alias("lines"),
        *extra,
    )
    keep = ["valid_utf8"] if utf8_flag else []
    return files.select(
        "file_name", "landed_at", F.posexplode("lines").alias("pos", "value"), *keep
    ).select(
        "file_name", "landed_at", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value", *keep
    )


def text_files(spark: SparkSession, root: str, glob: str, **options) -> DataFrame:
    """Text read of every file under ``root``; fails if there is none.

    Partition discovery is off: ``dt=...`` folders are part of the file name,
    not a column.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root, **options)
    )
    # Files without lines give no rows, so only then are they listed.
    if raw.isEmpty() and not raw.inputFiles():
        raise FileNotFoundError(f"no file named {glob} under {root}")
    return raw


def read_text_files(
    spark: SparkSession, root: str, *, line_break: str, glob: str = "*.txt",
    utf8_flag: bool = False,
) -> DataFrame:
    """Lines of every small text file under ``root`` with their 1-based line numbers.

    Each file is read whole (``wholetext``), so its lines are numbered without
    a shuffle.
    """
    return lines_of_whole_files(text_files(spark, root, glob, wholetext=True), root, line_break,
                                utf8_flag=utf8_flag)


def lines_of_splits(raw: DataFrame, root: str) -> DataFrame:
    """Lines of a plain text read (batch or stream), each with where its part of the file starts.

    Files of any size are read in parts by many tasks.  Lines have no numbers
    yet; see :func:`number_lines`.
    """
    return raw.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("part_start"),
        "value",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """The line frame of :func:`lines_of_splits`, with exact line numbers.

    The lines are stored once with their order in the tasks that read them.
    Counting the stored lines of each part gives the number its first line has.
    """
    stored = cut_lineage(lines.withColumn("place", F.monotonically_increasing_id()))
    parts = stored.groupBy("file_name", "part_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("place").alias("first_place"))
    earlier = Window.partitionBy("file_name").orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file_name", "part_start", "first_place",
                          F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    # One short row for each part of a file, usually of 128 MB.
    return stored.join(F.broadcast(starts), ["file_name", "part_start"]).select(
        "file_name", "landed_at", (F.col("place") - F.col("first_place") + F.col("before") + 1).alias("line_no"), "value")


def read_landed_files(spark: SparkSession, root: str, *, glob: str = "*", numbered: bool = True,
                      whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Review files of any name and size under ``root``, or one such file.

    ``file_name`` is the path below ``root`` and ``landed_at`` the file's
    modification time as wall-clock time.  Small files are numbered as they are
    read; larger ones are read in parts by many tasks and numbered by counting.
    With ``numbered=False`` all are read in parts, once, and ``line_no`` is
    null: enough for totals.
    """
    plain = text_files(spark, root, glob)
    if not numbered:
        return lines_of_splits(plain, root).select(
            "file_name", "landed_at", F.lit(None).cast("bigint").alias("line_no"), "value")
    large = F.col("_metadata.file_size") > whole_file_bytes
    small_files = text_files(spark, root, glob, wholetext=True).where(~large)
    lines = lines_of_whole_files(small_files, root, REVIEW_LINE_BREAK)
    large_files = plain.where(large)
    if large_files.isEmpty():
        return lines
    return lines.unionByName(number_lines(lines_of_splits(large_files, root)))

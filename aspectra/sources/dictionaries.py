"""Keyword dictionaries, the manifest that binds them, and the lexicon.

Dictionaries are text files laid out as ``dict/<parent label>/<leaf label>.txt``
with one term per line.  A *manifest* binds files to leaf aspects; the
*lexicon* is every line of every bound file as an ``(aspect, term)`` entry:

    aspect STRING, aspect_idx INT, file_path STRING, line_no INT, term STRING

Terms are taken verbatim: one byte-order mark opening line 1 and one
trailing carriage return are removed, nothing else.  Repeated lines stay (each
counts), a blank line stays (it matches every comment), and a term in two
files counts in both.  The lexicon is small and fixed by the dictionaries, so
its validation collects per-file summaries to the driver; it never touches
review data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.sources.lines import read_text_files
from aspectra.sources.taxonomy import Taxonomy

DICTIONARY_COLUMNS = ("file_path", "line_no", "value")
MANIFEST_COLUMNS = ("manifest", "aspect", "file_path")
LEXICON_COLUMNS = ("aspect", "aspect_idx", "file_path", "line_no", "term")

MAX_MANIFEST_ROWS = 100_000

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("manifest", T.StringType(), False),
        T.StructField("aspect", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
    ]
)

BOM = "\ufeff"


class LexiconError(ValueError):
    """A dictionary or manifest problem that would make the counts wrong."""


def read_dictionary_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of dictionary lines (file_path, line_no, value)."""
    return spark.read.parquet(path).select(*DICTIONARY_COLUMNS)


def read_dictionary_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.txt`` dictionary under ``root`` as (file_path, line_no, value).

    ``file_path`` is relative to ``root``; ``valid_utf8`` flags files that
    are not valid UTF-8 (their lines are repaired by the split, so the flag
    is the only trace).  Lines are split at LF only, so a
    CRLF file keeps its carriage returns for :func:`load_lexicon` to remove
    (and for :func:`aspectra.operators.lexicon_audit.lexicon_check` to report).
    """
    lines = read_text_files(spark, root, line_break="\n", utf8_flag=True)
    return lines.select(
        F.col("file_name").alias("file_path"),
        F.col("line_no").cast("int").alias("line_no"),
        "value",
        "valid_utf8",
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*MANIFEST_COLUMNS)


def current_manifest(spark: SparkSession, taxonomy: Taxonomy, folder: str = "dict",
                     name: str = "current") -> DataFrame:
    """The binding in which every leaf reads ``<folder>/<parent label>/<leaf label>.txt``."""
    rows = []
    for leaf in taxonomy.leaves:
        parts = [folder]
        if leaf.parent is not None:
            parts.append(taxonomy[leaf.parent].label)
        parts.append(f"{leaf.label}.txt")
        rows.append((name, leaf.key, "/".join(parts)))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def term_of(value, line_no):
    """The term a dictionary line holds: drop a leading BOM on line 1 and one trailing CR."""
    no_bom = F.when(
        (line_no == F.lit(1)) & value.startswith(BOM), F.substr(value, F.lit(2))
    ).otherwise(value)
    return F.when(
        no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.char_length(no_bom) - 1)
    ).otherwise(no_bom)


def bound_files(manifest: DataFrame, taxonomy: Taxonomy, manifest_name: str) -> list[tuple[str, str]]:
    """(aspect, file_path) bindings of one manifest, validated against the taxonomy."""
    collected = (
        manifest.where(F.col("manifest") == manifest_name)
        .select("aspect", "file_path")
        .limit(MAX_MANIFEST_ROWS + 1)
        .collect()
    )
    rows = [T.Row(aspect=a, file_path=p) for a, p in sorted({tuple(r) for r in collected})]
    if len(collected) > MAX_MANIFEST_ROWS:
        raise LexiconError(f"manifest {manifest_name!r} has more than {MAX_MANIFEST_ROWS} rows")
    if not rows:
        raise LexiconError(f"manifest {manifest_name!r} binds no dictionary file")
    unknown = sorted({r.aspect for r in rows if r.aspect not in taxonomy})
    if unknown:
        raise LexiconError(f"manifest {manifest_name!r} names unknown aspects: {unknown}")
    parents = sorted({r.aspect for r in rows if not taxonomy.is_leaf(r.aspect)})
    if parents:
        raise LexiconError(
            f"manifest {manifest_name!r} binds dictionaries to parent aspects {parents}; "
            "a parent is always the sum of its leaves"
        )
    return sorted((r.aspect, r.file_path) for r in rows)


def _bound_lines(dictionary_lines: DataFrame, taxonomy: Taxonomy,
                 bindings: list[tuple[str, str]]) -> DataFrame:
    """Lines of the bound files with aspect, aspect_idx, term and a UTF-8 flag."""
    spark = dictionary_lines.sparkSession
    binding_df = spark.createDataFrame(
        [(a, taxonomy[a].idx, p) for a, p in bindings],
        "aspect string, aspect_idx int, file_path string",
    )
    utf8 = (F.col("valid_utf8") if "valid_utf8" in dictionary_lines.columns
            else F.is_valid_utf8("value")).alias("valid_utf8")
    lines = dictionary_lines.select(*DICTIONARY_COLUMNS, utf8).dropDuplicates(["file_path", "line_no"])
    return lines.join(F.broadcast(binding_df), "file_path").select(
        "aspect",
        "aspect_idx",
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        term_of(F.col("value"), F.col("line_no")).alias("term"),
        "valid_utf8",
    )


def _check_files(bindings: list[tuple[str, str]], seen: dict[str, bool]) -> None:
    """Fail naming bound files that have no lines or are not valid UTF-8."""
    missing = sorted({p for _, p in bindings if p not in seen})
    if missing:
        raise LexiconError(f"bound dictionary files are missing or empty: {missing}")
    broken = sorted(p for p, ok in seen.items() if not ok)
    if broken:
        raise LexiconError(f"dictionary files are not valid UTF-8: {broken}")


def load_lexicon(
    dictionary_lines: DataFrame,
    manifest: DataFrame,
    taxonomy: Taxonomy,
    manifest_name: str = "current",
) -> DataFrame:
    """The lexicon of the leaf dictionaries bound by ``manifest_name``.

    Raises :class:`LexiconError` naming the file when a bound file has no
    lines or is not valid UTF-8, and when the manifest binds a parent or an
    unknown aspect.  Files bound to nothing are ignored.
    """
    bindings = bound_files(manifest, taxonomy, manifest_name)
    bound = _bound_lines(dictionary_lines, taxonomy, bindings)
    health = (
        bound.groupBy("file_path")
        .agg(F.min(F.col("valid_utf8").cast("int")).alias("ok"))
        .collect()
    )
    _check_files(bindings, {r.file_path: bool(r.ok) for r in health})
    return bound.drop("valid_utf8")


def collect_lexicon(
    dictionary_lines: DataFrame,
    manifest: DataFrame,
    taxonomy: Taxonomy,
    manifest_name: str = "current",
    max_entries: int = 200_000,
) -> list[tuple]:
    """The validated lexicon as driver-side rows, in one Spark job.

    Same checks as :func:`load_lexicon`; fails when the lexicon has more
    than ``max_entries`` lines, so only a bounded lexicon reaches the driver.
    """
    bindings = bound_files(manifest, taxonomy, manifest_name)
    rows = _bound_lines(dictionary_lines, taxonomy, bindings).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise LexiconError(f"the lexicon has more than {max_entries} entries")
    seen: dict[str, bool] = {}
    for r in rows:
        seen[r.file_path] = seen.get(r.file_path, True) and bool(r.valid_utf8)
    _check_files(bindings, seen)
    return [(r.aspect, r.aspect_idx, r.file_path, r.line_no, r.term) for r in rows]

"""Audits of the dictionaries: what loads, and what will surprise the matcher.

Dictionaries are small and fixed, but the audits are still written as Spark
jobs over the dictionary lines so they run where the dictionaries live and
never build quadratic pair lists: nested terms are found by an equi-join of
every term against the substrings of every other term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.sources.dictionaries import BOM, DICTIONARY_COLUMNS, bound_files, term_of
from aspectra.sources.taxonomy import Taxonomy

# Leading or trailing white space, Unicode-aware (so U+3000 counts too).
PADDING = r"(?U)^\s+|\s+$"


def lexicon_check(dictionary_lines: DataFrame, manifest: DataFrame, taxonomy: Taxonomy,
                  manifest_name: str = "current") -> DataFrame:
    """One row per dictionary file seen in the folder or bound by the manifest.

    status is 'loaded' (bound to a leaf and has lines), 'missing' (bound, no
    lines), 'parent' (named after a parent aspect's label) or 'ignored'.
    """
    spark = dictionary_lines.sparkSession
    bindings = bound_files(manifest, taxonomy, manifest_name)
    bound = spark.createDataFrame(bindings, "aspect string, file_path string").groupBy(
        "file_path").agg(F.min("aspect").alias("aspect"))
    lines = dictionary_lines.select(*DICTIONARY_COLUMNS).dropDuplicates(["file_path", "line_no"])
    term = term_of(F.col("value"), F.col("line_no"))
    stats = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(term == F.lit("")).alias("blank_lines"),
        F.count_if(F.regexp_replace(term, PADDING, "") != term).alias("padded_lines"),
        (F.count(F.lit(1)) - F.count_distinct(term)).alias("repeated_lines"),
        F.max((F.col("line_no") == 1) & F.col("value").startswith(BOM)).alias("has_bom"),
        F.max(F.col("value").endswith("\r")).alias("has_cr"),
    )
    files = stats.join(F.broadcast(bound), "file_path", "full")
    base = F.regexp_extract("file_path", r"([^/]*)\.txt$", 1)
    parent_labels = [a.label for a in taxonomy.parents]
    status = (
        F.when(F.col("aspect").isNotNull() & F.col("lines").isNotNull(), F.lit("loaded"))
        .when(F.col("aspect").isNotNull(), F.lit("missing"))
        .when(base.isin(parent_labels), F.lit("parent"))
        .otherwise(F.lit("ignored"))
    )

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return files.select(
        "file_path", status.alias("status"), "aspect",
        zero("lines"), zero("blank_lines"), zero("padded_lines"), zero("repeated_lines"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        F.coalesce("has_cr", F.lit(False)).alias("has_cr"),
    )


def lexicon_overlaps(lexicon: DataFrame) -> DataFrame:
    """Ordered pairs of distinct (aspect, term) entries where A's term occurs in B's.

    ``kind`` is 'same_term' for equal terms in two leaves and 'nested'
    otherwise.  Every substring of every B term is generated (terms are
    short), and A terms are matched to them by an equi-join.
    """
    pairs = lexicon.where(F.col("term") != F.lit("")).select("aspect", "term").distinct()
    n = F.char_length("term")
    subs = pairs.select(
        F.col("aspect").alias("aspect_b"),
        F.col("term").alias("term_b"),
        F.explode(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(1), n),
                        lambda i: F.transform(F.sequence(i, n),
                                              lambda j: F.substr(F.col("term"), i, j - i + 1)),
                    )
                )
            )
        ).alias("term_a"),
    )
    a = pairs.select(F.col("aspect").alias("aspect_a"), F.col("term").alias("term_a"))
    joined = a.join(subs, "term_a").where(
        (F.col("aspect_a") != F.col("aspect_b")) | (F.col("term_a") != F.col("term_b"))
    )
    kind = F.when(F.col("term_a") == F.col("term_b"), F.lit("same_term")).otherwise(F.lit("nested"))
    return joined.select("aspect_a", "term_a", "aspect_b", "term_b", kind.alias("kind"))

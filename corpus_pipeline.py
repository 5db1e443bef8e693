"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept, written as Parquet and read
again, so a lost executor never repeats more than one stage.  All stages but
the last return the columns of ``documents`` and a key of each row, by which
rows are dropped: ids can be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.decontamination import benchmark_hits
from aspectra.llm.exact_dedup import exact_duplicates
from aspectra.llm.near_dedup import near_duplicates
from aspectra.llm.packing import pack_sequences
from aspectra.llm.queries import table, tokenizer
from aspectra.llm.toxicity import toxicity, train_toxicity
from aspectra.operators.key_filter import not_listed
from aspectra.session import cut_lineage, fresh_dir


#: Marks the column with the key of each row.  A table can have columns of any name.
KEY = {"corpus_pipeline": "row key"}


def row_key(docs: DataFrame) -> str | None:
    """The column with row keys, if a stage has added one."""
    return next((f.name for f in docs.schema if f.metadata == KEY), None)


def with_row_key(docs: DataFrame) -> DataFrame:
    name = "document_row"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata=KEY))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with stored row keys, which don't change when rows are read again, and the keys' column."""
    docs = docs if row_key(docs) else cut_lineage(with_row_key(docs))
    return docs, row_key(docs)


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` without the dropped rows.  Texts of rows that stay are not shuffled."""
    return not_listed(docs, key, cut_lineage(dropped.select(key)))


def one_of_each(docs: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """The row with the smallest ``doc_id`` of each ``group``; a row without one only if no other has one."""
    rows = cut_lineage(groups.select(F.col(key).alias("row"), "group").join(
        docs.select(F.col(key).alias("row"), "doc_id"), "row"))
    first = rows.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return without(docs, rows.join(first.select("first.row"), "row", "left_anti").withColumnRenamed("row", key), key)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    kept = docs.where(toxicity(docs["text"], docs, model) < 0.5)
    # The keys are stored with the stage's result.
    return kept if row_key(docs) else with_row_key(kept)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    docs, key = numbered(docs)
    return one_of_each(docs, exact_duplicates(docs, id_col=key).select(key, F.col("keep_id").alias("group")), key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    docs, key = numbered(docs)
    return one_of_each(docs, near_duplicates(docs, id_col=key).select(key, F.col("component_id").alias("group")), key)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    docs, key = numbered(docs)
    hits = benchmark_hits(docs, table(spark, sf_dir, "benchmark"), id_col=key)
    return without(docs, hits.where("contaminated"), key)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of up to 2048 tokens."""
    return pack_sequences(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

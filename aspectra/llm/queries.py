"""The operators of this package applied to a folder of Parquet tables.

Each query is a function of (spark, folder) that covers whole tables and whole
texts.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.decontamination import benchmark_hits
from aspectra.llm.exact_dedup import exact_duplicates
from aspectra.llm.html_text import page_texts
from aspectra.llm.language import identify_languages, train_languages
from aspectra.llm.near_dedup import near_duplicates
from aspectra.llm.packing import pack_sequences
from aspectra.llm.quality import quality_scores
from aspectra.llm.token_counts import count_tokens
from aspectra.llm.token_store import read_token_store, write_token_store
from aspectra.llm.tokens import read_tokenizer
from aspectra.llm.toxicity import toxicity_scores, train_toxicity
from aspectra.llm.url_filter import url_verdicts
from aspectra.session import fresh_dir

#: Site rules of the url filter: whole domains and parts of sites.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 2048 tokens."""
    return pack_sequences(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def held_out() -> F.Column:
    """One document in five, which training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the ids."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of the ids."""
    labels = table(spark, folder, "labels").where(~held_out())
    return quality_scores(table(spark, folder, "documents"), labels).withColumn("held_out", held_out())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, folder, "pages"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted through a new cache."""
    return count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"),
                        fresh_dir(spark, "token-counts"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds."""
    return benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to a token store and read every document back."""
    store = fresh_dir(spark, "token-store")
    write_token_store(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), store)
    return read_token_store(spark, store)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url allows or blocks the page, and why."""
    return url_verdicts(table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the ids."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")

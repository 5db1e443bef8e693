"""Exact duplicates against a plain grouping of squeezed texts."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from aspectra.llm.exact_dedup import exact_duplicates

# Made-up texts: white space variants, shared first and last blocks, odd
# lengths, empty and null texts.
LONG = "abcdefghij" * 40
TEXTS = [
    "one two", "one\t\n two", " one two", "one two ", "", None, " \n", " ", LONG, LONG, LONG + "x",
    "x" + LONG, LONG + LONG, LONG + LONG, LONG * 3, LONG * 3 + "é", LONG * 3 + "é", "é", "e",
    "one two", "a" * 64, "a" * 128, "a" * 65, "a" * 128,
]


def expected(texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    return {
        i: (plain.index(t), plain.count(t), plain.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(plain)
    }


@pytest.mark.parametrize("options", [
    {}, {"block_bytes": 64}, {"block_bytes": 1},
    # Blocks that share a fingerprint are told apart by their content.
    {"block_bytes": 64, "fingerprint": lambda block: F.octet_length(block) % 3},
], ids=["default", "small_blocks", "one_byte", "shared_fingerprints"])
def test_groups_of_equal_texts(spark, options):
    docs = spark.createDataFrame([(t, i, "other") for i, t in enumerate(TEXTS)],
                                 "text string, doc_id long, kept string")
    rows = exact_duplicates(docs.repartition(3), **options).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows}
    assert len(rows) == len(TEXTS)
    assert got == expected(TEXTS)


def test_hot_text_and_repeated_rows(spark):
    docs = spark.createDataFrame([(i // 2, "same text" if i % 3 else f"text {i // 2}") for i in range(90)],
                                 "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert len(rows) == 90
    assert {r.keep_id for r in rows if r.group_size == 60} == {0}


def test_null_ids_and_no_rows(spark):
    rows = exact_duplicates(spark.createDataFrame(
        [(None, "a"), (4, "a"), (None, "b")], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in rows) == [
        ("4", "4", True), ("None", "4", False), ("None", "None", True)]
    empty = exact_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0

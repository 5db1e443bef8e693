"""Stages of the corpus pipeline on rows without an id, repeated rows and ids with several texts."""

from __future__ import annotations

import corpus_pipeline as pipeline
from aspectra.llm.decontamination import benchmark_hits

SCHEMA = "doc_id long, text string, lang string, source string"
#: Made-up texts.
WORDS = " ".join(f"word{i}" for i in range(60))
LEAK = "one two three four five six seven eight nine ten"


def left(rows) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def documents(spark, *rows):
    return spark.createDataFrame([(*r, "en", "web") for r in rows], SCHEMA)


def test_each_text_stays_once(spark):
    docs = documents(spark, (4, "a b"), (4, "a b"), (2, "a b"), (2, "other"), (None, "a b"), (None, "c"), (None, "c"))
    assert left(pipeline.drop_exact_duplicates(spark, docs, "")) == [(2, "a b"), (2, "other"), (None, "c")]


def test_one_of_each_similar_group_stays(spark):
    docs = documents(spark, (None, WORDS), (7, WORDS + " end"), (7, WORDS + " end"), (5, WORDS), (7, "other"))
    assert left(pipeline.drop_near_duplicates(spark, docs, "")) == [(5, WORDS), (7, "other")]


def test_benchmark_text_goes_by_row(spark, tmp_path):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, (None, LEAK), (1, LEAK), (1, "clean"), (None, "clean"))
    assert left(pipeline.drop_benchmark_text(spark, docs, str(tmp_path))) == [(1, "clean"), (None, "clean")]


def test_a_column_named_like_the_row_key_is_left_alone(spark):
    docs = documents(spark, (1, "a b"), (2, "a b"), (3, "c")).selectExpr("*", "1L AS document_row", "lang AS id")
    once = pipeline.drop_exact_duplicates(spark, docs, "")
    assert left(once) == [(1, "a b"), (3, "c")]
    assert left(pipeline.drop_near_duplicates(spark, once, "")) == [(1, "a b"), (3, "c")]
    assert {r.document_row for r in once.collect()} == {1}


def shuffled_rows(plan) -> int:
    """Rows that the shuffles of a finished plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    below = plan.children()
    return own + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_rows_that_stay_are_not_shuffled(spark):
    docs, key = pipeline.numbered(spark.range(20000).selectExpr("id AS doc_id", "concat('text ', id) AS text"))
    dropped = docs.where("doc_id % 50 = 3")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as for large tables
    try:
        stay = pipeline.without(docs, dropped, key)
        assert sorted(r.doc_id for r in stay.collect()) == [i for i in range(20000) if i % 50 != 3]
        assert shuffled_rows(stay._jdf.queryExecution().executedPlan()) < 5000
    finally:
        spark.conf.set(broadcast, before)


def test_benchmark_scan_hands_texts_to_python_once(spark):
    docs = documents(spark, (1, LEAK), (2, "clean"))
    hits = benchmark_hits(docs, spark.createDataFrame([(1, LEAK)], "item_id long, text string"))
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    assert {r.doc_id: r.n_hit for r in hits.collect()} == {1: 10, 2: 0}

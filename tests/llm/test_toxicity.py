"""Toxicity: unseen misspellings, long texts, odd rows."""

from __future__ import annotations

import random

import pytest

from aspectra.llm.toxicity import toxicity_scores, train_toxicity

# Made-up texts of invented words; the invented stems "grobnak" and "vilzor"
# stand for insults, with endings that differ from text to text.
SYLLABLES = ["ba", "de", "fi", "lo", "mu", "ra", "se", "ti", "no", "pe"]


def text(rng: random.Random, toxic: bool, words: int = 60) -> str:
    out = ["".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3]))) for _ in range(words)]
    for _ in range(3 * toxic):
        stem = rng.choice(["grobnak", "vilzor"])
        out.insert(rng.randrange(len(out)), stem + "".join(rng.choices("aeioubdfklmnprst", k=3)))
    return " ".join(out)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, text(rng, i % 4 == 0)) for i in range(960)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(960)] + [(None, 1), (5000, 0), (7, None)],
                                   "doc_id long, toxic int")
    return train_toxicity(docs, labels)


def test_unseen_endings_and_long_texts(spark, model):
    rng = random.Random(9)
    rows = [(i, text(rng, i % 2 == 0, rng.choice([20, 60, 3000]))) for i in range(200)]
    scores = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    right = sum(r.predicted == (r.doc_id % 2 == 0) for r in scores)
    assert right >= 190
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, 0.1), (1, "", 0.1), (None, " \n$$", 0.1)],
                                 "doc_id long, text string, score double")
    rows = toxicity_scores(docs, model).collect()
    assert len(rows) == 3 and len({r.score for r in rows}) == 1 and rows[0].predicted == 0
    assert toxicity_scores(docs.limit(0), model).count() == 0


def test_labels_of_one_class_only(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for labels in (clean, clean.limit(0)):
        assert {r.predicted for r in toxicity_scores(docs, train_toxicity(docs, labels)).collect()} == {0}

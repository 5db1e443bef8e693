"""Document quality by co-training two views.

One classifier sees only the text, its words and how they are written, the other only what is known
about the page: its source, language, length and layout.  Each labels the
documents it is sure about for the other, over several rounds, so that many
unlabelled documents join a few labelled ones.  In the end both scores are
calibrated together on labelled documents that neither classifier was trained
on, and every document gets one score.

Both views are short vectors, computed in one pass over the texts.  Training
is distributed and uses all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.llm.rows import map_rows
from aspectra.llm.shingles import WordHashes, ascii_words
from aspectra.session import cut_lineage

#: Places for sources and languages in the page view.
SLOTS = 32
#: Places that the words of a text are hashed to.
WORD_PLACES = 64


def text_view(raw: bytes, words: list[bytes], known: WordHashes) -> list[float]:
    """What a text says and how: shares of hashed words, capitals, digits, symbols, repetition, word length."""
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    places = np.bincount((hashes % np.uint64(WORD_PLACES)).astype(np.int64), minlength=WORD_PLACES)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(len(raw), 1)
    n = max(len(words), 1)
    symbols = counts[[ord(c) for c in "!#$%&*+/<=>@\\^_`{|}~"]]
    return [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), *(20 * np.sort(symbols)[::-1][:3]),
            20 * symbols.sum(), 10 * (counts[44] + counts[46]), 1 - len(set(words)) / n, min(len(raw) / n, 40) / 10,
            float(not words), *(places / np.sqrt((places**2).sum() or 1))]


def page_view(source: object, lang: object, text: str) -> list[float]:
    """What is known about a page besides its words: source, language, length and line lengths."""
    lines = text.count("\n") + 1
    out = [np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10] + [0.0] * SLOTS
    for name, value in (("source", source), ("lang", lang)):
        out[3 + zlib.crc32(f"{name} {value}".encode("utf-8", "surrogatepass")) % SLOTS] = 1.0
    return out


def quality_scores(docs: DataFrame, labels: DataFrame, *, rounds: int = 3, sure: float = 0.95,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   lang_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """One row per row of ``docs``: id, ``text_score``, ``page_score``, ``score`` and ``kept``.

    Scores are from 0 to 1; ``kept`` is true from a score of 0.5 on.  Null
    texts count as empty, null sources and languages as values of their own.
    Null labels are skipped.  Without labels of both classes all scores are
    the share of good labels, or 1 without any.
    """
    seen = _views(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                              F.col(source_col).alias("source"), F.col(lang_col).alias("lang")))
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col)).cast("double").alias("label"))
    part = F.pmod(F.xxhash64(F.lit("quality"), "id"), F.lit(4))
    seen = cut_lineage(seen.join(marks, "id", "left").withColumn("calibrates", F.col("label").isNotNull() & (part == 0)))
    teach = F.when(~F.col("calibrates"), F.col("label"))

    classes = seen.select(
        *(F.count_if((F.col("calibrates") == c) & (F.col("label") == y)) for c in (False, True) for y in (0, 1))).first()
    if not all(classes):
        good = seen.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
        same = [F.lit(good).alias(c) for c in ("text_score", "page_score", "score")]
        return seen.select(F.col("id").alias(id_col), *same, F.lit(good >= 0.5).alias("kept"))

    told, judged = {"text": teach, "page": teach}, seen
    for _ in range(rounds):
        models = [LogisticRegression(featuresCol=view, labelCol="target", probabilityCol=f"{view}_chance",
                                     regParam=1e-4, maxIter=30)
                  .fit(judged.select(view, target.alias("target")).where("target IS NOT NULL"))
                  for view, target in told.items()]
        judged = seen
        for model in models:
            judged = _with_score(model, judged)
        told = {"text": F.coalesce(teach, _if_sure(F.col("page_score"), sure)),
                "page": F.coalesce(teach, _if_sure(F.col("text_score"), sure))}

    both = F.array(*(F.log((F.col(p) + 1e-9) / (1 - F.col(p) + 1e-9)) for p in ("text_score", "page_score")))
    scored = judged.select("id", "label", "calibrates", "text_score", "page_score", array_to_vector(both).alias("both"))
    final = LogisticRegression(featuresCol="both", labelCol="label", regParam=1e-3).fit(scored.where("calibrates"))
    score = vector_to_array("probability")[1]
    return final.transform(scored).select(
        F.col("id").alias(id_col), "text_score", "page_score", score.alias("score"), (score >= 0.5).alias("kept"))


def _with_score(model: LogisticRegressionModel, docs: DataFrame) -> DataFrame:
    """``docs`` with the model's probability of a good document as the score of its view."""
    chance = model.getProbabilityCol()
    judged = model.setRawPredictionCol("").setPredictionCol("").transform(docs)
    return judged.withColumn(f"{model.getFeaturesCol()}_score", vector_to_array(chance)[1]).drop(chance)


def _if_sure(chance: Column, sure: float) -> Column:
    return F.when(chance >= sure, 1.0).when(chance <= 1 - sure, 0.0)


def _views(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            texts = batch["text"].fillna("")
            yield pd.DataFrame({
                "id": batch["id"],
                "text": [text_view(t.encode("utf-8", "surrogatepass"), ascii_words(t), known) for t in texts],
                "page": [page_view(*row) for row in zip(batch["source"], batch["lang"], texts)],
            })

    return map_rows(docs, run, "text array<double>, page array<double>").select(
        "id", array_to_vector("text").alias("text"), array_to_vector("page").alias("page"))

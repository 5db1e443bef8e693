"""Models over aspect vectors, checked against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aspectra import jobs
from aspectra.operators import models
from aspectra.operators.matching import score_reviews
from aspectra.operators.models import aspect_score_regression, band_classifier, review_clusters
from aspectra.sources.taxonomy import Taxonomy

TAXONOMY = Taxonomy.default()


@pytest.fixture(scope="module")
def scored(spark, sf01):
    wh = jobs.Warehouse(spark, sf01)
    frame = score_reviews(wh.reviews(), wh.index(), wh.taxonomy,
                          keep=("file_name", "line_no", "band", "score"))
    return frame.cache(), wh.taxonomy


def test_regression_matches_minimum_norm_least_squares(scored):
    frame, taxonomy = scored
    got = {r.term: r.coef for r in aspect_score_regression(frame, taxonomy).collect()}
    rows = frame.select("score", "hits").collect()
    leaves = [a.idx for a in taxonomy.leaves]
    x = np.array([[1.0] + [r.hits[i] for i in leaves] for r in rows])
    y = np.array([r.score for r in rows], dtype=float)
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    names = ["intercept"] + [a.key for a in taxonomy.leaves]
    assert list(got) == names or sorted(got) == sorted(names)
    assert np.allclose([got[n] for n in names], want, atol=1e-6)


def test_regression_of_collinear_features_has_minimum_norm(spark):
    from aspectra.sources.taxonomy import Taxonomy

    taxonomy = Taxonomy.default()
    width = taxonomy.width
    rows = []
    for i, score in enumerate([1, 2, 3, 5, 8, 9]):
        hits = [0] * width
        hits[taxonomy["music"].idx] = i % 3
        hits[taxonomy["action"].idx] = i % 3  # always equal to music: collinear
        rows.append((score, hits))
    frame = spark.createDataFrame(rows, "score int, hits array<bigint>")
    got = {r.term: r.coef for r in aspect_score_regression(frame, taxonomy).collect()}
    assert got["music"] == pytest.approx(got["action"], abs=1e-9)
    assert all(abs(got[a.key]) < 1e-9 for a in taxonomy.leaves if a.key not in ("music", "action"))


def test_regression_without_reviews_is_empty(spark):
    from aspectra.sources.taxonomy import Taxonomy

    frame = spark.createDataFrame([], "score int, hits array<bigint>")
    assert aspect_score_regression(frame, Taxonomy.default()).count() == 0


def test_classifier_beats_majority_on_held_out_reviews(scored):
    frame, _ = scored
    rows = band_classifier(frame).collect()
    assert rows
    accuracy = sum(r.band == r.predicted_band for r in rows) / len(rows)
    majority = max(sum(r.band == b for r in rows) for b in ("high", "middle", "low")) / len(rows)
    assert accuracy >= majority - 0.01
    total = frame.count()
    assert 0.1 * total < len(rows) < 0.3 * total


def test_clusters_cover_every_review_once(scored):
    frame, taxonomy = scored
    rows = review_clusters(frame, taxonomy, k=4).collect()
    sizes = {r.cluster: r.reviews for r in rows}
    assert len(rows) == len(sizes) * taxonomy.width
    assert sum(sizes.values()) == frame.count()
    assert sum({r.cluster: r.share for r in rows}.values()) == pytest.approx(1.0)


def test_clustering_deals_vectors_into_small_parts(spark, monkeypatch):
    sizes = []

    class Watched(models.KMeans):
        def fit(self, vectors):
            sizes.extend(r["count"] for r in vectors.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(vectors)

    monkeypatch.setattr(models, "KMeans", Watched)
    monkeypatch.setattr(models, "VECTORS_PER_PART", 20, raising=False)
    hits = F.array(*[(F.col("id") % (i + 2)).cast("long") for i in range(TAXONOMY.width)])
    clusters = models.review_clusters(spark.range(0, 1000, 1, 2).select(hits.alias("hits")), TAXONOMY, k=2)
    assert clusters.select("cluster", "reviews").distinct().agg(F.sum("reviews")).first()[0] == 1000
    assert max(sizes) <= 30

"""Approximate queries stay within their stated error against exact values."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from aspectra import jobs
from aspectra.operators.matching import score_reviews


@pytest.fixture(scope="module")
def exact(spark, sf01):
    wh = jobs.Warehouse(spark, sf01)
    reviews = wh.reviews().withColumn("n", F.char_length("comment"))
    rows = score_reviews(reviews, wh.index(), wh.taxonomy, keep=("band", "id", "n")).collect()
    return wh.taxonomy, rows


def test_sampled_totals_within_bound(spark, sf01, exact):
    taxonomy, rows = exact
    rate = 0.1
    got = {(r.band, r.aspect_idx): r.hits_est for r in jobs.sampled_focus_by_band(spark, sf01).collect()}
    assert len(got) == 72
    for band in ("high", "middle", "low"):
        for a in taxonomy.aspects:
            hits = [r.hits[a.idx] for r in rows if r.band == band]
            total, q = sum(hits), sum(h * h for h in hits)
            bound = 5 * math.sqrt(q * (1 - rate) / rate) + 1e-6
            assert abs(got[band, a.idx] - total) <= bound, (band, a.key)
    for band in ("high", "middle", "low"):
        for p in taxonomy.parents:
            leaves = sum(got[band, taxonomy[c].idx] for c in taxonomy.children(p.key))
            assert got[band, p.idx] == pytest.approx(leaves)


def test_distinct_reviewers_within_five_percent(spark, sf01, exact):
    _, rows = exact
    got = {r.band: r for r in jobs.approx_reviewers_per_band(spark, sf01).collect()}
    for band in ("high", "middle", "low"):
        ids = {r.id for r in rows if r.band == band and r.id != ""}
        assert got[band].reviews == sum(1 for r in rows if r.band == band)
        assert abs(got[band].reviewers - len(ids)) <= 0.05 * len(ids)


def test_length_quantiles_within_one_percent_rank(spark, sf01, exact):
    _, rows = exact
    got = {r.band: r for r in jobs.approx_comment_length_quantiles(spark, sf01).collect()}
    for band in ("high", "middle", "low"):
        lengths = sorted(r.n for r in rows if r.band == band)
        n = len(lengths)
        assert got[band].reviews == n
        for q, v in ((0.5, got[band].p50), (0.9, got[band].p90), (0.99, got[band].p99)):
            lo, hi = bisect.bisect_left(lengths, v), bisect.bisect_right(lengths, v)
            assert hi > lo, "the value occurs in the band"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
        assert got[band].p50 <= got[band].p90 <= got[band].p99

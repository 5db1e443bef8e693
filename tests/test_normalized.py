"""Case- and width-insensitive matching against a plain Python count on sf0.01."""

from __future__ import annotations

import unicodedata

from aspectra import jobs
from aspectra.operators.reviews import valid_reviews


def _fold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


def test_normalized_totals_match_brute_force(spark, sf01):
    wh = jobs.Warehouse(spark, sf01)
    taxonomy, index = wh.taxonomy, wh.index()
    reviews = [(r.band, _fold(r.comment)) for r in valid_reviews(wh.lines()).select("band", "comment").collect()]
    terms = [(e.aspect_idx, _fold(e.term)) for e in index.entries]
    want = {(b, a.idx): 0 for b in ("high", "middle", "low") for a in taxonomy.aspects}
    for band, comment in reviews:
        for idx, term in terms:
            if term in comment:
                for key in taxonomy.ancestors_or_self(taxonomy.aspects[idx].key):
                    want[band, taxonomy[key].idx] += 1
    got = {(r.band, r.aspect_idx): r.hits for r in jobs.focus_by_band_normalized(spark, sf01).collect()}
    assert got == want

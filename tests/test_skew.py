"""Hot keys: one account and one copied line each hold a third of the rows."""

from __future__ import annotations

from collections import Counter

from aspectra.operators import analytics as an
from aspectra.operators.matching import LexiconIndex, score_reviews
from aspectra.operators.reviews import valid_reviews
from aspectra.plans.focus import focus_by_band, focus_by_band_dedup
from aspectra.sources.taxonomy import Taxonomy
from tests.fixtures import line_frame

TAXONOMY = Taxonomy.default()
LEXICON = {"music": ["配乐"], "director": ["导演"], "male_lead": ["男主"]}


def _lines():
    # Made-up lines: a hot account (11111111111), a hot copied line, and a tail.
    hot_copy = "22222222222,9,T16-2-8,配乐很好"
    values = [f"11111111111,{i % 11},T16-2-8,导演{i}" for i in range(300)]
    values += [hot_copy] * 300
    values += [f"{30000000000 + i},{(i * 7) % 11},T16-2-8,男主{i % 5}配乐" for i in range(300)]
    return values


def test_hot_account_and_copies(spark):
    values = _lines()
    lines = line_frame(spark, values).repartition(8)
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    reviews = valid_reviews(lines)

    counts = {r.id: r.reviews for r in an.reviewer_band_counts(reviews).collect()}
    want = Counter(v.split(",")[0] for v in values)
    assert counts == dict(want)

    dups = {r.value: (r.copies, r.files) for r in an.duplicate_review_lines(lines).collect()}
    assert dups["22222222222,9,T16-2-8,配乐很好"] == (300, 1)

    whole = {(r.band, r.aspect): r.hits for r in focus_by_band(lines, index, TAXONOMY).collect()}
    dedup = {(r.band, r.aspect): r.hits for r in focus_by_band_dedup(lines, index, TAXONOMY).collect()}
    assert whole["high", "music"] - dedup["high", "music"] == 299
    assert all(dedup[k] <= whole[k] for k in whole)

    scored = score_reviews(reviews, index, TAXONOMY, keep=("band", "id", "file_name", "line_no"))
    weighted = {(r.band, r.aspect): r.weighted_hits
                for r in an.reviewer_weighted_focus(scored, TAXONOMY).collect()}
    # The hot copy is one account: its 300 identical high reviews weigh as one.
    tail_high_music = sum(1 for i in range(300) if (i * 7) % 11 >= 8)
    tail_high_accounts = tail_high_music  # every tail line is its own account
    assert abs(weighted["high", "music"] - (1 + tail_high_accounts)) < 1e-9

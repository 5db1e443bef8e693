"""Matching, per-review scores and band totals against hand-computed results."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aspectra.operators.matching import (
    LexiconIndex,
    automaton_available,
    leaf_aspect_scores,
    match_terms,
    parent_aspect_scores,
    score_reviews,
)
from aspectra.operators.reviews import valid_reviews
from aspectra.operators.totals import band_aspect_totals
from aspectra.plans.focus import focus_by_band, focus_by_band_dedup
from aspectra.sources.taxonomy import Taxonomy
from tests.fixtures import LEXICON, LINES, TOTALS, line_frame

TAXONOMY = Taxonomy.default()
METHODS = ["native"] + (["automaton"] if automaton_available() else [])


def expected_totals():
    return {(b, a.key): TOTALS[b].get(a.key, 0) for b in ("high", "middle", "low")
            for a in TAXONOMY.aspects}


def totals_of(df):
    return {(r.band, r.aspect): r.hits for r in df.collect()}


@pytest.mark.parametrize("method", METHODS)
def test_golden_band_totals(spark, method):
    lines = line_frame(spark, [v for v, _ in LINES])
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    got = focus_by_band(lines, index, TAXONOMY, method=method)
    assert got.count() == 72
    assert totals_of(got) == expected_totals()


def test_automaton_path_on_golden_lines(spark):
    if not automaton_available():
        pytest.skip("automaton package not installed")
    lines = line_frame(spark, [v for v, _ in LINES])
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    scored = score_reviews(valid_reviews(lines), index, TAXONOMY, keep=("band",),
                           method="automaton", few_terms=0)
    assert totals_of(band_aspect_totals(scored, TAXONOMY)) == expected_totals()


@pytest.mark.parametrize("method", METHODS)
def test_no_reviews_gives_72_zeros(spark, method):
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    got = totals_of(focus_by_band(line_frame(spark, ["bad line"]), index, TAXONOMY, method=method))
    assert len(got) == 72 and set(got.values()) == {0}


def test_blank_term_matches_every_comment(spark):
    lexicon = dict(LEXICON, music=["配乐", ""])
    lines = line_frame(spark, [v for v, _ in LINES])
    got = totals_of(focus_by_band(lines, LexiconIndex.from_terms(lexicon, TAXONOMY), TAXONOMY))
    assert (got["high", "music"], got["middle", "music"], got["low", "music"]) == (4, 5, 2)


def test_match_terms_rows(spark):
    lines = line_frame(spark, ["1,9,t,男主角好帅好帅", "2,9,t,特效"])
    reviews = valid_reviews(lines)
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    got = sorted((r.line_no, r.aspect, r.term) for r in match_terms(reviews, index, TAXONOMY).collect())
    assert got == [(1, "male_lead", "好帅"), (1, "male_lead", "男主"), (1, "male_lead", "男主角"),
                   (2, "visuals", "特效"), (2, "visuals", "特效")]


def test_leaf_and_parent_scores(spark):
    reviews = valid_reviews(line_frame(spark, ["1,9,t,男主角很帅，悬念十足", "2,1,t,无"]))
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    leaves = {(r.line_no, r.aspect): r.hits for r in leaf_aspect_scores(reviews, index, TAXONOMY).collect()}
    parents = {(r.line_no, r.aspect): r.hits
               for r in parent_aspect_scores(reviews, index, TAXONOMY).collect()}
    assert leaves == {(1, "male_lead"): 2, (1, "style"): 1, (1, "development"): 1}
    assert parents == {(1, "characters"): 2, (1, "theme"): 1, (1, "plot"): 1}


def test_normalized_matching_ignores_case_and_width(spark):
    lexicon = {"visuals": ["IMAX"], "action": ["3D"]}
    lines = line_frame(spark, ["1,9,t,imax好", "2,9,t,ＩＭＡＸ", "3,9,t,IMAX 3d", "4,9,t,IMA X"])
    index = LexiconIndex.from_terms(lexicon, TAXONOMY)
    plain = totals_of(focus_by_band(lines, index, TAXONOMY))
    folded = totals_of(focus_by_band(lines, index, TAXONOMY, normalize=True))
    assert plain["high", "visuals"] == 1
    assert folded["high", "visuals"] == 3 and folded["high", "action"] == 1
    upper = line_frame(spark, ["1,9,t,IMAX好", "2,9,t,ｉｍａｘ", "3,9,t,imax 3D", "4,9,t,ima x"])
    assert totals_of(focus_by_band(upper, index, TAXONOMY, normalize=True)) == folded


def test_dedup_counts_each_distinct_line_once(spark):
    values = [v for v, _ in LINES]
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    dedup = totals_of(focus_by_band_dedup(line_frame(spark, values), index, TAXONOMY))
    unique = totals_of(focus_by_band(line_frame(spark, sorted(set(values))), index, TAXONOMY))
    assert dedup == unique
    assert dedup["middle", "director"] == 1


def _brute_force(comments, lexicon):
    """Per comment, per leaf: entries whose term occurs (plain Python model)."""
    out = []
    for c in comments:
        out.append({a: sum(1 for t in terms if t in c) for a, terms in lexicon.items()})
    return out


alphabet = st.sampled_from(list("ab男主角好帅 ,，") + ["😀", "ß"])


@settings(max_examples=15, deadline=None)
@given(
    comments=st.lists(st.text(alphabet=alphabet, min_size=1, max_size=12), min_size=1, max_size=12),
    terms=st.lists(st.text(alphabet=alphabet, min_size=0, max_size=3), min_size=1, max_size=6),
)
def test_matchers_agree_with_brute_force(spark, comments, terms):
    lexicon = {"male_lead": terms[: len(terms) // 2 + 1], "music": terms[len(terms) // 2:]}
    index = LexiconIndex.from_terms(lexicon, TAXONOMY)
    df = spark.createDataFrame([(i, "high", c) for i, c in enumerate(comments)],
                               "k int, band string, comment string")
    want = _brute_force(comments, lexicon)
    # few_terms=0 forces the automaton even for these small lexicons.
    variants = [{"method": m} for m in METHODS] + (
        [{"method": "automaton", "few_terms": 0}] if automaton_available() else [])
    for kwargs in variants:
        rows = {r.k: r.hits for r in score_reviews(df, index, TAXONOMY, **kwargs).collect()}
        for i, w in enumerate(want):
            hits = rows[i]
            assert hits[TAXONOMY["male_lead"].idx] == w["male_lead"]
            assert hits[TAXONOMY["music"].idx] == w["music"]
            assert hits[TAXONOMY["characters"].idx] == w["male_lead"]
            assert hits[TAXONOMY["audiovisual"].idx] == w["music"]


def test_totals_add_across_input_splits(spark):
    values = [v for v, _ in LINES]
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    whole = totals_of(focus_by_band(line_frame(spark, values), index, TAXONOMY))
    a = totals_of(focus_by_band(line_frame(spark, values[:9]), index, TAXONOMY))
    b = totals_of(focus_by_band(line_frame(spark, values[9:]), index, TAXONOMY))
    assert {k: a[k] + b[k] for k in whole} == whole


def test_parent_slots_equal_sum_of_leaves(spark):
    lines = line_frame(spark, [v for v, _ in LINES])
    index = LexiconIndex.from_terms(LEXICON, TAXONOMY)
    scored = score_reviews(valid_reviews(lines), index, TAXONOMY, keep=("band",))
    for r in scored.collect():
        for p in TAXONOMY.parents:
            assert r.hits[p.idx] == sum(r.hits[TAXONOMY[c].idx] for c in TAXONOMY.children(p.key))
    totals = totals_of(band_aspect_totals(scored, TAXONOMY))
    assert totals == expected_totals()


def test_lexicon_entries_must_be_leaves():
    with pytest.raises(ValueError):
        LexiconIndex.from_terms({"plot": ["剧情"]}, TAXONOMY)


def test_term_counts_agree_across_matchers(spark):
    from aspectra.operators.matching import count_terms

    lines = line_frame(spark, [v for v, _ in LINES])
    index = LexiconIndex.from_terms(dict(LEXICON, music=["配乐", ""]), TAXONOMY)
    results = []
    for method in METHODS:
        rows = count_terms(valid_reviews(lines), index, TAXONOMY, ("band",), method=method).collect()
        results.append({(r.band, index.pairs[r.pair_id]): r.reviews for r in rows})
    assert all(r == results[0] for r in results)
    got = results[0]
    assert got["high", ("visuals", "特效")] == 1  # a repeated entry counts the review once
    assert got["middle", ("music", "")] == 4  # the blank term is in every comment
    assert got["high", ("development", "悬念")] == 1 and got["high", ("style", "悬念")] == 1

"""Film bands, example comments, opinion words and surges on small made-up reviews."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from aspectra.functions import text
from aspectra.functions.parsing import review_day
from aspectra.operators.examples import example_reviews
from aspectra.operators.films import focus_by_film_band
from aspectra.operators.matching import LexiconIndex, score_reviews
from aspectra.operators.opinions import ANY_LEAF, aspect_opinion_words, count_leaf_words
from aspectra.operators.reviews import valid_reviews
from aspectra.operators.surges import aspect_surges
from aspectra.sources.taxonomy import Taxonomy
from tests.fixtures import LEXICON, line_frame

TAXONOMY = Taxonomy.default()
INDEX = LexiconIndex.from_terms(LEXICON, TAXONOMY)


def reviews(spark, lines):
    return valid_reviews(line_frame(spark, lines))


def test_a_film_is_banded_by_its_exact_mean(spark):
    lines = ["a,8,t,导演", "a,8,t,导演", "b,10,t,导演", "b,5,t,好", "c,3,t,导演", "c,4,t,配乐", ",9,t,导演"]
    for method in ("native", "automaton"):
        rows = focus_by_film_band(reviews(spark, lines), INDEX, TAXONOMY, method=method).collect()
        found = {(r.band, r.aspect): (r.films, r.reviews, r.hits) for r in rows}
        assert len(rows) == 72 and found["high", "director"] == (1, 2, 2)
        assert found["middle", "director"] == (2, 4, 2) and found["middle", "audiovisual"] == (2, 4, 1)
        assert found["low", "director"] == (0, 0, 0)


def test_examples_are_distinct_and_pure(spark):
    lines = ["1,9,t,导演和编剧", "1,9,t,导演", "2,8,t,导演", "1,9,t,导演好", "1,2,t,配乐"]
    for method in ("native", "automaton"):
        rows = example_reviews(reviews(spark, lines), INDEX, TAXONOMY, k=2, method=method).collect()
        assert sorted((r.pos, r.comment, r.focus, r.reviews) for r in rows if r.aspect == "director") == [
            (1, "导演", 1.0, 2), (2, "导演好", 1.0, 1)]
        assert [(r.comment, r.hits) for r in rows if r.aspect == "production" and r.pos == 1] == [("导演和编剧", 2)]
        assert [(r.band, r.reviews) for r in rows if r.aspect == "music"] == [("low", 1)]


def test_words_count_in_clauses_about_the_aspect(spark):
    lines = ["1,9,t,导演精彩，配乐糟糕", "2,9,t,导演精彩精彩", "3,1,t,导演糟糕　精彩", "4,5,t,导演糟糕"]
    rows = aspect_opinion_words(reviews(spark, lines), INDEX, TAXONOMY).collect()
    found = {(r.aspect, r.side, r.word): (r.high, r.low, r.lean) for r in rows}
    assert found["director", "praise", "精彩"] == (2, 0, 1.0)
    assert found["director", "complaint", "糟糕"] == (0, 1, -1.0)
    assert found["music", "praise", "糟糕"] == (1, 0, 1.0)
    assert not any(word == "导演" for _, _, word in found)


def test_words_of_whole_comments_in_pieces(spark, monkeypatch):
    # Made-up comments, counted a few characters at a time.
    comments = ["导演好导演好", "导演\n好看", None, "", "好看a好看𠜎好", "配乐和导演"]
    monkeypatch.setattr(text, "PIECE", 4)
    assert [len(p) for p in text.text_pieces([pd.DataFrame({"text": comments})], "text")] == [1, 3, 1, 1]
    frame = spark.createDataFrame([(c,) for c in comments], "comment string").coalesce(1)
    counted = count_leaf_words(frame, [(2, "导演"), (2, "演好"), (0, "配乐")]).collect()
    found = {(r.aspect_idx, r.word): r.reviews for r in counted}
    assert found == {
        (ANY_LEAF, ""): 6, (ANY_LEAF, "导演"): 3, (ANY_LEAF, "演好"): 1, (ANY_LEAF, "好导"): 1, (ANY_LEAF, "好看"): 2,
        (ANY_LEAF, "配乐"): 1, (ANY_LEAF, "乐和"): 1, (ANY_LEAF, "和导"): 1,
        (2, ""): 3, (2, "导演"): 3, (2, "演好"): 1, (2, "好导"): 1, (2, "好看"): 1, (2, "配乐"): 1, (2, "乐和"): 1,
        (2, "和导"): 1, (0, ""): 1, (0, "配乐"): 1, (0, "乐和"): 1, (0, "和导"): 1, (0, "导演"): 1}


def test_surging_days_in_a_row_are_one_surge(spark):
    lines = []
    for day in range(1, 21):  # one review in ten names the director, on days 15 and 16 all do
        lines += [f"1,9,T16-3-{day},{'导演' if day in (15, 16) or i == 0 else '好'}" for i in range(10)]
    lines += ["1,9,,导演"] * 50
    frame = reviews(spark, lines).withColumn("review_day", review_day("time"))
    scored = score_reviews(frame, INDEX, TAXONOMY, keep=("band", "review_day"))
    rows = aspect_surges(scored, TAXONOMY).where("aspect = 'director'").collect()
    assert [(r.first_day, r.last_day, r.reviews, r.mentions, r.usual_rate) for r in rows] == [
        (dt.date(2016, 3, 15), dt.date(2016, 3, 16), 20, 20, 0.1)]


def test_without_reviews(spark):
    none = reviews(spark, [])
    assert focus_by_film_band(none, INDEX, TAXONOMY).where("films + reviews + hits = 0").count() == 72
    assert example_reviews(none, INDEX, TAXONOMY).isEmpty()
    assert aspect_opinion_words(none, INDEX, TAXONOMY).isEmpty()

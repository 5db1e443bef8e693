"""Languages of made-up texts, spans of mixed ones, and the best path against all paths."""

from __future__ import annotations

import itertools
import random

import numpy as np

from aspectra.llm.language import LanguageModel, identify_languages, read_words, train_languages, viterbi

#: Invented languages with syllables of their own; two share a script.
SYLLABLES = {"aa": ["ka", "tu", "mo", "ri"], "bb": ["esch", "lin", "gro", "unt"], "cc": ["да", "ну", "ко", "ви"]}
SCHEMA = "doc_id long, text string, lang string"


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_and_spans(spark):
    rng = random.Random(8)
    learnt = [(i, prose(rng, lang, 30).capitalize(), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    learnt += [(60, None, "aa"), (61, "ka tu", None)]
    model = train_languages(spark.createDataFrame(learnt, SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]

    plain = [(i, prose(rng, lang, n), lang) for i, (lang, n) in enumerate(itertools.product(SYLLABLES, (5, 50, 400)))]
    a, b = prose(rng, "aa", 40) + ". ", prose(rng, "bb", 25)
    odd = [(100, a + b, "aa"), (101, None, "und"), (102, "12 !?", "und"), (103, "", "und"), (2**60 + 1, "ВИДА", "cc"),
           (None, prose(rng, "aa", 9) + " gro " + prose(rng, "aa", 9), "aa")]
    docs = spark.createDataFrame([(*row, 1) for row in plain + odd], SCHEMA + ", score int").withColumnRenamed("lang", "want")
    rows = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i: r.lang for i, r in rows.items()} == {i: want for i, _, want in plain + odd}
    assert [(s.lang, s.start, s.end) for s in rows[100].spans] == [
        ("aa", 0, len(a) - 2), ("bb", len(a), len(a) + len(b))]
    assert 0.5 < rows[100].score < 1 and len(rows[None].spans) == 1 and rows[None].score == 1
    assert rows[101].score == 0 and rows[101].spans == []
    assert identify_languages(docs.limit(0), model).count() == 0

    nothing = train_languages(spark.createDataFrame(learnt[-2:], SCHEMA).limit(0))
    assert {r.lang for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_the_path_is_the_best_of_all():
    rng = np.random.default_rng(4)
    for steps in (1, 2, 5, 7):
        for scale in (1, 8):
            scores = rng.normal(size=(steps, 3)) * scale
            worth = {p: sum(s[i] for s, i in zip(scores, p)) - 4 * sum(a != b for a, b in zip(p, p[1:]))
                     for p in itertools.product(range(3), repeat=steps)}
            assert tuple(viterbi(scores, 4)) == max(worth, key=worth.get)


def test_the_short_cut_equals_the_full_search():
    rng = np.random.default_rng(9)
    weights = (rng.normal(size=(2**16, 3)) * 1.5).astype(np.float32)
    model = LanguageModel(["x", "y", "z"], weights, np.zeros((30, 3)))
    for seed in range(200):
        words = read_words(prose(random.Random(seed), "bb", 1 + seed % 12))
        scores = np.add.reduceat(weights[words.trigrams], words.first, axis=0)
        assert model.path(words).tolist() == viterbi(scores).tolist()


def test_words_and_scripts():
    text = "Don't ПОЙ  été 日本語x1y"
    words = read_words(text)
    assert [text[a:b] for a, b in zip(words.starts, words.ends)] == ["Don", "t", "ПОЙ", "été", "日本語x", "y"]
    assert len(words.trigrams) == 15 and words.first.tolist() == [0, 3, 4, 7, 10, 14]
    assert (read_words("пой").trigrams == read_words("ПОЙ").trigrams).all()

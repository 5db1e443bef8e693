"""Lexicon expansion against a plain Python model of the same rule."""

from __future__ import annotations

import re

from aspectra.operators.expansion import expand_lexicon
from aspectra.operators.matching import LexiconIndex
from aspectra.operators.reviews import valid_reviews
from aspectra.sources.taxonomy import Taxonomy
from tests.fixtures import line_frame

TAXONOMY = Taxonomy.default()


def model(comments, lexicon, min_reviews, min_conf, max_rounds=20):
    terms = {t for ts in lexicon.values() for t in ts}
    words = [{c[i:i + 2] for i in range(len(c) - 1) if re.fullmatch("[一-鿿]{2}", c[i:i + 2])} - terms
             for c in comments]
    members = [{a for a, ts in lexicon.items() if any(t and t in c for t in ts)} for c in comments]
    added = {}
    for rnd in range(1, max_rounds + 1):
        support, together = {}, {}
        for ws, ms in zip(words, members):
            for w in ws:
                support[w] = support.get(w, 0) + 1
                for m in ms:
                    together[w, m] = together.get((w, m), 0) + 1
        fresh = {}
        for (w, m), n in together.items():
            if w in added or support[w] < min_reviews or n / support[w] < min_conf:
                continue
            key = (-n / support[w], TAXONOMY[m].idx)
            if w not in fresh or key < fresh[w][0]:
                fresh[w] = (key, m)
        if not fresh:
            break
        for w, (_, m) in fresh.items():
            added[w] = (m, rnd)
        for ws, ms in zip(words, members):
            ms.update(fresh[w][1] for w in ws if w in fresh)
    return added


def test_expansion_matches_model(spark):
    # Made-up comments: 特效 co-occurs with 画面, 镜头 then spreads through 运镜.
    comments = (["画面特效好"] * 3 + ["特效运镜"] * 3 + ["运镜流畅"] + ["剧本台词"] * 2
                + ["台词一般", "音乐很好"])
    lexicon = {"visuals": ["画面"], "screenwriter": ["剧本", ""], "music": ["音乐"]}
    lines = line_frame(spark, [f"{i},9,t,{c}" for i, c in enumerate(comments)])
    index = LexiconIndex.from_terms(lexicon, TAXONOMY)
    got = expand_lexicon(valid_reviews(lines), index, TAXONOMY, min_reviews=2, min_confidence=0.5)
    grown = {r.term: (r.aspect, r.round) for r in got.where("round > 0").collect()}
    want = model(comments, {k: [t for t in v if t] for k, v in lexicon.items()}, 2, 0.5)
    assert grown == want
    assert grown["特效"] == ("visuals", 1) and grown["运镜"][1] == 2
    originals = {(r.aspect, r.term) for r in got.where("round = 0").collect()}
    assert ("screenwriter", "") in originals

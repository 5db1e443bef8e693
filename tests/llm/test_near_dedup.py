"""Near duplicates against a comparison of all pairs, with large groups and odd rows."""

from __future__ import annotations

import random

import pytest

from aspectra.llm import near_dedup
from aspectra.llm.near_dedup import near_duplicates


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts: list[str | None], percent: int = 75) -> dict[int, tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def made_up_texts() -> list[str | None]:
    """Texts of invented words: near copies of several bases, a shared passage, short and empty ones."""
    rng = random.Random(11)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]

    out: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three"]
    passage = words(60)
    for size in (150, 5, 1):
        base = words(120)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    out += [" ".join(words(90) + passage) for _ in range(100)]
    out += [out[6]] * 20
    return out


@pytest.mark.parametrize("small", [40, 2000])  # with and without nodes that branch
def test_groups_equal_a_comparison_of_all_pairs(spark, small):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)], "text string, doc_id long, component_id int")
    rows = near_duplicates(docs.repartition(3), small=small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_branching_keeps_the_recall(spark):
    """Copies of one template, where only the two halves of each pair are just similar enough."""
    rng = random.Random(7)

    def words(n: int) -> list[str]:  # invented words
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    template, texts = words(66), []
    for _ in range(40):
        shared = template + words(14)
        texts += [" ".join(shared + words(24)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates(docs, percent=60, recall=0.99, small=0).collect()
    want = expected(texts, 60)
    assert sum(i != g for i, (_, g) in want.items()) == 40
    # One pair in a hundred may be missed.
    assert sum(r.component_id != want[r.doc_id][1] for r in rows) <= 1


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "A b c")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.kept) for r in rows) == [("3", True), ("3", True), ("5", False), ("None", True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_take_few_comparisons(spark, monkeypatch):
    """Near copies share many nodes, where mostly the same two of them are compared with the others."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]  # invented words
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(100)]
    compared, confirmed = [], near_dedup._confirmed

    def count(found, pairs, percent):
        compared.append(pairs.count())
        return confirmed(found, pairs, percent)

    monkeypatch.setattr(near_dedup, "_confirmed", count)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert sum(compared) <= 8 * len(texts), compared


def test_nodes_of_one_set_are_left_out_before_sets_are_moved(spark, monkeypatch):
    grouped, store = [], near_dedup.probably_listed

    def count(rows, key, listed, listed_key):
        kept = store(rows, key, listed, listed_key)
        if listed_key == "node":
            grouped.append((rows.count(), kept.count()))
        return kept

    monkeypatch.setattr(near_dedup, "probably_listed", count)
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(300)]  # invented words
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates(docs).collect() if not r.kept} == {300}
    (nodes, moved), *_ = grouped
    assert moved < nodes / 10

"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from aspectra.operators.components import connected_components


def union_of_sets(links):
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for x in merged:
            group[x] = merged
    return {x: min(members) for x, members in group.items()}


def components(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    return {r.id: r.component for r in connected_components(frame).collect()}


def test_random_graph(spark):
    rng = random.Random(5)
    links = [(a, b) for a, b in ((rng.randrange(120), rng.randrange(120)) for _ in range(70)) if a != b]
    assert components(spark, links) == union_of_sets(links)


def test_long_chain_and_hot_id(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(100, i) for i in range(101, 180)]
    assert components(spark, chain + star) == union_of_sets(chain + star)


def test_nulls_loops_and_no_links(spark):
    assert components(spark, [(1, 1), (None, 2), (3, None)]) == {}
    assert components(spark, []) == {}

"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles.  Documents are linked
when 100 * intersection >= percent * union, and documents that links connect
form one group.  The join finds the links like this:

1. Every set gets a list of minwise tokens: the smallest value of the set
   under independent hash functions.  Two sets agree on a token with a
   probability equal to their similarity.  Equal sets are searched once.
2. A tree chooses a path of tokens for every set; sets that agree on the path
   share a node.  Independent trees are repeated until a pair just at the
   threshold is compared with the wanted recall, even if all its nodes branch
   as often as nodes can.
3. In every node, all sets are compared with two leaders, and links found so
   far are followed to groups.  Copies mostly have the same leaders in all their
   nodes, so a few comparisons each tie them together, however many there are.
   Nodes within one group are done.
4. In the other nodes, every set outside the node's largest group is compared
   with all sets of other groups, as long as that is little work.  Nodes with
   more work branch by new tokens.  What the last level leaves is compared like
   small nodes, so no candidate is dropped.

A comparison looks at one bit of each token, which tells most sets apart
within the join.  Sets of one node can all be a little less similar than
links need, so parities of their shingles are compared as well before any pair
leaves the join.  Links are then confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectra.llm.rows import map_rows
from aspectra.llm.shingles import WordHashes, ascii_words, shingle_hashes
from aspectra.operators.components import connected_components
from aspectra.operators.key_filter import probably_listed
from aspectra.session import cut_lineage, discard, parts_of

#: A first node takes so many tokens.
FIRST_STEPS = 2
#: Each branch of a large node takes so many tokens.
STEPS = 3
#: A pair at the threshold that shares a large node meets in so many of its
#: branches on average.
MEETINGS = 2.5
#: After so many levels, the sets of a node agree on so many tokens that what
#: is left is compared whatever its size.
LEVELS = 3
#: Sets are compared by one bit of each of so many tokens, kept in 64-bit words.
COMPARED = 256
BITS = [f"bits_{i}" for i in range(COMPARED // 64)]
#: Sets that share a node are also compared by the parity of their shingles in
#: so many places.  A shingle that only one of them has changes one place, so
#: two sets differ in at least as many shingles as places.
PLACES = 2048
PARITY = [f"parity_{i}" for i in range(PLACES // 64)]
#: Nodes carry the parity of a quarter of the places, each of four put together.
FOLDED = [f"folded_{i}" for i in range(PLACES // 256)]


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, words: int = 5, recall: float = 0.99999,
                    small: int = 2000, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; ``kept`` says whether it is the row's own.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows without
    an id take part in no group and are kept.  Rows that repeat an id are
    grouped by their texts.  An empty table gives no rows.  Nodes that need more than
    ``small`` * ``small`` comparisons branch.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    trees, branches = _shape(percent, recall)
    sketches = cut_lineage(_sketches(docs, words, FIRST_STEPS * trees, seed))

    # Equal sets are one, with a number of its own; the smallest id leads to its text.
    sets = cut_lineage(
        sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct("id", "n_shingles", *BITS, *PARITY, "tokens")).alias("one"))
        .select(F.monotonically_increasing_id().alias("set"), "set_key", "one.*"), parts_of(sketches))
    groups = connected_components(
        _links(_SetTexts(docs, sets, words), sets, trees, branches, percent, small, seed))
    grouped = cut_lineage(
        sets.select("set", "set_key", "id").join(groups.withColumnRenamed("id", "set"), "set", "left")
        .select("set_key", "id", F.coalesce("component", "set").alias("component")), parts_of(sets))
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = cut_lineage(grouped.join(first, "component").select("set_key", "component_id"), parts_of(sets))
    discard(sets, grouped)
    component = F.coalesce("component_id", "id")
    return sketches.select("id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _shape(percent: int, recall: float) -> tuple[int, int]:
    """How many trees there are, and into how many branches a large node parts.

    No two branches of a tree use the same token, so a pair at the threshold
    passes each level independently of the others.
    """
    agree = percent / 100
    branches = math.ceil(MEETINGS / agree ** STEPS)
    passed = 1 - (1 - agree ** STEPS) ** branches
    compared = agree ** FIRST_STEPS * passed ** (LEVELS - 1)
    return math.ceil(math.log(1 - recall) / math.log(1 - compared)), branches


def _links(texts: _SetTexts, sets: DataFrame, trees: int, branches: int, percent: int,
           small: int, seed: int) -> DataFrame:
    """Pairs ``a``, ``b`` of similar sets that connect all similar sets."""
    found = tested = sets.select(F.col("set").alias("a"), F.col("set").alias("b")).limit(0)

    def confirm(pairs: DataFrame) -> DataFrame:
        nonlocal tested
        new = cut_lineage(pairs.distinct().join(tested, ["a", "b"], "left_anti"))
        tested = tested.union(new)
        return _confirmed(texts, new, percent)

    folded = [reduce(Column.bitwiseXOR, map(F.col, PARITY[i::len(FOLDED)])).alias(f) for i, f in enumerate(FOLDED)]
    own = F.struct("set", "n_shingles", *BITS, *folded).alias("own")
    steps = [[F.element_at("tokens", FIRST_STEPS * tree + i + 1) for i in range(FIRST_STEPS)]
             for tree in range(trees)]
    nodes = sets.select(own, F.explode(F.array(*[
        F.struct(F.lit(tree).alias("tree"), F.xxhash64(F.lit(tree), *path).alias("node"))
        for tree, path in enumerate(steps)])).alias("at")).select("own", "at.*")
    parts = trees * parts_of(sets)
    for level in range(1, LEVELS + 1):
        shared = _led(nodes, parts)
        led = shared.select("own", F.explode(F.array("first", "last")).alias("leader")).where(
            (F.col("own.set") != F.col("leader.set")) & _alike("own", "leader", percent)
            & _few_differ("own", "leader", percent, FOLDED))
        groups = connected_components(found.union(confirm(led.select(*_pair("own.set", "leader.set")))))
        # One link from each set to its group says as much as all that were found.
        found = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))
        undecided = _undecided(shared, groups)
        discard(nodes, shared)
        little = F.col("size") * (F.col("size") - F.col("most")) <= small * small
        compared = undecided if level == LEVELS else undecided.where(little)
        placed = _with_parity(sets, compared)
        found = found.union(confirm(_across_groups(placed, percent)))
        discard(placed)
        if level == LEVELS or undecided.where(~little).isEmpty():
            return found
        nodes = _branch(texts, undecided.where(~little), trees, branches, seed + level)
        parts = parts_of(nodes)
        discard(undecided)


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether the sizes of two sets allow the similarity and their bits suggest it.

    The bits of different tokens agree by chance half the time.  Five standard
    deviations below the mean of a pair at the threshold, nearly no similar
    pair is left.
    """
    agree = (1 + percent / 100) / 2
    most = math.ceil(COMPARED * (1 - agree) + 5 * math.sqrt(COMPARED * agree * (1 - agree)))
    differ = sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in BITS), F.lit(0))
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differ <= most)


def _few_differ(x: str, y: str, percent: int, parity: list[str]) -> Column:
    """Whether two sets can be similar by the places where their parities differ.

    Similar sets differ in at most (100 - percent) / (100 + percent) of their
    shingles, counted in both, so this loses no similar pair.
    """
    differ = sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in parity), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles"))


def _led(nodes: DataFrame, parts: int) -> DataFrame:
    """The nodes of two sets or more, with their ``first`` and ``last`` set by number.

    Numbers have nothing to do with texts, and sets that share many nodes mostly find the same two there.
    Most nodes have one set only.  Numbers are enough to find the others, so few sets are moved whole.
    """
    several = cut_lineage(
        nodes.groupBy("node").agg(F.min("own.set").alias("first"), F.max("own.set").alias("last"))
        .where("first < last").select("node"), parts)
    nodes = probably_listed(nodes, F.col("node"), several, "node")
    leaders = cut_lineage(
        nodes.groupBy("node").agg(F.min("own").alias("first"), F.max("own").alias("last"))
        .where("first.set < last.set"), parts)
    # Both sides are shuffled on their own, so that large nodes can be split.
    led = cut_lineage(nodes.join(leaders, "node"))
    discard(several, leaders)
    return led


def _undecided(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes whose sets are not yet all in one group.

    Adds each set's ``component``, the ``size`` of the node, and the ``main``
    group that has the ``most`` of its sets.
    """
    placed = (nodes.withColumn("id", F.col("own.set")).join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")).drop("id"))
    split = cut_lineage(placed.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("node").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("top"),
    ).where("size > top.n").select("node", "size", F.col("top.n").alias("most"), F.col("top.component").alias("main")),
        parts_of(nodes))
    undecided = cut_lineage(placed.drop("first", "last").join(split, "node"))
    discard(split)
    return undecided


def _with_parity(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes with the parity of all places of their sets."""
    full = F.struct("set", "n_shingles", *BITS, *PARITY).alias("own")
    return cut_lineage(nodes.select("node", "component", "main", "own.set").join(sets, "set")
                       .select("node", "component", "main", full))


def _across_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a node but no group and look alike."""
    few = nodes.where(F.col("component") != F.col("main")).select(
        "node", F.col("own").alias("other"), F.col("component").alias("group"))
    once = (F.col("component") == F.col("main")) | (F.col("group") < F.col("component"))
    # A set is in many nodes, which files store well but memory doesn't: no broadcast.
    return few.hint("merge").join(nodes, "node").where(
        (F.col("group") != F.col("component")) & once & _alike("own", "other", percent)
        & _few_differ("own", "other", percent, PARITY)
    ).select(*_pair("own.set", "other.set"))


def _branch(texts: _SetTexts, nodes: DataFrame, trees: int, branches: int, seed: int) -> DataFrame:
    """Each set of a large node goes on in all branches, each with tokens of its own.

    A pair at the threshold meets again in a few branches of each tree, a pair
    far below it hardly ever, so large nodes fall apart.
    """
    tokens = texts.tokens(nodes.select("own.set"), STEPS * branches * trees, seed)

    def branch(i: Column) -> Column:
        first = (F.col("tree") * branches + i) * STEPS + 1
        return F.xxhash64("node", i, F.slice("tokens", first, F.lit(STEPS)))

    branched = cut_lineage(
        nodes.withColumn("set", F.col("own.set")).join(tokens, "set")
        .select("own", "tree", F.explode(F.transform(F.sequence(F.lit(0), F.lit(branches - 1)), branch)).alias("node"))
    )
    discard(tokens)
    return branched


def _confirmed(texts: _SetTexts, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar by their full sets of shingles."""
    sets = texts.shingles(pairs.select(F.col("a").alias("set")).union(pairs.select("b")))
    joined = (
        pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("s_a")), "a")
        .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("s_b")), "b")
        .withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
    )
    union = F.size("s_a") + F.size("s_b") - F.col("common")
    confirmed = cut_lineage(joined.where(100 * F.col("common") >= percent * union).select("a", "b"))
    discard(sets)
    return confirmed


class _SetTexts:
    """Finds the texts of sets again and computes from them what a step needs."""

    def __init__(self, docs: DataFrame, sets: DataFrame, words: int):
        self.docs, self.sets, self.words = docs, sets.select("set", "set_key", "id"), words
        self.parts = parts_of(sets)

    def shingles(self, wanted: DataFrame) -> DataFrame:
        """Columns ``set`` and ``shingles``: the hashes of all shingles."""
        return self._each(wanted, "shingles array<long>", lambda s: s.view(np.int64))

    def tokens(self, wanted: DataFrame, n: int, seed: int) -> DataFrame:
        """Columns ``set`` and ``tokens``: so many minwise tokens."""
        sketch = _minwise(n, seed)
        return self._each(wanted, "tokens array<int>", lambda s: sketch(s).view(np.int32))

    def _each(self, wanted: DataFrame, column: str, value: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        words, name = self.words, column.split()[0]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = WordHashes()
            for batch in batches:
                rows = []
                for number, key, text in zip(batch["set"], batch["set_key"], batch["text"]):
                    found = shingle_hashes(ascii_words(text), words, known)
                    if _set_key(found) == bytes(key):  # an id can have other texts, too
                        rows.append((number, value(found)))
                yield pd.DataFrame(rows, columns=["set", name])

        listed = cut_lineage(self.sets.join(wanted.distinct(), "set", "left_semi"), self.parts)
        texts = probably_listed(self.docs, F.col("id"), listed, "id").join(listed, "id").select("set", "set_key", "text")
        # Rows can repeat.
        each = cut_lineage(texts.mapInPandas(run, f"set long, {column}").groupBy("set").agg(F.first(name).alias(name)))
        discard(listed)
        return each


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an even or odd number of shingles falls on each place, in 64-bit words."""
    places = np.bincount((shingles & np.uint64(PLACES - 1)).astype(np.int64), minlength=PLACES)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _minwise(hashes: int, seed: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the smallest value of a set under each of so many hash functions."""
    rng = np.random.default_rng(seed)
    flips = rng.integers(0, 2**32, (hashes, 1), np.uint32)
    factors = rng.integers(0, 2**32, (hashes, 1), np.uint32) | np.uint32(1)

    def sketch(shingles: np.ndarray) -> np.ndarray:
        out = np.full(hashes, 2**32 - 1, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 512):  # what fits into a processor's cache
            part = short[i:i + 512] ^ flips
            part *= factors
            np.minimum(out, part.min(axis=1), out=out)
        return out

    return sketch


def _sketches(docs: DataFrame, words: int, tokens: int, seed: int) -> DataFrame:
    """Per row: id, number of shingles, a 128-bit key of the set, its minwise tokens and their bits."""
    hashes = max(tokens, COMPARED)
    sketch = _minwise(hashes, seed)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            n = len(batch)
            sizes, keys = np.zeros(n, np.int64), []
            least, parity = np.empty((n, hashes), np.uint32), np.empty((n, len(PARITY)), np.int64)
            for i, text in enumerate(batch["text"]):
                found = shingle_hashes(ascii_words(text), words, known)
                sizes[i], least[i], parity[i] = len(found), sketch(found), _parity(found)
                keys.append(_set_key(found))
            # The lowest bits of a token hardly depend on the hash function.
            bits = (least[:, :COMPARED] >> np.uint32(8) & np.uint32(1)).astype(np.uint8)
            packed = np.packbits(bits, axis=1).view(np.int64)
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": sizes, "set_key": keys,
                **{name: packed[:, i] for i, name in enumerate(BITS)},
                **{name: parity[:, i] for i, name in enumerate(PARITY)},
                "tokens": list(least[:, :tokens].view(np.int32)),
            })

    words_of_bits = ", ".join(f"{name} long" for name in BITS + PARITY)
    return map_rows(docs, run, f"n_shingles long, set_key binary, {words_of_bits}, tokens array<int>")

"""Matching comments against the lexicon and scoring each review.

The lexicon is fixed by the dictionary files (hundreds to a few thousand
entries), so it is copied to the driver once as a :class:`LexiconIndex`,
with its size checked, and shipped to every task.  Reviews are never
shuffled for matching: scoring is one narrow operator that adds, per review,

* ``entry_ids`` - the lexicon entries whose term occurs in the comment
  (each entry at most once, however often its term occurs), and/or
* ``hits`` - a dense vector in taxonomy order: a leaf's slot counts its
  matching entries, a parent's slot is the sum of its leaves.

Two interchangeable matchers produce the same columns:

``automaton``
    Aho-Corasick over Arrow batches in ``mapInPandas``.  One pass over each
    comment finds every occurrence of every term, so the cost is linear in
    the text and independent of the lexicon size.  Needs ``pyahocorasick``.
``native``
    Built-in Spark expressions only: a higher-order ``filter`` tests
    ``contains`` for each entry.  Cost grows with text x lexicon size; used
    when the automaton package is missing, and as a cross-check.

Containment is code point by code point: case, width and accents matter,
there are no word boundaries, nested terms all match, and the empty term
occurs in every comment.
"""

from __future__ import annotations

import importlib.util
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.functions.text import normalize_text, normalize_udf
from aspectra.sources.taxonomy import Taxonomy

MAX_LEXICON_ENTRIES = 200_000
# Up to this many distinct terms, one C-level substring search per term beats
# walking every automaton match (long texts hit short terms very often).
FEW_TERMS = 64
MAX_LEXICON_BYTES = 32 << 20

LEXICON_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.IntegerType(), False),
        T.StructField("pair_id", T.IntegerType(), False),
        T.StructField("aspect", T.StringType(), False),
        T.StructField("aspect_idx", T.IntegerType(), False),
        T.StructField("dict_file", T.StringType(), False),
        T.StructField("dict_line", T.IntegerType(), False),
        T.StructField("term", T.StringType(), False),
    ]
)


def automaton_available() -> bool:
    """Whether the optional ``pyahocorasick`` package is installed."""
    return importlib.util.find_spec("ahocorasick") is not None


@dataclass(frozen=True)
class Entry:
    aspect: str
    aspect_idx: int
    file_path: str
    line_no: int
    term: str


class LexiconIndex:
    """A numbered, driver-side copy of a lexicon.

    Entries are numbered in (aspect_idx, file_path, line_no) order.  Each
    distinct (aspect, term) pair also gets a number, for per-term reports.
    """

    def __init__(self, entries):
        items = sorted((Entry(*e) for e in entries),
                       key=lambda e: (e.aspect_idx, e.file_path, e.line_no, e.term))
        self.entries: tuple[Entry, ...] = tuple(items)
        pair_ids: dict[tuple[str, str], int] = {}
        self.pair_of_entry: tuple[int, ...] = tuple(
            pair_ids.setdefault((e.aspect, e.term), len(pair_ids)) for e in items
        )
        self.pairs: tuple[tuple[str, str], ...] = tuple(pair_ids)

    def __len__(self) -> int:
        return len(self.entries)

    @property
    def terms(self) -> tuple[str, ...]:
        return tuple(e.term for e in self.entries)

    @classmethod
    def from_frame(cls, lexicon: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> "LexiconIndex":
        """Collect a lexicon frame, refusing one beyond the size bound."""
        rows = (
            lexicon.select("aspect", "aspect_idx", "file_path", "line_no", "term")
            .limit(max_entries + 1)
            .collect()
        )
        if len(rows) > max_entries:
            raise ValueError(f"the lexicon has more than {max_entries} entries")
        size = sum(len(r.term.encode("utf-8")) for r in rows)
        if size > MAX_LEXICON_BYTES:
            raise ValueError(f"the lexicon's terms exceed {MAX_LEXICON_BYTES} bytes")
        return cls(tuple(r) for r in rows)

    @classmethod
    def from_rows(cls, rows) -> "LexiconIndex":
        """An index of (aspect, aspect_idx, file_path, line_no, term) rows, size-checked."""
        rows = list(rows)
        if len(rows) > MAX_LEXICON_ENTRIES:
            raise ValueError(f"the lexicon has more than {MAX_LEXICON_ENTRIES} entries")
        if sum(len(r[4].encode("utf-8")) for r in rows) > MAX_LEXICON_BYTES:
            raise ValueError(f"the lexicon's terms exceed {MAX_LEXICON_BYTES} bytes")
        return cls(rows)

    @classmethod
    def from_terms(cls, terms_by_aspect: dict[str, list[str]], taxonomy: Taxonomy,
                   source: str = "inline") -> "LexiconIndex":
        """A lexicon given inline as {leaf key: [term, ...]}."""
        out = []
        for aspect, terms in terms_by_aspect.items():
            if aspect not in taxonomy or not taxonomy.is_leaf(aspect):
                raise ValueError(f"{aspect!r} is not a leaf aspect")
            for i, t in enumerate(terms, start=1):
                out.append((aspect, taxonomy[aspect].idx, f"{source}/{aspect}", i, t))
        return cls(out)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The index as a DataFrame (entry_id, pair_id, aspect, aspect_idx, dict_file, dict_line, term)."""
        rows = [
            (i, self.pair_of_entry[i], e.aspect, e.aspect_idx, e.file_path, e.line_no, e.term)
            for i, e in enumerate(self.entries)
        ]
        return spark.createDataFrame(rows, LEXICON_INDEX_SCHEMA)

    def pairs_frame(self, spark: SparkSession, taxonomy: Taxonomy) -> DataFrame:
        """Distinct (aspect, term) pairs with how many entries and the first line of each."""
        stats: dict[int, list] = {}
        for i, e in enumerate(self.entries):
            p = self.pair_of_entry[i]
            s = stats.setdefault(p, [0, e.line_no])
            s[0] += 1
            s[1] = min(s[1], e.line_no)
        rows = [
            (p, a, taxonomy[a].idx, t, stats[p][0], stats[p][1])
            for p, (a, t) in enumerate(self.pairs)
        ]
        return spark.createDataFrame(
            rows,
            "pair_id int, aspect string, aspect_idx int, term string, entries bigint, first_line int",
        )

    def normalized(self) -> "LexiconIndex":
        """The same entries with every term put through :func:`normalize_text`."""
        return LexiconIndex(
            (e.aspect, e.aspect_idx, e.file_path, e.line_no, normalize_text(e.term))
            for e in self.entries
        )


# -- the two matchers ----------------------------------------------------------

def build_matcher(terms, few_terms):
    """A function text -> sorted entry ids whose term occurs in the text.

    A small lexicon is searched term by term; a large one with an
    Aho-Corasick automaton, which reads each text once whatever its size.
    The empty term occurs in every text.
    """
    blanks = [i for i, t in enumerate(terms) if t == ""]
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(terms):
        if t:
            groups.setdefault(t, []).append(i)
    if len(groups) <= few_terms:
        few = list(groups.items())

        def find(text):
            ids = list(blanks)
            for t, group in few:
                if t in text:
                    ids.extend(group)
            ids.sort()
            return ids

        return find

    import ahocorasick

    auto = ahocorasick.Automaton()
    for t, ids in groups.items():
        auto.add_word(t, tuple(ids))
    auto.make_automaton()

    def find(text):
        ids = list(blanks)
        for group in {g for _, g in auto.iter(text)}:
            ids.extend(group)
        ids.sort()
        return ids

    return find


def _automaton_scorer(shipped, rollup, width, text_col, keep, want_vector, want_entries,
                      normalize, reduce=None, few_terms=FEW_TERMS):
    """The mapInPandas function: build the matcher once per task, stream batches.

    ``reduce`` turns the keys and vectors of a batch into the rows to return
    instead of one row per review.

    ``shipped`` is a broadcast variable holding (terms, leaf slot per entry),
    so the lexicon travels to each executor once, not with every task.
    """

    def run(batches):
        import numpy as np

        terms, entry_slot = shipped.value
        find = build_matcher(terms, few_terms)
        slot_of = np.asarray(entry_slot, dtype=np.int64)
        roll = np.asarray(rollup, dtype=np.int64)

        for pdf in batches:
            found_ids = []
            for text in pdf[text_col]:
                if text is None:
                    found_ids.append(None)
                    continue
                found_ids.append(find(normalize_text(text) if normalize else text))
            out = pdf[list(keep)].copy()
            if want_vector:
                n = len(pdf)
                counts = np.zeros((n, width), dtype=np.int64)
                rows = [r for r, ids in enumerate(found_ids) if ids for _ in ids]
                flat = [i for ids in found_ids if ids for i in ids]
                if flat:
                    np.add.at(counts, (np.asarray(rows), slot_of[np.asarray(flat)]), 1)
                vectors = counts @ roll
                if reduce is not None:
                    yield reduce(pdf[list(keep)], vectors)
                    continue
                out["hits"] = [
                    None if ids is None else vectors[r] for r, ids in enumerate(found_ids)
                ]
            if want_entries:
                out["entry_ids"] = found_ids
            yield out

    return run


def _pair_counter(shipped, text_col, by, few_terms=FEW_TERMS):
    """mapInPandas function: per batch, reviews per (group, distinct lexicon pair)."""

    def run(batches):
        from collections import Counter

        import pandas as pd

        terms, pair_of = shipped.value
        find = build_matcher(terms, few_terms)
        for pdf in batches:
            counts: Counter = Counter()
            keys = pdf[list(by)].itertuples(index=False, name=None)
            for key, text in zip(keys, pdf[text_col]):
                if text is None:
                    continue
                for pair in {pair_of[i] for i in find(text)}:
                    counts[(*key, pair)] += 1
            rows = [(*k, n) for k, n in counts.items()]
            yield pd.DataFrame(rows, columns=[*by, "pair_id", "reviews"])

    return run


def _batch_sums(keys, vectors):
    """Per distinct key row of one batch: the review count and the summed slots."""
    import pandas as pd

    sums = pd.DataFrame(vectors, columns=[f"h{i}" for i in range(vectors.shape[1])], index=keys.index)
    sums.insert(0, "reviews", 1)
    table = pd.concat([keys, sums], axis=1)
    return table.groupby(list(keys.columns), dropna=False, sort=False, as_index=False).sum()


def _native_entry_ids(text: Column, terms: tuple[str, ...]) -> Column:
    if not terms:
        return F.array().cast("array<int>")
    terms_lit = F.lit(list(terms))
    return F.filter(
        F.sequence(F.lit(0), F.lit(len(terms) - 1)),
        lambda i: F.contains(text, F.get(terms_lit, i)),
    )


def _count_slot(ids: Column, slots: Column, slot: int) -> Column:
    """How many of ``ids`` belong to leaf slot ``slot`` (one-argument lambda)."""
    return F.size(F.filter(ids, lambda e: F.get(slots, e) == F.lit(slot))).cast("bigint")


def _native_vector(ids: Column, index: LexiconIndex, taxonomy: Taxonomy) -> Column:
    if not len(index):
        leaf_counts = {a.key: F.lit(0).cast("bigint") for a in taxonomy.leaves}
    else:
        slots = F.lit([e.aspect_idx for e in index.entries])
        leaf_counts = {a.key: _count_slot(ids, slots, a.idx) for a in taxonomy.leaves}
    out = []
    for a in taxonomy.aspects:
        parts = [leaf_counts[k] for k in taxonomy.leaf_descendants(a.key)]
        total = parts[0] if parts else F.lit(0).cast("bigint")
        for p in parts[1:]:
            total = total + p
        out.append(total)
    return F.when(ids.isNull(), F.lit(None)).otherwise(F.array(*out))


def score_reviews(
    reviews: DataFrame,
    index: LexiconIndex,
    taxonomy: Taxonomy,
    *,
    text: str = "comment",
    keep: tuple[str, ...] | list[str] | None = None,
    vector: bool = True,
    entries: bool = False,
    normalize: bool = False,
    method: str = "auto",
    few_terms: int = FEW_TERMS,
) -> DataFrame:
    """Add ``hits`` (ARRAY<BIGINT>, taxonomy order) and/or ``entry_ids`` (ARRAY<INT>).

    ``keep`` lists the input columns carried through (default: all but the
    text column); ``normalize`` matches NFKC-lower-cased comment and terms.
    The operator is narrow: it keeps the input partitioning and never
    shuffles comment text.
    """
    for entry in index.entries:
        if entry.aspect not in taxonomy or not taxonomy.is_leaf(entry.aspect):
            raise ValueError(f"lexicon entry names {entry.aspect!r}, which is not a leaf aspect")
    if keep is None:
        keep = [c for c in reviews.columns if c != text]
    keep = list(keep)
    if method == "auto":
        method = "automaton" if automaton_available() else "native"
    idx = index.normalized() if normalize else index

    if method == "native":
        source = normalize_udf(F.col(text)) if normalize else F.col(text)
        staged = reviews.select(*keep, _native_entry_ids(source, idx.terms).alias("entry_ids"))
        outs = [F.col(c) for c in keep]
        if vector:
            outs.append(_native_vector(F.col("entry_ids"), idx, taxonomy).alias("hits"))
        if entries:
            outs.append(F.col("entry_ids"))
        return staged.select(*outs)

    if method != "automaton":
        raise ValueError(f"unknown matcher {method!r}")
    schema = T.StructType([reviews.schema[c] for c in keep])
    if vector:
        schema = schema.add("hits", T.ArrayType(T.LongType()))
    if entries:
        schema = schema.add("entry_ids", T.ArrayType(T.IntegerType()))
    shipped = reviews.sparkSession.sparkContext.broadcast(
        (idx.terms, [e.aspect_idx for e in idx.entries]))
    fn = _automaton_scorer(
        shipped,
        taxonomy.rollup_matrix(),
        taxonomy.width,
        text,
        keep,
        vector,
        entries,
        normalize,
        few_terms=few_terms,
    )
    return reviews.select(*keep, text).mapInPandas(fn, schema)


def score_and_sum(
    reviews: DataFrame,
    index: LexiconIndex,
    taxonomy: Taxonomy,
    by: tuple[str, ...] | list[str],
    *,
    text: str = "comment",
    normalize: bool = False,
    method: str = "auto",
) -> DataFrame:
    """Partial slot sums per group of ``by``: ``by``, ``reviews``, ``h0`` .. ``h<n>``.

    With the automaton matcher each Arrow batch is scored and summed inside
    the Python task, so a task returns a few rows per batch instead of one
    vector per review; Spark then adds the partial rows up per group.  The
    built-in matcher scores per review and lets Spark's partial aggregation
    do the same.  Either way the result is the slot sums of
    :func:`aspectra.operators.totals.slot_sums`.
    """
    from aspectra.operators.totals import slot_sums

    by = list(by)
    if method == "auto":
        method = "automaton" if automaton_available() else "native"
    if method == "native":
        scored = score_reviews(reviews, index, taxonomy, text=text, keep=by,
                               normalize=normalize, method="native")
        return slot_sums(scored, by, taxonomy)
    idx = index.normalized() if normalize else index
    shipped = reviews.sparkSession.sparkContext.broadcast(
        (idx.terms, [e.aspect_idx for e in idx.entries]))
    schema = T.StructType([reviews.schema[c] for c in by])
    schema = schema.add("reviews", T.LongType())
    for i in range(taxonomy.width):
        schema = schema.add(f"h{i}", T.LongType())
    fn = _automaton_scorer(shipped, taxonomy.rollup_matrix(), taxonomy.width, text, by,
                           True, False, normalize, reduce=_batch_sums)
    partials = reviews.select(*by, text).mapInPandas(fn, schema)
    sums = [F.sum("reviews").alias("reviews")]
    sums += [F.sum(f"h{i}").alias(f"h{i}") for i in range(taxonomy.width)]
    return partials.groupBy(*by).agg(*sums)


def reduce_scored(
    reviews: DataFrame,
    index: LexiconIndex,
    taxonomy: Taxonomy,
    keep: tuple[str, ...] | list[str],
    reduce,
    schema: str,
    *,
    text: str = "comment",
    method: str = "auto",
) -> DataFrame:
    """The rows that ``reduce(kept columns, hit vectors)`` makes of each Arrow batch of reviews.

    For results that need few of the reviews: the rest never leave the task.
    """
    keep = list(keep)
    if method == "auto":
        method = "automaton" if automaton_available() else "native"
    if method == "native":
        width = taxonomy.width

        def run(batches):
            import numpy as np

            for pdf in batches:
                yield reduce(pdf[keep], np.array(list(pdf["hits"]), dtype=np.int64).reshape(-1, width))

        return score_reviews(reviews, index, taxonomy, text=text, keep=keep, method="native").mapInPandas(run, schema)
    shipped = reviews.sparkSession.sparkContext.broadcast(
        (index.terms, [e.aspect_idx for e in index.entries]))
    fn = _automaton_scorer(shipped, taxonomy.rollup_matrix(), taxonomy.width, text, keep,
                           True, False, False, reduce=reduce)
    return reviews.select(*dict.fromkeys([*keep, text])).mapInPandas(fn, schema)


def _batch_pairs(leaves):
    """A function giving, per distinct key row of one batch, the reviews that hit both of two leaves."""

    def run(keys, vectors):
        import numpy as np
        import pandas as pd

        names, parts = list(keys.columns), []
        hit = (vectors[:, leaves] > 0).astype(np.int64)
        groups = keys.reset_index(drop=True).groupby(names, dropna=False, sort=False).indices
        for key, rows in groups.items():
            together = np.triu(hit[rows].T @ hit[rows], 1)
            a, b = np.nonzero(together)
            part = pd.DataFrame({"a": np.asarray(leaves)[a], "b": np.asarray(leaves)[b], "reviews": together[a, b]})
            for name, value in zip(names, key if isinstance(key, tuple) else (key,)):
                part[name] = value
            parts.append(part[[*names, "a", "b", "reviews"]])
        return pd.concat(parts) if parts else pd.DataFrame(columns=[*names, "a", "b", "reviews"])

    return run


def count_leaf_pairs(
    reviews: DataFrame,
    index: LexiconIndex,
    taxonomy: Taxonomy,
    by: tuple[str, ...] | list[str] = ("band",),
    *,
    text: str = "comment",
    method: str = "auto",
) -> DataFrame:
    """Reviews per group of ``by`` and pair of leaves (slots ``a`` < ``b``) that they hit both.

    With the automaton matcher the pairs of a batch are one product of its
    mention matrix with itself, so no review leaves Python as rows of pairs.
    """
    by = list(by)
    leaves = [a.idx for a in taxonomy.leaves]
    if method == "auto":
        method = "automaton" if automaton_available() else "native"
    if method == "native":
        scored = score_reviews(reviews, index, taxonomy, text=text, keep=by, method="native")
        hit = F.filter(F.lit(leaves), lambda j: F.get(F.col("hits"), j) > 0)
        pairs = F.flatten(F.transform(hit, lambda a: F.transform(
            F.filter(hit, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
        return (scored.select(*by, F.inline(pairs)).groupBy(*by, "a", "b")
                .agg(F.count(F.lit(1)).alias("reviews")))
    shipped = reviews.sparkSession.sparkContext.broadcast(
        (index.terms, [e.aspect_idx for e in index.entries]))
    schema = T.StructType([reviews.schema[c] for c in by])
    schema = schema.add("a", T.IntegerType()).add("b", T.IntegerType()).add("reviews", T.LongType())
    fn = _automaton_scorer(shipped, taxonomy.rollup_matrix(), taxonomy.width, text, by,
                           True, False, False, reduce=_batch_pairs(leaves))
    partials = reviews.select(*by, text).mapInPandas(fn, schema)
    return partials.groupBy(*by, "a", "b").agg(F.sum("reviews").alias("reviews"))


def count_terms(
    reviews: DataFrame,
    index: LexiconIndex,
    taxonomy: Taxonomy,
    by: tuple[str, ...] | list[str] = ("band",),
    *,
    text: str = "comment",
    method: str = "auto",
) -> DataFrame:
    """Reviews per group of ``by`` and distinct (aspect, term) pair of the lexicon.

    Columns: ``by``, ``pair_id`` (see :meth:`LexiconIndex.pairs_frame`),
    ``reviews``.  A review counts once per pair however many entries or
    occurrences match.  With the automaton matcher the counting is done per
    Arrow batch inside the task, so only (group, pair) counts leave Python.
    """
    by = list(by)
    if method == "auto":
        method = "automaton" if automaton_available() else "native"
    if method == "native":
        scored = score_reviews(reviews, index, taxonomy, text=text, keep=by,
                               vector=False, entries=True, method="native")
        pair_of = F.lit(list(index.pair_of_entry)) if len(index) else F.array().cast("array<int>")
        pair_ids = F.array_distinct(F.transform("entry_ids", lambda e: F.get(pair_of, e)))
        return (scored.select(*by, F.explode(pair_ids).alias("pair_id"))
                .groupBy(*by, "pair_id").agg(F.count(F.lit(1)).alias("reviews")))
    shipped = reviews.sparkSession.sparkContext.broadcast((index.terms, list(index.pair_of_entry)))
    schema = T.StructType([reviews.schema[c] for c in by])
    schema = schema.add("pair_id", T.IntegerType()).add("reviews", T.LongType())
    partials = reviews.select(*by, text).mapInPandas(_pair_counter(shipped, text, by), schema)
    return partials.groupBy(*by, "pair_id").agg(F.sum("reviews").alias("reviews"))


# -- per-review results ----------------------------------------------------------

REVIEW_KEYS = ("file_name", "line_no", "band")


def match_terms(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                *, method: str = "auto") -> DataFrame:
    """One row per review and lexicon entry whose term the comment contains."""
    spark = reviews.sparkSession
    scored = score_reviews(reviews, index, taxonomy, keep=REVIEW_KEYS, vector=False,
                           entries=True, method=method)
    pairs = scored.select(*REVIEW_KEYS, F.explode("entry_ids").alias("entry_id"))
    return pairs.join(F.broadcast(index.frame(spark)), "entry_id").select(
        *REVIEW_KEYS, "aspect", "dict_file", "dict_line", "term"
    )


def _slot_rows(scored: DataFrame, taxonomy: Taxonomy, leaves: bool, keys) -> DataFrame:
    chosen = [a for a in taxonomy.aspects if taxonomy.is_leaf(a.key) == leaves]
    structs = [
        F.struct(F.lit(a.idx).alias("aspect_idx"), F.lit(a.key).alias("aspect"),
                 F.get("hits", a.idx).alias("hits"))
        for a in chosen
    ]
    return scored.select(*keys, F.inline(F.array(*structs))).where(F.col("hits") > 0)


def review_aspect_vector(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                         *, method: str = "auto") -> DataFrame:
    """Every valid review with its dense ``hits`` vector (zeros when nothing matches)."""
    return score_reviews(reviews, index, taxonomy,
                         keep=("file_name", "line_no", "band", "score"), method=method)


def leaf_aspect_scores(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                       *, method: str = "auto") -> DataFrame:
    """Per review and leaf with at least one matching entry: how many entries match."""
    scored = score_reviews(reviews, index, taxonomy, keep=REVIEW_KEYS, method=method)
    return _slot_rows(scored, taxonomy, True, REVIEW_KEYS)


def parent_aspect_scores(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                         *, method: str = "auto") -> DataFrame:
    """Per review and parent whose leaves have hits: the sum of those leaf hits."""
    scored = score_reviews(reviews, index, taxonomy, keep=REVIEW_KEYS, method=method)
    return _slot_rows(scored, taxonomy, False, REVIEW_KEYS)

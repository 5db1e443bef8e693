"""The words that reviewers use together with an aspect.

A word is a pair of adjacent Chinese characters.  Words are counted inside the
tasks that read the comments, so neither comments nor rows of one review and
word are ever shuffled or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.functions.text import text_pieces
from aspectra.operators.analytics import CJK_FIRST, CJK_LAST, top_k
from aspectra.operators.matching import FEW_TERMS, LexiconIndex, automaton_available, build_matcher
from aspectra.sources.taxonomy import Taxonomy

# Punctuation and white space (every character that Unicode calls so) that end a clause.
CLAUSE_END = "[，。！？；…~!?;\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Stands for "whatever the leaf" in the counts of whole comments.
ANY_LEAF = -1


def _word_counter(shipped, text_col, by, clause_end):
    def run(batches):
        import re

        import numpy as np
        import pandas as pd

        terms, slots = shipped.value
        slots = np.asarray(slots, dtype=np.int64)
        find = build_matcher(terms, FEW_TERMS if automaton_available() else len(terms))
        split = re.compile(clause_end).split if clause_end else None
        first, span = ord(CJK_FIRST), ord(CJK_LAST) - ord(CJK_FIRST) + 1
        no_word = span * span
        for pdf in text_pieces(batches, text_col):
            # The parts (clauses or whole comments) in which words are looked up, and the review of each.
            texts = [text or "" for text in pdf[text_col]]
            parts, review = texts, np.arange(len(texts))
            if split:
                clauses = [split(text) for text in texts]
                parts = [part for group in clauses for part in group]
                review = np.repeat(review, [len(group) for group in clauses])
            found = [find(part) for part in parts]
            about = np.zeros((int(slots.max(initial=-1)) + 1, len(parts)), dtype=bool)
            about[slots[[i for ids in found for i in ids]], np.repeat(np.arange(len(parts)), [len(ids) for ids in found])] = True

            # Every word as a number, with its part; each part also holds the word ''.
            codes = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) - first
            part = np.repeat(np.arange(len(parts)), [len(text) + 1 for text in parts])
            chinese = (codes >= 0) & (codes < span)
            at = np.flatnonzero(chinese[:-1] & chinese[1:])
            word = np.concatenate([codes[at] * span + codes[at + 1], np.full(len(parts), no_word)])
            part = np.concatenate([part[at], np.arange(len(parts))])

            group = pdf.groupby(by, dropna=False, sort=False).ngroup().to_numpy() if by else np.zeros(len(pdf), np.int64)
            cells, cell = np.unique(group[review[part]] * (no_word + 1) + word, return_inverse=True)
            once = review[part] * len(cells) + cell
            order = np.argsort(once)
            once, part, cell = once[order], part[order], cell[order]
            names = np.array(["" if w == no_word else chr(w // span + first) + chr(w % span + first)
                              for w in (cells % (no_word + 1)).tolist()], dtype=object)
            keys = pdf[by].iloc[np.unique(group, return_index=True)[1]]

            everywhere = [] if split else [(ANY_LEAF, np.ones(len(parts), dtype=bool))]
            for leaf, said in [*everywhere, *enumerate(about)]:
                here = np.flatnonzero(said[part])
                # A review counts once for a word, however often it uses it.
                here = here[np.diff(once[here], prepend=-1) != 0]
                counts = np.bincount(cell[here], minlength=len(cells))
                some = np.flatnonzero(counts)
                if len(some):
                    out = keys.iloc[cells[some] // (no_word + 1)].reset_index(drop=True)
                    yield out.assign(aspect_idx=leaf, word=names[some], reviews=counts[some])

    return run


def count_leaf_words(reviews: DataFrame, terms: list[tuple[int, str]], by: tuple[str, ...] = (), *,
                     clause_end: str | None = None, text: str = "comment") -> DataFrame:
    """Reviews per group of ``by``, leaf and word said about the leaf.

    ``terms`` are (aspect_idx, term) pairs.  A word is said about a leaf when a
    term of the leaf stands in the same clause or, without ``clause_end``, in
    the same comment.  The word '' counts all reviews about the leaf; whole
    comments are also counted under :data:`ANY_LEAF`.
    """
    by = list(by)
    shipped = reviews.sparkSession.sparkContext.broadcast(([t for _, t in terms], [slot for slot, _ in terms]))
    schema = T.StructType([reviews.schema[c] for c in by])
    schema = schema.add("aspect_idx", T.IntegerType()).add("word", T.StringType()).add("reviews", T.LongType())
    partials = reviews.select(*by, text).mapInPandas(_word_counter(shipped, text, by, clause_end), schema)
    return partials.groupBy(*by, "aspect_idx", "word").agg(F.sum("reviews").alias("reviews"))


def aspect_opinion_words(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, k: int = 20) -> DataFrame:
    """Per leaf, the ``k`` words that lean most to praise and the ``k`` that lean most to complaint.

    ``lean`` is the share of the high reviews about the leaf that use the word in
    a clause about it, minus the same share of the low reviews.  Words that are
    part of one of the leaf's own terms say nothing about it and are left out.
    """
    spark = reviews.sparkSession
    terms = [(e.aspect_idx, e.term) for e in index.entries if e.term]
    counted = count_leaf_words(reviews.where(F.col("band").isin("high", "low")), terms, ("band",),
                               clause_end=CLAUSE_END)
    words = counted.groupBy("aspect_idx", "word").agg(*[
        F.coalesce(F.sum(F.when(F.col("band") == band, F.col("reviews"))), F.lit(0)).alias(band)
        for band in ("high", "low")])
    own = spark.createDataFrame(sorted({(i, t[at:at + 2]) for i, t in terms for at in range(len(t) - 1)}),
                                "aspect_idx int, word string")
    about = words.where("word = ''").select("aspect_idx", F.col("high").alias("all_high"), F.col("low").alias("all_low"))

    def exact(count):  # a product of two counts may need more than 64 bits
        return F.col(count).cast("decimal(18,0)")

    def share(part, whole):
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    one = F.lit(1).cast("decimal(18,0)")
    leaning = (
        words.where("word != ''").join(F.broadcast(own), ["aspect_idx", "word"], "left_anti")
        .join(F.broadcast(about), "aspect_idx")
        # The difference of the shares times both wholes: ranks without rounding.
        .withColumn("rank", exact("high") * F.greatest(exact("all_low"), one)
                    - exact("low") * F.greatest(exact("all_high"), one))
        .where("rank != 0")
        .withColumn("side", F.when(F.col("rank") > 0, F.lit("praise")).otherwise(F.lit("complaint")))
    )
    ranked = top_k(leaning, ["aspect_idx", "side"], [F.abs("rank").desc(), F.col("word").asc()], k, tiebreak=["word"])
    return ranked.select(
        F.get(F.lit(list(taxonomy.keys)), F.col("aspect_idx")).alias("aspect"), "side", "pos", "word", "high", "low",
        (share("high", "all_high") - share("low", "all_low")).alias("lean"))

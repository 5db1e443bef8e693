"""Grow the leaf dictionaries from words that co-occur with their terms.

Words are the distinct CJK character bigrams of each valid comment that no
dictionary lists yet.  A review *belongs* to a leaf when its comment matches
one of the leaf's entries.  Each round, for every candidate word:

* ``reviews``   = valid reviews containing the word,
* ``confidence`` = share of those reviews that belong to a leaf,

(A blank dictionary line would make every review belong to its leaf, so
membership uses the non-empty entries only.)  A word joins the leaf with the highest confidence (ties: lowest
aspect_idx) when ``reviews >= min_reviews`` and ``confidence >=
min_confidence``.  Reviews containing a newly added word then belong to its
leaf too, and the next round starts.  Nothing is ever removed and the
vocabulary is finite, so the rounds reach a fixed point where no word
qualifies.

Each round reads the comments once and counts words and leaves inside the
reading tasks, so only counts are shuffled and nothing is stored between rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.operators.matching import MAX_LEXICON_ENTRIES, LexiconIndex
from aspectra.operators.opinions import ANY_LEAF, count_leaf_words
from aspectra.sources.taxonomy import Taxonomy

GROWN = "aspect_idx int, term string, round int, reviews bigint, confidence double"


def expand_lexicon(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *,
                   min_reviews: int = 20, min_confidence: float = 0.6) -> DataFrame:
    """The grown lexicon: aspect, term, round (0 = original), reviews, confidence.

    A lexicon that grows beyond the size that can be matched fails the run.
    """
    spark = reviews.sparkSession
    terms = [(e.aspect_idx, e.term) for e in index.entries if e.term]
    listed, added = {"", *index.terms}, []
    for rnd in count(1):
        known = spark.createDataFrame([(t,) for t in sorted(listed)], "word string")
        anywhere = F.col("aspect_idx") == ANY_LEAF
        words = count_leaf_words(reviews, terms).groupBy("word").agg(
            F.max(F.when(anywhere, F.col("reviews"))).alias("reviews"),
            F.max(F.when(~anywhere, F.struct("reviews", (-F.col("aspect_idx")).alias("leaf")))).alias("best"))
        confidence = F.col("best.reviews") / F.col("reviews")
        fresh = (
            words.where((F.col("reviews") >= min_reviews) & (confidence >= min_confidence))
            .join(F.broadcast(known), "word", "left_anti")
            .select((-F.col("best.leaf")).cast("int"), "word", F.lit(rnd), "reviews", confidence)
            .limit(MAX_LEXICON_ENTRIES + 1).collect()
        )
        if not fresh:
            break
        added += [tuple(row) for row in fresh]
        terms += [(row[0], row[1]) for row in fresh]
        listed |= {row[1] for row in fresh}
        if len(terms) > MAX_LEXICON_ENTRIES:
            raise ValueError(f"the lexicon grew to more than {MAX_LEXICON_ENTRIES} entries")

    grown = spark.createDataFrame(added, GROWN).select(
        F.get(F.lit(list(taxonomy.keys)), F.col("aspect_idx")).alias("aspect"), "term", "round", "reviews", "confidence")
    original = index.pairs_frame(spark, taxonomy).select(
        "aspect", "term", F.lit(0).alias("round"), F.lit(None).cast("bigint").alias("reviews"),
        F.lit(None).cast("double").alias("confidence"))
    return original.unionByName(grown)

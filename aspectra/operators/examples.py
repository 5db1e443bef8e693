"""Comments to quote beside the totals: those that speak most purely about an aspect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.parsing import code_points
from aspectra.operators.analytics import top_k
from aspectra.operators.matching import LexiconIndex, reduce_scored
from aspectra.session import cut_lineage
from aspectra.sources.taxonomy import Taxonomy


def _purest(leaves, k):
    """A function giving the ``k`` purest distinct comments per band and aspect of one batch."""

    def run(keys, vectors):
        from heapq import nsmallest

        import pandas as pd

        distinct = ~keys.duplicated().to_numpy()
        keys, vectors = keys[distinct], vectors[distinct]
        bands, comments = keys["band"].to_numpy(), keys["comment"].to_numpy()
        totals, rows = vectors[:, leaves].sum(axis=1), []
        for band in set(bands):
            for slot in range(vectors.shape[1]):
                hit = ((bands == band) & (vectors[:, slot] > 0)).nonzero()[0]
                hits = vectors[hit, slot]
                ranked = zip((-hits / totals[hit]).tolist(), (-hits).tolist(), map(len, comments[hit]), comments[hit])
                rows += [(band, slot, comment, -n, -focus) for focus, n, _, comment in nsmallest(k, ranked)]
        return pd.DataFrame(rows, columns=["band", "aspect_idx", "comment", "hits", "focus"])

    return run


def example_reviews(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *, k: int = 5,
                    method: str = "auto") -> DataFrame:
    """The ``k`` distinct comments per band and aspect with the largest share of hits for the aspect.

    Ties go to more hits, then to the shorter comment, then to code point
    order.  Each scoring task hands on only its own best comments; a second
    pass counts the reviews that repeat a chosen one, by digest.
    """
    schema = "band string, aspect_idx int, comment string, hits bigint, focus double"
    leaves = [a.idx for a in taxonomy.leaves]
    best = reduce_scored(reviews, index, taxonomy, ("band", "comment"), _purest(leaves, k), schema, method=method)
    order = [F.col("focus").desc(), F.col("hits").desc(), code_points("comment").asc(), F.col("comment").asc()]
    chosen = cut_lineage(
        top_k(best.distinct(), ["band", "aspect_idx"], order, k, tiebreak=["comment"])
        .withColumn("digest", F.md5(F.col("comment").cast("binary"))))
    # At most k digests per band and aspect.
    wanted = F.broadcast(chosen.select("band", "digest").distinct())
    counts = (reviews.select("band", F.md5(F.col("comment").cast("binary")).alias("digest"))
              .join(wanted, ["band", "digest"]).groupBy("band", "digest").agg(F.count(F.lit(1)).alias("reviews")))
    return chosen.join(counts, ["band", "digest"]).select(
        "band", "aspect_idx", F.get(F.lit(list(taxonomy.keys)), F.col("aspect_idx")).alias("aspect"),
        "pos", "comment", "hits", "focus", "reviews")

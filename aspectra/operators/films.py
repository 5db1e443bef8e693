"""Aspect totals by how well a whole film scored, not by the score of each review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.parsing import HIGH_FROM, LOW_UPTO
from aspectra.operators.matching import LexiconIndex, score_reviews
from aspectra.operators.totals import bands_frame, unpivot_slots
from aspectra.sources.taxonomy import Taxonomy


def focus_by_film_band(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *, film: str = "id",
                       high_from: int = HIGH_FROM, low_upto: int = LOW_UPTO, method: str = "auto") -> DataFrame:
    """Per band of films and aspect: films, their reviews and the aspect's hits in all of them.

    A film's band follows from the mean of its scores; reviews that name no
    film are left out.  Reviews are summed per film before the shuffle, so a
    film with a third of all reviews costs one row per task.
    """
    scored = score_reviews(reviews.where(F.col(film) != F.lit("")), index, taxonomy, keep=(film, "score"),
                           method=method)
    slots = [f"h{a.idx}" for a in taxonomy.aspects]
    films = scored.groupBy(film).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("total"),
        *[F.sum(F.get("hits", a.idx)).alias(f"h{a.idx}") for a in taxonomy.aspects])
    # Compared as whole numbers, so that no mean is rounded into another band.
    band = (F.when(F.col("total") >= high_from * F.col("reviews"), F.lit("high"))
            .when(F.col("total") <= low_upto * F.col("reviews"), F.lit("low")).otherwise(F.lit("middle")))
    summed = films.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("reviews").alias("reviews"), *[F.sum(h).alias(h) for h in slots])
    filled = summed.join(F.broadcast(bands_frame(reviews.sparkSession)), "band", "right").fillna(
        0, ["films", "reviews"])
    return unpivot_slots(filled, ["band"], taxonomy, extra=["films", "reviews"]).select(
        "band", "aspect_idx", "aspect", "films", "reviews", "hits")

"""Summing per-review hit vectors into totals, with zero fill.

Every total here is one ``groupBy`` over a handful of keys (band, score,
day) with one ``sum`` per taxonomy slot.  Spark plans it as a partial
aggregate inside the scoring stage and a final aggregate after a shuffle of
a few rows per task, so no comment text and no per-review row crosses the
network, and a hot key cannot skew it.  The summed row is then unpivoted
into one row per aspect; slots that were never hit are 0, not missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions.parsing import BANDS
from aspectra.sources.taxonomy import Taxonomy


# SQL for "the slot counts when it is hit at least once" (mention counts).
MENTIONED = "CASE WHEN {x} > 0 THEN 1 ELSE 0 END"


def slot_sums(
    scored: DataFrame,
    by: Sequence[str],
    taxonomy: Taxonomy,
    value: str | None = None,
) -> DataFrame:
    """``reviews`` and ``h<i>`` = sum over rows of value(hits[i]) per group of ``by``.

    ``value`` is a SQL template over ``{x}`` (one slot), such as
    :data:`MENTIONED`; by default the slot itself is summed.  The sums are
    built as SQL expressions so a wide taxonomy costs one expression each.
    """
    template = value or "{x}"
    aggs = [F.count(F.lit(1)).alias("reviews")]
    aggs += [
        F.expr(f"CAST(sum({template.format(x=f'hits[{a.idx}]')}) AS BIGINT) AS h{a.idx}")
        for a in taxonomy.aspects
    ]
    return scored.groupBy(*by).agg(*aggs)


def unpivot_slots(summed: DataFrame, by: Sequence[str], taxonomy: Taxonomy,
                  extra: Sequence[str] = (), name: str = "hits") -> DataFrame:
    """One row per group and aspect from the ``h<i>`` columns; missing sums become 0.

    One ``stack`` generator; aspect keys come from a literal array by index.
    """
    pairs = ", ".join(f"{a.idx}, coalesce(h{a.idx}, 0L)" for a in taxonomy.aspects)
    stacked = summed.select(
        *by, *extra, F.expr(f"stack({taxonomy.width}, {pairs}) AS (aspect_idx, {name})"))
    keys = F.lit(list(taxonomy.keys))
    return stacked.select(
        *by, *extra,
        F.col("aspect_idx").cast("int").alias("aspect_idx"),
        F.get(keys, F.col("aspect_idx")).alias("aspect"),
        F.col(name).cast("bigint").alias(name),
    )


def bands_frame(spark, bands: Sequence[str] = BANDS) -> DataFrame:
    return spark.createDataFrame([(b,) for b in bands], "band string")


def band_aspect_totals(scored: DataFrame, taxonomy: Taxonomy, bands: Sequence[str] = BANDS,
                       value: str | None = None) -> DataFrame:
    """Totals per band and aspect: always len(bands) x taxonomy width rows.

    An empty band yields zeros.  Columns: band, aspect_idx, aspect, hits.
    """
    return band_totals_from_sums(slot_sums(scored, ["band"], taxonomy, value), taxonomy, bands)


def band_totals_from_sums(summed: DataFrame, taxonomy: Taxonomy,
                          bands: Sequence[str] = BANDS) -> DataFrame:
    """Zero-filled band totals from per-band slot sums (band, h0 .. h<n>)."""
    filled = summed.join(F.broadcast(bands_frame(summed.sparkSession, bands)), "band", "right")
    return unpivot_slots(filled, ["band"], taxonomy)


def grouped_aspect_totals(scored: DataFrame, by: Sequence[str], taxonomy: Taxonomy) -> DataFrame:
    """Per observed group of ``by``: reviews and one row per aspect (zero-filled)."""
    summed = slot_sums(scored, by, taxonomy)
    return unpivot_slots(summed, by, taxonomy, extra=["reviews"])


def rollup_all_bands(scored: DataFrame, taxonomy: Taxonomy, bands: Sequence[str] = BANDS,
                     all_name: str = "all") -> DataFrame:
    """Band totals plus an ``all`` band, from one ``rollup`` aggregation.

    The grand total comes out of the same partial/final aggregate as the
    bands (Spark expands each row once per grouping set before the partial
    aggregation), so the reviews are scanned and scored once.  Adds each
    aspect's ``parent`` key.
    """
    aggs = [F.count(F.lit(1)).alias("reviews")]
    aggs += [F.sum(F.get("hits", a.idx)).cast("bigint").alias(f"h{a.idx}") for a in taxonomy.aspects]
    summed = scored.rollup("band").agg(F.grouping("band").alias("g"), *aggs).select(
        F.when(F.col("g") == 1, F.lit(all_name)).otherwise(F.col("band")).alias("band"),
        *[f"h{a.idx}" for a in taxonomy.aspects],
    )
    grid = bands_frame(scored.sparkSession, [*bands, all_name])
    totals = unpivot_slots(summed.join(F.broadcast(grid), "band", "right"), ["band"], taxonomy)
    parents = F.create_map(
        *[x for a in taxonomy.aspects for x in (F.lit(a.idx), F.lit(a.parent).cast("string"))]
    )
    return totals.select("band", "aspect_idx", "aspect",
                         F.element_at(parents, F.col("aspect_idx")).alias("parent"), "hits")

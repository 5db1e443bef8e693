"""Days on which reviews suddenly mention an aspect far more often than usual."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from aspectra.operators.totals import MENTIONED, slot_sums, unpivot_slots
from aspectra.sources.taxonomy import Taxonomy


@pandas_udf(BooleanType())
def stands_out(n: pd.Series, x: pd.Series, before_n: pd.Series, before_x: pd.Series) -> pd.Series:
    """Whether x of n lies 3 standard errors or more above before_x of before_n.

    Python's whole numbers keep the products exact, however many reviews there are.
    """
    rows = zip(n.tolist(), x.tolist(), before_n.tolist(), before_x.tolist())
    return pd.Series([
        a * m > b * k and (a * m - b * k) ** 2 * (k + m) >= 9 * k * m * (a + b) * (k + m - a - b)
        for k, a, m, b in rows], dtype=bool)


def aspect_surges(scored: DataFrame, taxonomy: Taxonomy, *, days_before: int = 28, min_mentions: int = 5) -> DataFrame:
    """Runs of days whose share of reviews with an aspect stands out from the days before.

    ``scored`` needs ``review_day``, ``band`` and ``hits``; reviews without a day
    are left out.  Only the first aggregate sees reviews: what follows works on
    one row per day, band and aspect.
    """
    daily = slot_sums(scored.where(F.col("review_day").isNotNull()), ["review_day", "band"], taxonomy, value=MENTIONED)
    rows = unpivot_slots(daily, ["review_day", "band"], taxonomy, extra=["reviews"], name="mentions").withColumn(
        "day", F.unix_date("review_day"))
    series = Window.partitionBy("band", "aspect_idx", "aspect").orderBy("day")
    before = series.rangeBetween(-days_before, -1)
    surging = (
        rows.withColumn("before_n", F.coalesce(F.sum("reviews").over(before), F.lit(0)))
        .withColumn("before_x", F.coalesce(F.sum("mentions").over(before), F.lit(0)))
        .where((F.col("mentions") >= min_mentions) & (F.col("before_n") > 0))
        .where(stands_out("reviews", "mentions", "before_n", "before_x"))
    )
    # Days that follow each other directly keep the same distance to their row number.
    run = surging.withColumn("run", F.col("day") - F.row_number().over(series))
    return run.groupBy("band", "aspect_idx", "aspect", "run").agg(
        F.min("review_day").alias("first_day"), F.max("review_day").alias("last_day"),
        F.sum("reviews").alias("reviews"), F.sum("mentions").alias("mentions"),
        F.min_by(F.col("before_x") / F.col("before_n"), "day").alias("usual_rate")).drop("run")

"""Reports over scored reviews: rates, lifts, ranks, terms, pairs, files.

Everything is an aggregate over a bounded key (band, score, day, aspect,
lexicon pair, file, value) with Spark's partial aggregation inside the
scoring stage, so per-review rows never cross the network and a hot key
(one account writing a third of all reviews, one value copied a million
times) costs one partial row per task.  Rankings use :func:`top_k`, which
ranks within hash buckets first, so no task ever sorts an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.functions.parsing import BANDS, code_points, landing_day, review_day, score_band
from aspectra.operators.key_filter import probably_listed
from aspectra.operators.matching import LexiconIndex, count_leaf_pairs, count_terms
from aspectra.operators.reviews import classify_lines
from aspectra.operators.totals import MENTIONED, bands_frame, grouped_aspect_totals, slot_sums, unpivot_slots
from aspectra.session import cut_lineage
from aspectra.sources.taxonomy import Taxonomy

# CJK Unified Ideographs: the code point range of a Chinese "word" character.
CJK_FIRST = "\u4e00"
CJK_LAST = "\u9fff"


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          tiebreak: Sequence[str], buckets: int = 64, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``pos``.

    Exact and skew-proof: rows are first ranked inside (group, hash bucket of
    ``tiebreak``) and cut to k, so the final per-group ranking sees at most
    ``k * buckets`` rows however large the group is.
    """
    bucket = F.pmod(F.xxhash64(*tiebreak), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(w1))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(pos, F.row_number().over(w2).cast("int")).where(F.col(pos) <= k)


# -- line and review profiles ------------------------------------------------------

def score_histogram(reviews: DataFrame) -> DataFrame:
    """Valid reviews per score value, with the score's band."""
    return reviews.groupBy("score").agg(F.count(F.lit(1)).alias("reviews")).select(
        "score", score_band("score").alias("band"), "reviews"
    )


def comment_length_by_band(reviews: DataFrame) -> DataFrame:
    """Per band: reviews and min, max and mean comment length in code points."""
    n = code_points("comment")
    stats = reviews.groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
        F.avg(n).alias("avg_len"),
    )
    return stats.join(F.broadcast(bands_frame(reviews.sparkSession)), "band", "right").select(
        "band", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "min_len", "max_len", "avg_len",
    )


def reviewer_band_counts(reviews: DataFrame) -> DataFrame:
    """Per non-empty reviewer id: reviews, per-band counts and mean score."""
    return (
        reviews.where(F.col("id") != F.lit(""))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("band") == "high").alias("high"),
            F.count_if(F.col("band") == "middle").alias("middle"),
            F.count_if(F.col("band") == "low").alias("low"),
            F.avg("score").alias("mean_score"),
        )
    )


def approx_reviewers_per_band(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per band: exact review count and a HyperLogLog++ count of distinct ids."""
    stats = reviews.groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct(F.when(F.col("id") != F.lit(""), F.col("id")), rsd).alias("reviewers"),
    )
    return stats.join(F.broadcast(bands_frame(reviews.sparkSession)), "band", "right").select(
        "band",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers"),
    )


def approx_comment_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per band: exact count and approximate p50, p90, p99 comment length."""
    q = F.percentile_approx(code_points("comment"), [0.5, 0.9, 0.99], accuracy)
    stats = reviews.groupBy("band").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return stats.join(F.broadcast(bands_frame(reviews.sparkSession)), "band", "right").select(
        "band",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.get("q", 0).cast("int").alias("p50"),
        F.get("q", 1).cast("int").alias("p90"),
        F.get("q", 2).cast("int").alias("p99"),
    )


# -- aspect statistics over hit vectors -------------------------------------------------

def aspect_mention_rate(scored: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per band and aspect: reviews mentioning it at least once, of the band's reviews."""
    summed = slot_sums(scored, ["band"], taxonomy, value=MENTIONED)
    filled = summed.withColumnRenamed("reviews", "band_reviews").join(
        F.broadcast(bands_frame(scored.sparkSession)), "band", "right"
    ).withColumn("band_reviews", F.coalesce("band_reviews", F.lit(0)).cast("bigint"))
    rows = unpivot_slots(filled, ["band"], taxonomy, extra=["band_reviews"], name="reviews")
    rate = F.try_divide(F.col("reviews").cast("double"), F.nullif(F.col("band_reviews"), F.lit(0)))
    return rows.select("band", "aspect_idx", "aspect", "reviews", "band_reviews", rate.alias("rate"))


def aspect_band_lift(rates: DataFrame) -> DataFrame:
    """Per aspect: mention rate in each band and high-over-low lift."""
    def rate_of(band: str) -> Column:
        return F.max(F.when(F.col("band") == band, F.col("rate"))).alias(f"rate_{band}")

    wide = rates.groupBy("aspect_idx", "aspect").agg(*[rate_of(b) for b in BANDS])
    lift = F.when(F.col("rate_low") != 0, F.col("rate_high") / F.col("rate_low"))
    return wide.select("aspect_idx", "aspect", "rate_high", "rate_middle", "rate_low", lift.alias("lift"))


def aspect_mean_score(scored: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per aspect: mean score of reviews that mention it against those that do not.

    One global aggregate of 2 x width sums; no grouping key, so no shuffle
    beyond one partial row per task.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")]
    for a in taxonomy.aspects:
        hit = F.get("hits", a.idx) > 0
        aggs.append(F.count_if(hit).alias(f"c{a.idx}"))
        aggs.append(F.sum(F.when(hit, F.col("score")).otherwise(0)).alias(f"s{a.idx}"))
    summed = scored.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a.idx).alias("aspect_idx"),
            F.lit(a.key).alias("aspect"),
            F.col(f"c{a.idx}").alias("cw"),
            F.coalesce(F.col(f"s{a.idx}"), F.lit(0)).alias("sw"),
        )
        for a in taxonomy.aspects
    ]
    rows = summed.select("n", F.coalesce("s", F.lit(0)).alias("s"), F.inline(F.array(*structs)))
    cwo = F.col("n") - F.col("cw")
    mean_with = F.when(F.col("cw") > 0, F.col("sw") / F.col("cw"))
    mean_without = F.when(cwo > 0, (F.col("s") - F.col("sw")) / cwo)
    return rows.select(
        "aspect_idx",
        "aspect",
        F.col("cw").cast("bigint").alias("reviews_with"),
        mean_with.alias("mean_with"),
        cwo.cast("bigint").alias("reviews_without"),
        mean_without.alias("mean_without"),
        (mean_with - mean_without).alias("diff"),
    )


def aspect_rank_by_band(totals: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Leaf rows of the band totals, ranked by hits within each band (ties share a rank)."""
    leaves = totals.where(F.col("aspect_idx").isin([a.idx for a in taxonomy.leaves]))
    by_band = Window.partitionBy("band")
    share = F.try_divide(F.col("hits").cast("double"), F.nullif(F.sum("hits").over(by_band), F.lit(0)))
    return leaves.select(
        "band", "aspect_idx", "aspect", "hits",
        F.rank().over(by_band.orderBy(F.col("hits").desc())).cast("int").alias("rank"),
        share.alias("share"),
    )


def reviews_without_aspect(scored: DataFrame) -> DataFrame:
    """Per band: reviews, those matching no dictionary entry, and their share."""
    stats = scored.groupBy("band").agg(
        F.count(F.lit(1)).alias("band_reviews"),
        F.count_if(F.forall("hits", lambda x: x == 0)).alias("unmatched"),
    )
    filled = stats.join(F.broadcast(bands_frame(scored.sparkSession)), "band", "right").select(
        "band",
        F.coalesce("band_reviews", F.lit(0)).cast("bigint").alias("band_reviews"),
        F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched"),
    )
    share = F.try_divide(F.col("unmatched").cast("double"), F.nullif(F.col("band_reviews"), F.lit(0)))
    return filled.withColumn("share", share)


def aspect_cooccurrence(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy, *,
                        method: str = "auto") -> DataFrame:
    """Per band and unordered pair of distinct leaves: reviews hitting both."""
    counted = count_leaf_pairs(reviews, index, taxonomy, ("band",), method=method)
    keys = F.create_map(*[x for a in taxonomy.aspects for x in (F.lit(a.idx), F.lit(a.key))])
    return counted.select(
        "band",
        F.element_at(keys, F.col("a")).alias("aspect_a"),
        F.element_at(keys, F.col("b")).alias("aspect_b"),
        "reviews",
    )


def focus_by_score(scored: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per score value held by a valid review: reviews and hits of each aspect."""
    return grouped_aspect_totals(scored, ["score"], taxonomy).select(
        "score", "aspect_idx", "aspect", "reviews", "hits"
    )


def daily_focus_by_band(scored: DataFrame, taxonomy: Taxonomy, day: str = "review_day") -> DataFrame:
    """Per (day, band) with valid reviews: reviews and hits of each aspect."""
    return grouped_aspect_totals(scored, [day, "band"], taxonomy).select(
        day, "band", "aspect_idx", "aspect", "reviews", "hits"
    )


# -- per-term statistics -------------------------------------------------------------------

def term_review_counts(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                       *, method: str = "auto") -> DataFrame:
    """(band, pair_id, reviews): reviews of the band containing each lexicon pair's term."""
    return count_terms(reviews, index, taxonomy, ("band",), method=method)


def term_hits_by_band(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                      *, method: str = "auto") -> DataFrame:
    """Per distinct (aspect, term) and band: lexicon entries and reviews containing the term."""
    spark = reviews.sparkSession
    counts = term_review_counts(reviews, index, taxonomy, method=method)
    pairs = index.pairs_frame(spark, taxonomy)
    grid = spark.createDataFrame(
        [(p, b) for p in range(len(index.pairs)) for b in BANDS], "pair_id int, band string"
    )
    return (
        counts.join(F.broadcast(grid), ["band", "pair_id"], "right")
        .join(F.broadcast(pairs), "pair_id")
        .select("aspect", "aspect_idx", "term", "band", "entries",
                F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))
    )


def top_terms_by_band(term_hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms found in most reviews of each band (reviews >= 1)."""
    ranked = top_k(
        term_hits.where(F.col("reviews") >= 1),
        ["band"],
        [F.col("reviews").desc(), F.col("aspect_idx").asc(), F.col("term").asc()],
        k,
        tiebreak=["aspect", "term"],
    )
    return ranked.select("band", "pos", "aspect", "term", "reviews")


def dead_lexicon_terms(reviews: DataFrame, index: LexiconIndex, taxonomy: Taxonomy,
                       *, method: str = "auto") -> DataFrame:
    """Distinct non-empty (aspect, term) pairs whose term no valid review contains."""
    spark = reviews.sparkSession
    live = term_review_counts(reviews, index, taxonomy, method=method).select("pair_id").distinct()
    pairs = index.pairs_frame(spark, taxonomy).where(F.col("term") != F.lit(""))
    return pairs.join(live, "pair_id", "left_anti").select("aspect", "term", "entries", "first_line")


def cjk_bigrams(text) -> Column:
    """Distinct pairs of adjacent CJK ideographs in ``text``.

    One regular-expression pass: a capturing look-ahead matches at every
    position, so overlapping pairs are all found without splitting the text.
    """
    pattern = f"(?=([{CJK_FIRST}-{CJK_LAST}]{{2}}))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def frequent_bigrams_by_band(reviews: DataFrame, index: LexiconIndex, k: int = 50) -> DataFrame:
    """Per band, the ``k`` CJK character bigrams in most reviews that no dictionary lists."""
    spark = reviews.sparkSession
    counted = (
        reviews.select("band", F.explode(cjk_bigrams(F.col("comment"))).alias("bigram"))
        .groupBy("band", "bigram")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    terms = spark.createDataFrame([(t,) for t in sorted(set(index.terms))], "bigram string")
    fresh = counted.join(F.broadcast(terms), "bigram", "left_anti")
    ranked = top_k(fresh, ["band"], [F.col("reviews").desc(), F.col("bigram").asc()], k,
                   tiebreak=["bigram"])
    return ranked.select("band", "pos", "bigram", "reviews")


# -- lines and files ---------------------------------------------------------------------------

def landing_lag_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per landing lag in days, with the cumulative share."""
    lag = F.datediff(landing_day("file_name"), review_day("time"))
    counts = (
        reviews.select(lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    # One row per distinct lag: a few hundred rows, so one ordered window is fine.
    running = F.sum("reviews").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select(F.col("lag_days").cast("int"), "reviews", (running / total).alias("cumulative_share"))


def file_ingest_summary(lines: DataFrame, min_late_days: int = 2) -> DataFrame:
    """Per landed file: lines, valid, bad_arity, bad_score, late and undated reviews."""
    c = classify_lines(lines)
    valid = F.col("outcome").isin(*BANDS)
    rday = review_day("time")
    lday = landing_day("file_name")
    late = valid & (F.datediff(lday, rday) >= min_late_days)
    return c.groupBy("file_name").agg(
        F.first(lday).alias("landing_day"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("outcome") == "bad_arity").alias("bad_arity"),
        F.count_if(F.col("outcome") == "bad_score").alias("bad_score"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(valid & rday.isNull()).alias("undated"),
    )


def duplicate_review_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line values held by two or more lines, with where they first occur.

    First only hashes of the values are counted.  The text of a line moves only
    if its hash repeats (or, rarely, looks in the key filter as if it did).
    """
    filled = lines.where(F.col("value") != F.lit(""))
    repeated = cut_lineage(
        filled.groupBy(F.xxhash64("value").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("hash"))
    grouped = (
        probably_listed(filled, F.xxhash64("value"), repeated, "hash")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min(F.struct("file_name", "line_no")).alias("first"),
        )
        .where(F.col("copies") >= 2)
    )
    outcome = classify_lines(grouped.select("value", F.lit(None).cast("string").alias("file_name"),
                                            F.lit(None).cast("bigint").alias("line_no"),
                                            "copies", "files", "first"))
    return outcome.select(
        "value", "copies", "files",
        F.col("first.file_name").alias("first_file"),
        F.col("first.line_no").alias("first_line"),
        F.col("outcome").isin(*BANDS).alias("valid"),
    )


__all__ = [
    "approx_comment_length_quantiles",
    "approx_reviewers_per_band",
    "aspect_band_lift",
    "aspect_cooccurrence",
    "aspect_mean_score",
    "aspect_mention_rate",
    "aspect_rank_by_band",
    "comment_length_by_band",
    "daily_focus_by_band",
    "dead_lexicon_terms",
    "duplicate_review_lines",
    "file_ingest_summary",
    "focus_by_score",
    "frequent_bigrams_by_band",
    "landing_lag_histogram",
    "reviewer_band_counts",
    "reviews_without_aspect",
    "score_histogram",
    "term_hits_by_band",
    "term_review_counts",
    "top_k",
    "top_terms_by_band",
]


# -- reviewer influence ------------------------------------------------------------------------

def top_reviewers_by_band(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Per band, the ``k`` non-empty reviewer ids with most valid reviews and their share.

    Shows how strongly single accounts drive a band's totals.  Ties are
    broken by id; the band size counts every valid review, empty ids too.
    """
    per_id = (
        reviews.where(F.col("id") != F.lit(""))
        .groupBy("band", "id").agg(F.count(F.lit(1)).alias("reviews"))
    )
    sizes = reviews.groupBy("band").agg(F.count(F.lit(1)).alias("band_reviews"))
    ranked = top_k(per_id, ["band"], [F.col("reviews").desc(), F.col("id").asc()], k, tiebreak=["id"])
    return ranked.join(F.broadcast(sizes), "band").select(
        "band", "pos", "id", "reviews", (F.col("reviews") / F.col("band_reviews")).alias("share"))


def reviewer_weighted_focus(scored: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Band totals in which every reviewer account weighs the same.

    A review counts 1 / (the account's valid reviews in the band); a review
    with an empty id is its own account.  Computed as two aggregates - per
    (band, account) sums, then per band sums of the account means - so a hot
    account is one partial row per task and never meets a join.
    """
    account = F.when(F.col("id") != F.lit(""), F.col("id")).otherwise(
        F.concat(F.lit("\u0000"), F.col("file_name"), F.lit("#"), F.col("line_no").cast("string")))
    per_account = slot_sums(scored.withColumn("account", account), ["band", "account"], taxonomy)
    means = [F.sum(F.col(f"h{a.idx}") / F.col("reviews")).alias(f"h{a.idx}") for a in taxonomy.aspects]
    per_band = per_account.groupBy("band").agg(F.count(F.lit(1)).alias("accounts"), *means)
    filled = per_band.join(F.broadcast(bands_frame(scored.sparkSession)), "band", "right")
    structs = [
        F.struct(F.lit(a.idx).alias("aspect_idx"), F.lit(a.key).alias("aspect"),
                 F.coalesce(F.col(f"h{a.idx}"), F.lit(0.0)).alias("weighted_hits"))
        for a in taxonomy.aspects
    ]
    return filled.select("band", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                         F.inline(F.array(*structs)))


def monthly_mention_trend(scored: DataFrame, taxonomy: Taxonomy, parents_only: bool = True) -> DataFrame:
    """Per review month, band and aspect: share of reviews mentioning it, and the change.

    ``scored`` needs ``review_day``, ``band`` and ``hits``; reviews without a
    review day are left out.  ``change`` is the share minus the share of the
    previous month that has reviews in the band (null for the first).  The
    window runs over months within one (band, aspect): a few hundred rows.
    """
    chosen = taxonomy.parents if parents_only else taxonomy.aspects
    monthly = scored.where(F.col("review_day").isNotNull()).withColumn(
        "month", F.trunc("review_day", "month"))
    summed = slot_sums(monthly, ["month", "band"], taxonomy,
                       value=MENTIONED)
    structs = [F.struct(F.lit(a.idx).alias("aspect_idx"), F.lit(a.key).alias("aspect"),
                        F.col(f"h{a.idx}").alias("mentions")) for a in chosen]
    rows = summed.select("month", "band", "reviews", F.inline(F.array(*structs)))
    share = F.col("mentions") / F.col("reviews")
    by_month = Window.partitionBy("band", "aspect_idx").orderBy("month")
    return rows.select(
        "month", "band", "aspect_idx", "aspect", "reviews",
        F.col("mentions").cast("bigint").alias("mentions"), share.alias("share"),
    ).withColumn("change", F.col("share") - F.lag("share").over(by_month))

"""Ready-made queries over a warehouse folder of Parquet tables.

A warehouse folder ``root`` holds one Parquet table per name:

``review_lines``        landed review lines (file_name, landed_at, line_no, value)
``review_records``      the typed review feed (id, score, time, comment)
``dictionary_lines``    dictionary file lines (file_path, line_no, value)
``dictionary_manifest`` which file feeds which leaf (manifest, aspect, file_path)
``aspect_taxonomy``     the aspects (aspect_idx, aspect, label, parent)

Every function here takes ``(spark, root)`` and returns a DataFrame; jobs
that also write (reports, ingested tables, streams) write under a fresh
folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions.parsing import review_day
from aspectra.operators import analytics as an
from aspectra.operators import lexicon_audit as la
from aspectra.operators import models
from aspectra.operators import reviews as rv
from aspectra.operators.examples import example_reviews
from aspectra.operators.expansion import expand_lexicon
from aspectra.operators.films import focus_by_film_band as _film_focus
from aspectra.operators.matching import (
    LexiconIndex,
    leaf_aspect_scores as _leaf_scores,
    match_terms as _match_terms,
    parent_aspect_scores as _parent_scores,
    review_aspect_vector as _vector,
    score_and_sum,
    score_reviews,
)
from aspectra.operators.near_duplicates import near_duplicate_groups
from aspectra.operators.opinions import aspect_opinion_words as _opinion_words
from aspectra.operators.surges import aspect_surges as _surges
from aspectra.operators.totals import band_aspect_totals as _band_totals
from aspectra.operators.totals import rollup_all_bands, unpivot_slots
from aspectra.plans import focus as fp
from aspectra.plans.history import append_monthly_reports, read_report_history
from aspectra.plans.incremental import merge_new_files
from aspectra.plans.ingest import ingest_lines, quarantine_records
from aspectra.plans.merging import merge_reviews, write_merged_reviews
from aspectra.plans.repair import repair_lines
from aspectra.plans.report import append_report as _append_report
from aspectra.plans.report import report_lines as _report_lines
from aspectra.session import cut_lineage, fresh_dir
from aspectra.sources.dictionaries import collect_lexicon
from aspectra.sources.dictionaries import load_lexicon as _load_lexicon
from aspectra.sources.dictionaries import read_dictionary_table, read_manifest
from aspectra.sources.lines import read_line_table
from aspectra.sources.records import read_review_records
from aspectra.sources.taxonomy import Taxonomy


class Warehouse:
    """The project's tables under one folder, with the small ones kept on the driver."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._indexes: dict[str, LexiconIndex] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def lines(self) -> DataFrame:
        return read_line_table(self.spark, self.path("review_lines"))

    def records(self) -> DataFrame:
        return read_review_records(self.spark, self.path("review_records"))

    def dictionary_lines(self) -> DataFrame:
        return read_dictionary_table(self.spark, self.path("dictionary_lines"))

    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.path("dictionary_manifest"))

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_frame(self.spark.read.parquet(self.path("aspect_taxonomy")))

    def lexicon(self, manifest: str = "current") -> DataFrame:
        return _load_lexicon(self.dictionary_lines(), self.manifest(), self.taxonomy, manifest)

    def index(self, manifest: str = "current") -> LexiconIndex:
        if manifest not in self._indexes:
            self._indexes[manifest] = LexiconIndex.from_rows(collect_lexicon(
                self.dictionary_lines(), self.manifest(), self.taxonomy, manifest))
        return self._indexes[manifest]

    def reviews(self) -> DataFrame:
        return rv.valid_reviews(self.lines())

    def inputs(self) -> fp.FocusInputs:
        return fp.FocusInputs(
            reviews=self.path("review_lines"),
            dictionaries=self.path("dictionary_lines"),
            reviews_format="table",
            dictionaries_format="table",
            manifest=self.path("dictionary_manifest"),
            taxonomy=self.path("aspect_taxonomy"),
        )


# -- validation and routing ---------------------------------------------------------

def ingest_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews with their band, written as a typed table partitioned by landing day."""
    return ingest_lines(Warehouse(spark, root).lines(), fresh_dir(spark, "ingest"))


def rejected_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that is not a valid review, with its field count and reason, written to a quarantine table."""
    return cut_lineage(rv.rejected_lines(Warehouse(spark, root).lines()))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines per outcome: high, middle, low, bad_arity, bad_score."""
    return rv.validation_summary(Warehouse(spark, root).lines())


def split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its fields after trailing-comma stripping."""
    return rv.split_fields(Warehouse(spark, root).lines()).select(
    "file_name", "line_no", "fields", "n_fields"
    )


def filter_valid_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The lines that are valid reviews."""
    return rv.filter_valid_reviews(Warehouse(spark, root).lines()).select(
    "file_name", "line_no", "value"
    )


def project_score_comment(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews reduced to what scoring needs."""
    return Warehouse(spark, root).reviews().select("file_name", "line_no", "score", "comment")


def filter_high_band(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews with a score of 8 or more."""
    return rv.filter_high_band(Warehouse(spark, root).reviews()).select(
    "file_name", "line_no", "score", "comment")


def filter_middle_band(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews with a score of 4 to 7."""
    return rv.filter_middle_band(Warehouse(spark, root).reviews()).select(
    "file_name", "line_no", "score", "comment")


def filter_low_band(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews with a score of 3 or less."""
    return rv.filter_low_band(Warehouse(spark, root).reviews()).select(
    "file_name", "line_no", "score", "comment")


def band_comments(spark: SparkSession, root: str) -> DataFrame:
    """Each valid review's comment routed to exactly one band."""
    return rv.band_comments(Warehouse(spark, root).reviews())


def records_validation(spark: SparkSession, root: str) -> DataFrame:
    """Typed-feed rows that cannot be scored, written to a quarantine table."""
    out = fresh_dir(spark, "records-quarantine")
    return quarantine_records(Warehouse(spark, root).records(), out)


# -- lexicon ---------------------------------------------------------------------------

def load_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The lexicon of the leaf dictionaries bound by the current manifest."""
    return Warehouse(spark, root).lexicon("current")


def aspect_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The validated taxonomy: aspect_idx, aspect, label, parent."""
    return Warehouse(spark, root).taxonomy.frame(spark)


# -- matching and per-review scores -------------------------------------------------------

def match_terms(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid review and lexicon entry its comment contains."""
    wh = Warehouse(spark, root)
    return _match_terms(wh.reviews(), wh.index(), wh.taxonomy)


def leaf_aspect_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per valid review and leaf with matches: how many entries of the leaf match."""
    wh = Warehouse(spark, root)
    return _leaf_scores(wh.reviews(), wh.index(), wh.taxonomy)


def parent_aspect_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per valid review and parent with matches: the sum of its leaves' hits."""
    wh = Warehouse(spark, root)
    return _parent_scores(wh.reviews(), wh.index(), wh.taxonomy)


def review_aspect_vector(spark: SparkSession, root: str) -> DataFrame:
    """Every valid review with its 24-slot hit vector (zeros when nothing matches)."""
    wh = Warehouse(spark, root)
    return _vector(wh.reviews(), wh.index(), wh.taxonomy)


# -- band totals ----------------------------------------------------------------------------

def focus_by_band(spark: SparkSession, root: str) -> DataFrame:
    """The flagship job: 72 band totals, with the report appended to a fresh folder."""
    wh = Warehouse(spark, root)
    return fp.run_focus_analysis(spark, wh.inputs(), fresh_dir(spark, "focus-report"))


def band_aspect_totals(spark: SparkSession, root: str) -> DataFrame:
    """Band totals computed lazily, without writing the report."""
    wh = Warehouse(spark, root)
    return fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy)


def focus_by_band_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Band totals under the historical binding (laughs and tears files crossed)."""
    wh = Warehouse(spark, root)
    return fp.focus_by_band(wh.lines(), wh.index("legacy"), wh.taxonomy)


def focus_by_band_records(spark: SparkSession, root: str) -> DataFrame:
    """Band totals from the typed review feed."""
    wh = Warehouse(spark, root)
    return fp.focus_by_band_records(wh.records(), wh.index(), wh.taxonomy)


def focus_by_band_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Band totals over review lines and the typed feed together."""
    wh = Warehouse(spark, root)
    return fp.focus_by_band_all_sources(wh.lines(), wh.records(), wh.index(), wh.taxonomy)


def focus_by_band_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Band totals counting each distinct line value once."""
    wh = Warehouse(spark, root)
    return fp.focus_by_band_dedup(wh.lines(), wh.index(), wh.taxonomy)


def focus_by_band_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Band totals with NFKC + lower-case matching of comments and terms."""
    wh = Warehouse(spark, root)
    return fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy, normalize=True)


# -- reports ---------------------------------------------------------------------------------

def focus_report(spark: SparkSession, root: str) -> DataFrame:
    """The 75-line report of the band totals, appended to a fresh report folder."""
    wh = Warehouse(spark, root)
    totals = cut_lineage(fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy))
    report = _report_lines(totals, wh.taxonomy)
    _append_report(report, fresh_dir(spark, "focus-report"))
    return report


def focus_report_console(spark: SparkSession, root: str) -> DataFrame:
    """The band totals in the console layout."""
    wh = Warehouse(spark, root)
    totals = fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy)
    return _report_lines(totals, wh.taxonomy, layout="console")


# -- analytics ------------------------------------------------------------------------------

def _scored(wh: Warehouse, keep=("band", "score"), normalize: bool = False) -> DataFrame:
    return score_reviews(wh.reviews(), wh.index(), wh.taxonomy, keep=keep, normalize=normalize)


def aspect_rollup_all_bands(spark: SparkSession, root: str) -> DataFrame:
    """Band totals plus an all-bands total per aspect, with each aspect's parent."""
    wh = Warehouse(spark, root)
    return rollup_all_bands(_scored(wh, keep=("band",)), wh.taxonomy)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews per score value, with the score's band."""
    return an.score_histogram(Warehouse(spark, root).reviews())


def comment_length_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Per band: reviews and min, max and mean comment length."""
    return an.comment_length_by_band(Warehouse(spark, root).reviews())


def reviewer_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per non-empty reviewer id: reviews per band and mean score."""
    return an.reviewer_band_counts(Warehouse(spark, root).reviews())


def approx_reviewers_per_band(spark: SparkSession, root: str) -> DataFrame:
    """Per band: exact reviews and approximate distinct reviewer ids."""
    return an.approx_reviewers_per_band(Warehouse(spark, root).reviews())


def approx_comment_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per band: approximate p50, p90 and p99 comment length."""
    return an.approx_comment_length_quantiles(Warehouse(spark, root).reviews())


def aspect_mention_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per band and aspect: share of the band's reviews mentioning the aspect."""
    wh = Warehouse(spark, root)
    return an.aspect_mention_rate(_scored(wh, keep=("band",)), wh.taxonomy)


def aspect_band_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per aspect: mention rate per band and the high-over-low lift."""
    wh = Warehouse(spark, root)
    return an.aspect_band_lift(an.aspect_mention_rate(_scored(wh, keep=("band",)), wh.taxonomy))


def aspect_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Per aspect: mean score of reviews mentioning it against the rest."""
    wh = Warehouse(spark, root)
    return an.aspect_mean_score(_scored(wh, keep=("score",)), wh.taxonomy)


def aspect_rank_by_band(spark: SparkSession, root: str) -> DataFrame:
    """The 19 leaves ranked by hits within each band, with their share."""
    wh = Warehouse(spark, root)
    return an.aspect_rank_by_band(fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy), wh.taxonomy)


def reviews_without_aspect(spark: SparkSession, root: str) -> DataFrame:
    """Per band: valid reviews that match no dictionary entry."""
    return an.reviews_without_aspect(_scored(Warehouse(spark, root), keep=("band",)))


def aspect_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per band: pairs of leaves mentioned together, and in how many reviews."""
    wh = Warehouse(spark, root)
    return an.aspect_cooccurrence(wh.reviews(), wh.index(), wh.taxonomy)


def focus_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Aspect hits per individual score value."""
    wh = Warehouse(spark, root)
    sums = score_and_sum(wh.reviews(), wh.index(), wh.taxonomy, ("score",))
    return unpivot_slots(sums, ["score"], wh.taxonomy, extra=["reviews"]).select(
        "score", "aspect_idx", "aspect", "reviews", "hits")


def daily_focus_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Aspect hits per band for each review day."""
    wh = Warehouse(spark, root)
    reviews = wh.reviews().withColumn("review_day", review_day("time"))
    sums = score_and_sum(reviews, wh.index(), wh.taxonomy, ("review_day", "band"))
    return unpivot_slots(sums, ["review_day", "band"], wh.taxonomy, extra=["reviews"]).select(
        "review_day", "band", "aspect_idx", "aspect", "reviews", "hits")


def term_hits_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Per dictionary term and band: entries and reviews containing it."""
    wh = Warehouse(spark, root)
    return an.term_hits_by_band(wh.reviews(), wh.index(), wh.taxonomy).drop("aspect_idx")


def top_terms_by_band(spark: SparkSession, root: str) -> DataFrame:
    """The 20 dictionary terms found in most reviews of each band."""
    wh = Warehouse(spark, root)
    return an.top_terms_by_band(an.term_hits_by_band(wh.reviews(), wh.index(), wh.taxonomy))


def dead_lexicon_terms(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary terms that no valid review contains."""
    wh = Warehouse(spark, root)
    return an.dead_lexicon_terms(wh.reviews(), wh.index(), wh.taxonomy)


def frequent_bigrams_by_band(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent undictionaried CJK bigrams per band."""
    wh = Warehouse(spark, root)
    return an.frequent_bigrams_by_band(wh.reviews(), wh.index())


def late_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews that landed two or more days after they were written."""
    return rv.late_review_lines(Warehouse(spark, root).lines())


def landing_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Valid reviews per landing lag in days, with the cumulative share."""
    return an.landing_lag_histogram(Warehouse(spark, root).reviews())


def file_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, valid, rejected, late and undated reviews."""
    return an.file_ingest_summary(Warehouse(spark, root).lines())


def duplicate_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line values held by two or more lines, with where they first occur."""
    return an.duplicate_review_lines(Warehouse(spark, root).lines())


def sampled_focus_by_band(spark: SparkSession, root: str, rate: float = 0.1, seed: int = 7) -> DataFrame:
    """An estimate of the band totals from a Bernoulli sample of valid reviews."""
    wh = Warehouse(spark, root)
    sample = wh.reviews().select("band", "comment").sample(withReplacement=False, fraction=rate, seed=seed)
    scored = score_reviews(sample, wh.index(), wh.taxonomy, keep=("band",))
    totals = _band_totals(scored, wh.taxonomy)
    return totals.select("band", "aspect_idx", "aspect", (F.col("hits") / F.lit(rate)).alias("hits_est"))


# -- lexicon audits -------------------------------------------------------------------------

def lexicon_check(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the dictionary folder: status and surprises of every file."""
    wh = Warehouse(spark, root)
    return la.lexicon_check(wh.dictionary_lines(), wh.manifest(), wh.taxonomy)


def lexicon_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary entries nested in, or repeated by, another entry."""
    return la.lexicon_overlaps(Warehouse(spark, root).lexicon("current"))


# -- sources, reports and incremental totals -------------------------------------------------

def scan_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw review lines, exactly as landed: file_name, landed_at, line_no, value."""
    return Warehouse(spark, root).lines()


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The band totals rendered as the numbered lines of the file report."""
    wh = Warehouse(spark, root)
    return _report_lines(fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy), wh.taxonomy)


def append_report(spark: SparkSession, root: str) -> DataFrame:
    """Append the report twice to a fresh folder and read back what the folder holds.

    Each run adds one part file; the result has two files of 75 lines each.
    """
    wh = Warehouse(spark, root)
    folder = fresh_dir(spark, "report")
    totals = cut_lineage(fp.focus_by_band(wh.lines(), wh.index(), wh.taxonomy))
    report = _report_lines(totals, wh.taxonomy)
    _append_report(report, folder)
    _append_report(report, folder)
    return spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("part_file"), F.col("value").alias("line")
    )


def incremental_focus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Merge the review files into a persistent totals table, one landing day per batch.

    The second pass finds nothing new and leaves the totals unchanged.
    """
    wh = Warehouse(spark, root)
    state = fresh_dir(spark, "incremental")
    merge_new_files(wh.lines(), wh.index(), wh.taxonomy, state, days_per_batch=30)
    return merge_new_files(wh.lines(), wh.index(), wh.taxonomy, state, days_per_batch=30)


# -- models ------------------------------------------------------------------------------------

def aspect_score_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weights of score on the 19 leaf hits (minimum-norm when collinear)."""
    wh = Warehouse(spark, root)
    return models.aspect_score_regression(_scored(wh, keep=("score",)), wh.taxonomy)


def band_classifier_from_aspects(spark: SparkSession, root: str) -> DataFrame:
    """Held-out reviews with the band a logistic regression on aspect hits predicts."""
    wh = Warehouse(spark, root)
    return models.band_classifier(_scored(wh, keep=("file_name", "line_no", "band")))


def review_aspect_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Typical review profiles: k-means clusters of the aspect vectors, as mean hits per aspect."""
    wh = Warehouse(spark, root)
    return models.review_clusters(_scored(wh, keep=("band",)), wh.taxonomy)


def lexicon_expansion(spark: SparkSession, root: str) -> DataFrame:
    """The leaf dictionaries grown, round by round, by words that co-occur with their terms."""
    wh = Warehouse(spark, root)
    return expand_lexicon(wh.reviews(), wh.index(), wh.taxonomy)


def near_duplicate_comments(spark: SparkSession, root: str) -> DataFrame:
    """Groups of valid reviews with nearly identical comments (MinHash estimate >= 0.8)."""
    return near_duplicate_groups(Warehouse(spark, root).reviews())


def top_reviewers_by_band(spark: SparkSession, root: str) -> DataFrame:
    """The 20 reviewer accounts with most valid reviews in each band, with their share."""
    return an.top_reviewers_by_band(Warehouse(spark, root).reviews())


def reviewer_weighted_focus_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Band totals with every reviewer account weighted equally (de-biases prolific accounts)."""
    wh = Warehouse(spark, root)
    return an.reviewer_weighted_focus(_scored(wh, keep=("band", "id", "file_name", "line_no")), wh.taxonomy)


def monthly_mention_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per review month, band and parent aspect: mention share and its month-on-month change."""
    wh = Warehouse(spark, root)
    reviews = wh.reviews().withColumn("review_day", review_day("time"))
    scored = score_reviews(reviews, wh.index(), wh.taxonomy, keep=("review_day", "band"))
    return an.monthly_mention_trend(scored, wh.taxonomy)


def focus_by_film_band(spark: SparkSession, root: str) -> DataFrame:
    """Aspect hits in all reviews of high, middle and low scored films.

    The lines name no film, so the id that starts each of them stands in for it.
    """
    wh = Warehouse(spark, root)
    return _film_focus(wh.reviews(), wh.index(), wh.taxonomy)


def example_reviews_by_aspect(spark: SparkSession, root: str) -> DataFrame:
    """The five comments of each band that speak most purely about each aspect."""
    wh = Warehouse(spark, root)
    return example_reviews(wh.reviews(), wh.index(), wh.taxonomy)


def aspect_opinion_words(spark: SparkSession, root: str) -> DataFrame:
    """The words that go with each aspect in praise and in complaints."""
    wh = Warehouse(spark, root)
    return _opinion_words(wh.reviews(), wh.index(), wh.taxonomy)


def aspect_surges(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a band mentions an aspect far more often than in the four weeks before."""
    wh = Warehouse(spark, root)
    reviews = wh.reviews().withColumn("review_day", review_day("time"))
    return _surges(score_reviews(reviews, wh.index(), wh.taxonomy, keep=("review_day", "band")), wh.taxonomy)


def merge_review_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each review of the raw lines and the typed feed once, written as a typed table."""
    wh = Warehouse(spark, root)
    return write_merged_reviews(merge_reviews(wh.lines(), wh.records()), fresh_dir(spark, "merged-reviews"))


def repair_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Reviews recovered from rejected lines, written beside the lines that can't be repaired."""
    return repair_lines(rv.rejected_lines(Warehouse(spark, root).lines()), fresh_dir(spark, "repaired-lines"))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """Totals per run of a text report that grew by one run per landing month, with their changes."""
    wh = Warehouse(spark, root)
    folder = fresh_dir(spark, "report-history")
    append_monthly_reports(wh.lines(), wh.index(), wh.taxonomy, folder)
    return read_report_history(spark, folder, wh.taxonomy)

"""Specification SQL (DuckDB dialect) for the warehouse queries of :mod:`aspectra.jobs`.

Each constant states, in plain SQL over the warehouse tables registered as
views under their names, what one query returns.  The test-suite runs them
in DuckDB and compares the Spark results row for row; they are
specifications, not an execution path.
"""

from __future__ import annotations

# -- shared building blocks -------------------------------------------------------------

CLASSIFIED_CTE = r"""
parsed AS (
  SELECT file_name, line_no, landed_at, value, string_split(rtrim(value, ','), ',') AS f
  FROM review_lines),
classified AS (
  SELECT *, CAST(len(f) AS INTEGER) AS n_fields,
    CASE WHEN len(f) <> 4 THEN 'bad_arity'
         WHEN NOT regexp_full_match(f[2], '[0-9]{1,2}') THEN 'bad_score'
         WHEN TRY_CAST(f[2] AS INTEGER) >= 8 THEN 'high'
         WHEN TRY_CAST(f[2] AS INTEGER) <= 3 THEN 'low'
         ELSE 'middle' END AS outcome
  FROM parsed),
reviews AS (
  SELECT file_name, line_no, landed_at, value, f[1] AS id, TRY_CAST(f[2] AS INTEGER) AS score,
         f[3] AS time, f[4] AS comment, outcome AS band
  FROM classified WHERE outcome IN ('high', 'middle', 'low'))"""

RECORDS_CTE = r"""
record_reviews AS (
  SELECT id, score, time, comment,
    CASE WHEN score >= 8 THEN 'high' WHEN score <= 3 THEN 'low' ELSE 'middle' END AS band
  FROM review_records
  WHERE score IS NOT NULL AND score BETWEEN 0 AND 99 AND comment IS NOT NULL AND comment <> '')"""


def lexicon_cte(manifest: str = "current") -> str:
    return rf"""
lexicon AS (
  SELECT m.aspect, t.aspect_idx, d.file_path, CAST(d.line_no AS INTEGER) AS line_no,
    regexp_replace(
      CASE WHEN d.line_no = 1 AND starts_with(d.value, chr(65279)) THEN substr(d.value, 2)
           ELSE d.value END, '\r$', '') AS term
  FROM (SELECT DISTINCT file_path, line_no, value FROM dictionary_lines) d
  JOIN (SELECT DISTINCT aspect, file_path FROM dictionary_manifest
        WHERE manifest = '{manifest}') m USING (file_path)
  JOIN aspect_taxonomy t ON t.aspect = m.aspect)"""


# Leaf-to-target edges: every leaf counts for itself and for its parent.
ROLLUP_CTE = r"""
leaves AS (
  SELECT t.aspect, t.aspect_idx, t.parent FROM aspect_taxonomy t
  WHERE NOT EXISTS (SELECT 1 FROM aspect_taxonomy c WHERE c.parent = t.aspect)),
counts_for AS (
  SELECT aspect AS leaf, aspect AS target FROM leaves
  UNION ALL SELECT aspect, parent FROM leaves WHERE parent IS NOT NULL),
bands(band, ord) AS (VALUES ('high', 0), ('middle', 1), ('low', 2))"""

REVIEW_DAY_SQL = r"""(CASE
  WHEN regexp_full_match(time, 'T[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN
    try_strptime(printf('20%s-%s-%s', regexp_extract(time, 'T([0-9]{2})-([0-9]{1,2})-([0-9]{1,2})', 1),
      regexp_extract(time, 'T([0-9]{2})-([0-9]{1,2})-([0-9]{1,2})', 2),
      regexp_extract(time, 'T([0-9]{2})-([0-9]{1,2})-([0-9]{1,2})', 3)), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(time, '[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}') THEN
    try_strptime('20' || time, '%Y/%m/%d')::DATE
  WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
    try_strptime(time, '%Y-%m-%d')::DATE
END)"""

LANDING_DAY_SQL = r"""TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _band_totals(source: str, manifest: str = "current", reviews_cte: str = CLASSIFIED_CTE) -> str:
    """72 zero-filled band totals of the reviews in CTE ``source`` (band, comment)."""
    return _with(reviews_cte, lexicon_cte(manifest), ROLLUP_CTE) + f""",
leaf_hits AS (
  SELECT r.band, l.aspect, count(*) AS hits
  FROM {source} r JOIN lexicon l ON contains(r.comment, l.term) GROUP BY 1, 2),
rolled AS (
  SELECT h.band, c.target AS aspect, h.hits FROM leaf_hits h JOIN counts_for c ON c.leaf = h.aspect)
SELECT b.band, t.aspect_idx, t.aspect, CAST(coalesce(sum(r.hits), 0) AS BIGINT) AS hits
FROM bands b CROSS JOIN aspect_taxonomy t
LEFT JOIN rolled r ON r.band = b.band AND r.aspect = t.aspect
GROUP BY b.band, t.aspect_idx, t.aspect"""


# -- validation and routing ---------------------------------------------------------------

INGEST_REVIEW_LINES_SQL = _with(CLASSIFIED_CTE) + """
SELECT file_name, line_no, id, score, time, comment, band FROM reviews"""

REJECTED_REVIEW_LINES_SQL = _with(CLASSIFIED_CTE) + """
SELECT file_name, line_no, value, n_fields, outcome AS reason
FROM classified WHERE outcome IN ('bad_arity', 'bad_score')"""

BAND_COMMENTS_SQL = _with(CLASSIFIED_CTE) + """
SELECT file_name, line_no, band, comment FROM reviews"""

VALIDATION_SUMMARY_SQL = _with(CLASSIFIED_CTE) + """
SELECT o.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS lines,
       CASE WHEN t.total > 0 THEN coalesce(c.n, 0) / t.total END AS share
FROM (VALUES ('high'), ('middle'), ('low'), ('bad_arity'), ('bad_score')) o(outcome)
LEFT JOIN (SELECT outcome, count(*) AS n FROM classified GROUP BY 1) c USING (outcome)
CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS total FROM review_lines) t"""

RECORDS_VALIDATION_SQL = """
SELECT id, score, time, comment,
  CASE WHEN score IS NULL THEN 'null_score'
       WHEN score < 0 OR score > 99 THEN 'score_out_of_range'
       WHEN comment IS NULL THEN 'null_comment'
       ELSE 'empty_comment' END AS reason
FROM review_records
WHERE score IS NULL OR score < 0 OR score > 99 OR comment IS NULL OR comment = ''"""

LATE_REVIEW_LINES_SQL = _with(CLASSIFIED_CTE) + f""",
days AS (SELECT file_name, line_no, {REVIEW_DAY_SQL} AS review_day, {LANDING_DAY_SQL} AS landing_day
         FROM reviews)
SELECT file_name, line_no, review_day, landing_day,
       CAST(date_diff('day', review_day, landing_day) AS INTEGER) AS days_late
FROM days WHERE date_diff('day', review_day, landing_day) >= 2"""

SCORE_HISTOGRAM_SQL = _with(CLASSIFIED_CTE) + """
SELECT score, CASE WHEN score >= 8 THEN 'high' WHEN score <= 3 THEN 'low' ELSE 'middle' END AS band,
       CAST(count(*) AS BIGINT) AS reviews
FROM reviews GROUP BY score"""

COMMENT_LENGTH_BY_BAND_SQL = _with(CLASSIFIED_CTE) + """
SELECT b.band, CAST(count(r.comment) AS BIGINT) AS reviews,
       CAST(min(length(r.comment)) AS INTEGER) AS min_len,
       CAST(max(length(r.comment)) AS INTEGER) AS max_len,
       avg(length(r.comment)) AS avg_len
FROM (VALUES ('high'), ('middle'), ('low')) b(band) LEFT JOIN reviews r USING (band)
GROUP BY b.band"""

REVIEWER_BAND_COUNTS_SQL = _with(CLASSIFIED_CTE) + """
SELECT id, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE band = 'high') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE band = 'middle') AS BIGINT) AS middle,
       CAST(count(*) FILTER (WHERE band = 'low') AS BIGINT) AS low,
       avg(score) AS mean_score
FROM reviews WHERE id <> '' GROUP BY id"""

LANDING_LAG_HISTOGRAM_SQL = _with(CLASSIFIED_CTE) + f""",
lags AS (SELECT CAST(date_diff('day', {REVIEW_DAY_SQL}, {LANDING_DAY_SQL}) AS INTEGER) AS lag_days
         FROM reviews),
counted AS (SELECT lag_days, CAST(count(*) AS BIGINT) AS reviews FROM lags
            WHERE lag_days IS NOT NULL GROUP BY 1)
SELECT lag_days, reviews,
       sum(reviews) OVER (ORDER BY lag_days) / sum(reviews) OVER () AS cumulative_share
FROM counted"""

FILE_INGEST_SUMMARY_SQL = _with(CLASSIFIED_CTE) + f""",
marked AS (
  SELECT file_name, outcome, {LANDING_DAY_SQL} AS landing_day,
    CASE WHEN outcome IN ('high', 'middle', 'low') THEN
      (CASE
        WHEN regexp_full_match(f[3], 'T[0-9]{{2}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN
          try_strptime(printf('20%s-%s-%s',
            regexp_extract(f[3], 'T([0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})', 1),
            regexp_extract(f[3], 'T([0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})', 2),
            regexp_extract(f[3], 'T([0-9]{{2}})-([0-9]{{1,2}})-([0-9]{{1,2}})', 3)), '%Y-%m-%d')::DATE
        WHEN regexp_full_match(f[3], '[0-9]{{2}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN
          try_strptime('20' || f[3], '%Y/%m/%d')::DATE
        WHEN regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN
          try_strptime(f[3], '%Y-%m-%d')::DATE
      END) END AS review_day
  FROM classified)
SELECT file_name, any_value(landing_day) AS landing_day, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE outcome IN ('high', 'middle', 'low')) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE outcome = 'bad_arity') AS BIGINT) AS bad_arity,
  CAST(count(*) FILTER (WHERE outcome = 'bad_score') AS BIGINT) AS bad_score,
  CAST(count(*) FILTER (WHERE outcome IN ('high', 'middle', 'low')
       AND date_diff('day', review_day, landing_day) >= 2) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE outcome IN ('high', 'middle', 'low') AND review_day IS NULL) AS BIGINT)
    AS undated
FROM marked GROUP BY file_name"""

DUPLICATE_REVIEW_LINES_SQL = """
WITH grouped AS (
  SELECT value, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
         min({'f': file_name, 'l': line_no}) AS first
  FROM review_lines WHERE value <> '' GROUP BY value HAVING count(*) >= 2),
split AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM grouped)
SELECT value, copies, files, first.f AS first_file, first.l AS first_line,
       (len(f) = 4 AND regexp_full_match(f[2], '[0-9]{1,2}')) AS valid
FROM split"""


# -- lexicon --------------------------------------------------------------------------------

LOAD_LEXICON_SQL = _with(lexicon_cte("current")) + """
SELECT aspect, aspect_idx, file_path, line_no, term FROM lexicon"""

LEXICON_OVERLAPS_SQL = _with(lexicon_cte("current")) + """,
pairs AS (SELECT DISTINCT aspect, term FROM lexicon WHERE term <> '')
SELECT a.aspect AS aspect_a, a.term AS term_a, b.aspect AS aspect_b, b.term AS term_b,
       CASE WHEN a.term = b.term THEN 'same_term' ELSE 'nested' END AS kind
FROM pairs a JOIN pairs b ON contains(b.term, a.term)
WHERE NOT (a.aspect = b.aspect AND a.term = b.term)"""


# -- matching and per-review scores ---------------------------------------------------------

MATCH_CTE = r"""
matches AS (
  SELECT r.file_name, r.line_no, r.band, l.aspect, l.aspect_idx, l.file_path AS dict_file,
         l.line_no AS dict_line, l.term
  FROM reviews r JOIN lexicon l ON contains(r.comment, l.term))"""

MATCH_TERMS_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE) + """
SELECT file_name, line_no, band, aspect, dict_file, dict_line, term FROM matches"""

LEAF_ASPECT_SCORES_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE) + """
SELECT file_name, line_no, band, aspect_idx, aspect, CAST(count(*) AS BIGINT) AS hits
FROM matches GROUP BY file_name, line_no, band, aspect_idx, aspect"""

PARENT_ASPECT_SCORES_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE) + """
SELECT m.file_name, m.line_no, m.band, p.aspect_idx, p.aspect, CAST(count(*) AS BIGINT) AS hits
FROM matches m JOIN aspect_taxonomy c ON c.aspect = m.aspect
JOIN aspect_taxonomy p ON p.aspect = c.parent
GROUP BY m.file_name, m.line_no, m.band, p.aspect_idx, p.aspect"""

# One row per review and aspect with its hit count (zeros included).
REVIEW_SLOTS_CTE = r"""
rolled AS (
  SELECT m.file_name, m.line_no, c.target AS aspect, count(*) AS hits
  FROM matches m JOIN counts_for c ON c.leaf = m.aspect GROUP BY 1, 2, 3),
slots AS (
  SELECT r.file_name, r.line_no, r.band, r.score, t.aspect_idx, t.aspect,
         coalesce(x.hits, 0) AS hits
  FROM reviews r CROSS JOIN aspect_taxonomy t
  LEFT JOIN rolled x ON x.file_name = r.file_name AND x.line_no = r.line_no AND x.aspect = t.aspect)"""

_SLOTS = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE, ROLLUP_CTE, REVIEW_SLOTS_CTE)

REVIEW_ASPECT_VECTOR_SQL = _SLOTS + """
SELECT file_name, line_no, band, score, list(CAST(hits AS BIGINT) ORDER BY aspect_idx) AS hits
FROM slots GROUP BY file_name, line_no, band, score"""


# -- band totals ------------------------------------------------------------------------------

FOCUS_BY_BAND_SQL = _band_totals("reviews")
BAND_ASPECT_TOTALS_SQL = FOCUS_BY_BAND_SQL
FOCUS_BY_BAND_LEGACY_SQL = _band_totals("reviews", manifest="legacy")
FOCUS_BY_BAND_RECORDS_SQL = _band_totals("record_reviews", reviews_cte=RECORDS_CTE)
FOCUS_BY_BAND_ALL_SOURCES_SQL = _band_totals(
    "both_sources", reviews_cte=CLASSIFIED_CTE + "," + RECORDS_CTE + """,
both_sources AS (SELECT band, comment FROM reviews UNION ALL SELECT band, comment FROM record_reviews)""")
FOCUS_BY_BAND_DEDUP_SQL = _band_totals(
    "distinct_reviews", reviews_cte=CLASSIFIED_CTE + """,
distinct_reviews AS (SELECT DISTINCT value, band, comment FROM reviews)""")

ASPECT_ROLLUP_ALL_BANDS_SQL = f"""
WITH banded AS ({FOCUS_BY_BAND_SQL})
SELECT b.band, b.aspect_idx, b.aspect, t.parent, b.hits FROM banded b
JOIN aspect_taxonomy t USING (aspect_idx)
UNION ALL
SELECT 'all', b.aspect_idx, b.aspect, t.parent, CAST(sum(b.hits) AS BIGINT) FROM banded b
JOIN aspect_taxonomy t USING (aspect_idx) GROUP BY b.aspect_idx, b.aspect, t.parent"""

FOCUS_BY_SCORE_SQL = _SLOTS + """
SELECT score, aspect_idx, aspect, CAST(count(*) AS BIGINT) AS reviews, CAST(sum(hits) AS BIGINT) AS hits
FROM slots GROUP BY score, aspect_idx, aspect"""

DAILY_FOCUS_BY_BAND_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE, ROLLUP_CTE,
                                REVIEW_SLOTS_CTE) + f""",
dated AS (SELECT r.file_name, r.line_no, {REVIEW_DAY_SQL} AS review_day FROM reviews r)
SELECT d.review_day, s.band, s.aspect_idx, s.aspect, CAST(count(*) AS BIGINT) AS reviews,
       CAST(sum(s.hits) AS BIGINT) AS hits
FROM slots s JOIN dated d USING (file_name, line_no)
GROUP BY d.review_day, s.band, s.aspect_idx, s.aspect"""

REPORT_LINES_SQL = f"""
WITH totals AS ({FOCUS_BY_BAND_SQL}),
ordered AS (SELECT *, CASE band WHEN 'high' THEN 0 WHEN 'middle' THEN 1 ELSE 2 END AS ord FROM totals),
width AS (SELECT count(*) + 1 AS w FROM aspect_taxonomy)
SELECT CAST(o.ord * w.w + 1 AS INTEGER) AS line_no,
       CASE o.band WHEN 'high' THEN 'high score movie' WHEN 'middle' THEN 'middle score movie'
                   ELSE '-low score movie' END AS line
FROM (SELECT DISTINCT band, ord FROM ordered) o CROSS JOIN width w
UNION ALL
SELECT CAST(o.ord * w.w + o.aspect_idx + 2 AS INTEGER),
       t.label || CASE o.band WHEN 'high' THEN '    ' WHEN 'middle' THEN '   ' ELSE '' END
               || CAST(o.hits AS VARCHAR)
FROM ordered o JOIN aspect_taxonomy t USING (aspect_idx) CROSS JOIN width w"""

FOCUS_REPORT_SQL = REPORT_LINES_SQL


# -- aspect statistics ---------------------------------------------------------------------------

ASPECT_MENTION_RATE_SQL = _SLOTS + """,
per_band AS (SELECT band, count(DISTINCT (file_name, line_no)) AS n FROM reviews GROUP BY band),
mentions AS (SELECT band, aspect_idx, count(*) FILTER (WHERE hits > 0) AS m FROM slots
             GROUP BY band, aspect_idx)
SELECT b.band, t.aspect_idx, t.aspect, CAST(coalesce(x.m, 0) AS BIGINT) AS reviews,
       CAST(coalesce(p.n, 0) AS BIGINT) AS band_reviews,
       CASE WHEN coalesce(p.n, 0) > 0 THEN coalesce(x.m, 0) / p.n END AS rate
FROM bands b CROSS JOIN aspect_taxonomy t
LEFT JOIN per_band p ON p.band = b.band
LEFT JOIN mentions x ON x.band = b.band AND x.aspect_idx = t.aspect_idx"""

ASPECT_BAND_LIFT_SQL = f"""
WITH rates AS ({ASPECT_MENTION_RATE_SQL}),
wide AS (SELECT aspect_idx, aspect,
  max(rate) FILTER (WHERE band = 'high') AS rate_high,
  max(rate) FILTER (WHERE band = 'middle') AS rate_middle,
  max(rate) FILTER (WHERE band = 'low') AS rate_low FROM rates GROUP BY aspect_idx, aspect)
SELECT *, CASE WHEN rate_low <> 0 THEN rate_high / rate_low END AS lift FROM wide"""

ASPECT_MEAN_SCORE_SQL = _SLOTS + """
SELECT aspect_idx, aspect,
  CAST(count(*) FILTER (WHERE hits > 0) AS BIGINT) AS reviews_with,
  avg(score) FILTER (WHERE hits > 0) AS mean_with,
  CAST(count(*) FILTER (WHERE hits = 0) AS BIGINT) AS reviews_without,
  avg(score) FILTER (WHERE hits = 0) AS mean_without,
  avg(score) FILTER (WHERE hits > 0) - avg(score) FILTER (WHERE hits = 0) AS diff
FROM slots GROUP BY aspect_idx, aspect"""

ASPECT_RANK_BY_BAND_SQL = f"""
WITH totals AS ({FOCUS_BY_BAND_SQL}),
leaf_rows AS (SELECT * FROM totals WHERE aspect_idx IN (
  SELECT t.aspect_idx FROM aspect_taxonomy t
  WHERE NOT EXISTS (SELECT 1 FROM aspect_taxonomy c WHERE c.parent = t.aspect)))
SELECT band, aspect_idx, aspect, hits,
  CAST(rank() OVER (PARTITION BY band ORDER BY hits DESC) AS INTEGER) AS rank,
  CASE WHEN sum(hits) OVER (PARTITION BY band) > 0
       THEN hits / sum(hits) OVER (PARTITION BY band) END AS share
FROM leaf_rows"""

REVIEWS_WITHOUT_ASPECT_SQL = _SLOTS + """,
per_review AS (SELECT file_name, line_no, band, max(hits) AS top FROM slots
               GROUP BY file_name, line_no, band)
SELECT b.band, CAST(count(p.band) AS BIGINT) AS band_reviews,
       CAST(count(*) FILTER (WHERE p.top = 0) AS BIGINT) AS unmatched,
       CASE WHEN count(p.band) > 0 THEN count(*) FILTER (WHERE p.top = 0) / count(p.band) END AS share
FROM bands b LEFT JOIN per_review p USING (band) GROUP BY b.band"""

ASPECT_COOCCURRENCE_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE) + """,
hit AS (SELECT DISTINCT file_name, line_no, band, aspect, aspect_idx FROM matches)
SELECT a.band, a.aspect AS aspect_a, b.aspect AS aspect_b, CAST(count(*) AS BIGINT) AS reviews
FROM hit a JOIN hit b ON a.file_name = b.file_name AND a.line_no = b.line_no
  AND a.aspect_idx < b.aspect_idx
GROUP BY a.band, a.aspect, b.aspect"""


# -- per-term statistics -------------------------------------------------------------------------

TERM_HITS_BY_BAND_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), ROLLUP_CTE) + """,
pairs AS (SELECT aspect, term, min(aspect_idx) AS aspect_idx, count(*) AS entries
          FROM lexicon GROUP BY aspect, term),
found AS (SELECT p.aspect, p.term, r.band, count(*) AS n
          FROM pairs p JOIN reviews r ON contains(r.comment, p.term) GROUP BY 1, 2, 3)
SELECT p.aspect, p.term, b.band, CAST(p.entries AS BIGINT) AS entries,
       CAST(coalesce(f.n, 0) AS BIGINT) AS reviews
FROM pairs p CROSS JOIN bands b
LEFT JOIN found f ON f.aspect = p.aspect AND f.term = p.term AND f.band = b.band"""

TOP_TERMS_BY_BAND_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), ROLLUP_CTE) + """,
pairs AS (SELECT aspect, term, min(aspect_idx) AS aspect_idx FROM lexicon GROUP BY aspect, term),
found AS (SELECT p.aspect, p.term, p.aspect_idx, r.band, count(*) AS n
          FROM pairs p JOIN reviews r ON contains(r.comment, p.term) GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY band ORDER BY n DESC, aspect_idx, term) AS pos
           FROM found)
SELECT band, CAST(pos AS INTEGER) AS pos, aspect, term, CAST(n AS BIGINT) AS reviews
FROM ranked WHERE pos <= 20"""

DEAD_LEXICON_TERMS_SQL = _with(CLASSIFIED_CTE, lexicon_cte()) + """,
pairs AS (SELECT aspect, term, count(*) AS entries, min(line_no) AS first_line
          FROM lexicon WHERE term <> '' GROUP BY aspect, term)
SELECT aspect, term, CAST(entries AS BIGINT) AS entries, CAST(first_line AS INTEGER) AS first_line
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE contains(r.comment, p.term))"""


FREQUENT_BIGRAMS_BY_BAND_SQL = _with(CLASSIFIED_CTE, lexicon_cte()) + r""",
positions AS (SELECT file_name, line_no, band, comment, unnest(range(1, length(comment))) AS i
              FROM reviews),
grams AS (SELECT DISTINCT file_name, line_no, band, substr(comment, i, 2) AS bigram FROM positions
          WHERE regexp_full_match(substr(comment, i, 2), '[\x{4e00}-\x{9fff}]{2}')),
counted AS (SELECT band, bigram, count(*) AS n FROM grams
            WHERE bigram NOT IN (SELECT term FROM lexicon) GROUP BY band, bigram),
ranked AS (SELECT *, row_number() OVER (PARTITION BY band ORDER BY n DESC, bigram) AS pos
           FROM counted)
SELECT band, CAST(pos AS INTEGER) AS pos, bigram, CAST(n AS BIGINT) AS reviews
FROM ranked WHERE pos <= 50"""


TOP_REVIEWERS_BY_BAND_SQL = _with(CLASSIFIED_CTE) + """,
sizes AS (SELECT band, count(*) AS n FROM reviews GROUP BY band),
per_id AS (SELECT band, id, count(*) AS c FROM reviews WHERE id <> '' GROUP BY band, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY band ORDER BY c DESC, id) AS pos FROM per_id)
SELECT r.band, CAST(r.pos AS INTEGER) AS pos, r.id, CAST(r.c AS BIGINT) AS reviews, r.c / s.n AS share
FROM ranked r JOIN sizes s USING (band) WHERE r.pos <= 20"""

REVIEWER_WEIGHTED_FOCUS_BY_BAND_SQL = _SLOTS + """,
accounts AS (SELECT file_name, line_no,
               CASE WHEN id <> '' THEN id ELSE chr(0) || file_name || '#' || CAST(line_no AS VARCHAR) END
                 AS account FROM reviews),
per_account AS (SELECT s.band, a.account, s.aspect_idx, s.aspect, sum(s.hits) AS h, count(*) AS n
                FROM slots s JOIN accounts a USING (file_name, line_no)
                GROUP BY s.band, a.account, s.aspect_idx, s.aspect),
per_band AS (SELECT band, aspect_idx, sum(h / n) AS w, count(*) AS accounts FROM per_account
             GROUP BY band, aspect_idx)
SELECT b.band, CAST(coalesce(p.accounts, 0) AS BIGINT) AS accounts, t.aspect_idx, t.aspect,
       coalesce(p.w, 0.0) AS weighted_hits
FROM bands b CROSS JOIN aspect_taxonomy t
LEFT JOIN per_band p ON p.band = b.band AND p.aspect_idx = t.aspect_idx"""


SCAN_REVIEW_LINES_SQL = "SELECT file_name, landed_at, line_no, value FROM review_lines"

ASPECT_TAXONOMY_SQL = "SELECT aspect_idx, aspect, label, parent FROM aspect_taxonomy"

SPLIT_FIELDS_SQL = _with(CLASSIFIED_CTE) + """
SELECT file_name, line_no, f AS fields, n_fields FROM classified"""

FILTER_VALID_REVIEWS_SQL = _with(CLASSIFIED_CTE) + """
SELECT file_name, line_no, value FROM reviews"""

PROJECT_SCORE_COMMENT_SQL = _with(CLASSIFIED_CTE) + """
SELECT file_name, line_no, score, comment FROM reviews"""

FILTER_HIGH_BAND_SQL = PROJECT_SCORE_COMMENT_SQL + " WHERE score >= 8"
FILTER_MIDDLE_BAND_SQL = PROJECT_SCORE_COMMENT_SQL + " WHERE score BETWEEN 4 AND 7"
FILTER_LOW_BAND_SQL = PROJECT_SCORE_COMMENT_SQL + " WHERE score <= 3"


MONTHLY_MENTION_TREND_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), MATCH_CTE, ROLLUP_CTE,
                                  REVIEW_SLOTS_CTE) + f""",
dated AS (SELECT file_name, line_no, date_trunc('month', {REVIEW_DAY_SQL}) AS month FROM reviews),
parents AS (SELECT DISTINCT p.aspect_idx, p.aspect FROM aspect_taxonomy p
            JOIN aspect_taxonomy c ON c.parent = p.aspect),
counted AS (
  SELECT d.month, s.band, s.aspect_idx, s.aspect, count(*) AS reviews,
         count(*) FILTER (WHERE s.hits > 0) AS mentions
  FROM slots s JOIN dated d USING (file_name, line_no)
  WHERE d.month IS NOT NULL AND s.aspect_idx IN (SELECT aspect_idx FROM parents)
  GROUP BY d.month, s.band, s.aspect_idx, s.aspect)
SELECT CAST(month AS DATE) AS month, band, aspect_idx, aspect, CAST(reviews AS BIGINT) AS reviews,
       CAST(mentions AS BIGINT) AS mentions, mentions / reviews AS share,
       mentions / reviews - lag(mentions / reviews) OVER (PARTITION BY band, aspect_idx ORDER BY month)
         AS change
FROM counted"""


# -- films, examples, opinions, surges ---------------------------------------------------------

FILMS_CTE = """
films AS (
  SELECT id, CASE WHEN sum(score) >= 8 * count(*) THEN 'high' WHEN sum(score) <= 3 * count(*) THEN 'low'
                  ELSE 'middle' END AS band, count(*) AS n
  FROM reviews WHERE id <> '' GROUP BY id)"""

FOCUS_BY_FILM_BAND_SQL = "WITH totals AS (" + _band_totals(
    "film_reviews", reviews_cte=CLASSIFIED_CTE + "," + FILMS_CTE + """,
film_reviews AS (SELECT f.band, r.comment FROM reviews r JOIN films f USING (id))""") + ")," + CLASSIFIED_CTE + (
    "," + FILMS_CTE) + """,
sizes AS (SELECT band, count(*) AS films, sum(n) AS reviews FROM films GROUP BY band)
SELECT band, aspect_idx, aspect, CAST(coalesce(films, 0) AS BIGINT) AS films,
       CAST(coalesce(reviews, 0) AS BIGINT) AS reviews, hits
FROM totals LEFT JOIN sizes USING (band)"""

EXAMPLE_REVIEWS_BY_ASPECT_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), ROLLUP_CTE) + """,
comments AS (SELECT band, comment, count(*) AS reviews FROM reviews GROUP BY band, comment),
leaf_hits AS (SELECT c.band, c.comment, l.aspect, count(*) AS hits
              FROM comments c JOIN lexicon l ON contains(c.comment, l.term) GROUP BY 1, 2, 3),
whole AS (SELECT band, comment, sum(hits) AS total FROM leaf_hits GROUP BY 1, 2),
rolled AS (SELECT h.band, h.comment, c.target AS aspect, sum(h.hits) AS hits
           FROM leaf_hits h JOIN counts_for c ON c.leaf = h.aspect GROUP BY 1, 2, 3),
ranked AS (SELECT r.band, r.aspect, r.comment, r.hits, r.hits / w.total AS focus,
             row_number() OVER (PARTITION BY r.band, r.aspect
               ORDER BY r.hits / w.total DESC, r.hits DESC, length(r.comment), r.comment) AS pos
           FROM rolled r JOIN whole w USING (band, comment))
SELECT r.band, t.aspect_idx, r.aspect, CAST(r.pos AS INTEGER) AS pos, r.comment, CAST(r.hits AS BIGINT) AS hits,
       r.focus, CAST(c.reviews AS BIGINT) AS reviews
FROM ranked r JOIN comments c USING (band, comment) JOIN aspect_taxonomy t ON t.aspect = r.aspect
WHERE r.pos <= 5"""

ASPECT_OPINION_WORDS_SQL = _with(CLASSIFIED_CTE, lexicon_cte()) + r""",
clauses AS (
  SELECT row_number() OVER () AS review, band, unnest(regexp_split_to_array(comment,
    '[，。！？；…~!?;\x{9}-\x{d} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'
  )) AS clause
  FROM reviews WHERE band IN ('high', 'low')),
texts AS (SELECT DISTINCT clause FROM clauses),
about AS (SELECT DISTINCT t.clause, l.aspect FROM texts t JOIN lexicon l ON l.term <> '' AND contains(t.clause, l.term)),
positions AS (SELECT clause, unnest(range(1, length(clause))) AS i FROM texts),
pairs AS (SELECT DISTINCT clause, substr(clause, i, 2) AS word FROM positions
          WHERE regexp_full_match(substr(clause, i, 2), '[\x{4e00}-\x{9fff}]{2}')),
sizes AS (SELECT a.aspect, count(DISTINCT c.review) FILTER (WHERE c.band = 'high') AS all_high,
                 count(DISTINCT c.review) FILTER (WHERE c.band = 'low') AS all_low
          FROM clauses c JOIN about a USING (clause) GROUP BY a.aspect),
counted AS (SELECT a.aspect, p.word, count(DISTINCT c.review) FILTER (WHERE c.band = 'high') AS high,
                   count(DISTINCT c.review) FILTER (WHERE c.band = 'low') AS low
            FROM clauses c JOIN about a USING (clause) JOIN pairs p USING (clause) GROUP BY a.aspect, p.word),
leaning AS (SELECT c.*, CASE WHEN s.all_high > 0 THEN c.high / s.all_high ELSE 0 END
                        - CASE WHEN s.all_low > 0 THEN c.low / s.all_low ELSE 0 END AS lean,
                   c.high * greatest(s.all_low, 1) - c.low * greatest(s.all_high, 1) AS exact
            FROM counted c JOIN sizes s USING (aspect)
            WHERE NOT EXISTS (SELECT 1 FROM lexicon l WHERE l.aspect = c.aspect AND contains(l.term, c.word))),
ranked AS (SELECT *, CASE WHEN exact > 0 THEN 'praise' ELSE 'complaint' END AS side,
                  row_number() OVER (PARTITION BY aspect, exact > 0 ORDER BY abs(exact) DESC, word) AS pos
           FROM leaning WHERE exact <> 0)
SELECT aspect, side, CAST(pos AS INTEGER) AS pos, word, CAST(high AS BIGINT) AS high, CAST(low AS BIGINT) AS low, lean
FROM ranked WHERE pos <= 20"""

ASPECT_SURGES_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), ROLLUP_CTE) + f""",
dated AS (SELECT row_number() OVER () AS review, band, comment, {REVIEW_DAY_SQL} AS day FROM reviews),
sizes AS (SELECT band, day, count(*) AS n FROM dated WHERE day IS NOT NULL GROUP BY band, day),
hit AS (SELECT DISTINCT d.review, d.band, d.day, c.target AS aspect
        FROM dated d JOIN lexicon l ON contains(d.comment, l.term) JOIN counts_for c ON c.leaf = l.aspect),
mentions AS (SELECT band, day, aspect, count(*) AS x FROM hit GROUP BY 1, 2, 3),
daily AS (SELECT s.band, s.day, t.aspect_idx, t.aspect, s.n::HUGEINT AS n, coalesce(m.x, 0)::HUGEINT AS x
          FROM sizes s CROSS JOIN aspect_taxonomy t
          LEFT JOIN mentions m ON m.band = s.band AND m.day = s.day AND m.aspect = t.aspect),
compared AS (SELECT a.band, a.day, a.aspect_idx, a.aspect, a.n, a.x, sum(b.n)::HUGEINT AS bn, sum(b.x)::HUGEINT AS bx
             FROM daily a JOIN daily b ON b.band = a.band AND b.aspect = a.aspect
               AND b.day BETWEEN a.day - 28 AND a.day - 1
             GROUP BY ALL),
surging AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY band, aspect ORDER BY day) AS INTEGER) AS run
            FROM compared
            WHERE x >= 5 AND bn > 0 AND x * bn > bx * n
              AND (x * bn - bx * n) * (x * bn - bx * n) * (n + bn) >= 9 * n * bn * (x + bx) * (n + bn - x - bx))
SELECT band, aspect_idx, aspect, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS reviews,
       CAST(sum(x) AS BIGINT) AS mentions, arg_min(bx / bn, day) AS usual_rate
FROM surging GROUP BY band, aspect_idx, aspect, run"""


# -- merged sources, repaired lines, report history ------------------------------------------------

MERGE_REVIEW_SOURCES_SQL = _with(CLASSIFIED_CTE, RECORDS_CTE) + f""",
both_sources AS (
  SELECT id, score, time, comment, band, 1 AS line, 0 AS record FROM reviews
  UNION ALL SELECT coalesce(id, ''), score, time, comment, band, 0, 1 FROM record_reviews)
SELECT id, score, {REVIEW_DAY_SQL} AS review_day, comment, band, CAST(sum(line) AS BIGINT) AS line_copies,
       CAST(sum(record) AS BIGINT) AS record_copies
FROM both_sources GROUP BY ALL"""

REPAIR_REJECTED_LINES_SQL = _with(CLASSIFIED_CTE) + r""",
separated AS (SELECT file_name, line_no, rtrim(value, ',') AS line, regexp_extract(rtrim(value, ','), '[,:]') AS sep
              FROM classified WHERE outcome IN ('bad_arity', 'bad_score')),
fields AS (SELECT *, string_split(line, sep) AS f FROM separated WHERE sep <> ''),
mended AS (SELECT file_name, line_no, f[1] AS id, f[3] AS time, substr(line, length(f[1]) + length(f[2]) + length(f[3]) + 4) AS comment,
             regexp_replace(translate(trim(f[2], ' '), '０１２３４５６７８９', '0123456789'), '\.0$', '') AS score
           FROM fields WHERE len(f) >= 4)
SELECT file_name, line_no, id, CAST(score AS INTEGER) AS score, time, comment,
       CASE WHEN CAST(score AS INTEGER) >= 8 THEN 'high' WHEN CAST(score AS INTEGER) <= 3 THEN 'low'
            ELSE 'middle' END AS band
FROM mended WHERE regexp_full_match(score, '[0-9]{1,2}') AND comment <> ''"""

REPORT_HISTORY_SQL = _with(CLASSIFIED_CTE, lexicon_cte(), ROLLUP_CTE) + f""",
months AS (SELECT month, row_number() OVER (ORDER BY month) AS run
           FROM (SELECT DISTINCT date_trunc('month', {LANDING_DAY_SQL}) AS month FROM review_lines)
           WHERE month IS NOT NULL),
leaf_hits AS (SELECT date_trunc('month', {LANDING_DAY_SQL.replace('file_name', 'r.file_name')}) AS month, r.band,
                     l.aspect, count(*) AS hits
              FROM reviews r JOIN lexicon l ON contains(r.comment, l.term) GROUP BY 1, 2, 3),
rolled AS (SELECT h.month, h.band, c.target AS aspect, sum(h.hits) AS hits
           FROM leaf_hits h JOIN counts_for c ON c.leaf = h.aspect GROUP BY 1, 2, 3),
filled AS (SELECT m.run, b.band, t.aspect_idx, t.aspect, CAST(coalesce(r.hits, 0) AS BIGINT) AS hits
           FROM months m CROSS JOIN bands b CROSS JOIN aspect_taxonomy t
           LEFT JOIN rolled r ON r.month = m.month AND r.band = b.band AND r.aspect = t.aspect)
SELECT CAST(run AS INTEGER) AS run, band, aspect_idx, aspect, hits,
       hits - lag(hits) OVER (PARTITION BY band, aspect_idx ORDER BY run) AS change
FROM filled"""


def oracle_queries() -> dict[str, str]:
    """Query name -> specification SQL, for every query that has one."""
    return {
        "scan_review_lines": SCAN_REVIEW_LINES_SQL,
        "aspect_taxonomy": ASPECT_TAXONOMY_SQL,
        "split_fields": SPLIT_FIELDS_SQL,
        "filter_valid_reviews": FILTER_VALID_REVIEWS_SQL,
        "project_score_comment": PROJECT_SCORE_COMMENT_SQL,
        "filter_high_band": FILTER_HIGH_BAND_SQL,
        "filter_middle_band": FILTER_MIDDLE_BAND_SQL,
        "filter_low_band": FILTER_LOW_BAND_SQL,
        "ingest_review_lines": INGEST_REVIEW_LINES_SQL,
        "rejected_review_lines": REJECTED_REVIEW_LINES_SQL,
        "band_comments": BAND_COMMENTS_SQL,
        "validation_summary": VALIDATION_SUMMARY_SQL,
        "records_validation": RECORDS_VALIDATION_SQL,
        "late_review_lines": LATE_REVIEW_LINES_SQL,
        "score_histogram": SCORE_HISTOGRAM_SQL,
        "comment_length_by_band": COMMENT_LENGTH_BY_BAND_SQL,
        "reviewer_band_counts": REVIEWER_BAND_COUNTS_SQL,
        "landing_lag_histogram": LANDING_LAG_HISTOGRAM_SQL,
        "file_ingest_summary": FILE_INGEST_SUMMARY_SQL,
        "duplicate_review_lines": DUPLICATE_REVIEW_LINES_SQL,
        "load_lexicon": LOAD_LEXICON_SQL,
        "lexicon_overlaps": LEXICON_OVERLAPS_SQL,
        "match_terms": MATCH_TERMS_SQL,
        "leaf_aspect_scores": LEAF_ASPECT_SCORES_SQL,
        "parent_aspect_scores": PARENT_ASPECT_SCORES_SQL,
        "review_aspect_vector": REVIEW_ASPECT_VECTOR_SQL,
        "focus_by_band": FOCUS_BY_BAND_SQL,
        "band_aspect_totals": BAND_ASPECT_TOTALS_SQL,
        "focus_by_band_legacy": FOCUS_BY_BAND_LEGACY_SQL,
        "focus_by_band_records": FOCUS_BY_BAND_RECORDS_SQL,
        "focus_by_band_all_sources": FOCUS_BY_BAND_ALL_SOURCES_SQL,
        "focus_by_band_dedup": FOCUS_BY_BAND_DEDUP_SQL,
        "aspect_rollup_all_bands": ASPECT_ROLLUP_ALL_BANDS_SQL,
        "focus_by_score": FOCUS_BY_SCORE_SQL,
        "daily_focus_by_band": DAILY_FOCUS_BY_BAND_SQL,
        "report_lines": REPORT_LINES_SQL,
        "focus_report": FOCUS_REPORT_SQL,
        "aspect_mention_rate": ASPECT_MENTION_RATE_SQL,
        "aspect_band_lift": ASPECT_BAND_LIFT_SQL,
        "aspect_mean_score": ASPECT_MEAN_SCORE_SQL,
        "aspect_rank_by_band": ASPECT_RANK_BY_BAND_SQL,
        "reviews_without_aspect": REVIEWS_WITHOUT_ASPECT_SQL,
        "aspect_cooccurrence": ASPECT_COOCCURRENCE_SQL,
        "term_hits_by_band": TERM_HITS_BY_BAND_SQL,
        "top_terms_by_band": TOP_TERMS_BY_BAND_SQL,
        "dead_lexicon_terms": DEAD_LEXICON_TERMS_SQL,
        "frequent_bigrams_by_band": FREQUENT_BIGRAMS_BY_BAND_SQL,
        "top_reviewers_by_band": TOP_REVIEWERS_BY_BAND_SQL,
        "monthly_mention_trend": MONTHLY_MENTION_TREND_SQL,
        "reviewer_weighted_focus_by_band": REVIEWER_WEIGHTED_FOCUS_BY_BAND_SQL,
        "focus_by_film_band": FOCUS_BY_FILM_BAND_SQL,
        "example_reviews_by_aspect": EXAMPLE_REVIEWS_BY_ASPECT_SQL,
        "aspect_opinion_words": ASPECT_OPINION_WORDS_SQL,
        "aspect_surges": ASPECT_SURGES_SQL,
        "merge_review_sources": MERGE_REVIEW_SOURCES_SQL,
        "repair_rejected_lines": REPAIR_REJECTED_LINES_SQL,
        "report_history": REPORT_HISTORY_SQL,
        "incremental_focus_totals": FOCUS_BY_BAND_SQL,
        "streaming_focus_by_band": FOCUS_BY_BAND_SQL,
        "streaming_ingest_reviews": INGEST_REVIEW_LINES_SQL,
        "streaming_rejected_lines": REJECTED_REVIEW_LINES_SQL,
        "streaming_late_lines": LATE_REVIEW_LINES_SQL,
        "streaming_file_ingest_summary": FILE_INGEST_SUMMARY_SQL,
    }

"""Reference SQL for the named queries, written for DuckDB.

Each constant states what one query returns as plain SQL over the tables
``pagecount_lines``, ``title_lists`` and ``model_lines``, without Spark. The
tests run both and compare. Shared steps are common table expressions.
"""

from __future__ import annotations

# Log lines of pagecounts-* files, each (file_name, line_no) once, and their
# typed four-field records.
_LOG = r"""
log_lines AS (
  SELECT DISTINCT file_name, line_no, line FROM pagecount_lines
  WHERE starts_with(file_name, 'pagecounts-')
), split_lines AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM log_lines
), records AS (
  SELECT file_name, line_no, f[1] AS project, f[2] AS title,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS bytes
  FROM split_lines WHERE len(f) = 4
), valid AS (
  SELECT * FROM records WHERE regexp_full_match(title, '[A-Za-z0-9_]*')
), int_records AS (
  SELECT file_name, line_no, title, CAST(views AS INTEGER) AS views FROM records
  WHERE views BETWEEN -2147483648 AND 2147483647
)"""


def _training(width: int) -> str:
    return rf"""
, training AS (
  SELECT file_name, line_no, title, CAST(views AS INTEGER) AS views,
         CAST(views // {width} AS INTEGER) AS bucket
  FROM valid WHERE views BETWEEN -2147483648 AND 2147483647
), features AS (
  SELECT DISTINCT file_name, line_no, bucket, word FROM (
    SELECT file_name, line_no, bucket, unnest(string_split(title, '_')) AS word FROM training)
  WHERE length(word) BETWEEN 1 AND 10
), totals AS (
  SELECT bucket, count(*) AS total FROM training GROUP BY bucket
), counts AS (
  SELECT bucket, word, count(*) AS n FROM features GROUP BY bucket, word
), likelihoods AS (
  SELECT word, bucket, n, total, CAST(total AS DOUBLE) / n AS inverse_p
  FROM counts JOIN totals USING (bucket)
), vocab AS (
  SELECT DISTINCT word FROM (SELECT unnest(string_split(title, '_')) AS word FROM valid)
  WHERE length(word) BETWEEN 1 AND 10
)"""


_TRAIN = _training(100)

# Popular-title list: the title of each distinct valid line with views above 100.
_PICKS = r"""
, picks AS (
  SELECT title FROM valid WHERE views BETWEEN 101 AND 2147483647
)"""

# Seeded sample of the picks: u = md5 hash in [0, 1), kept when u < 1-(1-p)^m.
_SAMPLE = r"""
, sampled AS (
  SELECT title FROM (SELECT title, count(*) AS m FROM picks GROUP BY title)
  WHERE CAST(('0x' || substr(md5('42:' || title), 1, 8)) AS BIGINT) / 4294967296.0
        < 1 - pow(1 - 0.04758, m)
)"""

# Title lists read for forecasting (first tab field, control characters trimmed).
_CLEAN_TITLES = r"""
, clean_titles AS (
  SELECT list_name, line_no, title FROM (
    SELECT list_name, line_no,
           regexp_replace(split_part(line, chr(9), 1),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
    FROM title_lists)
  WHERE title <> ''
)"""

# Exported model: published likelihoods (smallest value per key) and totals.
_EXPORT = r"""
, model_split AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, ' +$', ''), ' ') AS f
  FROM model_lines
), imported AS (
  SELECT file_name, line_no, f[1] AS word,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS bucket,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS inverse_p
  FROM model_split WHERE len(f) = 3
), total_lines AS (
  SELECT file_name, line_no, TRY_CAST(f[1] AS INTEGER) AS bucket, TRY_CAST(f[2] AS BIGINT) AS total
  FROM model_split
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
), ex_totals AS (
  SELECT bucket, CAST(sum(total) AS BIGINT) AS total FROM total_lines
  WHERE bucket IS NOT NULL AND total IS NOT NULL GROUP BY bucket
), ex_likelihoods AS (
  SELECT word, bucket, min(inverse_p) AS inverse_p FROM imported GROUP BY word, bucket
)"""


def _rank(titles: str, lk: str, tot: str, vocab: str) -> str:
    """Score and rank every distinct title of ``titles`` against a model."""
    return rf"""
, q_titles AS (SELECT DISTINCT title FROM {titles})
, q_arr AS (
  SELECT title, CASE WHEN title <> '' AND rtrim(title, '_') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(title, '_'), '_') END AS t
  FROM q_titles
), q_tokens AS (
  SELECT title, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM q_arr
), q_model AS (SELECT word, bucket, inverse_p FROM {lk}
), q_totals AS (SELECT bucket, total FROM {tot}
), q_n AS (SELECT sum(total) AS n FROM q_totals
), q_vocab AS (SELECT {vocab} AS v
), q_cand AS (
  SELECT DISTINCT q_tokens.title, q_model.bucket FROM q_tokens JOIN q_model USING (word)
  WHERE q_model.bucket IN (SELECT bucket FROM q_totals)
), q_factors AS (
  SELECT c.title, c.bucket, tk.pos, tk.word,
         COALESCE(m.inverse_p, (SELECT v FROM q_vocab) + tt.total) AS factor
  FROM q_cand c JOIN q_tokens tk USING (title) JOIN q_totals tt ON tt.bucket = c.bucket
  LEFT JOIN q_model m ON m.word = tk.word AND m.bucket = c.bucket
), q_scores AS (
  SELECT f.title, f.bucket,
         ln(CAST((SELECT n FROM q_n) AS DOUBLE) / tt.total) + sum(ln(f.factor)) AS log_score
  FROM q_factors f JOIN q_totals tt USING (bucket) GROUP BY f.title, f.bucket, tt.total
), q_ranked AS (
  SELECT title,
         CAST(row_number() OVER (PARTITION BY title ORDER BY round(log_score, 9), bucket) AS INTEGER) AS rank,
         bucket, log_score
  FROM q_scores
)"""


_LOG_VOCAB = "(SELECT count(*) FROM vocab)"


def _with(*parts: str) -> str:
    return "WITH " + "".join(parts)


SCAN_PAGECOUNT_FILES_SQL = _with(_LOG) + "\nSELECT file_name, line_no, line FROM log_lines"

PARSE_LOG_RECORDS_SQL = _with(_LOG) + "\nSELECT * FROM records"

VALID_TITLE_RECORDS_SQL = _with(_LOG) + "\nSELECT * FROM valid"

VIEW_BUCKETS_SQL = _with(_LOG, _TRAIN) + "\nSELECT file_name, line_no, title, views, bucket FROM training"

TITLE_TOKENS_SQL = _with(_LOG) + r"""
, arr AS (
  SELECT title, CASE WHEN title <> '' AND rtrim(title, '_') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(title, '_'), '_') END AS t
  FROM (SELECT DISTINCT title FROM valid)
)
SELECT title, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM arr"""

TITLE_FEATURES_SQL = _with(_LOG, _TRAIN) + "\nSELECT file_name, line_no, bucket, word FROM features"

TITLE_WORD_OCCURRENCES_SQL = _with(_LOG) + r"""
, occ AS (
  SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
  FROM (SELECT file_name, line_no, string_split(title, '_') AS t FROM valid)
)
SELECT * FROM occ WHERE length(word) BETWEEN 1 AND 10"""

VOCABULARY_STATS_SQL = _with(_LOG) + r"""
, occ AS (
  SELECT unnest(string_split(title, '_')) AS word FROM valid
)
SELECT CAST(count(DISTINCT word) AS BIGINT) AS vocab_size, CAST(count(*) AS BIGINT) AS token_count
FROM occ WHERE length(word) BETWEEN 1 AND 10"""

VOCABULARY_JOB_SQL = _with(_LOG, _TRAIN) + "\nSELECT word FROM vocab"

BUCKET_TOTALS_SQL = _with(_LOG, _TRAIN) + "\nSELECT bucket, CAST(total AS BIGINT) AS total FROM totals"

WORD_BUCKET_COUNTS_SQL = _with(_LOG, _TRAIN) + "\nSELECT bucket, word, CAST(n AS BIGINT) AS n FROM counts"

WORD_LIKELIHOODS_SQL = _with(_LOG, _TRAIN) + r"""
SELECT word, bucket, CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total, inverse_p FROM likelihoods"""

BUCKET_PRIORS_SQL = _with(_LOG, _TRAIN) + r"""
SELECT bucket, CAST(total AS BIGINT) AS total,
       CAST((SELECT sum(total) FROM totals) AS DOUBLE) / total AS inverse_prior
FROM totals"""

MODEL_METADATA_SQL = _with(_LOG, _TRAIN) + r"""
SELECT CAST((SELECT count(*) FROM vocab) AS BIGINT) AS vocab_size, 100 AS width,
       10 AS max_word_length, CAST((SELECT count(*) FROM training) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM totals) AS BIGINT) AS buckets,
       CAST((SELECT count(*) FROM likelihoods) AS BIGINT) AS pairs"""

TOP_WORDS_PER_BUCKET_SQL = _with(_LOG, _TRAIN) + r"""
SELECT bucket, rank, word, inverse_p FROM (
  SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY inverse_p, word) AS INTEGER) AS rank,
         word, inverse_p
  FROM likelihoods)
WHERE rank <= 10"""

TRAIN_JOB_SQL = _with(_LOG, _TRAIN) + "\nSELECT word, bucket, inverse_p FROM likelihoods"

PUBLISH_TRAINED_MODEL_SQL = TRAIN_JOB_SQL

HOURLY_BACKFILL_TRAIN_SQL = TRAIN_JOB_SQL

TRAIN_FINE_BUCKETS_SQL = _with(_LOG, _training(10)) + "\nSELECT word, bucket, inverse_p FROM likelihoods"

INCREMENTAL_TRAIN_MERGE_SQL = _with(_LOG, _TRAIN) + r"""
SELECT bucket, word, CAST(n AS BIGINT) AS n FROM counts
UNION ALL
SELECT bucket, NULL AS word, CAST(total AS BIGINT) AS n FROM totals"""

MODEL_INVARIANTS_CHECK_SQL = _with(_LOG, _TRAIN) + r"""
SELECT
  CAST((SELECT count(DISTINCT word) FROM likelihoods WHERE word NOT IN (SELECT word FROM vocab)) AS BIGINT)
    AS missing_words,
  CAST((SELECT count(*) FROM likelihoods WHERE inverse_p < 1 OR inverse_p > total) AS BIGINT) AS bad_ratios,
  CAST((SELECT count(*) FROM training) - (SELECT sum(total) FROM totals) AS BIGINT) AS records_gap"""

PICK_TITLES_JOB_SQL = _with(_LOG, _PICKS) + "\nSELECT title FROM picks"

SAMPLE_POPULAR_TITLES_SQL = _with(_LOG, _PICKS, _SAMPLE) + "\nSELECT title FROM sampled"

PROFILE_JOB_SQL = _with(_LOG) + r"""
, kept AS (SELECT title, views FROM records WHERE views IS NOT NULL)
, toks AS (
  SELECT unnest(CASE WHEN title <> '' AND rtrim(title, '_') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(title, '_'), '_') END) AS word FROM kept
)
, best AS (
  SELECT word FROM toks WHERE length(word) <= 20 ORDER BY length(word) DESC, word LIMIT 1
)
SELECT CAST(greatest(COALESCE((SELECT max(views) FROM kept), 0), 0) AS BIGINT) AS max_views,
       COALESCE((SELECT word FROM best), '') AS longest_word,
       CAST(COALESCE((SELECT length(word) FROM best), 0) AS BIGINT) AS longest_word_length"""

HOURLY_PROFILE_SQL = _with(_LOG) + r"""
, files AS (SELECT DISTINCT file_name FROM log_lines)
, kept AS (SELECT file_name, title, views FROM records WHERE views IS NOT NULL)
, top AS (SELECT file_name, max(views) AS mv FROM kept GROUP BY file_name)
, toks AS (
  SELECT file_name, unnest(CASE WHEN title <> '' AND rtrim(title, '_') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(title, '_'), '_') END) AS word FROM kept
)
, best AS (
  SELECT file_name, word FROM (
    SELECT file_name, word, row_number() OVER (PARTITION BY file_name ORDER BY length(word) DESC, word) AS r
    FROM toks WHERE length(word) <= 20) WHERE r = 1
)
SELECT f.file_name, CAST(greatest(COALESCE(t.mv, 0), 0) AS BIGINT) AS max_views,
       COALESCE(b.word, '') AS longest_word, CAST(COALESCE(length(b.word), 0) AS BIGINT) AS longest_word_length
FROM files f LEFT JOIN top t USING (file_name) LEFT JOIN best b USING (file_name)"""

_REASONS = r"""
, reasons AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 4 THEN 'field_count'
         WHEN NOT regexp_full_match(f[2], '[A-Za-z0-9_]*') THEN 'invalid_title'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL
              THEN 'views_not_integer'
         WHEN TRY_CAST(f[3] AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'views_over_32_bits'
    END AS reason
  FROM split_lines
)"""

QUARANTINE_LOG_LINES_SQL = _with(_LOG, _REASONS) + r"""
SELECT file_name, line_no, line, reason FROM reasons WHERE reason IS NOT NULL"""

LOG_VALIDATION_SUMMARY_SQL = _with(_LOG, _REASONS) + r"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS training,
       CAST(count(*) FILTER (WHERE reason = 'field_count') AS BIGINT) AS field_count,
       CAST(count(*) FILTER (WHERE reason = 'invalid_title') AS BIGINT) AS invalid_title,
       CAST(count(*) FILTER (WHERE reason = 'views_not_integer') AS BIGINT) AS views_not_integer,
       CAST(count(*) FILTER (WHERE reason = 'views_over_32_bits') AS BIGINT) AS views_over_32_bits
FROM reasons GROUP BY file_name"""

LOAD_TITLES_CLEAN_SQL = _with(_CLEAN_TITLES.lstrip().lstrip(",")) + "\nSELECT * FROM clean_titles"

LOAD_TITLES_VERBATIM_SQL = "SELECT list_name, line_no, line AS title FROM title_lists"

LISTED_TITLE_RECORDS_SQL = _with(_LOG) + r"""
SELECT file_name, line_no, title, views FROM int_records
WHERE title IN (SELECT line FROM title_lists)"""

GROUND_TRUTH_JOB_SQL = _with(_LOG) + r"""
SELECT title, avg(views) AS avg_views FROM int_records
WHERE title IN (SELECT line FROM title_lists) GROUP BY title"""

POPULAR_TITLE_MEANS_SQL = _with(_LOG, _PICKS) + r"""
SELECT title, avg(views) AS avg_views, CAST(count(*) AS BIGINT) AS lines FROM int_records
WHERE title IN (SELECT title FROM picks) GROUP BY title"""

SAMPLED_TITLE_MEANS_SQL = _with(_LOG, _PICKS, _SAMPLE) + r"""
SELECT title, avg(views) AS avg_views FROM int_records
WHERE title IN (SELECT title FROM sampled) GROUP BY title"""

IMPORT_LIKELIHOODS_SQL = _with(_EXPORT.lstrip().lstrip(",")) + r"""
SELECT file_name, line_no, word, bucket, inverse_p FROM imported"""

IMPORT_BUCKET_TOTALS_SQL = _with(_EXPORT.lstrip().lstrip(",")) + "\nSELECT bucket, total FROM ex_totals"

PUBLISH_JOB_SQL = _with(_EXPORT.lstrip().lstrip(",")) + "\nSELECT word, bucket, inverse_p FROM ex_likelihoods"

LOOKUP_MODEL_WORDS_SQL = _with(_EXPORT.lstrip().lstrip(","), _CLEAN_TITLES) + r"""
, asked AS (
  SELECT DISTINCT unnest(string_split(rtrim(title, '_'), '_')) AS word FROM clean_titles
)
SELECT word, bucket, inverse_p FROM ex_likelihoods WHERE word IN (SELECT word FROM asked)"""

VALIDATE_MODEL_EXPORT_SQL = _with(_EXPORT.lstrip().lstrip(",")) + r"""
, likes AS (
  SELECT i.file_name, i.line_no, i.word, i.bucket, i.inverse_p,
         count(*) OVER (PARTITION BY i.word, i.bucket) AS copies, t.total
  FROM imported i LEFT JOIN ex_totals t USING (bucket)
), like_problems AS (
  SELECT file_name, line_no,
    CASE WHEN copies > 1 THEN 'repeated_key'
         WHEN total IS NULL THEN 'no_total'
         WHEN inverse_p < 1 OR inverse_p > total THEN 'out_of_range' END AS problem
  FROM likes
), bad AS (
  SELECT file_name, line_no, 'bad_line' AS problem FROM model_split
  WHERE line <> '' AND NOT contains(file_name, 'export/_logs/')
    AND NOT (len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
             AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND NOT EXISTS (SELECT 1 FROM total_lines t
                    WHERE t.file_name = model_split.file_name AND t.line_no = model_split.line_no
                      AND t.bucket IS NOT NULL AND t.total IS NOT NULL)
)
SELECT m.file_name, m.line_no, m.line, p.problem
FROM (SELECT * FROM bad UNION ALL SELECT * FROM like_problems WHERE problem IS NOT NULL) p
JOIN model_lines m USING (file_name, line_no)"""

CANDIDATE_BUCKETS_SQL = _with(_LOG, _TRAIN, _CLEAN_TITLES,
                              _rank("clean_titles", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT title, bucket FROM q_cand"""

SMOOTHED_FACTORS_SQL = _with(_LOG, _TRAIN, _CLEAN_TITLES,
                             _rank("clean_titles", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT title, bucket, pos, word, CAST(factor AS DOUBLE) AS factor FROM q_factors"""

BUCKET_SCORES_SQL = _with(_LOG, _TRAIN, _CLEAN_TITLES,
                          _rank("clean_titles", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT title, bucket, log_score FROM q_scores"""

PREDICT_LISTED_TITLES_SQL = _with(_LOG, _TRAIN, _CLEAN_TITLES,
                                  _rank("clean_titles", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT * FROM q_ranked"""

POPULAR_TITLE_FORECAST_SQL = _with(_LOG, _TRAIN, _PICKS,
                                   _rank("picks", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT * FROM q_ranked"""

PREDICTIONS_PER_TITLE_LAYOUT_SQL = _with(_LOG, _TRAIN, _PICKS,
                                         _rank("picks", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT title, rank, bucket FROM q_ranked"""

PREDICT_POPULAR_FIXED_VOCAB_SQL = _with(_LOG, _TRAIN, _PICKS,
                                        _rank("picks", "likelihoods", "totals", "12360740")) + r"""
SELECT * FROM q_ranked"""

RETRAIN_AND_FORECAST_SQL = _with(_LOG, _TRAIN, _PICKS, _SAMPLE,
                                 _rank("sampled", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT * FROM q_ranked"""

FORECAST_VS_TRUTH_SQL = _with(_LOG, _TRAIN, _PICKS, _SAMPLE,
                              _rank("sampled", "likelihoods", "totals", _LOG_VOCAB)) + r"""
, means AS (
  SELECT title, avg(views) AS avg_views FROM int_records
  WHERE title IN (SELECT title FROM sampled) GROUP BY title
)
SELECT r.title, r.bucket AS predicted_bucket, m.avg_views,
       CAST(trunc(m.avg_views / 100) AS INTEGER) AS actual_bucket,
       r.bucket = CAST(trunc(m.avg_views / 100) AS INTEGER) AS hit
FROM q_ranked r JOIN means m USING (title) WHERE r.rank = 1"""

FORECAST_ACCURACY_SQL = "SELECT CAST(count(*) AS BIGINT) AS titles, " \
    "CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS hits, " \
    "avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS hit_rate, " \
    "avg(CAST(abs(CAST(predicted_bucket AS BIGINT) - actual_bucket) AS DOUBLE)) AS mean_bucket_error " \
    "FROM (" + FORECAST_VS_TRUTH_SQL + ")"

BUCKET_CONFUSION_SQL = "SELECT predicted_bucket, actual_bucket, CAST(count(*) AS BIGINT) AS titles " \
    "FROM (" + FORECAST_VS_TRUTH_SQL + ") GROUP BY predicted_bucket, actual_bucket"

# The held-out day: midnight of the latest file hour; the model learns from
# earlier files, and the day's popular titles and means come from later ones.
_HOUR = r"CAST(strptime(regexp_extract(file_name, '(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS TIMESTAMP)"
_HELD_OUT = rf"""
cutoff AS (
  SELECT max(date_trunc('day', {_HOUR})) AS c FROM pagecount_lines
  WHERE starts_with(file_name, 'pagecounts-')
), earlier_lines AS (
  SELECT * FROM pagecount_lines WHERE {_HOUR} < (SELECT c FROM cutoff)
), later_lines AS (
  SELECT * FROM pagecount_lines WHERE {_HOUR} >= (SELECT c FROM cutoff)
), day_lines AS (
  SELECT DISTINCT file_name, line_no, line FROM later_lines
  WHERE starts_with(file_name, 'pagecounts-')
), day_split AS (
  SELECT string_split(rtrim(line, ' '), ' ') AS f FROM day_lines
), day_records AS (
  SELECT f[2] AS title,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views
  FROM day_split WHERE len(f) = 4 AND regexp_full_match(f[2], '[A-Za-z0-9_]*')
), day_picks AS (
  SELECT title FROM day_records WHERE views BETWEEN 101 AND 2147483647
), day_means AS (
  SELECT title, avg(views) AS avg_views FROM day_records
  WHERE views BETWEEN -2147483648 AND 2147483647 AND title IN (SELECT title FROM day_picks)
  GROUP BY title
),"""

HELD_OUT_FORECAST_SQL = "WITH " + _HELD_OUT + _LOG.replace("FROM pagecount_lines", "FROM earlier_lines") \
    + _TRAIN + _rank("day_picks", "likelihoods", "totals", _LOG_VOCAB) + r"""
SELECT r.title, r.bucket AS predicted_bucket, m.avg_views,
       CAST(trunc(m.avg_views / 100) AS INTEGER) AS actual_bucket,
       r.bucket = CAST(trunc(m.avg_views / 100) AS INTEGER) AS hit
FROM q_ranked r JOIN day_means m USING (title) WHERE r.rank = 1"""

STORED_MODEL_FORECAST_POPULAR_SQL = _with(_LOG, _PICKS, _EXPORT,
                                          _rank("picks", "ex_likelihoods", "ex_totals", "12360740")) + r"""
SELECT * FROM q_ranked"""

PREDICT_JOB_SQL = _with(_LOG, _CLEAN_TITLES, _EXPORT) + r"""
, picks AS (SELECT title FROM clean_titles)""" + _SAMPLE + _rank(
    "sampled", "ex_likelihoods", "ex_totals", "12360740") + r"""
SELECT * FROM q_ranked"""

STREAM_PREDICT_TITLES_SQL = _with(_LOG, _CLEAN_TITLES, _EXPORT,
                                  _rank("clean_titles", "ex_likelihoods", "ex_totals", "12360740")) + r"""
SELECT * FROM q_ranked"""

INGEST_LOG_FILES_SQL = _with(_LOG) + r"""
SELECT file_name, line_no,
       CAST(strptime(regexp_extract(file_name, '(\d{8}-\d{6})', 1), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS file_hour,
       project, title, views, bytes
FROM records"""


# The same model with words of up to 20 characters.
EXPORTED_MODEL_FORECAST_SQL = _with(_LOG, _TRAIN.replace("BETWEEN 1 AND 10", "BETWEEN 1 AND 20"), _CLEAN_TITLES,
                                    _rank("clean_titles", "likelihoods", "totals", _LOG_VOCAB)) + r"""
SELECT * FROM q_ranked"""

_TESTED = r"""
SELECT (SELECT count(*) FROM day_means) AS titles, count(*) AS forecast,
       count_if(bucket = trunc(avg_views / 100)) AS hits
FROM q_ranked JOIN day_means USING (title) WHERE rank = 1"""

PUBLISH_IF_BETTER_SQL = "WITH new AS (WITH " + _HELD_OUT + _LOG.replace("FROM pagecount_lines", "FROM earlier_lines") \
    + _TRAIN + _rank("day_picks", "likelihoods", "totals", _LOG_VOCAB) + _TESTED + "), stored AS (WITH " \
    + _HELD_OUT + _EXPORT.lstrip().lstrip(",") + _rank("day_picks", "ex_likelihoods", "ex_totals", "12360740") + _TESTED + r""")
SELECT 'new' AS model, new.titles, new.forecast, new.hits, new.hits > stored.hits AS published FROM new, stored
UNION ALL
SELECT 'stored', stored.titles, stored.forecast, stored.hits, new.hits <= stored.hits FROM new, stored"""

FORECAST_ALL_LOG_TITLES_SQL = _with(_LOG, _EXPORT, _rank("records", "ex_likelihoods", "ex_totals", "12360740")) + r"""
SELECT title, bucket, log_score FROM q_ranked WHERE rank = 1"""

TITLE_FORECAST_COVERAGE_SQL = _with(_LOG, _CLEAN_TITLES, _EXPORT,
                                    _rank("clean_titles", "ex_likelihoods", "ex_totals", "12360740")) + r"""
, sizes AS (
  SELECT title, len(t) AS tokens,
         (SELECT count(*) FROM q_tokens WHERE q_tokens.title = q_arr.title AND word IN (SELECT word FROM q_model)) AS known_tokens,
         (SELECT count(*) FROM q_cand WHERE q_cand.title = q_arr.title) AS buckets
  FROM q_arr
)
SELECT title, tokens, known_tokens, buckets,
       CASE WHEN tokens = 0 THEN 'no_words' WHEN known_tokens = 0 THEN 'unknown_words'
            WHEN buckets = 0 THEN 'no_total' ELSE 'forecast' END AS status
FROM sizes"""

ROLLING_WINDOW_TRAIN_SQL = _with(_LOG, _TRAIN) + r"""
, days AS (
  SELECT DISTINCT file_name,
         CAST(try_strptime(regexp_extract(file_name, '^pagecounts-(\d{8}-\d{2})', 1), '%Y%m%d-%H') AS DATE) AS day
  FROM log_lines
), windows AS (
  SELECT DISTINCT e.day AS window_end, d.file_name FROM days e JOIN days d ON d.day BETWEEN e.day - 2 AND e.day
), window_totals AS (
  SELECT window_end, bucket, count(*) AS total FROM training JOIN windows USING (file_name) GROUP BY ALL
), window_counts AS (
  SELECT window_end, bucket, word, count(*) AS n FROM features JOIN windows USING (file_name) GROUP BY ALL
)
SELECT window_end, word, bucket, n, total, CAST(total AS DOUBLE) / n AS inverse_p
FROM window_counts JOIN window_totals USING (window_end, bucket)"""

FIXED_SIZE_TITLE_SAMPLE_SQL = _with(_LOG) + r"""
SELECT title, min(md5('42:' || file_name || ':' || line_no)) AS draw
FROM valid WHERE views BETWEEN 101 AND 2147483647 GROUP BY title ORDER BY draw LIMIT 100"""


STREAM_MISSING_LINES_SQL = r"""
WITH expected AS (
  SELECT file_name, unnest(range(1, line_count + 1)) AS line_no FROM log_manifest WHERE starts_with(file_name, 'pagecounts-')
), missing AS (
  SELECT file_name, line_no, line_no - row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS run
  FROM expected ANTI JOIN pagecount_lines USING (file_name, line_no)
)
SELECT file_name, min(line_no) AS first_line, max(line_no) AS last_line FROM missing GROUP BY file_name, run"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }

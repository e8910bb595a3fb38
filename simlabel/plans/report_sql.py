"""Expected-result SQL (DuckDB dialect) for the report jobs, used to test them.

Each constant computes one job's result from the raw tables registered as views under
their own names (``crime_reports``, ``word_vectors``, ``report_feed``).  The SQL works
the slow, obvious way: class scores are means over all (test sentence, training row)
pairs rather than dot products with centroids, so agreement checks the centroid rewrite.
"""

from __future__ import annotations

from simlabel.functions.text import ENGLISH_STOP_WORDS

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _lower(x: str) -> str:
    # DuckDB maps capital dotted I to a plain 'i'; the full Unicode mapping adds U+0307.
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def _tokens(s: str) -> str:
    return f"coalesce(regexp_extract_all({s}, '[a-z0-9_]+'), []::VARCHAR[])"


def _words(s: str) -> str:
    return f"list_filter({_tokens(s)}, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))"


def _bucket(key_sql: str) -> str:
    return f"(('0x' || substr(md5('123:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT % 10000)"


_ZEROS = "list_transform(range(16), lambda i: 0.0::DOUBLE)"

# Latest message per report: greatest received_at, ties to the greatest event_id.
_LATEST_FEED = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC, event_id DESC) AS rn
    FROM report_feed) WHERE rn = 1"""

# Rows, keyed side, usable vectors and per-sentence embeddings.
_FEATURE_CTES = f"""
rows AS (
  SELECT report_id, incident_id, category, descript, district, occurred_at,
         {_lower('descript')} AS sentence,
         CASE WHEN {_bucket('report_id')} < 6000 THEN 'train' ELSE 'test' END AS side
  FROM crime_reports),
vec AS (
  SELECT word, vector::DOUBLE[] AS vector FROM word_vectors
  WHERE vector IS NOT NULL AND len(vector) = 16
    AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))),
feed_latest AS ({_LATEST_FEED}),
feed_msgs AS (
  SELECT DISTINCT event_id, report_id, received_at, source, {_lower('descript')} AS sentence FROM report_feed),
sent AS (SELECT DISTINCT sentence FROM rows UNION SELECT sentence FROM feed_msgs),
sent_words AS (SELECT sentence, {_words('sentence')} AS words FROM sent),
word_rows AS (SELECT sentence, unnest(words) AS word FROM sent_words),
known AS (SELECT w.sentence, v.vector FROM word_rows w JOIN vec v ON w.word = v.word),
dim_sums AS (
  SELECT sentence, i, sum(vector[i]) AS s FROM known CROSS JOIN range(1, 17) t(i) GROUP BY sentence, i),
known_sums AS (SELECT sentence, list(s ORDER BY i) AS sums FROM dim_sums GROUP BY sentence),
emb AS (
  SELECT sw.sentence, sw.words,
         CASE WHEN ks.sums IS NULL THEN {_ZEROS}
              ELSE list_transform(ks.sums, lambda x: x / len(sw.words)) END AS embedding
  FROM sent_words sw LEFT JOIN known_sums ks ON sw.sentence IS NOT DISTINCT FROM ks.sentence),
unitv AS (
  SELECT sentence, words, embedding,
         CASE WHEN list_sum(list_transform(embedding, lambda x: x * x)) > 0
              THEN list_transform(embedding, lambda x: x / sqrt(list_sum(list_transform(embedding, lambda y: y * y))))
              ELSE embedding END AS unit
  FROM emb)"""


def _model_ctes(train_sql: str, test_sql: str) -> str:
    """Label index, all-pairs class scores and predictions for a training and a test set."""
    return _FEATURE_CTES + f""",
train AS ({train_sql}),
test AS ({test_sql}),
label_index AS (
  SELECT category, (row_number() OVER (ORDER BY n DESC, category ASC) - 1)::INTEGER AS label, n
  FROM (SELECT category, count(*) AS n FROM train GROUP BY category)),
k AS (SELECT count(*)::INTEGER AS k FROM label_index),
train_sent AS (
  SELECT t.sentence, li.label, count(*) AS c
  FROM train t JOIN label_index li USING (category) GROUP BY t.sentence, li.label),
test_sent AS (SELECT DISTINCT sentence FROM test),
pair_scores AS (
  SELECT ts.sentence, tr.label, sum(tr.c * list_dot_product(a.unit, b.unit)) / sum(tr.c) AS avg_cosine
  FROM test_sent ts
  JOIN unitv a ON ts.sentence IS NOT DISTINCT FROM a.sentence
  CROSS JOIN train_sent tr
  JOIN unitv b ON tr.sentence IS NOT DISTINCT FROM b.sentence
  GROUP BY ts.sentence, tr.label),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY sentence ORDER BY round(avg_cosine, 12) DESC, label ASC) AS rk
  FROM pair_scores p),
preds AS (
  SELECT r.sentence, r.label AS prediction, li.category AS predicted_category, r.avg_cosine AS score
  FROM ranked r JOIN label_index li USING (label) WHERE rk = 1)"""


# Scored test rows, per-label totals and metrics.
_EVAL_CTES = """,
scored AS (
  SELECT t.report_id, t.sentence, t.category, t.district, t.occurred_at,
         coalesce(li.label, (SELECT k FROM k)) AS label,
         p.prediction, p.predicted_category, p.score
  FROM test t
  LEFT JOIN label_index li ON t.category = li.category
  LEFT JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence),
totals AS (
  SELECT label, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp FROM (
    SELECT label, 1 AS support, 0 AS predicted, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp FROM scored
    UNION ALL
    SELECT prediction, 0, 1, 0 FROM scored WHERE prediction IS NOT NULL)
  GROUP BY label),
metrics AS (
  SELECT label, support::BIGINT AS support, tp,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         tp / support AS recall
  FROM totals WHERE support > 0),
metrics_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM metrics)"""

_MODEL_CTES = _model_ctes(
    "SELECT * FROM rows WHERE side = 'train' AND category IS NOT NULL", "SELECT * FROM rows WHERE side = 'test'"
) + _EVAL_CTES

# The model fitted on every labelled report, applied to the latest message of each report.
_FEED_MODEL_CTES = _model_ctes(
    "SELECT * FROM rows WHERE category IS NOT NULL",
    f"SELECT report_id, event_id, {_lower('descript')} AS sentence FROM feed_latest",
)

def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


SELECT_LABELLED_SQL = "SELECT report_id, descript AS sentence, category FROM crime_reports"

LOWERCASE_SENTENCES_SQL = f"SELECT report_id, {_lower('descript')} AS sentence FROM crime_reports"

SPLIT_KEYED_SQL = (
    f"SELECT report_id, CASE WHEN {_bucket('report_id')} < 6000 THEN 'train' ELSE 'test' END AS side "
    "FROM crime_reports"
)

SPLIT_BY_SENTENCE_SQL = (
    f"SELECT report_id, CASE WHEN descript IS NULL THEN 'test' "
    f"WHEN {_bucket(_lower('descript'))} < 6000 THEN 'train' ELSE 'test' END AS side FROM crime_reports"
)

TOKENS_SQL = f"SELECT report_id, {_tokens(_lower('descript'))} AS tokens FROM crime_reports"

UNICODE_TOKENS_SQL = (
    "SELECT report_id, coalesce(regexp_extract_all("
    + _lower("descript")
    + ", '[\\p{L}\\p{M}\\p{Nd}\\p{Pc}]+'), []::VARCHAR[]) AS tokens FROM crime_reports"
)

WORDS_SQL = f"SELECT report_id, {_words(_lower('descript'))} AS words FROM crime_reports"

VOCABULARY_COUNTS_SQL = f"""
WITH w AS (SELECT {_words(_lower('descript'))} AS words FROM crime_reports)
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT rid)::BIGINT AS reports
FROM (SELECT row_number() OVER () AS rid, unnest(words) AS word FROM w)
GROUP BY word"""

TOP_WORDS_BY_CATEGORY_SQL = f"""
WITH w AS (SELECT category, unnest({_words(_lower('descript'))}) AS word FROM crime_reports WHERE category IS NOT NULL),
c AS (SELECT category, word, count(*)::BIGINT AS occurrences FROM w GROUP BY category, word),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, word ASC)::INTEGER AS rank FROM c)
SELECT category, rank, word, occurrences FROM r WHERE rank <= 10"""

SENTENCES_WITH_SAME_WORDS_SQL = f"""
WITH s AS (SELECT {_lower('descript')} AS sentence FROM crime_reports WHERE descript IS NOT NULL),
k AS (SELECT sentence, list_sort({_words('sentence')}) AS words FROM s)
SELECT words, count(DISTINCT sentence)::BIGINT AS sentences, count(*)::BIGINT AS rows, min(sentence) AS example
FROM k WHERE len(words) > 0 GROUP BY words HAVING count(DISTINCT sentence) >= 2"""

CONFLICTING_LABELS_SQL = f"""
WITH s AS (SELECT {_lower('descript')} AS sentence, category FROM crime_reports
           WHERE category IS NOT NULL AND descript IS NOT NULL),
c AS (SELECT sentence, category, count(*) AS n FROM s GROUP BY sentence, category),
r AS (SELECT *, row_number() OVER (PARTITION BY sentence ORDER BY n DESC, category ASC) AS rk FROM c)
SELECT sentence, sum(n)::BIGINT AS rows, list_sort(list(category)) AS categories,
       max(CASE WHEN rk = 1 THEN category END) AS top_category,
       max(CASE WHEN rk = 1 THEN n END)::BIGINT AS top_rows
FROM r GROUP BY sentence HAVING count(*) >= 2"""

REPEATED_REPORT_ROWS_SQL = (
    "SELECT report_id, count(*)::BIGINT AS copies FROM crime_reports GROUP BY report_id HAVING count(*) > 1"
)

SPLIT_BALANCE_SQL = f"""
WITH s AS (SELECT category, CASE WHEN {_bucket('report_id')} < 6000 THEN 'train' ELSE 'test' END AS side
           FROM crime_reports)
SELECT category, count(*) FILTER (side = 'train')::BIGINT AS train_rows,
       count(*) FILTER (side = 'test')::BIGINT AS test_rows,
       count(*) FILTER (side = 'train') / count(*) AS train_share
FROM s GROUP BY category"""

TRAIN_TEST_OVERLAP_SQL = _with(_FEATURE_CTES, """,
tr AS (SELECT DISTINCT sentence FROM rows WHERE side = 'train' AND category IS NOT NULL AND sentence IS NOT NULL),
te AS (SELECT sentence, sentence IN (SELECT sentence FROM tr) AS seen FROM rows WHERE side = 'test')
SELECT count(*)::BIGINT AS test_rows,
       count(*) FILTER (sentence IS NOT NULL AND seen)::BIGINT AS seen_rows,
       count(*) FILTER (sentence IS NOT NULL AND seen) / count(*) AS seen_share,
       count(DISTINCT sentence)::BIGINT AS test_sentences,
       count(DISTINCT sentence) FILTER (seen)::BIGINT AS seen_sentences
FROM te""")

EMPTY_TEXT_AUDIT_SQL = f"""
SELECT report_id, descript,
       CASE WHEN descript IS NULL THEN 'null_text'
            WHEN len({_tokens(_lower('descript'))}) = 0 THEN 'no_tokens'
            ELSE 'only_stop_words' END AS reason
FROM crime_reports WHERE len({_words(_lower('descript'))}) = 0"""

VALIDATE_REPORTS_SQL = """
SELECT DISTINCT report_id,
       category IS NOT NULL AND descript IS NOT NULL AS valid,
       CASE WHEN category IS NULL THEN 'null_category' WHEN descript IS NULL THEN 'null_text' END AS reason
FROM crime_reports"""

WORD_VECTOR_VALIDATION_SQL = """
SELECT word,
       CASE WHEN vector IS NULL THEN 'null_vector'
            WHEN len(vector) <> 16 THEN 'wrong_length'
            WHEN NOT list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non_finite'
       END AS reason
FROM word_vectors"""
WORD_VECTOR_VALIDATION_SQL = (
    "SELECT word, reason IS NULL AS valid, reason FROM (" + WORD_VECTOR_VALIDATION_SQL + ")"
)

NORMALIZE_VECTORS_SQL = """
WITH v AS (SELECT word, vector::DOUBLE[] AS vector FROM word_vectors
           WHERE vector IS NOT NULL AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT word,
       CASE WHEN coalesce(list_sum(list_transform(vector, lambda x: x * x)), 0) > 0
            THEN list_transform(vector, lambda x: x / sqrt(list_sum(list_transform(vector, lambda y: y * y))))
            ELSE vector END AS unit
FROM v"""

EMBED_SENTENCES_SQL = _with(
    _FEATURE_CTES,
    "SELECT r.report_id, u.embedding, u.unit FROM rows r JOIN unitv u ON r.sentence IS NOT DISTINCT FROM u.sentence",
)

FEATURIZE_SQL = _with(
    _FEATURE_CTES,
    f"SELECT r.report_id, r.side, r.sentence, {_tokens('r.sentence')} AS tokens, u.words, u.embedding, u.unit "
    "FROM rows r JOIN unitv u ON r.sentence IS NOT DISTINCT FROM u.sentence",
)

VOCABULARY_COVERAGE_SQL = _with(_FEATURE_CTES, """,
per_sentence AS (
  SELECT u.sentence, len(u.words) AS n_words,
         (SELECT count(*) FROM unnest(u.words) AS t(w) WHERE w IN (SELECT word FROM vec)) AS n_known
  FROM unitv u)
SELECT r.category, count(*)::BIGINT AS rows, sum(n_words)::BIGINT AS words, sum(n_known)::BIGINT AS known_words,
       CASE WHEN sum(n_words) > 0 THEN sum(n_known) / sum(n_words) END AS coverage,
       count(*) FILTER (n_known = 0)::BIGINT AS empty_rows
FROM rows r JOIN per_sentence p ON r.sentence IS NOT DISTINCT FROM p.sentence
GROUP BY r.category""")

FIT_LABEL_INDEX_SQL = _with(_MODEL_CTES, "SELECT category, label, n::BIGINT AS n FROM label_index")

APPLY_LABEL_INDEX_SQL = _with(
    _MODEL_CTES,
    "SELECT t.report_id, t.category, coalesce(li.label, (SELECT k FROM k))::INTEGER AS label "
    "FROM test t LEFT JOIN label_index li ON t.category = li.category",
)

FIT_CLASS_CENTROIDS_SQL = _with(_MODEL_CTES, """,
dims AS (
  SELECT ts.label, i, sum(ts.c * u.unit[i]) / sum(ts.c) AS x
  FROM train_sent ts JOIN unitv u ON ts.sentence IS NOT DISTINCT FROM u.sentence CROSS JOIN range(1, 17) t(i)
  GROUP BY ts.label, i),
cent AS (SELECT label, list(x ORDER BY i) AS centroid FROM dims GROUP BY label)
SELECT li.label, li.category, li.n::BIGINT AS n, c.centroid,
       sqrt(list_sum(list_transform(c.centroid, lambda x: x * x))) AS norm
FROM label_index li JOIN cent c USING (label)""")

CLASS_SIMILARITY_SQL = _with(_MODEL_CTES, "SELECT sentence, label, avg_cosine FROM pair_scores")

BEST_CLASS_SQL = _with(_MODEL_CTES, "SELECT sentence, prediction, score FROM preds")

CLASSIFY_SQL = _with(_MODEL_CTES, "SELECT sentence, prediction, predicted_category, score FROM preds")

CLASS_RANKING_SQL = _with(
    _MODEL_CTES,
    "SELECT r.sentence, r.rk::INTEGER AS rank, r.label, li.category, r.avg_cosine AS score "
    "FROM ranked r JOIN label_index li USING (label)",
)

PREDICTION_MARGIN_SQL = _with(_MODEL_CTES, """
SELECT a.sentence, a.label AS prediction, a.avg_cosine AS score, b.label AS runner_up,
       b.avg_cosine AS runner_up_score, a.avg_cosine - b.avg_cosine AS margin
FROM ranked a LEFT JOIN ranked b ON a.sentence IS NOT DISTINCT FROM b.sentence AND b.rk = 2
WHERE a.rk = 1""")

JOIN_GROUND_TRUTH_SQL = _with(_MODEL_CTES, "SELECT report_id, sentence, label, prediction FROM scored")

CONFUSION_MATRIX_SQL = _with(
    _MODEL_CTES, "SELECT label, prediction, count(*)::BIGINT AS n FROM scored GROUP BY label, prediction"
)

ACCURACY_SQL = _with(_MODEL_CTES, """
SELECT count(*)::BIGINT AS n, count(*) FILTER (label = prediction)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (label = prediction) / count(*) END AS accuracy
FROM scored""")

CLASS_SUPPORT_SQL = _with(_MODEL_CTES, "SELECT label, count(*)::BIGINT AS support FROM scored GROUP BY label")

CLASS_METRICS_SQL = _with(_MODEL_CTES, "SELECT label, precision, recall, f1 FROM metrics_f1")

SUMMARY_METRICS_SQL = _with(_MODEL_CTES, """
SELECT sum(tp) / sum(support) AS accuracy,
       avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
       sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM metrics_f1""")

HOLDOUT_REPORT_SQL = _with(_MODEL_CTES, """
SELECT m.label, li.category, m.support, m.precision, m.recall, m.f1,
       (SELECT sum(tp) / sum(support) FROM metrics_f1) AS accuracy
FROM metrics_f1 m LEFT JOIN label_index li USING (label)""")

METRICS_BY_DISTRICT_SQL = _with(_MODEL_CTES, """
SELECT district, count(*)::BIGINT AS n, count(*) FILTER (label = prediction)::BIGINT AS correct,
       count(*) FILTER (label = prediction) / count(*) AS accuracy
FROM scored GROUP BY district""")

METRICS_BY_MONTH_SQL = _with(_MODEL_CTES, """
SELECT CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS n, count(*) FILTER (label = prediction)::BIGINT AS correct,
       count(*) FILTER (label = prediction) / count(*) AS accuracy
FROM scored GROUP BY 1""")

MISCLASSIFIED_REPORTS_SQL = _with(_MODEL_CTES, """
SELECT report_id, sentence, category, label, prediction, predicted_category, score
FROM scored WHERE prediction IS DISTINCT FROM label""")

WHITESPACE_TOKENS_SQL = f"""
WITH l AS (SELECT report_id, {_lower('descript')} AS s FROM crime_reports),
t AS (SELECT report_id, s, regexp_replace(s, '[ \\t\\n\\x0B\\f\\r]+$', '') AS trimmed FROM l)
SELECT report_id,
       CASE WHEN s IS NULL THEN []::VARCHAR[]
            WHEN s = '' THEN ['']
            WHEN trimmed = '' THEN []::VARCHAR[]
            ELSE string_split_regex(trimmed, '[ \\t\\n\\x0B\\f\\r]') END AS tokens
FROM t"""

_CENTROID_CTES = """,
dims AS (
  SELECT ts.label, i, sum(ts.c * u.unit[i]) / sum(ts.c) AS x
  FROM train_sent ts JOIN unitv u ON ts.sentence IS NOT DISTINCT FROM u.sentence CROSS JOIN range(1, 17) t(i)
  GROUP BY ts.label, i),
cent AS (
  SELECT c.label, li.category, c.centroid, sqrt(list_sum(list_transform(c.centroid, lambda x: x * x))) AS norm
  FROM (SELECT label, list(x ORDER BY i) AS centroid FROM dims GROUP BY label) c JOIN label_index li USING (label))"""

CLASS_CONFUSABILITY_SQL = _with(_MODEL_CTES + _CENTROID_CTES, """
SELECT a.label AS label_a, b.label AS label_b, a.category AS category_a, b.category AS category_b,
       CASE WHEN a.norm > 0 AND b.norm > 0 THEN list_dot_product(a.centroid, b.centroid) / (a.norm * b.norm) END
         AS cosine
FROM cent a JOIN cent b ON a.label < b.label""")

LATEST_FEED_MESSAGES_SQL = (
    "SELECT report_id, event_id, received_at, occurred_at, district, source, descript FROM (" + _LATEST_FEED + ")"
)

DISTINCT_FEED_MESSAGES_SQL = (
    "SELECT DISTINCT event_id, report_id, received_at, occurred_at, district, source, descript FROM report_feed"
)

FEED_UNKNOWN_WORDS_SQL = _with(_FEATURE_CTES, f""",
vocab AS (SELECT list(word) AS words FROM vec),
w AS (SELECT report_id, {_words(_lower('descript'))} AS words FROM feed_latest)
SELECT report_id, len(w.words)::BIGINT AS words,
       len(list_filter(w.words, lambda x: list_contains(vocab.words, x)))::BIGINT AS known_words,
       list_filter(w.words, lambda x: NOT list_contains(vocab.words, x)) AS unknown
FROM w CROSS JOIN vocab""")

SCORE_FEED_SQL = _with(_FEED_MODEL_CTES, """
SELECT t.report_id, t.event_id, t.sentence, p.prediction, p.predicted_category, p.score
FROM test t LEFT JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence""")

_DAILY_MODEL_CTES = _model_ctes(
    "SELECT * FROM rows WHERE category IS NOT NULL", "SELECT event_id, received_at, sentence FROM feed_msgs"
)

DAILY_CATEGORY_COUNTS_SQL = _with(_DAILY_MODEL_CTES, """
SELECT CAST(t.received_at AT TIME ZONE 'UTC' AS DATE) AS day, p.predicted_category, count(*)::BIGINT AS messages
FROM test t LEFT JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence
GROUP BY 1, 2""")

_ALL_ROWS_MODEL_CTES = _model_ctes("SELECT * FROM rows WHERE category IS NOT NULL", "SELECT * FROM rows WHERE false")

STREAM_CLASS_CENTROIDS_SQL = _with(_ALL_ROWS_MODEL_CTES + _CENTROID_CTES, """
SELECT c.category, li.n::BIGINT AS n, c.centroid FROM cent c JOIN label_index li USING (label)""")

# Five keyed folds: fold f tests its own rows against a model fitted on the other four.
KFOLD_SQL = _with(_FEATURE_CTES, f""",
frows AS (SELECT *, {_bucket('report_id')} AS h,
                 (('0x' || substr(md5('123:' || CAST(report_id AS VARCHAR)), 1, 8))::BIGINT % 5)::INTEGER AS fold
          FROM rows),
folds AS (SELECT range::INTEGER AS f FROM range(5)),
ftrain AS (SELECT f.f, r.* FROM folds f JOIN frows r ON r.fold <> f.f WHERE r.category IS NOT NULL),
ftest AS (SELECT f.f, r.* FROM folds f JOIN frows r ON r.fold = f.f),
fidx AS (
  SELECT f, category, (row_number() OVER (PARTITION BY f ORDER BY n DESC, category ASC) - 1)::INTEGER AS label, n
  FROM (SELECT f, category, count(*) AS n FROM ftrain GROUP BY f, category)),
fk AS (SELECT f, count(*)::INTEGER AS k, sum(n) AS train_rows FROM fidx GROUP BY f),
ftrain_sent AS (
  SELECT t.f, t.sentence, li.label, count(*) AS c
  FROM ftrain t JOIN fidx li ON t.f = li.f AND t.category = li.category GROUP BY t.f, t.sentence, li.label),
ftest_sent AS (SELECT DISTINCT f, sentence FROM ftest),
fscores AS (
  SELECT ts.f, ts.sentence, tr.label, sum(tr.c * list_dot_product(a.unit, b.unit)) / sum(tr.c) AS avg_cosine
  FROM ftest_sent ts
  JOIN unitv a ON ts.sentence IS NOT DISTINCT FROM a.sentence
  JOIN ftrain_sent tr ON tr.f = ts.f
  JOIN unitv b ON tr.sentence IS NOT DISTINCT FROM b.sentence
  GROUP BY ts.f, ts.sentence, tr.label),
fpreds AS (
  SELECT f, sentence, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY f, sentence ORDER BY round(avg_cosine, 12) DESC, label ASC) AS rk
    FROM fscores) WHERE rk = 1),
fscored AS (
  SELECT t.f, coalesce(li.label, k.k) AS label, p.prediction
  FROM ftest t
  JOIN fk k ON k.f = t.f
  LEFT JOIN fidx li ON li.f = t.f AND li.category = t.category
  LEFT JOIN fpreds p ON p.f = t.f AND p.sentence IS NOT DISTINCT FROM t.sentence)
SELECT s.f AS fold, k.train_rows::BIGINT AS train_rows, count(*)::BIGINT AS test_rows,
       count(*) FILTER (s.label = s.prediction)::BIGINT AS correct,
       count(*) FILTER (s.label = s.prediction) / count(*) AS accuracy
FROM fscored s JOIN fk k ON k.f = s.f
GROUP BY s.f, k.train_rows""")

CONFUSED_CATEGORY_PAIRS_SQL = _with(_MODEL_CTES, """,
cm AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction),
sup AS (SELECT label, count(*) AS support FROM scored GROUP BY label)
SELECT cm.label, a.category, cm.prediction, b.category AS predicted_category, cm.n::BIGINT AS n,
       cm.n / sup.support AS share
FROM cm JOIN sup USING (label)
LEFT JOIN label_index a ON a.label = cm.label
LEFT JOIN label_index b ON b.label = cm.prediction
WHERE cm.label <> cm.prediction""")

_ALL_MESSAGES_MODEL_CTES = _model_ctes(
    "SELECT * FROM rows WHERE category IS NOT NULL",
    "SELECT event_id, report_id, received_at, source, sentence FROM feed_msgs",
)

AMENDED_REPORT_CHANGES_SQL = _with(_ALL_MESSAGES_MODEL_CTES, """,
m AS (
  SELECT t.*, p.predicted_category,
         row_number() OVER (PARTITION BY report_id ORDER BY received_at, event_id) AS first_rk,
         row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC, event_id DESC) AS last_rk,
         count(*) OVER (PARTITION BY report_id) AS messages
  FROM test t LEFT JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence)
SELECT f.report_id, f.messages::BIGINT AS messages, f.event_id AS first_event_id, l.event_id AS latest_event_id,
       f.predicted_category AS first_category, l.predicted_category AS latest_category,
       f.predicted_category IS DISTINCT FROM l.predicted_category AS changed
FROM m f JOIN m l ON f.report_id = l.report_id AND l.last_rk = 1
WHERE f.first_rk = 1 AND f.messages > 1""")

FEED_CATEGORY_SHARES_SQL = _with(_ALL_MESSAGES_MODEL_CTES, """,
c AS (
  SELECT CAST(t.received_at AT TIME ZONE 'UTC' AS DATE) AS day, t.source, p.predicted_category, count(*) AS messages
  FROM test t LEFT JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence
  GROUP BY 1, 2, 3)
SELECT day, source, predicted_category, messages::BIGINT AS messages,
       messages / sum(messages) OVER (PARTITION BY day, source) AS share
FROM c""")

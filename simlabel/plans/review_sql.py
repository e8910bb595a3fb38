"""Expected-result SQL (DuckDB dialect) of the jobs on reviewed reports."""

from __future__ import annotations

from simlabel.plans.report_sql import _FEED_MODEL_CTES, _MODEL_CTES, _bucket, _lower, _model_ctes, _with

_TRUTH = """
truth AS (
  SELECT report_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY reviewed_at DESC, review_id DESC) AS rn FROM feed_reviews)
  WHERE rn = 1 AND category IS NOT NULL)"""

FEED_REVIEW_REPORT_SQL = _with(_FEED_MODEL_CTES, f""",{_TRUTH},
compared AS (
  SELECT r.category, p.predicted_category AS predicted
  FROM truth r JOIN test t USING (report_id) JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence),
totals AS (
  SELECT category, count(*)::BIGINT AS support, count(*) FILTER (category = predicted) AS tp,
         (SELECT count(*) FROM compared o WHERE o.predicted = c.category) AS predicted
  FROM compared c GROUP BY category),
rates AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision, tp / support AS recall FROM totals)
SELECT category, category IN (SELECT category FROM label_index) AS known, support, precision, recall,
       CASE WHEN tp > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       (SELECT count(*) FILTER (category = predicted) / count(*) FROM compared) AS accuracy
FROM rates""")

ROUTE_FEED_REPORTS_SQL = _with(
    _MODEL_CTES.replace("SELECT DISTINCT sentence FROM test)", f"SELECT DISTINCT sentence FROM test UNION SELECT {_lower('descript')} FROM feed_latest)"),
    f""",
rated AS (SELECT prediction, round(score, 12) AS score, label = prediction AS correct FROM scored),
running AS (
  SELECT r.prediction, r.score, count(*) AS rows, count(*) FILTER (o.correct) AS correct
  FROM (SELECT DISTINCT prediction, score FROM rated) r JOIN rated o ON o.prediction = r.prediction AND o.score >= r.score
  GROUP BY ALL),
thresholds AS (SELECT prediction, min(score) AS threshold FROM running WHERE correct >= 0.9 * rows GROUP BY prediction)
SELECT f.report_id, f.event_id, p.prediction, p.predicted_category, p.score, t.threshold,
       CASE WHEN round(p.score, 12) >= t.threshold THEN 'automatic' ELSE 'manual' END AS route
FROM feed_latest f JOIN preds p ON {_lower('f.descript')} IS NOT DISTINCT FROM p.sentence LEFT JOIN thresholds t USING (prediction)""",
)

_REVIEWED = f"""(SELECT f.report_id, {_lower('f.descript')} AS sentence, r.category, {_bucket('f.report_id')} < 6000 AS train
  FROM feed_latest f JOIN (WITH {_TRUTH} SELECT * FROM truth) r USING (report_id))"""


def _trial(train_sql: str, name: str) -> str:
    """Training rows, tested rows and correct ones of a model fitted on the given rows."""
    ctes = _model_ctes(train_sql, f"SELECT * FROM {_REVIEWED} WHERE NOT train")
    return f"""(WITH {ctes}
SELECT '{name}' AS model, (SELECT count(*) FROM train)::BIGINT AS training_rows, count(*)::BIGINT AS test_rows,
       count(*) FILTER (t.category = p.predicted_category)::BIGINT AS correct
FROM test t JOIN preds p ON t.sentence IS NOT DISTINCT FROM p.sentence)"""


_LABELLED = "SELECT sentence, category FROM rows WHERE category IS NOT NULL"
RETRAIN_FROM_REVIEWS_SQL = f"""
WITH trials AS (
  SELECT * FROM {_trial(_LABELLED, 'current')}
  UNION ALL SELECT * FROM {_trial(f"{_LABELLED} UNION ALL SELECT sentence, category FROM {_REVIEWED} WHERE train", 'retrained')})
SELECT *, CASE WHEN test_rows > 0 THEN correct / test_rows END AS accuracy,
       model = (SELECT model FROM trials ORDER BY correct DESC, model LIMIT 1) AS chosen
FROM trials"""

STREAM_REVIEW_ACCURACY_SQL = _with(
    _model_ctes("SELECT * FROM rows WHERE category IS NOT NULL", "SELECT * FROM feed_msgs"),
    """,
reviews AS (SELECT DISTINCT * FROM feed_reviews WHERE category IS NOT NULL),
judged AS (
  SELECT r.review_id, r.reviewed_at, r.category, p.predicted_category
  FROM reviews r JOIN feed_msgs m ON m.report_id = r.report_id AND m.received_at <= r.reviewed_at
  JOIN preds p ON m.sentence IS NOT DISTINCT FROM p.sentence
  QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY m.received_at DESC, m.event_id DESC) = 1)
SELECT reviewed_at::DATE AS day, count(*)::BIGINT AS reviews, count(*) FILTER (category = predicted_category)::BIGINT AS correct,
       count(*) FILTER (category = predicted_category) / count(*) AS accuracy
FROM judged GROUP BY day""",
)

SCORE_FEED_BY_SOURCE_SQL = _with(
    _model_ctes("SELECT * FROM rows WHERE category IS NOT NULL", "SELECT * FROM feed_msgs"),
    """,
counts AS (
  SELECT source, received_at::DATE AS day, predicted_category, count(*)::BIGINT AS messages
  FROM feed_msgs m JOIN preds p ON m.sentence IS NOT DISTINCT FROM p.sentence GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY source, day) AS share,
       sum(messages) OVER (PARTITION BY day, predicted_category) / sum(messages) OVER (PARTITION BY day) AS day_share
FROM counts""",
)

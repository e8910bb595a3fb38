"""Expected-result SQL (DuckDB dialect) of the rolling backtest: every month reads all earlier rows anew."""

from __future__ import annotations

from simlabel.plans.report_sql import _FEATURE_CTES, _lower, _with

ROLLING_BACKTEST_SQL = _with(_FEATURE_CTES, f""",
filed AS (
  SELECT date_trunc('month', filed_at AT TIME ZONE 'UTC')::DATE AS month, {_lower('descript')} AS sentence, category
  FROM crime_reports WHERE filed_at IS NOT NULL),
months AS (SELECT DISTINCT month FROM filed),
earlier AS (
  SELECT m.month, f.category, f.sentence, count(*) AS c
  FROM months m JOIN filed f ON f.month < m.month WHERE f.category IS NOT NULL GROUP BY ALL),
classes AS (
  SELECT month, category, sum(c) AS n, row_number() OVER (PARTITION BY month ORDER BY sum(c) DESC, category) AS label
  FROM earlier GROUP BY month, category),
means AS (
  SELECT month, category, i, sum(c * u.unit[i]) / sum(c) AS x
  FROM earlier e JOIN unitv u ON e.sentence IS NOT DISTINCT FROM u.sentence CROSS JOIN range(1, 17) t(i) GROUP BY ALL),
centres AS (SELECT month, category, list(x ORDER BY i) AS centroid FROM means GROUP BY ALL),
told AS (
  SELECT s.month, s.sentence, c.category
  FROM (SELECT DISTINCT month, sentence FROM filed) s JOIN unitv u ON s.sentence IS NOT DISTINCT FROM u.sentence
  JOIN centres c USING (month) JOIN classes k ON k.month = c.month AND k.category = c.category
  QUALIFY row_number() OVER (PARTITION BY s.month, s.sentence ORDER BY round(list_dot_product(u.unit, c.centroid), 12) DESC, k.label) = 1)
SELECT f.month, (SELECT sum(n) FROM classes k WHERE k.month = f.month)::BIGINT AS train_rows, count(*)::BIGINT AS test_rows,
       count(*) FILTER (k.label IS NULL)::BIGINT AS unseen_rows, count(*) FILTER (t.category = f.category)::BIGINT AS correct,
       count(*) FILTER (t.category = f.category) / count(*) AS accuracy
FROM filed f JOIN told t ON t.month = f.month AND t.sentence IS NOT DISTINCT FROM f.sentence
LEFT JOIN classes k ON k.month = f.month AND k.category = f.category
GROUP BY f.month""")

"""Expected-result SQL (DuckDB dialect) of classification after a text search, over all pairs of texts."""

from __future__ import annotations

from simlabel.plans.report_sql import _MODEL_CTES, _with

SEARCH_THEN_CLASSIFY_SQL = _with(_MODEL_CTES, """,
docs AS (SELECT DISTINCT t.sentence, u.words FROM train t JOIN unitv u ON t.sentence = u.sentence WHERE len(u.words) > 0),
size AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM docs),
terms AS (SELECT sentence, len(words) AS length, unnest(words) AS word FROM docs),
postings AS (SELECT sentence, length, word, count(*) AS f FROM terms GROUP BY ALL),
holding AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
weights AS (
  SELECT sentence, word,
         ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS weight
  FROM postings JOIN holding USING (word) CROSS JOIN size),
asked AS (SELECT DISTINCT sentence, word FROM (
  SELECT t.sentence, unnest(u.words) AS word FROM test_sent t JOIN unitv u ON t.sentence = u.sentence)),
matches AS (
  SELECT a.sentence, w.sentence AS found, sum(weight) AS match FROM asked a JOIN weights w USING (word) GROUP BY ALL),
chosen AS (
  SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY sentence ORDER BY round(match, 9) DESC, found) <= 10),
label_scores AS (
  SELECT c.sentence, tr.label, sum(tr.c * list_dot_product(a.unit, b.unit)) / sum(tr.c) AS score
  FROM chosen c JOIN train_sent tr ON c.found = tr.sentence
  JOIN unitv a ON c.sentence = a.sentence JOIN unitv b ON c.found = b.sentence
  GROUP BY ALL),
top AS (
  SELECT * FROM label_scores
  QUALIFY row_number() OVER (PARTITION BY sentence ORDER BY round(score, 12) DESC, label) = 1)
SELECT t.sentence, coalesce(p.label, 0)::INTEGER AS prediction, li.category AS predicted_category,
       coalesce(p.score, 0.0) AS score
FROM test_sent t LEFT JOIN top p ON t.sentence = p.sentence JOIN label_index li ON li.label = coalesce(p.label, 0)""")

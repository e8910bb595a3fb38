"""Expected-result SQL (DuckDB dialect) of the evidence jobs, over all pairs of texts."""

from __future__ import annotations

from simlabel.plans.report_sql import _MODEL_CTES, _with

NEAREST_TRAINING_REPORTS_SQL = _with(_MODEL_CTES, """,
reports AS (SELECT DISTINCT report_id, sentence, category FROM train),
pairs AS (
  SELECT t.sentence, r.report_id, r.category, list_dot_product(a.unit, b.unit) AS cosine
  FROM test_sent t JOIN unitv a ON t.sentence IS NOT DISTINCT FROM a.sentence
  CROSS JOIN reports r JOIN unitv b ON r.sentence IS NOT DISTINCT FROM b.sentence)
SELECT sentence, row_number() OVER (PARTITION BY sentence ORDER BY round(cosine, 12) DESC, report_id)::INTEGER AS rank,
       report_id, category, cosine
FROM pairs QUALIFY rank <= 5""")

NEAREST_TRAINING_TEXTS_BY_WORDS_SQL = _with(_MODEL_CTES, """,
counts AS (SELECT sentence, category, count(*) AS n FROM train GROUP BY ALL),
texts AS (SELECT sentence, first(category ORDER BY n DESC, category) AS category, sum(n)::BIGINT AS training_rows FROM counts GROUP BY sentence),
pairs AS (
  SELECT t.sentence, r.sentence AS training_sentence, r.category, r.training_rows, list_dot_product(a.unit, b.unit) AS cosine
  FROM test_sent t JOIN unitv a ON t.sentence = a.sentence
  JOIN texts r ON true JOIN unitv b ON r.sentence = b.sentence WHERE list_has_any(a.words, b.words))
SELECT sentence, row_number() OVER (PARTITION BY sentence ORDER BY round(cosine, 12) DESC, training_sentence)::INTEGER AS rank,
       training_sentence, category, training_rows, cosine
FROM pairs QUALIFY rank <= 5""")

PREDICTION_WORD_CONTRIBUTIONS_SQL = _with(_MODEL_CTES, """,
words AS (
  SELECT sentence, word, count(*) AS occurrences
  FROM (SELECT t.sentence, unnest(u.words) AS word FROM test_sent t JOIN unitv u ON t.sentence = u.sentence) GROUP BY ALL),
terms AS (SELECT w.*, v.vector FROM words w JOIN vec v USING (word)),
sums AS (SELECT sentence, i, sum(occurrences * vector[i]) AS s FROM terms CROSS JOIN range(1, 17) t(i) GROUP BY ALL),
lengths AS (SELECT sentence, sqrt(sum(s * s)) AS length FROM sums GROUP BY sentence HAVING sum(s * s) > 0),
means AS (
  SELECT ts.label, i, sum(ts.c * u.unit[i]) / sum(ts.c) AS x
  FROM train_sent ts JOIN unitv u ON ts.sentence IS NOT DISTINCT FROM u.sentence CROSS JOIN range(1, 17) t(i) GROUP BY ts.label, i),
centres AS (SELECT label, list(x ORDER BY i) AS centroid FROM means GROUP BY label)
SELECT t.sentence, t.word, p.prediction, p.predicted_category, t.occurrences::BIGINT AS occurrences,
       t.occurrences * list_dot_product(t.vector, c.centroid) / l.length AS contribution
FROM terms t JOIN lengths l USING (sentence) JOIN preds p USING (sentence) JOIN centres c ON c.label = p.prediction""")

"""Expected-result SQL (DuckDB dialect) for the jobs on the shared tables, used to test them."""

from __future__ import annotations

# Nearest mean cosine on labelled vectors, scored against every training row.
VECTOR_HOLDOUT_SQL = """
WITH usable AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))),
u AS (
  SELECT vec_id, label,
         CASE WHEN list_sum(list_transform(e, lambda x: x * x)) > 0
              THEN list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y))))
              ELSE e END AS unit,
         CASE WHEN (('0x' || substr(md5('123:' || CAST(vec_id AS VARCHAR)), 1, 8))::BIGINT % 10000) < 6000
              THEN 'train' ELSE 'test' END AS side
  FROM usable),
scores AS (
  SELECT te.vec_id, te.label AS true_label, tr.label, avg(list_dot_product(te.unit, tr.unit)) AS score
  FROM u te CROSS JOIN u tr
  WHERE te.side = 'test' AND tr.side = 'train' AND tr.label IS NOT NULL
  GROUP BY te.vec_id, te.label, tr.label),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 12) DESC, label ASC) AS rk FROM scores)
SELECT vec_id, true_label AS label, label AS prediction, score FROM ranked WHERE rk = 1"""

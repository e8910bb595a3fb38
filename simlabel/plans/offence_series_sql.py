"""Expected-result SQL (DuckDB dialect) of the offence series: every pair of reports within two weeks."""

from __future__ import annotations

from simlabel.plans.report_sql import _FEATURE_CTES, _lower, _with

REPEAT_OFFENCES_SQL = _with(_FEATURE_CTES, f""",
placed AS (
  SELECT DISTINCT r.report_id, r.incident_id, r.occurred_at, radians(r.x) AS x, radians(r.y) AS y, u.unit
  FROM crime_reports r JOIN unitv u ON {_lower('r.descript')} IS NOT DISTINCT FROM u.sentence
  WHERE r.x BETWEEN -180 AND 180 AND r.y > -90 AND r.y < 90)
SELECT a.report_id, count(*)::BIGINT AS earlier_reports, arg_max(b.report_id, (b.occurred_at, b.report_id)) AS last_report_id
FROM placed a JOIN placed b ON b.occurred_at < a.occurred_at AND b.occurred_at >= a.occurred_at - INTERVAL 336 HOURS
WHERE a.incident_id <> b.incident_id
  AND 2 * 6371000 * asin(sqrt(sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2)) <= 500
  AND round(list_dot_product(a.unit, b.unit), 12) >= 0.9
GROUP BY a.report_id""")

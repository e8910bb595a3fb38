"""Offence series against SQL over all pairs, and the laws of themes."""

import datetime as dt
import os

import numpy as np
import pytest

from compare import compare, duck
from simlabel.plans import offence_series, offence_series_sql, report_jobs, themes
from simlabel.plans.feed_jobs import feed, latest_reports
from simlabel.operators.embedding import sentence_vectors


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_match_expected_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert compare(offence_series.find_repeat_offences(spark, folder), duck(folder), offence_series_sql.REPEAT_OFFENCES_SQL) == []


def test_series_at_the_edges(spark):
    """Made-up offences across the date line, at equal times, in one incident and exactly 14 days apart."""
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, 0.0, 179.999, 10.0, "theft"), (2, 2, 14.0, -179.999, 10.0, "THEFT"), (3, 2, 13.0, -179.999, 10.0, "theft"),
        (4, 3, 14.0, -179.999, 10.0, "theft"), (5, 4, 14.5, -179.999, 10.0, "arson"), (6, 5, 14.1, 179.999, 10.1, "theft"),
        (7, 6, 20.0, -179.999, 10.0, "unheard"), (8, 7, 20.0, -179.999, 10.0, "unheard"), (9, 8, 27.5, 180.0, 10.0, "theft"), (9, 8, 27.5, 180.0, 10.0, "theft"),
        (10, 9, 28.0, 0.0, 90.0, "theft"), (11, 10, 28.5, 0.0, 90.0, "theft"), (12, 3, 27.6, 180.0, 10.0, "theft"), (13, 11, 40.0, None, None, None),
    ]
    schema = "report_id long, incident_id long, occurred_at timestamp, x double, y double, descript string"
    offences = spark.createDataFrame([(r, i, day + dt.timedelta(days=d), x, y, t) for r, i, d, x, y, t in rows], schema)
    vectors = spark.createDataFrame([("theft", [1.0] + [0.0] * 15), ("arson", [0.0] * 15 + [1.0])], "word string, vector array<double>")
    got = {tuple(r) for r in offence_series.repeat_offences(offences, vectors).collect()}
    # 2 has only 1 before it (3 is of its own incident), 4 has 1 and 3; 9 and 12 come 13.5 and 13.6 days after 2 and 4.
    assert got == {(2, 1, 1), (3, 1, 1), (4, 2, 3), (9, 2, 4), (12, 2, 9)}
    assert offence_series.repeat_offences(offences.limit(0), vectors).count() == 0


def test_themes_keep_their_laws(spark, sf001):
    reports = latest_reports(feed(spark, sf001))
    vectors = report_jobs.word_vectors(spark, sf001)
    found = themes.find_themes(reports, vectors)
    table = {r["theme"]: r for r in found.table.collect()}
    told = {r["sid"]: r for r in found.texts.collect()}
    units = {r["sid"]: np.array(r["unit"]) for r in sentence_vectors(reports, vectors).collect()}
    rows = [r["sid"] for r in reports.select("sid").collect()]
    assert {s for s, u in units.items() if u.any()} == set(told) and len(table) <= 25
    known = [s for s in rows if s in told]
    points, member = np.array([units[s] for s in known]), np.array([told[s]["theme"] for s in known])
    names = sorted(table)
    centres = np.array([points[member == t].mean(0) for t in names])
    for t, centre in zip(names, centres):
        assert np.allclose(table[t]["centre"], centre) and table[t]["reports"] == (member == t).sum() and table[t]["words"]
    apart = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = apart[np.arange(len(points)), np.searchsorted(names, member)]
    assert np.allclose(own, [told[s]["distance"] for s in known])
    assert (own <= apart.min(1) + 1e-9).mean() >= 0.99
    assert (own**2).sum() <= 0.3 * ((points - points.mean(0)) ** 2).sum()


def test_themes_of_every_report(spark, sf001):
    found = themes.discover_feed_themes(spark, sf001)
    assert found.count() == found.select("report_id").distinct().count() == feed(spark, sf001).select("report_id").distinct().count()
    assert found.where("(theme is null) != (distance is null)").count() == 0


def test_no_reports_give_no_themes(spark, sf001):
    nothing = spark.createDataFrame([("a", "unheard"), ("null", None)], "sid string, sentence string")
    for rows in (nothing, nothing.limit(0)):
        found = themes.find_themes(rows, report_jobs.word_vectors(spark, sf001))
        assert found.table.count() == found.texts.count() == 0


def test_reports_of_a_crowded_place_are_sent_to_few_cells(spark):
    # Made-up reports, all within a city and a year.
    rows = spark.range(5000).selectExpr("id", "array(4400000 + id * 7 % 9001, 800000 + id * 13 % 9001, 4500000 + id * 3 % 901 + 0D) as at", "id * 6000000000 as moment")
    cells = offence_series.into_cells(rows.withColumn("at", rows["at"].cast("array<double>")), 500.0, 14 * offence_series.DAY)
    assert cells.count() < 4 * 5000 and cells.where("asks").count() == 5000

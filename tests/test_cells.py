"""Long texts of common words in searches: pairs are never rows, and results equal brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from simlabel.operators import nearest
from simlabel.plans.evidence_jobs import first_reports


def test_common_words_and_long_texts_leave_only_the_nearest(spark, monkeypatch):
    rng = np.random.default_rng(9)
    units = rng.standard_normal((500, 8))
    units[400:] = units[:100]  # ties, which the order decides
    units[::50] = 0
    units /= np.maximum(np.linalg.norm(units, axis=1), 1e-300)[:, None]
    words = [["common"] * (i % 3 > 0) + [f"w{int(x)}" for x in rng.integers(0, 600, 4)] for i in range(500)]
    orders = [f"{'long text ' * 20}{i * 7 % 500:03}" for i in range(500)]
    points = spark.createDataFrame([(i, units[i].tolist(), words[i], orders[i]) for i in range(500)], "key int, unit array<double>, words array<string>, order string")
    queries = points.where("key % 5 = 0").select(F.col("key").alias("query"), "unit", "words")
    cells, compared = [], nearest.compare_in_cells
    monkeypatch.setattr(nearest, "compare_in_cells", lambda *a: cells.append(compared(*a)) or cells[-1])
    got = {tuple(r)[:3] for r in nearest.nearest(queries, points, 4).collect()}
    assert "order" not in cells[-1].columns and cells[-1].count() <= 100 * 3 * 4
    want = set()
    for q in range(0, 500, 5):
        near = sorted((-round(float(np.dot(units[q], units[i])), 12) + 0.0, orders[i], i) for i in range(500) if set(words[q]) & set(words[i]))
        want |= {(q, r, i) for r, (_, _, i) in enumerate(near[:4], 1)}
    assert got == want


def test_search_among_all_points_keeps_only_the_nearest(spark, monkeypatch):
    units = np.random.default_rng(3).standard_normal((300, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    points = spark.createDataFrame([(i, units[i].tolist(), [""], 300 - i) for i in range(300)], "key int, unit array<double>, words array<string>, order long")
    cells, compared = [], nearest.compare_in_cells
    monkeypatch.setattr(nearest, "compare_in_cells", lambda *a: cells.append(compared(*a)) or cells[-1])
    got = {tuple(r)[:3] for r in nearest.nearest(points.select(F.col("key").alias("query"), "unit", "words"), points, 2).collect()}
    assert cells[-1].count() <= 300 * 3 * 2
    assert got == {(q, r, int(i)) for q in range(300) for r, i in enumerate(np.argsort(-(units @ units[q]))[:2], 1)}


def test_a_query_travels_with_nothing_that_grows_with_the_clusters(spark, monkeypatch):
    units = np.random.default_rng(4).standard_normal((200, 4))
    points = spark.createDataFrame([(i, u.tolist(), [""], i) for i, u in enumerate(units)], "key int, unit array<double>, words array<string>, order long")
    sent, compared = [], nearest.compare_in_cells
    monkeypatch.setattr(nearest, "compare_in_cells", lambda *a: sent.append(a[0].columns) or compared(*a))
    nearest.nearest(points.select(F.col("key").alias("query"), "unit", "words"), points, 2)
    assert sent == [["query", "unit", "words"]]


def test_first_reports_of_a_text_count_copies_once(spark):
    rows = [(i // 2, "A", f"t{i // 2 % 3}") for i in range(60)]  # every report twice
    got = {(r["sid"], r["report_id"]) for r in first_reports(spark.createDataFrame(rows, "report_id long, category string, sid string"), 4).collect()}
    assert got == {(f"t{t}", t + 3 * n) for t in range(3) for n in range(4)}

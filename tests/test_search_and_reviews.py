"""Text search, nearest neighbours, thresholds, regression, the review stream and trained jobs, on small made-up rows."""

import datetime as dt
import math
import random

import numpy as np
from simlabel.operators import nearest
from simlabel.operators.quality import sentences_with_same_words
from simlabel.operators.thresholds import precision_thresholds
from simlabel.plans import feed_jobs, regression, report_jobs
from simlabel.plans.feed_jobs import fit_feed_model
from simlabel.streaming.review_stream import stream_review_accuracy

WORDS = [f"w{i}" for i in range(80)]


def unit(v):
    return (v / np.linalg.norm(v)).tolist()


def test_nearest_equals_brute_force_and_skips_clusters(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 8)) * 4
    rows = [(i, unit(centres[i % 12] + rng.standard_normal(8)), [WORDS[i % 5], WORDS[int(rng.integers(80))]], i) for i in range(900)]
    rows += [(900 + i, [0.0] * 8, [WORDS[i % 5]], 900 + i) for i in range(20)]
    points = spark.createDataFrame(rows, "key long, unit array<double>, words array<string>, order long")
    asked = [(1000 + i, unit(centres[i % 12] + rng.standard_normal(8)), [WORDS[i % 7]]) for i in range(40)] + [(2000, [0.0] * 8, ["w1", "w2"]), (2001, [0.0] * 8, [])]
    queries = spark.createDataFrame(asked, "query long, unit array<double>, words array<string>")
    got = {tuple(r)[:3] for r in nearest.nearest(queries, points, 4).collect()}
    want = set()
    for q, u, words in asked:
        near = sorted((-round(float(np.dot(u, v)), 12), order, key) for key, v, own, order in rows if set(words) & set(own))
        want |= {(q, r, key) for r, (_, _, key) in enumerate(near[:4], 1)}
    assert got == want
    clusters = nearest.cluster_points(points)
    everything = len(asked) * len(clusters.centres)
    assert nearest.clusters_to_read(queries.where("size(words) > 0"), clusters, 4).count() < everything / 2


def test_thresholds(spark):
    rng = random.Random(3)
    rows = [(p, round(rng.uniform(-0.2, 1), 2), n := rng.randrange(1, 5), rng.choice([n, n, n, 0])) for p in range(4) for _ in range(200)] + [(9, 0.5, 3, 0)]
    got = dict(map(tuple, precision_thresholds(spark.createDataFrame(rows, "prediction int, score double, rows long, correct long"), 0.8).collect()))
    want = {}
    for p in {r[0] for r in rows}:
        for t in sorted({r[1] for r in rows if r[0] == p}, reverse=True):
            above = [r for r in rows if r[0] == p and r[1] >= t]
            if sum(r[3] for r in above) >= 0.8 * sum(r[2] for r in above):
                want[p] = t
    assert got == want and 9 not in got


def test_regression_beats_similarity(spark, sf001):
    rows = regression.regression_report(spark, sf001).collect()
    supports = {r["label"]: r["support"] for r in report_jobs.holdout_report_fixed_vectors(spark, sf001).collect()}
    assert {r["label"]: r["support"] for r in rows} == supports
    assert rows[0]["accuracy"] >= 0.85
    assert abs(sum(r["recall"] * r["support"] for r in rows) / sum(supports.values()) - rows[0]["accuracy"]) < 1e-9


def test_review_stream_ignores_order_and_restarts(spark, sf001, tmp_path):
    # Made-up reports: the second message on report 1 arrives here after the review that refers to it.
    day = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

    def at(hours):
        return day + dt.timedelta(hours=hours)

    messages = [(1, 1, at(0), "petty theft"), (2, 1, at(5), "burglary of a residence"), (3, 2, at(1), None), (4, 3, at(30), "petty theft")]
    feed = spark.createDataFrame(
        [(e, r, t, t, None, "desk", text) for e, r, t, text in messages],
        "event_id long, report_id long, received_at timestamp, occurred_at timestamp, district string, source string, descript string",
    )
    model = fit_feed_model(spark, sf001)
    told = {r["sentence"]: r["predicted_category"] for r in model.predict(feed.selectExpr("descript as sentence")).collect()}
    reviews = [(1, 1, at(2), told["petty theft"]), (2, 1, at(6), told["burglary of a residence"]), (3, 2, at(7), "OTHER"), (4, 3, at(8), "too early"), (5, 2, at(9), None), (6, 3, at(40), "OTHER")]
    reviewed = spark.createDataFrame(reviews, "review_id long, report_id long, reviewed_at timestamp, category string")
    results = []
    for name, parts in (("at_once", [("event_id > 0", "review_id > 0")]), ("late", [("event_id in (1, 3)", "review_id > 2"), ("event_id = 4", "review_id < 5"), ("event_id in (2, 3)", "review_id = 6")])):
        paths = [f"{tmp_path}/{name}/{t}" for t in ("feed", "reviews", "out", "progress")]
        for some_messages, some_reviews in parts:
            feed.where(some_messages).write.mode("append").parquet(paths[0])
            reviewed.where(some_reviews).write.mode("append").parquet(paths[1])
            found = stream_review_accuracy(spark, paths[0], paths[1], model, paths[2], paths[3])
        results.append(sorted(map(tuple, found.collect())))
    assert results[0] == results[1] == [(dt.date(2026, 5, 1), 3, 2, 2 / 3), (dt.date(2026, 5, 2), 1, 0, 0.0)]


def test_sentences_with_same_words(spark):
    texts = ["THEFT, BICYCLE", "theft of bicycle", "bicycle theft", "theft bicycle bicycle", "arson", "the", None]
    rows = spark.createDataFrame([(t and t.lower(),) for t in texts + texts[:1]], "sentence string")
    assert [(r["words"], r["sentences"], r["rows"], r["example"]) for r in sentences_with_same_words(rows).collect()] == [(["bicycle", "theft"], 3, 4, "bicycle theft")]


def test_trained_jobs(spark, sf001):
    """Values depend on the training run; keys, supports and the floor do not."""
    texts = report_jobs.labelled_reports(spark, sf001).where("side = 'test'").select("sentence").distinct().count()
    found = report_jobs.classify_reports_trained(spark, sf001)
    assert found.count() == found.select("sentence").distinct().count() == texts
    report = report_jobs.holdout_report_trained(spark, sf001).collect()
    assert report[0]["accuracy"] > 0.3 and all(0 <= r["precision"] <= 1 and r["support"] > 0 for r in report)
    reports = feed_jobs.feed(spark, sf001).select("report_id").distinct().count()
    assert feed_jobs.score_feed_trained(spark, sf001).where("predicted_category is not null").count() == reports


def test_vectors_and_square_matrix_keep_their_values(spark, sf001):
    before = {r["word"]: r["vector"] for r in report_jobs.word_vectors(spark, sf001).collect()}
    after = report_jobs.word_vectors_as_ml_and_back(spark, sf001).collect()
    assert after and all(list(r[1]) == before[r[0]] for r in after)
    cells = {(r["label"], r["prediction"]): r["n"] for r in report_jobs.confusion_matrix(spark, sf001).collect()}
    square = report_jobs.confusion_matrix_square(spark, sf001).collect()
    assert {(r["label"], p): n for r in square for p, n in enumerate(tuple(r)[1:]) if n} == cells


def test_trained_vectors_of_a_large_vocabulary_are_joined(spark, sf001, tmp_path):
    from simlabel.plans.classifier import fit_classifier
    from simlabel.plans.experiments import fit_trained_word2vec

    rows = report_jobs.labelled_reports(spark, sf001).where("category is not null").limit(3000)
    vectors, word2vec = fit_trained_word2vec(rows, f"{tmp_path}/vectors", num_partitions=1, max_rows=1000)
    small, large = (fit_classifier(rows, vectors, word2vec=word2vec, max_broadcast_words=n) for n in (10**6, 10))
    assert small.word2vec is word2vec and large.word2vec is None
    scores = [{r["sentence"]: r["score"] for r in m.predict(rows).collect()} for m in (small, large)]
    assert scores[0].keys() == scores[1].keys() and all(abs(scores[0][s] - scores[1][s]) < 1e-5 for s in scores[0])

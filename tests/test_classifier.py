"""The classifier end to end on a two-dimensional hand-worked case, plus plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from simlabel.functions.text import lower_text
from simlabel.operators.evaluation import accuracy, class_metrics
from simlabel.plans.classifier import fit_classifier
from simlabel.plans.experiments import run_holdout

VECTORS = [("east", [2.0, 0.0]), ("north", [0.0, 5.0]), ("slope", [3.0, 4.0]), ("south", [0.0, -2.0])]
TRAIN = [("A", "The East."), ("A", "north, north"), ("B", "a slope")]
TEST = [
    ("B", "east", "B"),
    ("A", "EAST", "B"),
    ("A", "south", "A"),
    ("A", "unknown", "A"),
    ("B", "the", "A"),
    ("B", "slope unknown", "B"),
    ("B", "north", "B"),
    ("A", "slope", "B"),
]


@pytest.fixture(scope="module")
def model(spark):
    vectors = spark.createDataFrame(VECTORS, "word string, vector array<double>")
    train = spark.createDataFrame(TRAIN, "category string, sentence string").withColumn("sentence", lower_text("sentence"))
    return fit_classifier(train, vectors, dim=2)


def test_centroids_not_renormalised(model):
    got = {r["category"]: (r["label"], r["centroid"]) for r in model.centroids.collect()}
    assert got["A"][0] == 0 and got["A"][1] == pytest.approx([0.5, 0.5])
    assert got["B"][0] == 1 and got["B"][1] == pytest.approx([0.6, 0.8])


def test_predictions_and_ties(spark, model):
    test = spark.createDataFrame([(s,) for _, s, _ in TEST], "sentence string").withColumn(
        "sentence", lower_text("sentence")
    )
    got = {r["sentence"]: (r["predicted_category"], r["score"]) for r in model.predict(test).collect()}
    assert len(got) == 7
    assert got["east"] == ("B", pytest.approx(0.6))
    assert got["south"] == ("A", pytest.approx(-0.5))
    assert got["unknown"] == ("A", 0.0)
    assert got["the"] == ("A", 0.0)
    assert got["slope unknown"] == ("B", pytest.approx(1.0))
    assert got["north"] == ("B", pytest.approx(0.8))


def test_holdout_metrics(spark):
    vectors = spark.createDataFrame(VECTORS, "word string, vector array<double>")
    rows = [("train", c, s) for c, s in TRAIN] + [("test", c, s) for c, s, _ in TEST]
    df = spark.createDataFrame(rows, "side string, category string, sentence string").withColumn(
        "sentence", lower_text("sentence")
    )
    h = run_holdout(df, vectors, dim=2)
    acc = accuracy(h.confusion()).first()
    assert (acc["n"], acc["correct"]) == (8, 5)
    m = {r["label"]: (r["precision"], r["recall"], r["f1"]) for r in class_metrics(h.confusion()).collect()}
    assert m[0] == pytest.approx((2 / 3, 1 / 2, 4 / 7))
    assert m[1] == pytest.approx((3 / 5, 3 / 4, 2 / 3))


def test_scoring_plan_has_no_pairs_and_no_python(spark, model):
    test = spark.createDataFrame([(s,) for _, s, _ in TEST], "sentence string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        model.predict(test).explain(mode="formatted")
    plan = out.getvalue()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_repartitioning_changes_no_prediction(spark, model, sf001):
    from simlabel.sources.tables import read_table

    rows = read_table(spark, sf001, "crime_reports").select(lower_text("descript").alias("sentence"))
    a = {r["sentence"]: r["prediction"] for r in model.predict(rows).collect()}
    b = {r["sentence"]: r["prediction"] for r in model.predict(rows.repartition(7)).collect()}
    assert a == b


def test_scores_bounded_and_units_normed(spark, sf001):
    from simlabel.plans import report_jobs

    scores = report_jobs.class_similarity(spark, sf001)
    bad = scores.where((F.col("avg_cosine") < -1 - 1e-9) | (F.col("avg_cosine") > 1 + 1e-9)).count()
    assert bad == 0
    emb = report_jobs.embed_reports(spark, sf001)
    norms = emb.select(F.sqrt(F.aggregate("unit", F.lit(0.0), lambda a, x: a + x * x)).alias("n"))
    assert norms.where((F.abs(F.col("n") - 1) > 1e-9) & (F.col("n") != 0)).count() == 0


def test_features_carry_words_and_units(spark, model):
    rows = spark.createDataFrame([("the east",), ("slope unknown",), (None,)], "sentence string")
    got = {r["sentence"]: (r["words"], r["unit"]) for r in model.features(rows).collect()}
    assert got["the east"][0] == ["east"] and got["the east"][1] == pytest.approx([1.0, 0.0])
    assert got[None] == ([], [0.0, 0.0])

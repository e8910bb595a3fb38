"""Edge cases: one class, unseen and NULL categories, empty and NULL texts, repeated rows."""

import pytest
from pyspark.sql import functions as F

from simlabel.operators.evaluation import accuracy, class_report
from simlabel.operators.similarity import class_confusability, prediction_margin
from simlabel.plans.classifier import fit_classifier
from simlabel.plans.experiments import run_holdout

VECTORS = [("east", [2.0, 0.0]), ("north", [0.0, 5.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(VECTORS, "word string, vector array<double>")


def test_single_class(spark, vectors):
    train = spark.createDataFrame([("A", "east"), ("A", "north")], "category string, sentence string")
    model = fit_classifier(train, vectors, dim=2)
    assert model.num_classes == 1
    scored = model.sentence_scores(spark.createDataFrame([("east",), (None,)], "sentence string"))
    margin = {r["sentence"]: r for r in prediction_margin(scored, ["sentence"]).collect()}
    assert margin["east"]["prediction"] == 0 and margin["east"]["runner_up"] is None and margin["east"]["margin"] is None
    assert margin[None]["score"] == 0.0
    assert class_confusability(model.centroids, model.classes).count() == 0


def test_unseen_null_and_empty(spark, vectors):
    rows = [
        ("train", "A", "east"),
        ("train", "A", "east"),
        ("train", "B", "north"),
        ("train", None, "north"),
        ("test", "C", "east"),
        ("test", None, "north"),
        ("test", "A", None),
        ("test", "B", ""),
        ("test", "A", "east"),
        ("test", "A", "east"),
    ]
    df = spark.createDataFrame(rows, "side string, category string, sentence string")
    h = run_holdout(df, vectors, dim=2)
    assert h.model.num_classes == 2
    labels = {r["label"]: r["n"] for r in h.model.label_index.collect()}
    assert labels == {0: 2, 1: 1}
    acc = accuracy(h.confusion()).first()
    # Unseen C and NULL take label 2 and are always wrong; NULL and empty text score 0 and get label 0.
    assert (acc["n"], acc["correct"]) == (6, 3)
    report = {r["label"]: r for r in class_report(h.confusion(), h.model.label_index).collect()}
    assert report[2]["category"] is None and report[2]["support"] == 2 and report[2]["recall"] == 0.0
    assert sum(r["support"] for r in report.values()) == 6
    preds = {r["sentence"]: (r["prediction"], r["score"]) for r in h.predictions.collect()}
    assert preds[None] == (0, 0.0) and preds[""] == (0, 0.0)


def test_zero_vector_rows_count_in_centroid(spark, vectors):
    one = fit_classifier(spark.createDataFrame([("A", "east")], "category string, sentence string"), vectors, dim=2)
    two = fit_classifier(
        spark.createDataFrame([("A", "east"), ("A", "zzz")], "category string, sentence string"), vectors, dim=2
    )
    norm_one = one.centroids.first()["norm"]
    norm_two = two.centroids.first()["norm"]
    assert norm_one == pytest.approx(1.0) and norm_two == pytest.approx(0.5)
    assert two.centroids.first()["n"] == 2


def test_repeated_training_rows_each_count(spark, vectors):
    train = spark.createDataFrame(
        [("A", "east")] * 3 + [("A", "north")], "category string, sentence string"
    )
    c = fit_classifier(train, vectors, dim=2).centroids.first()["centroid"]
    assert c == pytest.approx([0.75, 0.25])
    assert train.where(F.col("category") == "A").count() == 4


def test_empty_training_side(spark, vectors):
    df = spark.createDataFrame([("test", "A", "east"), ("test", None, "north")], "side string, category string, sentence string")
    h = run_holdout(df, vectors, dim=2)
    assert h.model.num_classes == 0
    preds = h.predictions.collect()
    assert len(preds) == 2 and all(r["prediction"] is None for r in preds)
    acc = accuracy(h.confusion()).first()
    assert (acc["n"], acc["correct"]) == (2, 0)

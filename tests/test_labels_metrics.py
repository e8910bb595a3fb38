"""Label index and evaluation metrics on hand-worked cases, and against MLlib's metrics."""

import pytest
from pyspark.mllib.evaluation import MulticlassMetrics

from simlabel.operators.evaluation import (
    accuracy,
    class_metrics,
    class_report,
    confusion_matrix,
    summary_metrics,
)
from simlabel.operators.labels import apply_label_index, fit_label_index

PAIRS = [(0, 0), (0, 0), (1, 0), (1, 1), (3, 1), (0, 2)]  # (prediction, label)


def test_label_index_order(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), (None,)], "category string")
    index = fit_label_index(df)
    assert {r["category"]: (r["label"], r["n"]) for r in index.collect()} == {"z": (0, 2), "a": (1, 1), "b": (2, 1)}


def test_label_index_case_and_spaces_matter(spark):
    df = spark.createDataFrame([("BURGLARY",), ("BURGLARY ",), ("Theft",), ("THEFT",), ("THEFT",)], "category string")
    labels = {r["category"]: r["label"] for r in fit_label_index(df).collect()}
    assert len(labels) == 4 and labels["THEFT"] == 0


def test_apply_label_index_unseen(spark):
    index = fit_label_index(spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "category string"))
    test = spark.createDataFrame([(1, "a"), (2, "q"), (3, None)], "id int, category string")
    got = {r["id"]: r["label"] for r in apply_label_index(test, index, 3).collect()}
    assert got == {1: 1, 2: 3, 3: 3}
    assert apply_label_index(test, index, 3, on_unseen="skip").count() == 1
    with pytest.raises(Exception):
        apply_label_index(test, index, 3, on_unseen="error").collect()


@pytest.fixture(scope="module")
def confusion(spark):
    scored = spark.createDataFrame(PAIRS, "prediction int, label int")
    return confusion_matrix(scored)


def test_confusion_long_form_keeps_every_row(confusion):
    assert sum(r["n"] for r in confusion.collect()) == len(PAIRS)


def test_accuracy(confusion):
    r = accuracy(confusion).first()
    assert (r["n"], r["correct"], r["accuracy"]) == (6, 3, 0.5)


def test_accuracy_empty(spark):
    empty = spark.createDataFrame([], "label int, prediction int, n bigint")
    r = accuracy(empty).first()
    assert (r["n"], r["correct"], r["accuracy"]) == (0, 0, None)


def test_class_metrics_hand_worked(confusion):
    got = {r["label"]: (r["precision"], r["recall"], r["f1"]) for r in class_metrics(confusion).collect()}
    assert set(got) == {0, 1, 2}
    assert got[0] == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert got[1] == pytest.approx((0.5, 0.5, 0.5))
    assert got[2] == (0.0, 0.0, 0.0)


def test_metrics_match_mllib(spark, confusion):
    mllib = MulticlassMetrics(spark.sparkContext.parallelize([(float(p), float(l)) for p, l in PAIRS]))
    for r in class_report(confusion).collect():
        label = float(r["label"])
        assert r["precision"] == pytest.approx(mllib.precision(label))
        assert r["recall"] == pytest.approx(mllib.recall(label))
        assert r["f1"] == pytest.approx(mllib.fMeasure(label))
        assert r["accuracy"] == pytest.approx(mllib.accuracy)
    s = summary_metrics(confusion).first()
    assert s["weighted_recall"] == pytest.approx(s["accuracy"])
    assert s["weighted_precision"] == pytest.approx(mllib.weightedPrecision)
    assert s["weighted_f1"] == pytest.approx(mllib.weightedFMeasure())


def test_label_index_matches_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer
    from pyspark.sql import functions as F

    from simlabel.plans import report_jobs

    rows = report_jobs.labelled_reports(spark, sf001)
    train = rows.where((F.col("side") == "train") & F.col("category").isNotNull())
    ours = {r["category"]: r["label"] for r in fit_label_index(train).collect()}
    twin = StringIndexer(inputCol="category", outputCol="idx", stringOrderType="frequencyDesc").fit(train)
    assert {c: i for i, c in enumerate(twin.labels)} == ours

    test = rows.where(F.col("side") == "test").where(F.col("category").isin(list(ours)))
    mine = apply_label_index(test, fit_label_index(train), len(ours))
    theirs = twin.transform(mine)
    assert theirs.where(F.col("idx").cast("int") != F.col("label")).count() == 0

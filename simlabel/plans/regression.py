"""A multinomial logistic regression over sentence vectors, evaluated like the similarity classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.operators.corpus import TEST, TRAIN, count_by_sentence, distinct_sentences
from simlabel.operators.embedding import sentence_vectors
from simlabel.operators.evaluation import class_report, scored_counts
from simlabel.operators.labels import apply_label_index, fit_label_index
from simlabel.plans.experiments import save_report
from simlabel.plans.report_jobs import labelled_reports, word_vectors
from simlabel.session import materialize, new_work_dir


def fit_regression(counts: DataFrame, units: DataFrame, labels: DataFrame, steps: int = 300) -> LogisticRegressionModel:
    """Fit on training rows counted per (sentence key, category); ``units`` has the vector of each key.

    A text that is repeated in many rows is one weighted example, so each step of the optimiser
    reads the distinct texts, not the rows.
    """
    rows = counts.join(F.broadcast(labels.select("category", "label")), "category").join(units, "sid")
    examples = materialize(rows.select(F.col("label").cast("double"), F.col("rows").cast("double"), "unit"), "examples")
    examples = examples.withColumn("features", array_to_vector("unit")).select("label", "rows", "features").persist()
    try:
        return LogisticRegression(family="multinomial", weightCol="rows", maxIter=steps, tol=1e-7).fit(examples)
    finally:
        examples.unpersist()


def regression_holdout(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Fit on rows whose side is 'train', evaluate all others: the per-class report.

    Equal sentences get equal predictions.  A test category that training lacks, and NULL, has an
    extra label and counts as wrong.  The model and the report are saved as tables.
    """
    model_dir = new_work_dir(rows.sparkSession, "regression")
    train = rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull())
    counts = materialize(count_by_sentence(train, ("category",)), "sentence_counts")
    labels = materialize(fit_label_index(counts, weight_col="rows"), "label_index")
    test = apply_label_index(rows.where(F.col("side") == TEST), labels, labels.count())
    test = materialize(count_by_sentence(test, ("label",)), "test_counts")
    both = distinct_sentences(counts.select("sid", "sentence").union(test.select("sid", "sentence")))
    units = materialize(sentence_vectors(both, vectors).select("sid", "unit"), "units")
    model = fit_regression(counts, units, labels)
    model.write().save(f"{model_dir}/model")
    known = test.select("sid").distinct().join(units, "sid").withColumn("features", array_to_vector("unit"))
    predictions = model.transform(known).select("sid", F.col("prediction").cast("int").alias("prediction"))
    return save_report(class_report(scored_counts(test, predictions, weight_col="rows"), labels), f"{model_dir}/report")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-class report of a logistic regression on the keyed split of the labelled reports."""
    return regression_holdout(labelled_reports(spark, data_dir), word_vectors(spark, data_dir))

"""Jobs on incoming reports and the categories that reviewers gave them later.

A report's true category is that of its latest review: greatest ``reviewed_at``, ties to the
greatest ``review_id``.  Reports without a review, or whose latest review is undecided, are not
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.operators.corpus import TRAIN, split_keyed
from simlabel.operators.evaluation import class_report, confusion_matrix
from simlabel.operators.thresholds import precision_thresholds
from simlabel.plans.classifier import ClassifierModel, fit_classifier
from simlabel.plans.experiments import run_holdout
from simlabel.plans.feed_jobs import classify_reports, feed, fit_feed_model, labelled_training_rows, latest_reports
from simlabel.plans.report_jobs import labelled_reports
from simlabel.session import materialize, new_work_dir
from simlabel.sources.tables import read_table


def reviewed_categories(reviews: DataFrame) -> DataFrame:
    """``report_id, category`` by the latest review of each report, undecided ones left out."""
    latest = F.max_by(F.struct("category"), F.struct("reviewed_at", "review_id"))
    return reviews.groupBy("report_id").agg(latest.alias("latest")).select("report_id", "latest.category").where("category is not null")


def feed_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true category of the reviewed reports: whether the model knows it, support, precision, recall, F1; overall accuracy."""
    model = fit_feed_model(spark, data_dir)
    scored = classify_reports(model, latest_reports(feed(spark, data_dir))).select("report_id", F.col("predicted_category").alias("prediction"))
    truth = reviewed_categories(read_table(spark, data_dir, "feed_reviews")).withColumnRenamed("category", "label")
    report = class_report(materialize(confusion_matrix(scored.join(truth, "report_id")), "confusion")).drop("category")
    known = F.broadcast(model.label_index.select(F.col("category").alias("label"), F.lit(True).alias("known")))
    return report.join(known, "label", "left").select(
        F.col("label").alias("category"), F.coalesce("known", F.lit(False)).alias("known"), "support", "precision", "recall", "f1", "accuracy"
    )


def route_feed_reports(spark: SparkSession, data_dir: str, precision: float = 0.9) -> DataFrame:
    """Each incoming report with its prediction and whether it can be taken unseen ('automatic') or not ('manual').

    A prediction is taken unseen if its score reaches the threshold from which on ``precision`` of
    the held-out reports with that prediction were right.
    """
    h = run_holdout(labelled_reports(spark, data_dir), read_table(spark, data_dir, "word_vectors"))
    tested = h.test_counts.join(h.predictions.select("sid", "prediction", "score"), "sid")
    right = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)
    thresholds = materialize(precision_thresholds(tested.withColumn("correct", right), precision), "thresholds")
    scored = classify_reports(h.model, latest_reports(feed(spark, data_dir))).join(F.broadcast(thresholds), "prediction", "left")
    route = F.when(F.round("score", 12) >= F.col("threshold"), "automatic").otherwise("manual")
    return scored.select("report_id", "event_id", "prediction", "predicted_category", "score", "threshold", route.alias("route"))


def publish(model: ClassifierModel, path: str) -> None:
    """Save a model's label index and centroids where ``load_classifier`` opens them."""
    model.label_index.write.parquet(f"{path}/label_index")
    model.centroids.write.parquet(f"{path}/centroids")


def retrain_from_reviews(spark: SparkSession, data_dir: str, published_dir: str | None = None) -> DataFrame:
    """The current model and one refitted with reviewed reports, compared on reviewed reports that neither has seen.

    The one with more correct reports is published, the current one if they are equal.
    """
    vectors, labelled = read_table(spark, data_dir, "word_vectors"), labelled_training_rows(spark, data_dir)
    truth = reviewed_categories(read_table(spark, data_dir, "feed_reviews"))
    reviewed = latest_reports(feed(spark, data_dir)).select("report_id", "sentence").join(truth, "report_id")
    reviewed = materialize(split_keyed(reviewed), "reviewed_reports")
    added = reviewed.where(F.col("side") == TRAIN).select("sentence", "category")
    models = {"current": fit_classifier(labelled, vectors), "retrained": fit_classifier(labelled.union(added), vectors)}
    test = materialize(reviewed.where(F.col("side") != TRAIN).groupBy("sentence", "category").agg(F.count(F.lit(1)).alias("rows")), "unseen_reports")
    results = []
    for name, model in models.items():
        predicted = model.predict(test, keep_distinct=False).select("sentence", "predicted_category")
        # A report without text has a prediction, too.
        joined = test.join(predicted, test["sentence"].eqNullSafe(predicted["sentence"]))
        right = F.when(F.col("category") == F.col("predicted_category"), F.col("rows"))
        tested, correct = joined.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum(right), F.lit(0))).first()
        trained = model.label_index.agg(F.sum("n")).first()[0] or 0
        results.append((name, trained, tested, correct, correct / tested if tested else None))
    chosen = max(results, key=lambda r: r[3])[0]
    publish(models[chosen], published_dir or new_work_dir(spark, "published_model"))
    schema = "model string, training_rows long, test_rows long, correct long, accuracy double, chosen boolean"
    return spark.createDataFrame([(*r, r[0] == chosen) for r in results], schema)

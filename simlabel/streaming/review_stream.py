"""Accuracy of the live classifier, from the stream of incoming reports and the stream of later reviews.

A review refers to the version of its report that was current at that time.  A message can arrive
here after the review that refers to it, however late, so nothing is decided while the streams
run: each micro-batch is logged under its batch id, messages with the category predicted for them,
and the logs are joined by report and time when the result is read.  The result therefore depends
on neither the batches nor on which stream runs ahead, and a batch replayed after a failure
replaces what it logged before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.time import utc_date
from simlabel.operators.feed import append_changes
from simlabel.plans.classifier import ClassifierModel
from simlabel.session import new_work_dir
from simlabel.sources.tables import table_stream_path
from simlabel.streaming.feed_stream import _feed_model, classify_feed_stream, read_stream, run_available

REVIEW_SCHEMA = "review_id bigint, report_id bigint, reviewed_at timestamp, category string"
MESSAGE_SCHEMA = "event_id bigint, report_id bigint, received_at timestamp, predicted_category string"


def log_reviews(spark: SparkSession, source_path: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append every incoming review that names a category to a table, each micro-batch under its own id."""

    def log(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.where("category is not null"), table_dir, batch_id)

    stream = read_stream(spark, source_path, REVIEW_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint_dir))


def review_accuracy(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """``day, reviews, correct, accuracy`` by the UTC date of the review.

    Of a report's messages up to the review, the latest counts (ties: the greatest ``event_id``).
    Reviews without one are left out; repeated messages and reviews change nothing.
    """
    current = F.max_by("predicted_category", F.struct("received_at", "event_id"))
    judged = (
        reviews.dropDuplicates(["review_id"])
        .join(messages.select("report_id", "event_id", "received_at", "predicted_category"), "report_id")
        .where("received_at <= reviewed_at")
        .groupBy("review_id", "reviewed_at", "category")
        .agg(current.alias("predicted"))
    )
    correct = F.count_if(F.col("category") == F.col("predicted"))
    days = judged.groupBy(utc_date("reviewed_at").alias("day")).agg(F.count(F.lit(1)).alias("reviews"), correct.alias("correct"))
    return days.withColumn("accuracy", F.col("correct") / F.col("reviews"))


def stream_review_accuracy(
    spark: SparkSession,
    feed_path: str,
    reviews_path: str,
    model: ClassifierModel,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in what has arrived of both streams since the last run, and give the accuracy day by day so far."""
    classify_feed_stream(spark, feed_path, model, f"{out_dir}/messages", f"{checkpoint_dir}/messages", max_files_per_trigger)
    log_reviews(spark, reviews_path, f"{out_dir}/reviews", f"{checkpoint_dir}/reviews", max_files_per_trigger)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out_dir}/messages/changes/batch=*")
    return review_accuracy(messages, spark.read.schema(REVIEW_SCHEMA).parquet(f"{out_dir}/reviews/changes/batch=*"))


def stream_review_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report feed and its reviews into the classifier's accuracy per day."""
    base = new_work_dir(spark, "review_accuracy")
    paths = [table_stream_path(data_dir, name) for name in ("report_feed", "feed_reviews")]
    return stream_review_accuracy(spark, *paths, _feed_model(spark, data_dir), f"{base}/table", f"{base}/checkpoint")

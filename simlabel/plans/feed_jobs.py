"""Jobs on incoming report messages: keep the latest version of each report and classify it.

A report can be delivered twice (identical copies) and amended later (a new message with
a later ``received_at``).  The latest message per report counts: greatest
``received_at``, ties to the greatest ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simlabel.functions.text import lower_text
from simlabel.functions.time import utc_date
from simlabel.operators.corpus import sentence_key
from simlabel.operators.embedding import word_lookup
from simlabel.operators.feed import FEED_COLUMNS, append_changes, latest_messages, read_current
from simlabel.plans.classifier import ClassifierModel, fit_classifier
from simlabel.plans.experiments import fit_trained_word2vec
from simlabel.session import materialize, new_work_dir
from simlabel.sources.tables import read_table

PREDICTION_COLUMNS = ("report_id", "event_id", "sentence", "prediction", "predicted_category", "score")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incoming message table."""
    return read_table(spark, data_dir, "report_feed")


def labelled_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled report with a category, repeats kept, as (sentence, category)."""
    return (
        read_table(spark, data_dir, "crime_reports")
        .where(F.col("category").isNotNull())
        .select(lower_text("descript").alias("sentence"), "category")
    )


def latest_reports(messages: DataFrame) -> DataFrame:
    """Latest message per report_id, with its lower-cased sentence and sentence key, kept as a table."""
    latest = latest_messages(messages)
    return materialize(
        latest.withColumn("sentence", lower_text("descript")).withColumn("sid", sentence_key("sentence")),
        "current_reports",
    )


def classify_reports(model: ClassifierModel, reports: DataFrame) -> DataFrame:
    """One prediction per report: its sentence is classified once per distinct text.

    ``reports`` is a written table (see :func:`latest_reports`), so it is read twice
    rather than copied again.
    """
    predictions = model.predict(reports, keep_distinct=False)
    return reports.select("report_id", "event_id", "sid", "sentence").join(
        predictions.select("sid", "prediction", "predicted_category", "score"), "sid", "left"
    ).select(*PREDICTION_COLUMNS)


def write_keyed_table(df: DataFrame, path: str, key_col: str = "report_id") -> DataFrame:
    """Write ``df`` hash-partitioned by ``key_col`` (one file per partition) and read it back."""
    df.repartition(key_col).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_feed_versions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert every feed message into a current-reports table keyed by report_id.

    The messages are appended as one change set; the table read back holds the latest
    message of each report.  Running it again on the same input changes nothing.
    """
    table_dir = table_dir or new_work_dir(spark, "current_reports")
    append_changes(feed(spark, data_dir).select(*FEED_COLUMNS), table_dir, "report_feed")
    return read_current(spark, table_dir).select(
        "report_id", "event_id", "received_at", "occurred_at", "district", "source", "descript"
    )


def feed_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report (latest message): words, known words and the unknown words in order."""
    reports = latest_reports(feed(spark, data_dir))
    lookup = word_lookup(reports, read_table(spark, data_dir, "word_vectors"))
    return reports.select("report_id", "sid").join(lookup, "sid", "left").select(
        "report_id",
        F.col("n_words").cast("bigint").alias("words"),
        F.col("n_known").cast("bigint").alias("known_words"),
        "unknown",
    )


def fit_feed_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> ClassifierModel:
    """The classifier fitted on every labelled report with the supplied word vectors."""
    return fit_classifier(
        labelled_training_rows(spark, data_dir), read_table(spark, data_dir, "word_vectors"), model_dir=model_dir
    )


def score_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled reports, classify the latest message of each incoming report."""
    model = fit_feed_model(spark, data_dir)
    scored = classify_reports(model, latest_reports(feed(spark, data_dir)))
    return write_keyed_table(scored, f"{model.model_dir}/predictions")


def score_feed_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on all labelled reports, fit, and classify the latest incoming reports."""
    model_dir = new_work_dir(spark, "model")
    train = labelled_training_rows(spark, data_dir)
    vectors, word2vec = fit_trained_word2vec(train, model_dir)
    model = fit_classifier(train, vectors, model_dir=model_dir, word2vec=word2vec)
    scored = classify_reports(model, latest_reports(feed(spark, data_dir)))
    return write_keyed_table(scored, f"{model_dir}/predictions")


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per predicted class on incoming reports: count and approximate 50/90/99th score percentiles."""
    scored = score_feed_batch(spark, data_dir)
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        scored.groupBy(F.col("prediction").alias("label"), "predicted_category")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
        .select(
            "label", "predicted_category", "reports",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once (redelivered copies are identical), with sentence and its key."""
    distinct = (
        messages.select(*FEED_COLUMNS)
        .distinct()
        .withColumn("sentence", lower_text("descript"))
        .withColumn("sid", sentence_key("sentence"))
    )
    return materialize(distinct, "feed_messages")


def amended_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with more than one message: did the latest version change the predicted category?

    One row per such report: the first and latest event ids (ordered by received_at,
    then event_id), their predicted categories and whether they differ.
    """
    model = fit_feed_model(spark, data_dir)
    messages = distinct_messages(feed(spark, data_dir))
    predictions = model.predict(messages, keep_distinct=False).select("sid", "prediction", "predicted_category")
    scored = messages.join(predictions, "sid", "left")
    order = F.struct("received_at", "event_id")
    version = F.struct("event_id", "predicted_category")
    per_report = scored.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by(version, order).alias("_first"),
        F.max_by(version, order).alias("_latest"),
    )
    return per_report.where(F.col("messages") > 1).select(
        "report_id",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("_first.event_id").alias("first_event_id"),
        F.col("_latest.event_id").alias("latest_event_id"),
        F.col("_first.predicted_category").alias("first_category"),
        F.col("_latest.predicted_category").alias("latest_category"),
        (~F.col("_first.predicted_category").eqNullSafe(F.col("_latest.predicted_category"))).alias("changed"),
    )


def feed_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-category mix per intake source and UTC day of arrival, to watch for drift.

    Every distinct message counts; ``share`` is its category's part of that source's day.
    """
    model = fit_feed_model(spark, data_dir)
    messages = distinct_messages(feed(spark, data_dir)).withColumn("day", utc_date("received_at"))
    counts = messages.groupBy("sid", "source", "day").agg(F.count(F.lit(1)).alias("_rows"))
    predictions = model.predict(messages, keep_distinct=False).select("sid", "predicted_category")
    per_category = (
        counts.join(predictions, "sid", "left")
        .groupBy("day", "source", "predicted_category")
        .agg(F.sum("_rows").cast("bigint").alias("messages"))
    )
    day_total = F.sum("messages").over(Window.partitionBy("day", "source"))
    return per_category.withColumn("share", F.col("messages") / day_total)


def score_feed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category mix per source and day next to the day's mix over all sources, to spot a channel that drifts."""
    shares = materialize(feed_category_shares(spark, data_dir), "category_shares")
    of_category, of_day = Window.partitionBy("day", "predicted_category"), Window.partitionBy("day")
    day_share = F.sum("messages").over(of_category) / F.sum("messages").over(of_day)
    return shares.select("source", "day", "predicted_category", "messages", "share", day_share.alias("day_share"))

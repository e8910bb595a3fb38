"""Structured Streaming jobs over incoming report messages and labelled reports.

All queries read Parquet files as a stream with a declared schema, keep their progress
and state in a checkpoint folder under the shared folder, and run until the available
input is processed (``availableNow``), so a stopped job resumes where it left off without
losing or repeating a message.

Upserts are written as one change set per micro-batch, in a folder named by the batch id:
a batch replayed after a failure overwrites its own change set, and the current table is
the latest version of each key over all change sets (merge on read).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.text import lower_text
from simlabel.functions.time import utc_date, utc_month
from simlabel.operators.corpus import sentence_key
from simlabel.operators.embedding import MAX_BROADCAST_WORDS
from simlabel.operators.feed import FEED_COLUMNS, append_changes, latest_messages, read_current
from simlabel.plans.classifier import ClassifierModel
from simlabel.session import new_work_dir
from simlabel.sources.tables import read_table, table_stream_path

FEED_SCHEMA = (
    "event_id bigint, report_id bigint, received_at timestamp, occurred_at timestamp, "
    "district string, source string, descript string"
)
REPORT_SCHEMA = (
    "report_id bigint, incident_id bigint, occurred_at timestamp, filed_at timestamp, category string, "
    "descript string, day_of_week string, district string, resolution string, address string, x double, y double"
)
PREDICTION_COLUMNS = ("report_id", "event_id", "sentence", "prediction", "predicted_category", "score")


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema.

    By default a micro-batch takes every file that has arrived, so a backlog uses the whole cluster.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer) -> None:
    """Start a stream writer, process everything available, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- classified upserts ---------------------------------------------------------------------------------


def current_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted predictions table: the latest version of each report over all change sets."""
    return read_current(spark, table_dir, columns=(*PREDICTION_COLUMNS, "received_at")).select(*PREDICTION_COLUMNS)


def score_feed_stream(
    spark: SparkSession,
    source_path: str,
    model: ClassifierModel,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Classify incoming messages as they arrive and upsert them by report_id, later message wins.

    Each micro-batch keeps its latest message per report, classifies the distinct
    sentences with the model fitted before the stream started, and writes its change set.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_messages(batch).withColumn("sentence", lower_text("descript"))
        latest = latest.withColumn("sid", sentence_key("sentence")).persist()
        try:
            predictions = model.predict(latest, keep_distinct=False)
            scored = latest.select("report_id", "event_id", "received_at", "sid", "sentence").join(
                predictions.select("sid", "prediction", "predicted_category", "score"), "sid", "left"
            )
            append_changes(scored.drop("sid"), table_dir, batch_id)
        finally:
            latest.unpersist()

    stream = read_stream(spark, source_path, FEED_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir))
    return current_predictions(spark, table_dir)


def stream_feed_dedup(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass each message on once: redelivered copies (same event_id) are dropped.

    Copies share their received_at, so a batch is compared with the stored messages of its
    own months alone, however late its files arrive.  Each batch has a folder of its own; a
    batch replayed after a failure is compared with the other batches and overwrites it.
    """
    stored = f"{FEED_SCHEMA}, batch bigint, month date"

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"]).withColumn("month", utc_month(F.col("received_at"))).persist()
        try:
            months = [r["month"] for r in fresh.select("month").distinct().collect()]
            earlier = spark.read.schema(stored).parquet(out_dir).where((F.col("batch") != batch_id) & F.col("month").isin(months))
            new = fresh.join(earlier.select("event_id"), "event_id", "left_anti")
            new.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/batch={batch_id}")
        finally:
            fresh.unpersist()

    # Makes the folder, so that the first batch finds an empty table.
    spark.createDataFrame([], stored).write.mode("append").partitionBy("batch", "month").parquet(out_dir)
    stream = read_stream(spark, source_path, FEED_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(pass_on).option("checkpointLocation", checkpoint_dir))
    return spark.read.schema(stored).parquet(out_dir).select("event_id", *[c for c in FEED_COLUMNS if c != "event_id"])


def _daily_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy(F.window("received_at", "1 day").alias("w"), "predicted_category").agg(
        F.count(F.lit(1)).alias("messages")
    ).select(utc_date(F.col("w.start")).alias("day"), "predicted_category", "messages")


CLASSIFIED_SCHEMA = "event_id bigint, received_at timestamp, predicted_category string"


def classify_feed_stream(
    spark: SparkSession,
    source_path: str,
    model: ClassifierModel,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every incoming message with its predicted category to a classified-messages table.

    Each micro-batch is classified with the batch model (distinct texts only, no Python)
    and written as its own change set, so a replayed batch replaces its own output.
    """
    def classify(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(
            "event_id", "report_id", "received_at", lower_text("descript").alias("sentence")
        ).withColumn("sid", sentence_key("sentence")).persist()
        try:
            predictions = model.predict(messages, keep_distinct=False).select("sid", "predicted_category")
            append_changes(messages.join(predictions, "sid", "left").drop("sid", "sentence"), table_dir, batch_id)
        finally:
            messages.unpersist()

    stream = read_stream(spark, source_path, FEED_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(classify).option("checkpointLocation", checkpoint_dir))


def stream_daily_category_counts(
    spark: SparkSession,
    source_path: str,
    model: ClassifierModel,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages per UTC day of received_at and predicted category, emitted once a day is final.

    Two streams: the first classifies incoming messages into ``<out_dir>/classified``;
    the second reads that table as a stream, drops copies within the lateness
    allowance and appends day windows to ``<out_dir>/days`` when the watermark passes
    them.  When the input is bounded and fully read, the days still open are closed by
    the same aggregation over the messages received after the last emitted day.
    """
    classified_dir, days_dir = f"{out_dir}/classified", f"{out_dir}/days"
    classify_feed_stream(
        spark, source_path, model, classified_dir, f"{checkpoint_dir}/classify", max_files_per_trigger
    )
    changes = f"{classified_dir}/changes/batch=*"
    stream = spark.readStream.schema(CLASSIFIED_SCHEMA).parquet(changes)
    deduped = stream.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    run_available(
        _daily_counts(deduped)
        .writeStream.format("parquet")
        .option("path", days_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/count")
        .outputMode("append")
    )
    emitted = spark.read.schema("day date, predicted_category string, messages bigint").parquet(days_dir)
    # Days are emitted in order once the watermark passes them, so the open days are the
    # ones after the last emitted day; only messages received from then on are re-read.
    last = emitted.agg(F.max("day")).first()[0]
    tail = spark.read.schema(CLASSIFIED_SCHEMA).parquet(changes)
    if last is not None:
        start = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        tail = tail.where(F.col("received_at") >= F.lit(start))
    return emitted.unionByName(_daily_counts(tail.dropDuplicates(["event_id"])))


def stream_class_centroids(
    spark: SparkSession,
    source_path: str,
    word_vectors: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    dim: int = 16,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per category, running row counts and sums of unit vectors, kept as per-batch partial sums.

    Each micro-batch counts its rows per (text, category), embeds the distinct texts and
    writes one partial (count and vector sum per category) under its batch id; a
    replayed batch replaces its own partial, so nothing is counted twice.  The current
    centroids are the summed partials divided by the summed counts.  Rows with NULL
    category are skipped.
    """
    from simlabel.operators.corpus import count_by_sentence
    from simlabel.operators.embedding import sentence_vectors
    from simlabel.operators.word_vectors import usable_word_vectors

    vectors = usable_word_vectors(word_vectors, dim)
    small = vectors.count() <= MAX_BROADCAST_WORDS

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("category").isNotNull()).select(lower_text("descript").alias("sentence"), "category")
        counts = count_by_sentence(rows, ("category",)).persist()
        try:
            units = sentence_vectors(counts, vectors, dim=dim, vectors_checked=True, broadcast=small)
            partial = counts.join(units.select("sid", "unit"), "sid", "left").groupBy("category").agg(
                F.sum("rows").alias("n"),
                *[F.sum(F.col("rows") * F.col("unit")[j]).alias(f"s{j}") for j in range(dim)],
            )
            append_changes(partial, out_dir, batch_id)
        finally:
            counts.unpersist()

    stream = read_stream(spark, source_path, REPORT_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint_dir))
    partials = spark.read.parquet(f"{out_dir}/changes").drop("batch")
    totals = partials.groupBy("category").agg(
        F.sum("n").alias("n"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)]
    )
    centroid = F.array(*[F.col(f"s{j}") / F.col("n").cast("double") for j in range(dim)])
    return totals.select("category", F.col("n").cast("bigint").alias("n"), centroid.alias("centroid"))


# ---- jobs over a data folder --------------------------------------------------------------------------------


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _feed_model(spark: SparkSession, data_dir: str) -> ClassifierModel:
    """Fit on all labelled reports, then load the written model tables for the stream."""
    from simlabel.plans.classifier import load_classifier
    from simlabel.plans.feed_jobs import fit_feed_model

    fitted = fit_feed_model(spark, data_dir)
    return load_classifier(spark, fitted.model_dir, read_table(spark, data_dir, "word_vectors"), fitted.dim)


def score_feed_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report feed through the classifier fitted on all labelled reports."""
    table, checkpoint = _fresh(spark, "feed_predictions")
    return score_feed_stream(spark, table_stream_path(data_dir, "report_feed"), _feed_model(spark, data_dir), table, checkpoint)


def stream_feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report feed, passing each message on once."""
    table, checkpoint = _fresh(spark, "feed_dedup")
    return stream_feed_dedup(spark, table_stream_path(data_dir, "report_feed"), table, checkpoint)


def stream_daily_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the report feed into daily counts per predicted category."""
    table, checkpoint = _fresh(spark, "daily_counts")
    return stream_daily_category_counts(
        spark, table_stream_path(data_dir, "report_feed"), _feed_model(spark, data_dir), table, checkpoint
    )


def stream_class_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled reports into running class centroids."""
    table, checkpoint = _fresh(spark, "stream_centroids")
    return stream_class_centroids(
        spark, table_stream_path(data_dir, "crime_reports"), read_table(spark, data_dir, "word_vectors"), table, checkpoint
    )

"""Evidence behind predictions: the most similar training texts, and each word's share of a score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simlabel.functions.vectors import array_dot, l2_norm
from simlabel.operators.corpus import TEST, TRAIN, distinct_sentences, sentence_key
from simlabel.operators.embedding import broadcast_if_small, sentence_vectors, sentence_words
from simlabel.operators.nearest import nearest
from simlabel.operators.word_vectors import usable_word_vectors
from simlabel.plans.experiments import run_holdout
from simlabel.plans.report_jobs import labelled_reports, word_vectors
from simlabel.session import materialize

VECTOR_ROWS = 200_000  # vectors without long word lists that are compared in one task


def _texts_with_units(rows: DataFrame, vectors: DataFrame, name: str) -> DataFrame:
    """``sid, sentence, unit, words`` of the distinct texts, as a table."""
    texts = materialize(distinct_sentences(rows), name)
    units = sentence_vectors(texts, vectors).select("sid", "unit")
    return materialize(texts.join(units, "sid").withColumn("words", F.array_distinct(sentence_words("sentence"))), f"{name}-units")


def first_reports(reports: DataFrame, k: int) -> DataFrame:
    """``report_id, category, sid`` of the ``k`` reports with the lowest ids of each text.

    Each task passes on only the first reports that it holds of a text, so the shuffle grows with the
    texts, not the reports.  A report that was exported twice counts once; its copies are equal.
    """
    place = F.dense_rank().over(Window.partitionBy("sid").orderBy("report_id"))
    few = reports.withColumn("n", place).where(F.col("n") <= k)
    return few.groupBy("report_id").agg(F.min(F.struct("category", "sid")).alias("r")).select("report_id", "r.*")


def nearest_training_reports(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per distinct test sentence, the ``k`` most similar training reports with their categories.

    Reports of one text are equally similar, and the lower id wins.  So the ``k`` nearest texts,
    each with its first ``k`` reports, hold the ``k`` nearest reports.
    """
    rows, vectors = labelled_reports(spark, data_dir), word_vectors(spark, data_dir)
    train = rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull())
    tests = materialize(distinct_sentences(rows.where(F.col("side") == TEST)), "test-texts")
    # Vectors are kept without their texts, which can be long.
    asked = materialize(sentence_vectors(tests, vectors).select(F.col("sid").alias("query"), "unit"), "test-units")
    units = materialize(sentence_vectors(train.select("sentence"), vectors).select(F.col("sid").alias("key"), "unit"), "training-units")
    reports = materialize(first_reports(train.select("report_id", "category", sentence_key("sentence").alias("sid")), k), "first-reports")
    order = reports.groupBy(F.col("sid").alias("key")).agg(F.min("report_id").alias("order"))
    anything = F.array(F.lit("")).alias("words")
    found = nearest(asked.select("query", "unit", anything), units.join(order, "key").select("key", "unit", anything, "order"), k, VECTOR_ROWS)
    return rank_reports(found, reports, tests, k)


def rank_reports(found: DataFrame, firsts: DataFrame, tests: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest reports from the nearest texts and their first reports: ``sentence, rank, report_id, category, cosine``."""
    order = Window.partitionBy("query").orderBy(F.round("cosine", 12).desc(), "report_id")
    near = found.drop("rank").join(firsts.withColumnRenamed("sid", "key"), "key").withColumn("rank", F.row_number().over(order))
    names = tests.select(F.col("sid").alias("query"), "sentence")
    return near.where(F.col("rank") <= k).join(names, "query").select("sentence", "rank", "report_id", "category", "cosine")


def nearest_training_texts_by_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per distinct test sentence, the ``k`` most similar training texts that share a word with it."""
    rows, vectors = labelled_reports(spark, data_dir), word_vectors(spark, data_dir)
    train = rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull())
    texts = _texts_with_units(train, vectors, "training-texts")
    tests = _texts_with_units(rows.where(F.col("side") == TEST), vectors, "test-texts")
    counts = train.groupBy("sentence", "category").agg(F.count(F.lit(1)).alias("n")).groupBy("sentence").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("category"), F.sum("n").alias("training_rows")
    )
    found = nearest(
        tests.select(F.col("sid").alias("query"), "unit", "words"),
        texts.select(F.col("sid").alias("key"), "unit", "words", F.col("sentence").alias("order")),
        k,
    )
    known = texts.select(F.col("sid").alias("key"), "sentence").join(counts, "sentence").withColumnRenamed("sentence", "training_sentence")
    names = tests.select(F.col("sid").alias("query"), "sentence")
    columns = ("sentence", "rank", "training_sentence", "category", "training_rows", "cosine")
    return found.join(known, "key").join(names, "query").select(*columns)


def prediction_word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence and known word: how much the word adds to the winning score.

    The score is the dot product of the class centroid with the sum of the word vectors, divided by
    that sum's length, so it splits into one term for each word.
    """
    h = run_holdout(labelled_reports(spark, data_dir), word_vectors(spark, data_dir))
    vectors = usable_word_vectors(word_vectors(spark, data_dir)).select("word", "vector")
    texts = h.test_counts.select("sid", "sentence").distinct()
    words = texts.select("sid", F.explode(sentence_words("sentence")).alias("word")).groupBy("sid", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    known = materialize(words.join(broadcast_if_small(vectors, h.model.max_broadcast_words), "word"), "known-words")
    total = F.array(*[F.sum(F.col("occurrences") * F.col("vector")[j]) for j in range(h.model.dim)])
    lengths = known.groupBy("sid").agg(l2_norm(total).alias("length")).where("length > 0")
    centroids = F.broadcast(h.model.centroids.select(F.col("label").alias("prediction"), "centroid"))
    share = F.col("occurrences") * array_dot("vector", "centroid") / F.col("length")
    predictions = h.predictions.select("sid", "sentence", "prediction", "predicted_category")
    return known.join(lengths, "sid").join(predictions, "sid").join(centroids, "prediction").select(
        "sentence", "word", "prediction", "predicted_category", "occurrences", share.alias("contribution")
    )

"""Classification by the training texts that a text search finds, as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.vectors import array_dot
from simlabel.operators.corpus import TEST, TRAIN, count_by_sentence, distinct_sentences
from simlabel.operators.embedding import sentence_vectors, sentence_words
from simlabel.operators.labels import fit_label_index
from simlabel.operators.similarity import TIE_DECIMALS
from simlabel.operators.text_search import best_matches, build_text_index
from simlabel.plans.report_jobs import labelled_reports, word_vectors
from simlabel.session import materialize


def search_then_classify(train: DataFrame, test: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """One row per distinct test sentence: ``sentence, prediction, predicted_category, score``.

    The ``k`` training texts that match the sentence's words best are searched first.  The score
    of a label is the mean cosine to its training rows among those texts, repeats counted.  A
    sentence that finds no text gets label 0 and score 0.
    """
    counts = materialize(count_by_sentence(train.where(F.col("category").isNotNull()), ("category",)), "sentence_counts")
    labels = materialize(fit_label_index(counts, weight_col="rows"), "label_index")
    texts = materialize(distinct_sentences(counts).withColumn("words", sentence_words("sentence")), "training_texts")
    tests = materialize(distinct_sentences(test).withColumn("words", F.array_sort(F.array_distinct(sentence_words("sentence")))), "test_texts")
    tests = tests.withColumn("query", F.md5(F.array_join("words", " ")))
    found = best_matches(
        tests.select("query", "words").dropDuplicates(["query"]),
        build_text_index(texts),
        texts.select(F.col("sid").alias("key"), F.col("sentence").alias("text")),
        k,
    )
    both = distinct_sentences(texts.select("sid", "sentence").union(tests.select("sid", "sentence")))
    units = materialize(sentence_vectors(both, vectors).select("sid", "unit"), "units")
    own = tests.select("query", "sid").join(units, "sid")
    rows = counts.join(F.broadcast(labels.select("category", "label")), "category").select(F.col("sid").alias("key"), "label", "rows")
    near = found.select("query", "key").join(units.select(F.col("sid").alias("key"), F.col("unit").alias("other")), "key")
    scored = own.join(near, "query").select("sid", "key", array_dot("unit", "other").alias("cosine")).join(rows, "key")
    mean = F.sum(F.col("rows") * F.col("cosine")) / F.sum("rows")
    scores = scored.groupBy("sid", "label").agg(mean.alias("score"))
    best = F.max_by(F.struct("label", "score"), F.struct(F.round("score", TIE_DECIMALS), -F.col("label")))
    winners = scores.groupBy("sid").agg(best.alias("best"))
    chosen = tests.select("sid", "sentence").join(winners, "sid", "left").select(
        "sentence", F.coalesce("best.label", F.lit(0)).alias("prediction"), F.coalesce("best.score", F.lit(0.0)).alias("score")
    )
    names = F.broadcast(labels.select(F.col("label").alias("prediction"), F.col("category").alias("predicted_category")))
    return chosen.join(names, "prediction", "left").select("sentence", "prediction", "predicted_category", "score")


def search_then_classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the held-out report texts by the ten training texts that match each best."""
    rows = labelled_reports(spark, data_dir)
    return search_then_classify(rows.where(F.col("side") == TRAIN), rows.where(F.col("side") == TEST), word_vectors(spark, data_dir))

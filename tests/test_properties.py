"""Laws that hold whatever the data: splits, vocabulary, trained vectors, approximations."""

import math

from pyspark.sql import functions as F

from simlabel.plans import feed_jobs, report_jobs, shared_jobs


def test_random_split_is_complete_and_near_share(spark, sf001):
    sides = report_jobs.split_reports_random(spark, sf001)
    n = sides.count()
    assert n == report_jobs.reports(spark, sf001).count()
    t = sides.where(F.col("side") == "train").count()
    assert abs(t / n - 0.6) <= 4 * math.sqrt(0.24 / n) + 1 / n


def test_keyed_split_repeats_share_side(spark, sf001):
    sides = report_jobs.split_reports_keyed(spark, sf001)
    assert sides.groupBy("report_id").agg(F.countDistinct("side").alias("k")).where("k > 1").count() == 0


def test_approx_vocabulary_within_five_percent(spark, sf001):
    approx = report_jobs.approx_vocabulary_size(spark, sf001).first()
    vocab = report_jobs.vocabulary_counts(spark, sf001)
    exact = vocab.count()
    assert abs(approx["distinct_words"] - exact) <= 0.05 * exact
    assert approx["total_words"] == vocab.agg(F.sum("occurrences")).first()[0]


def test_trained_vectors_cover_training_words_only(spark, sf001):
    vectors = report_jobs.train_report_word_vectors(spark, sf001)
    rows = report_jobs.labelled_reports(spark, sf001)
    from simlabel.operators.embedding import sentence_words

    train_words = (
        rows.where((F.col("side") == "train") & F.col("category").isNotNull())
        .select(F.explode(sentence_words("sentence")).alias("word"))
        .distinct()
    )
    assert vectors.select("word").subtract(train_words).count() == 0
    assert train_words.subtract(vectors.select("word")).count() == 0
    assert vectors.where(F.size("vector") != 16).count() == 0


def test_score_quantiles_ordered(spark, sf001):
    q = feed_jobs.approx_score_quantiles(spark, sf001)
    assert q.where((F.col("p50") > F.col("p90")) | (F.col("p90") > F.col("p99"))).count() == 0
    scored = feed_jobs.score_feed_batch(spark, sf001)
    assert q.agg(F.sum("reports")).first()[0] == scored.count()


def test_language_holdout_quality_floor(spark, sf001):
    report = shared_jobs.language_holdout_report(spark, sf001, num_partitions=1).collect()
    assert report[0]["accuracy"] >= 0.95
    assert sum(r["support"] for r in report) == 393


def test_split_corpus_keyed_is_disjoint_and_complete(spark, sf001):
    from simlabel.operators.corpus import split_corpus

    df = report_jobs.reports(spark, sf001).select("report_id")
    train, test = split_corpus(df, key="report_id")
    assert train.count() + test.count() == df.count()
    assert train.join(test, "report_id").count() == 0
    keyed = {r["report_id"]: r["side"] for r in report_jobs.split_reports_keyed(spark, sf001).collect()}
    assert all(keyed[r["report_id"]] == "train" for r in train.collect())

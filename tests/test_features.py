"""The feature chain and one-call classification on hand-made rows."""

import pytest
from pyspark.ml.feature import Word2Vec, Word2VecModel

from simlabel.operators.embedding import sentence_words
from simlabel.plans.classifier import classify
from simlabel.plans.features import featurize
from simlabel.plans.experiments import fit_trained_vectors, fit_trained_word2vec


def test_featurize_supplied_vectors(spark):
    vectors = spark.createDataFrame([("east", [2.0, 0.0]), ("slope", [3.0, 4.0])], "word string, vector array<double>")
    train = spark.createDataFrame([(1, "the east"), (2, "slope unknown")], "id int, sentence string")
    test = spark.createDataFrame([(3, None), (4, "?!")], "id int, sentence string")
    tr, te = featurize(train, test, word_vectors=vectors, dim=2)
    got = {r["id"]: (r["words"], r["embedding"], r["unit"]) for r in tr.collect()}
    assert got[1] == (["east"], [2.0, 0.0], [1.0, 0.0])
    assert got[2][1] == [1.5, 2.0] and got[2][2] == pytest.approx([0.6, 0.8])
    assert {r["id"]: r["unit"] for r in te.collect()} == {3: [0.0, 0.0], 4: [0.0, 0.0]}
    assert "sid" not in tr.columns


def test_trained_embedding_matches_mllib_transform(spark, tmp_path):
    # Made-up sentences for the test.
    rows = [("car taken from garage",), ("bicycle taken from shop",), ("window broken at house",)] * 5
    df = spark.createDataFrame(rows, "sentence string")
    words = df.select("sentence", sentence_words("sentence").alias("words"))
    vectors = fit_trained_vectors(df, str(tmp_path / "m"), dim=4, num_partitions=1)
    (feat,) = featurize(df.limit(3), word_vectors=vectors, dim=4)
    mllib = Word2Vec(vectorSize=4, minCount=0, seed=123, numPartitions=1, inputCol="words", outputCol="e").fit(words)
    expected = {r["sentence"]: r["e"].toArray().tolist() for r in mllib.transform(words).collect()}
    for r in feat.collect():
        assert r["embedding"] == pytest.approx(expected[r["sentence"]], abs=1e-6)


def test_rare_words_of_a_large_vocabulary_get_vectors_from_their_context(spark, tmp_path):
    # Made-up sentences for the test: each has a word of its own between three frequent ones.
    rows = [(f"car rare{i} taken garage",) for i in range(20)] + [("zzz",)]
    df = spark.createDataFrame(rows, "sentence string")
    vectors, model = fit_trained_word2vec(df, str(tmp_path / "m"), dim=4, num_partitions=1, max_words=3)
    trained = Word2VecModel.load(str(tmp_path / "m/word2vec")).getVectors()
    assert model is None and {r["word"] for r in trained.collect()} == {"car", "taken", "garage"}
    found = {r["word"]: r["vector"] for r in vectors.collect()}
    assert found.keys() == {"car", "taken", "garage", "zzz"} | {f"rare{i}" for i in range(20)} and vectors.count() == 24
    mean = [sum(found[w][j] for w in ("car", "taken", "garage")) / 4 for j in range(4)]
    assert found["rare7"] == pytest.approx(mean, abs=1e-6) and found["zzz"] == [0.0] * 4


def test_classify_trains_vectors_when_none_given(spark):
    # Made-up sentences for the test.
    train = spark.createDataFrame(
        [("A", "car taken from garage")] * 6 + [("B", "window broken at house")] * 6, "category string, sentence string"
    )
    test = spark.createDataFrame([("car taken",), ("window broken",), ("zzz",)], "sentence string")
    got = {r["sentence"]: r for r in classify(train, test, num_partitions=1).collect()}
    assert got["zzz"]["prediction"] == 0 and got["zzz"]["score"] == 0.0
    assert all(-1 - 1e-9 <= r["score"] <= 1 + 1e-9 for r in got.values())


def test_embed_sentences_and_score_pairs(spark):
    from pyspark.sql import functions as F

    from simlabel.operators.embedding import embed_sentences
    from simlabel.operators.similarity import score_pairs

    vectors = spark.createDataFrame([("east", [2.0, 0.0]), ("slope", [3.0, 4.0])], "word string, vector array<double>")
    df = spark.createDataFrame([(1, "east"), (2, "slope"), (3, "east"), (4, None)], "id int, sentence string")
    emb = embed_sentences(df, vectors, dim=2)
    assert emb.count() == 4 and "_sid" not in emb.columns
    pairs = emb.alias("a").join(emb.alias("b"), F.col("a.id") + 2 == F.col("b.id")).select(
        F.col("a.unit").alias("u"), F.col("b.unit").alias("v")
    )
    assert sorted(r["dot"] for r in score_pairs(pairs, "u", "v").collect()) == [0.0, 1.0]
    bad = spark.createDataFrame([([1.0], [1.0, 2.0])], "u array<double>, v array<double>")
    with pytest.raises(Exception):
        score_pairs(bad, "u", "v").collect()


def test_holdout_experiment_keyed_matches_report(spark, sf001):
    from pyspark.sql import functions as F

    from simlabel.plans import report_jobs
    from simlabel.plans.experiments import holdout_experiment

    corpus = report_jobs.reports(spark, sf001).select(
        "report_id", F.lower("descript").alias("sentence"), "category"
    )
    got = holdout_experiment(corpus, key="report_id", word_vectors=report_jobs.word_vectors(spark, sf001))
    want = report_jobs.holdout_report_fixed_vectors(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

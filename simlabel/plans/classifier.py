"""The similarity classifier: fit on labelled sentences, predict one class per distinct sentence.

Fitting numbers the training categories, embeds the distinct training sentences and
averages their unit vectors per class.  The label index and the centroids are written as
model tables under a shared folder and read back, which cuts the lineage: scoring never
recomputes the fit, and a lost executor only re-reads the small tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.text import ENGLISH_STOP_WORDS, word_tokens
from simlabel.operators.corpus import count_by_sentence, distinct_sentences, sentence_key
from simlabel.operators.embedding import (
    MAX_BROADCAST_WORDS,
    model_sentence_vectors,
    sentence_vectors,
    sentence_words,
)
from simlabel.operators.labels import apply_label_index, fit_label_index
from simlabel.operators.similarity import (
    ClassCentroid,
    best_of,
    class_scores,
    collect_classes,
    fit_class_centroids,
)
from simlabel.operators.word_vectors import usable_word_vectors
from simlabel.session import materialize, new_work_dir



@dataclass
class ClassifierModel:
    """A fitted classifier: word vectors, label index and one centroid per class."""

    word_vectors: DataFrame
    label_index: DataFrame
    centroids: DataFrame
    classes: list[ClassCentroid]
    model_dir: str
    dim: int = 16
    tokenizer: Callable[[Column], Column] = word_tokens
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    max_broadcast_words: int = MAX_BROADCAST_WORDS
    word2vec: object | None = None
    broadcast_vectors: bool | None = None

    @property
    def num_classes(self) -> int:
        return len(self.classes)

    def features(self, rows: DataFrame, sentence_col: str = "sentence", key_col: str = "sid") -> DataFrame:
        """Per distinct sentence of ``rows``: key, sentence, words, embedding and unit vector."""
        distinct = distinct_sentences(rows, sentence_col, key_col)
        texts = distinct.withColumn("words", sentence_words(sentence_col, self.tokenizer, self.stop_words))
        return texts.join(self.sentence_vectors(distinct, sentence_col, key_col), key_col, "inner")

    def scores(self, features: DataFrame, unit_col: str = "unit") -> DataFrame:
        """Add ``scores``: per class, the unit vector's dot product with the centroid."""
        return features.withColumn("scores", class_scores(unit_col, self.classes))

    def sentence_vectors(self, rows: DataFrame, sentence_col: str = "sentence", key_col: str = "sid") -> DataFrame:
        """Per distinct sentence key: its embedding and unit vector under this model's word vectors."""
        return _embed(
            rows, self.word_vectors, self.word2vec, sentence_col, key_col, self.dim, self.tokenizer,
            self.stop_words, self.max_broadcast_words, self.broadcast_vectors,
        )

    def sentence_scores(
        self, rows: DataFrame, sentence_col: str = "sentence", key_col: str = "sid", keep_distinct: bool = True
    ) -> DataFrame:
        """Per distinct sentence: key, text, unit vector and ``scores`` against every class.

        With ``keep_distinct`` the distinct sentences are written as a table first, so
        ``rows`` is scanned once; pass False when ``rows`` is already cached or small.
        """
        distinct = distinct_sentences(rows, sentence_col, key_col)
        if keep_distinct:
            distinct = materialize(distinct, "sentences")
        vectors = self.sentence_vectors(distinct, sentence_col, key_col)
        return self.scores(distinct.join(vectors.select(key_col, "unit"), key_col, "inner"))

    def predict(
        self, rows: DataFrame, sentence_col: str = "sentence", key_col: str = "sid", keep_distinct: bool = True
    ) -> DataFrame:
        """One row per distinct sentence: ``sid, sentence, prediction, predicted_category, score``.

        A tie (equal at 12 decimals) goes to the lowest label, so a sentence with no
        known word scores 0 everywhere and gets label 0.  Negative winners are kept.
        """
        best = best_of("scores")
        return self.sentence_scores(rows, sentence_col, key_col, keep_distinct).select(
            key_col,
            sentence_col,
            best["label"].alias("prediction"),
            best["category"].alias("predicted_category"),
            best["score"].alias("score"),
        )

    def label(self, rows: DataFrame, category_col: str = "category", on_unseen: str = "keep") -> DataFrame:
        """Add the training label of each row's category; unseen and NULL get ``num_classes``."""
        return apply_label_index(rows, self.label_index, self.num_classes, category_col, on_unseen=on_unseen)


def _embed(
    rows, word_vectors, word2vec, sentence_col, key_col, dim, tokenizer, stop_words, max_broadcast_words, broadcast
):
    if word2vec is not None:
        return model_sentence_vectors(rows, word2vec, sentence_col, key_col, tokenizer, stop_words)
    return sentence_vectors(
        rows, word_vectors, sentence_col, key_col, dim, tokenizer, stop_words,
        vectors_checked=True, max_broadcast_words=max_broadcast_words, broadcast=broadcast,
    )


def with_sentence_key(rows: DataFrame, sentence_col: str = "sentence", key_col: str = "sid") -> DataFrame:
    """Add the compact sentence key used by every per-sentence join."""
    if key_col in rows.columns:
        return rows
    return rows.withColumn(key_col, sentence_key(sentence_col))


def fit_classifier(
    train: DataFrame,
    word_vectors: DataFrame,
    model_dir: str | None = None,
    sentence_col: str = "sentence",
    category_col: str = "category",
    dim: int = 16,
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    vectors_checked: bool = False,
    word2vec: object | None = None,
) -> ClassifierModel:
    """Fit on ``train`` rows (every row counts, repeats included; NULL categories are skipped).

    ``word2vec``, a fitted MLlib Word2Vec model whose vectors ``word_vectors`` holds,
    lets sentences be embedded by the model's own transform instead of a word join, unless
    there are more than ``max_broadcast_words`` words.
    Writes ``label_index`` and ``centroids`` under ``model_dir`` (a fresh folder under
    the shared folder when not given) and returns the model read back from them.
    """
    spark: SparkSession = train.sparkSession
    model_dir = model_dir or new_work_dir(spark, "model")
    vectors = word_vectors if vectors_checked else usable_word_vectors(word_vectors, dim)
    labelled = train.select(F.col(sentence_col).alias("sentence"), F.col(category_col).alias("category")).where(
        F.col("category").isNotNull()
    )
    # The only pass over the training rows: counts per (text, category), kept as a table.
    count_by_sentence(labelled, ("category",)).write.mode("errorifexists").parquet(f"{model_dir}/sentence_counts")
    counts = spark.read.parquet(f"{model_dir}/sentence_counts")

    fit_label_index(counts, weight_col="rows").write.mode("errorifexists").parquet(f"{model_dir}/label_index")
    index = spark.read.parquet(f"{model_dir}/label_index")

    # The vector table's size is checked once; scoring later reuses the decision.
    broadcast_vectors = vectors.count() <= max_broadcast_words
    if not broadcast_vectors:
        word2vec = None  # its transform sends every task the whole vocabulary; the words are joined instead
    units = _embed(
        counts, vectors, word2vec, "sentence", "sid", dim, tokenizer, stop_words, max_broadcast_words,
        broadcast_vectors,
    )
    fit_class_centroids(counts, units, index, dim=dim).write.mode("errorifexists").parquet(f"{model_dir}/centroids")
    centroids = spark.read.parquet(f"{model_dir}/centroids")
    classes = collect_classes(centroids, "label", "category")
    return ClassifierModel(
        word_vectors=vectors,
        label_index=index,
        centroids=centroids,
        classes=classes,
        model_dir=model_dir,
        dim=dim,
        tokenizer=tokenizer,
        stop_words=stop_words,
        max_broadcast_words=max_broadcast_words,
        word2vec=word2vec,
        broadcast_vectors=broadcast_vectors,
    )


def load_classifier(
    spark: SparkSession,
    model_dir: str,
    word_vectors: DataFrame,
    dim: int = 16,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> ClassifierModel:
    """Re-open a model written by :func:`fit_classifier` from its label index and centroid tables."""
    index = spark.read.parquet(f"{model_dir}/label_index")
    centroids = spark.read.parquet(f"{model_dir}/centroids")
    classes = collect_classes(centroids, "label", "category")
    vectors = usable_word_vectors(word_vectors, dim)
    return ClassifierModel(
        word_vectors=vectors,
        label_index=index,
        centroids=centroids,
        classes=classes,
        model_dir=model_dir,
        dim=dim,
        max_broadcast_words=max_broadcast_words,
        broadcast_vectors=vectors.count() <= max_broadcast_words,
    )


def classify(
    train: DataFrame,
    test: DataFrame,
    word_vectors: DataFrame | None = None,
    model_dir: str | None = None,
    dim: int = 16,
    seed: int = 123,
    num_partitions: int | None = None,
) -> DataFrame:
    """Text in, one predicted class per distinct test sentence out.

    ``train`` and ``test`` hold a ``sentence`` column (``train`` also ``category``).
    Without ``word_vectors``, skip-gram vectors are trained on the training words only.
    Returns ``sentence, prediction, predicted_category, score``.
    """
    from simlabel.plans.experiments import fit_trained_word2vec

    model_dir = model_dir or new_work_dir(train.sparkSession, "model")
    word2vec = None
    if word_vectors is None:
        labelled = train.where(F.col("category").isNotNull())
        word_vectors, word2vec = fit_trained_word2vec(
            labelled, model_dir, dim=dim, seed=seed, num_partitions=num_partitions
        )
    model = fit_classifier(train, word_vectors, model_dir=model_dir, dim=dim, word2vec=word2vec)
    return model.predict(test).select("sentence", "prediction", "predicted_category", "score")

"""Jobs over the labelled police-report tables, each a function of (spark, data_dir).

``data_dir`` holds ``crime_reports``, ``word_vectors`` and ``report_feed`` as Parquet.
Sentences are the lower-cased ``descript``; the default split is the repeatable keyed
60/40 split on ``report_id``.  Model, report and prediction tables are written to fresh
folders under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.hashing import hash_bucket
from simlabel.functions.text import lower_text
from simlabel.functions.time import utc_month
from simlabel.operators import corpus, evaluation, quality, similarity
from simlabel.operators import text as text_ops
from simlabel.operators.corpus import TEST, TRAIN, split_keyed, split_random_sides
from simlabel.operators.embedding import attach_features, sentence_vectors
from simlabel.operators.labels import apply_label_index, fit_label_index
from simlabel.operators.similarity import score_pairs
from simlabel.operators.word_vectors import (
    normalize_vectors,
    usable_word_vectors,
    validate_word_vectors,
    vectors_to_arrays,
)
from simlabel.plans.classifier import fit_classifier, with_sentence_key
from simlabel.plans.experiments import (
    Holdout,
    fit_trained_vectors,
    kfold_accuracy,
    run_holdout,
    run_trained_holdout,
    save_report,
)
from simlabel.session import materialize, new_work_dir
from simlabel.sources.tables import read_table

DIM = 16
SEED = 123


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled reports table."""
    return read_table(spark, data_dir, "crime_reports")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied word-vector table."""
    return read_table(spark, data_dir, "word_vectors")


def labelled_reports(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """report_id, sentence (lower-cased descript), category and keyed side."""
    df = reports(spark, data_dir).select("report_id", "descript", "category", *extra)
    return split_keyed(df.withColumn("sentence", lower_text("descript")), "report_id")


def _holdout(spark: SparkSession, data_dir: str, *extra: str) -> Holdout:
    return run_holdout(labelled_reports(spark, data_dir, *extra), word_vectors(spark, data_dir), dim=DIM)


# ---- corpus preparation -------------------------------------------------------------


def select_labelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id, descript unchanged as sentence, and category."""
    return corpus.select_labelled(reports(spark, data_dir))


def lowercase_report_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the lower-cased descript as sentence."""
    return reports(spark, data_dir).select("report_id", lower_text("descript").alias("sentence"))


def split_reports_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and a seeded random 60/40 side per row."""
    return split_random_sides(reports(spark, data_dir).select("report_id"), (0.6, 0.4), SEED).select(
        "report_id", "side"
    )


def split_reports_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the keyed 60/40 side."""
    return split_keyed(reports(spark, data_dir).select("report_id"), "report_id").select("report_id", "side")


def split_reports_by_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and a 60/40 side keyed on the lower-cased text; NULL text goes to test."""
    df = reports(spark, data_dir).select("report_id", lower_text("descript").alias("sentence"))
    return split_keyed(df, "sentence").select("report_id", "side")


def split_balance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: keyed-split train and test rows and the train share."""
    return quality.split_balance(split_keyed(reports(spark, data_dir).select("report_id", "category"), "report_id"))


def train_test_text_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test rows and texts repeat a training text exactly."""
    return quality.train_test_overlap(labelled_reports(spark, data_dir))


# ---- text ---------------------------------------------------------------------------------


def _lowered(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports(spark, data_dir).select("report_id", lower_text("descript").alias("sentence"))


def tokenize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the ASCII word tokens of the lower-cased text."""
    return text_ops.tokenize(_lowered(spark, data_dir)).select("report_id", "tokens")


def tokenize_reports_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the whitespace-split tokens of the lower-cased text."""
    return text_ops.tokenize_whitespace(_lowered(spark, data_dir)).select("report_id", "tokens")


def tokenize_reports_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the Unicode word tokens of the lower-cased text."""
    return text_ops.tokenize_unicode(_lowered(spark, data_dir)).select("report_id", "tokens")


def report_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the tokens without English stop words."""
    df = text_ops.remove_stop_words(text_ops.tokenize(_lowered(spark, data_dir)))
    return df.select("report_id", "words")


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of all reports: occurrences and rows containing it."""
    return quality.vocabulary_counts(labelled_reports(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total words and an estimate of distinct words."""
    return quality.approx_vocabulary_size(_lowered(spark, data_dir))


def top_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's ten most frequent words."""
    return quality.top_words_by_category(labelled_reports(spark, data_dir))


def sentences_with_same_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different texts that reduce to the same sorted words."""
    return quality.sentences_with_same_words(labelled_reports(spark, data_dir))


def empty_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose text leaves no word to embed, with the reason."""
    return quality.empty_text_audit(reports(spark, data_dir).select("report_id", "descript")).select(
        "report_id", "descript", "reason"
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that carry more than one category."""
    return quality.conflicting_labels(labelled_reports(spark, data_dir))


def repeated_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_ids exported more than once."""
    return quality.repeated_rows(reports(spark, data_dir).select("report_id"))


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report_id: valid and reason; writes clean and quarantine tables."""
    checked = quality.validate_reports(reports(spark, data_dir))
    table = write_split_by_validity(checked, new_work_dir(spark, "validated_reports"))
    # Copies of a report are identical, so distinct rows give one row per report_id.
    return table.select("report_id", "valid", "reason").distinct()


def write_split_by_validity(checked: DataFrame, path: str) -> DataFrame:
    """Write checked rows once, split into ``valid=true`` (clean) and ``valid=false`` (quarantine) folders.

    One pass over the input produces both tables; the result is read back from them.
    """
    checked.write.partitionBy("valid").parquet(path)
    table = checked.sparkSession.read.schema(checked.schema).parquet(path)
    return table.withColumn("valid", F.col("valid").cast("boolean")).select(*checked.columns)


# ---- word vectors and embeddings -------------------------------------------------------------


def word_vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplied word: valid and reason; writes clean and quarantine tables."""
    checked = validate_word_vectors(word_vectors(spark, data_dir), DIM)
    table = write_split_by_validity(checked.select("word", "vector", "valid", "reason"), new_work_dir(spark, "validated_word_vectors"))
    return table.select("word", "valid", "reason")


def normalize_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable supplied vector at unit length."""
    return normalize_vectors(word_vectors(spark, data_dir)).select("word", "unit")


def word_vectors_as_ml_and_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable supplied vectors converted to MLlib vectors and back to plain arrays."""
    from pyspark.ml.functions import array_to_vector

    ml = usable_word_vectors(word_vectors(spark, data_dir), DIM).select(
        "word", array_to_vector("vector").alias("vector")
    )
    return vectors_to_arrays(ml, "vector")


def embed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report row: the mean word vector and its unit form."""
    rows = labelled_reports(spark, data_dir)
    vectors = sentence_vectors(rows, word_vectors(spark, data_dir), dim=DIM)
    return attach_features(with_sentence_key(rows), vectors).select("report_id", "embedding", "unit")


def incident_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between the texts of every two offences filed under one incident."""
    # An incident holds a handful of offences, so pairs grow with the incidents.
    incidents = reports(spark, data_dir).select("incident_id", "report_id").distinct()
    units = embed_reports(spark, data_dir).select("report_id", "unit").dropDuplicates(["report_id"])
    offences = materialize(incidents.join(units, "report_id"), "offence_vectors")
    first, second = (offences.select("incident_id", F.col("report_id").alias(f"report_{s}"), F.col("unit").alias(s)) for s in "ab")
    pairs = first.join(second, "incident_id").where("report_a < report_b")
    return score_pairs(pairs, "a", "b").select("incident_id", "report_a", "report_b", "dot")


def featurize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report row: side, sentence, tokens, words, embedding and unit (supplied vectors)."""
    rows = labelled_reports(spark, data_dir)
    vectors = sentence_vectors(rows, word_vectors(spark, data_dir), dim=DIM)
    out = text_ops.remove_stop_words(text_ops.tokenize(attach_features(with_sentence_key(rows), vectors)))
    return out.select("report_id", "side", "sentence", "tokens", "words", "embedding", "unit")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: how many report words the supplied vectors know."""
    rows = labelled_reports(spark, data_dir)
    return quality.vocabulary_coverage(rows, sentence_vectors(rows, word_vectors(spark, data_dir), dim=DIM))


def train_report_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-gram vectors trained on the keyed training side's words, saved as a table."""
    rows = labelled_reports(spark, data_dir)
    train = rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull())
    return fit_trained_vectors(train, new_work_dir(spark, "word_vectors"), dim=DIM, seed=SEED)


# ---- labels and the model ---------------------------------------------------------------------


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_reports(spark, data_dir)
    return rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull())


def fit_report_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training categories numbered from 0, most frequent first."""
    return fit_label_index(_train_rows(spark, data_dir))


def apply_report_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the training label of their category (K when unseen or NULL)."""
    rows = labelled_reports(spark, data_dir)
    index = fit_label_index(rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull()))
    path = new_work_dir(spark, "label_index")
    index.write.parquet(path)
    index = spark.read.parquet(path)
    num_classes = index.count()
    test = rows.where(F.col("side") == TEST)
    return apply_label_index(test, index, num_classes).select("report_id", "category", "label")


def fit_report_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training class: row count, centroid and its length, saved as model tables."""
    model = fit_classifier(_train_rows(spark, data_dir), word_vectors(spark, data_dir), dim=DIM)
    return model.centroids.select("label", "category", "n", "centroid", "norm")


def class_confusability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between every pair of class centroids."""
    model = fit_classifier(_train_rows(spark, data_dir), word_vectors(spark, data_dir), dim=DIM)
    return similarity.class_confusability(model.centroids, model.classes)


# ---- classification ------------------------------------------------------------------------------


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_reports(spark, data_dir)
    model = fit_classifier(
        rows.where((F.col("side") == TRAIN) & F.col("category").isNotNull()), word_vectors(spark, data_dir), dim=DIM
    )
    return model.sentence_scores(rows.where(F.col("side") == TEST).select("sentence"))


def classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence: prediction, predicted category and score (supplied vectors)."""
    return _holdout(spark, data_dir).predictions.select("sentence", "prediction", "predicted_category", "score")


def classify_reports_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence, with word vectors trained on the training side."""
    holdout = run_trained_holdout(labelled_reports(spark, data_dir), dim=DIM, seed=SEED)
    return holdout.predictions.select("sentence", "prediction", "predicted_category", "score")


def class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence and class: the mean cosine."""
    return similarity.class_similarity(_test_scores(spark, data_dir), ["sentence"])


def best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence: the best class and its score."""
    return similarity.best_class(_test_scores(spark, data_dir), ["sentence"]).select("sentence", "prediction", "score")


def class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence: every class ranked by score."""
    return similarity.class_ranking(_test_scores(spark, data_dir), ["sentence"])


def prediction_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct test sentence: winner, runner-up and the gap."""
    return similarity.prediction_margin(_test_scores(spark, data_dir), ["sentence"])


# ---- evaluation ---------------------------------------------------------------------------------


def join_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with its true label and its sentence's prediction."""
    h = _holdout(spark, data_dir)
    return evaluation.join_ground_truth(h.keyed_test, h.predictions).select(
        "report_id", "sentence", "label", "prediction"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows counted by true and predicted label."""
    return _holdout(spark, data_dir).confusion()


def confusion_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """The confusion counts as a square matrix over labels 0 .. K."""
    h = _holdout(spark, data_dir)
    return evaluation.confusion_matrix_square(h.confusion(), h.model.num_classes + 1)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, correct rows and their share."""
    return evaluation.accuracy(_holdout(spark, data_dir).confusion())


def class_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per true label."""
    return evaluation.class_support(_holdout(spark, data_dir).confusion())


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true label: precision, recall and F1."""
    return evaluation.class_metrics(_holdout(spark, data_dir).confusion()).select("label", "precision", "recall", "f1")


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy plus macro and weighted precision, recall and F1."""
    return evaluation.summary_metrics(_holdout(spark, data_dir).confusion())


def metrics_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per police district (NULL one group)."""
    h = _holdout(spark, data_dir, "district")
    return evaluation.accuracy_by(h.confusion(("district",)), ["district"])


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per UTC calendar month of occurrence."""
    rows = labelled_reports(spark, data_dir, "occurred_at").withColumn(
        "month", utc_month("occurred_at")
    )
    h = run_holdout(rows, word_vectors(spark, data_dir), dim=DIM)
    return evaluation.accuracy_by(h.confusion(("month",)), ["month"])


def misclassified_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose prediction differs from their label."""
    h = _holdout(spark, data_dir)
    return h.scored_rows().where(F.col("prediction") != F.col("label")).select(
        "report_id", "sentence", "category", "label", "prediction", "predicted_category", "score"
    )


def holdout_report_fixed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-class report of the keyed split with supplied vectors, saved as a table."""
    h = _holdout(spark, data_dir)
    return save_report(h.report(), f"{h.model.model_dir}/report")


def holdout_report_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: random 60/40 split (seed 123), trained vectors, per-class report table."""
    rows = reports(spark, data_dir).select("report_id", "descript", "category").where(F.col("category").isNotNull())
    rows = rows.withColumn("sentence", lower_text("descript"))
    # Written once: read again with other input splits, the random sides would differ.
    rows = materialize(split_random_sides(rows, (0.6, 0.4), SEED), "random_sides")
    h = run_trained_holdout(rows, dim=DIM, seed=SEED)
    return save_report(h.report(), f"{h.model.model_dir}/report")


def kfold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five keyed folds: per fold, train and test rows, correct rows and accuracy."""
    rows = labelled_reports(spark, data_dir).withColumn("fold", hash_bucket("report_id", "123", 5))
    return kfold_accuracy(rows, word_vectors(spark, data_dir), folds=5)


def confused_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-diagonal confusion cells with category names and their share of the true class.

    One row per (true label, predicted label) pair that differs and occurs, with
    ``share`` = its rows / all test rows of the true label, for error review.
    """
    h = _holdout(spark, data_dir)
    confusion = h.confusion()
    support = evaluation.class_support(confusion)
    names = F.broadcast(h.model.label_index.select("label", "category"))
    predicted_names = names.select(F.col("label").alias("prediction"), F.col("category").alias("predicted_category"))
    return (
        confusion.where(F.col("label") != F.col("prediction"))
        .join(support, "label")
        .join(names, "label", "left")
        .join(predicted_names, "prediction", "left")
        .select(
            "label", "category", "prediction", "predicted_category", "n",
            (F.col("n") / F.col("support")).alias("share"),
        )
    )

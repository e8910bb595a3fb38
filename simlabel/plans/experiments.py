"""Hold-out experiments: split, fit on the training side only, classify and evaluate the test side."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simlabel.functions.vectors import zeros
from simlabel.operators.corpus import TEST, TRAIN, count_by_sentence
from simlabel.operators.embedding import sentence_vectors, sentence_words
from simlabel.operators.similarity import ClassCentroid, best_of, class_scores, classes_literal
from simlabel.operators.evaluation import class_report, scored_counts
from simlabel.operators.word_vectors import fit_word_vectors
from simlabel.plans.classifier import ClassifierModel, fit_classifier, with_sentence_key
from simlabel.session import materialize, new_work_dir


@dataclass
class Holdout:
    """A fitted model with its labelled test rows and one prediction per test sentence."""

    model: ClassifierModel
    test: DataFrame
    predictions: DataFrame
    test_counts: DataFrame

    @property
    def keyed_test(self) -> DataFrame:
        """The labelled test rows with their sentence key, for per-row joins."""
        return with_sentence_key(self.test)

    def confusion(self, by: tuple[str, ...] = ()) -> DataFrame:
        """Confusion counts of the test rows, optionally per extra grouping columns."""
        if not by:
            return scored_counts(self.test_counts, self.predictions, weight_col="rows")
        return scored_counts(count_by_sentence(self.test, ("label", *by)), self.predictions, by=by, weight_col="rows")

    def scored_rows(self) -> DataFrame:
        """Every test row with its true label and the prediction of its sentence."""
        return self.keyed_test.join(
            self.predictions.select("sid", "prediction", "predicted_category", "score"), "sid", "left"
        )

    def report(self) -> DataFrame:
        """Per true label: category, support, precision, recall, F1 and overall accuracy."""
        return class_report(self.confusion(), self.model.label_index)


def run_holdout(
    rows: DataFrame,
    word_vectors: DataFrame,
    side_col: str = "side",
    model_dir: str | None = None,
    **fit_options,
) -> Holdout:
    """Fit on rows whose side is 'train' (NULL categories skipped) and score rows whose side is 'test'.

    Every test row is evaluated, repeats included; a category the training side never
    saw, and NULL, gets the extra label K.
    """
    train = rows.where((F.col(side_col) == TRAIN) & F.col("category").isNotNull())
    test = rows.where(F.col(side_col) == TEST)
    model = fit_classifier(train, word_vectors, model_dir=model_dir, **fit_options)
    labelled = model.label(test)
    # One pass over the test rows: counts per (text, label), kept as a table.
    counts = materialize(count_by_sentence(labelled, ("label",)), "test_counts")
    return Holdout(model, labelled, model.predict(counts, keep_distinct=False), counts)


def fit_trained_word2vec(
    train: DataFrame,
    model_dir: str,
    dim: int = 16,
    seed: int = 123,
    num_partitions: int | None = None,
    **w2v_options,
):
    """Train Word2Vec on the words of ``train`` rows; save the model and the table of all words' vectors.

    Returns the vectors table (read back) and the fitted model, or None for a model that lacks
    some of the words, because the vocabulary is large.
    """
    words = train.select(sentence_words("sentence").alias("words"))
    vectors, model, whole = fit_word_vectors(words, dim=dim, seed=seed, num_partitions=num_partitions, **w2v_options)
    model.write().save(f"{model_dir}/word2vec")
    path = f"{model_dir}/word_vectors"
    vectors.write.mode("errorifexists").parquet(path)
    return train.sparkSession.read.parquet(path), model if whole else None


def fit_trained_vectors(
    train: DataFrame,
    model_dir: str,
    dim: int = 16,
    seed: int = 123,
    num_partitions: int | None = None,
    **w2v_options,
) -> DataFrame:
    """Train word vectors on the words of ``train`` rows, save them as a table and read it back."""
    return fit_trained_word2vec(train, model_dir, dim, seed, num_partitions, **w2v_options)[0]


def run_trained_holdout(
    rows: DataFrame,
    side_col: str = "side",
    model_dir: str | None = None,
    dim: int = 16,
    seed: int = 123,
    num_partitions: int | None = None,
    **w2v_options,
) -> Holdout:
    """Like :func:`run_holdout`, with word vectors trained on the training side's words only."""
    model_dir = model_dir or new_work_dir(rows.sparkSession, "model")
    train = rows.where((F.col(side_col) == TRAIN) & F.col("category").isNotNull())
    vectors, word2vec = fit_trained_word2vec(
        train, model_dir, dim=dim, seed=seed, num_partitions=num_partitions, **w2v_options
    )
    return run_holdout(rows, vectors, side_col=side_col, model_dir=model_dir, dim=dim, word2vec=word2vec)


def holdout_experiment(
    corpus: DataFrame,
    weights: tuple[float, float] = (0.6, 0.4),
    seed: int = 123,
    key: str | None = None,
    word_vectors: DataFrame | None = None,
    model_dir: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Split, fit on the training side, classify and evaluate the test side; the per-class report.

    ``corpus`` holds a lower-cased ``sentence`` and ``category``.  Without ``key`` the
    split is the seeded random row split; with it, a hash of ``key`` decides the side, so
    reruns and other engines agree.  Without ``word_vectors``, skip-gram vectors are
    trained on the training side's words.  The report is written under the model folder.
    """
    from simlabel.operators.corpus import split_keyed, split_random_sides

    if key is None:
        # Written once: read again with other input splits, the random sides would differ.
        sided = materialize(split_random_sides(corpus, weights, seed), "random_sides")
    else:
        sided = split_keyed(corpus, key, train_share=weights[0] / float(sum(weights)), salt=str(seed))
    if word_vectors is None:
        h = run_trained_holdout(sided, model_dir=model_dir, seed=seed, num_partitions=num_partitions)
    else:
        h = run_holdout(sided, word_vectors, model_dir=model_dir)
    return save_report(h.report(), f"{h.model.model_dir}/report")


def save_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report table and return it read back."""
    report.write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def kfold_accuracy(
    rows: DataFrame,
    word_vectors: DataFrame,
    fold_col: str = "fold",
    folds: int = 5,
    work_dir: str | None = None,
    dim: int = 16,
) -> DataFrame:
    """Per fold f: train on the other folds, test on f; ``fold, train_rows, test_rows, correct, accuracy``.

    All folds are fitted and scored together in one pass over the rows.  Rows are
    counted per (fold, text, category) once; each count row then feeds the models of
    every other fold (an explode over model ids on the aggregated table), so the label
    indexes and centroids of all models come out of the same aggregations, and each
    test sentence is scored by its fold's model, picked from a constant map of models.
    """
    spark = rows.sparkSession
    work_dir = work_dir or new_work_dir(spark, "kfold")
    count_by_sentence(rows, (fold_col, "category")).write.parquet(f"{work_dir}/fold_counts")
    counts = spark.read.parquet(f"{work_dir}/fold_counts")

    model_ids = F.array(*[F.lit(m) for m in range(folds)])
    train = counts.where(F.col("category").isNotNull()).select(
        F.explode(F.filter(model_ids, lambda m: m != F.col(fold_col))).alias("model"), "sid", "category", "rows"
    )
    order = Window.partitionBy("model").orderBy(F.col("n").desc(), F.col("category").asc())
    index = (
        train.groupBy("model", "category")
        .agg(F.sum("rows").cast("bigint").alias("n"))
        .withColumn("label", (F.row_number().over(order) - 1).cast("int"))
    )
    index.write.parquet(f"{work_dir}/label_index")
    index = spark.read.parquet(f"{work_dir}/label_index")

    units = sentence_vectors(counts, word_vectors, dim=dim)
    labels = index.select("model", "category", "label")
    unit = F.coalesce(F.col("unit"), zeros(dim))
    sums = (
        train.join(units.select("sid", "unit"), "sid", "left")
        .join(labels, ["model", "category"], "inner")
        .groupBy("model", "label", "category")
        .agg(F.sum("rows").alias("n"), *[F.sum(F.col("rows") * unit[j]).alias(f"_s{j}") for j in range(dim)])
    )
    centroid = F.array(*[F.col(f"_s{j}") / F.col("n").cast("double") for j in range(dim)])
    sums.select("model", "label", "category", "n", centroid.alias("centroid")).write.parquet(f"{work_dir}/centroids")
    centroids = spark.read.parquet(f"{work_dir}/centroids")
    by_model: dict[int, list[ClassCentroid]] = {m: [] for m in range(folds)}
    train_rows = {m: 0 for m in range(folds)}
    for r in centroids.collect():
        by_model[r["model"]].append(ClassCentroid(r["label"], r["category"], tuple(r["centroid"])))
        train_rows[r["model"]] += r["n"]

    def constant_map(values: dict) -> Column:
        return F.create_map(*[x for m, v in values.items() for x in (F.lit(m), v)])

    models = constant_map({m: classes_literal(c) for m, c in by_model.items()})
    sizes = constant_map({m: F.lit(len(c)) for m, c in by_model.items()})
    test = counts.join(
        labels.select(F.col("model").alias(fold_col), "category", "label"), [fold_col, "category"], "left"
    ).withColumn("label", F.coalesce(F.col("label"), F.element_at(sizes, F.col(fold_col))))
    distinct = counts.select(fold_col, "sid").distinct().join(units.select("sid", "unit"), "sid", "inner")
    best = best_of(class_scores("unit", F.element_at(models, F.col(fold_col))))
    predictions = distinct.select(fold_col, "sid", best["label"].alias("prediction"))
    scored = test.join(predictions, [fold_col, "sid"], "left")
    return (
        scored.groupBy(F.col(fold_col).cast("int").alias("fold"))
        .agg(
            F.sum("rows").cast("bigint").alias("test_rows"),
            F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows"))), F.lit(0))
            .cast("bigint")
            .alias("correct"),
        )
        .withColumn("train_rows", F.element_at(constant_map({m: F.lit(n) for m, n in train_rows.items()}), F.col("fold")))
        .select(
            "fold", F.col("train_rows").cast("bigint").alias("train_rows"), "test_rows", "correct",
            (F.col("correct") / F.col("test_rows")).alias("accuracy"),
        )
    )

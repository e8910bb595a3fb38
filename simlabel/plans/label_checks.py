"""Labelled reports whose category is probably wrong, to be checked before a model is trained on them."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.hashing import hash_bucket
from simlabel.operators.corpus import count_by_sentence
from simlabel.operators.embedding import sentence_vectors
from simlabel.operators.labels import fit_label_index
from simlabel.plans.classifier import with_sentence_key
from simlabel.plans.regression import fit_regression
from simlabel.plans.report_jobs import labelled_reports, word_vectors
from simlabel.session import materialize


def judge_fold(counts: DataFrame, units: DataFrame, fold: int) -> DataFrame:
    """fold, sid, category with its probability, and the most probable category with its own.

    The model is fitted on the other folds; a category that they lack has probability 0.
    """
    others = counts.where(F.col("fold") != fold).groupBy("sid", "category").agg(F.sum("rows").alias("rows"))
    labels = materialize(fit_label_index(others, weight_col="rows"), "label_index")
    model = fit_regression(others, units, labels)
    texts = counts.where(F.col("fold") == fold).join(units, "sid").withColumn("features", array_to_vector("unit"))
    judged = model.transform(texts).withColumn("all", vector_to_array("probability"))
    first = F.array_max("all")
    best = labels.select((F.col("label") + 1).cast("long").alias("place"), F.col("category").alias("suggested_category"))
    return (
        judged.withColumns({"suggested_probability": first, "place": F.array_position("all", first)})
        .join(best, "place")
        .join(labels.select("category", "label"), "category", "left")
        .withColumn("category_probability", F.coalesce(F.get("all", F.col("label")), F.lit(0.0)))
        .select("fold", "sid", "category", "category_probability", "suggested_category", "suggested_probability")
    )


def suspect_labels(rows: DataFrame, vectors: DataFrame, folds: int = 5, below: float = 0.1) -> DataFrame:
    """One row per report whose own category is less probable than ``below`` while another is the most probable.

    ``rows`` has report_id, sentence, category and fold; rows without a category are not judged.
    Every row is judged by a logistic regression that never saw its fold.  A report_id whose rows
    disagree is listed once, with its least probable category.
    """
    labelled = rows.where("category is not null")
    counts = materialize(count_by_sentence(labelled, ("fold", "category")), "fold_counts")
    units = materialize(sentence_vectors(counts, vectors).select("sid", "unit"), "units")
    present = [r["fold"] for r in counts.select("fold").distinct().orderBy("fold").collect()]
    if len(present) < 2:  # nothing to learn from outside a fold
        return labelled.where("false").selectExpr(
            "report_id", "sentence", "category", "0D as category_probability", "category as suggested_category", "0D as suggested_probability"
        )
    # Each fit is hundreds of short jobs in a row; side by side, the folds keep the cluster busy.
    with ThreadPool(len(present)) as pool:
        judge = inheritable_thread_target(rows.sparkSession)(lambda fold: judge_fold(counts, units, fold))
        judged = reduce(DataFrame.union, pool.map(judge, present))
    suspect = judged.where((F.col("category_probability") < below) & (F.col("category") != F.col("suggested_category")))
    suspect = materialize(suspect, "suspect_texts")
    listed = with_sentence_key(labelled).select("report_id", "sentence", "fold", "sid", "category").join(suspect, ["fold", "sid", "category"])
    worst = F.min(F.struct("category_probability", "category", "sentence", "suggested_category", "suggested_probability"))
    return listed.groupBy("report_id").agg(worst.alias("worst")).select(
        "report_id", "worst.sentence", "worst.category", "worst.category_probability", "worst.suggested_category", "worst.suggested_probability"
    )


def find_mislabelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reports to check, judged in five keyed folds."""
    rows = labelled_reports(spark, data_dir).withColumn("fold", hash_bucket("report_id", "123", 5))
    return suspect_labels(rows, word_vectors(spark, data_dir))

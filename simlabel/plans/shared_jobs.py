"""Jobs on the shared tables: languages of documents and labelled vectors.

``documents`` gives a text-classification task with real vocabulary (predict ``lang``
from ``text``); ``embeddings`` gives ready-made labelled vectors, which test the
nearest-mean-cosine step on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.functions.text import lower_text
from simlabel.functions.vectors import scale_to_unit, valid_vector
from simlabel.operators.corpus import TEST, TRAIN, split_keyed
from simlabel.operators.similarity import best_of, class_scores, collect_classes, fit_group_centroids
from simlabel.plans.experiments import run_trained_holdout, save_report
from simlabel.sources.tables import read_table

EMBEDDING_DIM = 64


def language_holdout_report(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Predict each document's language from its text; per-language report table.

    Keyed 60/40 split on doc_id; 16-dimensional skip-gram vectors trained on the training
    documents only (seed 123); evaluation of every test document.  Word2Vec trains with
    the cluster's parallelism unless ``num_partitions`` is given; one partition makes the
    vectors repeatable.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", lower_text("text").alias("sentence"), F.col("lang").alias("category")
    )
    h = run_trained_holdout(split_keyed(docs, "doc_id"), num_partitions=num_partitions)
    return save_report(h.report(), f"{h.model.model_dir}/report")


def vector_holdout_predictions(spark: SparkSession, data_dir: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Nearest mean cosine for held-out labelled vectors: ``vec_id, label, prediction, score``.

    Usable rows have exactly ``dim`` finite elements.  Rows are split by vec_id, scaled
    to unit length, and each test vector gets the training class whose centroid (mean
    unit vector, not re-normalised) has the greatest dot product; ties to the lowest class.
    """
    emb = read_table(spark, data_dir, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    usable = emb.where(valid_vector(vec, dim)).select("vec_id", "label", scale_to_unit(vec).alias("unit"))
    sided = split_keyed(usable, "vec_id")
    centroids = fit_group_centroids(sided.where(F.col("side") == TRAIN), "label", "unit", dim)
    classes = collect_classes(centroids, "label", None)
    best = best_of(class_scores("unit", classes))
    return sided.where(F.col("side") == TEST).select(
        "vec_id", "label", best["label"].alias("prediction"), best["score"].alias("score")
    )

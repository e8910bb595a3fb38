"""Class centroids and mean-cosine scoring.

The mean cosine of a sentence to the training rows of a class equals the dot product of
the sentence's unit vector with the class centroid (the plain mean of the rows' unit
vectors, not re-normalised), because the dot product is linear.  Scoring is therefore
one dot product per (sentence, class) instead of one per (sentence, training row).

The fitted centroids are a small model (classes x dimensions).  They are embedded into
the scoring expression as a constant array, so scoring is a per-row projection: no join,
no shuffle, and it grows linearly with the number of sentences.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlabel.functions.vectors import array_dot, l2_norm, zeros

# Scores equal after rounding to this many decimals are ties, broken by the lower label.
TIE_DECIMALS = 12


@dataclass(frozen=True)
class ClassCentroid:
    """One fitted class: its label, category text and centroid."""

    label: int
    category: str
    centroid: tuple[float, ...]


def fit_class_centroids(
    counts: DataFrame,
    vectors: DataFrame,
    index: DataFrame,
    dim: int = 16,
    key_col: str = "sid",
    rows_col: str = "rows",
) -> DataFrame:
    """One row per label: ``label, category, n, centroid, norm``.

    ``counts`` holds training rows counted per (sentence key, category) in ``rows_col``,
    so a text repeated in many rows is summed once with its count as weight; ``vectors``
    holds the unit vector per sentence key.  Zero vectors still count in ``n``; the
    centroid is the plain weighted mean, not re-normalised.
    """
    labels = index.select("category", "label")
    weighted = counts.join(vectors.select(key_col, "unit"), key_col, "left").join(labels, "category", "inner")
    unit = F.coalesce(F.col("unit"), zeros(dim))
    sums = weighted.groupBy("label", "category").agg(
        F.sum(rows_col).alias("n"),
        *[F.sum(F.col(rows_col) * unit[j]).alias(f"_sum{j}") for j in range(dim)],
    )
    centroid = F.array(*[F.col(f"_sum{j}") / F.col("n").cast("double") for j in range(dim)])
    return sums.select(
        F.col("label").cast("int").alias("label"),
        "category",
        F.col("n").cast("bigint").alias("n"),
        centroid.alias("centroid"),
    ).withColumn("norm", l2_norm("centroid"))


def classes_literal(classes: Sequence[ClassCentroid]) -> Column:
    """The fitted classes as one constant ``array<struct<label, category, centroid>>``."""
    items = [
        {"label": c.label, "category": c.category, "centroid": [float(x) for x in c.centroid]}
        for c in sorted(classes, key=lambda c: c.label)
    ]
    # One JSON text, parsed once while planning, keeps the plan small with thousands of classes.
    return F.from_json(F.lit(json.dumps(items)), "array<struct<label:int,category:string,centroid:array<double>>>")


def class_scores(unit: str | Column, classes: Sequence[ClassCentroid] | Column) -> Column:
    """Per row, ``array<struct<label, category, score>>`` in label order: unit dot centroid.

    ``classes`` is a fitted class list, or a column holding such an array (for example
    one model picked per row from a constant map of models).
    """
    u = F.col(unit) if isinstance(unit, str) else unit
    fitted = classes if isinstance(classes, Column) else classes_literal(classes)
    return F.transform(
        fitted,
        lambda c: F.struct(
            c["label"].alias("label"), c["category"].alias("category"), array_dot(u, c["centroid"]).alias("score")
        ),
    )


def _rounded(x: Column, decimals: int) -> Column:
    return F.round(x["score"], decimals)


def best_of(scores: str | Column, decimals: int = TIE_DECIMALS) -> Column:
    """The struct with the greatest score; scores equal at ``decimals`` go to the lowest label.

    Scores are in label order, so keeping the first strict maximum implements the tie rule.
    NULL when there is no class.
    """
    s = F.col(scores) if isinstance(scores, str) else scores
    first = F.try_element_at(s, F.lit(1))
    return F.aggregate(
        s, first, lambda acc, x: F.when(_rounded(x, decimals) > _rounded(acc, decimals), x).otherwise(acc)
    )


def ranked(scores: str | Column, decimals: int = TIE_DECIMALS) -> Column:
    """Scores sorted best first: by rounded score descending, then label ascending."""
    s = F.col(scores) if isinstance(scores, str) else scores

    def compare(left: Column, right: Column) -> Column:
        lr, rr = _rounded(left, decimals), _rounded(right, decimals)
        return (
            F.when(lr > rr, F.lit(-1))
            .when(lr < rr, F.lit(1))
            .when(left["label"] < right["label"], F.lit(-1))
            .when(left["label"] > right["label"], F.lit(1))
            .otherwise(F.lit(0))
        )

    return F.array_sort(s, compare)


def class_similarity(scored: DataFrame, key_cols: Sequence[str], scores_col: str = "scores") -> DataFrame:
    """Long form of the score arrays: one row per key and class, ``label, avg_cosine``."""
    return scored.select(*key_cols, F.inline(scores_col)).select(
        *key_cols, "label", F.col("score").alias("avg_cosine")
    )


def best_class(scored: DataFrame, key_cols: Sequence[str], scores_col: str = "scores") -> DataFrame:
    """The best class per key: ``prediction, predicted_category, score``."""
    best = best_of(scores_col)
    return scored.select(
        *key_cols,
        best["label"].alias("prediction"),
        best["category"].alias("predicted_category"),
        best["score"].alias("score"),
    )


def class_ranking(scored: DataFrame, key_cols: Sequence[str], scores_col: str = "scores") -> DataFrame:
    """Every class per key, ranked from 1: ``rank, label, category, score``."""
    return scored.select(*key_cols, F.posexplode(ranked(scores_col)).alias("_pos", "_c")).select(
        *key_cols,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.label").alias("label"),
        F.col("_c.category").alias("category"),
        F.col("_c.score").alias("score"),
    )


def prediction_margin(scored: DataFrame, key_cols: Sequence[str], scores_col: str = "scores") -> DataFrame:
    """Winner and runner-up per key and the score gap; runner-up is NULL with one class."""
    order = ranked(scores_col)
    first = F.try_element_at(order, F.lit(1))
    second = F.try_element_at(order, F.lit(2))
    return scored.select(
        *key_cols,
        first["label"].alias("prediction"),
        first["score"].alias("score"),
        second["label"].alias("runner_up"),
        second["score"].alias("runner_up_score"),
        (first["score"] - second["score"]).alias("margin"),
    )


def class_confusability(centroids: DataFrame, classes: Sequence[ClassCentroid]) -> DataFrame:
    """Cosine between the centroids of every label pair a < b; NULL when a centroid is zero.

    Each centroid row is compared with the constant array of fitted classes, so the
    pairs come from a projection over the small model, not from a join.
    """
    def pair(c: Column) -> Column:
        length = F.col("norm") * l2_norm(c["centroid"])
        cosine = F.when(length > 0, array_dot("centroid", c["centroid"]) / length)
        return F.struct(
            c["label"].alias("label_b"), c["category"].alias("category_b"), cosine.alias("cosine")
        )

    others = F.filter(F.transform(classes_literal(classes), pair), lambda p: p["label_b"] > F.col("label"))
    return centroids.select(
        F.col("label").alias("label_a"), F.col("category").alias("category_a"), F.explode(others).alias("_p")
    ).select("label_a", "_p.label_b", "category_a", "_p.category_b", "_p.cosine")


def fit_group_centroids(df: DataFrame, group_col: str, unit_col: str, dim: int) -> DataFrame:
    """Per non-NULL group value: ``n`` rows and the plain mean ``centroid`` of their unit vectors."""
    sums = (
        df.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(unit_col)[j]).alias(f"_sum{j}") for j in range(dim)])
    )
    centroid = F.array(*[F.col(f"_sum{j}") / F.col("n").cast("double") for j in range(dim)])
    return sums.select(group_col, "n", centroid.alias("centroid"))


def collect_classes(centroids: DataFrame, label_col: str, category_col: str | None) -> list[ClassCentroid]:
    """Bring a fitted centroid table, one row per class, to the driver."""
    cat = F.col(category_col) if category_col else F.lit(None).cast("string")
    ordered = centroids.select(F.col(label_col).alias("l"), cat.alias("c"), "centroid").orderBy("l")
    rows = ordered.collect()
    return [ClassCentroid(r["l"], r["c"], tuple(r["centroid"])) for r in rows]


def score_pairs(pairs: DataFrame, left: str, right: str, out: str = "dot") -> DataFrame:
    """Add the dot product of two vector columns to every row of a table of pairs.

    Both vectors must have the same length; with unit vectors the result is the cosine.
    The pairs are given, never generated here.
    """
    same = F.size(F.col(left)) == F.size(F.col(right))
    checked = F.when(same, array_dot(left, right)).otherwise(
        F.raise_error(F.lit(f"{left} and {right} differ in length"))
    )
    return pairs.withColumn(out, checked)

"""Evaluation of predictions against true labels: confusion counts and per-class metrics.

Everything here works on confusion counts ``(label, prediction, n)``.  Test rows are
first counted per (sentence, label), joined to the one prediction of each sentence and
summed, so evaluating billions of rows ends in a table of at most classes^2 rows.
Metrics follow MLlib's MulticlassMetrics: only true labels are reported, a class never
predicted has precision 0, and a label that is only predicted still lowers recall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_ground_truth(
    rows: DataFrame, predictions: DataFrame, key_col: str = "sid", prediction_cols: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Attach to every row the prediction made for its sentence key; rows are never lost or multiplied.

    ``predictions`` must hold one row per key.
    """
    return rows.join(predictions.select(key_col, *prediction_cols), key_col, "left")


def scored_counts(
    rows: DataFrame,
    predictions: DataFrame,
    by: Sequence[str] = (),
    key_col: str = "sid",
    label_col: str = "label",
    weight_col: str | None = None,
) -> DataFrame:
    """Confusion counts ``(*by, label, prediction, n)`` of labelled rows.

    Rows are counted per (key, label, *by) before the join, so repeated texts are
    combined map-side and the join sees one row per distinct combination.  Rows that
    are already counted carry their count in ``weight_col``.
    """
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = rows.groupBy(key_col, label_col, *by).agg(weight.alias("_rows"))
    joined = counts.join(predictions.select(key_col, "prediction"), key_col, "left")
    return joined.groupBy(*by, F.col(label_col).alias("label"), "prediction").agg(
        F.sum("_rows").cast("bigint").alias("n")
    )


def confusion_matrix(scored: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Long-form confusion counts ``(label, prediction, n)``; every row is counted.

    ``scored`` holds ``label`` and ``prediction`` per row, or per group with its row
    count in ``weight_col``.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return scored.groupBy("label", "prediction").agg(F.sum(weight).cast("bigint").alias("n"))


def confusion_matrix_square(confusion: DataFrame, num_labels: int) -> DataFrame:
    """Square form: one row per true label and one column per label 0 .. ``num_labels``-1."""
    labels = list(range(num_labels))
    square = confusion.groupBy("label").pivot("prediction", labels).agg(F.sum("n"))
    return square.select(
        "label", *[F.coalesce(F.col(str(p)), F.lit(0)).cast("bigint").alias(str(p)) for p in labels]
    )


def accuracy(confusion: DataFrame) -> DataFrame:
    """One row: ``n`` rows, ``correct`` rows, ``accuracy`` = correct / n (NULL when n is 0)."""
    return confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def _label_totals(confusion: DataFrame) -> DataFrame:
    """Per label: support (true rows), predicted rows and true positives, in one pass."""
    n = F.col("n").cast("bigint")
    zero = F.lit(0).cast("bigint")
    tp = F.when(F.col("label") == F.col("prediction"), n).otherwise(zero)
    both = F.array(
        F.struct(F.col("label").alias("l"), n.alias("support"), zero.alias("predicted"), tp.alias("tp")),
        F.struct(F.col("prediction").alias("l"), zero.alias("support"), n.alias("predicted"), zero.alias("tp")),
    )
    return (
        confusion.select(F.inline(both))
        .where(F.col("l").isNotNull())
        .groupBy(F.col("l").alias("label"))
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("support", "predicted", "tp")])
    )


def class_support(confusion: DataFrame) -> DataFrame:
    """One row per label that occurs as a true label: ``label, support``."""
    return confusion.groupBy("label").agg(F.sum("n").cast("bigint").alias("support"))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Per true label: ``label, support, precision, recall, f1``.

    precision = TP / predicted (0 when never predicted), recall = TP / support,
    f1 = 2PR / (P + R) (0 when both are 0).
    """
    totals = _label_totals(confusion).where(F.col("support") > 0)
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("support"))
    p, r = F.col("precision"), F.col("recall")
    return (
        totals.select("label", "support", "tp", precision.alias("precision"), recall.alias("recall"))
        .withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)))
    )


def class_report(confusion: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per true label: ``label, category, support, precision, recall, f1, accuracy``.

    ``accuracy`` (correct / all rows) repeats on every row.  The report has one row per
    true label, so the overall totals are a window over that small table.
    """
    metrics = class_metrics(confusion)
    overall = Window.partitionBy()
    metrics = metrics.withColumn(
        "accuracy", F.sum("tp").over(overall).cast("double") / F.sum("support").over(overall)
    )
    if index is not None:
        metrics = metrics.join(F.broadcast(index.select("label", "category")), "label", "left")
    else:
        metrics = metrics.withColumn("category", F.lit(None).cast("string"))
    return metrics.select("label", "category", "support", "precision", "recall", "f1", "accuracy")


def summary_metrics(confusion: DataFrame) -> DataFrame:
    """One row: accuracy and the macro and support-weighted means of precision, recall and F1."""
    m = class_metrics(confusion)
    total = F.sum("support").cast("double")
    return m.agg(
        (F.sum("tp") / total).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"),
    )


def accuracy_by(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group of ``by``: ``n`` rows, ``correct`` rows and ``accuracy``, from grouped confusion counts."""
    return scored.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))

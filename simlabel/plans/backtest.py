"""The classifier as it would have run in practice: each month judged by a model of earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simlabel.functions.text import lower_text
from simlabel.functions.time import utc_month
from simlabel.operators.corpus import count_by_sentence
from simlabel.operators.embedding import sentence_vectors
from simlabel.operators.similarity import best_of, class_scores
from simlabel.plans.report_jobs import DIM, reports, word_vectors
from simlabel.session import materialize


def monthly_models(counts: DataFrame, units: DataFrame, months: list, dim: int = DIM) -> DataFrame:
    """month, train_rows, classes: for each of ``months``, the classes of all earlier rows with their centroids.

    Rows are summed once per month and category.  Only these sums, not the rows, are then added up
    for every later month.
    """
    by_month = (
        counts.where("category is not null")
        .join(units, "sid")
        .groupBy("month", "category")
        .agg(F.sum("rows").alias("n"), *[F.sum(F.col("rows") * F.col("unit")[j]).alias(f"s{j}") for j in range(dim)])
    )
    later = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: m > F.col("month"))
    sums = by_month.withColumn("month", F.explode(later)).groupBy("month", "category")
    totals = sums.agg(F.sum("n").alias("n"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)])
    label = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("n"), "category")) - 1
    centroid = F.array(*[F.col(f"s{j}") / F.col("n") for j in range(dim)])
    fitted = F.struct(label.alias("label"), "category", centroid.alias("centroid"))
    classes = totals.select("month", "n", fitted.alias("fitted")).groupBy("month")
    return classes.agg(F.sum("n").alias("train_rows"), F.array_sort(F.collect_list("fitted")).alias("classes"))


def backtest(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """month, train_rows, test_rows, unseen_rows, correct, accuracy; ``rows`` has month, sentence and category.

    Every row of a month is classified by a model of all earlier months' rows that have a category.
    ``unseen_rows`` are those whose category is null or unknown to that model; they count as wrong.
    Months before the first labelled row, and rows without a month, have no result.
    """
    counts = materialize(count_by_sentence(rows.where("month is not null"), ("month", "category")), "monthly_counts")
    units = materialize(sentence_vectors(counts, vectors).select("sid", "unit"), "units")
    months = sorted(r["month"] for r in counts.select("month").distinct().collect())
    models = materialize(monthly_models(counts, units, months), "monthly_models")
    texts = counts.select("month", "sid").distinct().join(units, "sid").join(models, "month")
    told = texts.select("month", "sid", best_of(class_scores("unit", F.col("classes")))["category"].alias("told"))
    known = models.select("month", "train_rows", F.transform("classes", lambda c: c["category"]).alias("known"))
    judged = counts.join(told, ["month", "sid"]).join(known, "month")
    seen = F.coalesce(F.array_contains("known", F.col("category")), F.lit(False))

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    found = judged.groupBy("month", "train_rows").agg(
        F.sum("rows").alias("test_rows"),
        rows_where(~seen).alias("unseen_rows"),
        rows_where(F.col("told") == F.col("category")).alias("correct"),
    )
    return found.select("month", "train_rows", "test_rows", "unseen_rows", "correct", (F.col("correct") / F.col("test_rows")).alias("accuracy"))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy for each month in which reports were filed, by models of what was filed before."""
    filed = reports(spark, data_dir).select(utc_month("filed_at").alias("month"), lower_text("descript").alias("sentence"), "category")
    return backtest(filed, word_vectors(spark, data_dir))

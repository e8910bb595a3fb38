"""Score thresholds above which predictions are right often enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1000  # ranges of a score from -1 to 1 that are summed up first


def precision_thresholds(scored: DataFrame, precision: float = 0.9) -> DataFrame:
    """``prediction, threshold``: the lowest score from which on enough of a label's rows are right.

    ``scored`` holds ``prediction, score, rows, correct``, rows and correct ones counted in any
    grouping.  A threshold is one of the scores, compared at 12 decimals; labels for which none
    suffices have no row.  Running totals are taken within narrow ranges of scores, on top of the
    totals of the ranges above, so a label with very many scores isn't sorted in one task.
    """
    score = F.round("score", 12)
    totals = scored.groupBy("prediction", score.alias("score")).agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct"))
    totals = totals.withColumn("bin", F.floor(F.col("score") * BINS))
    above = Window.partitionBy("prediction").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bins = totals.groupBy("prediction", "bin").agg(F.sum("rows").alias("r"), F.sum("correct").alias("c"))
    bins = bins.select("prediction", "bin", *[F.coalesce(F.sum(x).over(above), F.lit(0)).alias(x) for x in "rc"])
    within = Window.partitionBy("prediction", "bin").orderBy(F.col("score").desc())
    running = totals.join(bins, ["prediction", "bin"]).select(
        "prediction", "score", *[(F.col(x) + F.sum(y).over(within)).alias(y) for x, y in (("r", "rows"), ("c", "correct"))]
    )
    return running.where(F.col("correct") >= precision * F.col("rows")).groupBy("prediction").agg(F.min("score").alias("threshold"))

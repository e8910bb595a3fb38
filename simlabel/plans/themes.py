"""Recurring themes of incoming reports, found from their wording alone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simlabel.functions.vectors import l2_norm
from simlabel.operators.embedding import sentence_vectors, sentence_words
from simlabel.plans.feed_jobs import feed, latest_reports
from simlabel.plans.report_jobs import DIM, SEED, word_vectors
from simlabel.session import materialize


class Themes(NamedTuple):
    """``table``: theme, centre, reports and words (the commonest first); ``texts``: sid, theme and distance."""

    table: DataFrame
    texts: DataFrame


def find_themes(reports: DataFrame, vectors: DataFrame, most: int = 25, words: int = 10, dim: int = DIM) -> Themes:
    """Group texts into at most ``most`` themes by k-means on their unit vectors, and save both tables.

    ``reports`` has sid and sentence, and each row counts.  Rows of one text are clustered as a single
    point with their number as its weight, so they share a theme and a frequent text is no hot spot.
    A theme's centre is the mean of its rows' unit vectors.  Texts without a known word have no theme.
    """
    counts = materialize(reports.groupBy("sid", "sentence").agg(F.count(F.lit(1)).cast("double").alias("rows")), "theme-texts")
    units = sentence_vectors(counts, vectors, dim=dim).where(l2_norm("unit") > 0).select("sid", "unit")
    points = materialize(counts.select("sid", "rows").join(units, "sid"), "theme-points")
    if points.isEmpty():
        told = points.withColumn("theme", F.lit(0))
    else:
        features = points.withColumn("features", array_to_vector("unit"))
        model = KMeans(k=most, weightCol="rows", predictionCol="theme", seed=SEED, maxIter=100).fit(features)
        told = model.transform(features).drop("features")
    told = materialize(told, "theme-members")
    mean = F.array(*[F.sum(F.col("rows") * F.col("unit")[j]) / F.sum("rows") for j in range(dim)])
    centres = told.groupBy("theme").agg(mean.alias("centre"), F.sum("rows").cast("long").alias("reports"))

    used = counts.select("sid", "rows", F.explode(sentence_words("sentence")).alias("word")).join(told.select("sid", "theme"), "sid")
    order = Window.partitionBy("theme").orderBy(F.desc("uses"), "word")
    common = used.groupBy("theme", "word").agg(F.sum("rows").alias("uses")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= words)
    listed = common.groupBy("theme").agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("words"))
    table = materialize(centres.join(listed, "theme"), "themes")
    apart = l2_norm(F.zip_with("unit", "centre", lambda a, b: a - b))
    # At most ``most`` themes, so their table goes to every executor.
    return Themes(table, told.join(F.broadcast(table), "theme").select("sid", "theme", apart.alias("distance")))


def discover_feed_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The theme of each incoming report's latest message, and how far its text is from the theme's centre."""
    reports = latest_reports(feed(spark, data_dir))
    themes = find_themes(reports, word_vectors(spark, data_dir))
    return reports.select("report_id", "event_id", "sid").join(themes.texts, "sid", "left").select("report_id", "event_id", "theme", "distance")

"""Streams stopped and restarted over files that arrive in several parts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from simlabel.plans import feed_jobs
from simlabel.sources.tables import read_table
from simlabel.streaming.feed_stream import score_feed_stream, stream_class_centroids, stream_feed_dedup


def _write_parts(df, folder, parts, which=None):
    """Write slices ``which`` (default all) of ``df`` cut into ``parts`` contiguous files in order."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    ordered = indexed.orderBy("_i").collect()
    schema = df.schema
    step = (n + parts - 1) // parts
    for p in which if which is not None else range(parts):
        chunk = [tuple(r)[:-1] for r in ordered[p * step : (p + 1) * step]]
        df.sparkSession.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"part={p:03d}"))


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_feed_stream_survives_restart(spark, tmp_path, sf0001):
    src = str(tmp_path / "feed")
    feed = read_table(spark, sf0001, "report_feed")
    model = feed_jobs.fit_feed_model(spark, sf0001)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    # The first run sees two parts; the restart finds two more.
    _write_parts(feed, src, 4, which=range(2))
    score_feed_stream(spark, src, model, table, ck)
    _write_parts(feed, src, 4, which=range(2, 4))
    streamed = score_feed_stream(spark, str(src), model, table, ck)
    batch = feed_jobs.classify_reports(model, feed_jobs.latest_reports(read_table(spark, sf0001, "report_feed")))
    cols = ["report_id", "event_id", "sentence", "prediction", "predicted_category"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))


def test_dedup_and_centroids_restart(spark, tmp_path, sf0001):
    feed = read_table(spark, sf0001, "report_feed")
    src = tmp_path / "feed"
    _write_parts(feed, str(src), 3)
    out, ck = str(tmp_path / "dedup"), str(tmp_path / "ck")
    stream_feed_dedup(spark, str(src), out, ck)
    again = stream_feed_dedup(spark, str(src), out, ck)
    assert again.count() == feed.distinct().count() == again.select("event_id").distinct().count()

    reports = read_table(spark, sf0001, "crime_reports")
    rsrc = tmp_path / "reports"
    _write_parts(reports, str(rsrc), 3)
    got = stream_class_centroids(
        spark, str(rsrc), read_table(spark, sf0001, "word_vectors"), str(tmp_path / "c"), str(tmp_path / "cck")
    )
    expected = reports.where(F.col("category").isNotNull()).groupBy("category").count()
    assert {r["category"]: r["n"] for r in got.collect()} == {r["category"]: r["count"] for r in expected.collect()}


def test_merge_is_order_and_repeat_free(spark, tmp_path, sf0001):
    from simlabel.operators.feed import append_changes, read_current

    feed = read_table(spark, sf0001, "report_feed")
    whole = feed_jobs.merge_feed_versions(spark, sf0001, str(tmp_path / "once"))
    halves = feed.randomSplit([0.5, 0.5], 7)
    table = str(tmp_path / "split")
    append_changes(halves[1], table, "b")
    append_changes(halves[0], table, "a")
    append_changes(halves[1], table, "b")
    split = read_current(spark, table).select(whole.columns)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))
    assert whole.count() == feed.select("report_id").distinct().count()


def test_daily_counts_restart(spark, tmp_path, sf0001):
    from simlabel.streaming.feed_stream import stream_daily_category_counts

    feed = read_table(spark, sf0001, "report_feed")
    model = feed_jobs.fit_feed_model(spark, sf0001)
    src, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write_parts(feed, src, 4, which=range(2))
    stream_daily_category_counts(spark, src, model, out, ck)
    _write_parts(feed, src, 4, which=range(2, 4))
    got = stream_daily_category_counts(spark, src, model, out, ck)
    assert got.groupBy("day", "predicted_category").count().where("count > 1").count() == 0
    assert got.agg(F.sum("messages")).first()[0] == feed.select("event_id").distinct().count()


@pytest.mark.parametrize("order", ["received_at", "report_id"])
def test_dedup_keeps_every_message_of_many_files(spark, tmp_path, sf0001, order):
    feed = read_table(spark, sf0001, "report_feed")
    part = F.ntile(4).over(Window.orderBy(order)) if order == "received_at" else F.pmod(F.hash(order), F.lit(4)) + 1
    parts = feed.withColumn("file", part).persist()
    src, out, ck = (str(tmp_path / d) for d in ("feed", "out", "ck"))
    for files in ([4, 2], [1, 3]):  # the restart finds older files
        for n in files:
            parts.where(F.col("file") == n).drop("file").coalesce(1).write.parquet(f"{src}/part={n}")
        got = stream_feed_dedup(spark, src, out, ck, max_files_per_trigger=1)
    assert sorted(map(str, got.collect())) == sorted(map(str, feed.distinct().select(got.columns).collect()))

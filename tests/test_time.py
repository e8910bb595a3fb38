"""UTC calendar helpers do not follow the session time zone."""

import datetime as dt

from simlabel.functions.time import utc_date, utc_month


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 2, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        row = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m")).first()
        assert row["d"] == dt.date(2024, 3, 1) and row["m"] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

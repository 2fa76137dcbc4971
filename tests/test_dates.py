import datetime as dt

from pyspark.sql import functions as F

from deckflow.functions.dates import day_end, partition_keys, seconds_between, snapshot_path, utc_day


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql("SELECT TIMESTAMP'2025-01-06 23:30:00 UTC' AS ts, DATE'2025-01-06' AS d")
            row = df.select(
                utc_day(F.col("ts")).alias("day"),
                F.unix_micros(day_end(F.col("d"))).alias("end"),
                seconds_between(F.col("ts"), day_end(F.col("d"))).alias("left"),
                snapshot_path(F.col("d")).alias("path"),
                *partition_keys(F.col("d")),
            ).first()
            got.append(tuple(row))
        assert len(set(got)) == 1
        day, end, left, path, y, m, d = got[0]
        assert day == dt.date(2025, 1, 6) and left == 1800.0
        assert end == int(dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert (path, y, m, d) == ("2025/01/06", "2025", "01", "06")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

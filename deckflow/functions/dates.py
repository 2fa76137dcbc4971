"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def day_end(d: Column) -> Column:
    """00:00 UTC of the day after date ``d``, as a timestamp."""
    return F.timestamp_micros((F.unix_date(d) + 1).cast("long") * F.lit(MICROS_PER_DAY))


def partition_keys(d: Column) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a date."""
    return [
        F.lpad(F.year(d).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day"),
    ]


def snapshot_path(d: Column) -> Column:
    """``YYYY/MM/DD`` of a date."""
    y, m, dd = partition_keys(d)
    return F.concat_ws("/", y, m, dd)

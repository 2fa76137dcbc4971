"""Dated snapshots that are replaced at once.

Every write puts its rows into a new folder, ``data/version=<id>/year=YYYY/month=MM/day=DD`` under the
root, and then adds one entry for each of its dates to the log in ``commits``. The newest entry of a
date names the folder that readers use. So a write that fails halfway changes nothing, a write of many
dates shows them all at once, other dates stay as they are, and running readers keep the files they
read. An entry without rows stands for an empty snapshot, which needs no folder.

Folders of replaced snapshots stay until someone removes them; ``replaced_folders`` lists them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import partition_keys
from ..session import remove_folder

KEYS = ("year", "month", "day")
KEY_FIELDS = [T.StructField(k, T.StringType()) for k in KEYS]
COMMITS = "commit long, snapshot_date date, version string, rows long"


class SnapshotMissing(RuntimeError):
    """The requested date has no snapshot."""


def leaf(root: str, d: dt.date) -> str:
    """The folder of date ``d`` under ``root``."""
    return f"{root.rstrip('/')}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"


def version_folder(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/data/version={version}"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of the log: commit number, date, version and rows."""
    try:
        return spark.read.schema(COMMITS).json(f"{root.rstrip('/')}/commits")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], COMMITS)
        raise


def current(spark: SparkSession, root: str) -> DataFrame:
    """``(snapshot_date, version, rows)`` of every date's snapshot."""
    newest = F.max(F.struct("commit", "version", "rows"))
    return commits(spark, root).groupBy("snapshot_date").agg(newest.alias("newest")).select("snapshot_date", "newest.version", "newest.rows")


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of snapshots that newer ones have replaced. Nothing but a reader that began earlier needs them."""
    old = commits(spark, root).where("rows > 0").join(current(spark, root), ["snapshot_date", "version"], "left_anti")
    return sorted(leaf(version_folder(root, r.version), r.snapshot_date) for r in old.select("snapshot_date", "version").collect())


def _date() -> Column:
    return F.make_date(*[F.col(k).cast("int") for k in KEYS])


def stage(keyed: DataFrame, root: str) -> str:
    """Write rows that carry ``KEYS`` as a new version that no reader uses yet; returns its id."""
    version = uuid.uuid4().hex
    try:
        keyed.write.partitionBy(*KEYS).parquet(version_folder(root, version))
    except Exception:
        remove_folder(keyed.sparkSession, version_folder(root, version))
        raise
    return version


def staged(spark: SparkSession, root: str, version: str, schema: T.StructType) -> DataFrame:
    """The rows of one version with their ``snapshot_date``."""
    rows = spark.read.schema(T.StructType(list(schema.fields) + KEY_FIELDS)).parquet(version_folder(root, version))
    return rows.select(*schema.fieldNames(), _date().alias("snapshot_date"))


def commit(dates: DataFrame, root: str, version: str) -> int:
    """Make a staged version the snapshot of the given ``snapshot_date`` values; returns the commit's number.

    Dates without rows in the version get an empty snapshot.
    """
    spark = dates.sparkSession
    last = commits(spark, root).agg(F.max("commit")).first()[0] or 0
    counts = staged(spark, root, version, T.StructType([])).groupBy("snapshot_date").agg(F.count("*").alias("rows"))
    entries = dates.select("snapshot_date").distinct().join(counts, "snapshot_date", "left").select(
        F.lit(last + 1).alias("commit"), "snapshot_date", F.lit(version).alias("version"), F.coalesce("rows", F.lit(0)).alias("rows")
    )
    # One file, so that all dates change at once.
    entries.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/commits")
    return last + 1


def keyed(df: DataFrame, date: str = "snapshot_date") -> DataFrame:
    """``df`` with its date column replaced by ``KEYS``, spread so that a large date is written by many tasks.

    AQE splits a date holding a large share of the rows and packs small dates into few files.
    """
    return df.select(*[c for c in df.columns if c != date], *partition_keys(F.col(date))).hint("rebalance", *KEYS)


def write_snapshot(df: DataFrame, root: str, d: dt.date, skip_empty: bool = False) -> bool:
    """Replace the snapshot of date ``d`` with ``df``; other dates stay.

    With ``skip_empty`` an empty ``df`` writes nothing and the earlier snapshot stays. Returns
    whether it wrote.
    """
    if skip_empty and df.isEmpty():
        return False
    version = stage(df.select("*", *partition_keys(F.lit(d))), root)
    commit(df.sparkSession.createDataFrame([(d,)], "snapshot_date date"), root, version)
    return True


def write_snapshots(df: DataFrame, root: str, date_col: str, empty_dates: Iterable[dt.date] = ()) -> None:
    """Replace the snapshot of every date carried by ``df``, and of every date in ``empty_dates``.

    One job writes all dates that have rows; dates in ``empty_dates`` without any get an empty snapshot.
    """
    version = stage(keyed(df, date_col), root)
    written = staged(df.sparkSession, root, version, T.StructType([]))
    commit(written.union(df.sparkSession.createDataFrame([(d,) for d in empty_dates], "snapshot_date date")), root, version)


def read_snapshot(spark: SparkSession, root: str, d: dt.date, schema: T.StructType) -> DataFrame:
    """The snapshot of date ``d``; raises ``SnapshotMissing`` when the date was never written."""
    found = current(spark, root).where(F.col("snapshot_date") == F.lit(d)).first()
    if found is None:
        raise SnapshotMissing(f"no snapshot for {d} under {root}")
    if not found.rows:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(leaf(version_folder(root, found.version), d))


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every date's snapshot under ``root`` with ``year``, ``month``, ``day`` and ``snapshot_date``."""
    full = T.StructType(list(schema.fields) + KEY_FIELDS)
    folders = [leaf(version_folder(root, r.version), r.snapshot_date) for r in current(spark, root).where("rows > 0").collect()]
    df = spark.read.schema(full).option("basePath", f"{root.rstrip('/')}/data").parquet(*folders) if folders else spark.createDataFrame([], full)
    return df.select(*full.fieldNames(), _date().alias("snapshot_date"))

"""Materializing the rounds of iterative jobs (link walks, connected components).

An iteration that feeds each round's result into the next would grow its logical plan every
round (a self-join doubles it). Each round's result is therefore written as Parquet to a
folder of its own under the shared folder and read back: the next round starts from a plain
scan, the lineage is cut, and a lost executor costs at most the current round. Once a newer
round is written, the folders it replaced are removed, so storage holds about two rounds at
a time; the last round's folder stays, because the returned DataFrame reads from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir, remove_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query inside as soon as it ends.

    Otherwise they stay until the driver's JVM collects garbage, which piles up the files of all rounds.
    Meant for results that are written and read back, since a second run of the same DataFrame shuffles again.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


class Rounds:
    """Writes each round's DataFrames to its own folder, reads them back, and removes replaced ones."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = fresh_dir(spark, name)
        self._n = 0
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{self._n}"
        self._n += 1
        df.write.parquet(path)
        out = self.spark.read.parquet(path)
        self._paths[id(out)] = path
        return out

    def release(self, df: DataFrame) -> None:
        """Remove the folder ``df`` was read from; only call once nothing will read ``df`` again."""
        path = self._paths.pop(id(df), None)
        if path is not None:
            remove_folder(self.spark, path)

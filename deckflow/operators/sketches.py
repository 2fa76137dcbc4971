"""Heavy hitters and quantiles.

Heavy hitters are counted exactly: a grouped count combines map-side, so each task ships one
row per distinct term it saw, and only terms over the threshold reach the result. This is
exact, which is within any error bound, and costs one shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` (nulls excluded) in at least ``share`` of ``df``'s rows, with counts.

    The share is of all rows, nulls included.
    """
    total = df.count()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.lit(share * total))


def quantiles(df: DataFrame, group: list[str], col: str, probs: list[float], names: list[str],
              accuracy: int = 10_000) -> DataFrame:
    """Per group, the exact count and approximate ``probs`` quantiles of ``col``.

    ``percentile_approx`` keeps a bounded summary per group whose rank error is at most
    ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx(col, probs, accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])

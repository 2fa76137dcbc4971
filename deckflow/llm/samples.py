"""Bounded samples of texts for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_texts(texts: DataFrame, most: int, group: str | None = None) -> DataFrame:
    """Up to ``most`` distinct texts of each ``group``, each once: those with the smallest hashes.

    Copies neither crowd out other texts nor take them along, so a group is drawn from however its rows
    repeat. Only hashes are compared; the texts themselves move once they are drawn.
    """
    groups = [group] if group else []
    keyed = texts.select(*groups, "text", F.xxhash64("text").alias("key"))
    keys = keyed.select(*groups, "key").distinct()
    if group:
        place = F.row_number().over(Window.partitionBy(group).orderBy("key"))
        keys = keys.withColumn("place", place).where(F.col("place") <= most).drop("place")
    else:
        keys = keys.orderBy("key").limit(most)
    return keyed.join(F.broadcast(keys), [*groups, "key"]).select(*groups, "text").distinct()

"""Connected components of a bipartite graph by label hooking and pointer jumping.

Vertices are the values of two key columns (``left`` and ``right``); every row is an edge.
Each right vertex carries a label, initially itself. A round finds, for every right vertex, the
smallest label among the vertices it shares a left vertex with. The vertex takes that label, and
so does the vertex that its old label names, so whole trees of labels merge at once; a jump then
replaces each label by its own label's label. Rounds repeat until no label changes, so the
result is exact however long the paths are, and their number grows with the logarithm of the
longest path. Each round's labels are written to the shared folder and read back, which cuts the
lineage, so a lost executor costs at most one round; a round's input folder is removed once its
output is written. Edges are deduplicated first, so a hub vertex costs one row per neighbour. In
a giant component most labels are equal, so the jump join meets one hot key with a single row on
its other side, which AQE splits or Spark broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .iterative import Rounds


def components(edges: DataFrame, right_vertices: DataFrame, left: str, right: str) -> DataFrame:
    """``(right, label)``: for every right vertex, the smallest right vertex of its component.

    ``edges`` holds ``(left, right)`` rows; ``right_vertices`` lists every right vertex,
    isolated ones included.
    """
    rounds = Rounds(edges.sparkSession, "components")
    e = rounds.keep(edges.select(left, right).distinct())
    source = rounds.keep(right_vertices.select(right).distinct().withColumn("label", F.col(right)))
    while True:
        labels = source.select(right, "label")
        left_min = e.join(labels, right).groupBy(left).agg(F.min("label").alias("llabel"))
        pushed = e.join(left_min, left).groupBy(right).agg(F.min("llabel").alias("plabel"))
        met = labels.join(pushed, right, "left").select(
            right, F.col("label").alias("_old"), F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("_met")
        )
        hooks = met.where("_met < _old").groupBy(F.col("_old").alias("_named")).agg(F.min("_met").alias("_hook"))
        hooked = rounds.keep(
            met.join(hooks, met[right] == hooks["_named"], "left").select(
                right, "_old", F.least(F.col("_met"), F.coalesce(F.col("_hook"), F.col("_met"))).alias("_new")
            )
        )
        hop = hooked.select(F.col(right).alias("_via"), F.col("_new").alias("_hop"))
        jumped = hooked.join(hop, hooked["_new"] == hop["_via"], "left").select(
            right, F.least(F.col("_new"), F.coalesce(F.col("_hop"), F.col("_new"))).alias("label"), "_old"
        )
        written = rounds.keep(jumped.withColumn("_changed", F.col("label") != F.col("_old")).drop("_old"))
        rounds.release(source)
        rounds.release(hooked)
        source = written
        if written.where("_changed").isEmpty():
            rounds.release(e)
            return written.select(right, "label")

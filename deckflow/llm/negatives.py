"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

For an anchor vector, its positives are the nearest other vectors of its label. A hard negative of a
positive has another label and scores somewhat below that positive: high enough to be hard, and far
enough below not to be a positive with a wrong label. Each positive thus sets a window of scores.

Vectors are dealt out in blocks. A task sorts a block by every dimension and reads each list from the
end that the sign of the anchors' component points to. Every vector it meets is scored in full, as a
whole number. What the lists have reached bounds the score of all vectors not yet met; a window is
done once that bound is strictly below its kth score, or below the window. The blocks' finds are
merged for each window. No task holds more than a block of either side, however large a label is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.iterative import Rounds
from .vector_search import matrix, whole_numbers

BLOCK = 1 << 15  # vectors in a block
ANCHORS = 1 << 13  # anchors in a block
FIRST_DEPTH = 1 / 128  # share of each list that is read first; it doubles from step to step
SCORES_AT_ONCE = 1 << 22


def ranks(groups: np.ndarray) -> np.ndarray:
    """The place of each entry, from 0, in its run of equal ``groups``."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])[: len(groups)])
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))


def best_in_windows(rows: np.ndarray, tags: np.ndarray, anchors: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each anchor's windows, ties to the earlier row: anchor, window, row, score.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows, both ends
    included. An anchor doesn't find rows whose tag is its ``own``.
    """
    n, dims = rows.shape
    anchors = np.pad(anchors, ((0, 0), (0, max(0, dims - anchors.shape[1]))))[:, :dims]
    lists = np.argsort(rows, 0, kind="stable")
    reach = low.astype(float)  # what a row must score to count for the window; its kth score once it has k rows
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0)) for _ in range(low.shape[1])]
    seen, active, done, depth = np.zeros(n, bool), np.arange(len(anchors)), 0, max(1, int(n * FIRST_DEPTH))
    while len(active):
        last = 2 * depth >= n or not dims
        asked, met = anchors[active], np.full(n, last)
        met[lists[n - depth : n - done, (asked > 0).any(0)]] = True
        met[lists[done:depth, (asked < 0).any(0)]] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        for part in np.array_split(active, len(active) * len(new) // SCORES_AT_ONCE + 1):
            scores = anchors[part] @ rows[new].T
            fits = (scores >= reach[part].min(1)[:, None]) & (scores <= high[part].max(1)[:, None])
            place, row = np.nonzero(fits & (own[part][:, None] != tags[new]))
            anchor, row, score = part[place], new[row], scores[place, row]
            for window, old in enumerate(found):
                fit = (score >= reach[anchor, window]) & (score <= high[anchor, window])
                both = [np.concatenate([o, now[fit]]) for o, now in zip(old, (anchor, row, score))]
                order = np.lexsort((both[1], -both[2], both[0]))
                rank = ranks(both[0][order])
                best, kth = order[rank < k], order[rank == k - 1]
                found[window] = tuple(b[best] for b in both)
                reach[both[0][kth], window] = both[2][kth]
        if last:
            break
        top, bottom = rows[lists[n - 1 - depth], np.arange(dims)], rows[lists[depth], np.arange(dims)]
        bound = np.where(asked > 0, asked, 0) @ top + np.where(asked < 0, asked, 0) @ bottom
        active = active[(bound[:, None] >= reach[active]).any(1)]
        done, depth = depth, 2 * depth
    window = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    return np.concatenate([f[0] for f in found]), window, *(np.concatenate([f[i] for f in found]) for i in (1, 2))


def search(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """``(anchor, window, rank, vec_id, score)``: the k best rows of every window of every anchor.

    ``rows`` has ``grp``, ``tag``, ``row_id``, ``vec_id`` and ``vector``; ``anchors`` has ``grp``,
    ``own``, ``anchor``, ``vector``, ``low`` and ``high``, the last two with an entry for each window.
    An anchor meets the rows of its group whose tag is not its own.
    """
    blocks = rows.groupBy("grp").agg((F.floor(F.count("*") / BLOCK) + 1).alias("blocks"))
    sizes = anchors.groupBy("grp").agg((F.floor(F.count("*") / ANCHORS) + 1).alias("anchor_blocks")).join(blocks, "grp")
    place = lambda key, count: F.pmod(F.xxhash64(key), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    # New names, since Spark loses columns of a cogroup whose sides have the same ones.
    sent = rows.join(sizes, "grp").select(
        "grp", "tag", F.col("row_id").alias("found_row"), F.col("vec_id").alias("found_id"), F.col("vector").alias("found_vector"),
        place("row_id", "blocks").alias("block"), every("anchor_blocks").alias("anchor_block"),
    )
    asked = anchors.join(sizes, "grp").select(
        "grp", "own", "anchor", "vector", "low", "high", every("blocks").alias("block"), place("anchor", "anchor_blocks").alias("anchor_block")
    )

    def in_block(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["found_id", "found_row"], ignore_index=True)
        windows = max(map(len, asking["low"]), default=0)
        low, high = np.full((len(asking), windows), np.inf), np.full((len(asking), windows), -np.inf)
        for i, (a, b) in enumerate(zip(asking["low"], asking["high"])):
            low[i, : len(a)], high[i, : len(b)] = a, b
        anchor, window, row, score = best_in_windows(
            matrix(block["found_vector"]), block["tag"].to_numpy(), matrix(asking["vector"]), asking["own"].to_numpy(), low, high, k
        ) if len(block) and windows else [np.zeros(0, int)] * 4
        return pd.DataFrame({"anchor": asking["anchor"].to_numpy()[anchor], "window": window, "vec_id": block["found_id"].array[row], "score": score.astype(np.int64)})

    keys = ["grp", "anchor_block", "block"]
    found = asked.groupBy(keys).cogroup(sent.groupBy(keys)).applyInPandas(in_block, "anchor long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, from_percent: int = 50, to_percent: int = 95,
                   scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, the best negatives first.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are left aside. Components
    count as ``floor(scale * x)``, and a score is an inner product, exact up to 2**53. A negative
    scores from ``from_percent`` to ``to_percent`` of its positive, so a positive that scores below 0
    has none. Ties go to the smaller ``vec_id``. Rows without a label or with a null vector, a null or
    a non-finite component take no part. Ids may repeat; each row counts for itself. An empty table
    gives no rows.
    """
    numbers = vectors.select("vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("asks"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    store = Rounds(vectors.sparkSession, "negatives")
    rows = store.keep(numbers.where("vector is not null and label is not null").withColumn("row_id", F.monotonically_increasing_id()))
    asking = rows.where("asks").withColumnRenamed("row_id", "anchor").drop("asks")
    ends = lambda value: F.array(F.lit(float(value)))
    near = search(
        rows.withColumns({"grp": F.col("label"), "tag": F.col("row_id")}),
        asking.withColumns({"grp": F.col("label"), "own": F.col("anchor"), "low": ends("-inf"), "high": ends("inf")}), positives,
    )
    near = store.keep(near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("near"))
    percent = lambda share: F.transform("near", lambda p: p["positive_score"] * F.lit(float(share)) / 100)
    hard = search(
        rows.withColumns({"grp": F.lit(0), "tag": F.col("label")}),
        asking.join(windows, "anchor").withColumns({"grp": F.lit(0), "own": F.col("label"), "low": percent(from_percent), "high": percent(to_percent)}), negatives,
    )
    ids = asking.select("anchor", F.col("vec_id").alias("anchor_id"))
    return hard.join(near, ["anchor", "window"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

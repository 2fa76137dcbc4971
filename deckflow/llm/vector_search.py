"""Exact top-k inner-product search with Fagin's threshold algorithm.

Vectors are dealt out in blocks. For each block and each block of queries, a task sorts the block's
vectors by every dimension and reads these lists from both ends inwards. Each vector it meets is
scored in full. No vector still unread can have a component outside the values that the lists have
reached, which bounds its score; a query stops as soon as that bound is below its kth best score.
What the blocks find is merged by query. No task holds more than one block of either side, and a
third of all vectors may be equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.iterative import Rounds

CANDIDATES = 1 << 14  # vectors in a block
QUERIES = 1 << 12  # queries in a block
FIRST_DEPTH = 1 / 64  # share of each list that is read first; it doubles from step to step
SCORES_AT_ONCE = 1 << 24


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series) -> np.ndarray:
    """One vector to a row; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def largest(keys: np.ndarray, k: int) -> np.ndarray:
    if keys.shape[1] <= k:
        return keys
    return np.sort(keys, 1)[:, -k:] if keys.dtype == object else np.partition(keys, keys.shape[1] - k, 1)[:, -k:]


def threshold_search(rows: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, ties to the earlier row: query, row and score.

    ``own`` is the row that a query must not find, or -1. Scores are exact: beyond what floating
    point holds, Python's integers take over.
    """
    n, dims = rows.shape
    queries = np.pad(queries, ((0, 0), (0, max(0, dims - queries.shape[1]))))[:, :dims]
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(dims, 1)
    if most * n >= 2**52:
        whole = np.vectorize(int, otypes=[object])
        rows, queries = whole(rows) if rows.size else rows.astype(object), whole(queries) if queries.size else queries.astype(object)
    none = -(int(most) + 2) * n * 2
    lists = np.argsort(rows, 0, kind="stable")
    best = np.full((len(queries), k), none, dtype=rows.dtype)
    seen, active, done, depth = np.zeros(n, bool), np.arange(len(queries)), 0, max(1, int(n * FIRST_DEPTH))
    while len(active):
        last = 2 * depth >= n or not dims
        met = np.zeros(n, bool)
        met[np.concatenate([lists[done:depth], lists[n - depth : n - done]])] = True
        new = np.flatnonzero(~seen if last else met & ~seen)
        seen[new] = True
        for start in range(0, len(active), step := max(1, SCORES_AT_ONCE // max(1, len(new)))):
            part = active[start : start + step]
            keys = (queries[part] @ rows[new].T) * n + (n - 1 - new)
            keys[new == own[part, None]] = none
            best[part] = largest(np.concatenate([best[part], keys], 1), k)
        if last:
            break
        low, high = rows[lists[depth], np.arange(dims)], rows[lists[n - 1 - depth], np.arange(dims)]
        asked = queries[active]
        bound = np.where(asked > 0, asked, 0) @ high + np.where(asked < 0, asked, 0) @ low
        active = active[bound >= best[active].min(1) // n]
        done, depth = depth, 2 * depth
    query, place = np.nonzero(best > none)
    keys = best[query, place]
    return query, (n - 1 - keys % n).astype(int), keys // n


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k rows with the largest inner product with each query.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``. Every row
    but the query's own is a candidate, and ties go to the smaller ``vec_id``, null last. Vectors
    that are null or hold a null or non-finite component take no part. Ids may repeat; each row is
    a query or candidate of its own. Scores beyond 64 bits are cut to the nearest long.
    """
    numbers = vectors.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    rows = Rounds(vectors.sparkSession, "vectors").keep(numbers.where("vector is not null").withColumn("row_id", F.monotonically_increasing_id()))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = counts.n // CANDIDATES + 1, counts.asking // QUERIES + 1
    block = lambda count: F.pmod(F.xxhash64("row_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # New names, since Spark loses columns of a cogroup whose sides have the same ones.
    sent = rows.select(
        F.col("vec_id").alias("found_id"), F.col("row_id").alias("found_row"), F.col("vector").alias("found_vector"),
        block(blocks).alias("block"), every(query_blocks).alias("query_block"),
    )
    asked = rows.where("asks").select("*", every(blocks).alias("block"), block(query_blocks).alias("query_block"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["found_id", "found_row"], ignore_index=True)
        place = pd.Series(block.index, block["found_row"])
        query, row, score = threshold_search(matrix(block["found_vector"]), matrix(queries["vector"]), place.reindex(queries["row_id"], fill_value=-1).to_numpy(), k)
        asking, found = queries.iloc[query], block.iloc[row]
        long = [min(max(int(s), -(2**63)), 2**63 - 1) for s in score]
        return pd.DataFrame({"asking": asking["row_id"].to_numpy(), "query_id": asking["vec_id"].to_numpy(), "vec_id": found["found_id"].array, "score": long})

    keys = ["query_block", "block"]
    found = asked.groupBy(keys).cogroup(sent.groupBy(keys)).applyInPandas(search, "asking long, query_id long, vec_id long, score long")
    order = Window.partitionBy("asking").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

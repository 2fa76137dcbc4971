"""Paged-feed link chains over the fetch log.

A refresh run fetches each feed as a chain: page 1, then the page its ``next`` link names,
and so on. The rules here decide which fetched pages an ingest keeps:

* page 1 is kept if its status is 200;
* page k+1 is kept if page k is kept, page k's ``next_url`` is page k+1's url, that url is
  new to the chain, its status is 200, and k+1 is within the cap (a cap <= 0 means none).

Repeated ``fetch_id`` rows count once and, for a page number fetched twice, the smallest
``fetch_id`` counts. Because "kept" is a prefix property of the page order, it is computed with
window functions inside one shuffle on ``(run_id, feed)``: every window below partitions by a
superset of those keys, so Spark reuses that partitioning. With a cap, pages past it are
filtered before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .iterative import Rounds

CAP = 5
CHAIN = ("run_id", "feed")


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """The fetch log without repeated rows (rows equal in ``fetch_id`` are copies)."""
    return fetches.dropDuplicates(["fetch_id"])


def is_ok(status: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False))


def chain_rows(fetches: DataFrame) -> DataFrame:
    """Distinct fetches, hash-partitioned by chain ``(run_id, feed)``.

    Copies of a fetch share its run and feed, so they meet in the same partition and are
    dropped there: one shuffle serves deduplication and every per-chain window after it.
    """
    w = Window.partitionBy(*CHAIN, "fetch_id").orderBy("fetch_id")
    return fetches.repartition(*CHAIN).withColumn("_c", F.row_number().over(w)).where(F.col("_c") == 1).drop("_c")


def first_fetch_per_page(chain_partitioned: DataFrame) -> DataFrame:
    """Per (run, feed, page_no) the fetch with the smallest ``fetch_id``."""
    w = Window.partitionBy(*CHAIN, "page_no").orderBy("fetch_id")
    return chain_partitioned.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def with_kept(fetches: DataFrame, cap: int = CAP, partitioned: bool = False) -> DataFrame:
    """The counted fetch of every page (page_no >= 1) with a boolean ``kept`` column.

    ``partitioned`` says ``fetches`` already comes from ``chain_rows``.
    """
    pages = fetches.where(F.col("page_no") >= 1)
    if cap > 0:
        pages = pages.where(F.col("page_no") <= cap)
    pages = first_fetch_per_page(pages if partitioned else chain_rows(pages))
    order = Window.partitionBy(*CHAIN).orderBy("page_no")
    first_seen = F.min("page_no").over(Window.partitionBy(*CHAIN, "url"))
    linked = (
        (F.lag("page_no").over(order) == F.col("page_no") - 1)
        & (F.lag("next_url").over(order) == F.col("url"))
        & (first_seen == F.col("page_no"))
    )
    step = is_ok(F.col("status")) & F.when(F.col("page_no") == 1, F.lit(True)).otherwise(F.coalesce(linked, F.lit(False)))
    prefix = F.min(step.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return pages.withColumn("kept", prefix == 1)


def kept_pages(fetches: DataFrame, cap: int = CAP) -> DataFrame:
    """The pages an ingest keeps, one row per (run, feed, page_no), with all fetch columns."""
    return with_kept(fetches, cap).where(F.col("kept")).drop("kept")


def pages_before_failure(fetches: DataFrame) -> DataFrame:
    """Status-200 fetches with no failed fetch at an equal or smaller page of their chain.

    A null status (no response) is a failure. No cap applies and links are not checked.
    """
    f = chain_rows(fetches)
    first_fail = F.min(F.when(~is_ok(F.col("status")), F.col("page_no"))).over(Window.partitionBy(*CHAIN))
    f = f.withColumn("_fail", first_fail)
    return f.where(is_ok(F.col("status")) & (F.col("_fail").isNull() | (F.col("page_no") < F.col("_fail")))).drop("_fail")


def before_first_failure(pages: DataFrame, group: Sequence[str] = ("feed",)) -> DataFrame:
    """Rows of a page scan (``ok``, ``page_no``) that come before the first failed page of their group."""
    first_fail = F.min(F.when(~F.coalesce(F.col("ok"), F.lit(False)), F.col("page_no"))).over(Window.partitionBy(*group))
    cut = pages.withColumn("_fail", first_fail)
    return cut.where(F.col("ok") & (F.col("_fail").isNull() | (F.col("page_no") < F.col("_fail")))).drop("_fail")


def page_cap(fetches: DataFrame, cap: int = CAP) -> DataFrame:
    """Fetches of the first ``cap`` pages of every chain, whatever their status (all if cap <= 0)."""
    return distinct_fetches(fetches.where(F.col("page_no") <= cap) if cap > 0 else fetches)


def walk_links(starts: DataFrame, jump: DataFrame, keys: Sequence[str], graph_keys: Sequence[str],
               limit: int = 0, max_rounds: int = 64) -> DataFrame:
    """Positions of the urls reached by following links from each chain's start.

    ``starts`` holds ``keys + graph_keys + url`` (the first url of each chain, ``graph_keys``
    being part of ``keys`` or not); ``jump`` holds ``graph_keys + url + to``, one link per url.
    Returns ``keys + graph_keys + url + position``, 1-based, with each url placed at its first
    visit, so the walk ends at a url already placed. With ``limit > 0`` no position exceeds it.
    The walk stops as soon as a round places nothing new or no link path of the next jump
    length exists.

    Positions are found by pointer doubling: round i extends the placed urls by jumps of 2**i
    links and squares the jump table, so a chain of length L needs about log2(L) rounds of
    joins, however long the chain. Each round is written to the shared folder, which cuts the
    lineage; the result is read from there too.
    """
    cols = list(dict.fromkeys([*keys, *graph_keys]))
    on = [*graph_keys, "url"]
    rounds = Rounds(starts.sparkSession, "link-walk")
    placed = rounds.keep(starts.select(*cols, "url").distinct().withColumn("position", F.lit(1)))
    jump = rounds.keep(jump.select(*graph_keys, "url", "to"))
    size = placed.count()
    step = 1
    for _ in range(max_rounds):
        if limit > 0 and step >= limit:
            rounds.release(jump)
            return placed
        moved = placed.join(jump, on).select(*cols, F.col("to").alias("url"), (F.col("position") + step).alias("position"))
        if limit > 0:
            moved = moved.where(F.col("position") <= limit)
        previous = placed
        placed = rounds.keep(placed.unionByName(moved).groupBy(*cols, "url").agg(F.min("position").alias("position")))
        rounds.release(previous)
        new_size = placed.count()
        if new_size == size:
            rounds.release(jump)
            return placed
        size = new_size
        squared = jump.select(*graph_keys, F.col("url").alias("to"), F.col("to").alias("to2"))
        previous = jump
        jump = rounds.keep(jump.join(squared, [*graph_keys, "to"]).select(*graph_keys, "url", F.col("to2").alias("to")))
        rounds.release(previous)
        if jump.isEmpty():
            rounds.release(jump)
            return placed
        step *= 2
    raise RuntimeError(f"link walk did not settle in {max_rounds} rounds")


def chain_positions(fetches: DataFrame) -> DataFrame:
    """Every distinct fetch with its position in its chain when following links from page 1.

    The walk starts at page 1 (smallest ``fetch_id``) and from a status-200 page moves to the
    page whose url is its ``next_url``, stopping at a failure, a null or unknown link, or a url
    already placed. Within a chain, the smallest ``fetch_id`` of a url stands for it; other
    fetches of that url get no position. No cap applies.
    """
    f = distinct_fetches(fetches)
    w_url = Window.partitionBy(*CHAIN, "url").orderBy("fetch_id")
    rep = f.withColumn("_r", F.row_number().over(w_url)).withColumn("_rep", F.col("_r") == 1).drop("_r")
    nodes = rep.where("_rep").select(*CHAIN, "url", "status", "next_url")
    w_start = Window.partitionBy(*CHAIN).orderBy("fetch_id")
    starts = (
        f.where(F.col("page_no") == 1)
        .withColumn("_r", F.row_number().over(w_start))
        .where(F.col("_r") == 1)
        .select(*CHAIN, "url")
    )
    targets = nodes.select(*CHAIN, F.col("url").alias("next_url"))
    jump = (
        nodes.where(is_ok(F.col("status")) & F.col("next_url").isNotNull())
        .join(targets, [*CHAIN, "next_url"])
        .select(*CHAIN, "url", F.col("next_url").alias("to"))
    )
    placed = walk_links(starts, jump, CHAIN, CHAIN)
    out = rep.join(placed, [*CHAIN, "url"], "left")
    return out.select(
        "fetch_id", *CHAIN,
        F.when(F.col("_rep"), F.col("position")).cast("int").alias("position"),
    )


def follow_recorded_links(responses: DataFrame, seeds: DataFrame, cap: int = CAP) -> DataFrame:
    """Scan paged feeds against recorded responses instead of a live server.

    ``responses`` holds one ``(url, status, next_url, body)`` row per url; ``seeds`` holds
    ``(feed, url)``. Each chain fetches its seed; after a status-200 response it stops once
    ``cap`` pages have succeeded (``cap <= 0``: never), else fetches ``next_url`` unless it is
    null or already fetched in the chain. Any other status ends the chain, and a url with no
    recorded response fails like a connection error. Returns one row per fetch made: ``feed,
    page_no, url, ok, body`` (body only when ok).
    """
    seeds = seeds.select("feed", "url").distinct().withColumn("seed", F.col("url"))
    jump = responses.where(is_ok(F.col("status")) & F.col("next_url").isNotNull()).select("url", F.col("next_url").alias("to"))
    placed = walk_links(seeds, jump, ["feed", "seed"], [], limit=cap)
    got = placed.join(responses.select("url", "status", "body"), "url", "left")
    ok = is_ok(F.col("status"))
    return got.select(
        "feed", F.col("position").cast("int").alias("page_no"), "url", ok.alias("ok"),
        F.when(ok, F.col("body")).alias("body"),
    )

"""Feed scans that go on, run after run, at the link where the last one stopped.

A run may fetch only a few pages of a feed. Scanned this way, the next run doesn't start over but goes
on, until a pass over the feed is complete and a new one begins. What a run does depends on all runs
before it, so each feed's responses are read in run order, one run at a time. A task keeps one run's
links and the urls answered in the current pass, and never a feed's whole log.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE = "feed string, first_fetch timestamp, run_id long, pass int, position int, due string, answered array<string>"
SCANNED = STATE + ", fetch_id long"


def scan_on(runs: Iterator[tuple[tuple, list]], feed: str, cap: int) -> Iterator[tuple]:
    """One feed's scans: a row for every answered page, and last the state in which the feed is left.

    Each run comes with its rows in order of ``fetch_id``. A row without one is a state to go on from.
    """
    number, position, due, answered, last = 0, 0, None, {}, (None, None)
    for last, rows in runs:
        if pd.isna(rows[0].fetch_id):
            number, position, due, answered = int(rows[0].number), int(rows[0].position), rows[0].due, dict.fromkeys(rows[0].answered)
            continue
        urls = {}
        for row in rows:
            urls.setdefault(row.url, row)
        if due is None:
            due = next((row.url for row in rows if row.page_no == 1), None)
            if due is None:
                continue
            number, position, answered = number + 1, 0, {}
        for _ in range(cap):
            row = urls.get(due)
            if row is None or row.status != 200:
                break
            position += 1
            answered[due] = None
            yield feed, *last, number, position, None, None, int(row.fetch_id)
            due = None if row.next_url is None or row.next_url in answered else row.next_url
            if due is None:
                break
    yield feed, *last, number, position, due, list(answered), None


def continued_scan(responses: DataFrame, states: DataFrame, cap: int) -> DataFrame:
    """Scan every feed on from its state in ``states``; returns the answered pages, and new states without a ``fetch_id``.

    ``responses`` has the log's rows, each ``fetch_id`` once, and ``first_fetch``, by which runs are
    ordered. Runs up to a feed's state are left out.
    """
    names = ("feed", "first_fetch", "run_id", "fetch_id", "url", "status", "next_url", "page_no", "number", "position", "due", "answered")
    done = states.select("feed", F.struct("first_fetch", "run_id").alias("done"))
    new = responses.join(done, "feed", "left").where(F.col("done").isNull() | (F.struct("first_fetch", "run_id") > F.col("done")))
    both = new.unionByName(states.withColumnRenamed("pass", "number"), allowMissingColumns=True).select(*names)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False))
        for feed, of_feed in groupby(rows, key=lambda row: row.feed):
            runs = ((key, list(run)) for key, run in groupby(of_feed, key=lambda row: (row.first_fetch, row.run_id)))
            yield pd.DataFrame(scan_on(runs, feed, cap), columns=["feed", "first_fetch", "run_id", "pass", "position", "due", "answered", "fetch_id"])

    return both.repartition("feed").sortWithinPartitions("feed", "first_fetch", "run_id", "fetch_id").mapInPandas(scanned, SCANNED)

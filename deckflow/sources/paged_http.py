"""``paged_http``: a Spark data source that fetches paged JSON feeds on executors.

Each seed URL starts a chain: the source GETs it (one request at a time, ``timeout`` seconds,
no retry), and while the response has status 200 follows its ``next`` link (from the
``Link`` header, ``rel="next"``) until there is none, a URL repeats, a request fails, or
``maxPages`` pages have succeeded (``maxPages <= 0``: no cap). A chain is sequential by
nature, so each chain is walked by one task; seeds are spread over ``numPartitions`` input
partitions (default: one per seed, at most 1000), so many seeds fetch in parallel. One row per
request made: ``feed, page_no, url, ok, status, next_url, error, body`` (body only when ok).

With ``urlTemplate`` (a URL holding ``{page}``) and a positive ``maxPages`` the source fetches
pages 1 to ``maxPages`` of one feed (named by ``feed``) independently and in parallel, spread
over ``numPartitions`` page ranges; it may fetch past a failure, so cut the landed rows with
``operators.chains.before_first_failure``.

``file://`` URLs read a recorded response instead of the network: a JSON file
``{"status": ..., "next": ..., "body": ...}``; a missing file fails like a connection error.

Usage::

    spark.dataSource.register(PagedFeedSource)
    spark.read.format("paged_http").option("seeds", json.dumps([{"feed": "cards", "url": u}]))
         .option("maxPages", 5).load()

A lazy source fetches again on every action, so land its result once (write it) before
inspecting it several times.
"""

from __future__ import annotations

import http.client
import json
import re
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "feed string, page_no int, url string, ok boolean, status int, next_url string, error string, body string"
_NEXT = re.compile(r'<([^>]*)>\s*;[^,]*\brel="?next"?', re.IGNORECASE)


def next_link(link_header: str | None) -> str | None:
    """The URL of the ``rel="next"`` entry of a ``Link`` header."""
    if not link_header:
        return None
    m = _NEXT.search(link_header)
    return m.group(1) if m else None


def fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None, str | None]:
    """``(status, next_url, body, error)`` for one GET; status is None without a response."""
    if url.startswith("file:"):
        path = urllib.parse.urlparse(url).path
        try:
            with open(urllib.request.url2pathname(path), encoding="utf-8") as fh:
                rec = json.load(fh)
        except OSError as e:
            return None, None, None, f"connection error: {e}"
        return rec.get("status"), rec.get("next"), rec.get("body"), None
    try:
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", errors="replace")
            link = next_link(resp.headers.get("Link"))
            return resp.status, link and urllib.parse.urljoin(url, link), body, None
    except urllib.error.HTTPError as e:
        return e.code, None, None, f"HTTP {e.code}"
    except (OSError, ValueError, http.client.HTTPException) as e:  # no answer, a link that is no URL, a cut-off answer
        return None, None, None, f"{type(e).__name__}: {e}"


def follow(feed: str, seed: str, max_pages: int, timeout: float) -> Iterator[tuple]:
    """Fetch one chain, yielding a row per request."""
    url, page_no, seen, succeeded = seed, 0, set(), 0
    while url and url not in seen:
        seen.add(url)
        page_no += 1
        status, nxt, body, error = fetch(url, timeout)
        ok = status == 200
        yield feed, page_no, url, ok, status, nxt, error, body if ok else None
        if not ok:
            return
        succeeded += 1
        if 0 < max_pages <= succeeded:
            return
        url = nxt


class SeedPartition(InputPartition):
    def __init__(self, seeds: list[tuple[str, str]]):
        super().__init__(seeds)
        self.seeds = seeds


def parse_seeds(value: str) -> list[tuple[str, str]]:
    """Seeds as a JSON list of ``{"feed", "url"}`` objects or of URLs, or comma-separated URLs."""
    value = value.strip()
    if value.startswith("["):
        items = json.loads(value)
        return [(i["feed"], i["url"]) if isinstance(i, dict) else (i, i) for i in items]
    return [(u.strip(), u.strip()) for u in value.split(",") if u.strip()]


class PageRangePartition(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def fetch_pages(feed: str, template: str, first: int, last: int, timeout: float) -> Iterator[tuple]:
    """Fetch pages ``first..last`` of a ``{page}`` URL template, each on its own, yielding a row per page."""
    for page_no in range(first, last + 1):
        url = template.replace("{page}", str(page_no))
        status, nxt, body, error = fetch(url, timeout)
        ok = status == 200
        yield feed, page_no, url, ok, status, nxt, error, body if ok else None


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.seeds = parse_seeds(options.get("seeds", "[]"))
        self.template = options.get("urlTemplate")
        self.feed = options.get("feed", "feed")
        self.max_pages = int(options.get("maxPages", "5"))
        self.timeout = float(options.get("timeout", "10"))
        if self.template is not None and ("{page}" not in self.template or self.max_pages <= 0):
            raise ValueError("urlTemplate needs a {page} placeholder and a positive maxPages")
        count = self.max_pages if self.template is not None else len(self.seeds)
        self.num_partitions = int(options.get("numPartitions", str(count or 1)))

    def partitions(self) -> list[InputPartition]:
        if self.template is not None:
            n = max(1, min(self.num_partitions, self.max_pages))
            bounds = [self.max_pages * i // n for i in range(n + 1)]
            return [PageRangePartition(bounds[i] + 1, bounds[i + 1]) for i in range(n)]
        n = max(1, min(self.num_partitions, len(self.seeds)))
        return [SeedPartition(self.seeds[i::n]) for i in range(n)] if self.seeds else []

    def read(self, partition) -> Iterator[tuple]:
        if isinstance(partition, PageRangePartition):
            yield from fetch_pages(self.feed, self.template, partition.first, partition.last, self.timeout)
            return
        for feed, url in partition.seeds:
            yield from follow(feed, url, self.max_pages, self.timeout)


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_http"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def _send_by_value() -> None:
    """Pickle this module's code by value, so executors need not have the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark) -> None:
    """Make ``spark.read.format("paged_http")`` available in this session."""
    _send_by_value()
    spark.dataSource.register(PagedFeedSource)


def fetch_feeds(seeds, max_pages: int = 5, timeout: float = 10.0):
    """Fetch the chains of a DataFrame of seeds ``(feed, url)`` on executors.

    For seed lists too large for an option: the seeds stay a DataFrame, Spark spreads them over
    its partitions, and each task walks its seeds' chains one request at a time. Returns the
    rows ``format("paged_http")`` returns.
    """
    import pandas as pd

    _send_by_value()
    columns = [f.split()[0] for f in SCHEMA.split(", ")]

    def walk(batches):
        for batch in batches:
            for feed, url in zip(batch["feed"], batch["url"]):
                rows = list(follow(feed, url, max_pages, timeout))
                yield pd.DataFrame(rows, columns=columns).astype({"page_no": "Int32", "status": "Int32"})

    return seeds.select("feed", "url").mapInPandas(walk, SCHEMA)

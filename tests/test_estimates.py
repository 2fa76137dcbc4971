"""Jobs whose results are estimates, or not stated as SQL, checked against exact answers."""

import json
import math
from collections import defaultdict

import duckdb
import pytest

from deckflow.plans import curation, ingest, requests_log


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def duck(sql, root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("raw_pages", "search_log", "fetch_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).fetchall()


def test_approx_distinct_names_within_five_percent(spark, root):
    exact = dict(duck("""
        SELECT snapshot_date, count(DISTINCT coalesce(r.name, '')) FROM (SELECT snapshot_date, unnest(cards) AS r FROM raw_pages)
        WHERE r IS NOT NULL AND r.imageUrl IS NOT NULL AND r.imageUrl <> '' GROUP BY 1""", root))
    got = {r.snapshot_date: r.distinct_names for r in curation.approx_distinct_names(spark, root).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_distinct_clients_within_five_percent(spark, root):
    exact = dict(duck("SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT client) FROM search_log GROUP BY 1", root))
    got = {r.day: r.clients for r in requests_log.approx_distinct_clients(spark, root).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_hitters_meet_the_bounds(spark, root):
    counts = dict(duck("SELECT term, count(*) FROM (SELECT DISTINCT request_id, term FROM search_log) WHERE term IS NOT NULL GROUP BY 1", root))
    n = duck("SELECT count(DISTINCT request_id) FROM search_log", root)[0][0]
    got = {r.term: r.est_requests for r in requests_log.approx_top_terms(spark, root).collect()}
    for term, c in counts.items():
        if c >= 0.01 * n:
            assert term in got
        if c < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.001 * n


def test_latency_quantiles_have_the_right_rank(spark, root):
    rows = duck("SELECT DISTINCT fetch_id, feed, elapsed_ms FROM fetch_log WHERE status IS NOT NULL", root)
    by_feed = defaultdict(list)
    for _, feed, ms in rows:
        by_feed[feed].append(ms)
    got = {r.feed: r for r in ingest.fetch_latency_quantiles(spark, root).collect()}
    assert got.keys() == by_feed.keys()
    for feed, values in by_feed.items():
        values.sort()
        n = len(values)
        assert got[feed].n == n
        for q, v in ((0.5, got[feed].p50), (0.95, got[feed].p95), (0.99, got[feed].p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(max(1, lo) <= r <= max(hi, 1) for r in ranks), (feed, q, v)


def json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_record_schema_matches_python_json(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    bodies = duck("SELECT DISTINCT fetch_id, body FROM fetch_log WHERE status = 200", root)
    records, types = defaultdict(int), defaultdict(set)
    for _, body in bodies:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("cards"), list):
            continue
        for rec in doc["cards"]:
            if isinstance(rec, dict):
                for k, v in rec.items():
                    records[k] += 1
                    types[k].add(json_kind(v))
    got = {r.field: (r.records, list(r.types)) for r in ingest.infer_record_schema(spark, root).collect()}
    assert got == {k: (records[k], sorted(types[k])) for k in records}

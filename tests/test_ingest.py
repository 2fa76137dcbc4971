import datetime as dt
import json
import os

import pytest

from deckflow.plans import ingest
from deckflow.sources.tables import FETCH_LOG_SCHEMA

D5, D6 = dt.date(2025, 1, 5), dt.date(2025, 1, 6)


def fetch_rows(spark, rows):
    """Made-up fetch log rows: (fetch_id, run_id, run_date, feed, page_no, url, status, next_url, body)."""
    full = [(f, r, d, feed, p, u, s, None, 10, n, None, b) for f, r, d, feed, p, u, s, n, b in rows]
    return spark.createDataFrame(full, FETCH_LOG_SCHEMA)


def page(n, extra=None):
    rec = {"name": f"Card {n}", "imageUrl": f"u/{n}", "zz_extra": extra or n}
    return json.dumps({"cards": [rec]})


def test_bad_kept_body_fails_and_writes_nothing(spark, scratch):
    f = fetch_rows(spark, [(1, 1, D5, "cards", 1, "a1", 200, "a2", page(1)), (2, 1, D5, "cards", 2, "a2", 200, None, "<html>")])
    with pytest.raises(ingest.InvalidPage):
        ingest.ingest(f, 1, f"{scratch}/raw")
    assert not os.path.exists(f"{scratch}/raw")


def test_no_kept_page_writes_nothing_and_keeps_the_old_snapshot(spark, scratch):
    good = fetch_rows(spark, [(1, 1, D5, "cards", 1, "a1", 200, None, page(1))])
    ingest.ingest(good, 1, f"{scratch}/raw")
    failed = fetch_rows(spark, [(9, 2, D5, "cards", 1, "a1", 503, None, None)])
    assert ingest.ingest(failed, 2, f"{scratch}/raw") is None
    kept = ingest.read_raw_snapshot(spark, f"{scratch}/raw", D5).collect()
    assert [(r.run_id, r.page_no) for r in kept] == [(1, 1)]


def test_a_run_replaces_only_its_date_and_keeps_bodies_whole(spark, scratch):
    a = fetch_rows(spark, [(1, 1, D5, "cards", 1, "a1", 200, None, page(1, extra={"deep": [1, 2.0]}))])
    b = fetch_rows(spark, [(2, 2, D6, "cards", 1, "b1", 200, None, page(2))])
    c = fetch_rows(spark, [(3, 3, D5, "cards", 1, "c1", 200, None, page(3))])
    for df, run in ((a, 1), (b, 2), (c, 3)):
        ingest.ingest(df, run, f"{scratch}/raw")
    d5 = ingest.read_raw_snapshot(spark, f"{scratch}/raw", D5).collect()
    d6 = ingest.read_raw_snapshot(spark, f"{scratch}/raw", D6).collect()
    assert [r.run_id for r in d5] == [3] and [r.run_id for r in d6] == [2]
    assert d6[0].body == page(2)
    again = fetch_rows(spark, [(4, 4, D6, "cards", 1, "d1", 200, None, page(4, extra={"deep": [1, 2.0]}))])
    ingest.ingest(again, 4, f"{scratch}/raw")
    assert ingest.read_raw_snapshot(spark, f"{scratch}/raw", D6).first().body == page(4, extra={"deep": [1, 2.0]})


def test_quarantined_rows_land_apart(spark, data_dir, scratch):
    out = f"{scratch}/quarantine"
    got = ingest.quarantine_bad_pages(spark, f"{data_dir}/sf0.1", out)
    assert got.count() > 0
    assert set(r.reason for r in got.collect()) <= {"null_body", "not_json"}
    assert spark.read.parquet(out).count() == got.count()

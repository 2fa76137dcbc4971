"""Continued feed scans against a plain-Python statement of their rules, on made-up logs."""

import datetime as dt
import random

from deckflow.plans import ingest

from .catalog import write_tables


def made_up(rnd, runs=14):
    """Runs that each fetched some pages of two feeds; pages link in a ring, and some fail."""
    rows = []
    for run in range(runs):
        began = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rnd.randint(0, 9))
        for feed, pages in (("a", 13), ("b", 4)):
            for page in rnd.sample(range(1, pages + 1), rnd.randint(0, pages)) if rnd.random() < 0.3 else range(1, pages + 1):
                following = rnd.choice([None, f"{feed}1"]) if page == pages else f"{feed}{page + 1}"
                rows.append({"fetch_id": len(rows), "run_id": run, "run_date": began.date(), "feed": feed, "page_no": page, "url": f"{feed}{page}", "next_url": following,
                             "status": rnd.choice([200] * 12 + [500, None]), "elapsed_ms": 1, "fetched_at": began + dt.timedelta(minutes=page), "body": f"page {len(rows)}"})
    return rows


def scanned(rows, cap):
    first = {}
    for r in rows:
        first[r["run_id"]] = min(first.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    out = set()
    for feed in {r["feed"] for r in rows}:
        number, position, due, seen = 0, 0, None, set()
        for run in sorted({r["run_id"] for r in rows if r["feed"] == feed}, key=lambda run: (first[run], run)):
            own = sorted((r for r in rows if r["run_id"] == run and r["feed"] == feed), key=lambda r: -r["fetch_id"])
            urls, starts = {r["url"]: r for r in own}, [r["url"] for r in own if r["page_no"] == 1]
            if due is None:
                if not starts:
                    continue
                number, position, due, seen = number + 1, 0, starts[-1], set()
            answers = 0
            while due is not None and answers < cap and due in urls and urls[due]["status"] == 200:
                position, answers = position + 1, answers + 1
                out.add((feed, number, position, run, urls[due]["fetch_id"]))
                seen.add(due)
                due = urls[due]["next_url"] if urls[due]["next_url"] not in seen else None
    return out


def test_runs_go_on_where_the_last_one_stopped(spark, scratch):
    rows = made_up(random.Random(2))
    write_tables(spark, f"{scratch}/all", fetch_log=rows + rows[:20])
    want = scanned(rows, 5)
    assert max(r[1] for r in want) > 2 and max(r[2] for r in want) == 13
    got = ingest.continued_feed_scan(spark, f"{scratch}/all", f"{scratch}/landed").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    landed = spark.read.parquet(f"{scratch}/landed").where("fetch_id is not null").collect()
    assert all(r.body == f"page {r.fetch_id}" for r in landed)


def test_a_stopped_scan_goes_on_without_losing_or_repeating_a_page(spark, scratch):
    rows = made_up(random.Random(4))
    order = sorted({r["run_id"] for r in rows}, key=lambda run: (min(r["fetched_at"] for r in rows if r["run_id"] == run), run))
    for part, runs in enumerate([order[:5], order[:6], order, order]):
        write_tables(spark, f"{scratch}/{part}", fetch_log=[r for r in rows if r["run_id"] in runs])
        got = ingest.continued_feed_scan(spark, f"{scratch}/{part}", f"{scratch}/landed")
        assert sorted(map(tuple, got.collect())) == sorted(scanned([r for r in rows if r["run_id"] in runs], 5))

"""Random made-up fetch logs and plain-Python statements of the link-chain rules."""

import random

from deckflow.sources.tables import FETCH_LOG_SCHEMA


def random_fetches(seed: int, runs: int = 3, n: int = 60):
    rnd = random.Random(seed)
    urls = [f"u{i}" for i in range(6)]
    rows, fid = [], 0
    for _ in range(n):
        fid += rnd.randint(1, 3)
        run = rnd.randint(1, runs)
        row = {
            "fetch_id": fid, "run_id": run, "run_date": None, "feed": rnd.choice(["a", "b"]),
            "page_no": rnd.randint(0, 7), "url": rnd.choice(urls),
            "status": rnd.choice([200, 200, 200, 200, 500, 404, None]), "error": None,
            "elapsed_ms": rnd.randint(1, 20000), "next_url": rnd.choice(urls + [None]),
            "fetched_at": None, "body": "{}",
        }
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(dict(row))
    return rows


def to_df(spark, rows):
    names = FETCH_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], FETCH_LOG_SCHEMA)


def distinct(rows):
    return list({r["fetch_id"]: r for r in rows}.values())


def kept_ref(rows, cap=5):
    by_page = {}
    for r in distinct(rows):
        if r["page_no"] < 1:
            continue
        k = (r["run_id"], r["feed"], r["page_no"])
        if k not in by_page or r["fetch_id"] < by_page[k]["fetch_id"]:
            by_page[k] = r
    out = []
    for run, feed in {(k[0], k[1]) for k in by_page}:
        page, seen, prev = 1, set(), None
        while True:
            r = by_page.get((run, feed, page))
            if r is None or r["status"] != 200 or (cap > 0 and page > cap):
                break
            if prev is not None and (prev["next_url"] != r["url"] or r["url"] in seen):
                break
            out.append(r["fetch_id"])
            seen.add(r["url"])
            prev, page = r, page + 1
    return sorted(out)


def before_failure_ref(rows):
    d = distinct(rows)
    out = []
    for r in d:
        if r["status"] != 200:
            continue
        if any(g["run_id"] == r["run_id"] and g["feed"] == r["feed"] and g["status"] != 200 and g["page_no"] <= r["page_no"] for g in d):
            continue
        out.append(r["fetch_id"])
    return sorted(out)


def positions_ref(rows):
    d = distinct(rows)
    rep = {}
    for r in sorted(d, key=lambda r: r["fetch_id"]):
        rep.setdefault((r["run_id"], r["feed"], r["url"]), r)
    pos = {}
    for run, feed in {(r["run_id"], r["feed"]) for r in d}:
        starts = sorted((r for r in d if r["run_id"] == run and r["feed"] == feed and r["page_no"] == 1), key=lambda r: r["fetch_id"])
        if not starts:
            continue
        url, k, placed = starts[0]["url"], 1, set()
        while url is not None and url not in placed and (run, feed, url) in rep:
            placed.add(url)
            node = rep[(run, feed, url)]
            pos[node["fetch_id"]] = k
            k += 1
            url = node["next_url"] if node["status"] == 200 else None
    return {r["fetch_id"]: pos.get(r["fetch_id"]) for r in d}

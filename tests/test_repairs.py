"""Recovered images and removed copies of pages, against plain-Python statements of their rules."""

import datetime as dt
import random
from collections import Counter

from deckflow.plans import repairs
from deckflow.plans.curation import FINAL_SCHEMA
from deckflow.sources import snapshots, tables

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
FIELDS = tables.RECORD_SCHEMA.fieldNames()


def record(**values):
    return tuple(values.get(f) for f in FIELDS)


def write_pages(spark, root, pages):
    """Pages given as ``(page_id, date, page_no, hour, cards)``."""
    rows = [(i, d, "f", n, dt.datetime(2024, 1, 5, hour, tzinfo=dt.timezone.utc), cards) for i, d, n, hour, cards in pages]
    spark.createDataFrame(rows, tables.raw_pages_schema()).write.parquet(tables.table_path(root, "raw_pages"))


def final_rows(spark, root):
    return Counter(tuple(r) for r in snapshots.read_snapshots(spark, root, FINAL_SCHEMA).select("snapshot_date", "name", "imageUrl").collect())


def curated(pages):
    at = [FIELDS.index(f) for f in ("name", "imageUrl")]
    return [(d, r[at[0]] or "", r[at[1]]) for _, d, _, _, cards in pages for r in cards or [] if r and r[at[1]]]


def test_cards_get_the_image_most_records_of_their_printing_carry(spark, scratch):
    rnd = random.Random(4)
    some = lambda *values: rnd.choice(values)
    pages = [(i, some(*DAYS[:2]), i, 1, [some(None, *[record(name=some("a", "A", "", None), set=some("s", "s", ""), number=some("1", "2", None), imageUrl=some("u", "v", "", None, None))
                                                    for _ in range(9)]) for _ in range(8)]) for i in range(20)]
    # A date whose only record lacks an image, a printing without any image, and pages without records.
    pages += [(90, DAYS[2], 1, 1, [record(name="a", set="s", number="1")]), (91, DAYS[0], 99, 1, [record(name="never", set="s", number="1")]),
              (92, dt.date(2024, 1, 9), 1, 1, None), (93, DAYS[0], 98, 1, [])]
    write_pages(spark, scratch, pages)
    records = [(d, dict(zip(FIELDS, r))) for _, d, _, _, cards in pages for r in cards or [] if r]
    printed = [(d, (r["name"], r["set"], r["number"]), r["imageUrl"]) for d, r in records if r["name"] and r["set"] and r["number"]]
    images = {}
    for printing in {p for _, p, _ in printed}:
        counts = Counter(u for _, p, u in printed if p == printing and u)
        if counts:
            images[printing] = min(counts, key=lambda u: (-counts[u], u))
    want = Counter((d, *p, images[p]) for d, p, u in printed if not u and p in images)
    got = repairs.recovered_images(spark, scratch, f"{scratch}/final").collect()
    assert {tuple(r)[:5]: r.records for r in got} == want and len(got) == len(want) > 4
    added = [(d, p[0], images[p]) for d, p, u in printed if not u and p in images]
    assert final_rows(spark, f"{scratch}/final") == Counter(curated(pages) + added)
    assert snapshots.read_snapshot(spark, f"{scratch}/final", dt.date(2024, 1, 9), FINAL_SCHEMA).isEmpty()


def test_pages_that_landed_twice_leave_the_final_snapshots(spark, scratch):
    card, plain = record(name="a", imageUrl="u", cmc=0.0, types=[]), record(name="b")
    pages = [
        (1, DAYS[0], 1, 5, [card, card, plain]),
        (2, DAYS[0], 1, 3, [card, card, plain]),  # landed first
        (3, DAYS[0], 1, 3, [record(name="a", imageUrl="u", cmc=-0.0, types=[]), card, plain]),
        (4, DAYS[0], 1, 1, [card, plain, card]),  # another order
        (5, DAYS[0], 1, 1, [record(name="a", imageUrl="u", cmc=0.0), card, plain]),  # null, not empty
        (6, DAYS[0], 2, 1, None), (7, DAYS[0], 2, 2, None), (8, DAYS[0], 2, 1, []), (9, DAYS[0], 2, 1, [None]),
        (10, DAYS[1], 1, 1, [card]), (11, DAYS[1], 2, 1, [card]),  # another place
        (12, DAYS[2], 1, 1, [plain]), (13, DAYS[2], 1, 1, [plain]),
    ]
    write_pages(spark, scratch, pages)
    got = {tuple(r) for r in repairs.twice_landed_pages(spark, scratch, f"{scratch}/final").collect()}
    assert got == {(1, DAYS[0], 2, 2), (3, DAYS[0], 2, 2), (7, DAYS[0], 6, 0), (13, DAYS[2], 12, 0)}
    left = [p for p in pages if p[0] not in {r[0] for r in got}]
    assert final_rows(spark, f"{scratch}/final") == Counter(r for r in curated(left) if r[0] != DAYS[1])
    assert {r.snapshot_date for r in snapshots.current(spark, f"{scratch}/final").collect()} == {DAYS[0], DAYS[2]}
    write_pages(spark, f"{scratch}/again", left)
    assert repairs.twice_landed_pages(spark, f"{scratch}/again", f"{scratch}/none").isEmpty()
    assert snapshots.current(spark, f"{scratch}/none").isEmpty()

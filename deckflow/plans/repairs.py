"""Repairs of the final snapshots: images for cards that lack one, and pages that landed twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import count_where
from ..operators.curate import curated_rows, explode_records, kept_record
from ..operators.iterative import Rounds
from ..session import fresh_dir
from ..sources import snapshots, tables
from .curation import backfill

PRINTING = ("name", "set", "number")
PRINTED_RECORD = T.StructType([f for f in tables.RECORD_SCHEMA.fields if f.name in (*PRINTING, "imageUrl")])


def printing_images(printed: DataFrame) -> DataFrame:
    """Each printing's most frequent image (ties: the first by code point), from one row per record."""
    counts = printed.where("imageUrl <> ''").groupBy(*PRINTING, "imageUrl").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("order"), "imageUrl"))
    return counts.groupBy(*PRINTING).agg(best.alias("best")).select(*PRINTING, "best.imageUrl")


def recovered_images(spark: SparkSession, root: str, final_root: str | None = None) -> DataFrame:
    """Write every date's final snapshot with the cards that curation would drop for want of an image.

    A record without an image gets the one that most records of its printing carry, over all dates.
    Records whose name, set or number is missing, and printings that never had an image, stay dropped.
    Returns per date and printing the image given and the number of records that got it.
    """
    raw = tables.raw_pages(spark, root, PRINTED_RECORD)
    records = explode_records(raw, keep=["snapshot_date"]).select("snapshot_date", *[f"rec.{c}" for c in (*PRINTING, "imageUrl")])
    printed = records.where(" and ".join(f"{c} <> ''" for c in PRINTING))
    kept = Rounds(spark, "recovered-images")
    images = kept.keep(printing_images(printed))
    lacking = printed.where("coalesce(imageUrl, '') = ''").select("snapshot_date", *PRINTING)
    recovered = lacking.join(images, list(PRINTING)).select("snapshot_date", "name", "imageUrl")
    counts = lacking.groupBy("snapshot_date", *PRINTING).agg(F.count("*").alias("records"))
    report = kept.keep(counts.join(images, list(PRINTING)).select("snapshot_date", *PRINTING, "imageUrl", "records"))
    dates = [r.snapshot_date for r in raw.select("snapshot_date").distinct().collect()]
    rows = curated_rows(raw, keep=["snapshot_date"]).unionByName(recovered)
    snapshots.write_snapshots(rows, final_root or fresh_dir(spark, "final"), "snapshot_date", dates)
    kept.release(images)
    return report


def page_digest() -> Column:
    """A digest of what a page holds and where it belongs; pages with equal digests are copies.

    JSON with its null fields written out tells null from empty at every depth. Adding zero turns a
    negative zero, which equals zero, into a plain one.
    """
    cards = F.transform("cards", lambda x: F.when(x.isNotNull(), x.withField("cmc", x.getField("cmc") + F.lit(0.0))))
    return F.sha2(F.to_json(F.struct("snapshot_date", "feed", "page_no", cards.alias("cards")), {"ignoreNullFields": "false"}), 256)


def twice_landed_pages(spark: SparkSession, root: str, final_root: str | None = None) -> DataFrame:
    """Find pages that landed again with the same content, and rewrite their dates' final snapshots without them.

    Of equal pages of a date, feed and page number the one that landed first stays (ties: the smallest
    ``page_id``). Returns each other page with the one that stays and the rows it would have added.
    Other dates' final snapshots are left alone. Only digests are shuffled, never the cards.
    """
    kept = Rounds(spark, "twice-landed")
    whole = tables.raw_pages(spark, root, tables.RECORD_SCHEMA)
    pages = kept.keep(whole.select("page_id", "snapshot_date", "landed_at", page_digest().alias("digest"), count_where(F.col("cards"), kept_record).cast("long").alias("surplus_rows")))
    first = pages.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("landed_at", "page_id")).alias("first")).where("n > 1")
    again = pages.join(first, "digest").where(F.col("page_id") != F.col("first.page_id"))
    surplus = kept.keep(again.select("page_id", "snapshot_date", F.col("first.page_id").alias("kept_page_id"), "surplus_rows"))
    kept.release(pages)
    raw = tables.raw_pages(spark, root)
    cleaned = raw.join(surplus.select("snapshot_date").distinct(), "snapshot_date", "left_semi").join(surplus, "page_id", "left_anti")
    backfill(cleaned, final_root or fresh_dir(spark, "final"))
    return surplus


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above.

RECOVERED_IMAGES_SQL = """
WITH e AS (SELECT snapshot_date, unnest(cards) AS r FROM raw_pages),
p AS (SELECT snapshot_date, r.name AS name, r.set AS "set", r.number AS number, r.imageUrl AS imageUrl FROM e
      WHERE r.name <> '' AND r.set <> '' AND r.number <> ''),
c AS (SELECT name, "set", number, imageUrl, count(*) AS n FROM p WHERE imageUrl <> '' GROUP BY ALL),
i AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY name, "set", number ORDER BY n DESC, imageUrl) = 1)
SELECT p.snapshot_date, name, "set", number, i.imageUrl, count(*) AS records
FROM p JOIN i USING (name, "set", number) WHERE coalesce(p.imageUrl, '') = '' GROUP BY ALL
"""

TWICE_LANDED_PAGES_SQL = """
WITH p AS (
  SELECT page_id, snapshot_date, cards, count(*) OVER w AS n, first_value(page_id) OVER w AS kept_page_id
  FROM raw_pages
  WINDOW w AS (PARTITION BY snapshot_date, feed, page_no, cards ORDER BY landed_at, page_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT page_id, snapshot_date, kept_page_id, coalesce(len(list_filter(cards, lambda x: x.imageUrl <> '')), 0)::BIGINT AS surplus_rows
FROM p WHERE page_id <> kept_page_id
"""

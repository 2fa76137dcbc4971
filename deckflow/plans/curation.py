"""Curation jobs over the raw snapshot history, and the catalog reports built on curated rows.

Curated rows come from ``operators.curate.curated_rows``. Raw pages are read with a narrow
record schema (name and image only) unless a job needs other fields, so the Parquet reader
skips every other nested column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import count_where, is_empty_array, length_or_zero
from ..functions.dates import day_end, partition_keys, snapshot_path, MICROS_PER_DAY
from ..functions.widths import violates_width, WIDTH
from ..operators.components import components
from ..operators.curate import curated_rows, explode_records, flatten_records as flatten, kept_record
from ..operators.iterative import Rounds
from ..operators.ranking import top_n_per_group
from ..session import fresh_dir
from ..sources import snapshots, tables
from . import expected_sql as _R

FINAL_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("imageUrl", T.StringType())])
STRING_FIELDS = ("id", "name", "imageUrl", "set", "number", "rarity", "manaCost", "text", "artist", "power", "toughness")
OTHER_FIELDS = ("cmc", "types", "colors", "variants")


def latest_snapshot_date(raw: DataFrame) -> dt.date:
    """The newest snapshot date of the raw pages."""
    d = raw.agg(F.max("snapshot_date")).first()[0]
    if d is None:
        raise snapshots.SnapshotMissing("the raw pages hold no snapshot")
    return d


def recent_snapshot_dates(raw: DataFrame, n: int = 2) -> list[dt.date]:
    """The ``n`` newest snapshot dates, oldest first."""
    rows = raw.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc()).limit(n).collect()
    return sorted(r[0] for r in rows)


def date_pages(raw: DataFrame, d: dt.date) -> DataFrame:
    """The raw pages of date ``d``; raises ``SnapshotMissing`` when there are none."""
    pages = raw.where(F.col("snapshot_date") == F.lit(d))
    if pages.isEmpty():
        raise snapshots.SnapshotMissing(f"no raw pages for {d}")
    return pages


def curate_date(raw: DataFrame, d: dt.date, final_root: str) -> DataFrame:
    """Curate the raw pages of date ``d`` and replace that date's final snapshot.

    Fails with ``SnapshotMissing`` and writes nothing when the date has no raw pages; writes an
    empty snapshot when no record survives. Returns the written snapshot as read back.
    """
    pages = date_pages(raw, d)
    snapshots.write_snapshot(curated_rows(pages), final_root, d)
    return snapshots.read_snapshot(raw.sparkSession, final_root, d, FINAL_SCHEMA)


def curate_snapshot(spark: SparkSession, root: str, date: dt.date | None = None, final_root: str | None = None) -> DataFrame:
    """Curate one date (by default the newest) into its final snapshot and return its rows."""
    raw = tables.raw_pages(spark, root)
    d = date or latest_snapshot_date(raw)
    return curate_date(raw, d, final_root or fresh_dir(spark, "final"))


def backfill(raw: DataFrame, final_root: str) -> None:
    """Replace the final snapshot of every raw snapshot date, empty ones included, in one job.

    Dates without a kept record are found by counting kept elements per page, which needs no
    explode; they get empty snapshots.
    """
    kept = count_where(F.col("cards"), kept_record)
    per_date = raw.groupBy("snapshot_date").agg(F.sum(kept).alias("n"))
    empty = [r[0] for r in per_date.where(F.col("n") == 0).collect()]
    rows = curated_rows(raw, keep=["snapshot_date"])
    snapshots.write_snapshots(rows, final_root, "snapshot_date", empty)


def backfill_final_snapshots(spark: SparkSession, root: str, final_root: str | None = None) -> DataFrame:
    """Curate every raw snapshot date into dated final snapshots; returns them read back."""
    out = final_root or fresh_dir(spark, "final")
    backfill(tables.raw_pages(spark, root), out)
    snap = snapshots.read_snapshots(spark, out, FINAL_SCHEMA)
    return snap.select("snapshot_date", "year", "month", "day", "name", "imageUrl")


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per array element of every raw page, all record fields as columns."""
    raw = tables.raw_pages(spark, root, tables.RECORD_SCHEMA)
    return flatten(raw, STRING_FIELDS, OTHER_FIELDS)


def raw_snapshot_scan(spark: SparkSession, root: str, date: dt.date | None = None) -> DataFrame:
    """The pages of one raw snapshot date with only name and image read from each record."""
    raw = tables.raw_pages(spark, root)
    d = date or latest_snapshot_date(raw)
    return date_pages(raw, d).select("page_id", "feed", "page_no", "cards")


def date_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded year, month and day keys and the ``YYYY/MM/DD`` path of every snapshot date."""
    dates = tables.raw_pages(spark, root).select("snapshot_date").distinct()
    d = F.col("snapshot_date")
    return dates.select("snapshot_date", *partition_keys(d), snapshot_path(d).alias("path"))


def drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date and feed: pages and elements curation sees, keeps and drops, by reason.

    Counts are taken per page with higher-order functions, so nothing is exploded.
    """
    raw = tables.raw_pages(spark, root)
    cards = F.col("cards")

    def n(pred):
        return count_where(cards, pred)

    def img(x):
        return x.getField("imageUrl")

    per_page = raw.select(
        "snapshot_date",
        "feed",
        F.when(cards.isNull(), 1).otherwise(0).alias("null_arrays"),
        F.when(is_empty_array(cards), 1).otherwise(0).alias("empty_arrays"),
        length_or_zero(cards).alias("elements"),
        n(lambda x: x.isNull()).alias("null_elements"),
        n(lambda x: x.isNotNull() & img(x).isNull()).alias("no_image"),
        n(lambda x: x.isNotNull() & (img(x) == "")).alias("empty_image"),
        n(kept_record).alias("kept"),
        n(lambda x: kept_record(x) & (F.coalesce(x.getField("name"), F.lit("")) == "")).alias("blank_name"),
    )
    sums = [F.sum(c).cast("long").alias(c) for c in per_page.columns[2:]]
    return per_page.groupBy("snapshot_date", "feed").agg(F.count(F.lit(1)).alias("pages"), *sums)


def _curated(spark: SparkSession, root: str, keep=("snapshot_date",)) -> DataFrame:
    return curated_rows(tables.raw_pages(spark, root), keep=list(keep))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows repeated within a snapshot date, with their number of copies."""
    counts = _curated(spark, root).groupBy("snapshot_date", "name", "imageUrl").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def top_card_names(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per snapshot date, the ``n`` names with the most curated rows (ties by name)."""
    counts = _curated(spark, root).groupBy("snapshot_date", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_n_per_group(counts, ["snapshot_date"], [F.col("n_rows").desc(), F.col("name")], n)
    return ranked.select("snapshot_date", F.col("rank").cast("int"), "name", "n_rows")


def late_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw pages landed more than a day after the end of their snapshot date."""
    raw = tables.raw_pages(spark, root).select("page_id", "snapshot_date", "feed", "landed_at")
    end = day_end(F.col("snapshot_date"))
    late_by = F.unix_micros(F.col("landed_at")) - F.unix_micros(end)
    late = raw.where(late_by > F.lit(MICROS_PER_DAY))
    return late.withColumn("days_late", F.floor(late_by / F.lit(MICROS_PER_DAY)).cast("int"))


def card_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per curated name: first and last date seen, number of dates, rows and distinct images."""
    cur = _curated(spark, root)
    return cur.groupBy("name").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.countDistinct("snapshot_date").alias("n_dates"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("imageUrl").alias("n_images"),
    )


def card_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each name and image was in the catalog, one row per unbroken run of snapshot dates.

    ``valid_to`` is the first snapshot date without the pair, null while it is still there. Days
    without a snapshot are no gaps.
    """
    by_date = Window.orderBy("snapshot_date")
    dates = tables.raw_pages(spark, root).select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("place"), F.lead("snapshot_date").over(by_date).alias("next_date")
    )
    held = _curated(spark, root).distinct().join(dates, "snapshot_date")
    # Along a run, the date's place and the pair's row number rise together.
    run = F.col("place") - F.row_number().over(Window.partitionBy("name", "imageUrl").orderBy("place"))
    runs = held.withColumn("run", run).groupBy("name", "imageUrl", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max(F.struct("place", "next_date")).alias("last")
    )
    return runs.select("name", "imageUrl", "valid_from", F.col("last.next_date").alias("valid_to"))


def recurate_stale_dates(spark: SparkSession, root: str, final_root: str | None = None) -> DataFrame:
    """Rewrite the final snapshots of dates with raw pages that landed after the date was last curated.

    Returns each such date with the start of its last curation, the pages landed since then (all if
    it was never curated) and its curated rows. Other dates' final snapshots stay untouched.
    """
    raw = tables.raw_pages(spark, root)
    done = tables.task_runs(spark, root).where("task = 'curate' and state = 'success'")
    curated = done.groupBy(F.col("logical_date").alias("snapshot_date")).agg(F.max("started_at").alias("curated_at"))
    per_date = raw.join(curated, "snapshot_date", "left").groupBy("snapshot_date", "curated_at").agg(
        F.count_if(F.col("curated_at").isNull() | (F.col("landed_at") > F.col("curated_at"))).alias("new_pages"),
        F.sum(count_where(F.col("cards"), kept_record)).cast("long").alias("final_rows"),
    )
    stale = Rounds(spark, "stale-dates").keep(per_date.where("new_pages > 0"))
    backfill(raw.join(stale, "snapshot_date", "left_semi"), final_root or fresh_dir(spark, "final"))
    return stale


def diff_dates(cur: DataFrame, a: dt.date, b: dt.date) -> DataFrame:
    """Bag difference of the curated rows of dates ``a`` and ``b`` in one aggregation."""
    two = cur.where(F.col("snapshot_date").isin(a, b))
    counts = two.groupBy("name", "imageUrl").agg(
        F.count(F.when(F.col("snapshot_date") == F.lit(a), 1)).alias("count_a"),
        F.count(F.when(F.col("snapshot_date") == F.lit(b), 1)).alias("count_b"),
    )
    changed = counts.where(F.col("count_a") != F.col("count_b"))
    change = F.when(F.col("count_a") == 0, "added").when(F.col("count_b") == 0, "removed").otherwise("changed")
    return changed.withColumn("change", change)


def snapshot_diff(spark: SparkSession, root: str, date_a: dt.date | None = None, date_b: dt.date | None = None) -> DataFrame:
    """Rows added, removed or changed in count between two dates (by default the two newest)."""
    raw = tables.raw_pages(spark, root)
    if date_a is None or date_b is None:
        recent = recent_snapshot_dates(raw, 2)
        date_a, date_b = recent[0], recent[-1]
    return diff_dates(curated_rows(raw, keep=["snapshot_date"]), date_a, date_b)


def shared_image_urls(spark: SparkSession, root: str) -> DataFrame:
    """Image URLs attached to two or more distinct names, with row counts."""
    cur = _curated(spark, root, keep=())
    per = cur.groupBy("imageUrl").agg(F.countDistinct("name").alias("n_names"), F.count(F.lit(1)).alias("n_rows"))
    return per.where(F.col("n_names") >= 2)


def case_variant_names(spark: SparkSession, root: str) -> DataFrame:
    """Names spelled in several ways that differ only in letter case."""
    per_name = _curated(spark, root, keep=()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    groups = per_name.groupBy(F.lower("name").alias("folded")).agg(
        F.array_sort(F.collect_list("name")).alias("spellings"), F.sum("n").alias("n_rows")
    )
    return groups.where(F.size("spellings") >= 2)


def width_violations(spark: SparkSession, root: str, width: int = WIDTH) -> DataFrame:
    """Curated values too wide to publish: one row per offending value."""
    cur = curated_rows(tables.raw_pages(spark, root), keep=["snapshot_date", "page_id"], with_pos=True)
    per_col = cur.select(
        "snapshot_date", "page_id", F.col("pos").cast("int").alias("pos"),
        F.explode(F.array(
            F.struct(F.lit("name").alias("column"), F.col("name").alias("value")),
            F.struct(F.lit("imageurl").alias("column"), F.col("imageUrl").alias("value")),
        )).alias("v"),
    )
    bad = per_col.where(violates_width(F.col("v.value"), width))
    return bad.select("snapshot_date", "page_id", "pos", F.col("v.column").alias("column"), F.length("v.value").alias("length"))


def publishable_dates(spark: SparkSession, root: str, width: int = WIDTH) -> DataFrame:
    """Per snapshot date: curated rows, values failing the width check, and whether it can publish."""
    raw = tables.raw_pages(spark, root)
    kept = F.filter(F.col("cards"), kept_record)

    def fails(x):
        name = F.coalesce(x.getField("name"), F.lit(""))
        return violates_width(name, width).cast("int") + violates_width(x.getField("imageUrl"), width).cast("int")

    per_page = raw.select(
        "snapshot_date",
        length_or_zero(kept).alias("n"),
        F.coalesce(F.aggregate(kept, F.lit(0), lambda acc, x: acc + fails(x)), F.lit(0)).alias("f"),
    )
    agg = per_page.groupBy("snapshot_date").agg(
        F.sum("n").cast("long").alias("curated_rows"), F.sum("f").cast("long").alias("failing_values")
    )
    return agg.withColumn("publishable", F.col("failing_values") == 0)


def approx_distinct_names(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per snapshot date, a HyperLogLog++ estimate of distinct curated names."""
    cur = _curated(spark, root)
    return cur.groupBy("snapshot_date").agg(F.approx_count_distinct("name", rsd).alias("distinct_names"))


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date and record field: records (non-null array elements), how many carry
    the field with a non-null value, and that share; a feed that drops a field shows at once.

    One aggregation counts every field per date; the counts are then unpivoted into one row per
    field.
    """
    raw = tables.raw_pages(spark, root, tables.RECORD_SCHEMA)
    recs = explode_records(raw, keep=["snapshot_date"]).where(F.col("rec").isNotNull())
    fields = list(tables.RECORD_SCHEMA.fieldNames())
    counts = recs.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("records"), *[F.count(F.col(f"rec.{f}")).alias(f"_{f}") for f in fields]
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_{f}").alias("present")) for f in fields]))
    long = counts.select("snapshot_date", "records", pairs.alias("p"))
    return long.select(
        "snapshot_date", F.col("p.field").alias("field"), "records", F.col("p.present").alias("present"),
        (F.col("p.present") / F.col("records")).alias("share"),
    )


def card_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct curated (name, image) pairs grouped into identities sharing names or images.

    Each pair is labelled with the smallest image URL of its connected component; an empty
    name links nothing.
    """
    pairs = _curated(spark, root, keep=()).select("name", "imageUrl").distinct()
    edges = pairs.where(F.col("name") != "")
    labels = components(edges, pairs, left="name", right="imageUrl")
    return pairs.join(labels, "imageUrl").select("name", "imageUrl", F.col("label").alias("cluster"))


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above.

CURATE_SNAPSHOT_SQL = f"WITH {_R.CURATED} SELECT name, imageUrl FROM cur WHERE snapshot_date = {_R.LATEST_DATE}"

BACKFILL_FINAL_SNAPSHOTS_SQL = f"""
WITH {_R.CURATED}
SELECT snapshot_date, strftime(snapshot_date, '%Y') AS year, strftime(snapshot_date, '%m') AS month,
       strftime(snapshot_date, '%d') AS day, name, imageUrl
FROM cur
"""

FLATTEN_RECORDS_SQL = """
WITH e AS (SELECT page_id, snapshot_date, generate_subscripts(cards, 1) - 1 AS pos, unnest(cards) AS r FROM raw_pages)
SELECT page_id, snapshot_date, CAST(pos AS INTEGER) AS pos,
       coalesce(r.id, '') AS id, coalesce(r.name, '') AS name, coalesce(r.imageUrl, '') AS imageUrl,
       coalesce(r.set, '') AS set, coalesce(r.number, '') AS number, coalesce(r.rarity, '') AS rarity,
       coalesce(r.manaCost, '') AS manaCost, coalesce(r.text, '') AS text, coalesce(r.artist, '') AS artist,
       coalesce(r.power, '') AS power, coalesce(r.toughness, '') AS toughness,
       r.cmc AS cmc, r.types AS types, r.colors AS colors, r.variants AS variants
FROM e
"""

RAW_SNAPSHOT_SCAN_SQL = f"""
SELECT page_id, feed, page_no,
       list_transform(cards, lambda x: CASE WHEN x IS NULL THEN NULL ELSE struct_pack(name := x.name, imageUrl := x.imageUrl) END) AS cards
FROM raw_pages WHERE snapshot_date = {_R.LATEST_DATE}
"""

DATE_PARTITION_KEYS_SQL = """
SELECT DISTINCT snapshot_date, strftime(snapshot_date, '%Y') AS year, strftime(snapshot_date, '%m') AS month,
       strftime(snapshot_date, '%d') AS day, strftime(snapshot_date, '%Y/%m/%d') AS path
FROM raw_pages
"""

DROP_REASONS_SQL = """
WITH e AS (SELECT page_id, unnest(cards) AS r FROM raw_pages),
per_page AS (
  SELECT page_id, count(*) AS elements,
         count(*) FILTER (WHERE r IS NULL) AS null_elements,
         count(*) FILTER (WHERE r IS NOT NULL AND r.imageUrl IS NULL) AS no_image,
         count(*) FILTER (WHERE r IS NOT NULL AND r.imageUrl = '') AS empty_image,
         count(*) FILTER (WHERE r IS NOT NULL AND r.imageUrl <> '') AS kept,
         count(*) FILTER (WHERE r IS NOT NULL AND r.imageUrl <> '' AND coalesce(r.name, '') = '') AS blank_name
  FROM e GROUP BY page_id
)
SELECT p.snapshot_date, p.feed, count(*) AS pages,
       count(*) FILTER (WHERE p.cards IS NULL) AS null_arrays,
       count(*) FILTER (WHERE len(p.cards) = 0) AS empty_arrays,
       coalesce(sum(x.elements), 0)::BIGINT AS elements, coalesce(sum(x.null_elements), 0)::BIGINT AS null_elements,
       coalesce(sum(x.no_image), 0)::BIGINT AS no_image, coalesce(sum(x.empty_image), 0)::BIGINT AS empty_image,
       coalesce(sum(x.kept), 0)::BIGINT AS kept, coalesce(sum(x.blank_name), 0)::BIGINT AS blank_name
FROM raw_pages p LEFT JOIN per_page x ON x.page_id = p.page_id
GROUP BY p.snapshot_date, p.feed
"""

DUPLICATE_RECORDS_SQL = f"""
WITH {_R.CURATED}
SELECT snapshot_date, name, imageUrl, count(*) AS copies FROM cur GROUP BY ALL HAVING count(*) > 1
"""

TOP_CARD_NAMES_SQL = f"""
WITH {_R.CURATED},
c AS (SELECT snapshot_date, name, count(*) AS n_rows FROM cur GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY n_rows DESC, name) AS rank FROM c)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, name, n_rows FROM r WHERE rank <= 10
"""

LATE_LANDED_PAGES_SQL = """
WITH p AS (SELECT page_id, snapshot_date, feed, landed_at,
                  (CAST(snapshot_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') AS e FROM raw_pages)
SELECT page_id, snapshot_date, feed, landed_at,
       CAST(floor(date_diff('microsecond', e, landed_at) / 86400000000.0) AS INTEGER) AS days_late
FROM p WHERE landed_at > e + INTERVAL 1 DAY
"""

CARD_FIRST_LAST_SEEN_SQL = f"""
WITH {_R.CURATED}
SELECT name, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS n_dates, count(*) AS n_rows, count(DISTINCT imageUrl) AS n_images
FROM cur GROUP BY name
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_R.CURATED},
d AS (SELECT DISTINCT snapshot_date FROM raw_pages ORDER BY snapshot_date DESC LIMIT 2),
ab AS (SELECT min(snapshot_date) AS a, max(snapshot_date) AS b FROM d),
c AS (
  SELECT name, imageUrl, count(*) FILTER (WHERE snapshot_date = (SELECT a FROM ab)) AS count_a,
         count(*) FILTER (WHERE snapshot_date = (SELECT b FROM ab)) AS count_b
  FROM cur WHERE snapshot_date IN (SELECT snapshot_date FROM d) GROUP BY name, imageUrl
)
SELECT name, imageUrl, count_a, count_b,
       CASE WHEN count_a = 0 THEN 'added' WHEN count_b = 0 THEN 'removed' ELSE 'changed' END AS change
FROM c WHERE count_a <> count_b
"""

SHARED_IMAGE_URLS_SQL = f"""
WITH {_R.CURATED}
SELECT imageUrl, count(DISTINCT name) AS n_names, count(*) AS n_rows FROM cur GROUP BY imageUrl HAVING count(DISTINCT name) >= 2
"""

CASE_VARIANT_NAMES_SQL = f"""
WITH {_R.CURATED},
n AS (SELECT name, count(*) AS c FROM cur GROUP BY name)
SELECT lower(replace(name, 'İ', 'i' || chr(775))) AS folded, list_sort(list(name)) AS spellings, sum(c)::BIGINT AS n_rows
FROM n GROUP BY folded HAVING count(*) >= 2
"""

WIDTH_VIOLATIONS_SQL = f"""
WITH {_R.CURATED},
v AS (
  SELECT snapshot_date, page_id, pos, 'name' AS "column", name AS value FROM cur
  UNION ALL
  SELECT snapshot_date, page_id, pos, 'imageurl', imageUrl FROM cur
)
SELECT snapshot_date, page_id, CAST(pos AS INTEGER) AS pos, "column", CAST(length(value) AS INTEGER) AS length
FROM v WHERE length(rtrim(value, ' ')) > 255
"""

PUBLISHABLE_DATES_SQL = f"""
WITH {_R.CURATED},
c AS (
  SELECT snapshot_date, count(*) AS curated_rows,
         sum(CAST(length(rtrim(name, ' ')) > 255 AS INTEGER) + CAST(length(rtrim(imageUrl, ' ')) > 255 AS INTEGER)) AS failing_values
  FROM cur GROUP BY snapshot_date
)
SELECT d.snapshot_date, coalesce(c.curated_rows, 0) AS curated_rows, coalesce(c.failing_values, 0)::BIGINT AS failing_values,
       coalesce(c.failing_values, 0) = 0 AS publishable
FROM (SELECT DISTINCT snapshot_date FROM raw_pages) d LEFT JOIN c USING (snapshot_date)
"""

CARD_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_R.CURATED},
pairs AS (SELECT DISTINCT name, imageUrl FROM cur),
links AS (SELECT DISTINCT a.imageUrl AS u, b.imageUrl AS v FROM pairs a JOIN pairs b ON a.name = b.name AND a.name <> ''),
reach(u, v) AS (SELECT DISTINCT imageUrl, imageUrl FROM pairs UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u),
label AS (SELECT u, min(v) AS cluster FROM reach GROUP BY u)
SELECT p.name, p.imageUrl, l.cluster FROM pairs p JOIN label l ON l.u = p.imageUrl
"""

FIELD_COMPLETENESS_SQL = """
WITH e AS (SELECT snapshot_date, unnest(cards) AS r FROM raw_pages),
recs AS (SELECT * FROM e WHERE r IS NOT NULL),
c AS (
  SELECT snapshot_date, count(*) AS records,
         count(r.id) AS id, count(r.name) AS name, count(r.imageUrl) AS imageUrl, count(r.set) AS "set",
         count(r.number) AS number, count(r.rarity) AS rarity, count(r.types) AS types, count(r.colors) AS colors,
         count(r.manaCost) AS manaCost, count(r.cmc) AS cmc, count(r.text) AS text, count(r.artist) AS artist,
         count(r.power) AS power, count(r.toughness) AS toughness, count(r.variants) AS variants
  FROM recs GROUP BY snapshot_date
),
u AS (UNPIVOT c ON id, name, imageUrl, "set", number, rarity, types, colors, manaCost, cmc, text, artist, power, toughness, variants
      INTO NAME field VALUE present)
SELECT snapshot_date, field, records, present, present / records AS share FROM u
"""

CARD_HISTORY_SQL = f"""
WITH {_R.CURATED},
p AS (SELECT DISTINCT name, imageUrl, snapshot_date FROM cur),
d AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS after
  FROM (SELECT DISTINCT snapshot_date FROM raw_pages)
),
n AS (
  SELECT p.*, d.after, lag(p.snapshot_date) OVER w IS NOT DISTINCT FROM d.before AND d.before IS NOT NULL AS goes_on,
         lead(p.snapshot_date) OVER w IS NOT DISTINCT FROM d.after AND d.after IS NOT NULL AS stays
  FROM p JOIN d USING (snapshot_date) WINDOW w AS (PARTITION BY name, imageUrl ORDER BY p.snapshot_date)
),
s AS (SELECT *, row_number() OVER (PARTITION BY name, imageUrl ORDER BY snapshot_date) AS k FROM n WHERE NOT goes_on),
e AS (SELECT *, row_number() OVER (PARTITION BY name, imageUrl ORDER BY snapshot_date) AS k FROM n WHERE NOT stays)
SELECT s.name, s.imageUrl, s.snapshot_date AS valid_from, e.after AS valid_to
FROM s JOIN e ON s.name = e.name AND s.imageUrl = e.imageUrl AND s.k = e.k
"""

RECURATE_STALE_DATES_SQL = f"""
WITH {_R.CURATED},
c AS (SELECT logical_date, max(started_at) AS curated_at FROM task_runs WHERE task = 'curate' AND state = 'success' GROUP BY logical_date),
n AS (
  SELECT snapshot_date, curated_at, count(*) FILTER (WHERE curated_at IS NULL OR landed_at > curated_at) AS new_pages
  FROM raw_pages LEFT JOIN c ON logical_date = snapshot_date GROUP BY ALL
)
SELECT n.*, (SELECT count(*) FROM cur WHERE cur.snapshot_date = n.snapshot_date) AS final_rows FROM n WHERE new_pages > 0
"""

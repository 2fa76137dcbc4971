"""Ingest jobs over the fetch log: keep, validate and land pages, and report on fetches.

The fetch log records every HTTP response a refresh run received. Ingest keeps each feed's
chain of pages up to its first failure and the page cap (``operators.chains``), requires every
kept body to be one complete JSON object, and lands the run date's raw snapshot. A run with a
bad body fails and writes nothing; a run with no kept page writes nothing and leaves the
date's earlier snapshot in place.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import count_where
from ..functions.json_docs import accept_repeated_keys, is_json_object, json_type, parse_body, raw_cards, variant_cards
from ..functions.json_shapes import distinct_names, merged_type, page_paths, schema_of
from ..functions.links import linked_url, page_number
from ..operators import chains, continued
from ..operators.chains import CAP, distinct_fetches, is_ok
from ..operators.iterative import Rounds
from ..operators.sketches import quantiles
from ..session import fresh_dir, shared_dir
from ..sources import snapshots, tables
from . import expected_sql as _R

log = logging.getLogger(__name__)

PAGE_COLUMNS = ("run_id", "run_date", "feed", "page_no", "url", "body")
RAW_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
CARDS_TYPE = "array<struct<name:string,imageUrl:string>>"


class InvalidPage(RuntimeError):
    """A kept page's body is not one complete JSON object; the ingest writes nothing."""


def run_order(fetches: DataFrame) -> DataFrame:
    """Per run: its date and the (earliest fetch, run_id) key that orders replays."""
    return fetches.groupBy("run_id").agg(F.first("run_date").alias("run_date"), F.min("fetched_at").alias("first_fetch"))


def latest_run(fetches: DataFrame) -> int:
    """The run that fetched last, by earliest fetch time (ties: greater run_id)."""
    row = run_order(fetches).orderBy(F.col("first_fetch").desc(), F.col("run_id").desc()).first()
    if row is None:
        raise ValueError("the fetch log is empty")
    return row["run_id"]


def run_kept_pages(fetches: DataFrame, run_id: int, cap: int = CAP) -> DataFrame:
    """The kept pages of one run, with body validity in ``valid``."""
    one = fetches.where(F.col("run_id") == F.lit(run_id))
    return chains.kept_pages(one, cap).withColumn("valid", is_json_object(F.col("body")))


def ingest(fetches: DataFrame, run_id: int, raw_root: str, cap: int = CAP) -> DataFrame | None:
    """Ingest one run and land its raw snapshot; returns the kept pages, or None if none.

    Raises ``InvalidPage`` (nothing written) when a kept body is not a JSON object. The landed
    snapshot holds each body unchanged, so every field of every record is kept.
    """
    shared_dir(fetches.sparkSession)
    kept = run_kept_pages(fetches, run_id, cap).checkpoint()
    if kept.isEmpty():
        return None
    bad = kept.where(~F.col("valid")).select("feed", "page_no", "url").limit(5).collect()
    if bad:
        raise InvalidPage(f"run {run_id}: kept pages with bodies that are not JSON objects: {bad}")
    run_date = kept.select("run_date").first()[0]
    snapshots.write_snapshot(kept.select(*RAW_SCHEMA.fieldNames()), raw_root, run_date)
    return kept


def read_raw_snapshot(spark: SparkSession, raw_root: str, d: dt.date) -> DataFrame:
    """A landed raw snapshot with its date as ``run_date``."""
    accept_repeated_keys(spark)
    snap = snapshots.read_snapshot(spark, raw_root, d, RAW_SCHEMA)
    return snap.withColumn("run_date", F.lit(d)).select(*PAGE_COLUMNS)


def _empty_pages(spark: SparkSession) -> DataFrame:
    schema = T.StructType([f for f in tables.FETCH_LOG_SCHEMA.fields if f.name in PAGE_COLUMNS])
    return spark.createDataFrame([], schema).select(*PAGE_COLUMNS)


def ingest_run(spark: SparkSession, root: str, run_id: int | None = None, cap: int = CAP,
               raw_root: str | None = None) -> DataFrame:
    """Ingest one run (by default the latest) and return the pages its raw snapshot holds.

    A failed or empty ingest returns no rows and writes nothing.
    """
    fetches = tables.fetch_log(spark, root)
    rid = run_id if run_id is not None else latest_run(fetches)
    out = raw_root or fresh_dir(spark, "raw")
    try:
        kept = ingest(fetches, rid, out, cap)
    except InvalidPage as e:
        log.warning("ingest of run %s failed, nothing written: %s", rid, e)
        return _empty_pages(spark)
    if kept is None:
        log.info("run %s kept no page; the earlier raw snapshot stays", rid)
        return _empty_pages(spark)
    return read_raw_snapshot(spark, out, kept.select("run_date").first()[0])


def replay_winners(fetches: DataFrame, cap: int = CAP) -> DataFrame:
    """The kept pages of the run whose ingest each date's raw snapshot holds after replaying all.

    Runs replay in order of earliest fetch (ties: smaller run_id). A run fails when a kept body
    is invalid and is empty without kept pages; both leave the date alone. So each date holds
    the last run, in that order, with kept pages that are all valid.
    """
    kept = chains.kept_pages(fetches, cap).withColumn("valid", is_json_object(F.col("body")))
    status = kept.groupBy("run_id").agg(F.min(F.col("valid").cast("int")).alias("_all_valid"))
    order = run_order(fetches)
    ok_runs = status.where(F.col("_all_valid") == 1).join(order, "run_id")
    w = Window.partitionBy("run_date").orderBy(F.col("first_fetch").desc(), F.col("run_id").desc())
    winners = ok_runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("run_id")
    return kept.join(winners, "run_id", "left_semi")


def ingest_all_runs(spark: SparkSession, root: str, cap: int = CAP, raw_root: str | None = None) -> DataFrame:
    """Replay every run's ingest and report which run's pages each date's snapshot holds.

    The end state of replaying runs one by one equals writing each date once with its last
    successful run, which one job does.
    """
    fetches = tables.fetch_log(spark, root)
    out = raw_root or fresh_dir(spark, "raw")
    winners = replay_winners(fetches, cap)
    snapshots.write_snapshots(winners.select("run_date", *RAW_SCHEMA.fieldNames()), out, "run_date")
    snap = snapshots.read_snapshots(spark, out, RAW_SCHEMA)
    return snap.select(F.col("snapshot_date").alias("run_date"), "run_id", "feed", "page_no", "url")


def pages_before_failure(spark: SparkSession, root: str) -> DataFrame:
    """Per run and feed, the status-200 fetches that come before the first failed fetch."""
    kept = chains.pages_before_failure(tables.fetch_log(spark, root))
    return kept.select("fetch_id", "run_id", "feed", "page_no")


def page_cap(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """The fetches of the first ``cap`` pages of every chain."""
    return chains.page_cap(tables.fetch_log(spark, root), cap).select("fetch_id", "run_id", "feed", "page_no")


def parse_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every status-200 response parsed: validity, and each record's name and image."""
    f = distinct_fetches(tables.fetch_log(spark, root).where(is_ok(F.col("status"))))
    valid = is_json_object(F.col("body"))
    cards = F.when(valid, F.try_variant_get(parse_body(F.col("body")), "$.cards", CARDS_TYPE))
    out = f.select("fetch_id", valid.alias("valid"), cards.alias("cards"))
    return out.select(
        "fetch_id", "valid",
        F.when(F.col("cards").isNull(), F.lit(None)).otherwise(F.size("cards")).cast("int").alias("n_cards"),
        "cards",
    )


def quarantine_reasons(fetches: DataFrame) -> DataFrame:
    """Status-200 fetches whose body cannot be landed, with reason ``null_body`` or ``not_json``."""
    f = distinct_fetches(fetches.where(is_ok(F.col("status"))))
    reason = F.when(F.col("body").isNull(), "null_body").when(~is_json_object(F.col("body")), "not_json")
    return f.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "fetch_id", "run_id", "run_date", "feed", "page_no", "reason"
    )


def quarantine_bad_pages(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Write the bodies that cannot be landed apart, by run date, and return them."""
    out = quarantine_root or fresh_dir(spark, "quarantine")
    bad = quarantine_reasons(tables.fetch_log(spark, root))
    bad.write.mode("overwrite").partitionBy("run_date").parquet(out)
    schema = T.StructType([f for f in tables.FETCH_LOG_SCHEMA.fields if f.name in ("fetch_id", "run_id", "feed", "page_no")]
                          + [T.StructField("reason", T.StringType()), T.StructField("run_date", T.DateType())])
    back = spark.read.schema(schema).parquet(out)
    return back.select("fetch_id", "run_id", "run_date", "feed", "page_no", "reason")


def skip_empty_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per run of the task log: whether its ingest writes (some feed's page 1 has status 200)."""
    runs = tables.task_runs(spark, root).select("run_id", "logical_date").distinct()
    f = tables.fetch_log(spark, root)
    writers = f.where((F.col("page_no") == 1) & is_ok(F.col("status"))).select("run_id").distinct().withColumn("writes", F.lit(True))
    out = runs.join(writers, "run_id", "left")
    return out.select("run_id", "logical_date", F.coalesce(F.col("writes"), F.lit(False)).alias("writes"))


def feed_run_summary(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per run and feed: fetches, usable and kept pages, the first failure, pages past it, loops.

    Everything but the loop check runs on one shuffle by chain; the loop check joins each
    fetch's ``next_url`` to the urls of its chain.
    """
    cols = ("fetch_id", "run_id", "run_date", "feed", "page_no", "url", "status", "next_url")
    f = chains.chain_rows(tables.fetch_log(spark, root).select(*cols))
    fail = ~is_ok(F.col("status"))
    first_fail = F.min(F.when(fail, F.struct("page_no", "fetch_id", "status"))).over(Window.partitionBy(*chains.CHAIN))
    f = f.withColumn("_ff", first_fail)
    summary = f.groupBy(*chains.CHAIN).agg(
        F.first("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("fetched"),
        F.count(F.when(~fail, 1)).alias("ok_pages"),
        F.first("_ff").alias("_ff"),
        F.count(F.when(~fail & (F.col("page_no") > F.col("_ff.page_no")), 1)).alias("past_failure"),
    )
    kept = chains.with_kept(f, cap, partitioned=True).where("kept").groupBy(*chains.CHAIN).agg(F.count(F.lit(1)).alias("kept"))
    seen = f.select(*chains.CHAIN, F.col("url").alias("next_url"), F.col("page_no").alias("_seen_page"))
    loops = (
        f.where(F.col("next_url").isNotNull())
        .select(*chains.CHAIN, "next_url", "page_no")
        .join(seen, [*chains.CHAIN, "next_url"])
        .where(F.col("_seen_page") <= F.col("page_no"))
        .select(*chains.CHAIN)
        .distinct()
        .withColumn("cyclic", F.lit(True))
    )
    out = summary.join(kept, list(chains.CHAIN), "left").join(loops, list(chains.CHAIN), "left")
    return out.select(
        "run_id", "feed", "run_date", "fetched", "ok_pages",
        F.coalesce(F.col("kept"), F.lit(0)).alias("kept"),
        F.col("_ff.page_no").alias("first_failure_page"),
        F.col("_ff.status").alias("first_failure_status"),
        "past_failure",
        F.coalesce(F.col("cyclic"), F.lit(False)).alias("cyclic"),
    )


def feed_coverage(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Per run and feed: the pages an ingest keeps, the pages the feed announces, and how many are missing.

    Links come from the responses' ``Link`` headers. Without a kept page nothing is known of the feed.
    """
    fetches = tables.fetch_log(spark, root).select("fetch_id", "run_id", "run_date", "feed", "page_no", "url", "status")
    links = tables.link_log(spark, root).dropDuplicates(["fetch_id"]).select(
        "fetch_id", linked_url(F.col("link"), "next").alias("next_url"), page_number(linked_url(F.col("link"), "last")).alias("last_page")
    )
    kept = chains.kept_pages(fetches.join(links, "fetch_id", "left"), cap).groupBy(*chains.CHAIN).agg(
        F.count(F.lit(1)).alias("kept"), F.max("last_page").alias("last_page")
    )
    feeds = fetches.groupBy(*chains.CHAIN).agg(F.first("run_date").alias("run_date")).join(kept, list(chains.CHAIN), "left")
    announced = F.when(F.col("kept") > 0, F.greatest("kept", "last_page"))
    return feeds.select(
        "run_id", "feed", "run_date", F.coalesce("kept", F.lit(0)).cast("long").alias("kept_pages"),
        announced.alias("announced"), (announced - F.col("kept")).alias("missing"),
    )


def fetch_errors_by_day(spark: SparkSession, root: str, timeout_ms: int = 10_000) -> DataFrame:
    """Per run date: responses, successes, client and server errors, timeouts, missing responses."""
    f = distinct_fetches(tables.fetch_log(spark, root))
    s = F.col("status")
    return f.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(s == 200, 1)).alias("ok"),
        F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.isNull() & (F.col("elapsed_ms") >= timeout_ms), 1)).alias("timeouts"),
        F.count(F.when(s.isNull(), 1)).alias("no_response"),
    )


def fetch_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: number of answered fetches and approximate p50, p95, p99 of response time."""
    f = distinct_fetches(tables.fetch_log(spark, root).where(F.col("status").isNotNull()))
    q = quantiles(f, ["feed"], "elapsed_ms", [0.5, 0.95, 0.99], ["p50", "p95", "p99"])
    return q.select("feed", "n", *[F.col(c).cast("int").alias(c) for c in ("p50", "p95", "p99")])


def link_chain_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch with its position when following next links from page 1 (null if unreached)."""
    return chains.chain_positions(tables.fetch_log(spark, root))


def continued_feed_scan(spark: SparkSession, root: str, landed: str | None = None, cap: int = CAP) -> DataFrame:
    """Scan each feed over successive runs, each going on where the last one stopped; returns every page answered.

    The log stands in for the server: a run's request is answered by its own response for that url.
    Pages are written to the folder ``landed`` with their bodies, in one write with the place where each
    feed is left. Called again with the same folder, the scan goes on from there, so no page is lost or
    landed twice.
    """
    out = landed or fresh_dir(spark, "continued-feeds")
    fetches = tables.fetch_log(spark, root)
    order = fetches.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"))
    responses = distinct_fetches(fetches.select("fetch_id", "run_id", "feed", "page_no", "url", "status", "next_url")).join(order, "run_id")
    try:
        before = spark.read.schema(continued.SCANNED).parquet(out)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        before = spark.createDataFrame([], continued.SCANNED)
    left = before.where("fetch_id is null").groupBy("feed").agg(F.max_by(F.struct(*before.columns), F.struct("first_fetch", "run_id")).alias("left"))
    found = Rounds(spark, "feed-scan").keep(continued.continued_scan(responses, left.select("left.*").drop("fetch_id"), cap))
    bodies = fetches.select("fetch_id", "url", "body").join(found.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    found.join(bodies, "fetch_id", "left").write.mode("append").parquet(out)
    return spark.read.schema(continued.SCANNED).parquet(out).where("fetch_id is not null").select("feed", "pass", "position", "run_id", "fetch_id")


def valid_pages(spark: SparkSession, root: str) -> DataFrame:
    """The status-200 responses whose body is one JSON object, repeated rows included."""
    return tables.fetch_log(spark, root).where(is_ok(F.col("status")) & is_json_object(F.col("body")))


def infer_record_schema(spark: SparkSession, root: str) -> DataFrame:
    """The merged record schema of all valid fetched pages: keys, how often, which JSON types.

    Each record is read twice: as a VARIANT, which gives every value's JSON type, and as a map of value
    texts, which tells integers from other numbers. Only objects are records.
    """
    pages = distinct_fetches(valid_pages(spark, root).select("fetch_id", "body"))
    cards = pages.select(variant_cards(parse_body(F.col("body"))).alias("rec"), raw_cards(F.col("body")).alias("raw"))
    recs = cards.select(F.explode(F.arrays_zip("rec", "raw")).alias("card")).select("card.rec", "card.raw").where(F.schema_of_variant("rec").startswith("OBJECT"))
    fields = recs.select(
        F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("key", "value"),
        F.from_json("raw", "map<string,string>").alias("texts"),
    )
    kind = json_type(F.col("value"), F.try_element_at(F.col("texts"), F.col("key")))
    return fields.groupBy(F.col("key").alias("field")).agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set(kind)).alias("types"))


def merged_page_schema(spark: SparkSession, root: str, landed: str | None = None) -> DataFrame:
    """One nested schema that reads every valid fetched page, as ``(path, pages, type)``; lands the pages with it.

    A path names a part of a page, as in ``.cards[].types[]``, and ``pages`` counts the pages that have
    it. Values of different kinds are read as text, so nothing below them is listed. The pages are
    written to the folder ``landed``, one row each, with every field of theirs in the column ``page``.
    """
    store = Rounds(spark, "page-schema")
    pages = valid_pages(spark, root)
    found = pages.select("fetch_id", page_paths("body").alias("found")).dropDuplicates(["fetch_id"]).select(F.inline("found"))
    merged = found.groupBy("path").agg(F.count("*").alias("pages"), F.bit_or("kinds").alias("kinds"))
    typed = store.keep(merged.select("path", "pages", merged_type(F.col("kinds")).alias("type")))
    starts = typed.select(F.col("path").alias("below"), F.explode(F.sequence(F.lit(2), F.length("path"))).alias("at")).select(
        "below", F.expr("left(below, at - 1)").alias("path"), F.substring("below", F.col("at"), F.lit(1)).alias("next")
    )
    hidden = starts.where("next in ('.', '[')").join(typed.where("type = 'string'"), "path").select(F.col("below").alias("path"))
    schema = store.keep(typed.join(hidden, "path", "left_anti"))
    page = schema_of({r.path: r.type for r in schema.select("path", "type").collect()})
    if page.fields:
        read = F.from_json("body", page).cast(distinct_names(page))
        distinct_fetches(pages.select("fetch_id", "body")).select("fetch_id", read.alias("page")).write.parquet(landed or fresh_dir(spark, "landed-pages"))
    return schema


def run_curated_counts(spark: SparkSession, root: str, cap: int = CAP) -> DataFrame:
    """Dry run of every run's ingest and curation: kept pages, validity, records, curated rows."""
    fetches = tables.fetch_log(spark, root)
    kept = chains.kept_pages(fetches, cap)
    valid = is_json_object(F.col("body"))
    cards = F.when(valid, variant_cards(parse_body(F.col("body"))))
    per_page = kept.select(
        "run_id", valid.alias("valid"), cards.alias("cards")
    ).select(
        "run_id", "valid",
        count_where(F.col("cards"), lambda x: ~F.is_variant_null(x)).alias("records"),
        count_where(F.col("cards"), lambda x: F.coalesce(F.try_variant_get(x, "$.imageUrl", "string") != "", F.lit(False))).alias("curated"),
    )
    per_run = per_page.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept_pages"),
        F.min(F.col("valid").cast("int")).alias("_v"),
        F.sum("records").alias("records"),
        F.sum("curated").alias("curated"),
    )
    runs = fetches.groupBy("run_id").agg(F.first("run_date").alias("run_date"))
    out = runs.join(per_run, "run_id", "left")
    is_valid = F.coalesce(F.col("_v") == 1, F.lit(True))
    return out.select(
        "run_id", "run_date",
        F.coalesce(F.col("kept_pages"), F.lit(0)).alias("kept_pages"),
        is_valid.alias("valid"),
        F.when(is_valid, F.coalesce(F.col("records"), F.lit(0))).cast("long").alias("records"),
        F.when(is_valid, F.coalesce(F.col("curated"), F.lit(0))).cast("long").alias("curated"),
    )


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above.
_OBJ = _R.json_object("body")

INGEST_RUN_SQL = f"""
WITH RECURSIVE {_R.kept()},
k AS (SELECT * FROM kept WHERE run_id = {_R.LATEST_RUN})
SELECT run_id, run_date, feed, page_no, url, body FROM k WHERE NOT EXISTS (SELECT 1 FROM k WHERE NOT {_OBJ})
"""

INGEST_ALL_RUNS_SQL = f"""
WITH RECURSIVE {_R.kept()},
runs AS (SELECT run_id, min(fetched_at) AS first_fetch FROM fetch_log GROUP BY run_id),
ok AS (SELECT run_id, any_value(run_date) AS run_date FROM kept GROUP BY run_id HAVING bool_and({_OBJ})),
win AS (
  SELECT ok.run_id FROM ok JOIN runs USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY first_fetch DESC, run_id DESC) = 1
)
SELECT k.run_date, k.run_id, k.feed, k.page_no, k.url FROM kept k JOIN win USING (run_id)
"""

PAGES_BEFORE_FAILURE_SQL = """
WITH fl AS (SELECT DISTINCT * FROM fetch_log)
SELECT f.fetch_id, f.run_id, f.feed, f.page_no FROM fl f
WHERE f.status = 200 AND NOT EXISTS (
  SELECT 1 FROM fl g WHERE g.run_id = f.run_id AND g.feed = f.feed
  AND (g.status IS NULL OR g.status <> 200) AND g.page_no <= f.page_no)
"""

PAGE_CAP_SQL = "SELECT fetch_id, run_id, feed, page_no FROM (SELECT DISTINCT * FROM fetch_log) WHERE page_no <= 5"

PARSE_PAGES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM fetch_log WHERE status = 200),
p AS (
  SELECT fetch_id, {_OBJ} AS valid,
         CASE WHEN {_OBJ} AND json_type(body, '$.cards') = 'ARRAY' THEN
           list_transform(json_extract(body, '$.cards[*]'), lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN
             struct_pack(name := json_extract_string(x, '$.name'), imageUrl := json_extract_string(x, '$.imageUrl')) END)
         END AS cards
  FROM f
)
SELECT fetch_id, valid, CAST(len(cards) AS INTEGER) AS n_cards, cards FROM p
"""

QUARANTINE_BAD_PAGES_SQL = f"""
SELECT fetch_id, run_id, run_date, feed, page_no, CASE WHEN body IS NULL THEN 'null_body' ELSE 'not_json' END AS reason
FROM (SELECT DISTINCT * FROM fetch_log) WHERE status = 200 AND NOT {_OBJ}
"""

SKIP_EMPTY_INGEST_SQL = """
SELECT t.run_id, t.logical_date,
       EXISTS (SELECT 1 FROM fetch_log f WHERE f.run_id = t.run_id AND f.page_no = 1 AND f.status = 200) AS writes
FROM (SELECT DISTINCT run_id, logical_date FROM task_runs) t
"""

FEED_RUN_SUMMARY_SQL = f"""
WITH RECURSIVE {_R.kept()},
g AS (
  SELECT run_id, feed, any_value(run_date) AS run_date, count(*) AS fetched,
         count(*) FILTER (WHERE status = 200) AS ok_pages,
         min(page_no) FILTER (WHERE status IS NULL OR status <> 200) AS first_failure_page
  FROM fl GROUP BY run_id, feed
),
ffs AS (
  SELECT f.run_id, f.feed, f.status AS first_failure_status FROM fl f JOIN g ON f.run_id = g.run_id AND f.feed = g.feed
  WHERE f.page_no = g.first_failure_page AND (f.status IS NULL OR f.status <> 200)
  QUALIFY row_number() OVER (PARTITION BY f.run_id, f.feed ORDER BY f.fetch_id) = 1
),
kc AS (SELECT run_id, feed, count(*) AS kept FROM kept GROUP BY ALL),
pf AS (
  SELECT f.run_id, f.feed, count(*) FILTER (WHERE f.status = 200 AND f.page_no > g.first_failure_page) AS past_failure
  FROM fl f JOIN g ON f.run_id = g.run_id AND f.feed = g.feed GROUP BY ALL
),
cy AS (
  SELECT DISTINCT a.run_id, a.feed FROM fl a JOIN fl b
  ON a.run_id = b.run_id AND a.feed = b.feed AND a.next_url = b.url AND b.page_no <= a.page_no
)
SELECT g.run_id, g.feed, g.run_date, g.fetched, g.ok_pages, coalesce(kc.kept, 0) AS kept, g.first_failure_page,
       ffs.first_failure_status, pf.past_failure, cy.run_id IS NOT NULL AS cyclic
FROM g
LEFT JOIN ffs ON ffs.run_id = g.run_id AND ffs.feed = g.feed
LEFT JOIN kc ON kc.run_id = g.run_id AND kc.feed = g.feed
LEFT JOIN pf ON pf.run_id = g.run_id AND pf.feed = g.feed
LEFT JOIN cy ON cy.run_id = g.run_id AND cy.feed = g.feed
"""

FETCH_ERRORS_BY_DAY_SQL = """
SELECT run_date, count(*) AS responses, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL AND elapsed_ms >= 10000) AS timeouts,
       count(*) FILTER (WHERE status IS NULL) AS no_response
FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY run_date
"""

LINK_CHAIN_POSITIONS_SQL = """
WITH RECURSIVE fl AS (SELECT DISTINCT * FROM fetch_log),
rep AS (SELECT * FROM fl QUALIFY row_number() OVER (PARTITION BY run_id, feed, url ORDER BY fetch_id) = 1),
start AS (SELECT run_id, feed, url FROM fl WHERE page_no = 1 QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY fetch_id) = 1),
walk(run_id, feed, url, position, seen) AS (
  SELECT run_id, feed, url, 1, [url] FROM start
  UNION ALL
  SELECT w.run_id, w.feed, n.url, w.position + 1, list_append(w.seen, n.url)
  FROM walk w
  JOIN rep c ON c.run_id = w.run_id AND c.feed = w.feed AND c.url = w.url
  JOIN rep n ON n.run_id = w.run_id AND n.feed = w.feed AND n.url = c.next_url
  WHERE c.status = 200 AND NOT list_contains(w.seen, n.url)
)
SELECT f.fetch_id, f.run_id, f.feed, CAST(CASE WHEN f.fetch_id = r.fetch_id THEN w.position END AS INTEGER) AS position
FROM fl f
JOIN rep r ON r.run_id = f.run_id AND r.feed = f.feed AND r.url = f.url
LEFT JOIN walk w ON w.run_id = f.run_id AND w.feed = f.feed AND w.url = f.url
"""

RUN_CURATED_COUNTS_SQL = f"""
WITH RECURSIVE {_R.kept()},
pp AS (
  SELECT run_id, {_OBJ} AS valid,
         CASE WHEN {_OBJ} AND json_type(body, '$.cards') = 'ARRAY' THEN json_extract(body, '$.cards[*]') END AS cards
  FROM kept
),
per AS (
  SELECT run_id, count(*) AS kept_pages, bool_and(valid) AS valid,
         sum(coalesce(len(list_filter(cards, lambda x: json_type(x) <> 'NULL')), 0)) AS records,
         sum(coalesce(len(list_filter(cards, lambda x: coalesce(json_extract_string(x, '$.imageUrl') <> '', false))), 0)) AS curated
  FROM pp GROUP BY run_id
),
runs AS (SELECT run_id, any_value(run_date) AS run_date FROM fetch_log GROUP BY run_id)
SELECT r.run_id, r.run_date, coalesce(p.kept_pages, 0) AS kept_pages, coalesce(p.valid, true) AS valid,
       CAST(CASE WHEN coalesce(p.valid, true) THEN coalesce(p.records, 0) END AS BIGINT) AS records,
       CAST(CASE WHEN coalesce(p.valid, true) THEN coalesce(p.curated, 0) END AS BIGINT) AS curated
FROM runs r LEFT JOIN per p USING (run_id)
"""

"""The streaming jobs: curate landed pages, count searches, deduplicate requests, land fetched
pages and raise failed-task alerts, each continuously and restartable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import chains
from ..operators.curate import curated_rows
from ..session import fresh_dir
from ..sources import tables
from ..plans import expected_sql as _R
from .common import batch_writer, run_to_end, table_stream


INTERVAL = "10 seconds"


def _trigger(writer, checkpoint: str, once: bool, interval: str = INTERVAL):
    """Run once over everything available, or continuously every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def curate_pages_stream(pages: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = INTERVAL):
    """Curate raw pages as they land, appending final rows partitioned by snapshot date."""
    rows = curated_rows(pages, keep=["snapshot_date"])
    w = rows.writeStream.format("parquet").option("path", out).partitionBy("snapshot_date").outputMode("append")
    return _trigger(w, checkpoint, once, interval).start()


def stream_curate_pages(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the curation stream over every landed page and return the final rows it appended."""
    base = work or fresh_dir(spark, "stream-curate")
    pages = table_stream(spark, root, "raw_pages", tables.raw_pages_schema(tables.NARROW_RECORD_SCHEMA), max_files_per_trigger)
    run_to_end(lambda: curate_pages_stream(pages, f"{base}/final", f"{base}/checkpoint"))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("imageUrl", T.StringType()),
                           T.StructField("snapshot_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{base}/final").select("snapshot_date", "name", "imageUrl")


def search_counts_stream(log: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = INTERVAL):
    """Hourly request counts per exact term; each batch writes the counts it changed.

    Requests are deduplicated by id with no watermark, so a copy counts once however late it
    arrives, and windows take rows however late; the state therefore keeps every request id
    and window (use the RocksDB state store for large logs).
    """
    counts = (
        log.dropDuplicates(["request_id"])
        .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "term")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = counts.writeStream.outputMode("update").foreachBatch(batch_writer(out))
    return _trigger(w, checkpoint, once, interval).start()


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest count of every (window, term) from the batches a count stream wrote."""
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("term", T.StringType()),
                           T.StructField("requests", T.LongType()), T.StructField("batch_id", T.LongType())])
    updates = spark.read.schema(schema).parquet(out)
    newest = F.max_by(F.col("requests"), F.col("batch_id"))
    return updates.groupBy("window_start", "term").agg(newest.alias("requests"))


def stream_search_counts(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly search-count stream over the whole log; returns the final counts."""
    base = work or fresh_dir(spark, "stream-counts")
    log = table_stream(spark, root, "search_log", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: search_counts_stream(log, f"{base}/counts", f"{base}/checkpoint"))
    return latest_counts(spark, f"{base}/counts")


def dedup_requests_stream(log: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = INTERVAL):
    """Append each request once to the cleaned log; copies are dropped however late."""
    w = log.dropDuplicates(["request_id"]).writeStream.format("parquet").option("path", out).outputMode("append")
    return _trigger(w, checkpoint, once, interval).start()


def stream_dedup_requests(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the request dedup stream over the whole log; returns the cleaned log."""
    base = work or fresh_dir(spark, "stream-dedup")
    log = table_stream(spark, root, "search_log", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: dedup_requests_stream(log, f"{base}/requests", f"{base}/checkpoint"))
    return spark.read.schema(tables.SEARCH_LOG_SCHEMA).parquet(f"{base}/requests")


def failed_tasks_stream(runs: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = INTERVAL):
    """Append one alert per failed task try; a repeated row raises no second alert."""
    alerts = (
        runs.where(F.col("state") == "failed")
        .dropDuplicates(["run_id", "task", "try_number"])
        .select("run_id", "logical_date", "task", "try_number", "started_at", "ended_at")
    )
    w = alerts.writeStream.format("parquet").option("path", out).outputMode("append")
    return _trigger(w, checkpoint, once, interval).start()


def stream_failed_tasks(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the failed-task alert stream over the whole task log; returns the alerts."""
    base = work or fresh_dir(spark, "stream-alerts")
    runs = table_stream(spark, root, "task_runs", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: failed_tasks_stream(runs, f"{base}/alerts", f"{base}/checkpoint"))
    schema = T.StructType([f for f in tables.TASK_RUNS_SCHEMA.fields if f.name in ("run_id", "logical_date", "task", "try_number", "started_at", "ended_at")])
    return spark.read.schema(schema).parquet(f"{base}/alerts").select("run_id", "logical_date", "task", "try_number", "started_at", "ended_at")


LANDED_COLUMNS = ("fetch_id", "run_id", "run_date", "feed", "page_no")


def ingest_pages_stream(fetches: DataFrame, base: str, checkpoint: str, cap: int = chains.CAP, once: bool = True,
                        interval: str = INTERVAL):
    """Land kept pages as fetch rows arrive, independent of batch boundaries and arrival order.

    Every batch appends its fetches of pages within the cap to a store of seen fetches
    (partitioned by run date), then recomputes the kept pages of the chains the batch touched
    from everything seen so far on those dates only, and writes them as that batch's version of
    those chains. A chain's landed pages are those of
    the newest batch that touched it; a page is landed only when its chain up to it is known.
    """
    seen_path, landed_path = f"{base}/seen", f"{base}/landed"
    spark = fetches.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("page_no") >= 1)
        if cap > 0:
            new = new.where(F.col("page_no") <= cap)
        new = new.select(*tables.FETCH_LOG_SCHEMA.fieldNames()).persist()
        new.write.mode("overwrite").partitionBy("run_date").parquet(f"{seen_path}/batch_id={batch_id}")
        touched = new.select(*chains.CHAIN, "run_date").distinct()
        dates = [r[0] for r in touched.select("run_date").distinct().collect()]
        new.unpersist()
        if not dates:
            return
        seen_schema = T.StructType(list(tables.FETCH_LOG_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
        seen = spark.read.schema(seen_schema).parquet(seen_path)
        seen = seen.where(F.col("run_date").isin(dates) & (F.col("batch_id") <= batch_id)).drop("batch_id")
        chain_rows = seen.join(touched.drop("run_date"), list(chains.CHAIN), "left_semi")
        kept = chains.with_kept(chain_rows, cap)
        out = kept.select(*LANDED_COLUMNS, "url", "body", "kept")
        out.write.mode("overwrite").partitionBy("run_date").parquet(f"{landed_path}/batch_id={batch_id}")

    w = fetches.writeStream.foreachBatch(land)
    return _trigger(w, checkpoint, once, interval).start()


def landed_pages(spark: SparkSession, base: str, with_bodies: bool = False) -> DataFrame:
    """The pages landed so far: per chain, the kept pages of the newest batch that touched it.

    ``with_bodies`` adds each landed page's url and body.
    """
    schema = T.StructType([f for f in tables.FETCH_LOG_SCHEMA.fields if f.name in ("fetch_id", "run_id", "feed", "page_no", "url", "body")]
                          + [T.StructField("kept", T.BooleanType()), T.StructField("batch_id", T.LongType()),
                             T.StructField("run_date", T.DateType())])
    versions = spark.read.schema(schema).parquet(f"{base}/landed")
    newest = F.max("batch_id").over(Window.partitionBy(*chains.CHAIN))
    current = versions.withColumn("_newest", newest).where((F.col("batch_id") == F.col("_newest")) & F.col("kept"))
    return current.select(*LANDED_COLUMNS, *(("url", "body") if with_bodies else ()))


def stream_ingest_pages(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the page-landing stream over the whole fetch log; returns the landed pages."""
    base = work or fresh_dir(spark, "stream-ingest")
    fetches = table_stream(spark, root, "fetch_log", max_files_per_trigger=max_files_per_trigger)
    run_to_end(lambda: ingest_pages_stream(fetches, base, f"{base}/checkpoint"))
    return landed_pages(spark, base)


# Expected-result SQL (DuckDB, tables as views under their names): what each stream holds at the end.
STREAM_CURATE_PAGES_SQL = f"WITH {_R.CURATED} SELECT snapshot_date, name, imageUrl FROM cur"

STREAM_SEARCH_COUNTS_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start, term, count(*) AS requests
FROM (SELECT DISTINCT * FROM search_log) GROUP BY ALL
"""

STREAM_DEDUP_REQUESTS_SQL = "SELECT DISTINCT * FROM search_log"

STREAM_FAILED_TASKS_SQL = """
SELECT DISTINCT run_id, logical_date, task, try_number, started_at, ended_at FROM task_runs WHERE state = 'failed'
"""

STREAM_INGEST_PAGES_SQL = f"""
WITH RECURSIVE {_R.kept()}
SELECT fetch_id, run_id, run_date, feed, page_no FROM kept
"""

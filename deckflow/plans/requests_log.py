"""Request-log analytics: daily counts, top terms, lateness and sketches.

Requests repeat as exact copies, so counts are of distinct ``request_id``. Days are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import seconds_between, utc_day
from ..operators.ranking import top_n
from ..operators.sketches import heavy_hitters
from ..sources import tables
from .searching import requests, searches

LATE_AFTER_S = 600


def search_term_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and exact term (null for browse): requests and distinct clients.

    Copies of a request share its day, term and client, so distinct ids are counted straight
    from the log, without deduplicating it in a shuffle of its own.
    """
    log = tables.search_log(spark, root).withColumn("day", utc_day(F.col("requested_at")))
    return log.groupBy("day", "term").agg(
        F.countDistinct("request_id").alias("requests"), F.countDistinct("client").alias("clients")
    )


def top_search_terms(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested terms (null and '' excluded), ties by term."""
    req = searches(spark, root)
    counts = req.groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_n(counts, [F.col("requests").desc(), F.col("term")], n)
    return ranked.select(F.col("rank").cast("int"), "term", "requests")


def search_latency_by_term(spark: SparkSession, root: str) -> DataFrame:
    """Per exact term (null for browse): its requests, how many were answered, and how long that took.

    Quantiles are exact. Answers are counted by term and whole millisecond first, so a term that is
    a large share of the log leaves a few thousand counts to rank.
    """
    asked = requests(spark, root).select("request_id", "term")
    answers = tables.answer_log(spark, root).dropDuplicates(["request_id"]).select("request_id", "elapsed_ms", F.lit(True).alias("answered"))
    counts = asked.join(answers, "request_id", "left").groupBy("term", "elapsed_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count("answered").alias("answers")
    )
    term = Window.partitionBy("term")
    timed = F.when(F.col("elapsed_ms").isNotNull(), F.col("n"))
    upto = F.sum(timed).over(term.orderBy("elapsed_ms"))
    ranked = counts.withColumn("share", upto / F.sum(timed).over(term))
    at = lambda p: F.min(F.when(F.col("share") >= p, F.col("elapsed_ms")))
    return ranked.groupBy("term").agg(
        F.sum("n").alias("requests"), F.sum("answers").alias("answered"),
        (F.sum(F.col("elapsed_ms").cast("long") * F.col("n")) / F.sum(timed)).alias("mean_ms"),
        at(0.5).alias("median_ms"), at(0.95).alias("p95_ms"), F.max("elapsed_ms").alias("max_ms"),
    )


def late_search_rows(spark: SparkSession, root: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per UTC day of request: requests, rows logged over ``late_after_s`` late, largest lag."""
    log = tables.search_log(spark, root)
    lag = seconds_between(F.col("requested_at"), F.col("logged_at"))
    return log.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct(F.when(lag > late_after_s, F.col("request_id"))).alias("late"),
        F.max(lag).alias("max_lag_s"),
    )


def approx_distinct_clients(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct clients (relative error ``rsd``)."""
    log = tables.search_log(spark, root)
    return log.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.approx_count_distinct("client", rsd).alias("clients")
    )


def approx_top_terms(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Terms in at least ``share`` of all requests ('' counts, null does not), with counts."""
    req = requests(spark, root)
    return heavy_hitters(req, "term", share).select("term", F.col("count").alias("est_requests"))


# Expected-result SQL (DuckDB, tables as views under their names) for the exact jobs above.
_REQ = "req AS (SELECT DISTINCT * FROM search_log)"

SEARCH_TERM_COUNTS_DAILY_SQL = f"""
WITH {_REQ}
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, term, count(*) AS requests, count(DISTINCT client) AS clients
FROM req GROUP BY ALL
"""

TOP_SEARCH_TERMS_SQL = f"""
WITH {_REQ},
c AS (SELECT term, count(*) AS requests FROM req WHERE term IS NOT NULL AND term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, term) AS INTEGER) AS rank, term, requests
FROM c QUALIFY rank <= 20
"""

LATE_SEARCH_ROWS_SQL = f"""
WITH {_REQ},
l AS (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
             date_diff('microsecond', requested_at, logged_at) / 1e6 AS lag FROM req)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE lag > 600) AS late, max(lag) AS max_lag_s FROM l GROUP BY day
"""

SEARCH_LATENCY_BY_TERM_SQL = """
WITH req AS (SELECT DISTINCT request_id, term FROM search_log),
ans AS (SELECT DISTINCT request_id, elapsed_ms FROM answer_log)
SELECT term, count(*) AS requests, count(ans.request_id) AS answered, avg(elapsed_ms) AS mean_ms,
       quantile_disc(elapsed_ms, 0.5) AS median_ms, quantile_disc(elapsed_ms, 0.95) AS p95_ms, max(elapsed_ms) AS max_ms
FROM req LEFT JOIN ans USING (request_id) GROUP BY term
"""

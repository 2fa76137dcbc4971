"""Declared schemas and readers for the catalog's tables.

Every read takes an explicit schema, so no job pays for inference and the Parquet reader is
asked only for the columns (and nested fields) a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.json_docs import accept_repeated_keys

VARIANT_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("imageUrl", T.StringType())]
)

# One record of a raw page, with every field the feed is known to carry.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("set", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("rarity", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("colors", T.ArrayType(T.StringType())),
        T.StructField("manaCost", T.StringType()),
        T.StructField("cmc", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("power", T.StringType()),
        T.StructField("toughness", T.StringType()),
        T.StructField("variants", T.ArrayType(VARIANT_SCHEMA)),
    ]
)

# The two fields curation needs; reading with it prunes every other nested column.
NARROW_RECORD_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("imageUrl", T.StringType())]
)


def raw_pages_schema(record: T.StructType = RECORD_SCHEMA) -> T.StructType:
    return T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("feed", T.StringType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("cards", T.ArrayType(record)),
        ]
    )


FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("next_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CARD_TABLE_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("imageurl", T.StringType())]
)

SEARCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("client", T.StringType()),
    ]
)

TASK_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("task", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("log_url", T.StringType()),
    ]
)

ANSWER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("row_count", T.IntegerType()),
    ]
)

LINK_LOG_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("link", T.StringType())])

SCHEMAS = {
    "fetch_log": FETCH_LOG_SCHEMA,
    "raw_pages": raw_pages_schema(),
    "card_table": CARD_TABLE_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
    "answer_log": ANSWER_LOG_SCHEMA,
    "link_log": LINK_LOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read catalog table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(root, name))


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """Every response received, bodies as they came."""
    accept_repeated_keys(spark)
    return read_table(spark, root, "fetch_log")


def raw_pages(spark: SparkSession, root: str, record: T.StructType = NARROW_RECORD_SCHEMA) -> DataFrame:
    """Raw pages; by default only the name and image of each record are read."""
    return read_table(spark, root, "raw_pages", raw_pages_schema(record))


def card_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_table")


def search_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log")


def answer_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "answer_log")


def link_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_log")


def task_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_runs")

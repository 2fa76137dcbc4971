import pytest
from pyspark.sql import functions as F

from deckflow.operators import chains
from deckflow.operators.curate import curated_rows
from deckflow.sources import tables
from deckflow.streaming import jobs


def split_copy(spark, data_dir, scratch, name, part, seed=1):
    """Write one half of a table (by a hash of its rows) as several files under ``scratch``."""
    src = spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    half = src.where((F.abs(F.xxhash64(*src.columns, F.lit(seed))) % 2) == part)
    half.repartition(4).write.mode("append").parquet(f"{scratch}/root/{name}.parquet")
    return src


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def run_twice(spark, data_dir, scratch, name, job):
    """Run a stream over the first half, stop, add the second half, restart from its checkpoint."""
    work = f"{scratch}/work"
    split_copy(spark, data_dir, scratch, name, 0)
    job(spark, f"{scratch}/root", work=work, max_files_per_trigger=1)
    src = split_copy(spark, data_dir, scratch, name, 1)
    return src, job(spark, f"{scratch}/root", work=work, max_files_per_trigger=1)


def test_curate_stream_equals_batch_after_restart(spark, data_dir, scratch):
    src, out = run_twice(spark, data_dir, scratch, "raw_pages", jobs.stream_curate_pages)
    raw = spark.read.schema(tables.raw_pages_schema(tables.NARROW_RECORD_SCHEMA)).parquet(f"{data_dir}/sf0.01/raw_pages.parquet")
    want = curated_rows(raw, keep=["snapshot_date"])
    assert bag(out, ["snapshot_date", "name", "imageUrl"]) == bag(want, ["snapshot_date", "name", "imageUrl"])


def test_dedup_stream_keeps_one_row_per_request(spark, data_dir, scratch):
    src, out = run_twice(spark, data_dir, scratch, "search_log", jobs.stream_dedup_requests)
    assert out.count() == out.select("request_id").distinct().count() == src.select("request_id").distinct().count()


def test_search_counts_stream_equals_batch(spark, data_dir, scratch):
    src, out = run_twice(spark, data_dir, scratch, "search_log", jobs.stream_search_counts)
    want = src.dropDuplicates(["request_id"]).groupBy(F.window("requested_at", "1 hour").start.alias("w"), "term").count()
    assert bag(out, ["window_start", "term", "requests"]) == bag(want, ["w", "term", "count"])


def test_failed_task_alerts_once(spark, data_dir, scratch):
    src, out = run_twice(spark, data_dir, scratch, "task_runs", jobs.stream_failed_tasks)
    want = src.where("state = 'failed'").dropDuplicates(["run_id", "task", "try_number"])
    assert bag(out, ["run_id", "task", "try_number"]) == bag(want, ["run_id", "task", "try_number"])


@pytest.mark.parametrize("seed", [1, 2])
def test_ingest_stream_does_not_depend_on_arrival(spark, data_dir, scratch, seed):
    work = f"{scratch}/work"
    split_copy(spark, data_dir, scratch, "fetch_log", 0, seed)
    jobs.stream_ingest_pages(spark, f"{scratch}/root", work=work, max_files_per_trigger=1)
    src = split_copy(spark, data_dir, scratch, "fetch_log", 1, seed)
    out = jobs.stream_ingest_pages(spark, f"{scratch}/root", work=work, max_files_per_trigger=1)
    want = chains.kept_pages(src)
    assert bag(out, ["fetch_id", "run_id", "feed", "page_no"]) == bag(want, ["fetch_id", "run_id", "feed", "page_no"])


def test_continuous_curation_resumes_from_its_checkpoint(spark, data_dir, scratch):
    from deckflow.streaming.common import table_stream
    schema = tables.raw_pages_schema(tables.NARROW_RECORD_SCHEMA)
    out, ck = f"{scratch}/final", f"{scratch}/ck"
    for part in (0, 1):
        split_copy(spark, data_dir, scratch, "raw_pages", part)
        pages = table_stream(spark, f"{scratch}/root", "raw_pages", schema, max_files_per_trigger=1)
        query = jobs.curate_pages_stream(pages, out, ck, once=False, interval="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    raw = spark.read.schema(schema).parquet(f"{data_dir}/sf0.01/raw_pages.parquet")
    got = spark.read.parquet(out)
    assert bag(got, ["snapshot_date", "name", "imageUrl"]) == bag(curated_rows(raw, keep=["snapshot_date"]), ["snapshot_date", "name", "imageUrl"])


def test_search_counts_are_right_after_every_restart(spark, data_dir, scratch):
    work = f"{scratch}/work"
    seen = None
    for part in (0, 1):
        src = split_copy(spark, data_dir, scratch, "search_log", part)
        seen = src.where((F.abs(F.xxhash64(*src.columns, F.lit(1))) % 2) == 0) if part == 0 else src
        out = jobs.stream_search_counts(spark, f"{scratch}/root", work=work, max_files_per_trigger=2)
        want = seen.dropDuplicates(["request_id"]).groupBy(F.window("requested_at", "1 hour").start.alias("w"), "term").count()
        assert bag(out, ["window_start", "term", "requests"]) == bag(want, ["w", "term", "count"]), part


def test_copies_arriving_in_a_later_batch_count_once(spark, data_dir, scratch):
    from pyspark.sql import Window
    src = spark.read.parquet(f"{data_dir}/sf0.01/search_log.parquet")
    numbered = src.withColumn("_i", F.row_number().over(Window.orderBy(*src.columns)))
    copies = numbered.groupBy("request_id").count().where("count > 1").count()
    assert copies > 0
    # Exact copies sort next to each other, so halves by parity put a row and its copy apart.
    work = f"{scratch}/work"
    for part in (0, 1):
        numbered.where(F.col("_i") % 2 == part).drop("_i").repartition(3).write.mode("append").parquet(f"{scratch}/root/search_log.parquet")
        out = jobs.stream_search_counts(spark, f"{scratch}/root", work=work, max_files_per_trigger=1)
    want = src.dropDuplicates(["request_id"]).groupBy(F.window("requested_at", "1 hour").start.alias("w"), "term").count()
    assert bag(out, ["window_start", "term", "requests"]) == bag(want, ["w", "term", "count"])
    deduped = jobs.stream_dedup_requests(spark, f"{scratch}/root", work=f"{scratch}/dedup", max_files_per_trigger=1)
    assert deduped.count() == src.select("request_id").distinct().count()


@pytest.mark.parametrize("name", ["fetch_log", "task_runs"])
def test_streams_handle_copies_split_across_batches(spark, data_dir, scratch, name):
    from pyspark.sql import Window
    src = spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    numbered = src.withColumn("_i", F.row_number().over(Window.orderBy(*[c for c in src.columns if c != "body"])))
    job = jobs.stream_ingest_pages if name == "fetch_log" else jobs.stream_failed_tasks
    for part in (0, 1):
        numbered.where(F.col("_i") % 2 == part).drop("_i").repartition(3).write.mode("append").parquet(f"{scratch}/root/{name}.parquet")
        out = job(spark, f"{scratch}/root", work=f"{scratch}/work", max_files_per_trigger=1)
    if name == "fetch_log":
        want = chains.kept_pages(src)
        cols = ["fetch_id", "run_id", "feed", "page_no"]
    else:
        want = src.where("state = 'failed'").dropDuplicates(["run_id", "task", "try_number"])
        cols = ["run_id", "task", "try_number"]
    assert bag(out, cols) == bag(want, cols)

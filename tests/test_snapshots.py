import datetime as dt

import pytest
from pyspark.sql import functions as F

from deckflow.plans import curation
from deckflow.sources import snapshots
from deckflow.sources.tables import raw_pages

D5, D6 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)


def rows(spark, items):
    return spark.createDataFrame(items, "name string, imageUrl string")


def read(spark, root, d):
    return sorted(tuple(r) for r in snapshots.read_snapshot(spark, root, d, curation.FINAL_SCHEMA).collect())


def test_rewrite_replaces_only_its_date(spark, scratch):
    snapshots.write_snapshot(rows(spark, [("a", "1")]), scratch, D5)
    snapshots.write_snapshot(rows(spark, [("b", "2")]), scratch, D6)
    snapshots.write_snapshot(rows(spark, [("c", "3"), ("c", "3")]), scratch, D5)
    assert read(spark, scratch, D5) == [("c", "3"), ("c", "3")]
    assert read(spark, scratch, D6) == [("b", "2")]


def test_empty_rewrite_empties_the_date(spark, scratch):
    snapshots.write_snapshot(rows(spark, [("a", "1")]), scratch, D5)
    snapshots.write_snapshot(rows(spark, []), scratch, D5)
    assert read(spark, scratch, D5) == []


def test_skip_empty_keeps_the_old_snapshot(spark, scratch):
    snapshots.write_snapshot(rows(spark, [("a", "1")]), scratch, D5)
    assert snapshots.write_snapshot(rows(spark, []), scratch, D5, skip_empty=True) is False
    assert read(spark, scratch, D5) == [("a", "1")]


def test_missing_date_is_an_error(spark, scratch):
    with pytest.raises(snapshots.SnapshotMissing):
        snapshots.read_snapshot(spark, scratch, D5, curation.FINAL_SCHEMA)


def test_curating_a_date_never_ingested_fails(spark, data_dir, scratch):
    raw = raw_pages(spark, f"{data_dir}/sf0.001")
    with pytest.raises(snapshots.SnapshotMissing):
        curation.curate_date(raw, dt.date(1999, 1, 1), scratch)


def test_leaf_layout_and_keys(scratch):
    assert snapshots.leaf(scratch, D5).endswith("/year=2024/month=01/day=05")


def test_backfill_twice_gives_the_same_snapshots(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = sorted(tuple(r) for r in curation.backfill_final_snapshots(spark, root, scratch).collect())
    second = sorted(tuple(r) for r in curation.backfill_final_snapshots(spark, root, scratch).collect())
    assert first == second and first


def test_backfill_writes_empty_dates(spark, scratch):
    # Made-up raw pages: one date with a kept record, one whose only page has no cards.
    data = spark.createDataFrame(
        [(D5, [("x", "u")]), (D6, None)], "snapshot_date date, cards array<struct<name:string,imageUrl:string>>"
    )
    curation.backfill(data, scratch)
    assert read(spark, scratch, D5) == [("x", "u")]
    assert read(spark, scratch, D6) == []


def test_dated_reads_prune_folders(spark, scratch):
    snapshots.write_snapshot(rows(spark, [("a", "1")]), scratch, D5)
    snapshots.write_snapshot(rows(spark, [("b", "2")]), scratch, D6)
    df = snapshots.read_snapshots(spark, scratch, curation.FINAL_SCHEMA).where(F.col("snapshot_date") == F.lit(D6))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert sorted((r.name, r.imageUrl) for r in df.collect()) == [("b", "2")]


def breaks_off(spark, items):
    """Rows whose job fails in its last task, after the others have written theirs."""
    many = rows(spark, items).repartition(1).unionByName(rows(spark, [("bad", "x")]))
    return many.withColumn("name", F.when(F.col("name") == "bad", F.raise_error(F.lit("made to fail"))).otherwise(F.col("name")))


def test_a_failed_rewrite_leaves_the_old_rows_readable(spark, scratch):
    snapshots.write_snapshot(rows(spark, [("a", "1")]), scratch, D5)
    before = snapshots.read_snapshot(spark, scratch, D5, curation.FINAL_SCHEMA)
    with pytest.raises(Exception, match="made to fail"):
        snapshots.write_snapshot(breaks_off(spark, [("b", "2")]), scratch, D5)
    both = breaks_off(spark, [("b", "2")]).crossJoin(spark.createDataFrame([(D5,), (D6,)], "on date"))
    with pytest.raises(Exception, match="made to fail"):
        snapshots.write_snapshots(both, scratch, "on")
    assert read(spark, scratch, D5) == [("a", "1")]
    with pytest.raises(snapshots.SnapshotMissing):
        snapshots.read_snapshot(spark, scratch, D6, curation.FINAL_SCHEMA)
    snapshots.write_snapshots(rows(spark, [("c", "3")]).withColumn("on", F.lit(D6)), scratch, "on", [D5, D6])
    assert read(spark, scratch, D5) == [] and read(spark, scratch, D6) == [("c", "3")]
    assert [tuple(r) for r in before.collect()] == [("a", "1")]  # a reader that began earlier
    old = snapshots.replaced_folders(spark, scratch)
    assert len(old) == 1 and old[0].endswith("day=05")


def test_a_root_without_snapshots_reads_as_empty(spark, scratch):
    assert snapshots.read_snapshots(spark, scratch, curation.FINAL_SCHEMA).count() == 0

"""Shuffle files of finished rounds."""

from deckflow.operators.iterative import CLEANUP, Rounds, shuffles_removed


def test_a_written_round_stays_readable_without_its_shuffle(spark):
    counts = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    store = Rounds(spark, "counts")
    with shuffles_removed(spark):
        first = store.keep(counts)
        second = store.keep(first.union(counts).groupBy("k").sum("count"))
        assert spark.conf.get(CLEANUP) == "true"
    assert spark.conf.get(CLEANUP) == "false"
    assert second.agg({"sum(count)": "sum"}).first()[0] == 2000
    assert counts.count() == 7

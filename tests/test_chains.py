import pytest

from deckflow.operators import chains

from .fetchgen import before_failure_ref, kept_ref, positions_ref, random_fetches, to_df


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("cap", [5, 0, 2])
def test_kept_pages_match_the_rules(spark, seed, cap):
    rows = random_fetches(seed)
    got = sorted(r.fetch_id for r in chains.kept_pages(to_df(spark, rows), cap).collect())
    assert got == kept_ref(rows, cap)


@pytest.mark.parametrize("seed", range(4))
def test_pages_before_failure(spark, seed):
    rows = random_fetches(seed)
    got = sorted(r.fetch_id for r in chains.pages_before_failure(to_df(spark, rows)).collect())
    assert got == before_failure_ref(rows)


def test_page_cap_is_monotone(spark):
    df = to_df(spark, random_fetches(7))
    for n in range(1, 7):
        small = {r.fetch_id for r in chains.page_cap(df, n).collect()}
        big = {r.fetch_id for r in chains.page_cap(df, n + 1).collect()}
        assert small <= big
    assert chains.page_cap(df, 0).count() == chains.distinct_fetches(df).count()


@pytest.mark.parametrize("seed", range(4))
def test_chain_positions(spark, seed):
    rows = random_fetches(seed, runs=2, n=40)
    got = {r.fetch_id: r.position for r in chains.chain_positions(to_df(spark, rows)).collect()}
    assert got == positions_ref(rows)


def test_long_chain_needs_few_rounds(spark):
    # A made-up chain of 40 linked pages ending in a loop back to page 3.
    rows = []
    for i in range(1, 41):
        rows.append({"fetch_id": i, "run_id": 1, "run_date": None, "feed": "a", "page_no": i, "url": f"p{i}",
                     "status": 200, "error": None, "elapsed_ms": 1, "next_url": f"p{i + 1}" if i < 40 else "p3",
                     "fetched_at": None, "body": "{}"})
    got = {r.fetch_id: r.position for r in chains.chain_positions(to_df(spark, rows)).collect()}
    assert got == {i: i for i in range(1, 41)}
    assert sorted(r.fetch_id for r in chains.kept_pages(to_df(spark, rows), 0).collect()) == list(range(1, 41))


def test_recorded_links_follow_the_scan_rules(spark):
    # Made-up recorded responses: feed A loops back, feed B hits a server error, C links to an unknown url.
    responses = spark.createDataFrame(
        [("a1", 200, "a2", "A1"), ("a2", 200, "a1", "A2"), ("b1", 200, "b2", "B1"), ("b2", 500, None, "oops"),
         ("c1", 200, "nowhere", "C1")] + [(f"d{i}", 200, f"d{i + 1}", f"D{i}") for i in range(1, 9)],
        "url string, status int, next_url string, body string",
    )
    seeds = spark.createDataFrame([("A", "a1"), ("B", "b1"), ("C", "c1"), ("D", "d1")], "feed string, url string")
    got = sorted(tuple(r) for r in chains.follow_recorded_links(responses, seeds, 5).collect())
    assert got == sorted([
        ("A", 1, "a1", True, "A1"), ("A", 2, "a2", True, "A2"),
        ("B", 1, "b1", True, "B1"), ("B", 2, "b2", False, None),
        ("C", 1, "c1", True, "C1"), ("C", 2, "nowhere", False, None),
    ] + [("D", i, f"d{i}", True, f"D{i}") for i in range(1, 6)])
    uncapped = chains.follow_recorded_links(responses, seeds, 0).where("feed = 'D'").count()
    assert uncapped == 9

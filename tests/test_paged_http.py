import json

from deckflow.sources import paged_http


def write_feed(folder, name, pages, fail_at=None, status=500, loop_to=None, bad_body_at=None):
    """Made-up recorded responses of one feed, as response files."""
    urls = [f"file://{folder}/{name}{i}.json" for i in range(1, pages + 1)]
    for i, url in enumerate(urls, start=1):
        if fail_at == i:
            rec = {"status": status, "next": None, "body": "error"}
        else:
            nxt = urls[i] if i < pages else (urls[loop_to - 1] if loop_to else None)
            body = "not json" if bad_body_at == i else json.dumps({"cards": [{"name": f"{name}{i}", "imageUrl": f"u/{i}"}]})
            rec = {"status": 200, "next": nxt, "body": body}
        with open(url[len("file://"):], "w") as fh:
            json.dump(rec, fh)
    return urls[0]


def scan(spark, seeds, max_pages=5):
    paged_http.register(spark)
    df = spark.read.format("paged_http").option("seeds", json.dumps(seeds)).option("maxPages", str(max_pages)).load()
    return sorted((r.feed, r.page_no, r.ok) for r in df.collect())


def test_three_pages(spark, scratch):
    seed = write_feed(scratch, "a", 3)
    assert scan(spark, [{"feed": "a", "url": seed}]) == [("a", 1, True), ("a", 2, True), ("a", 3, True)]


def test_cap_stops_before_page_six(spark, scratch):
    seed = write_feed(scratch, "a", 7)
    assert [p for _, p, _ in scan(spark, [{"feed": "a", "url": seed}])] == [1, 2, 3, 4, 5]
    assert [p for _, p, _ in scan(spark, [{"feed": "a", "url": seed}], 0)] == list(range(1, 8))


def test_failure_ends_the_chain(spark, scratch):
    seed = write_feed(scratch, "a", 5, fail_at=3)
    assert scan(spark, [{"feed": "a", "url": seed}]) == [("a", 1, True), ("a", 2, True), ("a", 3, False)]


def test_loop_stops_at_a_repeated_url(spark, scratch):
    seed = write_feed(scratch, "a", 2, loop_to=1)
    assert scan(spark, [{"feed": "a", "url": seed}], 0) == [("a", 1, True), ("a", 2, True)]


def test_missing_file_is_a_connection_error(spark, scratch):
    rows = scan(spark, [{"feed": "x", "url": f"file://{scratch}/nothing.json"}])
    assert rows == [("x", 1, False)]


def test_two_feeds_are_independent(spark, scratch):
    a = write_feed(scratch, "a", 3, fail_at=2)
    b = write_feed(scratch, "b", 3)
    assert scan(spark, [{"feed": "A", "url": a}, {"feed": "B", "url": b}]) == [
        ("A", 1, True), ("A", 2, False), ("B", 1, True), ("B", 2, True), ("B", 3, True)]


def test_link_header_parsing():
    h = '<https://x/cards?page=2>; rel="next", <https://x/cards?page=9>; rel="last"'
    assert paged_http.next_link(h) == "https://x/cards?page=2"
    assert paged_http.next_link(None) is None


def test_seed_table_and_partitioned_seeds_fetch_the_same(spark, scratch):
    seeds = [{"feed": f"f{i}", "url": write_feed(scratch, f"s{i}_", 3, fail_at=3 if i % 2 else None)} for i in range(5)]
    paged_http.register(spark)
    by_option = spark.read.format("paged_http").option("seeds", json.dumps(seeds)).option("numPartitions", "2").load()
    table = spark.createDataFrame([(s["feed"], s["url"]) for s in seeds], "feed string, url string").repartition(3)
    by_table = paged_http.fetch_feeds(table)
    a = sorted((r.feed, r.page_no, r.ok, r.body) for r in by_option.collect())
    b = sorted((r.feed, r.page_no, r.ok, r.body) for r in by_table.collect())
    assert a == b and len(a) == 15


def test_url_template_fetches_pages_in_parallel_and_cuts_at_failure(spark, scratch):
    from deckflow.operators.chains import before_first_failure
    write_feed(scratch, "t", 6, fail_at=4)
    paged_http.register(spark)
    df = (spark.read.format("paged_http").option("urlTemplate", f"file://{scratch}/t{{page}}.json")
          .option("feed", "cards").option("maxPages", "7").option("numPartitions", "3").load())
    assert df.rdd.getNumPartitions() == 3
    assert sorted((r.page_no, r.ok) for r in df.collect()) == [(1, True), (2, True), (3, True), (4, False), (5, True), (6, True), (7, False)]
    assert sorted(r.page_no for r in before_first_failure(df).collect()) == [1, 2, 3]


def test_url_template_needs_a_cap(spark, scratch):
    import pytest
    paged_http.register(spark)
    with pytest.raises(Exception):
        spark.read.format("paged_http").option("urlTemplate", f"file://{scratch}/t{{page}}.json").option("maxPages", "0").load().collect()


class Answer:
    """A made-up response."""

    def __init__(self, body=b"{}", link=None, cut=False):
        import email.message
        self.status, self.body, self.cut, self.headers = 200, body, cut, email.message.Message()
        if link:
            self.headers["Link"] = link

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return None

    def read(self):
        import http.client
        if self.cut:
            raise http.client.IncompleteRead(b"{")
        return self.body


def test_bad_links_and_broken_answers_end_a_chain(monkeypatch):
    import urllib.error
    answers = {
        "http://x/a": Answer(link='</a?page=2>; rel="next"'), "http://x/a?page=2": Answer(cut=True),
        "http://x/b": Answer(link='<http://[>; rel="next"'),
        "http://x/c": urllib.error.HTTPError("http://x/c", 404, "no", None, None), "http://x/d": TimeoutError("late"),
    }

    def urlopen(request, timeout):
        answer = answers[request.full_url]
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(paged_http.urllib.request, "urlopen", urlopen)
    got = {s: [(r[1], r[3], r[4]) for r in paged_http.follow("f", s, 5, 1.0)] for s in ("http://x/a", "http://x/c", "http://x/d", "nonsense")}
    assert got == {"http://x/a": [(1, True, 200), (2, False, None)], "http://x/c": [(1, False, 404)],
                   "http://x/d": [(1, False, None)], "nonsense": [(1, False, None)]}

"""Merged schemas of JSON pages, on made-up bodies."""

import datetime as dt
import json

from deckflow.plans import ingest

from .catalog import write_tables

BODIES = [
    '{"cards":[{"name":"a","name":"b","cmc":1,"big":1,"types":["x"],"a.b[\\\\":{"k":1},"mixed":{"k":1},"on":true}],"n":2.0}',
    '{"cards":[null,"{\\"fake\\":1}",{"cmc":2.5,"big":99999999999999999999,"types":[],"mixed":[1],"Name":"c","none":null}],"empty":{}}',
    '{"cards":[{"edge":-9223372036854775808,"half":"\\ud83d","name":7}]}', "{}", '{"cards":5',
]


def fetches(bodies):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [{"fetch_id": i, "run_id": 1, "run_date": now.date(), "feed": "f", "page_no": i + 1, "url": f"u{i}", "next_url": f"u{i + 1}", "status": 200, "elapsed_ms": 1,
             "fetched_at": now, "body": b} for i, b in enumerate(bodies)]


def test_one_schema_reads_every_page(spark, scratch):
    write_tables(spark, scratch, fetch_log=fetches(BODIES) + fetches(BODIES)[:2])
    got = {r.path: (r.pages, r.type) for r in ingest.merged_page_schema(spark, scratch, f"{scratch}/landed").collect()}
    # The second page's array holds a text, so its elements have no common type.
    assert got == {".cards": (3, "array"), ".cards[]": (3, "string"), ".n": (1, "double"), ".empty": (1, "object")}
    landed = {r.fetch_id: r.page for r in spark.read.parquet(f"{scratch}/landed").collect()}
    assert json.loads(landed[2].cards[0])["edge"] == -(2**63) and landed[0].n == 2.0 and landed[1].empty == "{}" and landed[3].cards is None


def test_nested_paths_merge_over_pages(spark, scratch):
    bodies = [b.replace(',"{\\"fake\\":1}"', "") for b in BODIES]
    write_tables(spark, scratch, fetch_log=fetches(bodies))
    got = {r.path: (r.pages, r.type) for r in ingest.merged_page_schema(spark, scratch, f"{scratch}/landed").collect()}
    card = {"name": (2, "string"), "cmc": (2, "double"), "big": (2, "decimal"), "types": (2, "array"), "types[]": (1, "string"), "a\\.b\\[\\\\": (1, "object"),
            "a\\.b\\[\\\\.k": (1, "long"), "mixed": (2, "string"), "on": (1, "boolean"), "Name": (1, "string"), "none": (1, "string"), "edge": (1, "long"), "half": (1, "string")}
    assert got == {f".cards[].{k}": v for k, v in card.items()} | {".cards": (3, "array"), ".cards[]": (3, "object"), ".n": (1, "double"), ".empty": (1, "object")}
    pages = {r.fetch_id: r.page for r in spark.read.parquet(f"{scratch}/landed").collect()}
    first, second = pages[0].cards[0], pages[1].cards[1]
    assert (first.name, first["a.b[\\"].k, first.mixed, first.on) == ("b", 1, '{"k":1}', True)
    assert (second.big, second["Name_2"], second.mixed, second.cmc) == ("99999999999999999999", "c", "[1]", 2.5)


def test_only_objects_are_records(spark, scratch):
    write_tables(spark, scratch, fetch_log=fetches(BODIES) + fetches(BODIES)[:1])
    got = {r.field: (r.records, r.types) for r in ingest.infer_record_schema(spark, scratch).collect()}
    assert "fake" not in got and got["name"] == (2, ["integer", "string"]) and got["big"] == (2, ["integer"]) and got["cmc"] == (2, ["float", "integer"])
    assert got["none"] == (1, ["null"]) and got["mixed"] == (2, ["array", "object"])


def test_a_log_without_pages_has_no_schema(spark, scratch):
    write_tables(spark, scratch, fetch_log=[])
    assert ingest.merged_page_schema(spark, scratch).count() == 0

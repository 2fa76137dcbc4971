from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckflow.operators.curate import curated_rows, explode_records, fold_column_names
from deckflow.sources.tables import raw_pages_schema, NARROW_RECORD_SCHEMA, RECORD_SCHEMA

# Made-up raw pages covering every curation rule.
PAGES = [
    '{"cards":[{"name":"Red Rod","imageUrl":"u/1","cmc":3},{"name":"Red Rod","imageUrl":"u/1"},{"name":"Red Rod","imageUrl":"u/2"},{"name":"No Image"},{"name":"Null Image","imageUrl":null},{"name":"Empty Image","imageUrl":""}]}',
    '{"cards":[{"imageUrl":"u/3"},{"name":"Blank Image","imageUrl":" "},null,{"name":"Nested","variants":[{"name":null,"imageUrl":"u/9"}]},{"name":"O\'Éclair","imageUrl":"u/4","cmc":1.5}]}',
    '{"cards":[]}',
    '{"cards":null}',
    "{}",
]
EXPECTED = sorted([("Red Rod", "u/1"), ("Red Rod", "u/1"), ("Red Rod", "u/2"), ("", "u/3"), ("Blank Image", " "), ("O'Éclair", "u/4")])


def pages_df(spark, partitions=None):
    bodies = spark.createDataFrame([(i, p) for i, p in enumerate(PAGES)], "page_id long, body string")
    doc = T.StructType([T.StructField("cards", T.ArrayType(RECORD_SCHEMA))])
    parsed = bodies.select("page_id", F.lit(None).cast("date").alias("snapshot_date"), F.from_json("body", doc).alias("d"))
    out = parsed.select("page_id", "snapshot_date", "d.cards")
    return out.repartition(partitions) if partitions else out


def test_explode_gives_eleven_rows(spark):
    assert explode_records(pages_df(spark)).count() == 11


def test_curation_keeps_six(spark):
    got = sorted(tuple(r) for r in curated_rows(pages_df(spark)).collect())
    assert got == EXPECTED


def test_result_does_not_depend_on_partitions(spark):
    for n in (1, 3, 5):
        assert sorted(tuple(r) for r in curated_rows(pages_df(spark, n)).collect()) == EXPECTED


def test_curation_is_one_stage_without_shuffle(spark):
    plan = curated_rows(pages_df(spark).select("snapshot_date", "cards"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_narrow_read_schema_prunes_nested_columns(spark, data_dir):
    df = spark.read.schema(raw_pages_schema(NARROW_RECORD_SCHEMA)).parquet(f"{data_dir}/sf0.001/raw_pages.parquet")
    plan = curated_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cards:array<struct<name:string,imageUrl:string>>>" in plan


def test_fold_column_names(spark):
    df = spark.createDataFrame([("a", "b")], "name string, imageUrl string")
    assert fold_column_names(df).columns == ["name", "imageurl"]


def test_result_does_not_depend_on_page_size(spark, data_dir):
    raw = spark.read.schema(raw_pages_schema(NARROW_RECORD_SCHEMA)).parquet(f"{data_dir}/sf0.01/raw_pages.parquet")
    want = sorted((tuple(r) for r in curated_rows(raw).collect()), key=repr)
    records = raw.select("page_id", F.posexplode("cards").alias("pos", "rec"))
    numbered = records.withColumn("i", F.row_number().over(Window.orderBy("page_id", "pos")))
    for size in (1, 7, 250):
        pages = numbered.groupBy(F.floor((F.col("i") - 1) / size).alias("p")).agg(F.collect_list("rec").alias("cards"))
        got = sorted((tuple(r) for r in curated_rows(pages).collect()), key=repr)
        assert got == want, size


def test_array_counts_are_zero_for_null_arrays_without_ansi(spark):
    from deckflow.functions.arrays import count_where, is_empty_array, length_or_zero
    df = spark.createDataFrame([(None,), ([],), ([1, None, 3],)], "a array<int>")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("false", "true"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            got = [tuple(r) for r in df.select(
                length_or_zero(F.col("a")), count_where(F.col("a"), lambda x: x.isNull()), is_empty_array(F.col("a"))
            ).collect()]
            assert got == [(0, 0, False), (0, 0, True), (3, 1, False)], ansi
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_building_blocks_follow_the_curation_rules(spark):
    from deckflow.operators.curate import expand_struct, fill_strings, require_nonempty
    exploded = explode_records(pages_df(spark), alias="rec")
    flat = expand_struct(exploded.where("rec is not null"), "rec")
    assert {"name", "imageUrl", "cmc", "variants"} <= set(flat.columns)
    filled = fill_strings(flat.select("name", "imageUrl", "cmc"))
    assert filled.where("name is null or imageUrl is null").count() == 0
    assert filled.where("cmc is null").count() == flat.where("cmc is null").count()
    kept = sorted(tuple(r) for r in require_nonempty(filled, ["imageUrl"]).select("name", "imageUrl").collect())
    assert kept == EXPECTED

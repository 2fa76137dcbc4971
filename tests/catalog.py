"""Small made-up catalog tables, written where jobs read them."""

from deckflow.sources import tables


def write_tables(spark, root, **rows):
    """Write each named table from dicts; columns that a dict lacks are null."""
    for name, items in rows.items():
        schema = tables.raw_pages_schema(tables.NARROW_RECORD_SCHEMA) if name == "raw_pages" else tables.SCHEMAS[name]
        data = [tuple(item.get(field) for field in schema.fieldNames()) for item in items]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(tables.table_path(root, name))
    return root

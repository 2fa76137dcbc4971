"""Jobs that apply each operator of this package to a whole table.

Every job takes ``(spark, root)``, where ``root`` holds the tables ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``,
``text``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``, ``html``)
as Parquet. Each reads every row of its tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.iterative import Rounds
from ..sources.tables import table_path
from . import collocations, decontamination, languages, licences, mixing, packing, page_text, personal_data, simhash, toxicity, url_rules, vector_search

MIX_WEIGHTS = (5.0, 2.0, 1.0)
SHINGLE_WORDS = 4
RADIUS = 4
TOXIC_FROM = 0.7
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from, by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes from each document, its source's size and its target."""
    sizes = Rounds(spark, "mix-sizes").keep(mixing.measured(table(spark, root, "documents")))
    plan = mixing.mix_plan(sizes, MIX_WEIGHTS).withColumnRenamed("source", "plan_source")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * mixing.copies()).alias("taken")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the training."""
    docs = table(spark, root, "documents")
    network = languages.train(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), network.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, root, "documents"), SHINGLE_WORDS, RADIUS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; a third of them is held out of the training."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.fit(docs.where(~held_out(3, 1)), labels.where(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark's items, and in which."""
    docs = table(spark, root, "documents")
    found = decontamination.contamination(docs, table(spark, root, "benchmark")).withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(decontamination.split_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    hits = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, (F.col("text_hash") == F.col("hit_hash")) & F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document, or line of one, that is a known licence text or notice."""
    return licences.scan(table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's URL."""
    judged = url_rules.judge(table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans."""
    docs = table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.learn(docs).find(F.col("text")).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return page_text.main_text(table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of up to four words that hang together best in each language, 2,000 at most."""
    return collocations.collocations(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048, with a checksum of the tokens.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    file = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pieces(table(spark, root, "documents"), file.read_text(encoding="utf-8"))
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

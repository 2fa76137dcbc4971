"""From raw documents to a training mix, one written table after another.

Toxic documents go, one document of each near-duplicate group stays, documents that hold passages of
a benchmark go, personal data is replaced by its kind, and the sources are mixed to their target
weights. ``STAGES`` lists the stages in order; each takes ``(spark, docs, root)``, where ``root``
holds the tables ``labels`` and ``benchmark``, and returns the documents that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckflow.llm import decontamination, mixing, personal_data, simhash, toxicity
from deckflow.llm.jobs import MIX_WEIGHTS, RADIUS, SHINGLE_WORDS, TOXIC_FROM, table
from deckflow.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit(docs, table(spark, root, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each(docs, SHINGLE_WORDS, RADIUS)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.decontaminated(docs, table(spark, root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` counts the new text."""
    redacted = docs.withColumn("text", personal_data.learn(docs).redact(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mixing.mix(docs, MIX_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of ``root``; each result is written to the shared folder and read again."""
    docs, folder = table(spark, root, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

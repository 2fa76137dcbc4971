"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words. A document holds a window only if it
holds every word of it, so one word is enough to find it by: the window's rarest in the whole
corpus. That word is the window's join prefix. Each place in a document where such a word stands
gives one possible start; starts that would reach over either end of the document are dropped, and
the rest are verified word by word against the whole window.

Items may share windows, so each distinct window is looked for once, and documents learn the items'
names from it afterwards. Documents are never shuffled. They meet the windows in blocks of ``BLOCK`` windows, small enough to
send to every executor, so a larger benchmark takes more passes and not more memory. Only the hits
are shuffled, by document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.iterative import Rounds

BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # what parts words
WINDOW = 10
BLOCK = 200_000


def split_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters; none for null."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN), ""), F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """The words of a text, lower-cased in A-Z."""
    # lower() would also change other alphabets, and its mapping tables are slow on long texts.
    plain = text
    for letter in string.ascii_uppercase:
        plain = F.replace(plain, F.lit(letter), F.lit(letter.lower()))
    return split_words(F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(plain))


def item_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(item, window)``: the distinct windows of each item; a shorter item is one window.

    ``item`` is the ``item_id`` as text. Items without words have no window.
    """
    spoken = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("said")).where("size(said) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("said") - (size - 1), F.lit(1)))
    return spoken.select("item", "said", F.explode(starts).alias("at")).select("item", F.slice("said", F.col("at"), size).alias("window")).distinct()


def rarest_words(spoken: DataFrame, windows: DataFrame) -> DataFrame:
    """The distinct ``windows`` with ``prefix``, the word of each that is rarest in the documents, and its ``offset``."""
    parts = windows.select("window", F.explode(F.array_distinct("window")).alias("part"))
    vocabulary = parts.select(F.col("part").alias("known")).distinct()
    counts = (
        spoken.select(F.explode_outer("said").alias("word"))
        .join(F.broadcast(vocabulary), F.col("word") == F.col("known"), "left_semi")
        .groupBy("word")
        .count()
    )
    # A word that no document has is the rarest of all: its window can't occur.
    rated = parts.join(counts, F.col("part") == F.col("word"), "left").select("window", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "part").alias("rated"))
    prefix = rated.groupBy("window").agg(F.min("rated").alias("rarest")).where("rarest.count > 0")
    return windows.join(prefix, "window").select(
        "window_id", "window", F.col("rarest.part").alias("prefix"), (F.array_position("window", F.col("rarest.part")) - 1).cast("int").alias("offset")
    )


def occurrences(spoken: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, start, length, window_id)``: every place where a window stands in a document."""
    # An outer generator adds no filter that would cut the words of every text a second time.
    placed = spoken.select("doc_id", "text_hash", "said", F.posexplode_outer("said").alias("at", "word"))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    met = placed.join(F.broadcast(windows), F.col("word") == F.col("prefix"))
    inside = (start >= 0) & (start + length <= F.size("said"))
    same = F.when(inside, F.slice("said", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    return met.where(same).select("doc_id", "text_hash", start.alias("start"), length.alias("length"), "window_id")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, n_hit, items)`` of each document that holds a window of the benchmark.

    ``n_hit`` counts the document's words inside any such place, each once; ``items`` are the items'
    ids as text, sorted. An item without an id counts for ``n_hit`` only. Rows of ``docs``
    (``doc_id``, ``text``) that are equal in both give one row; ``text_hash`` tells apart others
    that share an id.
    """
    kept = Rounds(docs.sparkSession, "contamination")
    named = item_windows(benchmark, size).groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = kept.keep(named.withColumn("window_id", F.monotonically_increasing_id()))
    blocks = max(1, -(-windows.count() // BLOCK))
    spoken = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("said"))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).select("window_id", "window")
        found.append(kept.keep(occurrences(spoken, kept.keep(rarest_words(spoken, part)))))
    places = found[0]
    for more in found[1:]:
        places = places.union(more)
    starts = places.groupBy("doc_id", "text_hash", "start").agg(F.max("length").alias("length"), F.collect_set("window_id").alias("ids"))
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    all_of = lambda lists: F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))
    hit = kept.keep(starts.withColumn("new", F.greatest(new, F.lit(0))).groupBy("doc_id", "text_hash").agg(F.sum("new").alias("n_hit"), all_of("ids").alias("ids")))
    # Documents with the same windows have the same items, so items are listed once for each set of windows.
    sets = hit.select("ids").distinct().select("ids", F.explode("ids").alias("window_id"))
    listed = sets.join(windows.select("window_id", "items"), "window_id").groupBy("ids").agg(all_of("items").alias("items"))
    return hit.join(listed, "ids").select("doc_id", "text_hash", "n_hit", "items")


def decontaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark; all columns stay."""
    dirty = contamination(docs, benchmark, size).select(F.col("doc_id").alias("dirty_id"), F.col("text_hash").alias("dirty_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = (F.col("text_hash") == F.col("dirty_hash")) & F.col("row.doc_id").eqNullSafe(F.col("dirty_id"))
    return rows.join(dirty, same, "left_anti").select("row.*")

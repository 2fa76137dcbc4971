"""Phrases whose words belong together, mined with dynamic itemset counting.

The corpus is dealt into shards that are scanned in a circle. Single words are counted from the first
shard on. As soon as both parts of a longer phrase (all words but the last, all but the first) have
reached the threshold, the phrase is counted as well, from the next shard on, beside the shorter ones.
A phrase is counted until it reaches the threshold, for one full circle at most. Scanning ends when no
phrase is left to count; that takes little more than one circle when frequent words show early, and one
circle for each phrase length at most.

Most phrases are rare, so the scans count 64-bit hashes, packed into one row for each part of the hash
range, and spell no phrase out. Which phrases have reached the threshold, and from which scan on, is told
to the tasks by tables of ``SLOTS`` bytes, indexed by hash. A last pass over the texts spells out and counts
the phrases that the tables name. Phrases that share hashes or slots can only be named without need. That
costs time and no correctness, so the tables need no more room as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.iterative import Rounds, shuffles_removed
from ..session import fresh_dir, remove_folder
from .byte_words import classes, numbered, slices

SHARDS = 3
SLOTS = 1 << 23  # a power of two
NEVER = 255
PART = 1 << 19  # words of the corpus for each part of the hash range, about
AT_ONCE = 1 << 21  # words whose phrases are hashed at once
SPACE, STOP = 1, 2
CLASSES = classes(" \t", ".,;:!?\n\x0b\x0c\r").tobytes()
LOWER = bytes(range(256)).lower()
#: A phrase's key is its hash, with the scan that counts it first in the lowest bits and a mark of the longest phrases above.
SCAN, LONGEST = np.uint64(255), np.uint64(256)
HASH = ~(SCAN | LONGEST)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase and one more word, from their hashes."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + right
    both = (both ^ both >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ both >> np.uint64(32)


def hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def passed(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each of the sorted ``starts``, how many of the fewer sorted ``marks`` lie at or before it."""
    return np.cumsum(np.bincount(np.searchsorted(starts, marks), minlength=len(starts) + 1))[: len(starts)]


def slots_of(hashed: np.ndarray, slots: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A phrase's two slots; both lie in the run of slots that its part of the hash range has."""
    first = (hashed >> np.uint64(65 - slots.bit_length())).astype(np.int64) if slots > 1 else np.zeros(len(hashed), np.int64)
    inside = slots // parts - 1
    return first, first & ~inside | (hashed >> np.uint64(9)).astype(np.int64) & inside


def scan_from(reached: np.ndarray, hashed: np.ndarray, parts: int) -> np.ndarray:
    """From which scan on phrases count as frequent: the later of their two entries in the table."""
    first, second = slots_of(hashed, len(reached), parts)
    return np.maximum(reached[first], reached[second])


class Words:
    """The words of a run of texts: their numbers, languages, pieces of text and hashes."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray):
        raw = data.tobytes()
        kind = np.frombuffer(raw.translate(CLASSES), np.uint8)
        inside = kind == 0
        begins = inside & np.concatenate([[True], ~inside[:-1]])[: len(inside)]
        first = np.concatenate([[0], ends[:-1]])
        first = first[first < ends]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        self.text = passed(ends, starts)
        self.piece = passed(np.flatnonzero(kind == STOP), starts) + self.text
        self.numbers, self.words = numbered(np.frombuffer(raw.translate(LOWER), np.uint8), inside, starts)
        langs = rows["lang"].dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().astype(np.int64)[self.text]
        both = joined(hashes([v.encode() for v in self.langs.to_pylist()])[self.lang], hashes(self.words.to_pylist())[self.numbers])
        self.hashes = (both >> np.uint64(32)).astype(np.uint32) | np.uint32(1)  # 0 stands between pieces


def hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each shard's words, with 0 after each piece of text."""
    for batch in batches:
        for rows, data, ends in slices(batch, "text"):
            found = Words(rows, data, ends)
            shard = rows["shard"].to_numpy()[found.text]
            for number in np.unique(shard):
                mine = np.flatnonzero(shard == number)
                piece = found.piece[mine]
                after = np.flatnonzero(np.concatenate([piece[1:] != piece[:-1], [True]])) + 1
                packed = np.insert(found.hashes[mine], after, 0)
                yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int32()), "n": pa.array([len(mine)], pa.int64()), "words": [packed.tobytes()]})


def phrases_by_length(words: np.ndarray, longest: int, reached: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length and place: the phrase's hash, from which scan on it is counted, and from which on it is frequent.

    ``reached`` has a table for the longest phrases and one for all others.
    """
    single = joined(np.zeros(len(words), np.uint64), words.astype(np.uint64))
    hashed, start = single, np.where(words == 0, NEVER, 0).astype(np.uint8)
    for length in range(1, min(longest, len(words)) + 1):
        if length > 1:
            start = np.maximum(ready[:-1], ready[1:])
            hashed = joined(hashed[:-1], single[length - 1 :])
        ready = np.maximum(scan_from(reached[int(length == longest)], hashed, parts), start)
        yield length, hashed, start, ready


def waiting(words: np.ndarray, longest: int, threshold: int, scan: int, shards: int, reached: np.ndarray, parts: int) -> np.ndarray:
    """The sorted keys of the phrases to count in this scan, each as often as it occurs, but ``threshold`` times at most."""
    found = []
    for length, hashed, start, ready in phrases_by_length(words, longest, reached, parts):
        at = np.flatnonzero((start <= scan) & (start > scan - shards) & (ready == NEVER))
        found.append(hashed[at] & HASH | start[at] | (LONGEST if length == longest else np.uint64(0)))
    keys = np.sort(np.concatenate(found))
    return keys[np.concatenate([np.ones(min(threshold, len(keys)), bool), keys[threshold:] != keys[:-threshold]])]


def dealt(keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sorted keys in one row for each part of the hash range."""
    bounds = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())) if parts > 1 else []
    shares = np.split(keys, bounds)
    held = [i for i, share in enumerate(shares) if len(share)]
    return pa.RecordBatch.from_pydict({"part": pa.array(held, pa.int32()), "keys": pa.array([shares[i].tobytes() for i in held], pa.binary())})


def settled(keys: np.ndarray, part: int, threshold: int, scan: int, shards: int, slots: int, parts: int) -> tuple[np.ndarray, list[bytes]]:
    """The keys that later scans go on counting, and the slots of phrases that reached the threshold, as two bitmaps."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times, each = np.diff(np.append(first, len(keys))), keys[first]
    going_on = (times < threshold) & ((each & SCAN).astype(np.int64) + shards > scan + 1)
    bitmaps = []
    for mark in (np.uint64(0), LONGEST):
        bits = np.zeros(slots // parts, bool)
        for slot in slots_of(each[(times >= threshold) & (each & LONGEST == mark)], slots, parts):
            bits[slot - part * len(bits)] = True
        bitmaps.append(np.packbits(bits).tobytes() if bits.any() else None)
    return keys[np.repeat(going_on, times)], bitmaps


def spelled(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray, longest: int, reached: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """The phrases that the tables name, each once for a language, and each language's number of words as a phrase of none."""
    found = Words(rows, data, ends)
    words, numbers, lang = found.words, found.numbers, found.lang

    def batch(lang: np.ndarray, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        columns = [found.langs.take(pa.array(lang)), phrase.cast(pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    n = np.bincount(lang, minlength=len(found.langs))
    yield batch(np.arange(len(n)), pa.array([b""] * len(n), pa.binary()), n)
    for length, _, _, ready in phrases_by_length(found.hashes, longest, reached, parts):
        at = np.flatnonzero((ready != NEVER) & (found.piece[: len(ready)] == found.piece[length - 1 :]))
        if len(at):
            same = numbers[at] + lang[at] * len(words)  # equal words of two languages differ
            for step in range(1, length):
                same = pa.array(same).dictionary_encode().indices.to_numpy() * np.int64(len(words)) + numbers[at + step]
            same = pa.array(same).dictionary_encode().indices.to_numpy()
            shown = np.zeros(same.max() + 1, np.int64)
            shown[same[::-1]] = at[::-1]
            spelt = [words.take(pa.array(numbers[shown + step])) for step in range(length)]
            yield batch(lang[shown], pc.binary_join_element_wise(*spelt, pa.scalar(b" ", pa.large_binary())), np.bincount(same))


def frequent_phrases(corpus: DataFrame, store: Rounds, longest: int, threshold: int, shards: int, slots: int, parts: int) -> np.ndarray:
    """Tables of the phrases that occur ``threshold`` times: one of the longest, after one of all others.

    ``corpus`` has the hashed ``words`` of each ``shard``.
    """
    spark = corpus.sparkSession
    reached, counts, scan, latest = np.full((2, slots), NEVER, np.uint8), None, 0, 0
    while scan < latest + shards:
        told = spark.sparkContext.broadcast(reached)

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, told: Broadcast = told) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for words in (np.frombuffer(w.as_buffer(), np.uint32) for batch in batches for w in batch["words"]):
                if size and size + len(words) > AT_ONCE:
                    yield dealt(waiting(np.concatenate(held), longest, threshold, scan, shards, told.value, parts), parts)
                    held, size = [], 0
                held.append(words)
                size += len(words)
            if held:
                yield dealt(waiting(np.concatenate(held), longest, threshold, scan, shards, told.value, parts), parts)

        def settle(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            part = key[0].as_py()
            keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in group["keys"]])
            left, (some, long) = settled(keys, part, threshold, scan, shards, slots, parts)
            return pa.table({"part": pa.array([part], pa.int32()), "keys": pa.array([left.tobytes()], pa.binary()),
                             "some": pa.array([some], pa.binary()), "long": pa.array([long], pa.binary())})

        found = corpus.where(F.col("shard") == scan % shards).select("words").mapInArrow(count, "part int, keys binary")
        open_keys = found if counts is None else found.unionByName(counts.where(F.length("keys") > 0).select("part", "keys"))
        previous = counts
        with shuffles_removed(spark):
            counts = store.keep(open_keys.groupBy("part").applyInArrow(settle, "part int, keys binary, some binary, long binary"))
        told.destroy()
        if previous is not None:
            store.release(previous)
        scan += 1
        # The bitmaps of all parts take up to SLOTS / 4 bytes together, however many phrases fill them.
        for row in counts.where("some is not null or long is not null").select("part", "some", "long").toLocalIterator():
            for longest_ones, bits in enumerate((row["some"], row["long"])):
                if bits is not None:
                    run = reached[longest_ones, row["part"] * (slots // parts) :][: slots // parts]
                    new = (np.unpackbits(np.frombuffer(bits, np.uint8), count=len(run)) == 1) & (run == NEVER)
                    run[new] = scan
                    if new.any() and not longest_ones:
                        latest = scan
    store.release(counts)
    return reached


def phrase_counts(docs: DataFrame, longest: int = 4, threshold: int = 30, shards: int = SHARDS) -> DataFrame:
    """``(lang, phrase, words, n)``: every phrase of up to ``longest`` words that occurs ``threshold`` times in a language.

    A phrase of no words counts all words of its language. ``docs`` has ``text`` and ``lang``; null is
    an empty text and the language ``und``. Letters A to Z count as lower case; phrases don't reach
    across ``. , ; : ! ?`` or line ends. Other columns are left aside, and repeated rows count each time.
    """
    spark = docs.sparkSession
    folder, store = fresh_dir(spark, "phrase-shards"), Rounds(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    # Rows are dealt one by one, so each shard is like the whole, however many copies a text has.
    shard = (F.monotonically_increasing_id() % shards).cast("int").alias("shard")
    texts.select("*", shard).mapInArrow(hashed_words, "shard int, n long, words binary").write.partitionBy("shard").parquet(folder)
    corpus = spark.read.schema("n long, words binary, shard int").parquet(folder)
    size = corpus.agg(F.sum("n")).first()[0] or 0
    parts = min(SLOTS, max(16, 1 << (size // PART).bit_length()))
    reached = frequent_phrases(corpus, store, longest, threshold, shards, SLOTS, parts)
    remove_folder(spark, folder)
    told = spark.sparkContext.broadcast(reached)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, "text"):
                yield from spelled(rows, data, ends, longest, told.value, parts)

    total = texts.mapInArrow(spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    with shuffles_removed(spark):
        counts = store.keep(total.where((F.col("phrase") == "") | (F.col("n") >= threshold)))
    told.destroy()
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counts.select("lang", "phrase", words.alias("words"), "n")


def collocations(docs: DataFrame, longest: int = 4, threshold: int = 30, most: int = 2000, covered_percent: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``most`` phrases whose words hang together best.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they hang together least, and
    ``n`` all words of the language. The score is Dice's coefficient of the two parts in millionths,
    rounded down. A phrase goes if a longer one holds it and has ``covered_percent`` of its occurrences.
    Ties go to the more frequent phrase, then to the first by UTF-8 bytes. See ``phrase_counts`` for what
    counts as a phrase; an empty table gives no rows.
    """
    counts = phrase_counts(docs, longest, threshold)
    known = counts.where("words > 0")
    whole = lambda name: F.col(name).cast("decimal(20,0)")
    run = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    phrases = known.where("words > 1").withColumnRenamed("n", "a").withColumn("parts", F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "a", "cut", run(F.lit(1), F.col("cut")).alias("left"), run(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")
    )
    part = lambda side, n: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    rated = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumns({"twice": whole("a") * 2_000_000, "both": whole("l") + whole("r")})
    scored = rated.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("twice div both").alias("score"), "cut", "l", "r")).alias("worst"))
    inner = phrases.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    covered = inner.groupBy("lang", run(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (whole("longer") * 100 < whole("a") * covered_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    words = counts.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")

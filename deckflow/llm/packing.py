"""Packing documents into fixed-length training sequences, best fit decreasing.

Each document becomes token ids and an end mark. Only documents longer than a sequence are cut. The
pieces are then packed longest first, each into the open sequence where it leaves the least room.

Pieces of one length are alike, so the plan is made from the number of pieces of each length: at most
one number for each possible length, however many documents there are. Sequences with equal room stay
together in runs, and a segment tree over the room left finds the tightest open run. Every piece then
takes its place in the plan by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.iterative import Rounds
from .byte_words import classes, numbered, slices

SPACE, LETTER, STOP = 1, 2, 3
CLASSES = classes(" \t\n\r", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:!?")
PIECE_TYPE = "doc_id {}, piece int, start long, length long, ids binary"
RANKS = 1 << 44  # more than the pieces of one length


def word_coder(tokenizer: Tokenizer) -> Callable[[bytes], np.ndarray]:
    """Token ids of one word. Plain English letters skip the steps that wouldn't change them."""

    def ids(word: bytes) -> np.ndarray:
        text = word.decode()
        if text.isascii() and text.isalpha():
            found = [token.id for token in tokenizer.model.tokenize(text.lower())]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4")

    return ids


def token_ids(data: np.ndarray, ends: np.ndarray, coder: Callable[[bytes], np.ndarray], end_mark: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in ``data``, an end mark after each, and where each text ends in them.

    Texts are cut at white space, and before the stop that follows a letter. Each distinct word is
    coded once.
    """
    kind = CLASSES[data]
    inside = kind != SPACE
    before = np.concatenate([[SPACE], kind[:-1]])[: len(kind)]
    begins = inside & ((before == SPACE) | ((before == LETTER) & (kind == STOP)))
    first = np.concatenate([[0], ends[:-1]])
    first = first[first < ends]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    numbers, words = numbered(data, inside, starts)
    coded = [coder(w) for w in words.to_pylist()] + [np.array([end_mark], "<u4")]
    numbers = np.insert(numbers, text_ends := np.searchsorted(starts, ends), len(coded) - 1)
    sizes = np.array([len(c) for c in coded])
    places = np.cumsum(sizes) - sizes
    counts = sizes[numbers]
    written = np.cumsum(counts)
    ids = np.concatenate(coded)[np.repeat(places[numbers] - written + counts, counts) + np.arange(written[-1] if len(written) else 0)]
    return ids, written[text_ends + np.arange(len(ends))]


def pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_mark: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the token ids of every document, cut only where they exceed ``size``.

    ``tokenizer`` is the JSON text of a tokenizer of the ``tokenizers`` library that cuts words at white
    space, drops it and ignores case. ``ids`` holds little-endian 32-bit numbers. A null or empty text
    is an end mark alone. Columns other than ``doc_id`` and ``text`` are left aside.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Cache(word_coder(Tokenizer.from_str(tokenizer)))
        for batch in batches:
            for rows, data, ends in slices(batch, "text"):
                ids, ends = token_ids(data, ends, coder, end_mark)
                begins = np.concatenate([[0], ends[:-1]])
                count = -(-(ends - begins) // size)
                doc = np.repeat(np.arange(len(ends)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * size
                length = np.minimum(size, (ends - begins)[doc] - start)
                places = np.concatenate([[0], np.cumsum(length * 4)])
                held = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(places), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECE_TYPE.format(id_type))


class Cache(dict):
    """Remembers what a function returned, for a bounded number of arguments."""

    def __init__(self, function: Callable, most: int = 1 << 20):
        self.function, self.most = function, most

    def __call__(self, key):
        return self[key]

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Room:
    """A segment tree over the room left in open sequences, holding whether any has that much."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)

    def put(self, room: int, there: bool) -> None:
        node = room + self.leaves
        self.any[node] = there
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length``, or None."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # right children have nothing further right below their parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass
class Plan:
    """Where pieces go. Entry i holds pieces of length ``length[i]`` from rank ``rank[i]`` on, ``each[i]`` to a
    sequence, from sequence ``sequence[i]`` and position ``offset[i]`` on."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of pieces, given by length and rank."""
        entry = np.searchsorted(self.length * RANKS + self.rank, length * RANKS + rank, "right") - 1
        place = rank - self.rank[entry]
        return self.sequence[entry] + place // self.each[entry], self.offset[entry] + place % self.each[entry] * length


def best_fit(counts: dict[int, int], size: int) -> Plan:
    """Packs ``counts[length]`` pieces of every length, longest first, into sequences of ``size``."""
    room, runs, used, entries = Room(size), {}, 0, []

    def open_run(left: int, first: int, count: int) -> None:
        if count:
            runs.setdefault(left, []).append((first, count))
            room.put(left, True)

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            left = room.tightest(length)
            if left is None:
                opened = -(-todo // (size // length))
                open_run(size, used, opened)
                used += opened
                continue
            first, count = runs[left].pop()
            if not runs[left]:
                room.put(left, False)
            # The first piece makes its sequence the tightest one, so the next pieces follow it there.
            each = left // length
            full = min(count, todo // each)
            part = todo % each if full < count else 0
            entries.append((length, rank, each, first, size - left))
            open_run(left - each * length, first, full)
            if part:
                open_run(left - part * length, first + full, 1)
            open_run(left, first + full + bool(part), count - full - bool(part))
            rank, todo = rank + full * each + part, todo - full * each - part
    return Plan(*np.array(sorted(entries), np.int64).reshape(-1, 5).T)


def packed(cut: DataFrame, size: int = 2048) -> DataFrame:
    """The given pieces with ``sequence_id`` and ``offset``, the place of each in the packed sequences.

    ``cut`` has ``length``, from 1 to ``size``; its other columns stay. Sequences have no gaps, and an
    empty table needs none.
    """
    rows = Rounds(cut.sparkSession, "pieces").keep(cut.withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))  # the task that wrote the row
    counts = rows.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()
    plan = best_fit({r.length: r.n for r in totals}, size)
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1 + F.col("_before")

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = rows.join(counts.withColumn("_before", before).drop("_n"), ["length", "_part"]).withColumn("_rank", rank)
    return ranked.withColumn("_place", placed("length", "_rank")).select(*cut.columns, "_place.sequence_id", "_place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the packed sequences themselves, from pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda all, part: F.concat(all, part["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))

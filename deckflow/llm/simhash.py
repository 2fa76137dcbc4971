"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``radius`` bits have a common variant that differs from
either in at most half as many. So every fingerprint emits all variants within half the radius,
and fingerprints that emit the same variant are linked; any two of them are within the radius,
so a star in place of all pairs loses no link.

A 64-bit fingerprint has 2,081 variants within two bits, too many to shuffle one by one. They are
dealt out by their leading bits: a fingerprint goes once to each region that holds some of its
variants, with the number of bits it may still change, and the task of the region makes the
variants there, in steps. After each step only those that share their bits so far with another
fingerprint's go on. Copies are folded into one fingerprint beforehand, and each region returns one
row at most for each fingerprint it got.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..operators.iterative import Rounds

SEED = 42
REGION_ROWS = 1 << 15  # fingerprints that a region should get at most, copies folded
STEP_BITS = 22
STEP_ROWS = 1 << 22  # variants that a task makes at once
SHINGLES_AT_ONCE = 1 << 18


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    Words are lower-cased in A-Z and parted by ASCII white space. A bit is 1 if more than half
    of the shingles' XXH64 values have it; fewer than ``words`` words make one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line, ends = b" ".join(parts), np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for done in range(0, n, SHINGLES_AT_ONCE):
        size = min(SHINGLES_AT_ONCE, n - done)
        hashes = np.fromiter((digest(line[a:b], SEED) for (a, b), _ in zip(spans, range(size))), ">u8", size)
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(size, 64).sum(0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > n).view(">i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash of whole texts over shingles of ``words`` words."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(text)


def masks(bits: int, most: int) -> list[np.ndarray]:
    """By number of set bits from 0 to ``most``, all masks of ``bits`` bits."""
    return [np.array([sum(1 << p for p in c) for c in combinations(range(bits), k)], np.uint64) for k in range(min(most, bits) + 1)]


def variants(values: np.ndarray, budget: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every change of up to ``budget`` of the low ``bits`` bits: the value, the row, the budget left."""
    out = []
    for k, changes in enumerate(masks(bits, int(budget.max(initial=0)))):
        rows = np.flatnonzero(budget >= k)
        out.append(((values[rows, None] ^ changes).ravel(), np.repeat(rows, len(changes)), np.repeat(budget[rows] - k, len(changes))))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal sorted keys start."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def linked(prints: np.ndarray, rows: np.ndarray, budget: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pairs of rows (first of a run, other) whose variants in the low ``bits`` bits meet."""
    if len(np.unique(rows)) < 2:
        return []
    count = np.array([sum(map(len, masks(min(bits, STEP_BITS), b))) for b in range(int(budget.max()) + 1)])
    if count[budget].sum() > STEP_ROWS and bits > 1:  # halve the region by its next bit
        found, bit = [], prints[rows] >> np.uint64(bits - 1) & np.uint64(1)
        for side in (0, 1):
            left = budget - (bit != side)
            found += linked(prints, rows[left >= 0], left[left >= 0], bits - 1)
        return found
    step = min(bits, STEP_BITS)
    low = prints[rows] >> np.uint64(bits - step) & np.uint64((1 << step) - 1)
    values, made, left = variants(low, budget, step)
    order = np.argsort(values, kind="stable")
    values, made, left = values[order], made[order], left[order]
    starts = runs(values)
    sizes = np.diff(np.append(starts, len(values)))
    if step == bits:
        return [np.stack([np.repeat(rows[made[starts]], sizes), rows[made]])]
    shared = np.repeat(sizes > 1, sizes)
    values, made, left = values[shared], rows[made[shared]], left[shared]
    return meeting(prints, values, made, left, bits - step)


def meeting(prints: np.ndarray, node: np.ndarray, rows: np.ndarray, budget: np.ndarray, bits: int) -> list[np.ndarray]:
    """As ``linked``, for rows that lie sorted by the node that their variants have reached."""
    found, starts = [], runs(node)
    if not len(starts):
        return found
    count = np.array([sum(map(len, masks(bits, b))) for b in range(int(budget.max()) + 1)])
    work = np.add.reduceat(count[budget], starts)
    ends, part = np.append(starts[1:], len(node)), np.cumsum(work) // STEP_ROWS
    for first, last in zip(runs(part), np.append(runs(part)[1:], len(part)) - 1, strict=True):
        a, b = starts[first], ends[last]
        if first == last and work[first] > STEP_ROWS:
            found += linked(prints, rows[a:b], budget[a:b], bits)
            continue
        low = prints[rows[a:b]] & np.uint64((1 << bits) - 1)
        values, made, _ = variants(low, budget[a:b], bits)
        order = np.lexsort((values, node[a:b][made]))
        values, made = values[order], made[order]
        nodes = node[a:b][made]
        new = np.concatenate([[True], (values[1:] != values[:-1]) | (nodes[1:] != nodes[:-1])])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        pairs = np.stack([rows[a:b][made[head]], rows[a:b][made]])
        found.append(np.unique(pairs[:, pairs[0] != pairs[1]], axis=1))
    return found


def smallest_linked(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest row reachable over ``pairs``."""
    label = np.arange(n)
    while True:
        a, b = label[pairs[0]], label[pairs[1]]
        if (a == b).all():
            return label
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while (label[label] != label).any():
            label = label[label]


def region_links(radius: int, region_bits: int):
    def links(region: pd.DataFrame) -> pd.DataFrame:
        prints, budget = region["print"].to_numpy().view(np.uint64), region["budget"].to_numpy()
        found = linked(prints, np.arange(len(prints)), budget, 64 - region_bits)
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        near = np.bitwise_count(prints[pairs[0]] ^ prints[pairs[1]]) <= radius
        label = smallest_linked(len(prints), pairs[:, near])
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"hub": prints[label[moved]].view(np.int64), "print": prints[moved].view(np.int64)})

    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``(hub, print)``: links that connect exactly the fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints in column ``print``; ``radius`` is even. Every chain of
    fingerprints within the radius is also a chain of these links, and the reverse.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    half, n, bits = radius // 2, prints.count(), 10
    copies = lambda b: sum(map(len, masks(b, half)))
    while n * copies(bits) >> bits > REGION_ROWS and bits < 40:
        bits += 1
    places = F.array(*[F.struct(F.lit(int(m)).alias("mask"), F.lit(half - k).alias("budget")) for k, ms in enumerate(masks(bits, half)) for m in ms])
    dealt = prints.select("print", F.explode(places).alias("to")).select(
        "print", F.shiftrightunsigned("print", 64 - bits).bitwiseXOR(F.col("to.mask")).alias("region"), "to.budget"
    )
    return dealt.groupBy("region").applyInPandas(region_links(radius, bits), "hub long, print long")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, text_hash, print, label, component_id)``: each document's fingerprint and group.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; a group is all that
    links reach, named by its smallest ``doc_id`` and labelled by one fingerprint. ``docs`` has
    ``doc_id`` and ``text``; null and empty texts have fingerprint 0. Ids may repeat or be null; a
    group without ids is named null.
    """
    kept = Rounds(docs.sparkSession, "simhash")
    marked = kept.keep(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), words).alias("print")))
    prints = kept.keep(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    links = kept.keep(near_links(prints.select("print"), radius))
    ends = links.select("hub", "print").union(links.select("hub", F.col("hub").alias("print")))
    groups = components(ends, ends.select("print"), "hub", "print")
    grouped = prints.join(groups, "print", "left").select("print", "first_id", F.coalesce("label", "print").alias("label"))
    names = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = kept.keep(grouped.join(names, "label").select("print", "label", "component_id"))
    return marked.join(named, "print").select("doc_id", "text_hash", "print", "label", "component_id")


def one_of_each(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns stay. Of rows that are equal in id and text, any one stays.
    """
    groups = near_duplicates(docs, words, radius)
    copies = groups.groupBy("label", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "copies"))
    chosen = Rounds(docs.sparkSession, "simhash-kept").keep(copies.groupBy("label").agg(first.alias("kept")).select("kept.*"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("row_hash"))
    met = rows.join(chosen, (F.col("row_hash") == F.col("text_hash")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    single = met.where("copies = 1").select("row")
    repeated = met.where("copies > 1").groupBy("doc_id", "text_hash").agg(F.any_value("row").alias("row")).select("row")
    return single.union(repeated).select("row.*")

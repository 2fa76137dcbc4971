"""Language identification with a byte convolutional network.

A text's UTF-8 bytes are cut into fixed-length windows, the last one padded with zeros. Each byte
becomes a small vector; filters two, three and four bytes wide slide over a window; the largest
answer of each filter goes through a softmax layer. A text's language is the one with the highest
mean probability over all its windows, weighted by their length.

The network is trained in numpy on a bounded sample: ``SAMPLE`` distinct texts of each language at most, and
``PIECES`` windows spread over each of them. Prediction covers whole texts, a block of windows at a
time, so its memory does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import distinct_texts

WINDOW = 256
BYTE_VECTOR = 8
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
WINDOWS_AT_ONCE = 64
SAMPLE = 800  # texts of each language that the network is trained on, at most
LANGUAGES = 1000  # languages that it learns unless told otherwise, the most frequent first
PIECES = 4
EPOCHS = 12
BATCH = 64
UNDETERMINED = "und"


def windows(data: bytes) -> np.ndarray:
    """All windows of a text's UTF-8 bytes, one to a row, padded with zeros."""
    out = np.zeros((-(-len(data) // WINDOW), WINDOW), np.uint8)
    out.reshape(-1)[: len(data)] = np.frombuffer(data, np.uint8)
    return out


@dataclass
class ByteNetwork:
    """The network's weights. ``filters`` holds all widths, the narrow ones filled up with zeros."""

    languages: list[str]
    vectors: np.ndarray  # byte -> vector
    filters: np.ndarray  # (widest * BYTE_VECTOR, number of filters)
    bias: np.ndarray
    out: np.ndarray  # (number of filters, languages)
    out_bias: np.ndarray

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window the filters' largest answers, where they are, and what the filters saw."""
        widest = max(WIDTHS)
        seen = np.pad(self.vectors[rows], ((0, 0), (0, widest - 1), (0, 0)))
        seen = np.lib.stride_tricks.sliding_window_view(seen.reshape(len(rows), -1), widest * BYTE_VECTOR, axis=1)[:, ::BYTE_VECTOR]
        answers = (seen.reshape(-1, widest * BYTE_VECTOR) @ self.filters).reshape(len(rows), WINDOW, -1)
        return answers.max(1) + self.bias, answers, seen

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return softmax(np.maximum(self.pooled(rows)[0], 0) @ self.out + self.out_bias)

    def text(self, data: bytes | None) -> tuple[str, float]:
        """The language of one whole text, given as UTF-8, and its mean probability."""
        rows = windows(data or b"")
        lengths = np.count_nonzero(rows, axis=1).astype(np.float64)
        total = np.zeros(len(self.languages))
        for start in range(0, len(rows), WINDOWS_AT_ONCE):
            part = slice(start, start + WINDOWS_AT_ONCE)
            total += lengths[part] @ self.probabilities(rows[part])
        best = int(total.argmax())
        return self.languages[best], float(np.clip(total[best] / max(lengths.sum(), 1), 0, 1))

    def predict(self, text: Column) -> Column:
        """``(lang, score)`` of whole texts; ``und`` and 0 for null and for texts without a letter."""

        @F.pandas_udf("lang string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.text(t) for t in texts], columns=["lang", "score"])

        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        return F.when(text.rlike(r"\p{L}"), predicted(text.cast("binary"))).otherwise(unknown)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def sample(docs: DataFrame, most: int, languages: int) -> pd.DataFrame:
    """``(lang, pieces)``: windows of up to ``most`` distinct texts of each language."""
    counts = docs.where("lang is not null and text is not null").groupBy("lang").count()
    frequent = counts.orderBy(F.desc("count"), "lang").limit(languages).select("lang")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [windows(t) for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "pieces": [w[np.unique(np.linspace(0, len(w) - 1, PIECES).astype(int))].tobytes() if len(w) else b"" for w in cut]})

    known = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"), "lang").join(F.broadcast(frequent), "lang")
    drawn = distinct_texts(known, most, "lang").mapInPandas(pieces, "lang string, pieces binary")
    return drawn.toPandas().sort_values(["lang", "pieces"], ignore_index=True)


def train(docs: DataFrame, most: int = SAMPLE, languages: int = LANGUAGES) -> ByteNetwork:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without either teach nothing.

    ``most`` bounds the distinct texts of each language, and ``languages`` the languages: the most
    frequent are learned. Together they bound the sample, which one process holds.
    """
    drawn = sample(docs, most, languages)
    languages = sorted(drawn["lang"].unique())
    rng = np.random.default_rng(0)
    n, widest = FILTERS * len(WIDTHS), max(WIDTHS)
    covers = np.concatenate([np.repeat([[p < w] for p in range(widest)], BYTE_VECTOR, 0).repeat(FILTERS, 1) for w in WIDTHS], 1)
    normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    net = ByteNetwork(
        languages, normal(256, BYTE_VECTOR) * 0.5, normal(widest * BYTE_VECTOR, n) * 0.2 * covers, np.zeros(n, np.float32),
        normal(n, len(languages)) * 0.1, np.zeros(len(languages), np.float32),
    )
    rows = np.frombuffer(b"".join(drawn["pieces"]), np.uint8).reshape(-1, WINDOW)
    wanted = np.repeat(np.searchsorted(languages, drawn["lang"]) if languages else [], drawn["pieces"].map(len) // WINDOW).astype(int)
    parts = [net.vectors, net.filters, net.bias, net.out, net.out_bias]
    speed, size, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(EPOCHS if len(languages) else 0):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            batch = order[start : start + BATCH]
            slopes, step = gradients(net, rows[batch], wanted[batch], covers), step + 1
            for p, g, v, s in zip(parts, slopes, speed, size, strict=True):
                v += 0.1 * (g - v)
                s += 0.001 * (g * g - s)
                p -= 0.004 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def gradients(net: ByteNetwork, rows: np.ndarray, wanted: np.ndarray, covers: np.ndarray) -> list[np.ndarray]:
    """Slopes of the cross entropy. Only the bytes where a filter answered most strongly count."""
    pooled, answers, seen = net.pooled(rows)
    active = np.maximum(pooled, 0)
    miss = softmax(active @ net.out + net.out_bias)
    miss[np.arange(len(rows)), wanted] -= 1
    miss /= len(rows)
    back = (miss @ net.out.T) * (pooled > 0)
    at = answers.argmax(1)  # (windows, filters)
    strongest = seen[np.arange(len(rows))[:, None], at]  # (windows, filters, widest * BYTE_VECTOR)
    to_bytes = (back[:, :, None] * net.filters.T).reshape(len(rows), -1, max(WIDTHS), BYTE_VECTOR)
    padded = np.pad(rows, ((0, 0), (0, max(WIDTHS) - 1)))
    read = padded[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
    vectors = np.zeros_like(net.vectors)
    np.add.at(vectors, read, to_bytes)
    return [vectors, np.einsum("nf,nfk->kf", back, strongest) * covers, back.sum(0), active.T @ miss, miss.sum(0)]

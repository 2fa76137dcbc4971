"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes ratios.

Every text is cut into its character n-grams (bytes of the lower-cased text, with punctuation and
white space as one blank), hashed into buckets. For each bucket the labelled texts give a
log-count ratio: how much likelier a toxic text has it than a clean one. A logistic regression
over these ratios as feature values then learns how far to trust each. Buckets whose ratio may
well be chance are left out, so a score does not drift with a text's length.

The model is fitted on a bounded sample of labelled texts: ``SAMPLE`` of each label at most. Their
n-grams are counted and rated by executors; the driver gets one row for each useful bucket and, for
each sampled text, the useful buckets that it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.iterative import Rounds

SIZES = (4, 5, 6)
BUCKET_BITS = 20
SAMPLE = 6_000  # texts of each label that the model is fitted on, at most
FEATURES = 10_000  # buckets with the surest ratios that it keeps, at most
SUREST = 3.0  # standard errors that a kept ratio lies from zero, at least
SMOOTHING = 0.5
STEPS = 150
RIDGE = 1e-3
BYTES_AT_ONCE = 1 << 20

#: Lower-case letters, digits and all bytes above ASCII stay; everything else is a blank.
BLANKED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a whole text, repeats included, a piece at a time."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANKED).split()
    line = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8) if words else np.zeros(0, np.uint8)
    for start in range(0, len(line), BYTES_AT_ONCE):
        piece = line[start : start + BYTES_AT_ONCE + max(SIZES) - 1].astype(np.uint32)
        rolled = np.zeros(len(piece), np.uint32)
        for n in range(1, max(SIZES) + 1):
            if n > len(piece):
                break
            rolled = rolled[: len(piece) - n + 1] * np.uint32(16777619) + piece[n - 1 :]
            if n in SIZES:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(2654435769 + 2 * n)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


def present(text: str | None, useful: np.ndarray) -> np.ndarray:
    """The distinct buckets of a text that ``useful`` (true or false by bucket) marks."""
    found = [b[useful[b]] for b in ngrams(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class Toxicity:
    """A fitted model: by bucket the weight times the ratio, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """How likely a whole text is toxic, from 0 to 1; null counts as an empty text."""

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = np.zeros(1 << BUCKET_BITS, np.float32)
            table[self.buckets] = self.weights
            useful = table != 0
            for texts in batches:
                total = np.array([table[present(t, useful)].sum(dtype=np.float64) for t in texts])
                yield pd.Series(1 / (1 + np.exp(-np.clip(total + self.intercept, -50, 50))))

        return scored(text)


def sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``(text, toxic)``: documents with a 0 or 1 label, about ``most`` of each label at most.

    Which labels are drawn depends on a hash of their ``doc_id`` alone. An id with both labels is
    left out.
    """
    clean = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
    clean = clean.where("toxic = other").select(F.col("doc_id").alias("label_id"), "toxic")
    rates = {r.toxic: min(1.0, most / r["count"]) for r in clean.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("label_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = clean.where(" or ".join(f"toxic = {k}" for k in rates) or "false").where(
        place < F.when(F.col("toxic") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0))
    )
    bounded = F.broadcast(drawn.limit(3 * most))
    return docs.select("doc_id", "text").join(bounded, F.col("doc_id") == F.col("label_id")).select("text", "toxic").limit(3 * most)


def bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket, in how many clean and toxic texts of a task it occurs."""
    every = np.ones(1 << BUCKET_BITS, bool)
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[toxic][present(text, every)] += 1
    seen = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"bucket": seen, "clean": counts[0][seen], "toxic": counts[1][seen]})


def regression(texts: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty; entry i says that text ``texts[i]`` has feature ``columns[i]``."""
    weights, intercept, speed = np.ones(len(values)) * 0.1, -1.0, np.zeros(len(values) + 1)
    scale = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    size = np.zeros(len(values) + 1)
    for step in range(1, STEPS + 1):
        total = np.bincount(texts, (weights * values)[columns], len(toxic)) + intercept
        miss = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic) * scale
        slope = np.append(np.bincount(columns, miss[texts], len(values)) * values + RIDGE * weights / len(values), miss.sum())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        move = 0.03 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return weights, float(intercept)


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Toxicity:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks.

    Without labels of both kinds nothing can be learned, and every text scores 0.
    """
    labelled = Rounds(docs.sparkSession, "toxicity").keep(sample(docs, labels, most).repartition(16))
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Toxicity(np.zeros(0, np.int64), np.zeros(0), -50.0)
    by_bucket = labelled.mapInPandas(bucket_counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    seen = {k: F.col(k) + SMOOTHING for k in ("clean", "toxic")}
    ratio = F.log(seen["toxic"] / (totals[1] + 2 * SMOOTHING)) - F.log(seen["clean"] / (totals[0] + 2 * SMOOTHING))
    rated = by_bucket.select("bucket", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / seen["clean"] + 1 / seen["toxic"])).alias("sure"))
    best = rated.where(F.col("sure") >= SUREST).orderBy(F.desc("sure"), "bucket").limit(FEATURES).toPandas().sort_values("bucket")
    buckets, ratio = best["bucket"].to_numpy(), best["ratio"].to_numpy()
    useful = np.zeros(1 << BUCKET_BITS, bool)
    useful[buckets] = True

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "buckets": [present(t, useful).tobytes() for t in batch["text"]]})

    rows = labelled.mapInPandas(features, "toxic long, buckets binary").toPandas()
    lengths = rows["buckets"].map(len).to_numpy() // 4
    entries = np.frombuffer(b"".join(rows["buckets"]), np.uint32)
    weights, intercept = regression(np.repeat(np.arange(len(rows)), lengths), np.searchsorted(buckets, entries), ratio, rows["toxic"].to_numpy())
    return Toxicity(buckets, weights * ratio, intercept)

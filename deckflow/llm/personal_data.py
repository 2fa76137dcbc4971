"""Personal data in texts: strict patterns, and gradient-boosted trees over looser candidates.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form are always
found, by pattern and check digit. Loose generators then propose more spans, overlapping ones too:
numbers in other groupings, the parts of a run of digits that may be numbers standing side by side,
addresses written with ``(at)``. Boosted trees rate each by its format
and its surroundings, and a threshold for each kind decides which of them count. The thresholds are
calibrated on candidates that the trees have not seen, to keep ``PRECISION``.

The trees learn from the corpus itself. Strict matches of a bounded sample of documents are written
in other ways and put back between the words that they stood among, alone and next to another number;
the same numbers with a wrong check digit or without their grouping, parts of them, and the other
candidates of those documents, are the counterexamples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import distinct_texts

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 4_000  # documents with digits or @ that the trees learn from, at most about so many
ROWS = 60_000  # candidates that the driver gets, at most
PRECISION = 0.995
TREES, DEPTH, RATE = 60, 3, 0.2

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# No match can start inside a run of digits, so none is tried there.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

NUMBER = re.compile(r"(?<![0-9])(?:\+|\()?[0-9](?:[\x20()./-]{0,2}[0-9])+")
USUAL_CARD = re.compile(r"[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}")
COUNTRY = re.compile(r"\+[0-9]{1,3}[\x20.-]?$")
GROUP = re.compile(r"[+(]?[0-9]+")
AT = re.compile(r"@|[\[(]at[\])]", re.IGNORECASE)
DOT = r"(?:\x20?[\[(]dot[\])]\x20?|\.)"
ADDRESS = re.compile(rf"[A-Za-z0-9._%+-]+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+", re.IGNORECASE)
NEAR = 80  # characters around a sign that an address may fill


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    strict: bool


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(number: str) -> bool:
    twice = [2 * int(d) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (done := domain.end())
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Personal data in its usual form, by kind and place."""
    found = [Span("email", a, b, True) for a, b in emails(text)]
    if DIGIT.search(text):
        small = lambda m: all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m.group().split(".")))
        found += [Span("ip", *m.span(), True) for m in IP.finditer(text) if small(m)]
        found += [Span("card", *m.span(), True) for m in CARD.finditer(text) if 13 <= len(n := digits(m.group())) <= 19 and luhn(n)]
        found += [Span("phone", *m.span(), True) for m in PHONE.finditer(text) if 9 <= len(digits(m.group())) <= 15]
    return found


def numbers(text: str) -> Iterator[Span]:
    """Runs of whole groups of digits that have as many digits as a card or phone number."""
    for m in NUMBER.finditer(text):
        groups = [g.span() for g in GROUP.finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            size = 0
            for j in range(i, len(groups)):
                first, end = groups[j]
                size += end - first - (text[first] in "+(")
                if size > 19:
                    break
                whole = i == 0 and j == len(groups) - 1
                if 13 <= size and (whole or luhn(digits(text[start:end]))):
                    yield Span("card", start, end, False)
                if 9 <= size <= 15:
                    yield Span("phone", start, end, False)


def candidates(text: str) -> list[Span]:
    """Loose proposals; they may overlap each other and strict spans."""
    found = set(numbers(text)) if DIGIT.search(text) else set()
    for sign in AT.finditer(text):
        first = max(0, sign.start() - NEAR)
        for m in ADDRESS.finditer(text, first, sign.end() + NEAR):
            if m.start() <= sign.start() < m.end():
                found.add(Span("email", *m.span(), False))
    return sorted(found)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    body, before, after = text[span.start : span.end], text[max(0, span.start - 12) : span.start], text[span.end : span.end + 12]
    number = digits(body)
    groups = [len(g) for g in re.findall("[0-9]+", body)]
    return [
        KINDS.index(span.kind), len(number), len(groups), max(groups, default=0), groups[-1] if groups else 0,
        groups[0] if groups else 0, len(number) > 1 and luhn(number), body[0] == "+", body.count("("), body.count("."),
        body.count("-"), body.count("/"), before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in ('"', "=", "'", "_", "#"),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after), len(set(number)),
        min(groups, default=0), bool(COUNTRY.search(before)),
    ]


def is_usual(kind: str, body: str) -> bool:
    """Whether a candidate is written as cards and phone numbers usually are."""
    return body[0] == "+" if kind == "phone" else kind == "card" and bool(USUAL_CARD.fullmatch(body)) and luhn(digits(body))


def rewritten(span: Span, body: str) -> list[tuple[str, bool]]:
    """Other ways to write a strict match, and lookalikes that are no personal data."""
    if span.kind == "email":
        local, domain = body.split("@")
        return [(f"{local} (at) {domain}", True), (f"{local}[at]{domain.replace('.', '[dot]')}", True)]
    number = digits(body)
    if span.kind == "card":
        wrong = number[:-1] + str((int(number[-1]) + 5) % 10)
        return [(s.join(re.findall(".{1,4}", n)), n == number) for n in (number, wrong) for s in (".", "/")] + [(wrong, False)]
    if span.kind == "phone" and len(number) >= 10:
        area, middle, last = number[-10:-7], number[-7:-4], number[-4:]
        return [(f"({area}) {middle}-{last}", True), (f"{area}-{middle}-{last}", True), (f"{area}.{middle}.{last}", True), (number[-10:], False), (f"{area}.{middle}.{last[:3]}", False)]
    return []


def side_by_side(kind: str, body: str, card: str) -> list[tuple[str, str, str]]:
    """A number in its usual forms, with what may stand right before or after it: a card, an expiry date, an IP address.

    The number's digits choose a quarter of all pairs, so that these do not outnumber the other lessons.
    """
    number = digits(body)
    grouped = [s.join(re.findall(".{1,4}", number)) for s in " -"] if kind == "card" else [f"{number[-10:-7]}-{number[-7:-4]}-{number[-4:]}"]
    others = [card, f"{int(number[-2:]) % 12 + 1:02}/{number[-4:-2]}", ".".join(re.findall("..", number[-8:]))]
    others += grouped if kind == "card" else []
    pairs = [x for form in [body, *grouped] for other in others if other for x in ((other + " ", form, ""), ("", form, " " + other))]
    return pairs[int(number[-6:]) % 4 :: 4]


def tables(number: str) -> list[str]:
    """Rows of small numbers, which are no personal data though some of their parts pass the check digit."""
    many = (number[1:] + number[:1]) * 2
    return [" ".join(re.findall("....", many)), " ".join(x for three in re.findall("(..)(...)(.)", many) for x in three)]


def is_same(text: str, span: Span, body: str) -> bool:
    return text[span.start : span.end].lstrip("+(") == body.lstrip("+(")


def apart(text: str, spans: list[Span]) -> list[Span]:
    """Candidates that overlap none of ``spans``."""
    taken = bytearray(len(text))
    for s in spans:
        taken[s.start : s.end] = b"\1" * (s.end - s.start)
    return [c for c in candidates(text) if taken.find(1, c.start, c.end) < 0]


def lessons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rated candidates of a task's documents: features and whether they are personal data."""
    card = ""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            strict = strict_spans(text)
            # A number in its usual form that only its neighbours hide is no counterexample.
            rows += [(features(text, c), 0.0) for c in apart(text, strict) if not is_usual(c.kind, text[c.start : c.end])]
            for s in strict:
                before, after, old = text[max(0, s.start - 20) : s.start], text[s.end : s.end + 20], text[s.start : s.end]
                for body, real in rewritten(s, old):
                    new = before + body + after
                    near = [c for c in candidates(new) if c.start < len(before + body) and c.end > len(before)]
                    if s.kind == "email":
                        rows += [(features(new, c), float(real)) for c in near if c.kind == "email"]
                    else:
                        rows += [(features(new, c), float(real and c.kind == s.kind and is_same(new, c, body))) for c in near]
                if s.kind == "card":
                    for new in tables(digits(old)) if old[-1] in "05" else []:
                        rows += [(features(new, c), 0.0) for c in apart(new, strict_spans(new))]
                for left, body, right in side_by_side(s.kind, old, card) if s.kind in ("card", "phone") else []:
                    new = before + left + body + right + after
                    first, last = len(before), len(new) - len(after)
                    known = [(s.kind, body), ("card", left.strip()), ("card", right.strip())]
                    for c in apart(new, strict_spans(new)):
                        if c.start < last and c.end > first:
                            real = any(c.kind == kind and is_same(new, c, x) for kind, x in known)
                            rows.append((features(new, c), float(real)))
                card = old if s.kind == "card" else card
        yield pd.DataFrame(rows, columns=["features", "real"])


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth: each inner node's feature and cut, and the leaves."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def rate(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, real: np.ndarray) -> Trees:
    """Fit trees to the slopes of the log loss, one after another."""
    inner = 2**DEPTH - 1
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33), method="nearest")) for c in rows.T]
    bins = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)])
    out, total = [], np.zeros(len(rows))
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = real - chance, chance * (1 - chance)
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(rows), int)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f, c in enumerate(cuts):
                width = len(c) + 1
                place = (node - first) * width + bins[f]
                g, h = (np.bincount(place, w, count * width).reshape(count, width).cumsum(1) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                top = gain[:, : len(c)].argmax(1)
                better = np.flatnonzero(gain[np.arange(count), top] > best)
                best[better], feature[first + better], cut[first + better] = gain[better, top[better]], f, c[top[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaf = RATE * g / (h + 1)
        total += leaf[node - inner]
        out.append((feature, cut, leaf))
    return Trees(*(np.array(x) for x in zip(*out, strict=True)))


@dataclass(frozen=True)
class Finder:
    """Finds personal data. Without trees it finds the strict spans only."""

    trees: Trees | None
    thresholds: tuple[float, ...]

    def spans(self, text: str | None) -> list[Span]:
        """All spans of a whole text, by kind as listed in ``KINDS``, then by start."""
        text = text or ""
        found = strict_spans(text)
        loose = apart(text, found) if self.trees else []
        if loose:
            taken = bytearray(len(text))
            rates = self.trees.rate(np.array([features(text, c) for c in loose], float))
            for rate, c in sorted(zip(rates, loose, strict=True), key=lambda x: (-x[0], x[1].start - x[1].end, x[1])):
                if rate >= self.thresholds[KINDS.index(c.kind)] and taken.find(1, c.start, c.end) < 0:
                    found.append(c)
                    taken[c.start : c.end] = b"\1" * (c.end - c.start)
        return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))

    def find(self, text: Column) -> Column:
        """An array of ``(kind, start, end, strict)``; places count characters, the end is exclusive."""

        @F.pandas_udf("array<struct<kind: string, start: long, end: long, strict: boolean>>")
        def found(texts: pd.Series) -> pd.Series:
            return pd.Series([[s._asdict() for s in self.spans(t)] for t in texts], dtype=object)

        return found(text)

    def redact(self, text: Column) -> Column:
        """The text with each span replaced by its kind, like ``[EMAIL]``; null stays null."""

        @F.pandas_udf("string")
        def redacted(texts: pd.Series) -> pd.Series:
            return pd.Series([None if t is None else without(t, self.spans(t)) for t in texts], dtype=object)

        return redacted(text)


def without(text: str, spans: list[Span]) -> str:
    """Overlapping spans are replaced together, by the kind of the first."""
    parts, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            parts += [text[done : s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def learn(docs: DataFrame, most: int = SAMPLE) -> Finder:
    """Fit the trees on a sample of the distinct texts of ``docs``, and calibrate the thresholds."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    rated = distinct_texts(marked, most).mapInPandas(lessons, "features array<double>, real double").limit(ROWS).toPandas()
    if rated["real"].nunique() < 2:
        return Finder(None, ())
    rows, real = np.array(rated["features"].tolist(), float), rated["real"].to_numpy()
    order = np.random.default_rng(0).permutation(len(rows))
    seen, unseen = order[::2], order[1::2]
    trees = boost(rows[seen], real[seen])
    rates, kinds = trees.rate(rows[unseen]), rows[unseen, 0]
    return Finder(trees, tuple(threshold(rates[kinds == k], real[unseen][kinds == k]) for k in range(len(KINDS))))


def threshold(rates: np.ndarray, real: np.ndarray) -> float:
    """The lowest rate from which on at least ``PRECISION`` of the candidates are real; 2 if none is."""
    order = np.argsort(-rates, kind="stable")
    right = np.cumsum(real[order]) / np.arange(1, len(order) + 1)
    last = np.flatnonzero((right >= PRECISION) & (np.append(rates[order][1:], -1) < rates[order]))
    return max(0.5, float(rates[order][last[-1]])) if len(last) else 2.0

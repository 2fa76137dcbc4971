"""Phrase mining against counting every phrase, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from deckflow.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string"


def by_counting_all(rows, longest, threshold, most, percent):
    found, words_of = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            found.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= threshold}
    scored = {}
    for (lang, phrase), a in kept.items():
        inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        if not any(other == lang and len(longer) > len(phrase) and 100 * b >= percent * a and inside(longer) for (other, longer), b in kept.items()):
            cuts = [(found[lang, phrase[:k]], found[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {(lang, rank + 1, phrase.decode(), -a, l, r, words_of[lang], -score)
            for lang, all in scored.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(all)[:most])}


def test_phrases_are_those_that_counting_all_finds(spark, monkeypatch):
    rnd = random.Random(7)
    vocabulary = ["a", "B", "b", "New", "york", "city", "é", "É", "über", "x y", "-", "''", "日本", "to", "be"]
    fixed = ["New York City hall", "to be or not to be", "a a a a a", "late late phrase here"]

    def text():
        return "".join(rnd.choice(fixed if rnd.random() < 0.2 else vocabulary) + rnd.choice([" "] * 8 + ["  ", "\t", ".", ", ", "\n", " ! ", "\x0b"]) for _ in range(rnd.randint(0, 40)))

    rows = [(i, text(), rnd.choice(["en", "en", "en", "de", None, "und", ""]), "x") for i in range(300)]
    rows += [(1, "the same text again and again.", "en", "x")] * 150 + [(2, None, "en", "x"), (None, "", None, None), (3, "word", "one", ""), (4, " .\n", "none", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = by_counting_all(rows, 4, 6, 40, 80)
    assert len(want) > 60
    assert set(map(tuple, collocations.collocations(docs, 4, 6, 40, 80).collect())) == want
    monkeypatch.setattr(collocations, "SLOTS", 8)  # nearly every phrase seems frequent
    assert set(map(tuple, collocations.collocations(docs, 4, 6, 40, 80).collect())) == want


def test_longer_phrases_wait_for_their_parts(spark):
    rows = [(i, "common words stay. " + ("rare pair " if i % 10 == 0 else "") + f"only{i} once{i}", "en", "") for i in range(100)]
    counted = collocations.phrase_counts(spark.createDataFrame(rows, SCHEMA).repartition(2), threshold=10)
    assert {(r.phrase, r.n) for r in counted.collect()} == {("", 520), ("common", 100), ("words", 100), ("stay", 100), ("common words", 100), ("words stay", 100),
                                                            ("common words stay", 100), ("rare", 10), ("pair", 10), ("rare pair", 10)}


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_are_counted_in_one_row_for_each_part_of_the_hashes():
    words = np.arange(1, 5001, dtype=np.uint32)
    reached = np.zeros((2, 64), np.uint8)  # every phrase seems frequent,
    reached[1] = collocations.NEVER  # but the longest ones
    keys = collocations.waiting(words, 2, 30, 0, 3, reached, 16)
    rows = collocations.dealt(keys, 16)
    assert len(keys) == 4999 and rows.num_rows == 16
    assert np.array_equal(np.concatenate([np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]), keys)


def test_only_phrases_that_the_tables_name_are_spelled_out():
    text = b"one two three"
    row = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    none = np.full((2, 64), collocations.NEVER, np.uint8)
    found = lambda reached: [b.to_pylist() for b in collocations.spelled(row, np.frombuffer(text, np.uint8), np.array([len(text)]), 2, reached, 16)]
    assert found(none) == [[{"lang": "en", "phrase": "", "n": 3}]]
    assert sorted(r["phrase"] for rows in found(none * 0) for r in rows) == ["", "one", "one two", "three", "two", "two three"]

"""Packing against packing one piece at a time, and against coding whole texts, on small made-up rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from deckflow.llm import packing


@pytest.fixture(scope="module")
def coder():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def one_at_a_time(lengths, size):
    """Room left in each sequence after plain best fit decreasing."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(size - length)
    return sorted(room)


def test_the_plan_packs_as_one_piece_at_a_time_does():
    rnd = random.Random(4)
    for size in [1, 7, 64, 100, 2048]:
        for _ in range(30):
            lengths = [rnd.choice([rnd.randint(1, size), size, rnd.randint(1, max(1, size // 8)), max(1, size // 3)]) for _ in range(rnd.randint(0, 300))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            plan, held = packing.best_fit(counts, size), {}
            for length, count in counts.items():
                sequence, offset = plan.places(np.full(count, length), np.arange(count))
                for s, o in zip(sequence, offset):
                    held.setdefault(int(s), []).append((int(o), length))
            for parts in held.values():
                parts.sort()
                assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
            assert sorted(size - sum(n for _, n in parts) for parts in held.values()) == one_at_a_time(lengths, size)


ODD = ["", None, " ", "word", "The END. the end.", "don't stop... e.g. 3.14!?", "a b c\x0bd\x1ce", "ΑΣ. ΑΣ ẍ .̈ é Å Å", "a<|endoftext|>b <|ENDOFTEXT|>",
       "日本語 текст", "\x00\n\t\r\n", "x" * 3000, "one two three. " * 900]


def test_documents_come_back_whole_from_their_sequences(spark, coder):
    rnd = random.Random(6)
    texts = ODD + ["".join(rnd.choice("ab c.,'!é\n<|>̈Σ1") for _ in range(rnd.randint(0, 90))) for _ in range(300)] + ["same words here"] * 200
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, length string").repartition(5)
    cut = packing.pieces(docs, coder.to_str(), size=64)
    placed = packing.packed(cut, size=64)
    held = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(placed).collect()}
    found = {}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = held[r.sequence_id][r.offset : r.offset + r.length].tolist()
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == 64 * r.piece == len(found.get(r.doc_id, []))
        found[r.doc_id] = found.get(r.doc_id, []) + ids
    assert found == {i: coder.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert sum(map(len, held.values())) == sum(map(len, found.values())) and max(map(len, held.values())) == 64


def test_an_empty_table_needs_no_sequence(spark, coder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(packing.pieces(docs, coder.to_str())).count() == 0

"""Operators on documents against plain statements of their rules, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F

from deckflow.llm import decontamination, languages, licences, mixing, personal_data, simhash, toxicity

DOC = "doc_id long, text string, lang string, source string, row string"


def docs(spark, rows):
    """Rows of (doc_id, text, source); column ``row`` clashes with names that operators might use."""
    return spark.createDataFrame([(i, t, "en", s, "x") for i, t, s in rows], DOC)


def test_mix_meets_its_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(0, 40), rnd.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(600, None, "a"), (601, "", "d")]
    sizes = mixing.measured(docs(spark, rows)).cache()
    plan = {r.source: r for r in mixing.mix_plan(sizes, (5.0, 2.0, 1.0)).collect()}
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    weight, target, open_ = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True)), {}, set(size)
    while True:  # share by weight; cap at three times the size; share the excess again
        left = sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * size[s]}
        if not over:
            break
        target |= {s: 3 * size[s] for s in over}
        open_ -= over
    target |= share
    assert {s: round(r.target, 6) for s, r in plan.items()} == {s: round(t, 6) for s, t in target.items()}
    mixed = mixing.mix(docs(spark, rows), (5.0, 2.0, 1.0))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "row"]
    taken, times = Counter(), Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split()) if r.text else 0
        times[r.doc_id] += 1
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    assert max(times.values()) <= 3


def test_mix_of_nothing(spark):
    assert mixing.mix(docs(spark, []), (5.0, 2.0, 1.0)).collect() == []
    assert mixing.mix(docs(spark, [(1, None, None), (2, "", "a")]), (1.0,)).count() == 0


def plain_simhash(text, words):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark):
    rnd = random.Random(2)
    vocabulary = [f"W{i}É" for i in range(50)]
    texts = [None, "", " \t", "one", "Two words", "A\x0bB\x1cC d"]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.randint(150, 300))]
        texts.append(" ".join(base))
        for _ in range(4):
            changed = base.copy()
            changed[rnd.randrange(len(base))] = "new"
            texts.append(" ".join(changed))
    rows = [(1000 - i, t, None) for i, t in enumerate(texts)] + [(1000, None, None), (None, "alone here", None)]
    got = simhash.near_duplicates(docs(spark, rows)).collect()
    prints = {(i, t): plain_simhash(t, 4) for i, t, _ in rows}
    assert Counter((r.doc_id, r.print % 2**64) for r in got) == Counter((i, prints[i, t]) for i, t, _ in rows)
    group = {p: {p} for p in prints.values()}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    ids = defaultdict(list)
    for (i, _), p in prints.items():
        ids[id(group[p])] += [i] if i is not None else []
    assert all(r.component_id == min(ids[id(group[r.print % 2**64])], default=None) for r in got)
    kept = simhash.one_of_each(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "row"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(min(v, default=0) for v in ids.values())


def test_dense_clusters_are_linked_in_small_steps(monkeypatch):
    rnd = np.random.default_rng(3)
    center = int(rnd.integers(0, 2**63))
    near = {center} | {center ^ sum({1 << int(p) for p in rnd.integers(0, 64, rnd.integers(1, 8))}) for _ in range(400)}
    prints = np.array(sorted(near), np.uint64)
    close = np.stack(np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    for step in (1 << 22, 3000):
        monkeypatch.setattr(simhash, "STEP_ROWS", step)
        found = np.concatenate(simhash.linked(prints, np.arange(len(prints)), np.full(len(prints), 2), 64), axis=1)
        assert (simhash.smallest_linked(len(prints), found) == simhash.smallest_linked(len(prints), close)).all()


def plain_overlap(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    said, hit, met = words(text), set(), set()
    for item, body in items:
        asked = words(body)
        for k in range(max(1, len(asked) - 9) if asked else 0):
            window = asked[k : k + 10]
            for i in range(len(said) - len(window) + 1):
                if said[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    met |= {str(item)} if item is not None else set()
    return len(hit), sorted(met)


def test_items_that_share_a_window_cost_no_row_for_each_document(spark, monkeypatch):
    phrase, written = "one two three four five six seven eight nine ten", []
    keep = decontamination.Rounds.keep
    monkeypatch.setattr(decontamination.Rounds, "keep", lambda self, df: written.append(keep(self, df)) or written[-1])
    items = spark.createDataFrame([(i, f"{phrase} item{i}") for i in range(1000)], "item_id long, text string")
    found = decontamination.contamination(docs(spark, [(i, f"doc{i} {phrase}", "s") for i in range(100)]), items)
    assert {len(r["items"]) for r in found.collect()} == {1000} and max(df.count() for df in written) < 1200


def test_contamination_matches_a_scan_of_all_windows(spark, monkeypatch):
    rnd = random.Random(4)
    some = lambda n: " ".join(rnd.choice(["the", "The", "of", "É", "é", "rare", "x1", "a-b"]) for _ in range(n))
    items = [(i, some(rnd.randint(8, 25))) for i in range(6)] + [(7, "unique short"), (8, None), (9, "..."), (None, some(12))]
    rows = [(i, some(60) + " " + (items[i % 6][1] + "! ") * (i % 3) + some(20), "s") for i in range(25)]
    rows += [(30, None, "s"), (31, "", "s"), (32, "unique, SHORT", "s"), (None, "unique short", None), (3, rows[3][1], "s")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, t): plain_overlap(t, items) for i, t, _ in rows}
    for block in (decontamination.BLOCK, 20):
        monkeypatch.setattr(decontamination, "BLOCK", block)
        got = decontamination.contamination(docs(spark, rows), bench).collect()
        assert Counter((r.doc_id, r.n_hit, tuple(r["items"])) for r in got) == Counter((i, n, tuple(m)) for (i, _), (n, m) in want.items() if n)
    clean = decontamination.decontaminated(docs(spark, rows), bench)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, t, _ in rows if not want[i, t][0])
    assert decontamination.contamination(docs(spark, rows), bench.limit(0)).count() == 0


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark):
    # The insults are made up for the test.
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abdeilmnorst") for _ in range(5))
    rows = [(i, " ".join([word() for _ in range(40)] + ["zogfrump", "quixblat"][: i % 4 == 0 and 1 + i % 2]), "s") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, rows), labels)
    more = docs(spark, rows[400:] + [(700, None, "s"), (701, "", "s"), (702, "ab", "s")])
    scores = {r.doc_id: r.score for r in more.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((s >= 0.7) == (i % 4 == 0 and i < 700) for i, s in scores.items())
    assert scores[700] == scores[701]
    silent = toxicity.fit(docs(spark, rows[:5]), labels.limit(0))
    assert docs(spark, rows[:3]).select(silent.score(F.col("text")).alias("s")).where("s > 0.01").count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark):
    rnd = random.Random(6)
    letters = {"aa": "etaoin", "bb": "zxqvjk", "cc": "éàüöñß"}
    text = lambda lang: " ".join("".join(rnd.choice(letters[lang]) for _ in range(5)) for _ in range(rnd.randint(3, 150)))
    rows = [(i, text(lang), lang, "s", "x") for i, lang in enumerate(list(letters) * 60)]
    frame = spark.createDataFrame([*rows, (900, None, "aa", "s", "x"), (901, "12 3.", None, "s", "x"), (902, "", "bb", "s", "x")], DOC)
    network = languages.train(frame.where("doc_id < 120"))
    seen = {r.doc_id: (r.lang, r.found.lang, r.found.score) for r in frame.select("doc_id", "lang", network.predict(F.col("text")).alias("found")).collect()}
    assert np.mean([want == got for i, (want, got, _) in seen.items() if 120 <= i < 900]) > 0.95
    assert all(seen[i][1:] == ("und", 0.0) for i in (900, 901, 902))
    assert languages.train(frame.limit(0)).languages == []


def test_a_language_of_copies_is_learned(spark):
    rnd = random.Random(8)
    text = lambda letters: " ".join("".join(rnd.choice(letters) for _ in range(5)) for _ in range(30))
    copies, others = [text("etaoin") for _ in range(2)], [(text(letters), lang) for lang, letters in (("copied", "etaoin"), ("other", "zxqvjk")) for _ in range(60)]
    frame = spark.createDataFrame([(t, "copied") for t in copies], "text string, lang string").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(30_000)))).drop("n")
    drawn = languages.sample(frame.union(spark.createDataFrame(others, "text string, lang string")), 50, 9)
    assert drawn["lang"].value_counts().to_dict() == {"copied": 50, "other": 50}


def test_personal_data_matches_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        number = re.sub("[^0-9]", "", found)
        doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number)))
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 13 <= len(number) <= 19 and doubled % 10 == 0, "phone": 9 <= len(number) <= 15}[kind]

    rnd = random.Random(7)
    texts = ["".join(rnd.choice("0123456789012  -..@+()aé") for _ in range(rnd.randint(0, 50))) for _ in range(20_000)]
    for text in [*texts, "4705763782156072", "9" * 30_000, "a" * 30_000 + "@"]:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if right(k, m.group())] if len(text) < 1000 else []
        assert [tuple(s[:3]) for s in personal_data.strict_spans(text)] == want


def test_trees_add_other_spellings_of_personal_data(spark):
    # All numbers and addresses are made up for the test.
    rnd = random.Random(8)
    number = lambda: f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"
    rows = [(i, f"some words {number()} and user{i}@mail.example.com or {rnd.randint(10**9, 10**10)} there", "s") for i in range(300)]
    finder = personal_data.learn(docs(spark, rows))
    more = [(1, "call (212) 555-0199 now", "s"), (2, "plain words 1234", "s"), (3, None, "s"), (4, "", "s"), (5, "me@x.org", "s")]
    found = docs(spark, more).select("doc_id", finder.find(F.col("text")).alias("f"), finder.redact(F.col("text")).alias("t")).collect()
    assert {r.doc_id: r.t for r in found} == {1: "call [PHONE] now", 2: "plain words 1234", 3: None, 4: "", 5: "[EMAIL]"}
    assert {r.doc_id: [s.strict for s in r.f] for r in found} == {1: [False], 2: [], 3: [], 4: [], 5: [True]}
    assert personal_data.learn(docs(spark, [])).spans("me@x.org") == [("email", 0, 8, True)]


def test_personal_data_side_by_side_is_found(spark):
    # All numbers are made up for the test.
    rnd = random.Random(9)

    def card():
        number = "4" + "".join(rnd.choice("0123456789") for _ in range(14))
        return next(number + d for d in "0123456789" if personal_data.luhn(number + d))

    phone = lambda: f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"
    rows = [(i, f"they paid with {card()} and then wanted a call to {phone()} at last", "s") for i in range(400)]
    finder = personal_data.learn(docs(spark, rows))
    want = {
        "a 4111111111111111 5500000000000004 b": "a [CARD] [CARD] b",
        "a 4111 1111 1111 1111 12/27 b": "a [CARD] 12/27 b",
        "a +1 (826) 555-4081 190.137.223.204 b": "a [PHONE] [IP] b",
        "a 1990 1991 1992 1993 1994 1995 1996 1997 b": "a 1990 1991 1992 1993 1994 1995 1996 1997 b",
    }
    assert {t: personal_data.without(t, finder.spans(t)) for t in want} == want


def test_full_licence_texts_are_found(spark):
    mit, bsd = licences.TEXTS["MIT"], dict(licences.bsd_texts())
    texts = {
        "MIT": f"The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n{mit}\n",
        " MIT": f"Copyright Some Foundation and other contributors\n\n{mit}",
        "MIT ": f"MIT License\n\nCopyright Some.js contributors. All rights reserved.\nCopyright holders of other parts\n\n{mit}",
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + bsd["BSD-3-Clause"],
    }
    shared = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "BSD-3-Clause": "BSD"}
    rows = [*texts.items(), *((name, (shared / file).read_text()) for name, file in files.items() if (shared / file).exists())]
    found = licences.scan(docs(spark, [(i, text, "s") for i, (_, text) in enumerate(rows)])).where("line = 0").collect()
    assert {r.doc_id: r.licence for r in found} == {i: name.strip() for i, (name, _) in enumerate(rows)}


def test_licences_are_found_in_any_layout(spark):
    mit = licences.TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", "\n  # "), "s"),
        (2, "First line.\r\nlicensed under the  APACHE Licence, version 2.0\r\nmore", "s"),
        (3, mit + " But not for you.", "s"), (4, None, "s"), (5, "", "s"), (6, "© 1999", "s"), (None, "Licensed under CC BY-NC 4.0.", "s"),
    ]
    found = licences.scan(docs(spark, rows)).collect()
    assert Counter(map(tuple, found)) == Counter([(1, 0, "MIT"), (2, 2, "Apache-2.0"), (None, 0, "CC-BY-NC-4.0"), (None, 1, "CC-BY-NC-4.0")])

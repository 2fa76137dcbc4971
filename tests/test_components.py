import random

from deckflow.operators.components import components


def union_find_labels(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_left = {}
    for l, r in edges:
        by_left.setdefault(l, []).append(r)
    for rs in by_left.values():
        for r in rs[1:]:
            a, b = find(rs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    for seed in range(3):
        rnd = random.Random(seed)
        vertices = [f"u{i:03d}" for i in range(60)]
        edges = [(f"n{rnd.randint(0, 40)}", rnd.choice(vertices)) for _ in range(70)]
        # A long path, to need several rounds.
        edges += [(f"p{i}", f"u{i:03d}") for i in range(50, 59)] + [(f"p{i}", f"u{i + 1:03d}") for i in range(50, 59)]
        e = spark.createDataFrame(edges, "name string, imageUrl string")
        v = spark.createDataFrame([(x,) for x in vertices], "imageUrl string")
        got = {r.imageUrl: r.label for r in components(e, v, "name", "imageUrl").collect()}
        assert got == union_find_labels(edges, vertices)


def test_only_the_last_round_stays_on_disk(spark):
    import glob
    import os
    from deckflow.session import local_path, shared_dir
    before = set(glob.glob(f"{local_path(shared_dir(spark))}/components-*"))
    edges = [("n1", "u1"), ("n1", "u2"), ("n2", "u2"), ("n2", "u3"), ("n3", "u4")]
    e = spark.createDataFrame(edges, "name string, imageUrl string")
    labels = components(e, e.select("imageUrl"), "name", "imageUrl")
    assert {r.imageUrl: r.label for r in labels.collect()} == {"u1": "u1", "u2": "u1", "u3": "u1", "u4": "u4"}
    made = set(glob.glob(f"{local_path(shared_dir(spark))}/components-*")) - before
    assert len(made) == 1
    assert len(os.listdir(made.pop())) == 1


def test_a_long_shuffled_path_settles_in_few_rounds(spark, monkeypatch):
    from deckflow.operators import iterative

    written = []
    keep = iterative.Rounds.keep
    monkeypatch.setattr(iterative.Rounds, "keep", lambda self, df: written.append(1) or keep(self, df))
    order = list(range(2000))
    random.Random(5).shuffle(order)
    edges = [(i, v) for i, pair in enumerate(zip(order, order[1:])) for v in pair]
    e = spark.createDataFrame(edges, "name long, imageUrl long")
    labels = components(e, e.select("imageUrl"), "name", "imageUrl")
    assert labels.count() == 2000 and [r.label for r in labels.select("label").distinct().collect()] == [0]
    assert (len(written) - 2) / 2 < 20  # two tables are written before the rounds, and two in each

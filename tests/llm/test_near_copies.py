"""Components of near-copies against all pairs of full shingle sets."""

import random
import re

from fleetlake.llm.near_copies import near_copies


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size):
    sets = [(doc, shingles(text, size)) for doc, text in rows]
    parent = {doc: doc for doc, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= 80 * len(s | t):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(s), root(doc)) for doc, s in sets}


def test_equals_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: rng.choice(["the", "Über", "of"]) if rng.random() < 0.2 else "w%d" % rng.randrange(4000)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, "two\vwords "), (7, "two")]
    shared = [word() for _ in range(40)]
    for group in range(12):
        base = [word() for _ in range(rng.randint(20, 300))] + shared
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(frame, words=4).collect()}
    assert got == expected(rows, 4)


def test_large_group_around_the_threshold_equals_all_pairs(spark):
    """Most pairs of the group are 0.7 to 0.8 alike: near enough to share buckets, too far apart to be links."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(240)]
    rows = []
    for i in range(240):
        copy = list(base)
        for _ in range(rng.choice((5, 9, 9, 9, 10))):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
        if i % 20 == 0:
            rows.append((1000 + i, " ".join(copy[:-4])))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    want = expected(rows, 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert 10 < len({component for _, component in want.values()}) < 250


def test_blocks_of_a_group_find_every_component(spark, monkeypatch):
    """Groups cut into many small blocks give the same components."""
    monkeypatch.setattr("fleetlake.llm.near_copies.BLOCK", 20_000)
    test_large_group_around_the_threshold_equals_all_pairs(spark)


def test_odd_rows(spark):
    text = "a b c d e f g"
    frame = spark.createDataFrame([(None, text), (5, text), (5, text), (9, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_copies(frame).collect()), key=str)
    assert got == [(5, 3, None), (5, 3, None), (9, 0, 9), (None, 3, None)]
    assert near_copies(frame.where("false")).count() == 0

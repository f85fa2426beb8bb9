"""Benchmark windows found in documents, against a direct search word by word."""

import random
import re

import pytest

from fleetlake.llm.contamination import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, ids = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for i in range(max(1, len(own) - 12) if own else 0):
            window = own[i:i + 13]
            for j in range(len(found) - len(window) + 1):
                if found[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    ids.add(item)
    return len(found), hit, sorted(ids)


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "B", "über", "x9", "Ça"])
    items = [(str(i), " ".join(word() for _ in range(rng.randint(1, 30) if i else 14))) for i in range(12)] + [("12", "..."), ("13", None)]
    items = [x for x in items if len(words(x[1])) != 1]
    rows = [(0, None), (1, ""), (2, "a-b"), (3, "?!")]
    for i in range(4, 80):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.3 else "".join(word() + rng.choice([" ", ", ", "\n"]) for _ in range(20))
                 for _ in range(4)]
        rows.append((i, rng.choice([" ", "-", ""]).join(parts)))
    return rows, items


@pytest.mark.parametrize("most_bytes", [4 << 20, 300, 50])
def test_equals_direct_search(spark, most_bytes):
    rows, items = made_up(3)
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id string, text string"), most_bytes=most_bytes).collect()
    assert sorted(r.carried.doc_id for r in found) == list(range(80))
    for r in found:
        n, hit, ids = expected(r.carried.text, items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), ids)
        data = (r.carried.text or "").encode()
        in_spans = [w for h in r.hits for w in words(data[h.start:h.stop].decode())]
        assert in_spans == [w for i, w in enumerate(words(r.carried.text)) if i in hit]


def test_no_benchmark_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:] for r in contamination(documents, benchmark).collect()] == [(2, 0, [], [])]
    assert contamination(documents.where("false"), benchmark).count() == 0


def test_large_benchmark(spark):
    passage = " ".join("abcdefghijklmnopq")
    benchmark = [(i, f"{passage} " * (60_000 * i)) for i in (1, 2, 3)] + [(4, passage.upper())]
    documents = spark.createDataFrame([(1, f"x {passage} y"), (2, "a b c")], "doc_id long, text string")
    found = contamination(documents, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {r.carried.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {1: (19, 17, ["1", "2", "3", "4"]), 2: (3, 0, [])}

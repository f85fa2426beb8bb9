"""Removed passages against a brute-force search over every 100-byte string."""

import hashlib
import random

from pyspark.sql import functions as F

from fleetlake.llm.suffixes import NO_ID, remove_repeats


def expected(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: NO_ID if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(data), spans, hashlib.sha256(kept).hexdigest())
    return out


def measured(frame):
    rows = frame.select("carried.doc_id", "n_bytes", F.size("removed"), F.sha2("kept", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def corpus():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(6))
    passages = [" ".join(word() for _ in range(rng.randint(12, 60))) for _ in range(8)]
    rows = [(None, passages[0]), (1, None), (2, ""), (3, "x" * 5000), (4, "ab" * 700 + "x" * 150), (5, passages[1] * 3)]
    for i in range(6, 120):
        parts = [rng.choice(passages)[rng.randint(0, 40):] if rng.random() < 0.5 else " ".join(word() for _ in range(30))
                 for _ in range(rng.randint(1, 6))]
        rows.append((i, "".join(parts)))
    rows += [(200 + i, rows[20][1]) for i in range(30)]
    rng.shuffle(rows)
    return rows


def test_equals_search_over_all_strings(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert measured(remove_repeats(frame)) == expected(rows)


def test_repeated_rows_are_one_document_and_tables_may_be_empty(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(200))
    frame = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    out = sorted(tuple(r) for r in remove_repeats(frame).select("carried.doc_id", F.length("kept")).collect())
    assert out == [(1, len(text)), (1, len(text)), (2, 0)]
    assert remove_repeats(frame.where("false")).count() == 0


def test_columns_with_clashing_names_are_carried(spark):
    frame = spark.createDataFrame([(1, "a", 5, 6, 7)], "doc_id long, text string, doc int, sum int, kept int")
    row = remove_repeats(frame, keep=["doc", "sum", "kept"]).select("carried.*").collect()[0]
    assert row.asDict() == {"doc_id": 1, "doc": 5, "sum": 6, "kept": 7}

"""Neighbouring texts, and fingerprints against the true similarity of whole texts."""

import random

import pyarrow as pa
import pytest

from fleetlake.llm.fingerprints import as_text, containment, edited_fingerprints, likeness, merged, sketches


def corpus():
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefghé 漢") for _ in range(rng.choice([1, 7, 40, 900]))) for _ in range(400)]
    return [(i * 8 % 1001, t) for i, t in enumerate(texts)] + [(None, "x"), (5000, None), (5001, "")]


def test_edited_texts_take_the_next_document(spark):
    rows = sorted(corpus(), key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(corpus(), "doc_id long, text string").repartition(6)).collect()}
    assert len(got) == len(rows)
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (following or "")[:half]
        assert (got[doc].n_chars, got[doc].edited) == (len(text), edited)
        own, changed, other = sketches(pa.array([text, edited, following]))
        assert (got[doc].fingerprint, got[doc].edited_fingerprint) == (as_text(own), as_text(changed))
        assert (got[doc].near_edited, got[doc].near_next) == (likeness(own, changed), likeness(own, other))


def test_estimates_and_merges():
    rng = random.Random(4)
    book = "".join(rng.choice("abcdefghij ") for _ in range(60_000))
    page = book[20_000:24_000]
    a, b, both, half = sketches(pa.array([page, book, page + book, book[:30_000]]))
    assert containment(a, b) == 1 and likeness(a, b) < 0.12
    assert containment(b, half) == pytest.approx(0.5, abs=0.05)
    assert len(set(merged(a, b)) ^ set(both)) <= 2


def test_one_document_follows_itself_and_none_gives_none(spark):
    frame = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    assert edited_fingerprints(frame).collect()[0].edited == "abcabc"
    assert edited_fingerprints(frame.where("false")).count() == 0

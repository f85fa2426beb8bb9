"""Held-out accuracy on the sample corpus, spans of mixed texts, and the label search."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm.languages import detect, learn, viterbi


def test_best_labels_equal_all_sequences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(size=(lengths.sum(), 3)).astype(np.float32) * 3
    labels, at = viterbi(scores, lengths, 2.0), 0
    for n in lengths:
        own = scores[at:at + n]
        value = lambda path: sum(own[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(tuple(labels[at:at + n])) >= max(map(value, itertools.product(range(3), repeat=int(n)))) - 1e-4
        at += n


def test_held_out_accuracy(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = detect(documents.where(held_out), learn(documents.where(~held_out))).collect()
    right = [r.carried.lang == r.lang_pred for r in rows if r.carried.lang]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_scripts_spans_and_odd_texts(spark):
    rng = random.Random(1)
    # Made-up words of four made-up languages, two of them in Cyrillic letters.
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "wug blick dax fep toma", "cc": "дом река небо", "dd": "їжак ґанок єнот"}
    say = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    model = learn(spark.createDataFrame([(say(k, 50), k) for k in words for _ in range(5)] + [(None, "aa"), ("x", None)],
                                        "text string, lang string"))
    assert model.languages == sorted(words)
    texts = [None, "", "12 — 34!", say("cc", 1), say("aa", 30) + ". " + say("dd", 12), "漢字"]
    rows = detect(spark.createDataFrame(list(enumerate(texts)), "score int, text string"), model).orderBy("carried.score").collect()
    assert [r.lang_pred for r in rows[:5]] == ["und", "und", "und", "cc", "aa"]
    assert [(s.lang, s.words) for s in rows[4].spans] == [("aa", 30), ("dd", 12)]
    assert rows[5].lang_pred in words and 0 <= rows[5].score <= 1

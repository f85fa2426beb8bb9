"""Stages from documents to tokens on made-up documents."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import known_language, one_of_near_copies
from fleetlake.llm.jobs import vocabulary_path


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (3, a + " end"), (9, e), (8, e + " end"), (None, b + " end")]
    kept = one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    texts = sorted((r.text.removesuffix(" end"), r.doc_id) for r in kept)
    assert texts == sorted([(a, None), (b, None), (c, 7), (d, 7), (e, 8)])


def test_texts_in_several_languages_stay(spark):
    rng = random.Random(2)
    # Made-up words of three made-up languages.
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "дом река небо", "cc": "λόγος νερό ήλιος"}
    say = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    rows = [(i, say(lang, 50), lang) for i, lang in enumerate(words)]
    rows += [(3, f"{say('aa', 40)} {say('bb', 24)} {say('cc', 18)}", None), (4, "12 - 34", None)]
    kept = known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3]
    assert all(r.lang in words for r in kept)


def test_columns_named_like_working_columns_stay(spark):
    text = "lorem ipsum dolor sit amet"
    rows = [(i, f"{text} {i}", "aa", "mine", i, "part", "x") for i in range(4)]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, lang_pred string, key long, carried string, component_id string")
    for stage in (known_language, one_of_near_copies):
        result = stage(spark, documents, "")
        assert result.columns == documents.columns
        assert sorted(map(tuple, result.collect())) == rows


def test_all_stages_in_one_run(spark, tmp_path):
    """Made-up documents: clean ones, copies, one in no language, a repeated passage and a benchmark text."""
    rng = random.Random(12)
    say = lambda n: " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 9))) for _ in range(n))
    clean = [say(120) for _ in range(12)]
    passage, item = say(60), say(40)
    rows = [(i, text, "aa") for i, text in enumerate(clean)]
    rows += [(20, clean[0], "aa"), (21, clean[1] + " end", "aa"), (22, "12 34 - 56", None), (23, None, None),
             (24, f"{say(90)} {passage}", "aa"), (25, f"{passage} {say(90)}", "aa"), (26, f"{say(30)} {item} {say(30)}", "aa"), (27, say(1) + " " + say(270_000), "aa")]
    spark.createDataFrame([(*row, "src", len(row[1] or "")) for row in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(12), 24, 25, 27}
    tokens = Tokenizer.from_file(vocabulary_path())
    ids = lambda text: np.array(tokens.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert all(found[i].ids == ids(text) for i, text in enumerate(clean))
    assert found[24].ids == ids(rows[16][1])
    rest = tokens.decode(np.frombuffer(found[25].ids, "<u4").tolist())
    assert passage[10:-10] not in rest and rest.endswith(rows[17][1][-300:])
    assert found[27].ids == ids(rows[19][1])  # over a mebibyte

"""Token ids and decoded texts against the tokenizers library, and what context limits keep."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.byte_pairs import encoded, read_vocabulary, token_counts
from fleetlake.llm.lengths import context_limits

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(1)
    signs = "aaaabcdeEstTi  '’sre\n\t\r\x0b\x1c\x85 　éüß漢字かな١٢²½…!?<|>_—😀́‍"
    out = [None, "", " ", "aaaaaaa", "a" * 300, "it's we'll  x<|endoftext|> y", "<|endoftext|>", "<|endoftext|", "  two   spaces \n\n end  "]
    out += ["".join(rng.choice(signs) for _ in range(rng.randint(1, 200))) for _ in range(600)]
    return out + [" ".join(rng.choice(["the", "onning", "Über", "unhappiness", "12345", "ation's"]) for _ in range(100))]


def test_equals_the_tokenizers_library(spark):
    rows = list(enumerate(texts()))
    tokenizer = Tokenizer.from_file(PATH)
    got = {r.carried.doc_id: r for r in encoded(spark.createDataFrame(rows, "doc_id long, text string"), read_vocabulary(PATH)).collect()}
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == ids, repr(text)
        assert got[doc].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_context_limits_answer_for_every_length(spark):
    frame = spark.createDataFrame([(t,) for t in texts()], "text string")
    counts = token_counts(frame, read_vocabulary(PATH))
    lengths = [r.n_tokens for r in counts.collect()]
    lengths += [5000, 5000, 70_000]
    rows = context_limits(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long")).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.documents == lengths.count(r.context_limit)
        assert r.longer == sum(n > r.context_limit for n in lengths)
        assert r.tokens_fitting == sum(n for n in lengths if n <= r.context_limit)
        assert r.tokens_truncated == sum(min(n, r.context_limit) for n in lengths)
        assert r.share_fitting == pytest.approx(1 - r.longer / len(lengths))
    assert context_limits(counts.where("false")).count() == 0

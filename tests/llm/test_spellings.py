"""Spelling groups against all pairs of words."""

import random
import re
from collections import Counter

import fleetlake.llm.spellings as spellings
from fleetlake.llm.spellings import spelling_groups, word_counts


def one_edit(a, b):
    """By trying every edit of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = form, n, len(near), counts.get(form)
    def root(word):
        return word if rows[word][0] is None else root(rows[word][0])
    return {word: (form, root(word), *rest) for word, (form, *rest) in rows.items()}


def found(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    letters = "aeinrstlÉéßu"
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(150)} | {"aaaaaaaa", "aaaaaaa"}
    for word in list(words) * 4:
        i = rng.randrange(len(word))
        words.add(word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1:])
    counts = {word: rng.choice([1, 2, 3, 3, 6, 12, 25, 60]) for word in words}
    frame = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    want = expected(counts)
    assert found(spelling_groups(frame)) == want
    assert any(form != root for form, root, *_ in want.values() if form)
    # Parts of the trie too large for a task are divided.
    monkeypatch.setattr(spellings, "MOST_WORDS", 3)
    assert found(spelling_groups(frame)) == want
    assert spelling_groups(frame.where("false")).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Straße-STRASSE straße ŁódźÀÉÎ x÷y×z1abcde", "Ünder\u0301line under\nUNDER", "long " * 300_000 + "Words words wordS"]
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""))
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert dict(map(tuple, word_counts(frame, shortest=4, least_count=2).collect())) == {
        word: n for word, n in runs.items() if len(word) >= 4 and n >= 2}

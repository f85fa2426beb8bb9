"""Groups words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such an edit adds at most one letter to one group of letters and takes at most
one from another.  Words are therefore arranged in a trie by how many letters of each
group they have, one group a level; a search goes down with a budget of one letter too
many and one too few, and only the words at the leaves it reaches are compared.

The first levels of the trie divide the words among tasks.  A task holds the subtrie
of its words; all words that may have near ones there stream past it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stored
from .arrays import slices, small_batches

SHORTEST, LEAST_COUNT, TIMES = 5, 3, 2
# Letters by how often they occur; each group gets one of the frequent ones, so that all divide words well.
GROUPS = ("eq", "nj", "ix", "tz", "rk", "sv", "av", "ow", "hy", "lb", "ug", "dp", "cfm")
# Words that one task keeps in its part of the trie.
MOST_WORDS = 20_000

# One byte a character: A-Z as a-z, other letters of ISO 8859-1 as they are, anything else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The runs of letters ``A-Z``, ``a-z`` and ``U+00C0`` to ``U+00FF`` in ISO 8859-1, with A-Z as a-z."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(documents: DataFrame, text_column: str = "text", shortest: int = SHORTEST,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Words (``word``, ``n``) of at least ``shortest`` letters that occur ``least_count`` times in all texts."""
    small_batches(documents.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                counts.update(words_of(text))
            if len(counts) > 1 << 18:
                yield batch(counts)
                counts.clear()
        yield batch(counts)

    def batch(counts: Counter[bytes]) -> pa.RecordBatch:
        rows = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                                          ["word", "n"])

    parts = documents.select(F.col(text_column).alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def spelling_groups(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The usual form of every word in ``words`` (``word``, ``n``; each word once, letters as in :func:`words_of`).

    Returns ``word``, ``form`` (its most frequent near word, if that is at least ``times`` as frequent;
    of equally frequent ones the first), ``root`` (where following forms ends, the word itself if it has
    none), ``n``, ``n_near`` (near words) and ``form_n``.  A null word is left out.
    """
    small_batches(words.sparkSession)
    words = stored(words.where("word is not null").select("word", "n").mapInArrow(_with_counts, "word string, n long, letters string"), "words")
    near = _near(words)
    formed = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")))
        .alias("of")).select("word", "n", "n_near", "of.*"), "forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(roots: DataFrame) -> DataFrame:
    """``root`` followed to its end; each round doubles the steps taken, and frequencies double with each step."""
    moved = 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").count()
        roots = roots.drop("moved")
    return roots


def _near(words: DataFrame) -> DataFrame:
    """The number of near words of each word that has any, and the most frequent of them (``best``)."""
    for depth in range(1, len(GROUPS) + 1):
        sizes = words.groupBy(F.substring("letters", 1, depth).alias("part")).agg(F.count("*").alias("size"))
        if depth == len(GROUPS) or (sizes.agg(F.max("size")).first()[0] or 0) <= MOST_WORDS:
            break
    sizes = stored(sizes.select("part", F.ceil(F.col("size") / MOST_WORDS).alias("blocks")), "trie-parts")
    home = words.select(F.substring("letters", 1, depth).alias("part"), F.lit(0).alias("searched"), "letters", "word", "n")
    searched = words.mapInArrow(_reached(depth), "part string, searched int, letters string, word string, n long")
    # A part with more words than a task may keep is divided; searches go to all its blocks.
    block = F.when(F.col("searched") == 0, F.array(F.pmod(F.xxhash64("word"), F.col("blocks")))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = home.unionByName(searched).join(sizes, "part").withColumn("block", F.explode(block))
    rows = rows.repartition("part", "block").sortWithinPartitions("part", "block", "searched", "letters")
    found = rows.select("part", "block", "searched", "letters", "word", "n").mapInArrow(
        _search, "word string, n_near long, best struct<less: long, word: string>")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _group_table() -> dict[int, int]:
    """The group of every letter; letters that no group names are dealt out by code."""
    named = {ord(letter): i for i, group in enumerate(GROUPS) for letter in reversed(group)}
    return {c: 65 + named.get(c, c % len(GROUPS)) for c in (*range(97, 123), *range(192, 256))}


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``letters``: one character for each group, further in the alphabet the more letters of it the word has."""
    table, names = _group_table(), [chr(65 + i) for i in range(len(GROUPS))]
    for batch in batches:
        letters = []
        for word in batch.column("word").to_pylist():
            count = word.translate(table).count
            letters.append("".join([chr(48 + count(name)) for name in names]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(letters, pa.string())], ["word", "n", "letters"])


def _reached(depth: int):
    """One row for each part of the trie in which a word's near words may be."""
    known: dict[str, list[str]] = {}

    def parts(start: str) -> list[str]:
        up = [start[:i] + chr(ord(c) + 1) + start[i + 1:] for i, c in enumerate(start)]
        down = [start[:i] + chr(ord(c) - 1) + start[i + 1:] for i, c in enumerate(start) if c > "0"]
        both = [more[:i] + chr(ord(c) - 1) + more[i + 1:] for more in up for i, c in enumerate(more) if c > "0" and c == start[i]]
        return [start, *up, *down, *both]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = [], []
            for i, letters in enumerate(batch.column("letters").to_pylist()):
                start = letters[:depth]
                if start not in known:
                    if len(known) > 1 << 16:
                        known.clear()
                    known[start] = parts(start)
                rows += known[start]
                places += [i] * len(known[start])
            word, n, letters = batch.take(pa.array(places, pa.int64())).columns
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string()), pa.array([1] * len(rows), pa.int32()), letters, word, n],
                                             ["part", "searched", "letters", "word", "n"])
    return run


def is_near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _leaves(trie: dict, letters: str) -> list[list[tuple[str, int]]]:
    """Word lists at the leaves that a depth-first search reaches with one letter too many and one too few."""
    counts, leaves, stack = [ord(c) for c in letters], [], [(trie, 0, 1, 1)]
    while stack:
        node, level, surplus, deficit = stack.pop()
        if level == len(counts):
            leaves.append(node)
            continue
        own = counts[level]
        if own in node:
            stack.append((node[own], level + 1, surplus, deficit))
        if surplus and own + 1 in node:
            stack.append((node[own + 1], level + 1, 0, deficit))
        if deficit and own - 1 in node:
            stack.append((node[own - 1], level + 1, surplus, 0))
    return leaves


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the trie of one block at a time and looks up the words that follow it."""
    now, trie, before, leaves = None, {}, None, []
    for batch in batches:
        rows = []
        for part, block, searched, letters, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if (part, block) != now:
                now, trie, before = (part, block), {}, None
            if not searched:
                node = trie
                for c in letters[:-1]:
                    node = node.setdefault(ord(c), {})
                node.setdefault(ord(letters[-1]), []).append((word, n))
                continue
            if letters != before:
                before, leaves = letters, _leaves(trie, letters)
            # One edit leaves the first or the second half of a word as it is.
            first, second = word[:len(word) // 2], word[len(word) // 2:]
            near = [(-m, other) for leaf in leaves for other, m in leaf
                    if (other.startswith(first) or other.endswith(second)) and is_near(word, other)]
            if near:
                less, best = min(near)
                rows.append((word, len(near), {"less": less, "word": best}))
        if rows:
            word, count, best = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word, pa.string()), pa.array(count, pa.int64()),
                 pa.array(best, pa.struct([("less", pa.int64()), ("word", pa.string())]))], ["word", "n_near", "best"])

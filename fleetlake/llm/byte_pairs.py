"""Byte-pair encoding of texts and back, with merges made for many words at once.

A word's tokens do not depend on its neighbours, so each task encodes a word once.
The new words of a batch lie end to end in one array of symbols.  A round looks up
all neighbouring pairs by binary search among the sorted keys of the merge list and
merges, in every word, the pair that comes first in that list.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import slices, small_batches

# The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KNOWN_WORDS = 1 << 18
NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, byte symbols, merges in order of their sorted pair keys, and special tokens."""

    tokens: list[bytes]
    symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    if data["normalizer"] or data["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False,
                                                       "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    # Printable Latin-1 characters stand for their own bytes, the other bytes for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    char_of = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    byte_of = {c: b for b, c in char_of.items()}
    ids = data["model"]["vocab"]
    special = {x["content"]: x["id"] for x in data["added_tokens"]}
    tokens = [b""] * (1 + max(*ids.values(), *special.values()))
    for token, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(tokens, np.array([ids[char_of[b]] for b in range(256)], np.int64), pairs[order], order,
                      np.array([ids[a + b] for a, b in merges], np.int64)[order], special)


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The tokens of each word as little-endian unsigned 32-bit integers."""
    sizes = np.array([len(w) for w in words], np.int64)
    ids = vocabulary.symbols[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(ids):
        keys = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        ranks = np.full(len(ids), NONE)
        known = (vocabulary.pairs[at] == keys) & (word[1:] == word[:-1])
        ranks[:-1][known] = vocabulary.ranks[at[known]]
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        lengths = np.diff(np.append(starts, len(ids)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        # Words without a pair left to merge are done and leave the arrays.
        ended = lowest == NONE
        if ended.any():
            done.append((word[ended], ids[ended]))
            ids, word, ranks, lowest = ids[~ended], word[~ended], ranks[~ended], lowest[~ended]
            at = at[~ended[:-1]] if len(at) else at
            at = np.append(at, 0)[:len(ids)]
            if not len(ids):
                break
        chosen = np.flatnonzero(ranks == lowest)
        # In a row of overlapping equal pairs (aaaa) every second one merges, from the left.
        row = np.flatnonzero(np.concatenate(([True], np.diff(chosen) > 1)))
        nth = np.arange(len(chosen)) - np.repeat(row, np.diff(np.append(row, len(chosen))))
        chosen = chosen[nth % 2 == 0]
        ids[chosen] = vocabulary.merged[at[chosen]]
        left = np.ones(len(ids), bool)
        left[chosen + 1] = False
        ids, word = ids[left], word[left]
    if not done:
        return [b""] * len(words)
    word, ids = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    data = ids[order].astype("<u4").tobytes()
    ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
    return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Encoder:
    """Encodes texts and remembers the words it has met, up to ``KNOWN_WORDS``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") \
            if vocabulary.special else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self._split(text or "") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words} - self.known.keys())
        self.known.update(zip(new, encode_words([w.encode("utf-8", "replace") for w in new], self.vocabulary)))
        for token, i in self.vocabulary.special.items():
            self.known[token] = np.uint32(i).astype("<u4").tobytes()
        known = self.known
        return [b"".join([known[w] for w in words]) for words in split]

    def _split(self, text: str) -> list[str]:
        # A special token is never the result of the word pattern alone: its text holds letters and signs.
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        return [w for i, part in enumerate(self.special.split(text))
                for w in ([part] if i % 2 else WORDS.findall(part))]


def decode(ids: bytes, vocabulary: Vocabulary) -> str:
    """The text of packed tokens; bytes that are no UTF-8 become replacement characters."""
    tokens = vocabulary.tokens
    return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def encoded(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """``documents`` as a struct ``carried``, with ``ids`` (packed unsigned 32-bit
    integers) and ``decoded``, the text that these ids give back.  A null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in slices(batches, most=1 << 20):
            ids = encoder.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("carried"), pa.array(ids, pa.binary()), pa.array([decode(x, vocabulary) for x in ids], pa.string())],
                ["carried", "ids", "decoded"])
    return _mapped(documents, text_column, run, "ids binary, decoded string")


def token_counts(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """``documents`` as a struct ``carried``, with ``n_tokens``, the length of each encoded text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in slices(batches, most=1 << 20):
            counts = [len(x) // 4 for x in encoder.encode(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("carried"), pa.array(counts, pa.int64())], ["carried", "n_tokens"])
    return _mapped(documents, text_column, run, "n_tokens long")


def _mapped(documents: DataFrame, text_column: str, run, columns: str) -> DataFrame:
    small_batches(documents.sparkSession)
    kept = [documents[c] for c in documents.columns if c != text_column] or [F.lit(None).alias("none")]
    rows = documents.select(F.struct(*kept).alias("carried"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["carried"], *StructType.fromDDL(columns)]))

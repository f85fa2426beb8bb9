"""Language of texts and of the passages inside them.

Words are scored by their three-byte strings against counts learned from labelled
texts.  A word's script, told by ranges of UTF-8 lead bytes, leaves only languages
that are written in it.  A Viterbi pass with a penalty for each change of language
then labels spans, so single foreign names do not count and quoted passages do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import slices, small_batches, text_bytes, with_text

UNKNOWN = "und"
SWITCH = 12.0
FEATURES = 1 << 16
# A language is a candidate for a script that holds at least this share of its words.
IN_SCRIPT = 0.01
LETTER = regex.compile(r"\p{L}")

# First lead byte of each range of scripts: Latin, Greek, Cyrillic, Armenian and Hebrew,
# Arabic and its neighbours, scripts of South and South-East Asia, further ones, kana, Han, Hangul.
SCRIPTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA)
SCRIPT_OF = (np.searchsorted(SCRIPTS, np.arange(256), "right") - 1).astype(np.uint8)
# Bytes that follow a lead byte, signs (E2) and other planes (F0 on) tell no script.
SCRIPT_OF[[*range(0x80, 0xC0), 0xE2, *range(0xEE, 0x100)]] = 0
SPACE = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass(frozen=True)
class Model:
    """Log-probabilities by language and feature, and which languages use which script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features at every byte, and the text number, start, stop and script of every word."""
    data, offsets = text_bytes(pa.array([f" {(t or '').lower()} " for t in texts], pa.string()))
    plain = np.where(SPACE[data], np.uint8(32), data)
    edges = np.flatnonzero(np.diff(plain == 32))
    starts, stops = edges[::2] + 1, edges[1::2] + 1
    wide = plain.astype(np.uint32)
    grams = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(16)
    scripts = np.maximum.reduceat(SCRIPT_OF[plain], starts) if len(starts) else np.zeros(0, np.uint8)
    return grams, np.searchsorted(offsets, starts, "right") - 1, starts, stops, scripts


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model:
    """Count the features of all labelled texts; rows without a text or a label teach nothing.

    The driver receives at most ``FEATURES`` numbers per language.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    counts = rows.mapInArrow(_counted, "lang string, feature int, n long").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((len(languages), FEATURES + len(SCRIPTS)))
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else [], counts["feature"]] = counts["n"]
    scripts, table = table[:, FEATURES:], table[:, :FEATURES]
    scores = np.log((table + 0.1) / (table.sum(1, keepdims=True) + 0.1 * FEATURES))
    return Model(languages, scores.astype(np.float32), scripts >= IN_SCRIPT * scripts.sum(1, keepdims=True).clip(1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for part in slices(batches, most=1 << 20):
        langs = np.array(part.column("lang").to_pylist(), object)
        texts = np.array(part.column("text").to_pylist(), object)
        for lang in set(langs):
            grams, _, starts, stops, scripts = _words(list(texts[langs == lang]))
            inside = np.zeros(len(grams) + 3, np.int8)
            inside[starts - 1] += 1
            inside[stops - 1] -= 1
            total = totals.setdefault(lang, np.zeros(FEATURES + len(SCRIPTS), np.int64))
            total[:FEATURES] += np.bincount(grams[np.cumsum(inside[:len(grams)]) > 0], minlength=FEATURES)
            total[FEATURES:] += np.bincount(scripts, minlength=len(SCRIPTS))
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                          pa.array(total[used])], ["lang", "feature", "n"])


def detect(documents: DataFrame, model: Model, text_column: str = "text", switch: float = SWITCH) -> DataFrame:
    """``documents`` as a struct ``carried``, with the language of each text.

    Adds ``lang_pred``, the language with most of the letters' bytes; ``score``, its
    share of them; and ``spans``, the labelled stretches in order, each with its
    ``lang`` and number of ``words``.  A null text, or one without a letter, is
    ``und`` with score 0.  Words in a script that no language uses favour none.
    """
    small_batches(documents.sparkSession)
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("carried"))
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(with_text(batches, place), most=2 << 20):
            found = _labelled(part.column("text").to_pylist(), model, switch)
            yield pa.RecordBatch.from_arrays(
                [part.column("carried"), *(pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.float64(), SPANS)))],
                ["carried", "lang_pred", "score", "spans"])

    return rows.mapInArrow(run, StructType([rows.schema["carried"], *StructType.fromDDL(
        "lang_pred string, score double, spans array<struct<lang: string, words: int>>")]))


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))


def _labelled(texts: list[str | None], model: Model, switch: float) -> list[tuple[str, float, list]]:
    out: list[tuple[str, float, list]] = [(UNKNOWN, 0.0, [])] * len(texts)
    rows = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model.languages else []
    docs, scores, sizes = [], [], []
    begin = 0
    while begin < len(rows):  # the scores of single bytes exist for about a megabyte at a time
        end, size = begin, 0
        while end < len(rows) and size < 1 << 20:
            size += len(texts[rows[end]])
            end += 1
        grams, doc, starts, stops, scripts = _words([texts[i] for i in rows[begin:end]])
        word = np.empty((len(starts), len(model.languages)), np.float32)
        for k, table in enumerate(model.scores):
            sums = np.concatenate(([0.0], np.cumsum(table[grams], dtype=np.float64)))
            word[:, k] = sums[stops - 1] - sums[starts - 1]
        fits = model.uses[:, scripts].T
        word[~fits & fits.any(1, keepdims=True)] = -1e6
        word[~fits.any(1)] = 0
        docs.append(doc + begin)
        scores.append(word)
        sizes.append(stops - starts)
        begin = end
    if not rows:
        return out
    doc, size = np.concatenate(docs), np.concatenate(sizes)
    labels = viterbi(np.concatenate(scores), np.bincount(doc, minlength=len(rows)), switch)
    weight = np.zeros((len(rows), len(model.languages)))
    np.add.at(weight, (doc, labels), size)
    best, total = weight.argmax(1), weight.sum(1)
    turns = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1]))))
    spans: list[list] = [[] for _ in rows]
    for i, label, n in zip(doc[turns].tolist(), labels[turns].tolist(), np.diff(np.append(turns, len(doc))).tolist()):
        spans[i].append({"lang": model.languages[label], "words": n})
    for i, row in enumerate(rows):
        out[row] = (model.languages[best[i]], float(weight[i, best[i]] / total[i]), spans[i])
    return out


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """The best label of every word, where each change of label inside a text costs ``switch``.

    ``scores`` holds the texts' words end to end.  All texts advance together, the
    longest first, so a step is one operation on those that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")
    came = np.empty(scores.shape, np.int16)
    totals = np.zeros((len(lengths), scores.shape[1]), np.float64)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        now, at = totals[:n], starts[:n] + t
        best = now.argmax(1)
        other = now[np.arange(n), best] - switch * (t > 0)
        stay = now >= other[:, None]
        came[at] = np.where(stay, own, best[:, None])
        totals[:n] = np.where(stay, now, other[:, None]) + scores[at]
    labels = np.empty(len(scores), np.int16)
    label = totals.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return labels

"""Threshold-scaled fingerprints: all gram hashes of a text below a fixed share of the hash range.

A fingerprint grows with its text, so a page can be found inside a book, and the
fingerprint of joined texts is the union of theirs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import ODD_3, U64, gram_ids, joined_ids, mix, slices, small_batches, text_bytes
from .neighbours import ordered

GRAM = 12
SCALE = 16
NO_ID = -(1 << 63)


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sorted 32-bit hashes below 1/``SCALE`` of their range, of every text's ``GRAM``-byte strings.

    The smallest hash is kept even above that bound, so no text but the empty one
    lacks a fingerprint.  A text shorter than ``GRAM`` is one string.
    """
    data, offsets = text_bytes(texts)
    ids = gram_ids(data)
    hashes = (joined_ids(ids, GRAM - 8) >> U64(32)).astype(np.uint32)
    low = np.flatnonzero(hashes < (1 << 32) // SCALE)
    out = []
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start < GRAM:
            short = data[start:stop].tobytes()
            out.append(_short(short) if short else np.zeros(0, np.uint32))
            continue
        a, b = np.searchsorted(low, (start, stop - GRAM + 1))
        own = hashes[low[a:b]] if b > a else hashes[start:stop - GRAM + 1].min(keepdims=True)
        out.append(np.unique(own))
    return out


def _short(text: bytes) -> np.ndarray:
    words = np.frombuffer(text.ljust(16, b"\0"), "<u8").astype(np.uint64)
    return (mix(mix(words[:1] + U64(len(text))) * ODD_3 + words[1:]) >> U64(32)).astype(np.uint32)


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; two empty texts are alike."""
    both = shared(a, b)
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's strings that the second one holds."""
    return shared(a, b) / len(a) if len(a) else 1.0


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts together."""
    both = np.union1d(a, b)
    low = both[both < (1 << 32) // SCALE]
    return low if len(low) else both[:1]


def edited_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints tell a half-replaced text from an unrelated one.

    The edited text of a document ends in the beginning of the next document, by
    falling id; after the last comes the first.  Half of the characters, rounded
    down, are replaced, by as many of the next text or all that it has.  Returns the
    id, ``n_chars``, ``edited`` (the edited text), both fingerprints as text,
    ``near_edited`` and ``near_next`` (likeness to the edited and the next text).

    A null text is empty; a null id comes last.  Rows that share an id follow each
    other in order of a hash of their texts.
    """
    small_batches(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.coalesce(F.col(id_column), F.lit(NO_ID)).cast("long").alias("doc"), text.alias("text"),
                            F.xxhash64(text).alias("tie"))
    out = ordered(rows, "doc", "tie", circular=True).where("beside <= 0").mapInArrow(
        _compared, StructType.fromDDL("doc long, n_chars long, edited string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double"))
    return out.select(F.nullif("doc", F.lit(NO_ID)).alias(id_column), *out.columns[1:])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows come by rising id, so the next document by falling id is the row before.
    before, its = "", np.zeros(0, np.uint32)
    for part in slices(batches, most=1 << 20):
        texts = part.column("text").to_pylist()
        own = sketches(part.column("text"))
        nexts, others = [before, *texts[:-1]], [its, *own[:-1]]
        before, its = texts[-1], own[-1]
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, nexts)]
        changed = sketches(pa.array(edited, pa.string()))
        batch = pa.RecordBatch.from_arrays(
            [part.column("doc"), pa.array([len(t) for t in texts], pa.int64()), pa.array(edited, pa.string()),
             pa.array(map(as_text, own), pa.string()), pa.array(map(as_text, changed), pa.string()),
             pa.array(map(likeness, own, changed), pa.float64()), pa.array(map(likeness, own, others), pa.float64())],
            ["doc", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        yield batch.filter(pa.array(np.array(part.column("beside")) == 0))

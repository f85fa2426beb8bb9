"""Numpy helpers for the texts in Arrow batches: bytes, words, gram identifiers, packed records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

U64 = np.uint64
ODD_1, ODD_2, ODD_3 = U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F), U64(0x165667B19E3779F9)


def small_batches(spark: SparkSession) -> None:
    """Bound the bytes of one Arrow batch, so that a batch of long texts fits a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (in place)."""
    x ^= x >> U64(32)
    x *= ODD_1
    x ^= x >> U64(29)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and the ``n + 1`` offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``most`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def with_text(batches: Iterable[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """Batches of one struct column ``carried`` with its field number ``place`` as ``text`` beside it, not copied."""
    for batch in batches:
        rows = batch.column("carried")
        yield pa.RecordBatch.from_arrays([rows, rows.field(place)], ["carried", "text"])


def gram_ids(data: np.ndarray) -> np.ndarray:
    """An identifier of the 8 bytes at every position; the last 7 positions have none."""
    if len(data) < 8:
        return np.zeros(0, np.uint64)
    return mix(np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64))


def joined_ids(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings from those of two strings ``offset`` apart."""
    if len(ids) <= offset:
        return ids[:0]
    return mix(ids[:-offset] * ODD_2 + ids[offset:] * ODD_3) if offset else ids


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every word, in order, of the texts that :func:`text_bytes` returns.

    ``table`` gives each byte its value; bytes with value 0 stand between words.
    A word's hash is a polynomial of its bytes' values, taken from running sums.
    """
    values = table[data]
    inside = np.concatenate(([False], values != 0, [False]))
    bound = np.zeros(len(inside), bool)
    bound[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | bound[:-1]))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | bound[:-1]))
    powers, inverse = _powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[:len(data)], dtype=np.uint64)))
    return np.searchsorted(offsets, starts, "right") - 1, mix((sums[ends] - sums[starts]) * inverse[starts])


def byte_values(separators: bytes, folded: bool = True) -> np.ndarray:
    """Fixed random 64-bit values of the 256 bytes: 0 for separators; A-Z like a-z when ``folded``."""
    table = np.random.default_rng(20_240_101).integers(1, 1 << 63, 256, dtype=np.uint64)
    if folded:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


_known: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64; the longest table made so far is kept."""
    if len(_known[0]) < n:
        size = 1 << (n - 1).bit_length()
        base = 0x9E3779B97F4A7C15
        for i, x in enumerate((base, pow(base, -1, 1 << 64))):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            _known[i] = np.multiply.accumulate(steps)
    return _known


def rows_by_slot(slots: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Packed records for each slot: one (slot, field after field) pair for each slot that has any."""
    order = np.argsort(slots, kind="stable")
    slots, records = slots[order], records[order]
    cuts = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1]))) if len(slots) else []
    for start, stop in zip(cuts, [*cuts[1:], len(slots)]):
        part = records[start:stop]
        yield int(slots[start]), b"".join(part[name].tobytes() for name in records.dtype.names)


def unpacked(payloads: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    """The records in payloads of :func:`rows_by_slot`."""
    parts = []
    for payload in payloads:
        n, at = len(payload) // kind.itemsize, 0
        part = np.empty(n, kind)
        for name in kind.names:
            part[name] = np.frombuffer(payload, kind[name], n, at)
            at += n * kind[name].itemsize
        parts.append(part)
    return np.concatenate(parts) if parts else np.empty(0, kind)

"""Removal of passages that occur earlier in the corpus, by suffix buckets.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts earlier:
in a document with a smaller id, or earlier in its own.  Suffixes are put in
order to that depth by bucket-pointer refinement: a bucket of suffixes that
share their first bytes is refined by sorting on the bucket identifiers of later
offsets, and the refined identifiers serve again for the next, longer step (8,
16, 32, 64 and 100 bytes).  An identifier is a fingerprint of the bytes that the
bucket's suffixes share, so every task names buckets alike without a global
table of ranks.

Sorting every suffix of a corpus would move many times its size, so buckets form
in rounds.  Among the grams that start in the first ``reach`` places of a window
the one with the smallest identifier is its anchor; successive windows with one
anchor are a run.  Equal windows have equal anchors, so windows need a finer round
only where the bucket of an anchor holds different runs.  The first round has
the longest runs and covers all text, the last one has single windows.  Each task
sends the first of equal runs only, and one run of a bucket in which it saw
different ones, so a bucket gets one or two rows from each task, however many
copies a passage has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.staging import stored
from .arrays import (ODD_1, ODD_2, ODD_3, U64, gram_ids, joined_ids, mix, rows_by_slot, shuffle_partitions,
                     slices, small_batches, text_bytes, unpacked)

WINDOW = 100
GRAM = 24
# Places of the anchor in each round; the longest leaves room for one gram in the window.
REACHES = (WINDOW - GRAM + 1, 17, 1)
CHUNK = 1 << 18
HELD = 1 << 18
NO_ID = -(1 << 63)

# ``n`` windows that start from byte ``at`` of a document on.  ``bucket`` identifies what
# they share and ``later`` all they hold; ``split`` marks runs whose bucket is
# already known to hold different runs.
RUN = np.dtype([("bucket", "<u8"), ("later", "<u8"), ("doc", "<i8"), ("sum", "<u4"), ("at", "<i4"),
                ("n", "<i4"), ("split", "u1")])
FOUND = "doc long, sum long, at int, n int, ask boolean"


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Each document without the bytes that repeat an earlier string of 100 bytes.

    Returns one row per input row: a struct ``carried`` of the id and the ``keep``
    columns, ``n_bytes``, ``removed`` (the maximal removed runs as ``start`` and
    ``stop`` bytes, in order) and ``kept`` (the remaining bytes).

    A null text is empty.  A null id comes before all others.  Rows that agree in
    id and text are one document and get the same result; rows with one id and
    different texts are told apart, and ordered, by their texts' checksums.
    """
    spark = documents.sparkSession
    small_batches(spark)
    slots = shuffle_partitions(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.coalesce(F.col(id_column), F.lit(NO_ID)).cast("long").alias("doc"), F.crc32(text).alias("sum"),
        text.alias("text"), F.struct(id_column, *[c for c in keep if c != id_column]).alias("carried"))
    runs = lambda source, reach: source.mapInArrow(
        _run_rows(slots, reach), "slot int, kind string, payload binary").repartitionById(slots, "slot").mapInArrow(_compared, FOUND)

    found = [stored(runs(rows.select("doc", "sum", "text"), REACHES[0]), "repeated-runs")]
    for reach in REACHES[1:]:
        # The same columns each time, so that Spark deals the texts out by document once for all joins.
        found.append(runs(rows.join(_by_document(found[-1].where("ask")), ["doc", "sum"]), reach))
    repeated = reduce(DataFrame.unionByName, (f.where("not ask") for f in found))
    schema = StructType([rows.schema["carried"], *StructType.fromDDL("n_bytes long, removed array<struct<start: long, stop: long>>, "
                                                         "kept binary")])
    return rows.join(_by_document(repeated), ["doc", "sum"], "left") \
        .select("carried", "text", "runs").mapInArrow(_cut, schema)


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc", "sum").agg(F.collect_list(F.struct("at", "n")).alias("runs"))


def _sorted(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in order of bucket, later identifier and place; which are the first of
    equal ones; and the number of each run's bucket."""
    runs = runs[np.lexsort((runs["at"], runs["sum"], runs["doc"], runs["later"], runs["bucket"]))]
    new_bucket = np.ones(len(runs), bool)
    new_bucket[1:] = runs["bucket"][1:] != runs["bucket"][:-1]
    first = new_bucket.copy()
    first[1:] |= runs["later"][1:] != runs["later"][:-1]
    return runs, first, np.cumsum(new_bucket) - 1


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs in order of place, with touching runs of a document made one."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["at"], runs["sum"], runs["doc"]))]
    apart = np.ones(len(runs), bool)
    apart[1:] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["sum"][1:] != runs["sum"][:-1]) \
        | (runs["at"][1:] != runs["at"][:-1] + runs["n"][:-1])
    starts = np.flatnonzero(apart)
    joined = runs[starts]
    joined["n"] = np.add.reduceat(runs["n"], starts)
    return joined


def _sent(runs: np.ndarray, slots: int) -> Iterator[tuple[int, str, bytes]]:
    """What a task sends of its runs: ``new`` ones to the slot of their bucket, and those whose
    fate is known (``old``) or that need a finer round (``ask``) as they are."""
    runs, first, bucket = _sorted(runs)
    old, runs, bucket = runs[_later(runs, first)], runs[first], bucket[first]
    many = np.bincount(bucket)[bucket] > 1
    runs["split"] = many
    yield from ((slot, "old", x) for slot, x in _spread(_joined(old), slots))
    yield from ((slot, "ask", x) for slot, x in _spread(_joined(runs[many]), slots))
    runs = runs[~many | np.concatenate(([True], bucket[1:] != bucket[:-1]))]
    yield from ((slot, "new", x) for slot, x in rows_by_slot((mix(runs["bucket"] * ODD_2) % U64(slots)).astype(int), runs))


def _later(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which sorted runs repeat an earlier one; rows that stand twice in the table do not repeat each other."""
    again = ~first
    again[1:] &= np.any([runs[f][1:] != runs[f][:-1] for f in ("doc", "sum", "at")], axis=0)
    return again


def _spread(runs: np.ndarray, slots: int) -> Iterator[tuple[int, bytes]]:
    yield from rows_by_slot(np.abs(runs["doc"] % slots), runs)


def _as_batch(rows: Iterable[tuple[int, str, bytes]]) -> pa.RecordBatch:
    slot, kind, payload = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(kind), pa.array(payload, pa.binary())],
                                      ["slot", "kind", "payload"])


def _run_rows(slots: int, reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for part in slices(batches):
            for runs in _anchored(part, reach):
                held.append(runs)
                count += len(runs)
                if count >= HELD:
                    yield _as_batch(_sent(np.concatenate(held), slots))
                    held, count = [], 0
        if count:
            yield _as_batch(_sent(np.concatenate(held), slots))
    return run


def _anchored(part: pa.RecordBatch, reach: int) -> Iterator[np.ndarray]:
    """The runs of some documents, or of their asked stretches, worked out over ``CHUNK`` bytes at a time."""
    data, offsets = text_bytes(part.column("text"))
    docs, sums = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "sum"))
    fits = np.zeros(len(data) + 1, np.int32)
    if "runs" in part.schema.names:
        doc, at, n = _runs(part.column("runs"))
        np.add.at(fits, offsets[doc] + at, 1)
        np.add.at(fits, offsets[doc] + at + n, -1)
    else:
        long = np.diff(offsets) >= WINDOW
        np.add.at(fits, offsets[:-1][long], 1)
        np.add.at(fits, offsets[1:][long] - WINDOW + 1, -1)
    fits = np.cumsum(fits) > 0
    for begin in range(0, len(data) - WINDOW + 1, CHUNK):
        fit = fits[begin:begin + CHUNK]
        if not fit.any():
            continue
        ids = gram_ids(data[begin:begin + CHUNK + WINDOW - 1])
        ids16 = joined_ids(ids, 8)
        ids64 = joined_ids(joined_ids(ids16, 16), 32)
        lowest = joined_ids(ids16, GRAM - 16) & ~U64(CHUNK * 2 - 1)
        lowest |= np.arange(len(lowest), dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:len(lowest) - reach + width], lowest[reach - width:])[:len(ids64) - WINDOW + 64]
        fit = fit[:len(lowest)]
        edge = np.flatnonzero(np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (fit[1:] != fit[:-1]), [True])))
        at, n = edge[:-1], np.diff(edge)
        at, n = at[fit[at]], n[fit[at]]
        if not len(at):
            continue
        end = at + n - 1
        doc = np.searchsorted(offsets, at + begin, "right") - 1
        runs = np.zeros(len(at), RUN)
        # All windows of a run share the bytes from the anchor to the end of the last place it could have.
        common = WINDOW - reach + 1
        anchor = (lowest[at] & U64(CHUNK * 2 - 1)).astype(np.int64)
        runs["bucket"] = lowest[at] >> U64((CHUNK * 2).bit_length() - 1) if common < 64 else \
            mix(ids64[anchor] * ODD_2 + ids64[anchor + common - 64] * ODD_3)
        runs["later"] = mix(mix(ids64[at] * ODD_1 + ids64[at + WINDOW - 64] * ODD_2)
                            + mix(ids64[end] * ODD_3 + ids64[end + WINDOW - 64] * ODD_1) * ODD_2 + n.astype(np.uint64))
        runs["doc"], runs["sum"], runs["at"], runs["n"] = docs[doc], sums[doc], at + begin - offsets[doc], n
        yield runs


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first start and number of starts of each run in a column of lists."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), sizes), *(np.array(flat.field(f), np.int64) for f in ("at", "n")))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Refine the buckets of one slot and tell which runs repeat earlier ones."""
    new = []
    for batch in batches:
        for kind, payload in zip(batch.column("kind").to_pylist(), batch.column("payload").to_pylist()):
            if kind == "new":
                new.append(payload)
            else:
                yield _found(unpacked([payload], RUN), kind == "ask")
    if not new:
        return
    runs, first, bucket = _sorted(unpacked(new, RUN))
    yield _found(_joined(runs[_later(runs, first)]), False)
    several = (np.bincount(bucket[first]) > 1) | (np.bincount(bucket, runs["split"]) > 0)
    runs, bucket = runs[first], bucket[first]
    yield _found(_joined(runs[several[bucket] & (runs["split"] == 0)]), True)


def _found(runs: np.ndarray, ask: bool) -> pa.RecordBatch:
    columns = [runs["doc"], runs["sum"].astype(np.int64), runs["at"], runs["n"], np.full(len(runs), ask)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                      ["doc", "sum", "at", "n", "ask"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = text_bytes(part.column("text"))
        doc, at, n = _runs(part.column("runs"))
        cover = np.zeros(len(data) + 1, np.int32)
        np.add.at(cover, offsets[doc] + at, 1)
        np.add.at(cover, offsets[doc] + at + n + WINDOW - 1, -1)
        gone = np.cumsum(cover)[:-1] > 0
        # A run of removed bytes ends where its document does.
        change = np.zeros(len(data) + 1, bool)
        change[1:-1] = gone[1:] != gone[:-1]
        change[offsets] = True
        edge = np.flatnonzero(change)
        start, stop = edge[:-1], edge[1:]
        start, stop = start[gone[start]], stop[gone[start]]
        of = np.searchsorted(offsets, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - offsets[of]), pa.array(stop - offsets[of])], ["start", "stop"])
        counts = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=part.num_rows)))).astype(np.int32)
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone].tobytes())])
        yield pa.RecordBatch.from_arrays(
            [part.column("carried"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(counts), spans), kept],
            ["carried", "n_bytes", "removed", "kept"])

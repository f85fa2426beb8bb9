"""Search for benchmark passages in documents with Aho-Corasick automata.

An automaton holds every window of ``WINDOW`` successive words of the benchmark
texts, normalised and with spaces at both ends.  Each document is normalised the
same way and scanned; places found are mapped back to the original text.  A
benchmark too large for one automaton is divided into parts with one each, and
what they find in a text is united.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.staging import stored
from .arrays import slices, small_batches, with_text

WINDOW = 13
SHARE = 0.05
# An automaton takes some hundred times the size of its texts in each Python worker.
MOST_PART_BYTES = 4 << 20

# A-Z become a-z; other ASCII than letters and digits separates words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# What one part of the benchmark finds in a text.
FOUND = "mark long, sum long, turns array<long>, items array<string>"
FOUND_ARROW = pa.schema([("mark", pa.int64()), ("sum", pa.int64()), ("turns", pa.list_(pa.int64())),
                         ("items", pa.list_(pa.string()))])


def contamination(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
                  most_bytes: int = MOST_PART_BYTES) -> DataFrame:
    """``documents`` as a struct ``carried``, with the benchmark passages found in each.

    Adds ``n_words``; ``n_hit``, the words inside an occurrence of a window;
    ``items``, the ids (as strings, sorted) of the benchmark items with a window in
    the text; and ``hits``, the hit stretches as ``start`` and ``stop`` bytes of the
    UTF-8 text.  An item with fewer words than ``window`` is one window; one without
    words is none.  A null text has no words.  An item without an id marks words but
    is not listed.  The benchmark passes through the driver.  Documents are scanned
    once for each part of ``most_bytes`` of it.
    """
    small_batches(documents.sparkSession)
    items = benchmark.select(F.col(item_column).cast("string"), item_text_column).toLocalIterator()
    parts = _parts(((item, _normalised(text)) for item, text in items), window, most_bytes)
    carried = F.struct(*[documents[c] for c in documents.columns]).alias("carried")
    schema = StructType([documents.select(carried).schema["carried"], *StructType.fromDDL(
        "n_words long, n_hit long, items array<string>, hits array<struct<start: long, stop: long>>")])
    if len(parts) == 1:
        place = documents.columns.index(text_column)
        return documents.select(carried).mapInArrow(_scan(parts[0], window, uuid.uuid4().hex, place), schema)
    # Equal texts have equal hits, so these go by checksums of the text.
    text = F.coalesce(documents[text_column], F.lit(""))
    rows = documents.select(carried, text.alias("text"), F.xxhash64(text).alias("mark"), F.crc32(text).alias("sum"))
    found = reduce(DataFrame.unionByName, (
        rows.select("text", "mark", "sum").mapInArrow(_scan_part(part, window, uuid.uuid4().hex), FOUND)
        .withColumn("part", F.lit(i)) for i, part in enumerate(parts)))
    found = found.groupBy("mark", "sum", "part").agg(F.first(F.struct("turns", "items")).alias("found"))
    found = stored(found.groupBy("mark", "sum").agg(F.collect_list("found").alias("found")), "benchmark-hits")
    return rows.join(found, ["mark", "sum"], "left").select("carried", "text", "found").mapInArrow(_united, schema)


def is_contaminated(share: float = SHARE):
    """Whether at least ``share`` of a document's words are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share))


def _normalised(text: str | None) -> bytes:
    return b" %b " % b" ".join((text or "").encode("utf-8", "replace").translate(FOLDED).split())


def _parts(items: Iterable[tuple[str | None, bytes]], window: int, most: int) -> list[list[tuple[str | None, bytes]]]:
    """Normalised items in parts of at most ``most`` bytes, unless a single window is longer; at least one part."""
    parts, size = [[]], 0
    for item, text in items:
        for piece in _pieces(text, window, most):
            if parts[-1] and size + len(piece) > most:
                parts.append([])
                size = 0
            parts[-1].append((item, piece))
            size += len(piece)
    return parts


def _pieces(text: bytes, window: int, most: int) -> Iterator[bytes]:
    """A text longer than ``most`` bytes in pieces that overlap, so that each of its windows is in one."""
    if len(text) <= most:
        yield text
        return
    words = text.split()
    ends = np.cumsum([0, *(len(word) + 1 for word in words)])
    start = stop = 0
    while stop < len(words):
        start = max(0, stop - window + 1)
        stop = max(start + window, int(np.searchsorted(ends, ends[start] + most - 1, "right")) - 1)
        yield b" %b " % b" ".join(words[start:stop])


_made: dict[str, ahocorasick.Automaton] = {}


def _automaton(key: str, items: list, window: int) -> ahocorasick.Automaton:
    """The automaton of one part, made once in each Python worker, which holds one at a time."""
    if key not in _made:
        _made.clear()
        _made[key] = _built(items, window)
    return _made[key]


def _built(items: list, window: int) -> ahocorasick.Automaton:
    """An automaton of all windows of some items; bytes stand as Latin-1 characters."""
    owners: dict[bytes, set] = {}
    for item, text in items:
        words = text.split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(b" %b " % b" ".join(words[i:i + window]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for passage, ids in owners.items():
        automaton.add_word(passage.decode("latin-1"), (len(passage), ids))
    if owners:
        automaton.make_automaton()
    return automaton


def _scan(items: list, window: int, key: str, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, items, window)
        for part in slices(with_text(batches, place)):
            rows = []
            for text in part.column("text").to_pylist():
                plain = _normalised(text)
                rows.append(_result(text, plain, *_found(plain, automaton)))
            yield _as_batch(part.column("carried"), rows)
    return run


def _scan_part(items: list, window: int, key: str):
    """Texts with a window of one part of the benchmark, and where."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, items, window)
        for part in slices(batches):
            rows = []
            for text, mark, check in zip(*(part.column(c).to_pylist() for c in ("text", "mark", "sum"))):
                turns, ids = _found(_normalised(text), automaton)
                if len(turns):
                    rows.append({"mark": mark, "sum": check, "turns": turns.tolist(), "items": [x for x in ids if x is not None]})
            yield pa.RecordBatch.from_pylist(rows, FOUND_ARROW)
    return run


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with what all parts found in their texts."""
    for part in slices(batches):
        rows = []
        for text, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
            plain = _normalised(text)
            turns = np.array([x for f in found or () for x in f["turns"]], np.int64)
            ids = {x for f in found or () for x in f["items"]}
            rows.append(_result(text, plain, _turns(turns[::2], turns[1::2], _n_words(plain)), ids))
        yield _as_batch(part.column("carried"), rows)


def _as_batch(carried: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    n_words, n_hit, ids, hits = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [carried, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())),
         pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
        ["carried", "n_words", "n_hit", "items", "hits"])


def _n_words(plain: bytes) -> int:
    return plain.count(b" ") - 1 if len(plain) > 2 else 0


def _found(plain: bytes, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set]:
    """The turns (see :func:`_turns`) of the windows found in a normalised text, and the ids of their items."""
    places, ids = [], set()
    for last, (length, owners) in automaton.iter(plain.decode("latin-1")) if len(automaton) else ():
        places.append((last - length + 1, last))
        ids |= owners
    if not places:
        return np.zeros(0, np.int64), ids
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    return _turns(*np.searchsorted(spaces, np.array(places)).T, len(spaces) - 1), ids


def _turns(starts: np.ndarray, stops: np.ndarray, n_words: int) -> np.ndarray:
    """The union of runs of words: in turn the first word of a stretch and the first one after it."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    hit = np.concatenate(([False], np.cumsum(depth)[:-1] > 0, [False]))
    return np.flatnonzero(hit[1:] != hit[:-1])


def _result(text: str | None, plain: bytes, turns: np.ndarray, ids: set) -> tuple[int, int, list[str], list[dict]]:
    if not len(turns):
        return _n_words(plain), 0, [], []
    # The n-th word of the normalised text is the n-th of the original.
    inside = np.frombuffer(text.encode("utf-8", "replace").translate(FOLDED), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    hits = [{"start": int(edges[2 * a]), "stop": int(edges[2 * b - 1])} for a, b in zip(turns[::2], turns[1::2])]
    return _n_words(plain), int((turns[1::2] - turns[::2]).sum()), sorted(x for x in ids if x is not None), hits

"""Groups of near-copies: MinHash signatures, banding, exact confirmation, connected components.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``SIMILARITY``.  Documents with equal sets take one place
from the start, so thousands of copies cost no pair.  Candidates share a band of
minima; each is judged by its signature and then confirmed on the full sets.

Links only matter between documents that are not yet in one component.  A first
round therefore compares each document with one other: the member of its buckets
that meets most others, which in a group of copies is their common original.
What then still shares a bucket with another component is compared in blocks, each
inside one task, which returns no more links than join components there.  So the
rows that Spark moves never grow with the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.staging import stored
from .arrays import ODD_1, ODD_2, ODD_3, U64, byte_values, mix, slices, small_batches, text_bytes, word_hashes

WORDS = 5
SIMILARITY = 0.8
# Chance to miss a pair at similarity 0.8: (1 - 0.8 ** 6) ** 40, five in a million.
BANDS, ROWS = 40, 6
# Signatures estimate a similarity of 0.8 with a standard error of 0.026; pairs
# four errors below the threshold are not looked at again.
SLACK = 0.104
NO_ID = -(1 << 63)
SPACES = b" \t\n\v\f\r"

_rng = np.random.default_rng(20_240_102)
FACTORS = _rng.integers(0, 1 << 31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)

# Documents left after the first round meet again where one of these first minima is equal.
# Chance to miss a pair at similarity 0.8: 0.2 ** 8, three in a million.
KEYS = 8
# Bytes of shingles that one side of a comparison in a task holds.
BLOCK = 4 << 20

SKETCH = ("doc long, n_shingles long, same long, same2 long, bands array<long>, keys array<long>, "
          "signature array<long>")


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS,
                similarity: float = SIMILARITY) -> DataFrame:
    """The component of near-copies of every document.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id in its component.  Words are runs of bytes
    other than ASCII white space, with A-Z as a-z.  A text with fewer than
    ``words`` words has their whole sequence as its one shingle; one without words
    (null, empty, blank) has none and is linked with nothing.  A null id comes
    before all others.  Rows that share an id share their component.
    """
    spark = documents.sparkSession
    small_batches(spark)
    rows = documents.select(F.coalesce(F.col(id_column), F.lit(NO_ID)).cast("long").alias("doc"),
                            F.col(text_column).alias("text"))
    sketches = stored(rows.mapInArrow(_sketches(words), SKETCH), "sketches")
    # Tables of groups with several members are written, so that Spark can split the joins on large groups.
    copied = stored(sketches.where("n_shingles > 0").groupBy("same", "same2").agg(F.min("doc").alias("root"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "copies")
    roots = stored(sketches.select("doc", "n_shingles", "same", "same2").join(copied, ["same", "same2"], "left").select(
        "doc", "n_shingles", F.coalesce("root", "doc").alias("root")), "roots")

    singles = sketches.join(roots.where("doc = root and n_shingles > 0").select("doc"), "doc", "left_semi")
    members = singles.select("doc", F.explode("bands").alias("band"))
    buckets = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = stored(members.join(buckets, "band"), "members")
    meets = members.groupBy("doc").agg(F.sum("size").alias("meets"))
    sets = stored(rows.join(meets, "doc", "left_semi").mapInArrow(_sets(words),
                                                                       "doc long, same long, shingles binary"), "sets")

    links = _confirmed(_first_pairs(members, meets), sets, similarity)
    labels = connected_components(spark, links.select(F.col("doc").alias("src"), F.col("other").alias("dst")), [])
    links = labels.select(F.col("node").alias("doc"), F.col("label").alias("other")).unionByName(
        _joining_links(members, sketches, sets, labels, similarity))
    labels = connected_components(spark, links.select(F.col("doc").alias("src"), F.col("other").alias("dst")), [])
    return roots.join(labels, roots["root"] == labels["node"], "left").select(
        F.nullif("doc", F.lit(NO_ID)).alias(id_column), "n_shingles",
        F.nullif(F.coalesce("label", "root"), F.lit(NO_ID)).alias("component_id"))


def _first_pairs(members: DataFrame, meets: DataFrame) -> DataFrame:
    """Each document with the centre of its buckets that it shares most of them with.

    The centre of a bucket is the member that meets most others in all its buckets.
    """
    centres = stored(members.join(meets, "doc").groupBy("band").agg(F.max(F.struct("meets", "doc")).alias("centre"))
                     .select("band", F.col("centre.doc").alias("other")), "centres")
    return members.join(centres, "band").where("doc != other").groupBy("doc", "other").agg(F.count("*").alias("shared")).groupBy(
        "doc").agg(F.max_by("other", F.struct("shared", "other")).alias("other"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``doc``, ``other``) whose full sets are similar enough."""
    left, right = (sets.select(F.col("doc").alias(side), F.col("shingles").alias(f"of_{side}")) for side in ("doc", "other"))
    return pairs.join(left, "doc").join(right, "other").mapInArrow(_judged(round(similarity * 100)), "doc long, other long")


def _joining_links(members: DataFrame, sketches: DataFrame, sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Links between components, enough to join all that any link joins.

    Documents in a bucket with members of other components meet again in groups of
    equal minima.  A group is cut into blocks, and each two of its blocks are
    compared in one task.
    """
    labelled = members.join(labels, members["doc"] == labels["node"], "left").select(
        "band", "doc", F.coalesce("label", "doc").alias("part"))
    mixed = stored(labelled.groupBy("band").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("band"), "mixed")
    left = stored(labelled.join(mixed, "band", "left_semi").select("doc", "part").distinct(), "left")
    places = sketches.join(left, "doc").select(
        "doc", "same", "part", F.col("n_shingles").alias("n"), "keys", "signature", F.posexplode("keys").alias("place", "key")).distinct()
    groups = stored(places.groupBy("place", "key").agg(
        F.min("part").alias("a"), F.max("part").alias("b"), F.ceil(F.sum("n") * 8 / BLOCK).alias("blocks"))
        .where("a < b").select("place", "key", "blocks"), "groups")
    block, other = F.pmod(F.xxhash64("doc", "same"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    places = places.join(groups, ["place", "key"]).withColumn("block", block).withColumn("other", other)
    rows = places.join(sets, ["doc", "same"]).groupBy("place", "key", F.least("block", "other"), F.greatest("block", "other")).agg(
        F.collect_list(F.struct("doc", "part", "n", "keys", "signature", "shingles")).alias("rows"))
    return rows.select("place", "rows").mapInArrow(_compared(similarity), "doc long, other long")


def _compared(similarity: float):
    hundred = round(similarity * 100)
    # Different minima agree in four bits once in sixteen times.
    most = int(BANDS * ROWS * (1 - similarity + SLACK) * 15 / 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, rows in zip(batch.column("place").to_pylist(), batch.column("rows")):
                found = _links_within(place, rows.values, hundred, most)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["doc", "other"])
    return run


def _links_within(place: int, rows: pa.StructArray, hundred: int, most: int) -> list[tuple[int, int]]:
    """Links between documents of different parts, at most one for each two parts that they join.

    A pair counts only in the first group that it shares, so ``place`` leaves out
    what an earlier minimum brought together.
    """
    doc, part, size = (rows.field(name).to_numpy() for name in ("doc", "part", "n"))
    keys, signature = (rows.field(name).flatten().to_numpy().reshape(len(doc), -1) for name in ("keys", "signature"))
    shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("shingles")]
    names, part, counts = np.unique(part, return_inverse=True, return_counts=True)
    links = []
    # Members of the largest part are met by all others, so they need no turn of their own.
    for i in np.flatnonzero(part != counts.argmax()):
        near = (part != part[i]) & (100 * np.minimum(size, size[i]) >= hundred * np.maximum(size, size[i]))
        near = np.flatnonzero(near)
        near = near[~(keys[near, :place] == keys[i, :place]).any(axis=1)]
        near = near[_differing(signature[near], signature[i]) <= most]
        for j in near:
            if part[i] != part[j] and _similar(shingles[i], shingles[j], hundred):
                links.append((int(doc[i]), int(doc[j])))
                part[part == part[j]] = part[i]
    return links


def _differing(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """How many of the sixteen four-bit minima in each number differ from those of ``one``, summed for each row."""
    x = signatures.view(np.uint64) ^ one.view(np.uint64)
    x |= x >> U64(2)
    x |= x >> U64(1)
    return np.bitwise_count(x & U64(0x1111111111111111)).sum(axis=1)


def _similar(a: np.ndarray, b: np.ndarray, hundred: int) -> bool:
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= hundred * (len(both) - shared)


def _judged(hundred: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [_similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), hundred)
                    for a, b in zip(batch.column("of_doc"), batch.column("of_other"))]
            yield batch.select(["doc", "other"]).filter(pa.array(mask, pa.bool_()))
    return run


def _grams(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of some rows with the sorted 64-bit hashes of each one's shingles."""
    table = byte_values(SPACES)
    for part in slices(batches, most=1 << 19):
        doc, hashes = word_hashes(*text_bytes(part.column("text")), table)
        bounds = np.searchsorted(doc, np.arange(part.num_rows + 1))
        yield part.column("doc"), [_shingles(hashes[a:b], size) for a, b in zip(bounds, bounds[1:])]


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    size = min(size, len(words))
    grams = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        grams = mix(grams * ODD_2 + words[i:len(words) - size + 1 + i])
    return np.unique(grams)


def _digest(grams: np.ndarray, factor: np.uint64) -> int:
    return int(np.bitwise_xor.reduce(mix(grams * factor)).view(np.int64)) if len(grams) else 0


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, sets in _grams(batches, size):
            yield pa.RecordBatch.from_arrays([
                doc, pa.array([_digest(x, ODD_1) for x in sets], pa.int64()),
                pa.array([x.tobytes() for x in sets], pa.binary())], ["doc", "same", "shingles"])
    return run


def _sketches(size: int):
    lists = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, sets in _grams(batches, size):
            columns = zip(*(_sketch(x) for x in sets))
            yield pa.RecordBatch.from_arrays(
                [doc, *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [lists] * 3))],
                ["doc", "n_shingles", "same", "same2", "bands", "keys", "signature"])
    return run


def _sketch(grams: np.ndarray) -> tuple:
    """Size, two digests, band keys, first minima and signature of one document's set.

    The signature holds the last four bits of each minimum, sixteen to a number.
    """
    if not len(grams):
        return 0, 0, 0, *[np.zeros(0, np.int64)] * 3
    short = (grams >> U64(32)).astype(np.uint32)
    minima = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(minima, (FACTORS * short[i:i + 1024] + SHIFTS).min(axis=1), out=minima)
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T.astype(np.uint64):
        bands = mix(bands * ODD_3 + column)
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    signature = np.bitwise_or.reduce((minima.reshape(-1, 16) & np.uint32(15)).astype(np.uint64) << shifts, axis=1)
    return (len(grams), _digest(grams, ODD_1), _digest(grams, ODD_3), bands.view(np.int64), minima[:KEYS].astype(np.int64),
            signature.view(np.int64))

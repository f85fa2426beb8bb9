"""Judges urls by a list of rules for hosts and paths.

A rule names a host and the start of a path (``example.com/en/``) and says ``allow`` or
``block``.  It fits its host and all subdomains.  Every url therefore asks for a few
keys: the ends of its host with the starts of its path.  A blocked Bloom filter of the
listed rules lets nearly only those keys through that are listed; an exact hash join
removes the rest.  So the list may be long, and most urls never enter the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType
from xxhash import xxh3_64_intdigest

from ..sources.staging import stored
from .arrays import small_batches

# Blocks of 64 bits, of which a key sets four.  At 16 bits a key about one key in 200 that isn't
# listed passes.  The filter never outgrows 32 MiB: a longer list lets more keys through to the exact join.
BITS_SET, BITS_A_KEY, MOST_BLOCKS = 4, 16, 1 << 22


def judged_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow", url_column: str = "url") -> DataFrame:
    """Every row of ``urls`` as ``carried``, with ``host``, ``path``, the longest ``rule`` that fits and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; hosts are in small letters.  Of rules of equal length that with the
    longer host counts, of contradicting copies ``block``.  A rule with a null, or with a path that doesn't start with ``/``, fits nothing.  A url that no rule fits has a null rule and the
    verdict ``otherwise``.  The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, the path before the next
    ``?`` or ``#``; a url without ``://`` (null, empty) has neither.
    """
    spark = urls.sparkSession
    small_batches(spark)
    rules = rules.where("host != '' and verdict is not null and (path = '' or path like '/%')")
    rules = stored(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat("host", "path").alias("rule"), F.char_length("host").alias("host_length"), F.char_length("path").alias("path_length"),
        "verdict"), "url-rules")
    blocks = min(MOST_BLOCKS, max(1, -(-rules.count() * BITS_A_KEY // 64)))
    # Lengths are few, whatever the number of rules: they tell which starts of a path can be listed.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    listed = spark.sparkContext.broadcast(_filter(rules, blocks))
    rows = urls.select(F.struct("*").alias("carried"), F.col(url_column).alias("url"))
    judged = StructType([rows.schema["carried"]]).add("host", "string").add("path", "string").add(
        "keys", ArrayType(StringType()))
    rows = stored(rows.mapInArrow(_possible(listed, lengths), judged), "urls")
    asked = rows.select("host", "path", F.explode("keys").alias("rule")).distinct()
    verdicts = stored(asked.join(rules, "rule").groupBy("host", "path").agg(F.max(F.struct(
        F.char_length("rule"), "host_length", "rule", "verdict")).alias("best")).select("host", "path", "best.rule", "best.verdict"), "verdicts")
    return rows.join(verdicts, ["host", "path"], "left").select(
        "carried", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def _bits(keys: list[str], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of every key and the bits that it sets there."""
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    bits = np.zeros(len(keys), np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return (hashes >> np.uint64(32)) % np.uint64(blocks), bits


def _filter(rules: DataFrame, blocks: int) -> np.ndarray:
    """The filter over all rules; Spark unites the bits of each block, so at most ``blocks`` numbers arrive here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch.column("rule").to_pylist(), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    united = rules.select("rule").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(blocks, np.uint64)
    table[united.column("block").to_numpy()] = united.column("bits").to_numpy().view(np.uint64)
    return table


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in small letters) and path of a url."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def _keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """What rules that fit may be called: every end of the host with every start of the path that has a listed length."""
    labels = host.split(".")
    ends = [".".join(labels[i:]) for i in range(len(labels))]
    return [end + path[:n] for end in ends for n in lengths if n <= len(path)]


def _possible(listed, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = listed.value
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            keys = [_keys(host, path, lengths) if host else [] for host, path in parts]
            flat = [key for some in keys for key in some]
            block, bits = _bits(flat, len(table))
            passed = iter((table[block.astype(np.int64)] & bits) == bits)
            kept = [[key for key in some if next(passed)] for some in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                 pa.array(kept, pa.list_(pa.string()))], ["carried", "host", "path", "keys"])
    return run

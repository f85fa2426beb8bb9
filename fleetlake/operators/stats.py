"""Exact order statistics without sorting a whole group in one task.

``nearest_rank_percentiles`` finds, per group, the smallest value ``v`` with at
least ``p`` of the group's values ``<= v``.  Values are 64-bit integers (for
example microsecond delays).  The value is found a chunk of bits at a time: a
histogram of the next bits of the values still in play is counted per group
(a partial-then-final aggregate), a running sum over at most 2**20 histogram
rows picks the bin that holds the wanted rank, and only rows of that bin take
part in the next round.  Delays spanning less than 2**40 microseconds (twelve
days) need two rounds, and no task ever holds more than one group's
histogram.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of the value resolved per round: a round's histogram has at most 2**CHUNK_BITS bins per group.
CHUNK_BITS = 20


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                   extra: Column | None = None) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL.

    The result keeps the left side's key columns; for a full outer join the
    right side's keys stay too, as ``_r_<key>``, to be coalesced by the caller.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    if extra is not None:
        cond = cond & extra
    joined = left.join(r, cond, how)
    return joined if how == "full" else joined.drop(*[f"_r_{k}" for k in keys])


def _shift_right(col: Column, bits: Column) -> Column:
    return F.call_function("shiftright", col, bits)


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             percents: dict[str, float]) -> DataFrame:
    """Per group of ``keys``: one column per entry of ``percents`` holding the exact
    nearest-rank percentile of the non-NULL long column ``value``.

    Values are taken relative to their group's minimum, so only the bits the
    group's range needs are searched, ``CHUNK_BITS`` per round from the top;
    the number of rounds follows the widest range (one number read back).
    """
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("_v"))
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    stats = stats.withColumn("_bits", F.length(F.bin(F.col("_max") - F.col("_min"))))
    widest = stats.agg(F.max("_bits")).collect()[0][0]
    if widest is None:
        return df.sparkSession.createDataFrame([], df.select(*keys).schema.add("_dummy", "long")) \
            .drop("_dummy").select(*keys, *[F.lit(None).cast("long").alias(p) for p in percents])
    rel = join_null_safe(data, stats.select(*keys, "_min", "_bits"), keys) \
        .select(*keys, (F.col("_v") - F.col("_min")).alias("_r"), "_bits")
    targets = stats.select(*keys, "_min", "_bits", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_p"),
                 F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("_n"))).cast("long").alias("_k"))
        for name, p in percents.items()])).alias("_t")).select(
        *keys, "_min", "_bits", "_t._p", "_t._k", F.lit(0).cast("long").alias("_prefix"))
    rounds = max(1, -(-int(widest) // CHUNK_BITS))
    for level in range(rounds):
        # Bits still below the part resolved so far, and below this round's chunk.
        above = F.greatest(F.lit(0), F.col("_bits") - CHUNK_BITS * level)
        below = F.greatest(F.lit(0), F.col("_bits") - CHUNK_BITS * (level + 1))
        chunk = _shift_right(F.col("_r"), below).bitwiseAND(F.lit((1 << CHUNK_BITS) - 1))
        in_play = join_null_safe(rel, targets.drop("_bits"), keys,
                                 extra=_shift_right(F.col("_r"), above) == F.col("_prefix"))
        hist = in_play.groupBy(*keys, "_min", "_p", "_k", "_prefix", "_bits", chunk.alias("_chunk")).agg(
            F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*keys, "_p").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        picked = hist.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        width = above - below
        targets = picked.select(
            *keys, "_min", "_bits", "_p",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            F.call_function("shiftleft", F.col("_prefix"), width).bitwiseOR(F.col("_chunk")).alias("_prefix"),
        )
    result = targets.select(*keys, "_p", (F.col("_min") + F.col("_prefix")).alias("_v"))
    return result.groupBy(*keys).pivot("_p", list(percents)).agg(F.first("_v"))

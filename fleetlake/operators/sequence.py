"""Ordered sequences split into time buckets.

Many jobs walk a key's rows in order: pair each ping with the one before it,
number the rows, find the first and last.  A window partitioned by the key
alone sends a whole key to one task, and one vehicle may send a large share
of all pings.  Here every key is cut into buckets (by default the UTC hour of
the sort time, which is the leading sort key, so buckets are ordered the same
way as rows):

* a window over ``(key, bucket)`` numbers rows and pairs neighbours inside a
  bucket; a bucket holds at most the pings of one hour of one key;
* one aggregate per ``(key, bucket)`` keeps the bucket's size and its first
  and last rows; it needs no new shuffle, since the window already
  partitioned the rows on the same columns;
* a window over those bucket rows, partitioned by key, links each bucket to
  the one before it: the pair that crosses the boundary and the number of
  rows before the bucket.  This table has one row per key and hour, so it is
  small even for the busiest vehicle.

Consumers combine the in-bucket rows with the bucket links; nothing is ever
gathered per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import hour_index
from .stats import join_null_safe

RN = "_rn"
BUCKET = "_bucket"
PREV = "_prev"
NEXT = "_next"


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


@dataclass
class Sequence:
    """Rows of ``keys`` in ``order``, bucketed by ``bucket`` for parallelism.

    ``carry`` names the columns kept for the previous row, the first row and
    the last row of each bucket.  Where keys and sort time are never NULL,
    ``nullable=False`` lets rows stay where the window put them when bucket
    figures are joined to them; a NULL-safe join would shuffle every row again.
    """

    df: DataFrame
    keys: list[str]
    order: list[str]
    carry: list[str]
    bucket: Column | None = None
    nullable: bool = True

    def __post_init__(self) -> None:
        bucket = self.bucket if self.bucket is not None else hour_index(self.order[0])
        w = Window.partitionBy(*self.keys, BUCKET).orderBy(*_order(self.order))
        carried = F.struct(*[F.col(c) for c in self.carry])
        rows = self.df.withColumn(BUCKET, bucket)
        if not self.nullable:
            # Drops nothing. Spark adds this filter to one side of a join by itself; on both sides their shuffles are equal.
            rows = rows.where(F.col(BUCKET).isNotNull())
        self.rows = (
            rows.withColumn(RN, F.row_number().over(w))
            .withColumn(PREV, F.lag(carried).over(w))
            .withColumn(NEXT, F.lead(carried).over(w))
        )

    def edges(self, *extra: Column) -> DataFrame:
        """Per (key, bucket): row count ``_n``, ``_first`` and ``_last`` rows, plus ``extra`` aggregates."""
        carried = F.struct(*[F.col(c) for c in self.carry])
        return self.rows.groupBy(*self.keys, BUCKET).agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(carried, F.col(RN)).alias("_first"),
            F.max_by(carried, F.col(RN)).alias("_last"),
            *extra,
        )

    def links(self, edges: DataFrame) -> DataFrame:
        """Bucket rows with ``_prev_last`` (last row of the previous bucket),
        ``_offset`` (rows of the key before this bucket) and ``_total`` (rows of the key)."""
        w = Window.partitionBy(*self.keys).orderBy(BUCKET)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*self.keys)
        return (
            edges.withColumn("_prev_last", F.lag("_last").over(w))
            .withColumn("_next_first", F.lead("_first").over(w))
            .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))
            .withColumn("_total", F.sum("_n").over(whole).cast("long"))
        )

    def join_buckets(self, rows: DataFrame, small: DataFrame) -> DataFrame:
        """``rows`` with the columns that ``small`` has for their (key, bucket)."""
        on = [*self.keys, BUCKET]
        return join_null_safe(rows, small, on) if self.nullable else rows.join(small, on)

    def positioned(self, links: DataFrame | None = None) -> DataFrame:
        """Every row with its 1-based position ``_seq`` in the key, the key's size
        ``_total``, and the previous row ``_prev`` and next row ``_next`` across
        bucket boundaries too."""
        if links is None:
            links = self.links(self.edges())
        small = links.select(*self.keys, BUCKET, "_offset", "_total", "_n",
                             F.col("_prev_last").alias("_bprev"), F.col("_next_first").alias("_bnext"))
        joined = self.join_buckets(self.rows, small)
        return (
            joined.withColumn("_seq", (F.col("_offset") + F.col(RN)).cast("long"))
            .withColumn(PREV, F.when(F.col(RN) == 1, F.col("_bprev")).otherwise(F.col(PREV)))
            .withColumn(NEXT, F.when(F.col(RN) == F.col("_n"), F.col("_bnext")).otherwise(F.col(NEXT)))
            .drop("_bprev", "_bnext", "_offset", "_n")
        )

    def pairs(self, links: DataFrame | None = None) -> DataFrame:
        """Every pair of consecutive rows of a key, as ``keys``, ``prev`` and ``cur`` structs of the carried columns.

        Pairs inside a bucket come from the in-bucket window; pairs across a
        bucket boundary come from the bucket links, so no row is joined back.
        """
        if links is None:
            links = self.links(self.edges())
        carried = F.struct(*[F.col(c) for c in self.carry])
        inner = self.rows.where(F.col(RN) > 1).select(
            *self.keys, F.col(PREV).alias("prev"), carried.alias("cur"))
        across = links.where(F.col("_prev_last").isNotNull()).select(
            *self.keys, F.col("_prev_last").alias("prev"), F.col("_first").alias("cur"))
        return inner.unionByName(across)

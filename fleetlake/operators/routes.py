"""Recurring service routes: trips of any vehicle that cover nearly the same places.

A trip is summarised by the set of grid cells its pings fall in.  Similar
sets are found with MinHash signatures and banding (locality-sensitive
hashing): trips that agree on every signature entry of some band share a
bucket.  Two trips of a bucket are linked when the Jaccard similarity of their
cell sets is at least ``min_similarity``.  Routes are the connected components of
the links.  Two trips right at the limit share a bucket in 99 of 100 cases, more
similar ones nearly always.

Links only matter between trips that are not yet in one route.  A first round
therefore compares each trip with the smallest one of its buckets; a second one
with one trip of every other route that has several in a bucket; a last one with
all trips of other routes.  So no two trips that share a bucket stay unlinked, and the
many trips of one route are not paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import state_root
from ..sources.staging import stored
from .components import connected_components
from .paths import trip_pings

# Grid cell size in degrees, signature length, rows per band and similarity to keep a link.
CELL_DEG = 0.005
SIGNATURE = 32
BAND_ROWS = 2
MIN_SIMILARITY = 0.5


def trip_cells(bronze: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Distinct grid cells visited by each trip, keyed by ``trip`` = vehicle id '#' trip number."""
    p = trip_pings(bronze)
    cell = F.concat_ws(":", F.floor(F.col("latitude") / cell_deg).cast("long"),
                       F.floor(F.col("longitude") / cell_deg).cast("long"))
    return p.select(F.concat_ws("#", "vehicle_id", F.col("trip_no").cast("string")).alias("trip"),
                    "vehicle_id", cell.alias("cell")).distinct()


def signatures(cells: DataFrame, length: int = SIGNATURE) -> DataFrame:
    """Each trip's set of cells (as hashes) and its MinHash signature (minimum of ``length`` seeded hashes)."""
    hashed = cells.select("trip", "vehicle_id", "cell", *[F.xxhash64(F.lit(i), "cell").alias(f"_h{i}") for i in range(length)])
    agg = hashed.groupBy("trip", "vehicle_id").agg(
        F.collect_set(F.xxhash64("cell")).alias("cells"), *[F.min(f"_h{i}").alias(f"_h{i}") for i in range(length)])
    return agg.select(
        "trip", "vehicle_id", "cells", F.array(*[F.col(f"_h{i}") for i in range(length)]).alias("sig"))


def route_clusters(spark: SparkSession, sigs: DataFrame, band_rows: int = BAND_ROWS,
                   min_similarity: float = MIN_SIMILARITY, signature_length: int = SIGNATURE) -> DataFrame:
    """Trips grouped into routes: ``vehicle_id``, ``trip_no``, ``route_id``, ``route_trips``, ``route_vehicles``.

    Signatures (one small row per trip) are checkpointed once, since the
    banding, the link checks and the final roll-up all read them.
    """
    state_root(spark)
    bands = signature_length // band_rows
    sigs = sigs.withColumn("buckets", F.array(*[
        F.xxhash64(F.lit(b), *[F.col("sig")[b * band_rows + r] for r in range(band_rows)]) for b in range(bands)])).checkpoint()
    # Only names go through the search for shared buckets; cells join those that are left.
    members = sigs.select("trip", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("trip").alias("low"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(shared.drop("size"), "bucket")
    members = stored(members.join(sigs.select("trip", "cells", "buckets"), "trip"), "trip-buckets")

    pairs = members.where("trip > low").select("trip", "cells", F.col("low").alias("other")).distinct()
    its = sigs.select(F.col("trip").alias("other"), F.col("cells").alias("its_cells"))
    links = pairs.join(its, "other").where(_alike(min_similarity)).select("trip", "other")
    for one_each in (True, False):
        labels = _routes(spark, links)
        links = labels.toDF("trip", "other").unionByName(_apart(members, labels, min_similarity, one_each))
    labels = _routes(spark, links).toDF("trip", "route_id")
    members = labels.join(sigs.select("trip", "vehicle_id"), "trip")
    sizes = members.groupBy("route_id").agg(F.count(F.lit(1)).alias("route_trips"),
                                            F.count_distinct("vehicle_id").alias("route_vehicles"))
    return members.join(sizes, "route_id").select(
        "vehicle_id", F.element_at(F.split("trip", "#"), -1).cast("int").alias("trip_no"),
        "route_id", "route_trips", "route_vehicles")


def _routes(spark: SparkSession, links: DataFrame) -> DataFrame:
    return connected_components(spark, links.select(F.col("trip").alias("src"), F.col("other").alias("dst")), [])


def _alike(min_similarity: float) -> Column:
    """Whether the sets ``cells`` and ``its_cells`` are similar enough."""
    shared = F.size(F.array_intersect("cells", "its_cells"))
    return shared >= min_similarity * (F.size("cells") + F.size("its_cells") - shared)


def _apart(members: DataFrame, labels: DataFrame, min_similarity: float, one_each: bool) -> DataFrame:
    """Links between trips that share a bucket and lie in different routes."""
    routed = members.join(labels, members["trip"] == labels["node"], "left").select(
        "bucket", "trip", "cells", "buckets", F.coalesce("label", "trip").alias("route"))
    mixed = routed.groupBy("bucket").agg(F.min("route").alias("a"), F.max("route").alias("b")).where("a < b").select("bucket")
    routed = stored(routed.join(mixed, "bucket", "left_semi"), "trips-apart")
    its = routed
    if one_each:
        # The hash with the bucket picks another trip of a route in each bucket.
        its = routed.groupBy("bucket", "route").agg(
            F.min_by(F.struct("trip", "cells", "buckets"), F.xxhash64("bucket", "trip")).alias("one"),
            F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket", "route", "one.*")
        chosen = F.col("route") != F.col("its_route")
    else:
        # A pair that shares several buckets comes from one of them only.
        chosen = (F.col("route") < F.col("its_route")) & (
            F.col("bucket") == F.array_min(F.array_intersect("buckets", "its_buckets")))
    its = its.select("bucket", F.col("trip").alias("other"), F.col("cells").alias("its_cells"),
                     F.col("buckets").alias("its_buckets"), F.col("route").alias("its_route"))
    return routed.join(its, "bucket").where(chosen & _alike(min_similarity)).select("trip", "other").distinct()

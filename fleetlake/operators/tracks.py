"""Tracks: a vehicle's pings inside one operating period, in time order.

A *ping* is a vehicle ``update`` event.  A ping belongs to every operating
period row of its organization whose closed bounds cover its location time;
repeated period rows repeat the ping.  A *track* is all matches of one
(vehicle id, period id), organizations merged, ordered by location time, then
sent time, latitude and longitude (NULLs first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_m, haversine_sql
from ..functions.time import utc_day
from .sequence import BUCKET, PREV, RN, Sequence
from .silver import PERIOD_KIND, VEHICLE_KIND

TRACK_KEYS = ["vehicle_id", "operating_period_id"]
TRACK_ORDER = ["location_updated_at", "event_created_at", "latitude", "longitude"]
POINT = ["latitude", "longitude", "location_updated_at", "event_created_at"]


def pings_from_bronze(bronze: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Vehicle updates with an id, one row per bronze row, and its columns ``also``."""
    return bronze.where(
        (F.col("on") == VEHICLE_KIND) & (F.col("event") == "update") & F.col("data.id").isNotNull()
    ).select(
        F.col("data.id").alias("vehicle_id"),
        "organization_id",
        F.col("data.location.lat").alias("latitude"),
        F.col("data.location.lng").alias("longitude"),
        F.col("data.location.at").alias("location_updated_at"),
        F.col("at").alias("event_created_at"),
        *also,
    )


def pings_from_silver(vehicle_events: DataFrame) -> DataFrame:
    """The same pings, taken from the silver vehicle table."""
    return vehicle_events.where(
        (F.col("event_type") == "update") & F.col("event_id").isNotNull()
    ).select(
        F.col("event_id").alias("vehicle_id"),
        "organization_id", "latitude", "longitude", "location_updated_at", "event_created_at",
    )


def periods_from_bronze(bronze: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Operating-period rows with an id, any event, repeats kept, and the columns ``also``."""
    return bronze.where((F.col("on") == PERIOD_KIND) & F.col("data.id").isNotNull()).select(
        F.col("data.id").alias("operating_period_id"),
        "organization_id",
        F.col("event").alias("period_event"),
        F.col("data.start").alias("period_start"),
        F.col("data.finish").alias("period_finish"),
        F.col("at").alias("period_created_at"),
        *also,
    )


def periods_from_silver(period_events: DataFrame) -> DataFrame:
    """The same period rows, taken from the silver period table."""
    return period_events.where(F.col("event_id").isNotNull()).select(
        F.col("event_id").alias("operating_period_id"),
        "organization_id",
        F.col("event_type").alias("period_event"),
        F.col("operating_period_started_at").alias("period_start"),
        F.col("operating_period_finished_at").alias("period_finish"),
        F.col("event_created_at").alias("period_created_at"),
    )


def period_days(periods: DataFrame, pings: DataFrame) -> DataFrame:
    """One row per period row and UTC day it touches, for days on which its organization sent ``pings``.

    Rows that cannot match anything (NULL organization or bounds, finish before
    start) are dropped first.  A ping has exactly one day, so joining on
    (organization, day) and then testing the exact bounds finds each match
    once, and spreads a busy organization over its days.  A period without a
    real end takes no more rows than its organization has days with pings, however
    far a wrong clock dates one of them.
    """
    present = pings.where(F.col("organization_id").isNotNull() & F.col("location_updated_at").isNotNull()).groupBy(
        "organization_id").agg(F.collect_set(utc_day("location_updated_at")).alias("_days"))
    valid = periods.where(F.col("period_start") <= F.col("period_finish"))
    touched = F.filter("_days", lambda day: (day >= utc_day("period_start")) & (day <= utc_day("period_finish")))
    return valid.join(present, "organization_id").withColumn("_day", F.explode(touched)).select(*periods.columns, "_day")


def assign_to_periods(pings: DataFrame, periods: DataFrame, also: tuple[str, ...] = (),
                      of_ping: tuple[str, ...] = ()) -> DataFrame:
    """Point-in-interval join: each ping with every period row covering it, the columns ``also`` of that row and
    ``of_ping`` of the ping.

    Equi-join on (organization, UTC day) followed by the closed-bounds test.
    Spark decides at run time whether the period side is small enough to
    broadcast; otherwise both sides are shuffled on the key and adaptive
    execution splits skewed (organization, day) partitions.
    """
    p = pings.where(F.col("organization_id").isNotNull() & F.col("location_updated_at").isNotNull()) \
        .withColumn("_day", utc_day("location_updated_at"))
    d = period_days(periods, pings).select(
        "operating_period_id", F.col("organization_id").alias("_porg"), "period_event",
        "period_start", "period_finish", "_day", *also)
    joined = p.join(
        d,
        (p["organization_id"] == d["_porg"]) & (p["_day"] == d["_day"])
        & (p["location_updated_at"] >= d["period_start"])
        & (p["location_updated_at"] <= d["period_finish"]),
        "inner",
    )
    return joined.select(
        "vehicle_id", "operating_period_id", p["organization_id"], "latitude", "longitude",
        "location_updated_at", "event_created_at", "period_event", *also, *of_ping,
    )


def track_sequence(matches: DataFrame, keys: list[str] | None = None, bucket: Column | None = None) -> Sequence:
    """Matches as ordered tracks, bucketed by hour of location time or by ``bucket``."""
    return Sequence(matches, keys or TRACK_KEYS, TRACK_ORDER, POINT, bucket)


def track_metrics(matches: DataFrame, keys: list[str] | None = None, bucket: Column | None = None) -> DataFrame:
    """Per track of two or more pings: distance, segment count, endpoints and span.

    The distance sums non-NULL segment metres (NULL if none); the update count
    is pings minus one; the start is the second ping's location time and the
    finish the last ping's.  Segments inside an hour are summed per bucket,
    segments across hours come from the bucket links, then the buckets of a
    track are combined by a partial-then-final aggregate.  Where pings are sparse,
    a longer ``bucket`` leaves fewer rows to combine.
    """
    keys = keys or TRACK_KEYS
    seq = track_sequence(matches, keys, bucket)
    seq.rows = seq.rows.withColumn(
        "_d", haversine_m(F.col(f"{PREV}.latitude"), F.col(f"{PREV}.longitude"), "latitude", "longitude"))
    edges = seq.edges(
        F.max(F.when(F.col(RN) == 2, F.col("location_updated_at"))).alias("_second_at"),
        F.sum("_d").alias("_dsum"),
        F.count("_d").alias("_dcnt"),
    )
    links = seq.links(edges).withColumn(
        "_bd", haversine_m(F.col("_prev_last.latitude"), F.col("_prev_last.longitude"),
                           F.col("_first.latitude"), F.col("_first.longitude")))
    agg = links.groupBy(*keys).agg(
        F.sum("_n").alias("_pings"),
        (F.sum("_dcnt") + F.count("_bd")).alias("_segments_with_distance"),
        (F.sum(F.coalesce("_dsum", F.lit(0.0))) + F.sum(F.coalesce("_bd", F.lit(0.0)))).alias("_dist"),
        F.min_by("_first", BUCKET).alias("_f"),
        F.max_by("_last", BUCKET).alias("_l"),
        F.max(F.when((F.col("_offset") == 0) & (F.col("_n") >= 2), F.col("_second_at"))
              .when(F.col("_offset") == 1, F.col("_first.location_updated_at"))).alias("_started"),
    )
    return agg.where(F.col("_pings") >= 2).select(
        *keys,
        F.when(F.col("_segments_with_distance") > 0, F.col("_dist")).alias("total_distance_meter"),
        (F.col("_pings") - 1).cast("long").alias("total_vehicles_updates"),
        F.col("_f.latitude").alias("first_event_latitude"),
        F.col("_f.longitude").alias("first_event_longitude"),
        F.col("_l.latitude").alias("last_event_latitude"),
        F.col("_l.longitude").alias("last_event_longitude"),
        F.col("_started").alias("vehicle_started_at"),
        F.col("_l.location_updated_at").alias("vehicle_finished_at"),
    )


def ranked_pings(matches: DataFrame) -> DataFrame:
    """Every match with its position from the start (``row_num_asc``) and from the end."""
    seq = track_sequence(matches)
    pos = seq.positioned()
    return pos.select(
        *TRACK_KEYS, "latitude", "longitude", "location_updated_at", "event_created_at",
        F.col("_seq").cast("int").alias("row_num_asc"),
        (F.col("_total") - F.col("_seq") + 1).cast("int").alias("row_num_desc"),
    )


def segments(matches: DataFrame) -> DataFrame:
    """Every segment between consecutive pings of a track, numbered by the later ping."""
    seq = track_sequence(matches)
    pos = seq.positioned().where(F.col("_seq") >= 2)
    return pos.select(
        *TRACK_KEYS,
        F.col("_seq").cast("int").alias("seq"),
        F.col(f"{PREV}.latitude").alias("from_latitude"),
        F.col(f"{PREV}.longitude").alias("from_longitude"),
        F.col(f"{PREV}.location_updated_at").alias("from_at"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        F.col("location_updated_at").alias("to_at"),
        ((F.unix_micros("location_updated_at") - F.unix_micros(F.col(f"{PREV}.location_updated_at")))
         / F.lit(1e6)).alias("seconds"),
        haversine_m(F.col(f"{PREV}.latitude"), F.col(f"{PREV}.longitude"),
                    "latitude", "longitude").alias("distance_meters"),
    )


def segment_distances(matches: DataFrame) -> DataFrame:
    """Segment metres of every track (keys and ``distance_meters`` only), without numbering."""
    pairs = track_sequence(matches).pairs()
    return pairs.select(
        *TRACK_KEYS,
        haversine_m(F.col("prev.latitude"), F.col("prev.longitude"),
                    F.col("cur.latitude"), F.col("cur.longitude")).alias("distance_meters"),
    )


def _track_order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in TRACK_ORDER])


def endpoints(matches: DataFrame) -> DataFrame:
    """First and last ping of every track, one-ping tracks included (one aggregate, no window)."""
    point = F.struct("latitude", "longitude", "location_updated_at")
    agg = matches.groupBy(*TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("pings"),
        F.min_by(point, _track_order_struct()).alias("_f"),
        F.max_by(point, _track_order_struct()).alias("_l"),
    )
    return agg.select(
        *TRACK_KEYS, "pings",
        F.col("_f.latitude").alias("first_latitude"),
        F.col("_f.longitude").alias("first_longitude"),
        F.col("_f.location_updated_at").alias("first_at"),
        F.col("_l.latitude").alias("last_latitude"),
        F.col("_l.longitude").alias("last_longitude"),
        F.col("_l.location_updated_at").alias("last_at"),
    )


def lone_pings(matches: DataFrame) -> DataFrame:
    """Tracks with exactly one match, with that ping's organization and position."""
    agg = matches.groupBy(*TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct("organization_id", "latitude", "longitude", "location_updated_at")).alias("_p"),
    )
    return agg.where(F.col("_n") == 1).select(*TRACK_KEYS, "_p.*")


def bounding_boxes(matches: DataFrame) -> DataFrame:
    """Latitude and longitude ranges of each track's located pings."""
    located = matches.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.abs("latitude") <= 90))
    return located.groupBy(*TRACK_KEYS).agg(
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.count(F.lit(1)).alias("located_pings"),
    )



# Reference SQL (DuckDB dialect) over the bronze table registered as ``api_events``.
# Tracks are numbered with ROW_NUMBER and paired by rank, independently of the
# bucketed plan above.
PINGS_CTE = """pings AS (
  SELECT data.id AS vehicle_id, organization_id, data.location.lat AS latitude,
         data.location.lng AS longitude, data.location."at" AS location_updated_at,
         "at" AS event_created_at
  FROM api_events WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL)"""

PERIODS_CTE = """periods AS (
  SELECT data.id AS operating_period_id, organization_id, event AS period_event,
         data."start" AS period_start, data.finish AS period_finish, "at" AS period_created_at
  FROM api_events WHERE "on" = 'operating_period' AND data.id IS NOT NULL)"""

MATCHES_CTE = PINGS_CTE + """,
""" + PERIODS_CTE + """,
matches AS (
  SELECT p.vehicle_id, q.operating_period_id, p.organization_id, p.latitude, p.longitude,
         p.location_updated_at, p.event_created_at, q.period_event
  FROM pings p JOIN periods q ON p.organization_id = q.organization_id
   AND p.location_updated_at BETWEEN q.period_start AND q.period_finish)"""

RANKED_CTE = MATCHES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, operating_period_id
            ORDER BY location_updated_at ASC NULLS FIRST, event_created_at ASC NULLS FIRST,
                     latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY vehicle_id, operating_period_id) AS n
  FROM matches)"""

SEGMENTS_CTE = RANKED_CTE + """,
segs AS (
  SELECT b.vehicle_id, b.operating_period_id, b.rn AS seq,
         a.latitude AS from_latitude, a.longitude AS from_longitude, a.location_updated_at AS from_at,
         b.latitude AS to_latitude, b.longitude AS to_longitude, b.location_updated_at AS to_at,
         (epoch_us(b.location_updated_at) - epoch_us(a.location_updated_at)) / 1e6 AS seconds,
         """ + haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude") + """ AS distance_meters
  FROM ranked a JOIN ranked b ON a.vehicle_id = b.vehicle_id
   AND a.operating_period_id = b.operating_period_id AND a.rn = b.rn - 1)"""

ASSIGN_PINGS_TO_PERIODS_SQL = "WITH " + MATCHES_CTE + """
SELECT vehicle_id, operating_period_id, organization_id, latitude, longitude,
       timezone('UTC', location_updated_at) AS location_updated_at,
       timezone('UTC', event_created_at) AS event_created_at, period_event
FROM matches"""

RANKED_TRACK_PINGS_SQL = "WITH " + RANKED_CTE + """
SELECT vehicle_id, operating_period_id, latitude, longitude,
       timezone('UTC', location_updated_at) AS location_updated_at,
       timezone('UTC', event_created_at) AS event_created_at,
       CAST(rn AS INTEGER) AS row_num_asc, CAST(n - rn + 1 AS INTEGER) AS row_num_desc
FROM ranked"""

TRACK_SEGMENTS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT vehicle_id, operating_period_id, CAST(seq AS INTEGER) AS seq, from_latitude, from_longitude,
       timezone('UTC', from_at) AS from_at, to_latitude, to_longitude, timezone('UTC', to_at) AS to_at,
       seconds, distance_meters
FROM segs"""

TRACK_ENDPOINTS_SQL = "WITH " + RANKED_CTE + """
SELECT vehicle_id, operating_period_id, CAST(max(n) AS BIGINT) AS pings,
       max(CASE WHEN rn = 1 THEN latitude END) AS first_latitude,
       max(CASE WHEN rn = 1 THEN longitude END) AS first_longitude,
       timezone('UTC', max(CASE WHEN rn = 1 THEN location_updated_at END)) AS first_at,
       max(CASE WHEN rn = n THEN latitude END) AS last_latitude,
       max(CASE WHEN rn = n THEN longitude END) AS last_longitude,
       timezone('UTC', max(CASE WHEN rn = n THEN location_updated_at END)) AS last_at
FROM ranked GROUP BY vehicle_id, operating_period_id"""

LONE_PING_TRACKS_SQL = "WITH " + RANKED_CTE + """
SELECT vehicle_id, operating_period_id, organization_id, latitude, longitude,
       timezone('UTC', location_updated_at) AS location_updated_at
FROM ranked WHERE n = 1"""

TRACK_BOUNDING_BOXES_SQL = "WITH " + MATCHES_CTE + """
SELECT vehicle_id, operating_period_id, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       CAST(count(*) AS BIGINT) AS located_pings
FROM matches
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90
GROUP BY vehicle_id, operating_period_id"""

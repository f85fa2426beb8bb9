"""Line services: where trips lead, how many vehicles run at once, how much of a period a vehicle reports.

Trips are those of :func:`~fleetlake.operators.paths.trip_pings`.  A trip belongs to the organization of its first
ping, and a vehicle makes one trip at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, day_start, truncate_micros, utc_day
from ..sources.staging import stored
from .paths import TRIP_SESSIONS_SQL, trip_pings
from .sequence import PREV, Sequence
from .stats import join_null_safe, nearest_rank_percentiles
from .tracks import TRACK_ORDER, assign_to_periods

CELLS_PER_DEGREE = 100
TRIP = ["vehicle_id", "trip_no"]


def cell(degrees: str | Column) -> Column:
    """Index of the 0.01-degree grid line at or below a coordinate."""
    degrees = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.floor(degrees * CELLS_PER_DEGREE).cast("int")


def summarised_trips(pings: DataFrame) -> DataFrame:
    """One row per trip of ``pings`` (see ``trip_pings``): organization, first and last position, times and metres.

    Where the first pings of a trip are equal in time and place, the smallest organization id counts, NULL first.
    """
    order = F.struct(*TRACK_ORDER, "organization_id")
    place = F.struct("organization_id", "latitude", "longitude")
    return pings.groupBy(*TRIP).agg(
        F.min_by(place, order).alias("first"),
        F.max_by(place, order).alias("last"),
        F.min("location_updated_at").alias("started_at"),
        F.max("location_updated_at").alias("ended_at"),
        F.coalesce(F.sum("_m"), F.lit(0.0)).alias("meters"),
    )


def trip_origin_destination(bronze: DataFrame) -> DataFrame:
    """Trips per organization, start cell and end cell, with vehicles, median duration and mean distance.

    The median is exact: the smallest duration that at least half of the trips don't exceed.
    """
    trips = stored(summarised_trips(trip_pings(bronze)).select(
        F.col("first.organization_id").alias("organization_id"),
        cell("first.latitude").alias("from_cell_lat"), cell("first.longitude").alias("from_cell_lng"),
        cell("last.latitude").alias("to_cell_lat"), cell("last.longitude").alias("to_cell_lng"),
        "vehicle_id", "meters", (F.unix_micros("ended_at") - F.unix_micros("started_at")).alias("duration")), "trips")
    keys = ["organization_id", "from_cell_lat", "from_cell_lng", "to_cell_lat", "to_cell_lng"]
    counts = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("vehicle_id").alias("vehicles"), F.avg("meters").alias("mean_meters"))
    medians = nearest_rank_percentiles(trips, keys, "duration", {"median": 0.5})
    return join_null_safe(counts, medians, keys).select(
        *keys, "trips", "vehicles", (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"), "mean_meters")


def peak_fleet_demand(bronze: DataFrame) -> DataFrame:
    """Per organization and UTC day: trips under way, the most vehicles under way at one instant, and its earliest time.

    Trips include both ends and are cut at midnight.  Starts and ends are counted per instant; the number under way is
    a running sum inside each minute, and the minutes of a day are linked by the running sum of what each one adds.  So
    no task holds a busy organization's whole day, only its 1,440 minutes.
    """
    trips = summarised_trips(trip_pings(bronze)).select(
        F.col("first.organization_id").alias("organization_id"), "started_at", "ended_at",
        F.explode(F.sequence(utc_day("started_at"), utc_day("ended_at"))).alias("day"))
    midnight = day_start("day")
    last_instant = F.timestamp_micros(F.unix_micros(midnight) + (MICROS_PER_DAY - 1))
    instants = trips.select("organization_id", "day", F.explode(F.array(
        F.struct(F.greatest("started_at", midnight).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.least("ended_at", last_instant).alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("_i")).groupBy("organization_id", "day", "_i.at").agg(F.sum("_i.starts").alias("starts"), F.sum("_i.ends").alias("ends"))

    minute = ["organization_id", "day", "minute"]
    so_far = Window.partitionBy(*minute).orderBy("at")
    ended_before = F.coalesce(F.sum("ends").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = instants.withColumn("minute", truncate_micros("at", 60 * MICROS_PER_SECOND)) \
        .withColumn("under_way", F.sum("starts").over(so_far) - ended_before) \
        .groupBy(*minute).agg(
            F.sum("starts").alias("starts"),
            F.sum(F.col("starts") - F.col("ends")).alias("added"),
            F.max(_highest_then_earliest("under_way", "at")).alias("top"))
    earlier = Window.partitionBy("organization_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("added").over(earlier), F.lit(0))
    return minutes.withColumn("vehicles", F.col("top.n") + carried).groupBy("organization_id", "day").agg(
        F.sum("starts").alias("trips"),
        F.max(F.struct(F.col("vehicles").alias("n"), F.col("top.before").alias("before"))).alias("_peak"),
    ).select("organization_id", "day", "trips", F.col("_peak.n").alias("peak_vehicles"),
             F.timestamp_micros(-F.col("_peak.before")).alias("peak_at"))


def _highest_then_earliest(number: str, time: str) -> Column:
    """A value whose maximum has the largest number and, among equal ones, the earliest time."""
    return F.struct(F.col(number).alias("n"), (-F.unix_micros(time)).alias("before"))


def created_periods(periods: DataFrame) -> DataFrame:
    """Each created period once, deleted or not, with the bounds of its latest create that has a start before its finish.

    A create without a sent time counts as the oldest; of creates sent at once, the earliest start, then finish, counts.
    """
    latest = F.struct("period_created_at", (-F.unix_micros("period_start")).alias("s"), (-F.unix_micros("period_finish")).alias("f"))
    return periods.where("period_event = 'create' and organization_id is not null and period_start < period_finish") \
        .groupBy("organization_id", "operating_period_id").agg(
            F.max_by(F.struct("period_start", "period_finish"), latest).alias("_bounds")) \
        .select("organization_id", "operating_period_id", F.lit("create").alias("period_event"), "_bounds.*")


def vehicle_utilization(pings: DataFrame, periods: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Share of each operating period during which a vehicle was reporting, silences over ``max_gap_s`` left out.

    Times between pings are summed per hour; those across hours come from the links between hours.
    """
    length = (F.unix_micros("period_finish") - F.unix_micros("period_start")).alias("_length")
    matches = assign_to_periods(pings, created_periods(periods).select("*", length), ("_length",))
    keys = ["organization_id", "vehicle_id", "operating_period_id"]
    seq = Sequence(matches, keys, ["location_updated_at"], ["location_updated_at"])

    def reporting(earlier: str, later: str) -> Column:
        gap = F.unix_micros(later) - F.unix_micros(earlier)
        return F.coalesce(F.when(gap <= max_gap_s * MICROS_PER_SECOND, gap), F.lit(0))

    hours = seq.links(seq.edges(
        F.max("_length").alias("_length"),
        F.sum(reporting(f"{PREV}.location_updated_at", "location_updated_at")).alias("_inside")))
    across = reporting("_prev_last.location_updated_at", "_first.location_updated_at")
    return hours.groupBy(*keys).agg(F.max("_length").alias("_length"), F.sum(F.col("_inside") + across).alias("_reporting")).select(
        *keys, (F.col("_length") / MICROS_PER_SECOND).alias("period_seconds"),
        (F.col("_reporting") / MICROS_PER_SECOND).alias("reporting_seconds"),
        (F.col("_reporting") / F.col("_length")).alias("utilization"))


# Reference SQL (DuckDB dialect) over ``service_events``: the trips above with the organization and place of their ends.
TRIPS_CTE = TRIP_SESSIONS_SQL.replace("api_events", "service_events").rsplit("SELECT vehicle_id", 1)[0] + """,
trips AS (
  SELECT vehicle_id, trip_no, min(location_updated_at) AS started_at, max(location_updated_at) AS ended_at,
         arg_min({'o': organization_id, 'lat': latitude, 'lng': longitude}, pos) AS a,
         arg_max({'lat': latitude, 'lng': longitude}, pos) AS z
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, trip_no ORDER BY rn, organization_id NULLS FIRST) AS pos
        FROM (SELECT * REPLACE (rank() OVER (PARTITION BY vehicle_id ORDER BY location_updated_at, event_created_at NULLS FIRST,
                                             latitude, longitude) AS rn) FROM t))
  GROUP BY vehicle_id, trip_no)"""

TRIP_ORIGIN_DESTINATION_SQL = TRIPS_CTE + """,
sessions AS (""" + TRIP_SESSIONS_SQL.replace("api_events", "service_events") + """)
SELECT a.o AS organization_id, CAST(floor(a.lat * 100) AS INTEGER) AS from_cell_lat, CAST(floor(a.lng * 100) AS INTEGER) AS from_cell_lng,
       CAST(floor(z.lat * 100) AS INTEGER) AS to_cell_lat, CAST(floor(z.lng * 100) AS INTEGER) AS to_cell_lng,
       count(*) AS trips, count(DISTINCT trips.vehicle_id) AS vehicles,
       quantile_disc(epoch_us(trips.ended_at) - epoch_us(trips.started_at), 0.5) / 1e6 AS median_seconds, avg(meters) AS mean_meters
FROM trips JOIN sessions ON trips.vehicle_id = sessions.vehicle_id AND trips.trip_no = sessions.trip_no
GROUP BY 1, 2, 3, 4, 5"""

PEAK_FLEET_DEMAND_SQL = TRIPS_CTE + """,
daily AS (
  SELECT a.o AS organization_id, vehicle_id, CAST(unnest(generate_series(date_trunc('day', timezone('UTC', started_at)),
           timezone('UTC', ended_at), INTERVAL 1 DAY)) AS DATE) AS day, timezone('UTC', started_at) AS s, timezone('UTC', ended_at) AS e
  FROM trips),
instants AS (SELECT DISTINCT organization_id, day, greatest(s, CAST(day AS TIMESTAMP)) AS t FROM daily),
under_way AS (
  SELECT i.organization_id, i.day, i.t, count(DISTINCT d.vehicle_id) AS n
  FROM instants i JOIN daily d ON d.organization_id IS NOT DISTINCT FROM i.organization_id AND d.day = i.day AND i.t BETWEEN d.s AND d.e
  GROUP BY 1, 2, 3),
counts AS (SELECT organization_id, day, count(*) AS trips FROM daily GROUP BY 1, 2)
SELECT c.organization_id, c.day, c.trips, u.n AS peak_vehicles, u.t AS peak_at
FROM counts c JOIN (SELECT *, row_number() OVER (PARTITION BY organization_id, day ORDER BY n DESC, t) AS k FROM under_way) u
  ON c.organization_id IS NOT DISTINCT FROM u.organization_id AND c.day = u.day AND u.k = 1"""

# Over ``api_events``.
VEHICLE_UTILIZATION_SQL = """
WITH periods AS (
  SELECT organization_id, data.id AS operating_period_id, data."start" AS s, data.finish AS f
  FROM api_events WHERE "on" = 'operating_period' AND event = 'create' AND organization_id IS NOT NULL AND data.id IS NOT NULL
   AND data."start" < data.finish
  QUALIFY row_number() OVER (PARTITION BY organization_id, data.id ORDER BY "at" DESC NULLS LAST, data."start", data.finish) = 1),
pings AS (
  SELECT organization_id, data.id AS vehicle_id, data.location."at" AS t FROM api_events
  WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL AND data.location."at" IS NOT NULL),
gaps AS (
  SELECT organization_id, vehicle_id, operating_period_id, (epoch_us(f) - epoch_us(s)) / 1e6 AS period_seconds,
         (epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY organization_id, vehicle_id, operating_period_id ORDER BY t)) / 1e6 AS gap
  FROM pings JOIN periods USING (organization_id) WHERE t BETWEEN s AND f)
SELECT organization_id, vehicle_id, operating_period_id, period_seconds,
       coalesce(sum(gap) FILTER (WHERE gap <= 600), 0.0) AS reporting_seconds,
       coalesce(sum(gap) FILTER (WHERE gap <= 600), 0.0) / period_seconds AS utilization
FROM gaps GROUP BY organization_id, vehicle_id, operating_period_id, period_seconds"""

"""Vehicle paths across all periods: daily distance, gaps, trips, jumps, latest position.

A vehicle's pings are its ``update`` rows with an id and a location time,
ordered by location time, then sent time, latitude and longitude (NULLs
first); vehicles are ids across organizations.  Ordered work goes through
:class:`~fleetlake.operators.sequence.Sequence`, which cuts each vehicle into
hour buckets so one busy vehicle is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_m, haversine_sql
from ..functions.time import seconds_between, utc_day
from .monitoring import located_pings, timed_pings
from .sequence import BUCKET, PREV, RN, Sequence
from .stats import join_null_safe
from .tracks import POINT, TRACK_ORDER

VEHICLE = ["vehicle_id"]


def vehicle_sequence(pings: DataFrame, keys: list[str] | None = None, also: tuple[str, ...] = ()) -> Sequence:
    """Timed pings in order, per vehicle or per ``keys``; neighbours carry their columns ``also``.

    Where every column that a job needs is carried, its window and its bucket figures read the same columns,
    so Spark shuffles the pings once for all of them.
    """
    return Sequence(pings, keys or VEHICLE, TRACK_ORDER, [*POINT, *also], nullable=keys is not None)


def _step_m(prev: str, cur_lat: Column, cur_lng: Column) -> Column:
    return haversine_m(F.col(f"{prev}.latitude"), F.col(f"{prev}.longitude"), cur_lat, cur_lng)


def running_count(seq: Sequence, rows: DataFrame, flag: str, out: str) -> DataFrame:
    """Add ``out``: how many rows of the key up to and including this one have ``flag`` set."""
    return running_counts(seq, rows, {flag: out})


def running_counts(seq: Sequence, rows: DataFrame, flags: dict[str, str]) -> DataFrame:
    """For every ``flag -> out`` pair add ``out``: the number of rows of the key, up to and
    including this one, with ``flag`` set.

    A running sum inside each (key, bucket) plus the flags of all earlier
    buckets, taken from one small per-bucket table for all flags at once.
    """
    w = Window.partitionBy(*seq.keys, BUCKET).orderBy(RN).rowsBetween(Window.unboundedPreceding, 0)
    wb = Window.partitionBy(*seq.keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    for i, flag in enumerate(flags):
        rows = rows.withColumn(f"_local{i}", F.sum(F.col(flag).cast("long")).over(w))
    per_bucket = rows.groupBy(*seq.keys, BUCKET).agg(
        *[F.sum(F.col(flag).cast("long")).alias(f"_f{i}") for i, flag in enumerate(flags)])
    offsets = per_bucket.select(*seq.keys, BUCKET, *[
        F.coalesce(F.sum(f"_f{i}").over(wb), F.lit(0)).alias(f"_foff{i}") for i in range(len(flags))])
    joined = seq.join_buckets(rows, offsets)
    for i, out in enumerate(flags.values()):
        joined = joined.withColumn(out, F.col(f"_foff{i}") + F.col(f"_local{i}"))
    return joined.drop(*[f"_foff{i}" for i in range(len(flags))], *[f"_local{i}" for i in range(len(flags))])


def daily_distance(bronze: DataFrame, by_organization: bool = False) -> DataFrame:
    """Per vehicle and UTC day: pings, metres between consecutive pings of that day, first and last time.

    With ``by_organization`` the organization joins the key, so a vehicle
    reporting under two organization ids gets separate paths.  One pass:
    steps inside an hour are summed per hour, steps across hours come from
    the hour links, and the hours of a day are combined by an aggregate.
    """
    p = located_pings(bronze).withColumn("day", utc_day("location_updated_at"))
    keys = (["organization_id"] if by_organization else []) + ["vehicle_id", "day"]
    seq = vehicle_sequence(p, keys)
    seq.rows = seq.rows.withColumn("_d", _step_m(PREV, F.col("latitude"), F.col("longitude")))
    links = seq.links(seq.edges(F.sum("_d").alias("_dsum"))).withColumn(
        "_bd", haversine_m(F.col("_prev_last.latitude"), F.col("_prev_last.longitude"),
                           F.col("_first.latitude"), F.col("_first.longitude")))
    return links.groupBy(*keys).agg(
        F.sum("_n").alias("pings"),
        (F.sum(F.coalesce("_dsum", F.lit(0.0))) + F.sum(F.coalesce("_bd", F.lit(0.0)))).alias("meters"),
        F.min("_first.location_updated_at").alias("first_at"),
        F.max("_last.location_updated_at").alias("last_at"),
    )


def ping_gaps(bronze: DataFrame, min_gap_s: float = 600.0) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive pings of a vehicle on one UTC day."""
    p = timed_pings(bronze).withColumn("day", utc_day("location_updated_at"))
    pairs = vehicle_sequence(p, ["vehicle_id", "day"]).pairs()
    gap = seconds_between(F.col("cur.location_updated_at"), F.col("prev.location_updated_at"))
    return pairs.where(gap > min_gap_s).select(
        "vehicle_id",
        F.col("prev.location_updated_at").alias("gap_start"),
        F.col("cur.location_updated_at").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def trip_pings(bronze: DataFrame, max_gap_s: float = 600.0) -> DataFrame:
    """Located pings with their ``trip_no`` and the metres ``_m`` from the previous ping of the same trip.

    Each ping knows its predecessor across hour buckets; a ping starts a trip
    when it has none or follows a silence over ``max_gap_s``.  Trip numbers
    are running counts of trip starts.
    """
    seq = vehicle_sequence(located_pings(bronze), also=("organization_id",))
    rows = seq.positioned()
    gap = seconds_between(F.col("location_updated_at"), F.col(f"{PREV}.location_updated_at"))
    rows = rows.withColumn("_start", F.col(PREV).isNull() | (gap > max_gap_s)).withColumn(
        "_m", F.when(~F.col("_start"), _step_m(PREV, F.col("latitude"), F.col("longitude"))))
    return running_count(seq, rows, "_start", "trip_no")


def trip_sessions(bronze: DataFrame, max_gap_s: float = 600.0) -> DataFrame:
    """Trips: runs of a vehicle's located pings with no silence over ``max_gap_s``, summed by a grouped aggregate."""
    rows = trip_pings(bronze, max_gap_s)
    return rows.groupBy("vehicle_id", "trip_no").agg(
        F.min("location_updated_at").alias("started_at"),
        F.max("location_updated_at").alias("ended_at"),
        F.count(F.lit(1)).alias("pings"),
        F.coalesce(F.sum("_m"), F.lit(0.0)).alias("meters"),
    ).select("vehicle_id", F.col("trip_no").cast("int"), "started_at", "ended_at", "pings", "meters")


def implied_speed_outliers(bronze: DataFrame, min_m: float = 100.0, max_mps: float = 70.0) -> DataFrame:
    """Consecutive located pings of a vehicle implying a speed over ``max_mps`` (or a jump in no time)."""
    pairs = vehicle_sequence(located_pings(bronze)).pairs()
    m = _step_m("prev", F.col("cur.latitude"), F.col("cur.longitude"))
    s = seconds_between(F.col("cur.location_updated_at"), F.col("prev.location_updated_at"))
    out = pairs.select(
        "vehicle_id",
        F.col("prev.location_updated_at").alias("from_at"),
        F.col("cur.location_updated_at").alias("to_at"),
        m.alias("meters"),
        s.alias("_s"),
    )
    return out.where((F.col("meters") > min_m) & ((F.col("_s") == 0) | (F.col("meters") / F.col("_s") > max_mps))) \
        .select("vehicle_id", "from_at", "to_at", "meters",
                F.when(F.col("_s") != 0, F.col("meters") / F.col("_s")).alias("speed_mps"))


LAST_POSITION_COLUMNS = ["vehicle_id", "organization_id", "latitude", "longitude",
                         "location_updated_at", "event_created_at", "pings"]


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in TRACK_ORDER])


def last_known_position(pings: DataFrame) -> DataFrame:
    """Per vehicle: its last ping in vehicle order and its number of pings (one aggregate)."""
    payload = F.struct("organization_id", "latitude", "longitude", "location_updated_at", "event_created_at")
    agg = pings.groupBy("vehicle_id").agg(
        F.max_by(payload, _order_struct()).alias("_p"), F.count(F.lit(1)).alias("pings"))
    return agg.select("vehicle_id", "_p.*", "pings")


def merge_last_positions(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``current`` brought up to date with the ``snapshot`` of a bronze log: the later ping
    and the larger ping count of each vehicle stay.

    Since the log only grows, snapshots of it may be merged in any order and more
    than once; an old one never moves a vehicle back.
    """
    both = current.select(*LAST_POSITION_COLUMNS).unionByName(snapshot.select(*LAST_POSITION_COLUMNS))
    payload = F.struct("organization_id", "latitude", "longitude", "location_updated_at", "event_created_at")
    agg = both.groupBy("vehicle_id").agg(
        F.max_by(payload, _order_struct()).alias("_p"), F.max("pings").alias("pings"))
    return agg.select("vehicle_id", "_p.*", "pings")


def add_positions(current: DataFrame, new: DataFrame) -> DataFrame:
    """Latest positions over two sets of different pings: the later ping and the sum of the counts of each vehicle."""
    payload = F.struct("organization_id", "latitude", "longitude", "location_updated_at", "event_created_at")
    return current.unionByName(new.select(*current.columns)).groupBy("vehicle_id").agg(
        F.max_by(payload, _order_struct()).alias("_p"), F.sum("pings").alias("pings"), F.max("batch_id").alias("batch_id")).select(
            "vehicle_id", "_p.*", "pings", "batch_id")


def organization_daily_summary(bronze: DataFrame) -> DataFrame:
    """Per organization and UTC day: active vehicles, pings, metres, and period creates and deletes."""
    daily = daily_distance(bronze, by_organization=True)
    moving = daily.groupBy("organization_id", "day").agg(
        F.count(F.lit(1)).alias("active_vehicles"),
        F.sum("pings").alias("pings"),
        F.sum("meters").alias("meters"),
    )
    periods = bronze.where(
        (F.col("on") == "operating_period") & F.col("at").isNotNull()
    ).groupBy("organization_id", utc_day("at").alias("day")).agg(
        F.count_if(F.col("event") == "create").alias("periods_created"),
        F.count_if(F.col("event") == "delete").alias("periods_deleted"),
    )
    joined = join_null_safe(moving, periods, ["organization_id", "day"], "full")
    return joined.select(
        F.coalesce("organization_id", "_r_organization_id").alias("organization_id"),
        F.coalesce("day", "_r_day").alias("day"),
        F.coalesce("active_vehicles", F.lit(0)).cast("long").alias("active_vehicles"),
        F.coalesce("pings", F.lit(0)).cast("long").alias("pings"),
        F.coalesce("meters", F.lit(0.0)).alias("meters"),
        F.coalesce("periods_created", F.lit(0)).cast("long").alias("periods_created"),
        F.coalesce("periods_deleted", F.lit(0)).cast("long").alias("periods_deleted"),
    )


# Reference SQL (DuckDB dialect) over ``api_events``, numbering each vehicle's
# pings with ROW_NUMBER and pairing them by rank.
VEHICLE_PINGS_CTE = """located AS (
  SELECT data.id AS vehicle_id, organization_id, data.location.lat AS latitude, data.location.lng AS longitude,
         data.location."at" AS location_updated_at, "at" AS event_created_at,
         CAST(timezone('UTC', data.location."at") AS DATE) AS day
  FROM api_events WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL
   AND data.location."at" IS NOT NULL AND data.location.lat IS NOT NULL AND data.location.lng IS NOT NULL
   AND abs(data.location.lat) <= 90)"""

_ORDER = ("location_updated_at ASC NULLS FIRST, event_created_at ASC NULLS FIRST, "
          "latitude ASC NULLS FIRST, longitude ASC NULLS FIRST")

VEHICLE_DAILY_DISTANCE_SQL = "WITH " + VEHICLE_PINGS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id, day ORDER BY """ + _ORDER + """) AS rn FROM located),
s AS (SELECT b.vehicle_id, b.day, """ + haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude") + """ AS m
      FROM r a JOIN r b ON a.vehicle_id = b.vehicle_id AND a.day = b.day AND a.rn = b.rn - 1),
d AS (SELECT vehicle_id, day, count(*) AS pings, min(location_updated_at) AS first_at,
             max(location_updated_at) AS last_at FROM located GROUP BY 1, 2)
SELECT d.vehicle_id, d.day, CAST(d.pings AS BIGINT) AS pings,
       coalesce((SELECT sum(m) FROM s WHERE s.vehicle_id = d.vehicle_id AND s.day = d.day), 0.0) AS meters,
       timezone('UTC', d.first_at) AS first_at, timezone('UTC', d.last_at) AS last_at
FROM d"""

PING_GAPS_SQL = """
WITH p AS (
  SELECT data.id AS vehicle_id, data.location.lat AS latitude, data.location.lng AS longitude,
         data.location."at" AS location_updated_at, "at" AS event_created_at,
         CAST(timezone('UTC', data.location."at") AS DATE) AS day
  FROM api_events WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL
   AND data.location."at" IS NOT NULL),
r AS (SELECT *, lag(location_updated_at) OVER (PARTITION BY vehicle_id, day ORDER BY """ + _ORDER + """) AS prev FROM p)
SELECT vehicle_id, timezone('UTC', prev) AS gap_start, timezone('UTC', location_updated_at) AS gap_end,
       (epoch_us(location_updated_at) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM r WHERE prev IS NOT NULL AND (epoch_us(location_updated_at) - epoch_us(prev)) / 1e6 > 600"""

TRIP_SESSIONS_SQL = "WITH " + VEHICLE_PINGS_CTE + """,
r AS (SELECT *, lag(location_updated_at) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plng,
             row_number() OVER w AS rn
      FROM located WINDOW w AS (PARTITION BY vehicle_id ORDER BY """ + _ORDER + """)),
f AS (SELECT *, CASE WHEN pt IS NULL OR (epoch_us(location_updated_at) - epoch_us(pt)) / 1e6 > 600 THEN 1 ELSE 0 END AS st
      FROM r),
t AS (SELECT *, sum(st) OVER (PARTITION BY vehicle_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS trip_no FROM f)
SELECT vehicle_id, CAST(trip_no AS INTEGER) AS trip_no, timezone('UTC', min(location_updated_at)) AS started_at,
       timezone('UTC', max(location_updated_at)) AS ended_at, CAST(count(*) AS BIGINT) AS pings,
       coalesce(sum(CASE WHEN st = 0 THEN """ + haversine_sql("plat", "plng", "latitude", "longitude") + """ END), 0.0)
         AS meters
FROM t GROUP BY vehicle_id, trip_no"""

IMPLIED_SPEED_OUTLIERS_SQL = "WITH " + VEHICLE_PINGS_CTE + """,
r AS (SELECT *, lag(location_updated_at) OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plng
      FROM located WINDOW w AS (PARTITION BY vehicle_id ORDER BY """ + _ORDER + """)),
s AS (SELECT vehicle_id, pt AS from_at, location_updated_at AS to_at,
             """ + haversine_sql("plat", "plng", "latitude", "longitude") + """ AS meters,
             (epoch_us(location_updated_at) - epoch_us(pt)) / 1e6 AS secs
      FROM r WHERE pt IS NOT NULL)
SELECT vehicle_id, timezone('UTC', from_at) AS from_at, timezone('UTC', to_at) AS to_at, meters,
       CASE WHEN secs <> 0 THEN meters / secs END AS speed_mps
FROM s WHERE meters > 100 AND (secs = 0 OR meters / secs > 70)"""

VEHICLE_LAST_KNOWN_POSITION_SQL = "WITH " + VEHICLE_PINGS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY location_updated_at DESC NULLS LAST,
             event_created_at DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY vehicle_id) AS n FROM located)
SELECT vehicle_id, organization_id, latitude, longitude, timezone('UTC', location_updated_at) AS location_updated_at,
       timezone('UTC', event_created_at) AS event_created_at, CAST(n AS BIGINT) AS pings
FROM r WHERE rn = 1"""

ORGANIZATION_DAILY_SUMMARY_SQL = "WITH " + VEHICLE_PINGS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY organization_id, vehicle_id, day ORDER BY """ + _ORDER + """) AS rn
      FROM located),
s AS (SELECT b.organization_id, b.day, """ + haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude") + """ AS m
      FROM r a JOIN r b ON a.organization_id IS NOT DISTINCT FROM b.organization_id AND a.vehicle_id = b.vehicle_id
       AND a.day = b.day AND a.rn = b.rn - 1),
mv AS (SELECT organization_id, day, count(DISTINCT vehicle_id) AS active_vehicles, count(*) AS pings
       FROM located GROUP BY 1, 2),
ms AS (SELECT organization_id, day, sum(m) AS meters FROM s GROUP BY 1, 2),
pe AS (SELECT organization_id, CAST(timezone('UTC', "at") AS DATE) AS day,
              count(*) FILTER (WHERE event = 'create') AS periods_created,
              count(*) FILTER (WHERE event = 'delete') AS periods_deleted
       FROM api_events WHERE "on" = 'operating_period' AND "at" IS NOT NULL
       GROUP BY 1, 2),
k AS (SELECT organization_id, day FROM mv UNION SELECT organization_id, day FROM pe)
SELECT k.organization_id, k.day, CAST(coalesce(mv.active_vehicles, 0) AS BIGINT) AS active_vehicles,
       CAST(coalesce(mv.pings, 0) AS BIGINT) AS pings, coalesce(ms.meters, 0.0) AS meters,
       CAST(coalesce(pe.periods_created, 0) AS BIGINT) AS periods_created,
       CAST(coalesce(pe.periods_deleted, 0) AS BIGINT) AS periods_deleted
FROM k LEFT JOIN mv ON k.organization_id IS NOT DISTINCT FROM mv.organization_id AND k.day = mv.day
LEFT JOIN ms ON k.organization_id IS NOT DISTINCT FROM ms.organization_id AND k.day = ms.day
LEFT JOIN pe ON k.organization_id IS NOT DISTINCT FROM pe.organization_id AND k.day = pe.day"""

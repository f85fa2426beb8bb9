"""Monitoring reports over the bronze log: volumes, density, bad values and delays.

All of them are grouped aggregates with map-side partial aggregation, so a
busy organization or vehicle adds rows to many tasks but never a whole group
to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import is_located
from ..functions.time import MICROS_PER_SECOND, seconds_between, utc_day, utc_hour
from ..schema import ENVELOPE_COLUMNS
from ..session import state_root
from .silver import PERIOD_KIND, VEHICLE_KIND
from .stats import join_null_safe, nearest_rank_percentiles
from .tracks import period_days, periods_from_bronze, pings_from_bronze

# Unicode white space, trimmed from both ends of an organization id before comparing.
WHITE_SPACE_EDGES = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def timed_pings(bronze: DataFrame) -> DataFrame:
    """Pings with an id and a location time; repeated rows kept."""
    return pings_from_bronze(bronze).where(F.col("location_updated_at").isNotNull())


def located_pings(bronze: DataFrame) -> DataFrame:
    """Timed pings with both coordinates and a latitude on the globe."""
    return timed_pings(bronze).where(is_located("latitude", "longitude"))


def event_volume_by_hour(bronze: DataFrame) -> DataFrame:
    """Rows and distinct entities per UTC hour of sent time, entity kind and action."""
    return bronze.where(F.col("at").isNotNull()).groupBy(
        utc_hour("at").alias("hour"), F.col("on"), F.col("event")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("data.id").alias("entities"))


def hourly_active_vehicles(bronze: DataFrame) -> DataFrame:
    """Distinct vehicles and pings per organization and UTC hour of location time."""
    return timed_pings(bronze).groupBy(
        "organization_id", utc_hour("location_updated_at").alias("hour")
    ).agg(F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("pings"))


def grid_cell_ping_counts(bronze: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pings and distinct vehicles per organization and grid cell (0.01 degree by default)."""
    p = located_pings(bronze)
    return p.groupBy(
        "organization_id",
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_lng"),
    ).agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("vehicle_id").alias("vehicles"))


def coordinate_problem() -> Column:
    """The first problem of a ping's position, or NULL for a usable position."""
    lat, lng = F.col("data.location.lat"), F.col("data.location.lng")
    return (
        F.when(F.col("data").isNull() | F.col("data.location").isNull(), "no_location")
        .when(lat.isNull() | lng.isNull(), "null_coordinate")
        .when(F.abs(lat) > 90, "latitude_out_of_range")
        .when(F.abs(lng) > 180, "longitude_out_of_range")
        .when((lat == 0) & (lng == 0), "null_island")
    )


def invalid_coordinates(bronze: DataFrame) -> DataFrame:
    """Pings with an untrustworthy position, per organization and problem."""
    p = bronze.where((F.col("on") == VEHICLE_KIND) & (F.col("event") == "update")) \
        .withColumn("problem", coordinate_problem()).where(F.col("problem").isNotNull())
    return p.groupBy("organization_id", "problem").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("data.id").alias("vehicles"))


def invalid_operating_periods(bronze: DataFrame) -> DataFrame:
    """Distinct period events whose bounds cannot form a valid period, with their copies."""
    rows = bronze.where(F.col("on") == PERIOD_KIND).select(
        "organization_id", F.col("data.id").alias("period_id"), "event",
        F.col("data.start").alias("start"), F.col("data.finish").alias("finish"), "at")
    keys = ["organization_id", "period_id", "event", "start", "finish", "at"]
    distinct = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    created = rows.where(F.col("event") == "create").select(
        F.col("organization_id").alias("_o"), F.col("period_id").alias("_i")).distinct() \
        .withColumn("_has_create", F.lit(True))
    joined = distinct.join(
        created,
        distinct["organization_id"].eqNullSafe(created["_o"]) & distinct["period_id"].eqNullSafe(created["_i"]),
        "left")
    problem = (
        F.when(F.col("period_id").isNull(), "null_id")
        .when(F.col("start").isNull() | F.col("finish").isNull(), "null_bounds")
        .when(F.col("finish") < F.col("start"), "finish_before_start")
        .when((F.col("event") == "delete") & F.col("_has_create").isNull(), "delete_without_create")
    )
    return joined.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *keys, "problem", "copies")


def normal_organization_id(col: Column) -> Column:
    """Organization id trimmed of Unicode white space at both ends, then lower-cased."""
    return F.lower(F.regexp_replace(col, WHITE_SPACE_EDGES, ""))


def organization_id_variants(bronze: DataFrame) -> DataFrame:
    """Normal forms of organization ids with two or more distinct raw spellings."""
    raw = bronze.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("n"))
    return raw.groupBy(normal_organization_id(F.col("organization_id")).alias("normal_form")).agg(
        F.sort_array(F.collect_list("organization_id")).alias("variants"),
        F.sum("n").alias("rows"),
    ).where(F.size("variants") >= 2)


def unrouted_bronze_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose entity kind is not exactly one of the two routed kinds."""
    rows = bronze.where(F.col("on").isNull() | ~F.col("on").isin(VEHICLE_KIND, PERIOD_KIND))
    per_event = rows.groupBy("on", "event").agg(F.count(F.lit(1)).alias("n"))
    return per_event.groupBy(F.col("on").alias("on_value")).agg(
        F.sum("n").alias("rows"),
        F.sort_array(F.collect_list("event")).alias("events"),
    )


def bronze_repeated_rows(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows stored more than once, with their number of copies.

    Most rows are unique, so a first aggregate shuffles only a 64-bit hash of
    each row and keeps hashes seen twice or more; only rows with such a hash
    are then grouped on their full contents, which settles hash collisions
    exactly.
    """
    row_hash = F.xxhash64(*ENVELOPE_COLUMNS).alias("_h")
    repeated = bronze.select(row_hash).groupBy("_h").count().where(F.col("count") >= 2).select("_h")
    candidates = bronze.withColumn("_h", row_hash).join(repeated, "_h", "left_semi")
    return candidates.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)


def clock_skew_events(bronze: DataFrame) -> DataFrame:
    """Per vehicle, pings sent before their recorded location time."""
    p = timed_pings(bronze).where(
        F.col("event_created_at").isNotNull() & (F.col("event_created_at") < F.col("location_updated_at")))
    return p.groupBy("vehicle_id").agg(
        F.min("organization_id").alias("organization_id"),
        F.count(F.lit(1)).alias("skewed_pings"),
        F.max(seconds_between("location_updated_at", "event_created_at")).alias("max_skew_seconds"),
    )


def buffered_pings(bronze: DataFrame, min_delay_s: float = 3600.0) -> DataFrame:
    """Distinct pings that arrived more than ``min_delay_s`` after they were recorded."""
    p = timed_pings(bronze).where(
        seconds_between("event_created_at", "location_updated_at") > min_delay_s)
    keys = ["vehicle_id", "organization_id", "location_updated_at", "event_created_at", "latitude", "longitude"]
    agg = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "vehicle_id", "organization_id", "location_updated_at",
        F.col("event_created_at").alias("at"), "latitude", "longitude",
        (seconds_between("event_created_at", "location_updated_at") / 3600.0).alias("delay_hours"),
        F.datediff(utc_day("event_created_at"), utc_day("location_updated_at")).cast("int").alias("days_late"),
        "copies",
    )


def pings_outside_periods(bronze: DataFrame) -> DataFrame:
    """Pings matching no period row, per organization, UTC day and reason."""
    pings = pings_from_bronze(bronze)
    periods = periods_from_bronze(bronze)
    days = period_days(periods, pings).select(
        F.col("organization_id").alias("_o"), F.col("_day").alias("_d"), "period_start", "period_finish")
    p = pings.withColumn("_day", utc_day("location_updated_at"))
    unmatched = p.join(
        days,
        (p["organization_id"] == days["_o"]) & (p["_day"] == days["_d"])
        & (p["location_updated_at"] >= days["period_start"]) & (p["location_updated_at"] <= days["period_finish"]),
        "left_anti",
    )
    orgs = periods.where(F.col("organization_id").isNotNull()).select(
        F.col("organization_id").alias("_po")).distinct().withColumn("_has_periods", F.lit(True))
    flagged = unmatched.join(orgs, unmatched["organization_id"] == orgs["_po"], "left")
    reason = (
        F.when(F.col("location_updated_at").isNull(), "no_time")
        .when(F.col("organization_id").isNull(), "no_org")
        .when(F.col("_has_periods").isNull(), "org_without_periods")
        .otherwise("outside_bounds")
    )
    return flagged.groupBy("organization_id", F.col("_day").alias("day"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("pings"))


def period_overlaps(bronze: DataFrame) -> DataFrame:
    """Pairs of created periods of one organization whose closed ranges intersect.

    Candidates are found by joining the periods' UTC days on (organization,
    day), so only periods that share a day are compared, and each pair is
    emitted once, on the first day both cover.  That day is never later than
    the last start of any period, so no days are listed beyond it.
    """
    periods = bronze.where(
        (F.col("on") == PERIOD_KIND) & (F.col("event") == "create") & F.col("organization_id").isNotNull()
        & F.col("data.id").isNotNull() & F.col("data.start").isNotNull() & F.col("data.finish").isNotNull()
        & (F.col("data.start") <= F.col("data.finish"))
    ).select("organization_id", F.col("data.id").alias("id"), F.col("data.start").alias("s"),
             F.col("data.finish").alias("f")).distinct()
    last_start = periods.agg(F.max("s")).scalar()
    days = periods.withColumn("_day", F.explode(F.sequence(utc_day("s"), utc_day(F.least("f", last_start)))))
    a = days.select(*[F.col(c).alias(f"a_{c}") for c in ["organization_id", "id", "s", "f", "_day"]])
    b = days.select(*[F.col(c).alias(f"b_{c}") for c in ["organization_id", "id", "s", "f", "_day"]])
    first_common_day = F.greatest(utc_day("a_s"), utc_day("b_s"))
    pairs = a.join(
        b,
        (F.col("a_organization_id") == F.col("b_organization_id")) & (F.col("a__day") == F.col("b__day"))
        & (F.col("a_id") < F.col("b_id")) & (F.col("a_s") <= F.col("b_f")) & (F.col("b_s") <= F.col("a_f")),
        "inner",
    ).where(F.col("a__day") == first_common_day)
    start = F.greatest("a_s", "b_s")
    end = F.least("a_f", "b_f")
    return pairs.select(
        F.col("a_organization_id").alias("organization_id"),
        F.col("a_id").alias("first_id"), F.col("b_id").alias("second_id"),
        start.alias("overlap_start"), end.alias("overlap_end"),
        seconds_between(end, start).alias("overlap_seconds"),
    )


def ping_delays(bronze: DataFrame) -> DataFrame:
    """Timed pings with a sent time: organization, UTC day of location time and delay in microseconds."""
    p = timed_pings(bronze).where(F.col("event_created_at").isNotNull())
    return p.select(
        "organization_id", "vehicle_id", "location_updated_at", "event_created_at",
        utc_day("location_updated_at").alias("day"),
        (F.unix_micros("event_created_at") - F.unix_micros("location_updated_at")).alias("delay_us"),
    )


def ping_delivery_latency(bronze: DataFrame) -> DataFrame:
    """Count, mean, exact nearest-rank median and 95th percentile, and maximum delay per organization and day."""
    # The delays are read by the summary and by every round of the percentile
    # search; checkpoint them once instead of rescanning bronze each time.
    state_root(bronze.sparkSession)
    d = ping_delays(bronze).select("organization_id", "day", "delay_us").checkpoint()
    keys = ["organization_id", "day"]
    basic = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pings"),
        (F.avg("delay_us") / MICROS_PER_SECOND).alias("mean_delay_s"),
        (F.max("delay_us") / MICROS_PER_SECOND).alias("max_delay_s"),
    )
    pct = nearest_rank_percentiles(d, keys, "delay_us", {"p50": 0.5, "p95": 0.95})
    joined = join_null_safe(basic, pct, keys, "left")
    return joined.select(
        "organization_id", "day", "pings", "mean_delay_s",
        (F.col("p50") / MICROS_PER_SECOND).alias("p50_delay_s"),
        (F.col("p95") / MICROS_PER_SECOND).alias("p95_delay_s"),
        "max_delay_s",
    )


# Reference SQL (DuckDB dialect) over the bronze table registered as ``api_events``.
TIMED_PINGS_CTE = """pings AS (
  SELECT data.id AS vehicle_id, organization_id, data.location.lat AS latitude,
         data.location.lng AS longitude, data.location."at" AS location_updated_at, "at" AS event_created_at
  FROM api_events WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL
   AND data.location."at" IS NOT NULL)"""

EVENT_VOLUME_BY_HOUR_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "at"))) AS hour, "on", event,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT data.id) AS BIGINT) AS entities
FROM api_events WHERE "at" IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_ACTIVE_VEHICLES_SQL = "WITH " + TIMED_PINGS_CTE + """
SELECT organization_id, date_trunc('hour', timezone('UTC', location_updated_at)) AS hour,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS pings
FROM pings GROUP BY 1, 2"""

GRID_CELL_PING_COUNTS_SQL = "WITH " + TIMED_PINGS_CTE + """
SELECT organization_id, CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS cell_lng,
       CAST(count(*) AS BIGINT) AS pings, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM pings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90
GROUP BY 1, 2, 3"""

INVALID_COORDINATES_SQL = """
SELECT organization_id, problem, CAST(count(*) AS BIGINT) AS pings,
       CAST(count(DISTINCT id) AS BIGINT) AS vehicles FROM (
  SELECT organization_id, data.id AS id,
         CASE WHEN data IS NULL OR data.location IS NULL THEN 'no_location'
              WHEN data.location.lat IS NULL OR data.location.lng IS NULL THEN 'null_coordinate'
              WHEN abs(data.location.lat) > 90 THEN 'latitude_out_of_range'
              WHEN abs(data.location.lng) > 180 THEN 'longitude_out_of_range'
              WHEN data.location.lat = 0 AND data.location.lng = 0 THEN 'null_island' END AS problem
  FROM api_events WHERE "on" = 'vehicle' AND event = 'update')
WHERE problem IS NOT NULL GROUP BY 1, 2"""

INVALID_OPERATING_PERIODS_SQL = """
WITH rows AS (
  SELECT organization_id, data.id AS period_id, event, data."start" AS "start", data.finish AS finish, "at"
  FROM api_events WHERE "on" = 'operating_period'),
d AS (SELECT organization_id, period_id, event, "start", finish, "at", count(*) AS copies
      FROM rows GROUP BY ALL),
c AS (SELECT DISTINCT organization_id, period_id FROM rows WHERE event = 'create'),
p AS (
  SELECT d.*, CASE WHEN d.period_id IS NULL THEN 'null_id'
                   WHEN d."start" IS NULL OR d.finish IS NULL THEN 'null_bounds'
                   WHEN d.finish < d."start" THEN 'finish_before_start'
                   WHEN d.event = 'delete' AND NOT EXISTS (
                     SELECT 1 FROM c WHERE c.organization_id IS NOT DISTINCT FROM d.organization_id
                       AND c.period_id IS NOT DISTINCT FROM d.period_id) THEN 'delete_without_create' END AS problem
  FROM d)
SELECT organization_id, period_id, event, timezone('UTC', "start") AS "start", timezone('UTC', finish) AS finish,
       timezone('UTC', "at") AS "at", problem, CAST(copies AS BIGINT) AS copies
FROM p WHERE problem IS NOT NULL"""

UNROUTED_BRONZE_EVENTS_SQL = """
SELECT "on" AS on_value, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list(DISTINCT event) FILTER (WHERE event IS NOT NULL)) AS events
FROM api_events WHERE "on" IS NULL OR "on" NOT IN ('vehicle', 'operating_period') GROUP BY 1"""

BRONZE_REPEATED_ROWS_SQL = """
SELECT event, "on", timezone('UTC', "at") AS "at", data, organization_id, CAST(count(*) AS BIGINT) AS copies
FROM api_events GROUP BY event, "on", "at", data, organization_id HAVING count(*) >= 2"""

CLOCK_SKEW_EVENTS_SQL = "WITH " + TIMED_PINGS_CTE + """
SELECT vehicle_id, min(organization_id) AS organization_id, CAST(count(*) AS BIGINT) AS skewed_pings,
       max((epoch_us(location_updated_at) - epoch_us(event_created_at)) / 1e6) AS max_skew_seconds
FROM pings WHERE event_created_at IS NOT NULL AND event_created_at < location_updated_at GROUP BY 1"""

BUFFERED_PINGS_SQL = "WITH " + TIMED_PINGS_CTE + """
SELECT vehicle_id, organization_id, timezone('UTC', location_updated_at) AS location_updated_at,
       timezone('UTC', event_created_at) AS "at", latitude, longitude,
       (epoch_us(event_created_at) - epoch_us(location_updated_at)) / 1e6 / 3600.0 AS delay_hours,
       CAST(CAST(timezone('UTC', event_created_at) AS DATE) - CAST(timezone('UTC', location_updated_at) AS DATE)
            AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS copies
FROM pings WHERE (epoch_us(event_created_at) - epoch_us(location_updated_at)) / 1e6 > 3600
GROUP BY vehicle_id, organization_id, location_updated_at, event_created_at, latitude, longitude"""

PING_DELIVERY_LATENCY_SQL = "WITH " + TIMED_PINGS_CTE + """,
d AS (SELECT organization_id, CAST(timezone('UTC', location_updated_at) AS DATE) AS day,
             (epoch_us(event_created_at) - epoch_us(location_updated_at)) / 1e6 AS delay
      FROM pings WHERE event_created_at IS NOT NULL)
SELECT organization_id, day, CAST(count(*) AS BIGINT) AS pings, avg(delay) AS mean_delay_s,
       quantile_disc(delay, 0.5) AS p50_delay_s, quantile_disc(delay, 0.95) AS p95_delay_s,
       max(delay) AS max_delay_s
FROM d GROUP BY 1, 2"""

PINGS_OUTSIDE_PERIODS_SQL = """
WITH pings AS (
  SELECT data.id AS vehicle_id, organization_id, data.location."at" AS t
  FROM api_events WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL),
periods AS (
  SELECT organization_id, data."start" AS s, data.finish AS f
  FROM api_events WHERE "on" = 'operating_period' AND data.id IS NOT NULL),
unmatched AS (
  SELECT * FROM pings p WHERE NOT EXISTS (
    SELECT 1 FROM periods q WHERE q.organization_id = p.organization_id AND p.t BETWEEN q.s AND q.f))
SELECT organization_id, CAST(timezone('UTC', t) AS DATE) AS day,
       CASE WHEN t IS NULL THEN 'no_time' WHEN organization_id IS NULL THEN 'no_org'
            WHEN organization_id NOT IN (SELECT organization_id FROM periods WHERE organization_id IS NOT NULL)
            THEN 'org_without_periods' ELSE 'outside_bounds' END AS reason,
       CAST(count(*) AS BIGINT) AS pings
FROM unmatched GROUP BY 1, 2, 3"""

PERIOD_OVERLAPS_SQL = """
WITH p AS (
  SELECT DISTINCT organization_id, data.id AS id, data."start" AS s, data.finish AS f
  FROM api_events WHERE "on" = 'operating_period' AND event = 'create' AND organization_id IS NOT NULL
   AND data.id IS NOT NULL AND data."start" IS NOT NULL AND data.finish IS NOT NULL AND data."start" <= data.finish)
SELECT a.organization_id, a.id AS first_id, b.id AS second_id,
       timezone('UTC', greatest(a.s, b.s)) AS overlap_start, timezone('UTC', least(a.f, b.f)) AS overlap_end,
       (epoch_us(least(a.f, b.f)) - epoch_us(greatest(a.s, b.s))) / 1e6 AS overlap_seconds
FROM p a JOIN p b ON a.organization_id = b.organization_id AND a.id < b.id AND a.s <= b.f AND b.s <= a.f"""

ORGANIZATION_ID_VARIANTS_SQL = """
SELECT lower(regexp_replace(organization_id, '^\\s+|\\s+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT organization_id)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM api_events WHERE organization_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT organization_id) >= 2"""

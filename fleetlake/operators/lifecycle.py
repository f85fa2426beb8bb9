"""Entity lifecycles: vehicle registration intervals and operating-period versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY, utc_day
from .monitoring import timed_pings
from .paths import running_count, running_counts
from .sequence import NEXT, PREV, Sequence
from .silver import PERIOD_KIND, VEHICLE_KIND

LIFECYCLE_ORDER = ["at", "_rank"]


def lifecycle_events(bronze: DataFrame) -> DataFrame:
    """Distinct (vehicle, sent time, event) of register and deregister rows; ``_rank`` puts deregister first on ties."""
    return bronze.where(
        (F.col("on") == VEHICLE_KIND) & F.col("event").isin("register", "deregister")
        & F.col("data.id").isNotNull() & F.col("at").isNotNull()
    ).select(F.col("data.id").alias("vehicle_id"), "at", "event").distinct() \
        .withColumn("_rank", F.when(F.col("event") == "deregister", 0).otherwise(1))


def registration_intervals(bronze: DataFrame) -> DataFrame:
    """Each vehicle's registration intervals from its register and deregister events.

    A register opens an interval only when the vehicle is not registered; the
    next deregister closes it; repeated registers or deregisters change
    nothing.  Openings and closings alternate, so the n-th opening pairs with
    the n-th closing; both are numbered by running counts.
    """
    seq = Sequence(lifecycle_events(bronze), ["vehicle_id"], LIFECYCLE_ORDER, ["event", "at"])
    rows = seq.positioned()
    prev_event = F.col(f"{PREV}.event")
    rows = rows.withColumn("_open", (F.col("event") == "register") & (prev_event.isNull() | (prev_event == "deregister"))) \
        .withColumn("_close", (F.col("event") == "deregister") & (prev_event == "register"))
    rows = running_counts(seq, rows, {"_open": "_open_no", "_close": "_close_no"})
    opens = rows.where("_open").select("vehicle_id", F.col("_open_no").alias("interval_no"),
                                       F.col("at").alias("registered_at"))
    closes = rows.where("_close").select("vehicle_id", F.col("_close_no").alias("interval_no"),
                                         F.col("at").alias("deregistered_at"))
    return opens.join(closes, ["vehicle_id", "interval_no"], "left").select(
        "vehicle_id", F.col("interval_no").cast("int"), "registered_at", "deregistered_at")


def unregistered_pings(bronze: DataFrame) -> DataFrame:
    """Pings of vehicles with lifecycle events whose location time lies in none of their vehicle's intervals.

    An anti-join of pings against intervals on the vehicle with the closed
    range test; adaptive execution splits a busy vehicle's pings across tasks.
    """
    intervals = registration_intervals(bronze)
    judged = lifecycle_events(bronze).select("vehicle_id").distinct()
    pings = timed_pings(bronze).join(judged, "vehicle_id", "left_semi")
    iv = intervals.select(F.col("vehicle_id").alias("_v"), "registered_at", "deregistered_at")
    return pings.join(
        iv,
        (pings["vehicle_id"] == iv["_v"]) & (pings["location_updated_at"] >= iv["registered_at"])
        & (iv["deregistered_at"].isNull() | (pings["location_updated_at"] <= iv["deregistered_at"])),
        "left_anti",
    )


def pings_after_deregistration(bronze: DataFrame) -> DataFrame:
    """Per vehicle: the number of its unregistered pings, and the first and last of them."""
    return unregistered_pings(bronze).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("unregistered_pings"),
        F.min("location_updated_at").alias("first_at"),
        F.max("location_updated_at").alias("last_at"),
    )


def registered_fleet_size_daily(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """Per organization and UTC day: vehicles registered at the last microsecond of the day.

    Each interval is expanded to the days whose end it covers (open
    intervals up to the last lifecycle day, the one scalar read back to the
    driver), then vehicles are counted per organization and day.
    """
    events = bronze.where(
        (F.col("on") == VEHICLE_KIND) & F.col("event").isin("register", "deregister")
        & F.col("data.id").isNotNull() & F.col("at").isNotNull())
    last = events.agg(F.max("at").alias("m")).collect()[0]["m"]
    if last is None:
        return spark.createDataFrame([], "organization_id string, day date, registered_vehicles bigint")
    orgs = events.groupBy(F.col("data.id").alias("vehicle_id")).agg(F.min("organization_id").alias("organization_id"))
    last_day = utc_day(F.lit(last))
    day_end_us = (F.unix_date(utc_day("deregistered_at")).cast("long") + 1) * MICROS_PER_DAY - 1
    end_day = F.when(F.col("deregistered_at").isNull(), last_day).when(
        F.unix_micros("deregistered_at") >= day_end_us, utc_day("deregistered_at")).otherwise(
        F.date_sub(utc_day("deregistered_at"), 1))
    iv = registration_intervals(bronze).withColumn("_end_day", F.least(end_day, last_day)) \
        .where(F.col("_end_day") >= utc_day("registered_at"))
    days = iv.select("vehicle_id", F.explode(F.sequence(utc_day("registered_at"), F.col("_end_day"))).alias("day"))
    return days.join(orgs, "vehicle_id").groupBy("organization_id", "day").agg(
        F.count_distinct("vehicle_id").alias("registered_vehicles"))


def period_events(bronze: DataFrame, distinct: bool = True) -> DataFrame:
    """Create and delete events of operating periods with an id and a sent time (distinct by default);
    ``_rank`` puts deletes before creates sent at the same time."""
    ev = bronze.where(
        (F.col("on") == PERIOD_KIND) & F.col("event").isin("create", "delete")
        & F.col("data.id").isNotNull() & F.col("at").isNotNull()
    ).select("organization_id", F.col("data.id").alias("period_id"), "event",
             F.col("data.start").alias("start"), F.col("data.finish").alias("finish"), "at")
    if distinct:
        ev = ev.distinct()
    return ev.withColumn("_rank", F.when(F.col("event") == "delete", 0).otherwise(1))


def period_versions(events: DataFrame) -> DataFrame:
    """Versions of each (organization, period id): every create opens one, the next event closes it.

    Events are ordered by sent time, deletes first on ties (then by bounds).
    A version ends at the next event of its period, whichever kind it is,
    and is marked deleted when that event is a delete.
    """
    seq = Sequence(events, ["organization_id", "period_id"], ["at", "_rank", "start", "finish"], ["event", "at"])
    rows = seq.positioned().withColumn("_create", F.col("event") == "create")
    rows = running_count(seq, rows, "_create", "version")
    return rows.where("_create").select(
        "organization_id", "period_id", F.col("version").cast("int"), "start", "finish",
        F.col("at").alias("valid_from"),
        F.col(f"{NEXT}.at").alias("valid_to"),
        F.coalesce(F.col(f"{NEXT}.event") == "delete", F.lit(False)).alias("deleted"),
    )


def period_events_of(versions: DataFrame) -> DataFrame:
    """The creates and closing deletes behind ``versions``, with the columns of :func:`period_events`."""
    keys = ["organization_id", "period_id"]
    no_time = F.lit(None).cast("timestamp")
    creates = versions.select(*keys, F.lit("create").alias("event"), "start", "finish", F.col("valid_from").alias("at"),
                              F.lit(1).alias("_rank"))
    deletes = versions.where("deleted").select(*keys, F.lit("delete").alias("event"), no_time.alias("start"),
                                               no_time.alias("finish"), F.col("valid_to").alias("at"), F.lit(0).alias("_rank"))
    return creates.unionByName(deletes)


def current_periods(versions: DataFrame) -> DataFrame:
    """Periods whose latest version is still open: the current set of operating periods."""
    latest = versions.groupBy("organization_id", "period_id").agg(
        F.max_by(F.struct("start", "finish", "valid_from", "valid_to"), "version").alias("_v"))
    return latest.where(F.col("_v.valid_to").isNull()).select(
        "organization_id", "period_id", F.col("_v.start").alias("start"), F.col("_v.finish").alias("finish"),
        F.col("_v.valid_from").alias("created_at"))


# Reference SQL (DuckDB dialect) over ``api_events``.
LIFECYCLE_CTE = """life AS (
  SELECT DISTINCT data.id AS vehicle_id, "at", event FROM api_events
  WHERE "on" = 'vehicle' AND event IN ('register', 'deregister') AND data.id IS NOT NULL AND "at" IS NOT NULL),
ordered AS (
  SELECT *, lag(event) OVER (PARTITION BY vehicle_id ORDER BY "at", CASE WHEN event = 'deregister' THEN 0 ELSE 1 END)
              AS prev_event,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY "at", CASE WHEN event = 'deregister' THEN 0 ELSE 1 END)
              AS rn
  FROM life),
marks AS (
  SELECT *, (event = 'register' AND (prev_event IS NULL OR prev_event = 'deregister')) AS is_open,
         (event = 'deregister' AND prev_event = 'register') AS is_close FROM ordered),
opens AS (SELECT vehicle_id, "at", row_number() OVER (PARTITION BY vehicle_id ORDER BY rn) AS k FROM marks WHERE is_open),
closes AS (SELECT vehicle_id, "at", row_number() OVER (PARTITION BY vehicle_id ORDER BY rn) AS k FROM marks WHERE is_close),
intervals AS (
  SELECT o.vehicle_id, o.k AS interval_no, o."at" AS registered_at, c."at" AS deregistered_at
  FROM opens o LEFT JOIN closes c ON o.vehicle_id = c.vehicle_id AND o.k = c.k)"""

VEHICLE_REGISTRATION_INTERVALS_SQL = "WITH " + LIFECYCLE_CTE + """
SELECT vehicle_id, CAST(interval_no AS INTEGER) AS interval_no, timezone('UTC', registered_at) AS registered_at,
       timezone('UTC', deregistered_at) AS deregistered_at
FROM intervals"""

PINGS_AFTER_DEREGISTRATION_SQL = "WITH " + LIFECYCLE_CTE + """,
pings AS (
  SELECT data.id AS vehicle_id, data.location."at" AS t FROM api_events
  WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL AND data.location."at" IS NOT NULL
   AND data.id IN (SELECT vehicle_id FROM life)),
outside AS (
  SELECT * FROM pings p WHERE NOT EXISTS (
    SELECT 1 FROM intervals i WHERE i.vehicle_id = p.vehicle_id AND p.t >= i.registered_at
      AND (i.deregistered_at IS NULL OR p.t <= i.deregistered_at)))
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS unregistered_pings, timezone('UTC', min(t)) AS first_at,
       timezone('UTC', max(t)) AS last_at
FROM outside GROUP BY vehicle_id"""

REGISTERED_FLEET_SIZE_DAILY_SQL = "WITH " + LIFECYCLE_CTE + """,
orgs AS (
  SELECT data.id AS vehicle_id, min(organization_id) AS organization_id FROM api_events
  WHERE "on" = 'vehicle' AND event IN ('register', 'deregister') AND data.id IS NOT NULL AND "at" IS NOT NULL
  GROUP BY 1),
days AS (
  SELECT unnest(generate_series(CAST(timezone('UTC', min("at")) AS DATE), CAST(timezone('UTC', max("at")) AS DATE),
                                INTERVAL 1 DAY)) AS d FROM life),
ends AS (SELECT CAST(d AS DATE) AS day, timezone('UTC', CAST(d AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
                AS e FROM days)
SELECT o.organization_id, ends.day, CAST(count(DISTINCT i.vehicle_id) AS BIGINT) AS registered_vehicles
FROM ends JOIN intervals i ON i.registered_at <= ends.e AND (i.deregistered_at IS NULL OR i.deregistered_at >= ends.e)
JOIN orgs o ON o.vehicle_id = i.vehicle_id
GROUP BY 1, 2"""

OPERATING_PERIOD_HISTORY_SQL = """
WITH ev AS (
  SELECT DISTINCT organization_id, data.id AS period_id, event, data."start" AS "start", data.finish AS finish, "at"
  FROM api_events WHERE "on" = 'operating_period' AND event IN ('create', 'delete')
   AND data.id IS NOT NULL AND "at" IS NOT NULL),
o AS (
  SELECT *, lead(event) OVER w AS next_event, lead("at") OVER w AS next_at,
         sum(CASE WHEN event = 'create' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS version
  FROM ev WINDOW w AS (PARTITION BY organization_id, period_id
                       ORDER BY "at", CASE WHEN event = 'delete' THEN 0 ELSE 1 END,
                                "start" NULLS FIRST, finish NULLS FIRST))
SELECT organization_id, period_id, CAST(version AS INTEGER) AS version, timezone('UTC', "start") AS "start",
       timezone('UTC', finish) AS finish, timezone('UTC', "at") AS valid_from, timezone('UTC', next_at) AS valid_to,
       coalesce(next_event = 'delete', false) AS deleted
FROM o WHERE event = 'create'"""

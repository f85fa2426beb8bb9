"""Gold metrics per track and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_sql, surrogate_key
from ..functions.time import utc_day
from ..schema import GOLD_COLUMNS
from ..sources.staging import stored
from .tracks import (MATCHES_CTE, PINGS_CTE, SEGMENTS_CTE, TRACK_KEYS, assign_to_periods, periods_from_silver,
                     pings_from_silver, track_metrics)


def vehicle_operations_metrics(vehicle_events: DataFrame, period_events: DataFrame) -> DataFrame:
    """Gold ``vehicle_operations_metrics`` from the two silver tables.

    One row per (vehicle, period) track of two or more pings.  Rules kept on
    purpose: the update count is pings minus one, the start is the second
    ping's time, repeated period rows repeat pings, and equal ids of two
    organizations form one track.
    """
    matches = assign_to_periods(pings_from_silver(vehicle_events), periods_from_silver(period_events))
    return with_surrogate_key(track_metrics(matches))


def with_surrogate_key(metrics: DataFrame) -> DataFrame:
    """Add ``sk_vehicle_ops_metrics`` and put the gold columns in order."""
    return metrics.withColumn(
        "sk_vehicle_ops_metrics", surrogate_key("vehicle_id", "operating_period_id")
    ).select(*GOLD_COLUMNS)


def average_distance_by_period(gold: DataFrame) -> DataFrame:
    """The flagship report: vehicles per period and their mean distance in metres."""
    return gold.groupBy("operating_period_id").agg(
        F.count(F.lit(1)).alias("total_vehicles"),
        F.avg("total_distance_meter").alias("avg_vehicles_travel_distances"),
    )


def active_periods(periods: DataFrame) -> DataFrame:
    """One bounds pair per (organization, period id) that was never deleted.

    A period is deleted when any of its rows is a ``delete``.  The remaining
    periods keep the bounds of their latest ``create`` by sent time, ties to
    the earliest start, then the earliest finish.
    """
    rank = F.struct(
        F.col("period_created_at"),
        (-F.unix_micros("period_start")).alias("s"),
        (-F.unix_micros("period_finish")).alias("f"),
    )
    agg = periods.groupBy("organization_id", "operating_period_id").agg(
        F.max(F.when(F.col("period_event") == "delete", 1).otherwise(0)).alias("_deleted"),
        F.max(F.when(F.col("period_event") == "create", 1).otherwise(0)).alias("_created"),
        F.max_by(F.struct("period_start", "period_finish"),
                 F.when(F.col("period_event") == "create", rank)).alias("_b"),
    )
    return agg.where((F.col("_deleted") == 0) & (F.col("_created") == 1)).select(
        "operating_period_id", "organization_id",
        F.lit("create").alias("period_event"),
        F.col("_b.period_start").alias("period_start"),
        F.col("_b.period_finish").alias("period_finish"),
    )


def average_distance_active_periods(pings: DataFrame, periods: DataFrame) -> DataFrame:
    """The report counted against live periods only, each period once."""
    matches = assign_to_periods(pings, active_periods(periods))
    return average_distance_by_period(track_metrics(matches))


def metrics_by_organization(pings: DataFrame, periods: DataFrame) -> DataFrame:
    """Gold metrics with the organization in the track key, so equal ids of two organizations stay apart."""
    matches = assign_to_periods(pings, periods)
    return track_metrics(matches, ["organization_id", "vehicle_id", "operating_period_id"])


def top_vehicles_by_distance(gold: DataFrame, k: int = 10) -> DataFrame:
    """Per period, the ``k`` gold rows with the longest distance (ties by vehicle id).

    The rank filter lets Spark keep only the top rows of each period before
    the shuffle.
    """
    w = Window.partitionBy("operating_period_id").orderBy(
        F.col("total_distance_meter").desc(), F.col("vehicle_id").asc())
    ranked = gold.where(F.col("total_distance_meter").isNotNull()).withColumn(
        "rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "operating_period_id", F.col("rank").cast("int"), "vehicle_id", "total_distance_meter")


def report_revisions(pings: DataFrame, periods: DataFrame) -> DataFrame:
    """Each period's figures in the flagship report when it first appeared there and now.

    The report of a day is built at 00:00 UTC from what was sent before.  A match of a ping and a period row
    is known once both were sent, and a track enters the report with its second known match.  That gives the day a period
    first appears, and one more pass over the matches known by then gives its figures: no report is built twice.
    """
    matches = stored(assign_to_periods(pings, periods, ("period_created_at",)), "matches")
    both_sent = F.col("event_created_at").isNotNull() & F.col("period_created_at").isNotNull()
    known = F.date_add(utc_day(F.greatest("event_created_at", "period_created_at")), 1)
    dated = matches.withColumn("_known", F.when(both_sent, known))
    so_far = Window.partitionBy(*TRACK_KEYS).orderBy("_known")
    days = dated.where("_known is not null").groupBy(*TRACK_KEYS, "_known").agg(F.count("*").alias("_n")) \
        .withColumn("_so_far", F.sum("_n").over(so_far)).where("_so_far >= 2")
    first_days = days.groupBy("operating_period_id").agg(F.min("_known").alias("first_build_day"))
    early = dated.join(first_days, "operating_period_id").where(F.col("_known") <= F.col("first_build_day"))
    figures = lambda rows, name: average_distance_by_period(track_metrics(rows)).select(
        "operating_period_id", F.col("total_vehicles").alias(f"{name}_vehicles"),
        F.col("avg_vehicles_travel_distances").alias(f"{name}_avg_distance"))
    return figures(matches, "final").join(first_days, "operating_period_id", "left") \
        .join(figures(early, "first"), "operating_period_id", "left").select(
            "operating_period_id", "first_build_day", "first_vehicles", "first_avg_distance", "final_vehicles", "final_avg_distance")


def surrogate_key_collisions(gold: DataFrame) -> DataFrame:
    """Surrogate keys shared by different (vehicle, period) pairs."""
    return gold.groupBy(F.col("sk_vehicle_ops_metrics").alias("sk")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list(F.concat_ws("|", "vehicle_id", "operating_period_id"))).alias("pairs"),
    ).where(F.col("rows") >= 2)


# Reference SQL (DuckDB dialect) over ``api_events``: gold from rank-paired segments.
GOLD_CTE = SEGMENTS_CTE + """,
gold AS (
  SELECT r.vehicle_id || '_' || r.operating_period_id AS sk_vehicle_ops_metrics,
         r.vehicle_id, r.operating_period_id,
         (SELECT sum(s.distance_meters) FROM segs s WHERE s.vehicle_id = r.vehicle_id
            AND s.operating_period_id = r.operating_period_id) AS total_distance_meter,
         CAST(max(r.n) - 1 AS BIGINT) AS total_vehicles_updates,
         max(CASE WHEN r.rn = 1 THEN r.latitude END) AS first_event_latitude,
         max(CASE WHEN r.rn = 1 THEN r.longitude END) AS first_event_longitude,
         max(CASE WHEN r.rn = r.n THEN r.latitude END) AS last_event_latitude,
         max(CASE WHEN r.rn = r.n THEN r.longitude END) AS last_event_longitude,
         max(CASE WHEN r.rn = 2 THEN r.location_updated_at END) AS vehicle_started_at,
         max(CASE WHEN r.rn = r.n THEN r.location_updated_at END) AS vehicle_finished_at
  FROM ranked r WHERE r.n >= 2 GROUP BY r.vehicle_id, r.operating_period_id)"""

VEHICLE_OPERATIONS_METRICS_SQL = "WITH " + GOLD_CTE + """
SELECT sk_vehicle_ops_metrics, vehicle_id, operating_period_id, total_distance_meter,
       total_vehicles_updates, first_event_latitude, first_event_longitude, last_event_latitude,
       last_event_longitude, timezone('UTC', vehicle_started_at) AS vehicle_started_at,
       timezone('UTC', vehicle_finished_at) AS vehicle_finished_at
FROM gold"""

AVERAGE_DISTANCE_BY_PERIOD_SQL = "WITH " + GOLD_CTE + """
SELECT operating_period_id, CAST(count(*) AS BIGINT) AS total_vehicles,
       avg(total_distance_meter) AS avg_vehicles_travel_distances
FROM gold GROUP BY operating_period_id"""

TOP_VEHICLES_BY_DISTANCE_SQL = "WITH " + GOLD_CTE + """
SELECT operating_period_id, CAST(rk AS INTEGER) AS rank, vehicle_id, total_distance_meter FROM (
  SELECT *, row_number() OVER (PARTITION BY operating_period_id
                               ORDER BY total_distance_meter DESC, vehicle_id ASC) AS rk
  FROM gold WHERE total_distance_meter IS NOT NULL) WHERE rk <= 10"""

SURROGATE_KEY_COLLISIONS_SQL = "WITH " + GOLD_CTE + """
SELECT sk_vehicle_ops_metrics AS sk, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list(vehicle_id || '|' || operating_period_id)) AS pairs
FROM gold GROUP BY sk_vehicle_ops_metrics HAVING count(*) >= 2"""

ACTIVE_PERIODS_CTE = PINGS_CTE + """,
period_rows AS (
  SELECT data.id AS operating_period_id, organization_id, event, data."start" AS s, data.finish AS f, "at"
  FROM api_events WHERE "on" = 'operating_period' AND data.id IS NOT NULL),
live AS (
  SELECT organization_id, operating_period_id,
         arg_max_null({'s': s, 'f': f}, {'at': "at", 'ns': -epoch_us(s), 'nf': -epoch_us(f)})
           FILTER (WHERE event = 'create') AS b
  FROM period_rows GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE event = 'delete') = 0 AND count(*) FILTER (WHERE event = 'create') > 0),
periods AS (SELECT operating_period_id, organization_id, b.s AS period_start, b.f AS period_finish FROM live),
matches AS (
  SELECT p.vehicle_id, q.operating_period_id, p.organization_id, p.latitude, p.longitude,
         p.location_updated_at, p.event_created_at
  FROM pings p JOIN periods q ON p.organization_id = q.organization_id
   AND p.location_updated_at BETWEEN q.period_start AND q.period_finish),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, operating_period_id
            ORDER BY location_updated_at ASC NULLS FIRST, event_created_at ASC NULLS FIRST,
                     latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY vehicle_id, operating_period_id) AS n
  FROM matches),
segs AS (
  SELECT b.vehicle_id, b.operating_period_id,
         """ + haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude") + """ AS distance_meters
  FROM ranked a JOIN ranked b ON a.vehicle_id = b.vehicle_id
   AND a.operating_period_id = b.operating_period_id AND a.rn = b.rn - 1),
tracks AS (
  SELECT vehicle_id, operating_period_id, sum(distance_meters) AS d
  FROM segs GROUP BY 1, 2)"""

AVERAGE_DISTANCE_ACTIVE_PERIODS_SQL = "WITH " + ACTIVE_PERIODS_CTE + """
SELECT operating_period_id, CAST(count(*) AS BIGINT) AS total_vehicles, avg(d) AS avg_vehicles_travel_distances
FROM tracks GROUP BY operating_period_id"""

METRICS_BY_ORGANIZATION_SQL = "WITH " + MATCHES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id, vehicle_id, operating_period_id
            ORDER BY location_updated_at ASC NULLS FIRST, event_created_at ASC NULLS FIRST,
                     latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY organization_id, vehicle_id, operating_period_id) AS n
  FROM matches),
segs AS (
  SELECT b.organization_id, b.vehicle_id, b.operating_period_id,
         """ + haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude") + """ AS distance_meters
  FROM ranked a JOIN ranked b ON a.organization_id = b.organization_id AND a.vehicle_id = b.vehicle_id
   AND a.operating_period_id = b.operating_period_id AND a.rn = b.rn - 1)
SELECT r.organization_id, r.vehicle_id, r.operating_period_id,
       (SELECT sum(s.distance_meters) FROM segs s WHERE s.organization_id = r.organization_id
          AND s.vehicle_id = r.vehicle_id AND s.operating_period_id = r.operating_period_id) AS total_distance_meter,
       CAST(max(r.n) - 1 AS BIGINT) AS total_vehicles_updates,
       max(CASE WHEN r.rn = 1 THEN r.latitude END) AS first_event_latitude,
       max(CASE WHEN r.rn = 1 THEN r.longitude END) AS first_event_longitude,
       max(CASE WHEN r.rn = r.n THEN r.latitude END) AS last_event_latitude,
       max(CASE WHEN r.rn = r.n THEN r.longitude END) AS last_event_longitude,
       timezone('UTC', max(CASE WHEN r.rn = 2 THEN r.location_updated_at END)) AS vehicle_started_at,
       timezone('UTC', max(CASE WHEN r.rn = r.n THEN r.location_updated_at END)) AS vehicle_finished_at
FROM ranked r WHERE r.n >= 2 GROUP BY r.organization_id, r.vehicle_id, r.operating_period_id"""

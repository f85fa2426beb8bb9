"""Runnable jobs over a folder of input tables.

Every function here takes a SparkSession and the folder that holds the input
tables as ``<folder>/<name>.parquet`` (``api_events``, ``landing_objects``,
``landing_lines``, ``ingest_requests``, ``service_events``) and returns the job's result as a
DataFrame.  Jobs that maintain layer tables write them into the session's
catalog (databases ``bronze``, ``silver``, ``gold``, ``quarantine``) and
return what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from .operators import gold as gold_ops
from .operators import (anomaly, approx, arrivals, drift, faults, forecast, lifecycle, monitoring, paths, quality, routes, services,
                        silver, spatial, tracks)
from .plans import ingest, refresh
from .plans.layout import DEFAULT_LAYOUT
from .session import state_root
from .sources.bronze import read_bronze, read_table, table_path
from .streaming import jobs as streams
from .streaming import landing
from .streaming.sources import bronze_stream, lines_table_stream


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_events")


def _line_services(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze log of operators whose vehicles run the same lines day after day."""
    return read_bronze(spark, table_path(folder, "service_events"))


def _with_line_services(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze log together with that of line services."""
    return _bronze(spark, folder).unionByName(_line_services(spark, folder))


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return tracks.assign_to_periods(tracks.pings_from_bronze(b), tracks.periods_from_bronze(b))


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return gold_ops.vehicle_operations_metrics(silver.vehicle_events(b), silver.operating_period_events(b))


# --- silver and gold layer builds -------------------------------------------------

def build_vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of silver ``vehicle_events`` from bronze; returns the stored table."""
    return refresh.refresh_vehicle_events(spark, _bronze(spark, folder), DEFAULT_LAYOUT)


def build_operating_period_events(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of silver ``operating_period_events`` from bronze; returns the stored table."""
    return refresh.refresh_operating_period_events(spark, _bronze(spark, folder), DEFAULT_LAYOUT)


def build_vehicle_operations_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both silver tables, then gold from them; returns the stored gold table."""
    b = _bronze(spark, folder)
    refresh.refresh_vehicle_events(spark, b, DEFAULT_LAYOUT)
    refresh.refresh_operating_period_events(spark, b, DEFAULT_LAYOUT)
    return refresh.refresh_gold(spark, DEFAULT_LAYOUT)


def avg_distance_per_operating_period(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report: vehicles per operating period and their mean distance."""
    return gold_ops.average_distance_by_period(_gold(spark, folder))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The gated daily build with the status of every check."""
    return refresh.daily_refresh(spark, _bronze(spark, folder), DEFAULT_LAYOUT)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts of all declared checks on freshly derived silver and gold."""
    b = _bronze(spark, folder)
    ve, pe = silver.vehicle_events(b), silver.operating_period_events(b)
    return quality.quality_report(ve, pe, gold_ops.vehicle_operations_metrics(ve, pe))


def quarantine_vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Split silver vehicle rows into clean and quarantined; returns the quarantined rows."""
    return refresh.quarantine_vehicle_events(spark, _bronze(spark, folder), DEFAULT_LAYOUT)


# --- tracks -----------------------------------------------------------------------

def assign_pings_to_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every (ping, covering period row) pair."""
    return _matches(spark, folder)


def ranked_track_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Track pings numbered oldest-first and newest-first."""
    return tracks.ranked_pings(_matches(spark, folder))


def track_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last ping of every track."""
    return tracks.endpoints(_matches(spark, folder))


def track_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment of every track with duration and metres."""
    return tracks.segments(_matches(spark, folder))


def lone_ping_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks of a single ping, which gold leaves out."""
    return tracks.lone_pings(_matches(spark, folder))


def track_bounding_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate ranges of every track."""
    return tracks.bounding_boxes(_matches(spark, folder))


def top_vehicles_by_distance_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """The ten farthest-travelling vehicles of each period."""
    return gold_ops.top_vehicles_by_distance(_gold(spark, folder))


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Gold surrogate keys shared by different (vehicle, period) pairs."""
    return gold_ops.surrogate_key_collisions(_gold(spark, folder))


def track_metrics_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Gold metrics with the organization in the track key."""
    b = _bronze(spark, folder)
    return gold_ops.metrics_by_organization(tracks.pings_from_bronze(b), tracks.periods_from_bronze(b))


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report's figures of each period when first published and now."""
    bronze = _bronze(spark, folder)
    return gold_ops.report_revisions(tracks.pings_from_bronze(bronze), tracks.periods_from_bronze(bronze))


def avg_distance_active_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The report over live periods only, each period counted once."""
    b = _bronze(spark, folder)
    return gold_ops.average_distance_active_periods(tracks.pings_from_bronze(b), tracks.periods_from_bronze(b))


def report_fault_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far each known data fault moves the flagship report."""
    return faults.report_fault_impact(_bronze(spark, folder))


def vehicle_utilization_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each operating period during which a vehicle was reporting."""
    bronze = _bronze(spark, folder)
    return services.vehicle_utilization(tracks.pings_from_bronze(bronze), tracks.periods_from_bronze(bronze))


# --- line services ----------------------------------------------------------------

def trip_origin_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of line services between start and end areas, with typical duration and distance."""
    return services.trip_origin_destination(_line_services(spark, folder))


def peak_fleet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The most vehicles of line services under way at once, per organization and day."""
    return services.peak_fleet_demand(_line_services(spark, folder))


def arrival_time_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and actual remaining time at every ping of the last week's trips of line services."""
    return arrivals.predict_arrivals(_line_services(spark, folder))


# --- monitoring -------------------------------------------------------------------

def event_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming rows and entities per hour, entity kind and action."""
    return monitoring.event_volume_by_hour(_bronze(spark, folder))


def hourly_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pinging vehicles per organization and hour."""
    return monitoring.hourly_active_vehicles(_bronze(spark, folder))


def grid_cell_ping_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ping density on a 0.01-degree grid per organization."""
    return monitoring.grid_cell_ping_counts(_bronze(spark, folder))


def invalid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Pings with an untrustworthy position per organization and problem."""
    return monitoring.invalid_coordinates(_bronze(spark, folder))


def invalid_operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Period events whose bounds cannot form a valid period."""
    return monitoring.invalid_operating_periods(_bronze(spark, folder))


def organization_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Organization ids that differ only in case or surrounding white space."""
    return monitoring.organization_id_variants(_bronze(spark, folder))


def unrouted_bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that reach neither silver table."""
    return monitoring.unrouted_bronze_events(_bronze(spark, folder))


def bronze_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze events stored more than once."""
    return monitoring.bronze_repeated_rows(_bronze(spark, folder))


def clock_skew_events(spark: SparkSession, folder: str) -> DataFrame:
    """Pings sent before their recorded time, per vehicle."""
    return monitoring.clock_skew_events(_bronze(spark, folder))


def buffered_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Pings that arrived more than an hour after they were recorded."""
    return monitoring.buffered_pings(_bronze(spark, folder))


def ping_delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay statistics per organization and day."""
    return monitoring.ping_delivery_latency(_bronze(spark, folder))


def pings_outside_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Pings in no operating period, per organization, day and reason."""
    return monitoring.pings_outside_periods(_bronze(spark, folder))


def period_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping operating periods of one organization."""
    return monitoring.period_overlaps(_bronze(spark, folder))


# --- approximate statistics -------------------------------------------------------

def approx_distinct_vehicles_per_org_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct vehicle counts per organization and day."""
    return approx.approx_distinct_vehicles(_bronze(spark, folder))


def approx_heavy_hitter_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles sending at least 1% of their organization's pings."""
    return approx.heavy_hitter_vehicles(_bronze(spark, folder))


def approx_segment_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate segment-length percentiles per operating period."""
    return approx.segment_distance_quantiles(_matches(spark, folder))


# --- vehicle paths and spatial jobs -------------------------------------------------

def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance each vehicle travelled per UTC day."""
    return paths.daily_distance(_bronze(spark, folder))


def organization_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization and day: vehicles, pings, metres and period events."""
    return paths.organization_daily_summary(_bronze(spark, folder))


def ping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences over ten minutes between pings of a vehicle on one day."""
    return paths.ping_gaps(_bronze(spark, folder))


def trip_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Trips separated by silences over ten minutes."""
    return paths.trip_sessions(_bronze(spark, folder))


def implied_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive pings implying an impossible speed."""
    return paths.implied_speed_outliers(_bronze(spark, folder))


def vehicle_last_known_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest position of every vehicle in this bronze table, also upserted into the snapshot table."""
    from .operators.monitoring import located_pings
    from .plans.snapshots import upsert_last_positions
    snapshot = paths.last_known_position(located_pings(_bronze(spark, folder)))
    upsert_last_positions(spark, snapshot, DEFAULT_LAYOUT)
    return snapshot


def vehicle_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a vehicle stood still for at least five minutes."""
    return spatial.vehicle_stops(_bronze(spark, folder))


def vehicle_proximity_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle pairs of one organization within 50 m and one minute."""
    return spatial.proximity_encounters(_bronze(spark, folder))


def vehicle_encounter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles linked by chains of close encounters."""
    return spatial.encounter_groups(spark, spatial.proximity_encounters(_bronze(spark, folder)))


def track_simplification(spark: SparkSession, folder: str) -> DataFrame:
    """Track pings kept by Douglas-Peucker simplification within ten metres."""
    return spatial.simplify_tracks(spark, _matches(spark, folder))


# --- lifecycles ---------------------------------------------------------------------

def vehicle_registration_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's registration intervals."""
    return lifecycle.registration_intervals(_bronze(spark, folder))


def pings_after_deregistration(spark: SparkSession, folder: str) -> DataFrame:
    """Pings sent while the vehicle was not registered."""
    return lifecycle.pings_after_deregistration(_bronze(spark, folder))


def registered_fleet_size_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Registered vehicles per organization at the end of each day."""
    return lifecycle.registered_fleet_size_daily(spark, _bronze(spark, folder))


def operating_period_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every operating period in this bronze table, also merged into the history table."""
    from .plans.snapshots import merge_period_history
    events = lifecycle.period_events(_bronze(spark, folder))
    merge_period_history(spark, events, DEFAULT_LAYOUT)
    return lifecycle.period_versions(events)


# --- landing and ingestion ------------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "landing_objects"), read_table(spark, folder, "landing_lines")


def parse_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid landed line as a typed bronze row with its origin."""
    return ingest.parse_lines(read_table(spark, folder, "landing_lines"))


def rejected_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that do not fit the envelope, written to quarantine."""
    return ingest.quarantine_rejected(spark, read_table(spark, folder, "landing_lines"), DEFAULT_LAYOUT)


def landing_object_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and load readiness of every landed object."""
    objects, lines = _landing(spark, folder)
    return ingest.object_inventory(objects, lines)


def late_landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects the daily date-prefix load misses because they landed late."""
    return ingest.late_objects(read_table(spark, folder, "landing_objects"))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields in landed lines that the envelope ignores, with type and first appearance."""
    return drift.schema_drift(*_landing(spark, folder))


def load_blocking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that made logged requests fail, and how many."""
    return ingest.blocking_lines(read_table(spark, folder, "ingest_requests"), *_landing(spark, folder))


def reconcile_landing_loads(spark: SparkSession, folder: str) -> DataFrame:
    """How often the logged requests loaded each landed object; bronze is put right."""
    objects, lines = _landing(spark, folder)
    judged = ingest.judged_once(lines)
    ingest.repair_bronze(spark, judged, DEFAULT_LAYOUT)
    return ingest.reconciled_loads(read_table(spark, folder, "ingest_requests"), objects, judged)


def ingest_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load today's (UTC) landed objects into bronze, all or nothing; one outcome row."""
    objects, lines = _landing(spark, folder)
    return ingest.load_result_frame(spark, ingest.ingest(spark, objects, lines, layout=DEFAULT_LAYOUT))


def ingest_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What each logged ingestion request would load."""
    objects, lines = _landing(spark, folder)
    return ingest.request_outcomes(read_table(spark, folder, "ingest_requests"), objects, lines)


def merge_landing_into_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze with all valid landed events merged in, one row per distinct event."""
    return ingest.merge_into_bronze(spark, _bronze(spark, folder), read_table(spark, folder, "landing_lines"),
                                    DEFAULT_LAYOUT)


# --- streaming ------------------------------------------------------------------------
# Each streaming job keeps its checkpoint and outputs under the shared state
# folder, keyed by the input folder, so running it again on the same input
# resumes and adds nothing.

def _stream_home(spark: SparkSession, job: str, folder: str) -> str:
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/streams/{job}/{key}"


def stream_vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vehicle rows maintained from bronze read as a stream."""
    home = _stream_home(spark, "vehicle_events", folder)
    return streams.stream_vehicle_events(spark, bronze_stream(spark, table_path(folder, "api_events")),
                                         f"{home}/output", f"{home}/checkpoint")


def ingest_new_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed objects appended to bronze exactly once, all or nothing per object."""
    return landing.ingest_new_objects(spark, lines_table_stream(spark, table_path(folder, "landing_lines")),
                                      _stream_home(spark, "landed_objects", folder),
                                      lambda: read_table(spark, folder, "landing_objects"))


def live_distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report over all landed objects, brought up to date with those that arrived since the last run."""
    return landing.live_distance_report(spark, lines_table_stream(spark, table_path(folder, "landing_lines")),
                                        _stream_home(spark, "live_distance", folder),
                                        lambda: read_table(spark, folder, "landing_objects"))


def stream_track_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gold track metrics kept current from the bronze stream."""
    home = _stream_home(spark, "track_metrics", folder)
    return streams.stream_track_metrics(spark, bronze_stream(spark, table_path(folder, "api_events")),
                                        f"{home}/store", f"{home}/table", f"{home}/checkpoint")


def stream_vehicle_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest position per vehicle kept current from the bronze stream."""
    home = _stream_home(spark, "vehicle_last_position", folder)
    return streams.stream_vehicle_last_position(spark, bronze_stream(spark, table_path(folder, "api_events")),
                                                f"{home}/table", f"{home}/checkpoint")


def stream_active_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Current operating periods kept from the stream of period events."""
    home = _stream_home(spark, "active_periods", folder)
    return streams.stream_active_periods(spark, bronze_stream(spark, table_path(folder, "api_events")),
                                         f"{home}/table", f"{home}/checkpoint")


def stream_late_ping_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Pings arriving over two hours late, per organization and arrival hour."""
    home = _stream_home(spark, "late_pings", folder)
    return streams.stream_late_ping_monitor(spark, bronze_stream(spark, table_path(folder, "api_events")),
                                            f"{home}/table", f"{home}/checkpoint")


def stream_active_vehicles_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Active vehicles and pings per organization in five-minute windows."""
    home = _stream_home(spark, "vehicle_windows", folder)
    return streams.stream_active_vehicles_windows(
        spark, bronze_stream(spark, table_path(folder, "api_events")), f"{home}/table",
        f"{home}/windows", f"{home}/late", f"{home}/checkpoint")


def publish_table_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver and gold and return the table and column descriptions stored with them."""
    return refresh.publish_table_docs(spark, _bronze(spark, folder), DEFAULT_LAYOUT)


def depot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Depots and recurring waiting places: clusters of vehicle stop locations per organization."""
    return spatial.depot_clusters(spark, spatial.stops(_with_line_services(spark, folder)))


def period_distance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each organization's next-day distance per operating period, forecast from its daily report history."""
    b = _bronze(spark, folder)
    pings, periods = tracks.pings_from_bronze(b), tracks.periods_from_bronze(b)
    history = forecast.daily_period_distance(gold_ops.metrics_by_organization(pings, periods), periods)
    return forecast.forecast_next_day(history)


def ping_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle model of normal steps learnt from past days; the last day's pings scored against it."""
    from .operators.monitoring import located_pings
    return anomaly.fit_and_score_last_day(located_pings(_bronze(spark, folder)))


def route_similarity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of any vehicle grouped into recurring routes by the places they cover."""
    return routes.route_clusters(spark, routes.signatures(routes.trip_cells(_with_line_services(spark, folder))))

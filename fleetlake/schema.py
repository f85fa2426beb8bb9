"""Fixed schemas and column descriptions of the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("at", T.TimestampType()),
])

DATA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("finish", T.TimestampType()),
    T.StructField("location", LOCATION),
])

# The bronze envelope: one row per received event, every field nullable.
ENVELOPE = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("on", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("data", DATA),
    T.StructField("organization_id", T.StringType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

VEHICLE_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location_updated_at", T.TimestampType()),
    T.StructField("event_created_at", T.TimestampType()),
])

OPERATING_PERIOD_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("operating_period_started_at", T.TimestampType()),
    T.StructField("operating_period_finished_at", T.TimestampType()),
    T.StructField("event_created_at", T.TimestampType()),
])

VEHICLE_OPERATIONS_METRICS = T.StructType([
    T.StructField("sk_vehicle_ops_metrics", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("operating_period_id", T.StringType()),
    T.StructField("total_distance_meter", T.DoubleType()),
    T.StructField("total_vehicles_updates", T.LongType()),
    T.StructField("first_event_latitude", T.DoubleType()),
    T.StructField("first_event_longitude", T.DoubleType()),
    T.StructField("last_event_latitude", T.DoubleType()),
    T.StructField("last_event_longitude", T.DoubleType()),
    T.StructField("vehicle_started_at", T.TimestampType()),
    T.StructField("vehicle_finished_at", T.TimestampType()),
])

GOLD_COLUMNS = [f.name for f in VEHICLE_OPERATIONS_METRICS.fields]

# Table and column descriptions stored with each table on every refresh.
TABLE_DOCS = {
    "vehicle_events": (
        "All events of vehicles: registrations, location updates and deregistrations.",
        {
            "event_id": "Identifies the vehicle the event is about",
            "organization_id": "Organization owning the vehicle",
            "event_type": "Kind of vehicle event: register, update or deregister",
            "latitude": "Vehicle latitude in degrees",
            "longitude": "Vehicle longitude in degrees",
            "location_updated_at": "Device time of the location fix",
            "event_created_at": "Time the event was sent",
        },
    ),
    "operating_period_events": (
        "Create and delete events of operating periods.",
        {
            "event_id": "Identifies the operating period",
            "organization_id": "Organization owning the period",
            "event_type": "Kind of period event: create or delete",
            "operating_period_started_at": "Start of the period, inclusive",
            "operating_period_finished_at": "End of the period, inclusive",
            "event_created_at": "Time the event was sent",
        },
    ),
    "vehicle_operations_metrics": (
        "Distance, update count, endpoints and time span of each vehicle in each operating period.",
        {
            "sk_vehicle_ops_metrics": "Surrogate key: vehicle id, underscore, period id",
            "vehicle_id": "Identifies the vehicle",
            "operating_period_id": "Identifies the operating period",
            "total_distance_meter": "Sum of great-circle distances between consecutive pings, in metres",
            "total_vehicles_updates": "Number of segments: pings in the track minus one",
            "first_event_latitude": "Latitude of the track's first ping",
            "first_event_longitude": "Longitude of the track's first ping",
            "last_event_latitude": "Latitude of the track's last ping",
            "last_event_longitude": "Longitude of the track's last ping",
            "vehicle_started_at": "Location time of the track's second ping",
            "vehicle_finished_at": "Location time of the track's last ping",
        },
    ),
}

"""Silver tables: route bronze rows by entity kind and flatten the envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VEHICLE_KIND = "vehicle"
PERIOD_KIND = "operating_period"


def route_vehicles(bronze: DataFrame) -> DataFrame:
    """Rows whose entity kind is exactly ``vehicle`` (case and spaces matter)."""
    return bronze.where(F.col("on") == VEHICLE_KIND)


def route_periods(bronze: DataFrame) -> DataFrame:
    """Rows whose entity kind is exactly ``operating_period``."""
    return bronze.where(F.col("on") == PERIOD_KIND)


def flatten_vehicles(df: DataFrame) -> DataFrame:
    """The seven silver vehicle columns, taken two structs deep."""
    return df.select(
        F.col("data.id").alias("event_id"),
        F.col("organization_id"),
        F.col("event").alias("event_type"),
        F.col("data.location.lat").alias("latitude"),
        F.col("data.location.lng").alias("longitude"),
        F.col("data.location.at").alias("location_updated_at"),
        F.col("at").alias("event_created_at"),
    )


def flatten_periods(df: DataFrame) -> DataFrame:
    """The six silver period columns: the period's id and bounds."""
    return df.select(
        F.col("data.id").alias("event_id"),
        F.col("organization_id"),
        F.col("event").alias("event_type"),
        F.col("data.start").alias("operating_period_started_at"),
        F.col("data.finish").alias("operating_period_finished_at"),
        F.col("at").alias("event_created_at"),
    )


def vehicle_events(bronze: DataFrame) -> DataFrame:
    """Silver ``vehicle_events``: every vehicle row, repeats kept, nothing validated."""
    return flatten_vehicles(route_vehicles(bronze))


def operating_period_events(bronze: DataFrame) -> DataFrame:
    """Silver ``operating_period_events``: creates and deletes, nothing cancelled."""
    return flatten_periods(route_periods(bronze))

"""Incremental gold: recompute only the tracks that new bronze rows touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.gold import with_surrogate_key
from ..operators.tracks import (TRACK_KEYS, assign_to_periods, periods_from_bronze, pings_from_bronze,
                                track_metrics)
from ..sources.tables import replace_table, table_exists
from .layout import DEFAULT_LAYOUT, Layout


def affected_tracks(all_bronze: DataFrame, new_bronze: DataFrame) -> DataFrame:
    """(vehicle, period) keys touched by new rows: new pings in any period, any ping in a new period row."""
    pings_all, periods_all = pings_from_bronze(all_bronze), periods_from_bronze(all_bronze)
    pings_new, periods_new = pings_from_bronze(new_bronze), periods_from_bronze(new_bronze)
    by_pings = assign_to_periods(pings_new, periods_all).select(*TRACK_KEYS)
    by_periods = assign_to_periods(pings_all, periods_new).select(*TRACK_KEYS)
    return by_pings.unionByName(by_periods).distinct()


def recompute_tracks(all_bronze: DataFrame, keys: DataFrame) -> DataFrame:
    """Gold rows of the tracks in ``keys``, from all pings and period rows."""
    pings = pings_from_bronze(all_bronze).join(keys.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    periods = periods_from_bronze(all_bronze).join(
        keys.select("operating_period_id").distinct(), "operating_period_id", "left_semi")
    matches = assign_to_periods(pings, periods).join(keys, TRACK_KEYS, "left_semi")
    return with_surrogate_key(track_metrics(matches))


def merged_gold(all_bronze: DataFrame, new_bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Gold after new rows: untouched tracks kept, touched tracks replaced or added.

    Bronze only grows, so a track never loses pings and no gold row has to
    be deleted.  ``all_bronze`` includes the new rows.
    """
    keys = affected_tracks(all_bronze, new_bronze)
    kept = gold.join(keys, TRACK_KEYS, "left_anti").select(*gold.columns)
    return kept.unionByName(recompute_tracks(all_bronze, keys).select(*gold.columns))


def merge_new_rows_into_gold(spark: SparkSession, all_bronze: DataFrame, new_bronze: DataFrame,
                             layout: Layout = DEFAULT_LAYOUT, table: str | None = None) -> DataFrame:
    """Upsert changed tracks into the gold table; readers see the old gold until the switch."""
    name = table or layout.vehicle_operations_metrics
    if not table_exists(spark, name):
        raise ValueError(f"gold table {name} does not exist; build it first")
    merged = merged_gold(all_bronze, new_bronze, spark.table(name))
    return replace_table(spark, merged, name)

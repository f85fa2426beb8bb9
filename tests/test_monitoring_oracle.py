"""Monitoring reports against reference SQL on the sample tables."""

import os

import pytest

from fleetlake import jobs
from fleetlake.operators import monitoring as m
from tests.compare import assert_same

CASES = {
    "event_volume_by_hour": m.EVENT_VOLUME_BY_HOUR_SQL,
    "hourly_active_vehicles": m.HOURLY_ACTIVE_VEHICLES_SQL,
    "grid_cell_ping_counts": m.GRID_CELL_PING_COUNTS_SQL,
    "invalid_coordinates": m.INVALID_COORDINATES_SQL,
    "invalid_operating_periods": m.INVALID_OPERATING_PERIODS_SQL,
    "unrouted_bronze_events": m.UNROUTED_BRONZE_EVENTS_SQL,
    "bronze_repeated_rows": m.BRONZE_REPEATED_ROWS_SQL,
    "clock_skew_events": m.CLOCK_SKEW_EVENTS_SQL,
    "buffered_pings": m.BUFFERED_PINGS_SQL,
    "ping_delivery_latency": m.PING_DELIVERY_LATENCY_SQL,
    "pings_outside_periods": m.PINGS_OUTSIDE_PERIODS_SQL,
    "period_overlaps": m.PERIOD_OVERLAPS_SQL,
    "organization_id_variants": m.ORGANIZATION_ID_VARIANTS_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    folder = os.path.join(data_dir, sample)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])

"""Lifecycle jobs against reference SQL on the sample tables."""

import os

import pytest

from fleetlake import jobs
from fleetlake.operators import lifecycle
from tests.compare import assert_same

CASES = {
    "vehicle_registration_intervals": lifecycle.VEHICLE_REGISTRATION_INTERVALS_SQL,
    "pings_after_deregistration": lifecycle.PINGS_AFTER_DEREGISTRATION_SQL,
    "registered_fleet_size_daily": lifecycle.REGISTERED_FLEET_SIZE_DAILY_SQL,
    "operating_period_history": lifecycle.OPERATING_PERIOD_HISTORY_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    folder = os.path.join(data_dir, sample)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])

"""Vehicle path jobs against rank-based reference SQL on the sample tables."""

import os

import pytest

from fleetlake import jobs
from fleetlake.operators import paths
from tests.compare import assert_same

CASES = {
    "vehicle_daily_distance": paths.VEHICLE_DAILY_DISTANCE_SQL,
    "ping_gaps": paths.PING_GAPS_SQL,
    "trip_sessions": paths.TRIP_SESSIONS_SQL,
    "implied_speed_outliers": paths.IMPLIED_SPEED_OUTLIERS_SQL,
    "vehicle_last_known_position": paths.VEHICLE_LAST_KNOWN_POSITION_SQL,
    "organization_daily_summary": paths.ORGANIZATION_DAILY_SUMMARY_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    folder = os.path.join(data_dir, sample)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])

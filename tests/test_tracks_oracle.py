"""Track and gold queries against rank-based reference SQL on the sample tables."""

import os

import pytest

from fleetlake import jobs
from fleetlake.operators import gold, tracks
from tests.compare import assert_same

CASES = {
    "assign": (jobs.assign_pings_to_periods, tracks.ASSIGN_PINGS_TO_PERIODS_SQL),
    "ranked": (jobs.ranked_track_pings, tracks.RANKED_TRACK_PINGS_SQL),
    "segments": (jobs.track_segments, tracks.TRACK_SEGMENTS_SQL),
    "endpoints": (jobs.track_endpoints, tracks.TRACK_ENDPOINTS_SQL),
    "lone": (jobs.lone_ping_tracks, tracks.LONE_PING_TRACKS_SQL),
    "bbox": (jobs.track_bounding_boxes, tracks.TRACK_BOUNDING_BOXES_SQL),
    "report": (jobs.avg_distance_per_operating_period, gold.AVERAGE_DISTANCE_BY_PERIOD_SQL),
    "top": (jobs.top_vehicles_by_distance_per_period, gold.TOP_VEHICLES_BY_DISTANCE_SQL),
    "collisions": (jobs.surrogate_key_collisions, gold.SURROGATE_KEY_COLLISIONS_SQL),
    "active": (jobs.avg_distance_active_periods, gold.AVERAGE_DISTANCE_ACTIVE_PERIODS_SQL),
    "by_org": (jobs.track_metrics_by_organization, gold.METRICS_BY_ORGANIZATION_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, case):
    job, sql = CASES[case]
    folder = os.path.join(data_dir, sample)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_gold_matches_reference_sql(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    n = assert_same(jobs._gold(spark, folder), folder, gold.VEHICLE_OPERATIONS_METRICS_SQL)
    assert n > 0

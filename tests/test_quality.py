"""Quality checks: reference SQL on the samples, the dirty fixture variants, gating and quarantine."""

import os

import pytest

from fleetlake import jobs
from fleetlake.operators import gold, quality, silver
from tests.compare import assert_same
from tests.fixture_events import PERIODS, VEHICLES, bronze, period, vehicle


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_quality_report_matches_reference_sql(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    assert assert_same(jobs.quality_report(spark, folder), folder, quality.QUALITY_REPORT_SQL) == 29


def report(spark, rows):
    b = bronze(spark, rows)
    ve, pe = silver.vehicle_events(b), silver.operating_period_events(b)
    return {(r.table_name, r.check_name, r.columns): r.failures
            for r in quality.quality_report(ve, pe, gold.vehicle_operations_metrics(ve, pe)).collect()}


def test_clean_fixture_passes_all_29(spark):
    got = report(spark, PERIODS + VEHICLES)
    assert len(got) == 29 and set(got.values()) == {0}


def failing(got):
    return {k: v for k, v in got.items() if v}


def test_null_latitude_fails_conditional_check(spark):
    rows = [r for r in VEHICLES if not (r[3][0] == "v1" and r[3][3] and r[3][3][1] == 1.0)]
    rows.append(vehicle("v1", "A", "update", "13:30:00", None, 1.0, "11:00:00"))
    got = failing(report(spark, PERIODS + rows))
    # Both segments of v1's track in p1 touch the ping without a latitude, so its distance is NULL too.
    assert got == {("vehicle_events", "not_null_on_update", "latitude"): 1,
                   ("vehicle_operations_metrics", "not_null", "total_distance_meter"): 1}


def test_null_ids_fail_not_null(spark):
    rows = [r if r[3][0] != "v3" else (r[0], r[1], r[2], (None,) + r[3][1:], r[4]) for r in VEHICLES]
    got = failing(report(spark, PERIODS + rows))
    assert got == {("vehicle_events", "not_null", "event_id"): 2}


def test_unknown_event_fails_accepted_values(spark):
    rows = [r if r[3][0] != "v2" else ("teleport",) + r[1:] for r in VEHICLES]
    got = failing(report(spark, PERIODS + rows))
    assert got == {("vehicle_events", "accepted_values", "event_type"): 1}


def test_day_loaded_twice_fails_unique_combinations(spark):
    got = failing(report(spark, (PERIODS + VEHICLES) * 2))
    assert got[("vehicle_events", "unique_combination", "event_id,event_created_at")] == 15
    assert got[("operating_period_events", "unique_combination", "event_id,event_created_at")] == 5


def test_underscore_ids_collide(spark):
    extra = [period("c", "A", "create", "10:00:00", "12:00:00", "08:00:00"),
             period("b_c", "A", "create", "10:00:00", "12:00:00", "08:00:00"),
             vehicle("a_b", "A", "update", "10:00:01", 1.0, 1.0, "10:00:00"),
             vehicle("a_b", "A", "update", "10:10:01", 1.0, 2.0, "10:10:00"),
             vehicle("a", "A", "update", "10:00:01", 2.0, 1.0, "10:00:00"),
             vehicle("a", "A", "update", "10:10:01", 2.0, 2.0, "10:10:00")]
    got = failing(report(spark, PERIODS + VEHICLES + extra))
    assert got[("vehicle_operations_metrics", "unique", "sk_vehicle_ops_metrics")] == 1

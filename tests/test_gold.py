
import pytest

from fleetlake.operators import gold, silver
from tests.fixture_events import DEGREE_M, EXPECTED_GOLD, EXPECTED_REPORT, bronze, t


def build(spark, rows=None):
    b = bronze(spark, rows)
    return gold.vehicle_operations_metrics(silver.vehicle_events(b), silver.operating_period_events(b))


def test_gold_matches_hand_worked_fixture(spark):
    got = {r.sk_vehicle_ops_metrics: r for r in build(spark).collect()}
    assert sorted(got) == [e[0] for e in EXPECTED_GOLD]
    for key, deg, updates, flat, flng, llat, llng, started, finished in EXPECTED_GOLD:
        r = got[key]
        assert r.total_distance_meter == pytest.approx(deg * DEGREE_M, abs=1e-3)
        assert r.total_vehicles_updates == updates
        assert (r.first_event_latitude, r.first_event_longitude) == (flat, flng)
        assert (r.last_event_latitude, r.last_event_longitude) == (llat, llng)
        assert r.vehicle_started_at == t(started).replace(tzinfo=None)
        assert r.vehicle_finished_at == t(finished).replace(tzinfo=None)


def test_report_matches_fixture(spark):
    rep = {r.operating_period_id: r for r in gold.average_distance_by_period(build(spark)).collect()}
    assert sorted(rep) == sorted(EXPECTED_REPORT)
    for pid, (n, deg) in EXPECTED_REPORT.items():
        assert rep[pid].total_vehicles == n
        assert rep[pid].avg_vehicles_travel_distances == pytest.approx(deg * DEGREE_M, abs=1e-3)


def test_gold_schema(spark):
    from fleetlake.schema import VEHICLE_OPERATIONS_METRICS
    assert build(spark).schema.simpleString() == VEHICLE_OPERATIONS_METRICS.simpleString()


def test_null_latitude_nulls_adjoining_segments(spark):
    from tests.fixture_events import PERIODS, VEHICLES, vehicle
    rows = [r for r in VEHICLES if not (r[3][0] == "v1" and r[3][3] and r[3][3][1] == 1.0)]
    rows.append(vehicle("v1", "A", "update", "13:30:00", None, 1.0, "11:00:00"))
    got = {r.sk_vehicle_ops_metrics: r for r in build(spark, PERIODS + rows).collect()}
    assert got["v1_p1"].total_distance_meter is None
    assert got["v1_p1"].total_vehicles_updates == 2

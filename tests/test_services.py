"""Line services, utilization of periods, fault impact and arrival times."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.operators import arrivals, faults, services
from fleetlake.operators.gold import AVERAGE_DISTANCE_BY_PERIOD_SQL
from fleetlake.operators.lifecycle import LIFECYCLE_CTE
from fleetlake.schema import ENVELOPE
from tests.compare import assert_same

CASES = {
    "trip_origin_destination": services.TRIP_ORIGIN_DESTINATION_SQL,
    "peak_fleet_demand": services.PEAK_FLEET_DEMAND_SQL,
    "vehicle_utilization_per_period": services.VEHICLE_UTILIZATION_SQL,
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    folder = os.path.join(data_dir, sample)
    assert assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name]) > 0


# Rows of the bronze log that stay when the rows of a fault are taken out.
PERIOD_ROW = "\"on\" = 'operating_period'"
PING = "(\"on\" = 'vehicle' AND event = 'update')"
KEPT = {
    "repeated_rows": "copy = 1",
    "deleted_periods": f"NOT coalesce({PERIOD_ROW} AND (organization_id, data.id) IN (SELECT (organization_id, data.id) FROM bronze "
                       f"WHERE {PERIOD_ROW} AND event = 'delete' AND organization_id IS NOT NULL AND data.id IS NOT NULL), false)",
    "unregistered_pings": f"NOT coalesce({PING} AND data.id IN (SELECT vehicle_id FROM judged) AND data.location.\"at\" IS NOT NULL "
                          "AND NOT EXISTS (SELECT 1 FROM registered i WHERE i.vehicle_id = data.id AND data.location.\"at\" >= i.registered_at "
                          "AND (i.deregistered_at IS NULL OR data.location.\"at\" <= i.deregistered_at)), false)",
    "bad_positions": f"NOT coalesce({PING} AND (data.location.lat IS NULL OR data.location.lng IS NULL OR abs(data.location.lat) > 90 "
                     "OR abs(data.location.lng) > 180 OR (data.location.lat = 0 AND data.location.lng = 0)), false)",
}


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_fault_impact_equals_reports_without_the_rows(spark, data_dir, sample):
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    source = os.path.join(data_dir, sample, "api_events.parquet")
    database.execute(f"CREATE TABLE bronze AS SELECT *, row_number() OVER (PARTITION BY event, \"on\", \"at\", data, organization_id) AS copy "
                     f"FROM '{source}'")
    database.execute("CREATE VIEW api_events AS FROM bronze")
    database.execute(f"CREATE TABLE judged AS WITH {LIFECYCLE_CTE} SELECT DISTINCT vehicle_id FROM life")
    database.execute(f"CREATE TABLE registered AS WITH {LIFECYCLE_CTE} SELECT * FROM intervals")

    def report(condition):
        database.execute(f"CREATE OR REPLACE TABLE kept AS SELECT * FROM bronze WHERE {condition}")
        database.execute("CREATE OR REPLACE VIEW api_events AS FROM kept")
        return {row[0]: row[1:] for row in database.execute(AVERAGE_DISTANCE_BY_PERIOD_SQL).fetchall()}

    reported = report("true")
    without = {fault: report(condition) for fault, condition in {**KEPT, "all": " AND ".join(KEPT.values())}.items()}
    rows = jobs.report_fault_impact(spark, os.path.join(data_dir, sample)).collect()
    assert {(r.operating_period_id, r.fault) for r in rows} == {(p, f) for p in reported for f in without}
    assert len(rows) == len(reported) * (len(faults.FAULTS) + 1)
    for r in rows:
        for got, want in ((r[2:4], reported[r.operating_period_id]), (r[4:6], without[r.fault].get(r.operating_period_id, (0, None)))):
            assert got[0] == want[0], r
            assert got[1] == (want[1] if want[1] is None else pytest.approx(want[1], rel=1e-9, abs=1e-6)), r


def test_arrival_times_beat_the_median(spark, data_dir):
    bronze = jobs._line_services(spark, os.path.join(data_dir, "sf0.01"))
    got = arrivals.predict_arrivals(bronze).toPandas()
    states = arrivals.trip_states(services.trip_pings(bronze)).toPandas()
    latest = states.started_at.max().normalize()
    held_out = states.started_at >= latest - np.timedelta64(6, "D")
    assert len(got) == held_out.sum() and not got.duplicated(["vehicle_id", "trip_no", "location_updated_at"]).any()
    assert (got.predicted_seconds >= 0).all()
    plain = (states[held_out].actual_seconds - states[~held_out].actual_seconds.median()).abs().mean()
    assert (got.predicted_seconds - got.actual_seconds).abs().mean() <= 0.6 * plain


def test_later_pings_do_not_change_a_prediction(spark, data_dir):
    bronze = jobs._line_services(spark, os.path.join(data_dir, "sf0.001"))
    whole = arrivals.predict_arrivals(bronze).toPandas()
    trip = whole[whole.location_updated_at == whole.location_updated_at.max()].iloc[0]
    times = sorted(whole[(whole.vehicle_id == trip.vehicle_id) & (whole.trip_no == trip.trip_no)].location_updated_at)
    cut = times[len(times) // 2]
    later = (F.col("data.id") == trip.vehicle_id) & (F.col("data.location.at") > F.lit(cut.to_pydatetime()))
    part = arrivals.predict_arrivals(bronze.where(~F.coalesce(later, F.lit(False)))).toPandas()
    keys = ["vehicle_id", "trip_no", "location_updated_at"]
    both = part.merge(whole, on=keys, suffixes=("", "_whole"))
    assert len(both) == len(part)
    assert np.allclose(both.predicted_seconds, both.predicted_seconds_whole)


def test_no_trips(spark):
    empty = spark.createDataFrame([], ENVELOPE)
    for job in (services.trip_origin_destination, services.peak_fleet_demand, arrivals.predict_arrivals, faults.report_fault_impact):
        assert job(empty).collect() == []

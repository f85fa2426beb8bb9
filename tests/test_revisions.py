"""First and final figures of the flagship report against one report for every build day."""

import os

import duckdb
import pytest

from fleetlake import jobs
from fleetlake.operators.gold import AVERAGE_DISTANCE_BY_PERIOD_SQL


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_equals_a_report_for_every_day(spark, data_dir, sample):
    source = os.path.join(data_dir, sample, "api_events.parquet")
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    database.execute(f"CREATE TABLE bronze AS FROM '{source}'")
    days = [d for d, in database.execute('SELECT DISTINCT CAST("at" AS DATE) + 1 AS d FROM bronze WHERE "at" IS NOT NULL ORDER BY d').fetchall()]

    def report(condition):
        database.execute(f"CREATE OR REPLACE VIEW api_events AS SELECT * FROM bronze WHERE {condition}")
        return {row[0]: row[1:] for row in database.execute(AVERAGE_DISTANCE_BY_PERIOD_SQL).fetchall()}

    first = {}
    for day in days:
        for period, figures in report(f"\"at\" < TIMESTAMPTZ '{day:%Y-%m-%d} 00:00:00+00'").items():
            first.setdefault(period, (day.date() if hasattr(day, "date") else day, *figures))
    final = report("true")
    got = {r.operating_period_id: tuple(r)[1:] for r in jobs.report_revisions(spark, os.path.join(data_dir, sample)).collect()}
    assert got.keys() == final.keys()
    for period, row in got.items():
        want = (*first.get(period, (None, None, None)), *final[period])
        assert (row[0], row[1], row[3]) == (want[0], want[1], want[3])
        for got_metres, metres in ((row[2], want[2]), (row[4], want[4])):
            assert got_metres == (metres if metres is None else pytest.approx(metres, rel=1e-9))
    assert any(row[1:3] != row[3:5] for row in got.values())

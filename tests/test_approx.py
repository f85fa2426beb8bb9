"""Approximate statistics against exact values computed by DuckDB."""

import math
import os

import duckdb
import pytest

from fleetlake import jobs
from fleetlake.operators import tracks

PINGS = """SELECT organization_id, data.id AS v, CAST(timezone('UTC', data.location."at") AS DATE) AS day
FROM '{src}' WHERE "on" = 'vehicle' AND event = 'update' AND data.id IS NOT NULL AND data.location."at" IS NOT NULL"""


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_distinct_vehicles(spark, data_dir, sample):
    src = os.path.join(data_dir, sample, "api_events.parquet")
    exact = {(o, d): (n, v) for o, d, n, v in duckdb.sql(
        f"SELECT organization_id, day, count(*), count(DISTINCT v) FROM ({PINGS.format(src=src)}) GROUP BY 1, 2"
    ).fetchall()}
    got = {(r.organization_id, r.day): (r.pings, r.vehicles_estimate)
           for r in jobs.approx_distinct_vehicles_per_org_day(spark, os.path.join(data_dir, sample)).collect()}
    assert got.keys() == exact.keys()
    within = 0
    for k, (n, v) in exact.items():
        assert got[k][0] == n
        err = abs(got[k][1] - v) / v
        assert err <= 0.15
        within += err <= 0.05
        if v <= 100:
            assert got[k][1] == v
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_heavy_hitters(spark, data_dir, sample):
    src = os.path.join(data_dir, sample, "api_events.parquet")
    counts = duckdb.sql(f"""SELECT organization_id, v, count(*) AS n, sum(count(*)) OVER (PARTITION BY organization_id)
        FROM ({PINGS.format(src=src)}) WHERE organization_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    got = {(r.organization_id, r.vehicle_id): (r.pings_estimate, r.org_pings)
           for r in jobs.approx_heavy_hitter_vehicles(spark, os.path.join(data_dir, sample)).collect()}
    for o, v, n, total in counts:
        share = n / total
        if share >= 0.01:
            assert (o, v) in got
        if share < 0.009:
            assert (o, v) not in got
        if (o, v) in got:
            assert got[(o, v)][1] == total
            assert abs(got[(o, v)][0] - n) <= 0.001 * total


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_segment_quantiles(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    from tests.compare import duck_rows
    _, segs = duck_rows(folder, "WITH " + tracks.SEGMENTS_CTE +
                        " SELECT operating_period_id, distance_meters FROM segs WHERE distance_meters IS NOT NULL")
    by_period = {}
    for p, m in segs:
        by_period.setdefault(p, []).append(m)
    got = {r.operating_period_id: r for r in jobs.approx_segment_distance_quantiles(spark, folder).collect()}
    assert got.keys() == by_period.keys()
    for p, values in by_period.items():
        values.sort()
        n = len(values)
        assert got[p].segments == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, got[p].p50_m), (0.9, got[p].p90_m), (0.99, got[p].p99_m)):
            target = math.ceil(q * n)
            # Two math libraries may differ in the last digit of a sine.
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks, (p, q, v)
            assert min(abs(r - target) for r in ranks) <= tol

"""Route grouping on built trips: two vehicles on one path, one vehicle elsewhere."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from fleetlake.operators import routes
from fleetlake.schema import ENVELOPE

T0 = datetime(2026, 3, 1, 8, 0, tzinfo=timezone.utc)


def trip(vid, lat0, lng0, start_s, n=40, step=0.002):
    out = []
    for i in range(n):
        t = T0 + timedelta(seconds=start_s + 20 * i)
        out.append(("update", "vehicle", t, (vid, None, None, (lat0 + i * step, lng0, t)), "org"))
    return out


def test_same_path_is_one_route(spark):
    rows = trip("a", 52.0, 13.0, 0) + trip("b", 52.0, 13.0001, 5000) + trip("a", 52.0, 13.0, 20000) \
        + trip("c", 40.0, -3.0, 0)
    got = routes.route_clusters(spark, routes.signatures(routes.trip_cells(spark.createDataFrame(rows, ENVELOPE))))
    by_trip = {(r.vehicle_id, r.trip_no): (r.route_id, r.route_trips, r.route_vehicles) for r in got.collect()}
    assert set(by_trip) == {("a", 1), ("a", 2), ("b", 1)}
    assert {v for v in by_trip.values()} == {("a#1", 3, 2)}


def grouped(spark, trips):
    """Route of every trip, from made-up sets of cells."""
    cells = spark.createDataFrame([(trip, trip.split("#")[0], str(cell)) for trip, own in trips.items() for cell in own],
                                  "trip string, vehicle_id string, cell string")
    return {f"{r.vehicle_id}#{r.trip_no}": (r.route_id, r.route_trips) for r in routes.route_clusters(spark, routes.signatures(cells)).collect()}


def test_equals_all_pairs_of_cell_sets(spark):
    rng = random.Random(4)
    trips = {}
    for group in range(12):
        base = rng.sample(range(400), 30)
        for _ in range(14):
            trips[f"v{len(trips) % 7}#{len(trips)}"] = {x if rng.random() < 0.86 else rng.randrange(400) for x in base}
    route = {trip: trip for trip in trips}
    for trip, a in trips.items():
        for other, b in trips.items():
            if 2 * len(a & b) >= len(a | b):
                low, high = sorted((route[trip], route[other]))
                route = {t: low if r == high else r for t, r in route.items()}
    sizes = Counter(route.values())
    assert grouped(spark, trips) == {t: (r, sizes[r]) for t, r in route.items() if sizes[r] > 1}


def test_few_pairs_right_at_the_limit_are_missed(spark):
    trips = {}
    for i in range(400):
        shared = {f"{i}-{k}" for k in range(20)}
        for side in range(2):
            trips[f"v{i}#{side}"] = shared | {f"{i}-{side}-{k}" for k in range(10)}
            trips[f"w{i}#{side}"] = {f"w{x}" for x in shared} | {f"w{i}-{side}-{k}" for k in range(11)}
    found = grouped(spark, trips)
    assert not any(trip.startswith("w") for trip in found)  # just below it
    assert len(found) / 2 >= 0.95 * 400

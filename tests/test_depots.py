"""Depots of made-up stops: two busy places, one single stop, another organization."""

import random
from datetime import datetime, timedelta

from fleetlake.operators.spatial import depot_clusters


def test_stops_at_two_depots_and_elsewhere(spark):
    rng = random.Random(7)
    start, rows = datetime(2026, 3, 1), []
    places = {"north": (52.0, 4.0, 40), "south": (51.0, 4.0, 25), "lonely": (50.0, 4.0, 1)}
    for lat, lng, n in places.values():
        for i in range(n):
            at = start + timedelta(hours=len(rows))
            # Within a few metres of each other, so every two stops of a place touch.
            rows.append(("org", f"v{i % 6}", lat + rng.random() * 3e-5, lng + rng.random() * 3e-5, at, at + timedelta(minutes=10)))
    rows += [("other", *row[1:]) for row in rows[:5]] + [(None, *row[1:]) for row in rows[:5]]
    frame = spark.createDataFrame(rows, "organization_id string, vehicle_id string, latitude double, longitude double, started_at timestamp, ended_at timestamp")
    got = sorted((r.organization_id, round(r.latitude, 3), r.stops, r.vehicles, r.dwell_seconds, r.first_seen) for r in depot_clusters(spark, frame).collect())
    assert got == [("org", 51.0, 25, 6, 25 * 600.0, rows[40][4]), ("org", 52.0, 40, 6, 40 * 600.0, start), ("other", 52.0, 5, 5, 3000.0, start)]

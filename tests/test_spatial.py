"""Stops, encounters, encounter groups and simplification against brute force on built rows."""

import math
import random
from datetime import datetime, timedelta, timezone


from fleetlake.operators import spatial, tracks
from fleetlake.schema import ENVELOPE

R = 6_371_008.8
T0 = datetime(2026, 3, 1, 8, 0, 0, tzinfo=timezone.utc)


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(h, 1.0)))


def ping(vid, org, lat, lng, secs, sent_delay=1.0):
    t = T0 + timedelta(seconds=secs)
    return ("update", "vehicle", t + timedelta(seconds=sent_delay), (vid, None, None, (lat, lng, t)), org)


def random_walks(seed=7, vehicles=6, n=150):
    rnd = random.Random(seed)
    rows = []
    for v in range(vehicles):
        lat, lng, secs = 52.0 + rnd.random() * 0.002, 13.0 + rnd.random() * 0.002, 0.0
        for _ in range(n):
            secs += rnd.choice([5, 10, 30, 60, 120])
            if rnd.random() < 0.5:
                lat += rnd.uniform(-0.0004, 0.0004)
                lng += rnd.uniform(-0.0004, 0.0004)
            rows.append(ping(f"v{v}", "org" if v < 4 else "other", lat, lng, secs))
    # odd rows: a repeated ping, a null coordinate, a swapped latitude, a null id
    rows.append(rows[10])
    rows.append(ping("v1", "org", None, 13.0, 50.0))
    rows.append(ping("v2", "org", 130.0, 52.0, 70.0))
    rows.append(ping(None, "org", 52.0, 13.0, 70.0))
    return rows


def located(rows):
    out = []
    for ev, on, at, data, org in rows:
        vid, _, _, loc = data
        if vid is None or loc is None or loc[0] is None or loc[1] is None or abs(loc[0]) > 90:
            continue
        out.append((vid, org, loc[0], loc[1], loc[2], at))
    return out


def brute_stops(rows, radius=50.0, min_s=300.0):
    by_v = {}
    for r in located(rows):
        by_v.setdefault(r[0], []).append(r)
    stops = set()
    for v, ps in by_v.items():
        ps.sort(key=lambda r: (r[4], r[5], r[2], r[3]))
        a = 0
        for i in range(1, len(ps) + 1):
            if i == len(ps) or hav(ps[a][2], ps[a][3], ps[i][2], ps[i][3]) > radius:
                if (ps[i - 1][4] - ps[a][4]).total_seconds() >= min_s:
                    stops.add((v, ps[a][4].replace(tzinfo=None), ps[i - 1][4].replace(tzinfo=None), i - a))
                a = i
    return stops


def brute_encounters(rows, radius=50.0, window=60.0):
    ps = [r for r in located(rows) if r[1] is not None]
    out = {}
    for a in ps:
        for b in ps:
            if a[1] == b[1] and a[0] < b[0] and abs((a[4] - b[4]).total_seconds()) <= window \
                    and hav(a[2], a[3], b[2], b[3]) <= radius:
                k = (a[1], a[0], b[0])
                n, lo, hi = out.get(k, (0, None, None))
                t1, t2 = min(a[4], b[4]).replace(tzinfo=None), max(a[4], b[4]).replace(tzinfo=None)
                out[k] = (n + 1, t1 if lo is None else min(lo, t1), t2 if hi is None else max(hi, t2))
    return out


def test_stops_match_brute_force(spark):
    rows = random_walks()
    got = {(r.vehicle_id, r.started_at, r.ended_at, r.pings)
           for r in spatial.vehicle_stops(spark.createDataFrame(rows, ENVELOPE)).collect()}
    expected = brute_stops(rows)
    assert expected, "the built rows should contain stops"
    assert got == expected


def test_stops_shuffle_pings_once_to_number_stretches(spark):
    plan = spatial.stops(spark.createDataFrame([], ENVELOPE).repartition(2))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(vehicle_id" in plan and "hashpartitioning(coalesce" not in plan


def test_stops_share_one_shuffle_of_all_pings(spark):
    setting = "spark.sql.adaptive.enabled"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # an adaptive plan shows shared shuffles only once it has run
    try:
        plan = spatial.stops(spark.createDataFrame([], ENVELOPE).repartition(2))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, usual)
    assert plan.count("Exchange RoundRobinPartitioning(2)") - plan.count(", Exchange RoundRobinPartitioning(2)") == 1


def test_a_parked_vehicle_is_one_stop_over_many_batches(spark):
    rows = [ping("parked", "o", 52.0 + (i % 7) * 1e-5 * (i % 3 > 0), 13.0, 60.0 * i) for i in range(3000)]
    rows += [ping("still", "o", 52.0, 13.0, 30.0 * i) for i in range(500)] + [ping("still", "o", 52.0008, 13.0, 15_000.0)]
    rows += [ping("away", "o", 52.0 + i // 40 * 0.0007, 13.0, 60.0 * i) for i in range(900)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "100")
    try:
        got = {(r.vehicle_id, r.started_at, r.ended_at, r.pings)
               for r in spatial.vehicle_stops(spark.createDataFrame(rows, ENVELOPE)).collect()}
    finally:
        spark.conf.set(setting, usual)
    assert got == brute_stops(rows) and len(got) == 2 + 23


def test_encounters_match_brute_force(spark):
    rows = random_walks(seed=3)
    got = {(r.organization_id, r.vehicle_a, r.vehicle_b): (r.meetings, r.first_met, r.last_met)
           for r in spatial.proximity_encounters(spark.createDataFrame(rows, ENVELOPE)).collect()}
    expected = brute_encounters(rows)
    assert expected, "the built rows should contain encounters"
    assert got == expected


def test_encounters_on_the_borders_of_areas_match_brute_force(spark):
    rnd = random.Random(21)
    rows = []
    for i in range(150):  # pairs strewn over many areas, about as far apart as a meeting allows
        lat, lng, secs = 48.0 + rnd.random() * 0.05, 11.0 + rnd.random() * 0.05, rnd.randrange(7200)
        rows += [ping("a", "org", lat, lng, secs), ping(f"b{i % 5}", "org", lat + rnd.uniform(-5e-4, 5e-4), lng, secs + rnd.choice([-60, -59, 0, 60, 61]))]
    got = {(r.organization_id, r.vehicle_a, r.vehicle_b): (r.meetings, r.first_met, r.last_met)
           for r in spatial.proximity_encounters(spark.createDataFrame(rows + rows[:40], ENVELOPE)).collect()}
    assert len(got) == 5 and got == brute_encounters(rows + rows[:40])


def test_only_pings_with_company_are_copied_to_cells(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(spatial, "stored", lambda frame, purpose: kept.append(frame) or frame)
    rows = [ping("alone", "org", 10.0 + i, 20.0, i) for i in range(50)] + [ping("alone", "org", 10.0, 20.0, i) for i in range(50)]
    rows += [ping("x", "org", 50.0, 8.0, 0), ping("y", "org", 50.0, 8.0, 30), ping("z", "other", 10.0, 20.0, 0)]
    assert [(r.vehicle_a, r.vehicle_b, r.meetings) for r in spatial.proximity_encounters(spark.createDataFrame(rows, ENVELOPE)).collect()] == [("x", "y", 1)]
    assert {r.vehicle for r in kept[0].select("vehicle").collect()} == {"x", "y"}


def test_encounters_across_the_antimeridian_and_near_the_pole(spark):
    rows = [ping("a", "o", 10.0, 179.99995, 0), ping("b", "o", 10.0, -179.99995, 30),
            ping("c", "o", 89.99999, 0.0, 0), ping("d", "o", 89.99999, 180.0, 20),
            ping("e", "o", 10.0, 179.99995, 200)]
    got = {(r.vehicle_a, r.vehicle_b) for r in
           spatial.proximity_encounters(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert got == set((k[1], k[2]) for k in brute_encounters(rows))
    assert ("a", "b") in got and ("c", "d") in got


def test_groups_are_found_without_copying_lone_pings(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(spatial, "stored", lambda frame, purpose: kept.append(frame) or frame)
    rows = [ping("alone", "org", 10.0 + i, 20.0, i) for i in range(50)]
    rows += [ping("x", "org", 50.0, 8.0, 0), ping("y", "org", 50.0, 8.0, 30), ping("y", "org", 51.0, 8.0, 900), ping("z", "org", 51.0, 8.0, 910)]
    got = spatial.encounter_groups(spark, spatial.proximity_encounters(spark.createDataFrame(rows, ENVELOPE))).collect()
    assert {(r.vehicle_id, r.group_id, r.group_size) for r in got} == {(v, "x", 3) for v in "xyz"}
    # A ping near the border of its area is kept in the next one too.
    assert sorted(r.vehicle for r in kept[0].select("vehicle", "_t").distinct().collect()) == ["x", "y", "y", "z"]


def test_encounter_groups_are_connected_components(spark):
    enc = spark.createDataFrame(
        [("o", "a", "b"), ("o", "b", "c"), ("o", "x", "y"), ("p", "a", "z"), ("o", "c", "d")],
        "organization_id string, vehicle_a string, vehicle_b string")
    got = {(r.organization_id, r.vehicle_id): (r.group_id, r.group_size)
           for r in spatial.encounter_groups(spark, enc).collect()}
    assert got == {("o", "a"): ("a", 4), ("o", "b"): ("a", 4), ("o", "c"): ("a", 4), ("o", "d"): ("a", 4),
                   ("o", "x"): ("x", 2), ("o", "y"): ("x", 2), ("p", "a"): ("a", 2), ("p", "z"): ("a", 2)}


def brute_dp(points, tol=10.0):
    lat0 = math.radians(points[0][0])
    xy = [(R * math.radians(p[1]) * math.cos(lat0), R * math.radians(p[0])) for p in points]
    keep = {0, len(xy) - 1}

    def rec(lo, hi):
        if hi - lo < 2:
            return
        (x1, y1), (x2, y2) = xy[lo], xy[hi]
        best, bi = -1.0, None
        for i in range(lo + 1, hi):
            px, py = xy[i][0] - x1, xy[i][1] - y1
            dx, dy = x2 - x1, y2 - y1
            s2 = dx * dx + dy * dy
            u = 0.0 if s2 == 0 else max(0.0, min(1.0, (px * dx + py * dy) / s2))
            d = math.hypot(px - u * dx, py - u * dy)
            if d > best:
                best, bi = d, i
        if best > tol:
            keep.add(bi)
            rec(lo, bi)
            rec(bi, hi)
    rec(0, len(xy) - 1)
    return sorted(i + 1 for i in keep)


def test_simplification_matches_brute_force(spark):
    rows = random_walks(seed=11, vehicles=3, n=80)
    periods = [("create", "operating_period", T0, ("p1", T0, T0 + timedelta(hours=5), None), "org")]
    b = spark.createDataFrame(rows + periods, ENVELOPE)
    matches = tracks.assign_to_periods(tracks.pings_from_bronze(b), tracks.periods_from_bronze(b))
    got = {}
    for r in spatial.simplify_tracks(spark, matches).collect():
        got.setdefault(r.vehicle_id, []).append(r.seq)
    for v, ps in {r[0]: None for r in located(rows) if r[1] == "org"}.items():
        pts = sorted([r for r in located(rows) if r[0] == v and r[1] == "org"], key=lambda r: (r[4], r[5], r[2], r[3]))
        assert sorted(got[v]) == brute_dp([(p[2], p[3]) for p in pts])


def test_distributed_splits_give_the_same_points(spark):
    rows = random_walks(seed=5, vehicles=2, n=300)
    periods = [("create", "operating_period", T0, ("p1", T0, T0 + timedelta(hours=12), None), "org")]
    b = spark.createDataFrame(rows + periods, ENVELOPE)
    matches = tracks.assign_to_periods(tracks.pings_from_bronze(b), tracks.periods_from_bronze(b))
    local = sorted(tuple(r) for r in spatial.simplify_tracks(spark, matches).collect())
    rounds = sorted(tuple(r) for r in spatial.simplify_tracks(spark, matches, span_limit=10).collect())
    assert local == rounds and len(local) > 2

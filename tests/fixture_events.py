"""A small hand-built bronze log with known results.

All times are on 2024-01-01 UTC.  Tracks follow the equator or a meridian, so
distances are whole degrees of arc: one degree is 111,195.0802 m on the
6,371,008.8 m sphere.
"""

from datetime import datetime, timezone

from fleetlake.schema import ENVELOPE

DEGREE_M = 111_195.0802


def t(hms: str) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return datetime(2024, 1, 1, h, m, s, tzinfo=timezone.utc)


def period(pid, org, event, start, finish, at):
    return (event, "operating_period", t(at), (pid, t(start), t(finish), None), org)


def vehicle(vid, org, event, at, lat=None, lng=None, loc_at=None):
    loc = (lat, lng, t(loc_at)) if loc_at else None
    return (event, "vehicle", t(at), (vid, None, None, loc), org)


PERIODS = [
    period("p1", "A", "create", "10:00:00", "12:00:00", "08:00:00"),
    period("p2", "A", "create", "11:30:00", "13:00:00", "08:00:00"),
    period("p3", "B", "create", "10:00:00", "12:00:00", "08:00:00"),
    period("p3", "B", "delete", "10:00:00", "12:00:00", "15:00:00"),
    period("p4", "A", "create", "20:00:00", "21:00:00", "08:00:00"),
]

VEHICLES = [
    vehicle("v1", "A", "register", "09:00:00"),
    vehicle("v1", "A", "update", "10:00:00", 0.0, -1.0, "09:59:59"),
    vehicle("v1", "A", "update", "10:00:01", 0.0, 0.0, "10:00:00"),
    vehicle("v1", "A", "update", "13:30:00", 0.0, 1.0, "11:00:00"),
    vehicle("v1", "A", "update", "12:00:01", 0.0, 3.0, "12:00:00"),
    vehicle("v1", "A", "update", "12:30:01", 0.0, 4.0, "12:30:00"),
    vehicle("v1", "A", "deregister", "14:00:00"),
    vehicle("v2", "A", "update", "10:30:01", 5.0, 5.0, "10:30:00"),
    vehicle("v3", "A", "update", "10:10:01", 0.0, 179.5, "10:10:00"),
    vehicle("v3", "A", "update", "10:20:01", 0.0, -179.5, "10:20:00"),
    vehicle("v4", "B", "update", "10:15:01", 1.0, 0.0, "10:15:00"),
    vehicle("v4", "B", "update", "10:45:01", 3.0, 0.0, "10:45:00"),
    vehicle("v5", "B", "update", "11:00:01", 7.0, 7.0, "11:00:00"),
    vehicle("v6", "C", "update", "10:00:01", 0.0, 0.0, "10:00:00"),
    vehicle("v6", "C", "update", "11:00:01", 0.0, 9.0, "11:00:00"),
]

# (key, degrees, updates, first lat, first lng, last lat, last lng, started, finished)
EXPECTED_GOLD = [
    ("v1_p1", 3, 2, 0.0, 0.0, 0.0, 3.0, "11:00:00", "12:00:00"),
    ("v1_p2", 1, 1, 0.0, 3.0, 0.0, 4.0, "12:30:00", "12:30:00"),
    ("v3_p1", 1, 1, 0.0, 179.5, 0.0, -179.5, "10:20:00", "10:20:00"),
    ("v4_p3", 2, 3, 1.0, 0.0, 3.0, 0.0, "10:15:00", "10:45:00"),
    ("v5_p3", 0, 1, 7.0, 7.0, 7.0, 7.0, "11:00:00", "11:00:00"),
]

EXPECTED_REPORT = {"p1": (2, 2.0), "p2": (1, 1.0), "p3": (2, 1.0)}


def bronze(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else PERIODS + VEHICLES, ENVELOPE)

"""Geographic column expressions, all built from JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (GRS 80), the sphere all distances are measured on.
EARTH_RADIUS_M = 6_371_008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_located(lat, lng) -> Column:
    """True when both coordinates are present and the latitude is on the globe."""
    lat, lng = _col(lat), _col(lng)
    return lat.isNotNull() & lng.isNotNull() & (F.abs(lat) <= 90)


def haversine_m(lat1, lng1, lat2, lng2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points on a sphere.

    NULL when either end lacks a coordinate or has |latitude| > 90.  The
    haversine term is clamped to 1 with a CASE, because ``least(1, NULL)``
    would turn a NULL into a full half circumference.
    """
    lat1, lng1, lat2, lng2 = map(_col, (lat1, lng1, lat2, lng2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    dist = F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))
    return F.when(is_located(lat1, lng1) & is_located(lat2, lng2), dist)


def surrogate_key(vehicle_id, period_id) -> Column:
    """Gold surrogate key ``vehicle_id || '_' || period_id`` (NULL if either is)."""
    return F.concat(_col(vehicle_id), F.lit("_"), _col(period_id))


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str, radius_m: float = EARTH_RADIUS_M) -> str:
    """The same distance as SQL text (DuckDB and Spark SQL dialects), for reference queries."""
    def ok(lat: str, lng: str) -> str:
        return f"({lat} IS NOT NULL AND {lng} IS NOT NULL AND abs({lat}) <= 90)"
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))")
    return (f"(CASE WHEN {ok(lat1, lng1)} AND {ok(lat2, lng2)} THEN "
            f"{2.0 * radius_m!r} * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)) END)")

"""Spatial jobs: stops, encounters between vehicles, encounter groups, track simplification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import EARTH_RADIUS_M, haversine_m
from ..session import state_root
from ..sources.staging import stored
from .components import connected_components
from .monitoring import located_pings
from .paths import running_count, vehicle_sequence
from .sequence import NEXT, PREV
from .tracks import track_sequence


def _haversine_np(lat1, lng1, lat2, lng2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lng2) - np.radians(lng1)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


# --- stops --------------------------------------------------------------------------

STOP_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("_start_us", T.LongType()),
    T.StructField("_end_us", T.LongType()),
    T.StructField("pings", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def _first_beyond(place: tuple[float, float], lat: np.ndarray, lng: np.ndarray, start: int, radius_m: float) -> int:
    """Index from ``start`` on of the first position over ``radius_m`` from ``place``, or the number of positions.

    Looks at blocks that double in size, so a short run costs little and a long one few steps.
    """
    size = 64
    while start < len(lat):
        far = _haversine_np(*place, lat[start:start + size], lng[start:start + size]) > radius_m
        if far.any():
            return start + int(far.argmax())
        start, size = start + size, size * 2
    return len(lat)


def _anchored_runs(radius_m: float, min_s: float):
    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stops among a stretch's pings, which come in order; only the first and the last ping of the open run are held."""
        anchor = last = None

        def closed() -> list[tuple]:
            _, org, start, first_no, lat, lng = anchor
            _, _, end, last_no, _, _ = last
            return [(anchor[0], org, start, end, last_no - first_no + 1, lat, lng)] if (end - start) / 1e6 >= min_s else []

        for part in parts:
            rows = [part[c].to_numpy() for c in ("vehicle_id", "organization_id", "_t", "_seq", "latitude", "longitude")]
            ping = lambda i: tuple(values[i] for values in rows)
            found, at = [], 0
            anchor = anchor or ping(0)
            while (end := _first_beyond(anchor[4:], rows[4], rows[5], at, radius_m)) < len(part):
                last = ping(end - 1) if end else last
                found += closed()
                anchor, at = ping(end), end
            last = ping(len(part) - 1)
            yield pd.DataFrame(found, columns=STOP_SCHEMA.names)
        yield pd.DataFrame(closed(), columns=STOP_SCHEMA.names)
    return scan


def stops(bronze: DataFrame, radius_m: float = 50.0, min_s: float = 300.0) -> DataFrame:
    """Runs of a vehicle's located pings staying within ``radius_m`` of the run's first ping
    for at least ``min_s`` seconds, with the organization of that first ping.

    A run is anchored to its first ping, so runs must be found by a scan in
    order.  The scan is split where a new run must start anyway: a step
    longer than twice the radius cannot stay within the radius of any anchor
    (triangle inequality).  Stretches between such steps are numbered with running counts, so no
    vehicle is gathered whole, and stream through their task in order, so memory doesn't grow with
    their length.  Of pings at one unchanged position only the first and the last are scanned; the
    position numbers of a run's ends tell how many pings it has.
    """
    seq = vehicle_sequence(located_pings(bronze), also=("organization_id",))
    rows = seq.positioned()
    step = haversine_m(F.col(f"{PREV}.latitude"), F.col(f"{PREV}.longitude"), "latitude", "longitude")
    rows = rows.withColumn("_break", F.col(PREV).isNull() | (step > 2 * radius_m))
    rows = running_count(seq, rows, "_break", "_stretch")
    here = F.struct("latitude", "longitude")
    same_as = lambda other: F.coalesce(here == F.struct(f"{other}.latitude", f"{other}.longitude"), F.lit(False))
    slim = rows.where(~(same_as(PREV) & same_as(NEXT))).select(
        "vehicle_id", "organization_id", "_stretch", "_seq", "latitude", "longitude",
        F.unix_micros("location_updated_at").alias("_t"))
    # Only stretches lasting long enough can hold a stop; the rest never reach Python.
    stretch = ["vehicle_id", "_stretch"]
    long_enough = slim.groupBy(*stretch).agg(((F.max("_t") - F.min("_t")) / 1e6).alias("_span")).where(F.col("_span") >= min_s)
    slim = slim.join(long_enough.select(*stretch), stretch, "left_semi")
    found = slim.repartition(*stretch).sortWithinPartitions(*stretch, "_seq").groupBy(*stretch).applyInPandas(
        _anchored_runs(radius_m, min_s), STOP_SCHEMA)
    return found.select(
        "vehicle_id", "organization_id",
        F.timestamp_micros("_start_us").alias("started_at"),
        F.timestamp_micros("_end_us").alias("ended_at"),
        "pings", "latitude", "longitude",
    )


def vehicle_stops(bronze: DataFrame, radius_m: float = 50.0, min_s: float = 300.0) -> DataFrame:
    """Stops of every vehicle (see :func:`stops`)."""
    return stops(bronze, radius_m, min_s).drop("organization_id")


# --- encounters ---------------------------------------------------------------------

# Cube edge (metres) of the 3-D grid on Earth-centred coordinates used to find
# candidate pairs, and width (seconds) of the time buckets.
ENCOUNTER_CELL_M = 200.0
ENCOUNTER_BUCKET_S = 120
# Cells and buckets along each side of an area, in which a vehicle without company is left out.
ENCOUNTER_AREA = 5


def _ecef(lat, lng):
    r = F.lit(EARTH_RADIUS_M)
    p, l = F.radians(lat), F.radians(lng)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def _cell(c, size: float):
    return F.floor(c / size).cast("long")


def proximity_encounters(bronze: DataFrame, radius_m: float = 50.0, window_s: int = 60) -> DataFrame:
    """Pairs of vehicles of one organization with pings within ``radius_m`` and ``window_s``.

    Candidates come from an equi-join on (organization, time bucket, 3-D grid
    cell): one side sits in its home cell and bucket, the other is copied to
    every cell and bucket it could reach.  Straight-line distance never
    exceeds great-circle distance, so no meeting is missed, and each ping
    pair meets in exactly one home cell, so none is counted twice.

    Before that, pings are dealt to areas of many cells and buckets, with a copy
    for each area they could reach.  Where an area has a single vehicle, nobody
    can meet it, so only pings with company are copied to cells.  Repeated pings are
    folded into one with their number.
    """
    axes = {"tb": (F.col("_t"), window_s * 1_000_000, ENCOUNTER_BUCKET_S * 1_000_000)}
    axes |= {name: (c, radius_m + 1.0, ENCOUNTER_CELL_M) for name, c in zip(("cx", "cy", "cz"), _ecef(F.col("lat"), F.col("lng")))}
    area = ["org", *[f"area_{name}" for name in axes]]

    def area_of(cell):
        return F.floor(cell / ENCOUNTER_AREA).cast("long")

    p = located_pings(bronze).where(F.col("organization_id").isNotNull()).select(
        F.col("organization_id").alias("org"), F.col("vehicle_id").alias("vehicle"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lng"), F.unix_micros("location_updated_at").alias("_t"))
    for name, (c, reach, size) in axes.items():
        p = p.withColumn(f"area_{name}", F.explode(F.sequence(area_of(_cell(c - reach, size)), area_of(_cell(c + reach, size)))))
    # Folding and looking for company both find their rows together after one shuffle.
    p = p.repartition(*area).groupBy(*area, "vehicle", "lat", "lng", "_t").agg(F.count(F.lit(1)).alias("n"))
    here = Window.partitionBy(*area)
    p = stored(p.withColumn("_first", F.min("vehicle").over(here)).withColumn("_last", F.max("vehicle").over(here))
               .where("_first < _last").drop("_first", "_last"), "pings-with-company")

    def side(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.select("org", *axes, *[F.col(c).alias(f"{c}_{suffix}") for c in ("vehicle", "lat", "lng", "_t", "n")])

    home = wide = p
    for name, (c, reach, size) in axes.items():
        in_area = F.col(f"area_{name}")
        home = home.withColumn(name, _cell(c, size)).where(area_of(F.col(name)) == in_area)
        wide = wide.withColumn(name, F.explode(F.sequence(
            F.greatest(_cell(c - reach, size), in_area * ENCOUNTER_AREA),
            F.least(_cell(c + reach, size), in_area * ENCOUNTER_AREA + ENCOUNTER_AREA - 1))))
    pairs = side(home, "a").join(side(wide, "b"), ["org", *axes]).where(
        (F.col("vehicle_a") < F.col("vehicle_b"))
        & (F.abs(F.col("_t_a") - F.col("_t_b")) <= window_s * 1_000_000)
        & (haversine_m("lat_a", "lng_a", "lat_b", "lng_b") <= radius_m)
    )
    return pairs.groupBy(F.col("org").alias("organization_id"), "vehicle_a", "vehicle_b").agg(
        F.sum(F.col("n_a") * F.col("n_b")).alias("meetings"),
        F.timestamp_micros(F.min(F.least("_t_a", "_t_b"))).alias("first_met"),
        F.timestamp_micros(F.max(F.greatest("_t_a", "_t_b"))).alias("last_met"),
    )


def encounter_groups(spark: SparkSession, encounters: DataFrame) -> DataFrame:
    """Groups of vehicles of one organization linked by chains of encounters (connected components)."""
    edges = encounters.select(F.col("organization_id").alias("org"), F.col("vehicle_a").alias("src"),
                              F.col("vehicle_b").alias("dst"))
    labels = connected_components(spark, edges)
    sizes = labels.groupBy("org", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["org", "label"]).select(
        F.col("org").alias("organization_id"), F.col("node").alias("vehicle_id"),
        F.col("label").alias("group_id"), "group_size")


# --- track simplification -------------------------------------------------------------

TRACK = ["vehicle_id", "operating_period_id"]

# Interior pings a span may hold and still be simplified by one pandas call;
# larger spans are first split by distributed rounds.
SPAN_LIMIT = 50_000

KEPT_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("operating_period_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def _span_douglas_peucker(tolerance_m: float):
    """Kept interior points of one span, given its interior rows and its two endpoints as columns."""
    def keep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        first = pdf.iloc[0]
        x = np.concatenate([[first["x_lo"]], pdf["x"].to_numpy(), [first["x_hi"]]])
        y = np.concatenate([[first["y_lo"]], pdf["y"].to_numpy(), [first["y_hi"]]])
        n = len(x)
        kept = np.zeros(n, dtype=bool)
        stack = [(0, n - 1)]
        while stack:
            lo, hi = stack.pop()
            if hi - lo < 2:
                continue
            dx, dy = x[hi] - x[lo], y[hi] - y[lo]
            px, py = x[lo + 1:hi] - x[lo], y[lo + 1:hi] - y[lo]
            seg2 = dx * dx + dy * dy
            if seg2 == 0:
                d = np.hypot(px, py)
            else:
                u = np.clip((px * dx + py * dy) / seg2, 0.0, 1.0)
                d = np.hypot(px - u * dx, py - u * dy)
            i = int(np.argmax(d))
            if d[i] > tolerance_m:
                mid = lo + 1 + i
                kept[mid] = True
                stack.append((lo, mid))
                stack.append((mid, hi))
        seqs = pdf["seq"].to_numpy()[kept[1:-1]]
        return pd.DataFrame({"vehicle_id": first["vehicle_id"], "operating_period_id": first["operating_period_id"],
                             "seq": seqs.astype("int64")})
    return keep


def _segment_distance(px, py, ax, ay, bx, by):
    """Distance from point p to segment a-b in the plane, as a column expression."""
    dx, dy = bx - ax, by - ay
    seg2 = dx * dx + dy * dy
    u = F.when(seg2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * dx + (py - ay) * dy) / seg2)))
    return F.hypot(px - ax - u * dx, py - ay - u * dy)


def simplify_tracks(spark: SparkSession, matches: DataFrame, tolerance_m: float = 10.0,
                    span_limit: int = SPAN_LIMIT) -> DataFrame:
    """Douglas-Peucker simplification of every track, keeping its shape within ``tolerance_m``.

    Pings lacking a coordinate or with |latitude| > 90 are dropped, positions
    are numbered in track order and projected to metres around the track's
    first ping.  A span (two kept pings and the pings between them) is split
    at its farthest ping while that ping lies over the tolerance from the
    straight segment.  Spans with more than ``span_limit`` interior pings are
    split in distributed rounds (a join and an aggregate per round, state
    checkpointed); every smaller span is finished by one grouped pandas
    call.  The order of splits does not change which pings are kept.
    """
    state_root(spark)
    located = matches.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                            & (F.abs("latitude") <= 90))
    pos = track_sequence(located).positioned()
    lat0 = pos.where(F.col("_seq") == 1).select(*TRACK, F.radians("latitude").alias("_lat0"))
    pts = pos.join(lat0, TRACK).select(
        *TRACK, F.col("_seq").alias("seq"), "_total", "latitude", "longitude", "location_updated_at",
        (F.lit(EARTH_RADIUS_M) * F.radians("longitude") * F.cos("_lat0")).alias("x"),
        (F.lit(EARTH_RADIUS_M) * F.radians("latitude")).alias("y"),
    ).checkpoint()
    ends = pts.where((F.col("seq") == 1) | (F.col("seq") == F.col("_total"))).select(*TRACK, "seq")
    first = pts.where(F.col("seq") == 1).select(*TRACK, F.col("x").alias("x_lo"), F.col("y").alias("y_lo"))
    last = pts.where(F.col("seq") == F.col("_total")).select(
        *TRACK, F.col("seq").alias("hi"), F.col("x").alias("x_hi"), F.col("y").alias("y_hi"))
    spans = first.join(last, TRACK).where(F.col("hi") >= 3).withColumn("lo", F.lit(1).cast("long"))
    interior = pts.where((F.col("seq") > 1) & (F.col("seq") < F.col("_total"))) \
        .select(*TRACK, "seq", "x", "y", F.lit(1).cast("long").alias("lo"))
    split_points = []
    while True:
        big = spans.where(F.col("hi") - F.col("lo") - 1 > span_limit).checkpoint()
        if big.count() == 0:
            break
        cand = interior.join(big, [*TRACK, "lo"]).withColumn(
            "_d", _segment_distance(F.col("x"), F.col("y"), F.col("x_lo"), F.col("y_lo"), F.col("x_hi"), F.col("y_hi")))
        far = cand.groupBy(*TRACK, "lo").agg(
            F.max_by(F.struct("seq", "x", "y"), F.struct(F.col("_d"), (-F.col("seq")).alias("_s"))).alias("_m"),
            F.max("_d").alias("_dmax"))
        splits = far.where(F.col("_dmax") > tolerance_m).select(
            *TRACK, "lo", F.col("_m.seq").alias("m"), F.col("_m.x").alias("mx"), F.col("_m.y").alias("my")).checkpoint()
        done = far.where(F.col("_dmax") <= tolerance_m).select(*TRACK, "lo")
        split_points.append(splits.select(*TRACK, F.col("m").alias("seq")))
        # Rows of spans that need no split are dropped; rows after a split point move to the right half.
        interior = interior.join(done, [*TRACK, "lo"], "left_anti") \
            .join(splits.select(*TRACK, "lo", "m"), [*TRACK, "lo"], "left") \
            .where(F.col("m").isNull() | (F.col("seq") != F.col("m"))) \
            .select(*TRACK, "seq", "x", "y",
                    F.when(F.col("m").isNotNull() & (F.col("seq") > F.col("m")), F.col("m"))
                    .otherwise(F.col("lo")).alias("lo")).checkpoint()
        left = splits.join(big, [*TRACK, "lo"]).select(
            *TRACK, "x_lo", "y_lo", F.col("m").alias("hi"), F.col("mx").alias("x_hi"), F.col("my").alias("y_hi"), "lo")
        right = splits.join(big, [*TRACK, "lo"]).select(
            *TRACK, F.col("mx").alias("x_lo"), F.col("my").alias("y_lo"), "hi", "x_hi", "y_hi", F.col("m").alias("lo"))
        spans = spans.join(big.select(*TRACK, "lo"), [*TRACK, "lo"], "left_anti") \
            .unionByName(left).unionByName(right).checkpoint()
    local = interior.join(spans, [*TRACK, "lo"]).groupBy(*TRACK, "lo").applyInPandas(
        _span_douglas_peucker(tolerance_m), KEPT_SCHEMA)
    kept = ends.unionByName(local)
    for sp in split_points:
        kept = kept.unionByName(sp)
    return pts.join(kept, [*TRACK, "seq"], "left_semi").select(
        *TRACK, F.col("seq").cast("int"), "latitude", "longitude", "location_updated_at")


# --- depots ----------------------------------------------------------------------------

# Edge of the 3-D grid cells (metres) that stop locations are snapped to; touching
# occupied cells form one place.
DEPOT_CELL_M = 100.0


def depot_clusters(spark: SparkSession, stop_rows: DataFrame, cell_m: float = DEPOT_CELL_M,
                   min_stops: int = 2) -> DataFrame:
    """Recurring waiting places per organization: clusters of stop locations.

    Stops are snapped to 3-D grid cells and summed per cell first, so a busy
    depot becomes one row per cell, never a set of stop pairs.  Occupied cells
    that touch (26-neighbourhood) are joined into places by connected
    components over cells.  A place is kept when it holds at least
    ``min_stops`` stops.  Returns one row per place: its id (smallest cell
    key), centroid, stops, vehicles, total dwell and first and last visit.
    """
    x, y, z = _ecef(F.col("latitude"), F.col("longitude"))
    cell = F.concat_ws(":", *[F.floor(c / cell_m).cast("long") for c in (x, y, z)])
    # Stops feed both the cell graph and the final roll-up; checkpoint them once.
    state_root(spark)
    s = stop_rows.where(F.col("organization_id").isNotNull()).withColumn("cell", cell).checkpoint()
    cells = s.groupBy("organization_id", "cell").agg(F.count(F.lit(1)).alias("n"))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    parts = F.split("cell", ":")
    neighbours = cells.select(
        "organization_id", "cell",
        F.explode(F.flatten(F.transform(offsets, lambda dx: F.flatten(F.transform(offsets, lambda dy: F.transform(
            offsets, lambda dz: F.concat_ws(":", (parts[0].cast("long") + dx).cast("string"),
                                            (parts[1].cast("long") + dy).cast("string"),
                                            (parts[2].cast("long") + dz).cast("string"))))))))
        .alias("other"))
    edges = neighbours.join(cells.select("organization_id", F.col("cell").alias("other")),
                            ["organization_id", "other"]).select(
        F.col("organization_id").alias("org"), F.col("cell").alias("src"), F.col("other").alias("dst"))
    labels = connected_components(spark, edges).select(
        F.col("org").alias("organization_id"), F.col("node").alias("cell"), F.col("label").alias("depot_id"))
    placed = s.join(labels, ["organization_id", "cell"])
    dwell = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return placed.groupBy("organization_id", "depot_id").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        (F.sum(dwell) / 1e6).alias("dwell_seconds"),
        F.min("started_at").alias("first_seen"),
        F.max("ended_at").alias("last_seen"),
    ).where(F.col("stops") >= min_stops)

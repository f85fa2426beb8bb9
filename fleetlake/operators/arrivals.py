"""How long a running trip will still take, learned from earlier trips.

A trip's remaining time depends on the way it came and on where it is: vehicles wait at the end of a line, travel
it and wait again.  So earlier trips are grouped by the cell they started in, the cell they had reached, whether they
had left their first place, and the minutes since their start.  The median remaining time of a group predicts that of a new
trip in the same state.  Where too few trips were seen in a state, a wider one answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_m
from ..functions.time import seconds_between, utc_day
from ..sources.staging import stored
from .paths import trip_pings
from .services import TRIP, cell, summarised_trips
from .tracks import TRACK_ORDER

# States from narrow to wide; the narrowest one seen in enough pings of earlier trips predicts.
LINE = ["from_lat", "from_lng", "at_lat", "at_lng", "moved"]
STATES = [[*LINE, "stage"], LINE, ["stage", "moved"]]
# A vehicle has left its first place once it is this far (metres) from it.
LEFT_M = 200.0
# Width (seconds) of the steps in which the time since a trip's start is told apart.
STAGE_S = 120


def trip_states(pings: DataFrame) -> DataFrame:
    """One row per trip and distinct location time: the trip's state by then and the seconds it still took.

    ``pings`` come from ``trip_pings``.  A state rests on the trip's first ping and the last one up to that time, never on later ones.
    """
    trips = stored(summarised_trips(pings), "trips")
    latest = pings.groupBy(*TRIP, "location_updated_at").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct(*TRACK_ORDER)).alias("here"))
    from_start = haversine_m(F.col("first.latitude"), F.col("first.longitude"), F.col("here.latitude"), F.col("here.longitude"))
    return latest.join(trips, TRIP).select(
        *TRIP, "location_updated_at", "started_at",
        cell("first.latitude").alias("from_lat"), cell("first.longitude").alias("from_lng"),
        cell("here.latitude").alias("at_lat"), cell("here.longitude").alias("at_lng"),
        (from_start > LEFT_M).alias("moved"),
        F.floor(seconds_between("location_updated_at", "started_at") / STAGE_S).alias("stage"),
        seconds_between("ended_at", "location_updated_at").alias("actual_seconds"))


def predict_arrivals(bronze: DataFrame, held_out_days: int = 7, min_pings: int = 5) -> DataFrame:
    """Predicted and actual remaining seconds at every location time of the trips of the last ``held_out_days`` UTC days.

    The days end with that of the latest start of a trip; earlier trips are learned from.  A state predicts once
    ``min_pings`` pings of earlier trips were in it; the median over all earlier pings answers for the rest, and 0 where
    there are no earlier trips.  Medians are approximate (``percentile_approx``), so a group of any size fits in one small sketch.
    """
    states = stored(trip_states(stored(trip_pings(bronze), "trip-pings")), "trip-states")
    first_day = F.date_sub(utc_day(F.max("started_at")), held_out_days - 1)
    boundary = states.agg(first_day.alias("day")).collect()[0].day
    learned = states.where(utc_day("started_at") < F.lit(boundary))
    rows = states.where(utc_day("started_at") >= F.lit(boundary))
    median = F.percentile_approx("actual_seconds", 0.5)
    answers = []
    for i, state in enumerate(STATES):
        seen = learned.groupBy(*state).agg(median.alias(f"_answer{i}"), F.count(F.lit(1)).alias("_n"))
        rows = rows.join(seen.where(F.col("_n") >= min_pings).drop("_n"), state, "left")
        answers.append(F.col(f"_answer{i}"))
    overall = learned.agg(median.alias("m")).collect()[0].m
    return rows.select("vehicle_id", F.col("trip_no").cast("int"), "location_updated_at", "actual_seconds",
                       F.coalesce(*answers, F.lit(float(overall or 0.0))).alias("predicted_seconds"))

"""How far known faults of the bronze log move the flagship report.

Every ping and period row is marked with the faults it has, and pings are matched to periods once.  For each fault only the tracks
that hold a row with it are measured again, without those rows; all other tracks keep their figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import ENVELOPE_COLUMNS
from ..sources.staging import stored
from .gold import average_distance_by_period
from .lifecycle import unregistered_pings
from .monitoring import coordinate_problem
from .silver import PERIOD_KIND, VEHICLE_KIND
from .tracks import TRACK_KEYS, assign_to_periods, periods_from_bronze, pings_from_bronze, track_metrics

FAULTS = ["repeated_rows", "deleted_periods", "unregistered_pings", "bad_positions"]
ALL_FAULTS = "all"


def _marks(**faults: Column) -> Column:
    """The names of the faults whose condition holds."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in faults.items()]))


def _marked_rows(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pings and period rows of ``bronze`` with their faults in ``_ping_faults`` and ``_period_faults``."""
    used = ((F.col("on") == VEHICLE_KIND) & (F.col("event") == "update")) | (F.col("on") == PERIOD_KIND)
    rows = bronze.where(used & F.col("data.id").isNotNull()).groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))) \
        .withColumn("_bad", coordinate_problem().isNotNull())

    unregistered = unregistered_pings(bronze).select("vehicle_id", "location_updated_at").distinct().withColumn("_outside", F.lit(True))
    pings = pings_from_bronze(rows, ("_copy", "_bad")).join(unregistered, ["vehicle_id", "location_updated_at"], "left") \
        .withColumn("_ping_faults", _marks(repeated_rows=F.col("_copy") > 1, unregistered_pings=F.col("_outside"), bad_positions=F.col("_bad")))

    periods = periods_from_bronze(rows, ("_copy",))
    period = ["organization_id", "operating_period_id"]
    deleted = periods.where("period_event = 'delete'").select(*period).distinct().withColumn("_deleted", F.lit(True))
    periods = periods.join(deleted, period, "left").withColumn(
        "_period_faults", _marks(repeated_rows=F.col("_copy") > 1, deleted_periods=F.col("_deleted")))
    return pings, periods


def report_fault_impact(bronze: DataFrame) -> DataFrame:
    """Each period's figures in the flagship report as they are and without the rows of each fault, and of all faults.

    A period that the report loses has no vehicles and no distance.
    """
    pings, periods = _marked_rows(bronze)
    either = F.array_union("_ping_faults", "_period_faults")
    matches = stored(
        assign_to_periods(pings, periods, ("_period_faults",), ("_ping_faults",))
        .withColumn("_faults", F.when(F.size(either) > 0, F.array_append(either, ALL_FAULTS)).otherwise(either))
        .drop("_ping_faults", "_period_faults"), "marked-matches")
    tracks = stored(track_metrics(matches).select(*TRACK_KEYS, "total_distance_meter"), "track-distances")
    touched = stored(matches.select(*TRACK_KEYS, F.explode("_faults").alias("fault")).distinct(), "touched-tracks")

    by_fault = [*TRACK_KEYS, "fault"]
    remade = track_metrics(matches.join(touched, TRACK_KEYS).where(~F.array_contains("_faults", F.col("fault"))), by_fault)
    each_fault = F.explode(F.array(*[F.lit(name) for name in [*FAULTS, ALL_FAULTS]])).alias("fault")
    unmoved = tracks.select("*", each_fault).join(touched, by_fault, "left_anti")
    without = unmoved.unionByName(remade.select(*unmoved.columns)).groupBy("operating_period_id", "fault").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("total_distance_meter").alias("avg_distance"))
    reported = average_distance_by_period(tracks).select("*", each_fault)
    return reported.join(without, ["operating_period_id", "fault"], "left").select(
        "operating_period_id", "fault",
        F.col("total_vehicles").alias("reported_vehicles"), F.col("avg_vehicles_travel_distances").alias("reported_avg_distance"),
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"), "avg_distance")

"""Gold track metrics kept by day: a batch reads and writes only the days that it touches.

Under one home lie, with a folder for each batch,

* ``pings`` by UTC day of their location time, and ``periods``
* ``days``: which organization sent pings on which day
* ``gold``: tracks by the day of their last ping, only for the days that the batch changed
* ``manifest``: for every day the batch whose folder holds its tracks now
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import day_start, utc_day
from ..operators.gold import vehicle_operations_metrics, with_surrogate_key
from ..operators.silver import operating_period_events, vehicle_events
from ..operators.tracks import TRACK_KEYS, assign_to_periods, period_days, periods_from_bronze, pings_from_bronze, track_metrics
from ..schema import ENVELOPE
from ..sources.staging import stored
from .batches import batch_path, read_batches, version


def _schemas(spark: SparkSession) -> tuple[T.StructType, T.StructType, T.StructType]:
    none = spark.createDataFrame([], ENVELOPE)
    gold = vehicle_operations_metrics(vehicle_events(none), operating_period_events(none)).schema
    day = T.StructField("day", T.DateType())
    return T.StructType([*pings_from_bronze(none).schema, day]), periods_from_bronze(none).schema, T.StructType([*gold, day])


def gold_by_day(spark: SparkSession, home: str) -> DataFrame:
    """All tracks as they are after the last batch."""
    manifest = version(spark, f"{home}/manifest")
    return _tracks(spark, home, [] if manifest is None else manifest.collect()).drop("day")


def _tracks(spark: SparkSession, home: str, places: list) -> DataFrame:
    """The tracks of some days, each read from the folder that the manifest names."""
    gold = _schemas(spark)[2]
    paths = [f"{batch_path(f'{home}/gold', place.batch)}/day={place.day}" for place in places]
    return spark.read.schema(gold).option("basePath", f"{home}/gold").parquet(*paths).select(*gold.names) if paths \
        else spark.createDataFrame([], gold)


def update_gold(spark: SparkSession, rows: DataFrame, home: str, batch_id: int) -> None:
    """Take in the new bronze ``rows``: tracks that they touch are computed anew from the pings of their days.

    Only lists of days come to the driver.
    """
    ping_schema, period_schema, gold_schema = _schemas(spark)
    pings = pings_from_bronze(rows).where("location_updated_at is not null and organization_id is not null")
    pings.withColumn("day", utc_day("location_updated_at")).write.mode("overwrite").partitionBy("day").parquet(batch_path(f"{home}/pings", batch_id))
    periods_from_bronze(rows).write.mode("overwrite").parquet(batch_path(f"{home}/periods", batch_id))
    new_pings = spark.read.schema(ping_schema).parquet(batch_path(f"{home}/pings", batch_id))
    new_periods = spark.read.schema(period_schema).parquet(batch_path(f"{home}/periods", batch_id))
    new_pings.select("organization_id", day_start("day").alias("location_updated_at")).distinct().write.mode("overwrite").parquet(
        batch_path(f"{home}/days", batch_id))

    folder = batch_path(f"{home}/gold", batch_id)

    def write_tracks(matches: DataFrame) -> None:
        # A vehicle sends few pings in an hour of a single batch, so they are summed by day.
        tracks = with_surrogate_key(track_metrics(matches, bucket=utc_day("location_updated_at")))
        tracks = tracks.withColumn("day", utc_day("vehicle_finished_at")).select(*gold_schema.names)
        tracks.repartition("day").write.mode("overwrite").partitionBy("day").parquet(folder)

    manifest = version(spark, f"{home}/manifest", batch_id)
    if manifest is None:  # nothing came before, so every track is new
        # Dealt by track, matches needn't move again when the days of a track are combined.
        write_tracks(assign_to_periods(new_pings, new_periods).repartition(*TRACK_KEYS))
        unchanged = []
    else:
        periods = read_batches(spark, f"{home}/periods", period_schema)
        days = read_batches(spark, f"{home}/days", T.StructType([ping_schema["organization_id"], ping_schema["location_updated_at"]]))
        pings = read_batches(spark, f"{home}/pings", T.StructType([*ping_schema, T.StructField("batch_id", T.LongType())]))

        def on_days_of(some: DataFrame) -> tuple[list, DataFrame]:
            """The days with pings that some periods cover, and the pings of these days."""
            covered = [row[0] for row in period_days(some, days).select("_day").distinct().collect()]
            return covered, pings.where(F.col("day").isin(covered))

        # New pings meet all periods, so new periods need only the pings of earlier batches.
        earlier_pings = on_days_of(new_periods)[1].where(F.col("batch_id") < batch_id)
        keys = stored(assign_to_periods(new_pings, periods).select(*TRACK_KEYS).unionByName(
            assign_to_periods(earlier_pings, new_periods).select(*TRACK_KEYS)).distinct(), "touched-tracks")
        periods = periods.join(keys.select("operating_period_id").distinct(), "operating_period_id", "left_semi")
        covered, touched_pings = on_days_of(periods)
        touched_pings = touched_pings.join(keys.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
        write_tracks(assign_to_periods(touched_pings, periods).join(keys, TRACK_KEYS, "left_semi"))

        places = manifest.collect()
        # A track ended on one of the days that its periods cover, so no other day can hold its former row.
        before = _tracks(spark, home, [place for place in places if place.day in set(covered)])
        now = spark.read.schema(gold_schema).parquet(folder)
        touched = {row[0] for row in before.join(keys, TRACK_KEYS, "left_semi").select("day").union(now.select("day")).distinct().collect()}
        kept = _tracks(spark, home, [place for place in places if place.day in touched]).join(keys, TRACK_KEYS, "left_anti")
        kept.select(*gold_schema.names).repartition("day").write.mode("append").partitionBy("day").parquet(folder)
        unchanged = [(place.day, place.batch) for place in places if place.day not in touched]
    written = spark.read.schema(gold_schema).parquet(folder).select("day").distinct().collect()
    places = unchanged + [(row.day, batch_id) for row in written]
    spark.createDataFrame(places, "day date, batch long").coalesce(1).write.mode("overwrite").parquet(batch_path(f"{home}/manifest", batch_id))

"""Landed objects picked up as they arrive, through bronze, silver and gold to the distance report.

All state lies in folders under one home, a sub-folder for each batch: a replayed batch writes the
same folders again, and a new session goes on from them.

* ``waiting``: lines of objects that haven't fully arrived
* ``objects``: every object taken, with its number of invalid lines
* ``bronze``: rows of the objects without invalid lines, with object and line number
* ``rejected``: every invalid line with the reason
* ``vehicle_events``, ``operating_period_events``: the silver rows of each batch
* ``gold``: the track metrics, kept by day
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.envelope import judge_lines
from ..operators.gold import average_distance_by_period
from ..operators.silver import operating_period_events, vehicle_events
from ..plans.ingest import valid_rows
from ..schema import ENVELOPE
from ..sources.staging import stored
from .batches import batch_path, read_batches, run, version
from .daily_gold import gold_by_day, update_gold

PLACE = [T.StructField("object_name", T.StringType()), T.StructField("line_number", T.IntegerType())]
BRONZE = T.StructType([*PLACE, *ENVELOPE.fields])
REJECTED = T.StructType([*PLACE, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
OBJECTS = T.StructType([PLACE[0], T.StructField("invalid_lines", T.LongType()), T.StructField("batch_id", T.LongType())])

Sizes = Callable[[], DataFrame]


def ingest_new_objects(spark: SparkSession, lines: DataFrame, home: str, sizes: Sizes | None = None) -> DataFrame:
    """Append every newly landed object to bronze exactly once, all or nothing per object; returns bronze.

    ``lines`` is a stream of ``object_name``, ``line_number`` and ``line``.  The lines of an object may come in any
    order and over any number of batches: they wait until they fill the size of the object, so it is judged as a whole.
    The size is in the stream's ``byte_size``, or ``sizes`` gives a table (``object_name``, ``byte_size``) that is read anew
    for each batch.  Lines of an object that was taken before are ignored.
    """
    _pick_up(spark, lines, home, sizes, lambda batch_id: None)
    return read_batches(spark, f"{home}/bronze", BRONZE)


def live_distance_report(spark: SparkSession, lines: DataFrame, home: str, sizes: Sizes | None = None) -> DataFrame:
    """The average distance per operating period over all objects landed so far.

    Takes objects like :func:`ingest_new_objects`.  Each batch also writes its silver rows and brings gold up to date, so
    the report never waits for a full build.  One checkpoint stands for all layers: a batch counts as done once the last is written.
    """
    def onwards(batch_id: int) -> None:
        rows = spark.read.schema(BRONZE).parquet(batch_path(f"{home}/bronze", batch_id))
        for name, events in (("vehicle_events", vehicle_events), ("operating_period_events", operating_period_events)):
            events(rows).write.mode("overwrite").parquet(batch_path(f"{home}/{name}", batch_id))
        update_gold(spark, rows, f"{home}/gold", batch_id)

    _pick_up(spark, lines, home, sizes, onwards)
    return average_distance_by_period(gold_by_day(spark, f"{home}/gold"))


def rejected_lines(spark: SparkSession, home: str) -> DataFrame:
    """Every invalid line met so far: object, line number, text and reason."""
    return read_batches(spark, f"{home}/rejected", REJECTED)


def _pick_up(spark: SparkSession, lines: DataFrame, home: str, sizes: Sizes | None, onwards: Callable[[int], None]) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        if sizes is not None:
            batch = batch.withColumn("byte_size", F.lit(None).cast("long"))
        judged = stored(judge_lines(_whole_objects(spark, batch, home, sizes, batch_id)), "judged-lines")
        objects = judged.groupBy("object_name").agg(F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"))
        objects.write.mode("overwrite").parquet(batch_path(f"{home}/objects", batch_id))
        clean = spark.read.parquet(batch_path(f"{home}/objects", batch_id)).where("invalid_lines = 0")
        valid_rows(judged).join(clean, "object_name", "left_semi").write.mode("overwrite").parquet(batch_path(f"{home}/bronze", batch_id))
        judged.where("reason is not null").select("object_name", "line_number", "line", "reason").write.mode("overwrite").parquet(
            batch_path(f"{home}/rejected", batch_id))
        onwards(batch_id)

    run(lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start())


def _whole_objects(spark: SparkSession, batch: DataFrame, home: str, sizes: Sizes | None, batch_id: int) -> DataFrame:
    """Lines of the objects that are whole with this batch; the rest is kept for later ones."""
    before = version(spark, f"{home}/waiting", batch_id)
    lines = batch.select("object_name", "line_number", "line", "byte_size")
    lines = lines if before is None else before.unionByName(lines)
    taken = _taken(spark, home, batch_id)
    lines = stored(lines.join(taken, "object_name", "left_anti").dropDuplicates(["object_name", "line_number"]), "arrived-lines")
    # A newline ends each line; the last one may lack it.
    arrived = lines.groupBy("object_name").agg(F.sum(F.octet_length("line") + 1).alias("arrived"), F.max("byte_size").alias("size"))
    if sizes is not None:
        arrived = arrived.drop("size").join(sizes().select("object_name", F.col("byte_size").alias("size")), "object_name")
    whole = stored(arrived.where("arrived >= size").select("object_name"), "whole-objects")
    lines.join(whole, "object_name", "left_anti").write.mode("overwrite").parquet(batch_path(f"{home}/waiting", batch_id))
    return lines.join(whole, "object_name", "left_semi").drop("byte_size")


def _taken(spark: SparkSession, home: str, batch_id: int) -> DataFrame:
    """Names of the objects that earlier batches took."""
    return read_batches(spark, f"{home}/objects", OBJECTS).where(F.col("batch_id") < batch_id).select("object_name")

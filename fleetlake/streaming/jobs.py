"""Streaming jobs.  Every job runs its query until the available input is processed
(``availableNow``), so a scheduler can start it repeatedly; it resumes from its
checkpoint each time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, truncate_micros, utc_hour
from ..operators.lifecycle import period_events
from ..operators.monitoring import located_pings, timed_pings
from ..operators.paths import LAST_POSITION_COLUMNS
from ..operators.silver import vehicle_events
from ..operators.tracks import TRACK_ORDER
from ..schema import ENVELOPE, ENVELOPE_COLUMNS
from .batches import batch_path, run, version
from .daily_gold import gold_by_day, update_gold


def _kept(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version, or no rows when no batch has run."""
    latest = version(spark, path)
    return spark.createDataFrame([], schema) if latest is None else latest


def _upsert(spark: SparkSession, rows: DataFrame, path: str, batch_id: int, keys: list[str],
            drop: DataFrame | None = None) -> DataFrame:
    """Write the version of ``batch_id``: the one before it with the rows whose key is in
    ``rows`` (or ``drop``) replaced by ``rows``.

    A replayed batch starts from the same earlier version and so writes the same table.
    """
    current = version(spark, path, batch_id)
    merged = rows
    if current is not None:
        gone = rows.select(*keys)
        if drop is not None:
            gone = gone.unionByName(drop.select(*keys))
        same = reduce(lambda a, b: a & b, (current[k].eqNullSafe(gone[k]) for k in keys))
        merged = current.join(gone, same, "left_anti").unionByName(rows.select(*current.columns))
    merged.write.mode("overwrite").parquet(batch_path(path, batch_id))
    return spark.read.parquet(batch_path(path, batch_id))


# --- silver vehicle events ------------------------------------------------------------

def stream_vehicle_events(spark: SparkSession, bronze: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Append the silver vehicle rows of every new bronze row to ``output_path``.

    The file sink records each committed batch in its own log, so a restart
    neither loses nor repeats rows, and readers of the folder see only
    committed batches.
    """
    q = (vehicle_events(bronze).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(output_path))
    run(q)
    return spark.read.parquet(output_path)


# --- gold kept current ------------------------------------------------------------------

def stream_track_metrics(spark: SparkSession, bronze: DataFrame, store_path: str, gold_path: str,
                         checkpoint: str) -> DataFrame:
    """Keep gold current as bronze rows stream in, late pings and late period rows included.

    Each batch is stored under its batch id (replaced on replay); then the
    tracks it touches are recomputed, and only the days of gold that hold them are
    written again.  Progress, stored rows and gold survive restarts.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(batch_path(store_path, batch_id))
        update_gold(spark, spark.read.schema(ENVELOPE).parquet(batch_path(store_path, batch_id)), gold_path, batch_id)

    q = bronze.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run(q)
    return gold_by_day(spark, gold_path)


# --- stateful aggregations ----------------------------------------------------------------

def stream_vehicle_last_position(spark: SparkSession, bronze: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Each vehicle's latest located ping and ping count, kept in the state store and upserted by vehicle.

    The latest ping is chosen by location time (then sent time, latitude,
    longitude), never by arrival, so an old ping arriving late cannot
    replace a newer one.
    """
    payload = F.struct("organization_id", "latitude", "longitude", "location_updated_at", "event_created_at")
    order = F.struct(*[F.col(c) for c in TRACK_ORDER])
    state = located_pings(bronze).groupBy("vehicle_id").agg(
        F.max_by(payload, order).alias("_p"), F.count(F.lit(1)).alias("pings"))

    shaped = lambda rows: rows.select("vehicle_id", "_p.*", "pings").select(*LAST_POSITION_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, shaped(batch), path, batch_id, ["vehicle_id"])

    q = state.writeStream.outputMode("update").foreachBatch(process) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run(q)
    return _kept(spark, path, shaped(state).schema)


def stream_active_periods(spark: SparkSession, bronze: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """The current operating periods per organization from the stream of create and delete events.

    A period is current when its last event, ordered by sent time (deletes
    first on ties, then bounds), is a create; the state store keeps that
    last event per period, so out-of-order events are applied by time.
    Each batch upserts current periods and deletes ended ones.
    """
    ev = period_events(bronze, distinct=False)
    rank = F.struct("at", "_rank", "start", "finish")
    state = ev.groupBy("organization_id", "period_id").agg(
        F.max_by(F.struct("event", "start", "finish", "at"), rank).alias("_last"))

    last = lambda rows: rows.select("organization_id", "period_id", "_last.*")
    active = lambda rows: last(rows).where(F.col("event") == "create").select(
        "organization_id", "period_id", "start", "finish", F.col("at").alias("created_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, active(batch), path, batch_id, ["organization_id", "period_id"],
                drop=last(batch).where(F.col("event") != "create"))

    q = state.writeStream.outputMode("update").foreachBatch(process) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run(q)
    return _kept(spark, path, active(state).schema)


def stream_late_ping_monitor(spark: SparkSession, bronze: DataFrame, path: str, checkpoint: str,
                             min_delay_s: float = 7200.0) -> DataFrame:
    """Pings arriving more than ``min_delay_s`` after they were recorded, per organization and arrival hour.

    The state store keeps counts per (organization, hour, vehicle); each
    batch upserts the changed groups, and the report rolls them up.
    """
    p = timed_pings(bronze).where(F.col("event_created_at").isNotNull())
    delay_s = (F.unix_micros("event_created_at") - F.unix_micros("location_updated_at")) / F.lit(float(MICROS_PER_SECOND))
    late = p.withColumn("_delay_s", delay_s).where(F.col("_delay_s") > min_delay_s) \
        .withColumn("arrival_hour", utc_hour("event_created_at"))
    keys = ["organization_id", "arrival_hour", "vehicle_id"]
    state = late.groupBy(*keys).agg(F.count(F.lit(1)).alias("late_pings"), F.max("_delay_s").alias("max_delay_s"))

    def process(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, batch, path, batch_id, keys)

    q = state.writeStream.outputMode("update").foreachBatch(process) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run(q)
    return _kept(spark, path, state.schema).groupBy("organization_id", "arrival_hour").agg(
        F.sum("late_pings").alias("late_pings"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.max("max_delay_s") / 3600.0).alias("max_delay_hours"),
    )


WINDOW_US = 5 * 60 * MICROS_PER_SECOND
ALLOWED_DELAY_US = 2 * MICROS_PER_HOUR


def stream_active_vehicles_windows(spark: SparkSession, bronze: DataFrame, state_path: str, windows_path: str,
                                   late_path: str, checkpoint: str) -> DataFrame:
    """Active vehicles and pings per organization in five-minute windows of location time.

    Pings sent more than two hours after their location time (or with no
    sent time) are left out and written to ``late_path``.  Per-window vehicle
    counts live in the state store; a window is emitted to ``windows_path``
    once the arrival clock (the latest sent time seen) is two hours past its
    end, since no kept ping can reach it after that when rows arrive in order of
    sent time.  The clock never runs ahead of the present, so a ping dated in the
    future closes nothing early.  Rows out of order can still change a window after
    it was emitted; the returned result, over all windows, has the final values.
    """
    p = timed_pings(bronze)
    too_late = F.col("event_created_at").isNull() | (
        F.unix_micros("event_created_at") - F.unix_micros("location_updated_at") > ALLOWED_DELAY_US)
    kept = p.where(~too_late).withColumn("window_start", truncate_micros("location_updated_at", WINDOW_US))
    keys = ["organization_id", "window_start", "vehicle_id"]
    state = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("pings"), F.max("event_created_at").alias("_seen"))
    dropped = p.where(too_late)

    def clock(table: DataFrame | None) -> int | None:
        return None if table is None else table.agg(F.least(
            F.max(F.unix_micros("_seen")), F.unix_micros(F.current_timestamp()))).collect()[0][0]

    def process(batch: DataFrame, batch_id: int) -> None:
        before = clock(version(spark, state_path, batch_id))
        table = _upsert(spark, batch, state_path, batch_id, keys)
        after = clock(table)
        closes_at = F.unix_micros("window_end") + ALLOWED_DELAY_US
        closed = _windows(table).where(closes_at <= F.lit(after))
        if before is not None:
            closed = closed.where(closes_at > F.lit(before))
        closed.write.mode("overwrite").parquet(batch_path(windows_path, batch_id))

    q = state.writeStream.outputMode("update").foreachBatch(process) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q_late = dropped.writeStream.format("parquet").option("checkpointLocation", checkpoint + "_late") \
        .trigger(availableNow=True).start(late_path)
    run(q)
    run(q_late)
    return _windows(_kept(spark, state_path, state.schema))


def _windows(state: DataFrame) -> DataFrame:
    return state.groupBy("organization_id", "window_start").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("pings").alias("pings")
    ).select("organization_id", "window_start",
             F.timestamp_micros(F.unix_micros("window_start") + WINDOW_US).alias("window_end"),
             "vehicles", "pings")

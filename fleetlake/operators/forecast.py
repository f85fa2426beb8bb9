"""Next-day forecast of each organization's distance per operating period.

History: for every organization and UTC day, the flagship report restricted
to that organization's periods starting that day: the mean over those
periods of the mean track distance.  Two forecasts are made per
organization for the day after its last day, both as plain aggregates over
its daily series (no per-organization loop): an exponentially weighted mean
(weights ``(1 - alpha) ** days_before_last``) and a least-squares linear
trend (``regr_slope`` / ``regr_intercept`` on the day number), floored at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day

# Smoothing factor of the exponentially weighted mean.
EWMA_ALPHA = 0.3


def daily_period_distance(metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Per organization and day: periods, tracks and mean distance per period.

    ``metrics`` holds track metrics keyed by organization, vehicle and period
    (as from ``metrics_by_organization``); a period's day is the UTC day of
    its earliest start among its rows.
    """
    start = periods.where(F.col("organization_id").isNotNull() & F.col("period_start").isNotNull()) \
        .groupBy("organization_id", "operating_period_id").agg(utc_day(F.min("period_start")).alias("day"))
    per_period = metrics.groupBy("organization_id", "operating_period_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.avg("total_distance_meter").alias("period_mean_m"))
    joined = per_period.join(start, ["organization_id", "operating_period_id"])
    return joined.groupBy("organization_id", "day").agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("tracks").alias("tracks"),
        F.avg("period_mean_m").alias("distance_per_period_m"),
    )


def forecast_next_day(history: DataFrame, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Per organization: the day after its last day with history, and two forecasts of distance per period."""
    valued = history.where(F.col("distance_per_period_m").isNotNull())
    last = valued.groupBy("organization_id").agg(F.max("day").alias("last_day"))
    h = valued.join(last, "organization_id").withColumn("_back", F.datediff("last_day", "day")) \
        .withColumn("_w", F.pow(F.lit(1.0 - alpha), F.col("_back"))) \
        .withColumn("_x", F.unix_date("day").cast("double"))
    agg = h.groupBy("organization_id", "last_day").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.max(F.when(F.col("_back") == 0, F.col("distance_per_period_m"))).alias("last_value_m"),
        (F.sum(F.col("_w") * F.col("distance_per_period_m")) / F.sum("_w")).alias("ewma_forecast_m"),
        F.regr_slope("distance_per_period_m", "_x").alias("_slope"),
        F.regr_intercept("distance_per_period_m", "_x").alias("_icept"),
    )
    next_x = (F.unix_date("last_day") + 1).cast("double")
    return agg.select(
        "organization_id",
        F.date_add("last_day", 1).alias("forecast_day"),
        "history_days", "last_value_m", "ewma_forecast_m",
        F.when(F.col("_slope").isNotNull(), F.col("_icept") + F.col("_slope") * next_x)
        .otherwise(F.col("last_value_m")).alias("_trend"),
    ).withColumn("trend_forecast_m", F.greatest(F.lit(0.0), F.col("_trend"))).drop("_trend")

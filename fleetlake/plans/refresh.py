"""The daily build: silver, its checks, then gold and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality, silver
from ..operators.gold import vehicle_operations_metrics
from ..schema import TABLE_DOCS
from ..sources.staging import stored
from ..sources.tables import replace_table
from .layout import DEFAULT_LAYOUT, Layout


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    table = name.rsplit(".", 1)[1]
    description, columns = TABLE_DOCS[table]
    return replace_table(spark, df, name, description, columns)


def refresh_vehicle_events(spark: SparkSession, bronze: DataFrame,
                           layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rebuild silver ``vehicle_events`` from bronze and document it."""
    return _publish(spark, silver.vehicle_events(bronze), layout.vehicle_events)


def refresh_operating_period_events(spark: SparkSession, bronze: DataFrame,
                                    layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rebuild silver ``operating_period_events`` from bronze and document it."""
    return _publish(spark, silver.operating_period_events(bronze), layout.operating_period_events)


def refresh_gold(spark: SparkSession, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rebuild gold from the stored silver tables and document it."""
    gold = vehicle_operations_metrics(spark.table(layout.vehicle_events),
                                      spark.table(layout.operating_period_events))
    return _publish(spark, gold, layout.vehicle_operations_metrics)


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("columns", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _status(failures) -> str:
    return "pass" if failures == 0 else "fail"


def daily_refresh(spark: SparkSession, bronze: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rebuild and check silver; rebuild and check gold only when every silver check passed.

    Returns one row per declared check with ``status`` 'pass', 'fail' or
    'skipped'.  A skipped gold leaves the stored gold table untouched.  Only
    the check counts (one small row per check) reach the driver, to decide
    whether gold runs.
    """
    ve = refresh_vehicle_events(spark, bronze, layout)
    pe = refresh_operating_period_events(spark, bronze, layout)
    silver_rows = quality.quality_report(ve, pe, None).collect()
    rows = [(r.table_name, r.check_name, r.columns, r.failures, _status(r.failures)) for r in silver_rows]
    if all(r.failures == 0 for r in silver_rows):
        gold = refresh_gold(spark, layout)
        gold_rows = quality.run_checks(gold, quality.GOLD_CHECKS).collect()
        rows += [(r.table_name, r.check_name, r.columns, r.failures, _status(r.failures)) for r in gold_rows]
    else:
        rows += [(c.table_name, c.check_name, c.columns_text, None, "skipped") for c in quality.GOLD_CHECKS]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quarantine_vehicle_events(spark: SparkSession, bronze: DataFrame,
                              layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Write clean vehicle rows to silver and broken rows to quarantine; return the broken rows."""
    # Both writes read the flagged rows; they are written once, so bronze is read once.
    flagged = stored(quality.quarantine_vehicle_rows(silver.vehicle_events(bronze)), "flagged-vehicle-rows")
    _publish(spark, flagged.where(F.size("problems") == 0).drop("problems"), layout.vehicle_events)
    return replace_table(spark, flagged.where(F.size("problems") > 0), layout.quarantine("vehicle_events"),
                         "Silver vehicle rows that break at least one check, with the checks they break.")


DOCS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("description", T.StringType()),
])


def published_docs(spark: SparkSession, names: list[str]) -> DataFrame:
    """Table and column descriptions as stored in the catalog (column NULL for the table's own)."""
    rows = []
    for name in names:
        rows.append((name, None, spark.catalog.getTable(name).description))
        rows += [(name, c.name, c.description) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


def publish_table_docs(spark: SparkSession, bronze: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Refresh silver and gold with their descriptions stored, and return what the catalog now holds."""
    refresh_vehicle_events(spark, bronze, layout)
    refresh_operating_period_events(spark, bronze, layout)
    refresh_gold(spark, layout)
    return published_docs(spark, [layout.vehicle_events, layout.operating_period_events,
                                  layout.vehicle_operations_metrics])

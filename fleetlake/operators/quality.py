"""Declarative data-quality checks on the silver and gold tables.

Each check yields a failure count; zero passes.  All checks of one table
are evaluated from a single scan (see :func:`run_checks`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import GOLD_COLUMNS
from .gold import GOLD_CTE

VEHICLE_EVENT_TYPES = ["register", "update", "deregister"]
PERIOD_EVENT_TYPES = ["create", "delete"]


@dataclass(frozen=True)
class Check:
    """One declared check: its kind, the checked columns and its arguments."""

    table_name: str
    check_name: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    condition: str | None = None

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns)


def _not_null(table: str, *cols: str) -> list[Check]:
    return [Check(table, "not_null", (c,)) for c in cols]


VEHICLE_EVENTS_CHECKS = [
    Check("vehicle_events", "unique_combination", ("event_id", "event_created_at")),
    *_not_null("vehicle_events", "event_id", "organization_id", "event_type", "event_created_at"),
    Check("vehicle_events", "accepted_values", ("event_type",), tuple(VEHICLE_EVENT_TYPES)),
    *[Check("vehicle_events", "not_null_on_update", (c,), condition="update")
      for c in ("latitude", "longitude", "location_updated_at")],
]

OPERATING_PERIOD_EVENTS_CHECKS = [
    Check("operating_period_events", "unique_combination", ("event_id", "event_created_at")),
    *_not_null("operating_period_events", "event_id", "organization_id", "event_type",
               "operating_period_started_at", "operating_period_finished_at", "event_created_at"),
    Check("operating_period_events", "accepted_values", ("event_type",), tuple(PERIOD_EVENT_TYPES)),
]

GOLD_CHECKS = [
    Check("vehicle_operations_metrics", "unique", ("sk_vehicle_ops_metrics",)),
    *_not_null("vehicle_operations_metrics", *GOLD_COLUMNS),
]

ALL_CHECKS = VEHICLE_EVENTS_CHECKS + OPERATING_PERIOD_EVENTS_CHECKS + GOLD_CHECKS


def _report_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.table_name).alias("table_name"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.columns_text).alias("columns"),
        failures.cast("long").alias("failures"),
    )


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failure counts of ``checks`` on one table: ``table_name, check_name, columns, failures``.

    Rows are grouped once, on the table's uniqueness key, with per-group counts
    of NULLs (a partial aggregate, so repeated keys combine map-side); one
    global aggregate over the groups then yields all counts but one.  Values
    outside an accepted list come from a scan of that column alone, which
    shuffles only the distinct rejected values.
    """
    uniq = [c for c in checks if c.check_name in ("unique", "unique_combination")]
    if len(uniq) != 1:
        raise ValueError("each table needs exactly one uniqueness check")
    key = list(uniq[0].columns)
    per_key = []
    for i, c in enumerate(checks):
        col = F.col(c.columns[0])
        if c.check_name == "not_null":
            per_key.append(F.count_if(col.isNull()).alias(f"_c{i}"))
        elif c.check_name == "not_null_on_update":
            per_key.append(F.count_if((F.col("event_type") == F.lit(c.condition)) & col.isNull()).alias(f"_c{i}"))
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *per_key)
    repeated = (F.col("_n") > 1)
    if uniq[0].check_name == "unique":
        repeated = repeated & F.col(key[0]).isNotNull()
    totals = []
    accepted = []
    for i, c in enumerate(checks):
        if c.check_name in ("not_null", "not_null_on_update"):
            totals.append(F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_t{i}"))
        elif c in uniq:
            totals.append(F.count_if(repeated).alias(f"_t{i}"))
        else:
            accepted.append(c)
    summary = groups.agg(*totals)
    parts = [summary.select(F.explode(F.array(*[
        _report_row(c, F.col(f"_t{i}")) for i, c in enumerate(checks) if c.check_name != "accepted_values"
    ])).alias("r")).select("r.*")]
    for c in accepted:
        # A NULL is neither in nor outside the list.
        bad = df.where(~F.col(c.columns[0]).isin(list(c.values))).select(c.columns[0]).distinct()
        parts.append(bad.agg(F.count(F.lit(1)).alias("n")).select(_report_row(c, F.col("n")).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def quality_report(vehicle_events: DataFrame | None, period_events: DataFrame | None,
                   gold: DataFrame | None) -> DataFrame:
    """All declared checks of the tables given (a missing table contributes no rows)."""
    parts = []
    if vehicle_events is not None:
        parts.append(run_checks(vehicle_events, VEHICLE_EVENTS_CHECKS))
    if period_events is not None:
        parts.append(run_checks(period_events, OPERATING_PERIOD_EVENTS_CHECKS))
    if gold is not None:
        parts.append(run_checks(gold, GOLD_CHECKS))
    return reduce(DataFrame.unionByName, parts)


def quarantine_vehicle_rows(vehicle_events: DataFrame) -> DataFrame:
    """Silver vehicle rows with ``problems``: the sorted names of the checks each row breaks.

    Repeated keys are found with a grouped count joined back on the key
    (NULL-safe), so no key is gathered into one window partition.
    """
    keys = ["event_id", "event_created_at"]
    repeated = vehicle_events.groupBy(*keys).count().where("count > 1").select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.lit(True).alias("_repeated"))
    cond = reduce(lambda a, b: a & b,
                  [vehicle_events[k].eqNullSafe(repeated[f"_k_{k}"]) for k in keys])
    joined = vehicle_events.join(repeated, cond, "left")
    et = F.col("event_type")
    flags = [
        ("bad_event_type", et.isNotNull() & ~et.isin(VEHICLE_EVENT_TYPES)),
        ("null_event_created_at", F.col("event_created_at").isNull()),
        ("null_event_id", F.col("event_id").isNull()),
        ("null_event_type", et.isNull()),
        ("null_organization_id", F.col("organization_id").isNull()),
        ("null_position", (et == "update") & (F.col("latitude").isNull() | F.col("longitude").isNull()
                                              | F.col("location_updated_at").isNull())),
        ("repeated_key", F.coalesce(F.col("_repeated"), F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]),
                        lambda x: x.isNotNull())
    cols = [c for c in vehicle_events.columns]
    return joined.select(*cols, F.sort_array(problems).alias("problems"))


# Reference SQL (DuckDB dialect) over ``api_events``: every check as one UNION ALL branch.
def _check_sql(check: Check, source: str) -> str:
    col = check.columns[0]
    if check.check_name == "not_null":
        failures = f"SELECT count(*) FROM {source} WHERE {col} IS NULL"
    elif check.check_name == "not_null_on_update":
        failures = f"SELECT count(*) FROM {source} WHERE event_type = 'update' AND {col} IS NULL"
    elif check.check_name == "accepted_values":
        allowed = ", ".join(f"'{v}'" for v in check.values)
        failures = f"SELECT count(DISTINCT {col}) FROM {source} WHERE {col} NOT IN ({allowed})"
    elif check.check_name == "unique":
        failures = (f"SELECT count(*) FROM (SELECT {col} FROM {source} WHERE {col} IS NOT NULL "
                    f"GROUP BY {col} HAVING count(*) > 1)")
    else:
        cols = ", ".join(check.columns)
        failures = f"SELECT count(*) FROM (SELECT {cols} FROM {source} GROUP BY {cols} HAVING count(*) > 1)"
    return (f"SELECT '{check.table_name}' AS table_name, '{check.check_name}' AS check_name, "
            f"'{check.columns_text}' AS columns, CAST(({failures}) AS BIGINT) AS failures")


_SILVER_CTES = """ve AS (
  SELECT data.id AS event_id, organization_id, event AS event_type, data.location.lat AS latitude,
         data.location.lng AS longitude, data.location."at" AS location_updated_at, "at" AS event_created_at
  FROM api_events WHERE "on" = 'vehicle'),
pe AS (
  SELECT data.id AS event_id, organization_id, event AS event_type, data."start" AS operating_period_started_at,
         data.finish AS operating_period_finished_at, "at" AS event_created_at
  FROM api_events WHERE "on" = 'operating_period')"""

QUALITY_REPORT_SQL = "WITH " + GOLD_CTE + ",\n" + _SILVER_CTES + "\n" + "\nUNION ALL\n".join(
    [_check_sql(c, "ve") for c in VEHICLE_EVENTS_CHECKS]
    + [_check_sql(c, "pe") for c in OPERATING_PERIOD_EVENTS_CHECKS]
    + [_check_sql(c, "gold") for c in GOLD_CHECKS])

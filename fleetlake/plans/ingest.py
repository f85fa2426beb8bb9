"""Loading landed objects into the bronze event log, and reports on the landing area.

The load is all or nothing: every non-blank line of the selected objects is
validated before anything is written, and only when all are valid are they
appended to bronze, in one write job.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.envelope import judge_lines, single_json_value
from ..functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from ..schema import ENVELOPE, ENVELOPE_COLUMNS
from ..sources.landing import landed_objects, name_date, read_landed_files, select_objects
from ..sources.staging import stored
from ..sources.tables import append_rows, create_table_if_absent, replace_table, table_exists
from .layout import DEFAULT_LAYOUT, Layout


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as bronze rows tagged with ``object_name`` and ``line_number``.

    Rows are kept by generating zero or one row per line rather than by a
    filter: a filter on the judged columns would be pushed below them and
    parse every line twice.
    """
    return valid_rows(judge_lines(lines))


def valid_rows(judged: DataFrame) -> DataFrame:
    """Bronze rows of the valid lines among already judged lines."""
    valid = ~F.col("blank") & F.col("reason").isNull()
    kept = judged.select("object_name", "line_number",
                         F.explode(F.filter(F.array("envelope"), lambda e: valid)).alias("_e"))
    return kept.select("object_name", "line_number", *[F.col(f"_e.{c}").alias(c) for c in ENVELOPE_COLUMNS])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not fit the envelope, with the reason (kept as in :func:`parse_lines`)."""
    judged = judge_lines(lines)
    kept = judged.select("object_name", "line_number", F.explode(F.filter(
        F.array(F.struct("line", "reason")), lambda e: e["reason"].isNotNull())).alias("_r"))
    return kept.select("object_name", "line_number", "_r.line", "_r.reason")


def _is_judged(lines: DataFrame) -> bool:
    return {"blank", "reason", "envelope"} <= set(lines.columns)


def judged_once(lines: DataFrame) -> DataFrame:
    """Verdict and envelope of every line, stored for jobs with several steps that need them.

    Those steps take the result in place of ``lines``; lines judged before are returned as they are.
    """
    return lines if _is_judged(lines) else stored(judge_lines(lines).drop("line"), "judged-lines")


def object_line_stats(lines: DataFrame) -> DataFrame:
    """Per object: all, blank, valid and invalid lines (one aggregate), from landed or already judged lines."""
    return (lines if _is_judged(lines) else judge_lines(lines)).groupBy("object_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
    )


def object_inventory(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landed object with its line counts, its name date and whether it loads cleanly."""
    stats = object_line_stats(lines)
    joined = objects.join(stats, "object_name", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("lines", "blank_lines", "valid_lines", "invalid_lines")]
    return joined.select("object_name", name_date(F.col("object_name")).alias("name_date"), "landed_at", *counts) \
        .withColumn("loads_cleanly", F.col("invalid_lines") == 0)


def late_objects(objects: DataFrame) -> DataFrame:
    """Dated objects that landed after the daily load of their date (00:00 UTC the next day)."""
    d = name_date(F.col("object_name"))
    run_us = (F.unix_date(d).cast("long") + 1) * MICROS_PER_DAY
    late = objects.withColumn("name_date", d).withColumn("_run_us", run_us) \
        .where(F.col("name_date").isNotNull() & (F.unix_micros("landed_at") > F.col("_run_us")))
    return late.select("object_name", "name_date", "landed_at",
                       ((F.unix_micros("landed_at") - F.col("_run_us")) / F.lit(float(MICROS_PER_HOUR)))
                       .alias("lateness_hours"))


OUTCOME_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("objects_selected", T.LongType()),
    T.StructField("rows_appended", T.LongType()),
])


@dataclass(frozen=True)
class LoadResult:
    """What a load did; a rejected one names its invalid lines (``object_name``, ``line_number``, ``line``, ``reason``)."""

    outcome: str
    objects_selected: int
    rows_appended: int
    invalid_lines: DataFrame | None = None


def today_utc() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d")


def ingest(spark: SparkSession, objects: DataFrame, lines: DataFrame, filter_date: str | None = None,
           full_load: bool = False, layout: Layout = DEFAULT_LAYOUT) -> LoadResult:
    """Load the selected objects' lines into bronze, all or nothing.

    Outcome ``empty`` when the selection holds no non-blank line (nothing is
    created), ``rejected`` when any non-blank line is invalid (nothing is
    written), else ``loaded``: bronze is created if absent and every valid
    line is appended, repeats included.  Only three counts come back to the
    driver to decide.
    """
    if filter_date is None and not full_load:
        filter_date = today_utc()
    selected = select_objects(objects, filter_date, full_load).select("object_name")
    chosen = lines.join(selected, "object_name", "left_semi")
    # Judged once: the decision, the append and the list of invalid lines read the same stored rows.
    judged = stored(judge_lines(chosen), "judged-lines")
    stats = judged.agg(
        F.count_if(~F.col("blank")).alias("nonblank"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("valid"),
    ).collect()[0]
    n_objects = selected.count()
    if stats["nonblank"] == 0:
        return LoadResult("empty", n_objects, 0)
    if stats["invalid"] > 0:
        return LoadResult("rejected", n_objects, 0, judged.where("reason IS NOT NULL").select(
            "object_name", "line_number", "line", "reason"))
    create_table_if_absent(spark, layout.api_events, ENVELOPE)
    append_rows(spark, valid_rows(judged).select(*ENVELOPE_COLUMNS), layout.api_events)
    return LoadResult("loaded", n_objects, stats["valid"])


def ingest_files(spark: SparkSession, root: str, filter_date: str | None = None, full_load: bool = False,
                 layout: Layout = DEFAULT_LAYOUT) -> LoadResult:
    """Load NDJSON files from a landing folder into bronze, all or nothing.

    Only files whose relative name starts with ``filter_date`` (default: the
    UTC date of the run) are listed, unless ``full_load`` is set.  No such
    file is the ``empty`` outcome.
    """
    if not isinstance(full_load, bool):
        raise TypeError("full_load must be a bool")
    if filter_date is None and not full_load:
        filter_date = today_utc()
    prefix = None if full_load else filter_date
    objects = stored(landed_objects(spark, root, prefix).select("object_name"), "object-names")
    lines = read_landed_files(spark, root, prefix)
    return ingest(spark, objects, lines, filter_date, full_load, layout)


def load_result_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.createDataFrame([(result.outcome, result.objects_selected, result.rows_appended)], OUTCOME_SCHEMA)


def _truthy(v) -> F.Column:
    kind = F.schema_of_variant(v)
    text = F.to_json(v)
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(False))
        .when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.length(F.variant_get(v, "$", "string")) > 0)
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), ~text.isin("{}", "[]"))
        .otherwise(F.variant_get(v, "$", "double") != 0)
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Request bodies as ``valid``, ``filter_date`` and ``full_load``.

    A body that is NULL, empty, ``null``, ``{}`` or a JSON object is valid.
    ``full_load`` follows truthiness (the text ``"false"`` is true);
    ``filter_date`` defaults to the UTC date of the request, and is NULL for
    a full load that names none.
    """
    body = F.col("body")
    v = F.try_parse_json(body)
    kind = F.schema_of_variant(v)
    empty = body.isNull() | (F.trim(body) == "")
    is_obj = kind.startswith("OBJECT")
    valid = empty | (v.isNotNull() & single_json_value(body) & ((kind == "VOID") | is_obj))
    fd = F.when(is_obj, F.variant_get(v, "$.filter_date", "string"))
    fl = F.coalesce(F.when(is_obj, _truthy(F.variant_get(v, "$.full_load", "variant"))), F.lit(False))
    default_date = F.date_format(F.from_utc_timestamp(F.col("requested_at"), "UTC"), "yyyy-MM-dd")
    return requests.select(
        "request_id", "requested_at", valid.alias("valid"),
        F.when(valid, F.coalesce(fd, F.when(~fl, default_date))).alias("filter_date"),
        F.when(valid, fl).alias("full_load"),
    )


def _asked(requests: DataFrame) -> DataFrame:
    """The prefix (``_key``) that each request asks for, empty for a full load, and when."""
    return requests.select(F.when(F.col("full_load"), F.lit("")).otherwise(F.col("filter_date")).alias("_key"),
                           F.col("requested_at").alias("_time"), "request_id")


def _by_asked_prefix(objects: DataFrame, asked: DataFrame) -> DataFrame:
    """Each landed object once for every start of its name that has the length of a prefix in ``asked``."""
    lengths = asked.agg(F.collect_set(F.length("_key")).alias("n")).scalar()
    starts = objects.where(F.col("landed_at").isNotNull()).withColumn("_length", F.explode(lengths)).where(
        F.col("_length") <= F.length("object_name"))
    return starts.withColumns({"_key": F.substring("object_name", F.lit(1), F.col("_length")), "_time": F.col("landed_at")})


def request_outcomes(requests: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """What each logged request would load, judged alone against the objects landed by then.

    Every object counts for each prefix of its name that some request asks for
    (the empty prefix stands for a full load).  Objects and requests of a prefix
    are put in order of time, and a request reads the running totals at its
    place, so it is never paired with the objects it selects.  Totals run inside
    a day first and then over the days, so a full load's objects are not sorted
    in one task.
    """
    parsed = parse_requests(requests)
    totals = ["_objects", "_nonblank", "_invalid", "_valid"]
    asked = _asked(parsed.where("valid"))
    landed = _by_asked_prefix(objects.join(object_line_stats(lines), "object_name", "left"), asked).select(
        "_key", "_time", F.lit(1).alias("_objects"), (F.col("lines") - F.col("blank_lines")).alias("_nonblank"),
        F.col("invalid_lines").alias("_invalid"), F.col("valid_lines").alias("_valid"))
    moments = landed.join(asked.select("_key").distinct(), "_key", "left_semi") \
        .unionByName(asked, allowMissingColumns=True).withColumn("_day", utc_day("_time"))
    # An object that lands at the very time of a request comes before it.
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", F.col("request_id").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("_key", "_day").agg(*[F.sum(t).alias(t) for t in totals]).select(
        "_key", "_day", *[F.sum(t).over(days_before).alias(f"{t}_before") for t in totals])
    found = moments.select("_key", "_day", "request_id", *[F.sum(t).over(so_far).alias(t) for t in totals]) \
        .where(F.col("request_id").isNotNull()).join(days, ["_key", "_day"], "left")
    per_req = found.select("request_id", *[
        (F.coalesce(t, F.lit(0)) + F.coalesce(f"{t}_before", F.lit(0))).alias(t) for t in totals]) \
        .withColumnRenamed("_objects", "objects_selected")
    outcome = F.when(~F.col("valid"), "invalid_request").when(F.col("_nonblank") == 0, "empty") \
        .when(F.col("_invalid") > 0, "rejected").otherwise("loaded")
    out = parsed.join(per_req, "request_id", "left")
    return out.select(
        "request_id", "filter_date", "full_load", outcome.alias("outcome"),
        F.when(F.col("valid"), F.col("objects_selected")).otherwise(0).cast("long").alias("objects_selected"),
        F.when(outcome == "loaded", F.col("_valid")).otherwise(0).cast("long").alias("rows_loaded"),
    )


def _requests_since(asked: DataFrame, landed: DataFrame) -> DataFrame:
    """How many of the requests ``asked`` selected each object (``requests``), and the ``first`` and ``last`` time of these.

    Objects and requests of a prefix are put in order of time, from the last one back, so an object
    reads off how many requests came after it and is never paired with them.  Counts run inside a day first
    and then over the days.
    """
    moments = asked.unionByName(_by_asked_prefix(landed, asked).select("_key", "_time", "object_name"), allowMissingColumns=True) \
        .withColumn("_day", utc_day("_time"))
    request_time = F.when(F.col("object_name").isNull(), F.col("_time"))
    # A request at the very time an object lands selects it.
    since = Window.partitionBy("_key", "_day").orderBy(F.desc("_time"), F.col("object_name").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days_after = Window.partitionBy("_key").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    figures = {"_n": (F.count, F.sum), "_first": (F.min, F.min), "_last": (F.max, F.max)}
    days = moments.groupBy("_key", "_day").agg(*[of(request_time).alias(name) for name, (of, _) in figures.items()]).select(
        "_key", "_day", *[united(name).over(days_after).alias(f"{name}_after") for name, (_, united) in figures.items()])
    found = moments.select("_key", "_day", "object_name", *[of(request_time).over(since).alias(name) for name, (of, _) in figures.items()]) \
        .where("object_name is not null").join(days, ["_key", "_day"])
    return found.groupBy("object_name").agg(
        F.sum(F.col("_n") + F.coalesce("_n_after", F.lit(0))).alias("requests"), F.min(F.least("_first", "_first_after")).alias("first"),
        F.max(F.greatest("_last", "_last_after")).alias("last")).where("requests > 0")


def _asked_with(outcome: str, requests: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """What the requests with this outcome asked for."""
    those = request_outcomes(requests, objects, lines).where(F.col("outcome") == outcome).select("request_id")
    return _asked(parse_requests(requests).join(those, "request_id", "left_semi"))


def blocking_lines(requests: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Invalid lines that made logged requests fail, with the number, first and last time of those requests."""
    invalid = stored(rejected_lines(lines).select("object_name", "line_number", "reason"), "invalid-lines")
    landed = objects.join(invalid.select("object_name").distinct(), "object_name", "left_semi")
    blocked = _requests_since(_asked_with("rejected", requests, objects, lines), landed)
    return invalid.join(blocked, "object_name").select(
        "object_name", "line_number", "reason", F.col("requests").alias("blocked_requests"),
        F.col("first").alias("first_blocked_at"), F.col("last").alias("last_blocked_at"))


def reconciled_loads(requests: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """How often the logged requests loaded each object, and what it takes to put bronze right.

    ``action`` is ``mend`` for an object with an invalid line, ``load`` for one that no request took in,
    ``remove_repeats`` for one taken in more than once, else ``none``.
    """
    lines = judged_once(lines)
    loaded = _requests_since(_asked_with("loaded", requests, objects, lines), objects)
    rows = object_inventory(objects, lines).join(loaded, "object_name", "left").withColumn("loads", F.coalesce("requests", F.lit(0)))
    action = F.when(F.col("valid_lines") + F.col("invalid_lines") == 0, "none").when(F.col("invalid_lines") > 0, "mend") \
        .when(F.col("loads") == 0, "load").when(F.col("loads") > 1, "remove_repeats").otherwise("none")
    return rows.select("object_name", "loads", F.col("first").alias("first_loaded_at"), "valid_lines", "invalid_lines", action.alias("action"))


def repair_bronze(spark: SparkSession, lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Write bronze anew with one row per valid line of every object without invalid lines.

    Each row comes from its object and line number, so equal lines at different places stay and a second
    repair changes nothing.  The old table stays in place until the new one is complete.
    """
    judged = judged_once(lines)
    broken = judged.where("reason is not null").select("object_name").distinct()
    rows = valid_rows(judged).join(broken, "object_name", "left_anti").dropDuplicates(["object_name", "line_number"])
    return replace_table(spark, rows.select(*ENVELOPE_COLUMNS), layout.api_events, "Bronze event log: one row per received event.")


def merge_into_bronze(spark: SparkSession, bronze: DataFrame, lines: DataFrame,
                      layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Idempotent upsert of ``bronze`` and all valid landed events into the bronze table.

    Returns the events of ``bronze`` and ``lines``, one row per distinct event
    (all five envelope fields equal, NULLs included).  The stored table gets
    those it lacks and loses none that other loads appended; it is replaced as
    a new version, so a failed merge leaves the old one in place.
    """
    landed = parse_lines(lines).select(*ENVELOPE_COLUMNS)
    merged = stored(bronze.select(*ENVELOPE_COLUMNS).unionByName(landed).distinct(), "merged-events")
    name = layout.api_events
    table = spark.table(name).unionByName(merged).distinct() if table_exists(spark, name) else merged
    replace_table(spark, table, name, "Bronze event log: one row per received event.")
    return merged


def quarantine_rejected(spark: SparkSession, lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Write the rejected landed lines to the quarantine table and return them."""
    return replace_table(spark, rejected_lines(lines), layout.quarantine("landing_lines"),
                         "Landed lines that do not fit the envelope, with the reason.")

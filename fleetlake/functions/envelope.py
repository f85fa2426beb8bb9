"""Validating and parsing landed JSON lines into the bronze envelope, JVM-side.

A line is *blank* when it holds only white space.  Any other line is *valid*
when it is exactly one JSON object whose keys bind by name (order free,
missing keys NULL, unknown keys ignored) and whose values fit the envelope:
strings for text fields, numbers for latitude and longitude, and ISO-8601 UTC
timestamp text (``Z`` or ``+00:00``, 0 to 6 fractional digits) for times.

Lines are parsed once into Spark's VARIANT type; the type of every envelope
field is read from the variant, so a number sent as text is caught instead of
being cast.  The variant parser stops after the first JSON value, so
:func:`single_json_value` checks separately that nothing follows it.
Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 UTC timestamp text accepted in the envelope.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)\z"

BLANK_LINE = r"^\p{IsWhite_Space}*$"

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
TEXT_FIELDS = ("$.event", "$.on", "$.organization_id", "$.data.id")
TIME_FIELDS = ("$.at", "$.data.start", "$.data.finish", "$.data.location.at")
NUMBER_FIELDS = ("$.data.location.lat", "$.data.location.lng")
OBJECT_FIELDS = ("$.data", "$.data.location")
FIELDS = (*TEXT_FIELDS, *TIME_FIELDS, *NUMBER_FIELDS, *OBJECT_FIELDS)


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_LINE)


def _text_ok(kind: Column) -> Column:
    return kind.isNull() | kind.isin("VOID", "STRING")


def _number_ok(kind: Column) -> Column:
    return kind.isNull() | kind.isin("VOID", *NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")


def _object_ok(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID") | kind.startswith("OBJECT")


def parse_timestamp(text: Column) -> Column:
    """Timestamp from envelope text, NULL when the text does not fit.

    The pattern fixes the shape; the cast (Spark's ISO-8601 parser, much
    cheaper than a formatter) rejects impossible dates and times.
    """
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))


def _time_ok(kind: Column, time: Column) -> Column:
    return kind.isNull() | (kind == "VOID") | ((kind == "STRING") & time.isNotNull())


def _kind(path: str) -> str:
    """Name of the column with the JSON type of the field at ``path``."""
    return f"_kind_{path}".replace("$.", "").replace(".", "_")


def _time(path: str) -> str:
    """Name of the column with the timestamp at ``path``."""
    return f"_time_{path}".replace("$.", "").replace(".", "_")


def _present(path: str) -> Column:
    kind = F.col(_kind(path))
    return kind.isNotNull() & (kind != "VOID")


def with_fields(lines: DataFrame, v: Column) -> DataFrame:
    """Add the JSON type of every envelope field in ``v``, and the timestamps, as columns.

    Conditions use each of them several times. Spark would work out an expression anew for each use in a
    condition, but a column of an earlier projection only once.
    """
    texts = {_time(path): F.variant_get(v, path, "string") for path in TIME_FIELDS}
    kinds = {_kind(path): F.schema_of_variant(F.variant_get(v, path, "variant")) for path in FIELDS}
    return lines.withColumns(kinds | texts).withColumns({name: parse_timestamp(F.col(name)) for name in texts})


def envelope_from_variant(v: Column) -> Column:
    """The typed, nested envelope struct from a parsed line (valid lines only) with the columns of :func:`with_fields`."""
    def ts(path):
        return F.col(_time(path))
    location = F.when(_present("$.data.location"), F.struct(
        F.variant_get(v, "$.data.location.lat", "double").alias("lat"),
        F.variant_get(v, "$.data.location.lng", "double").alias("lng"),
        ts("$.data.location.at").alias("at"),
    ))
    data = F.when(_present("$.data"), F.struct(
        F.variant_get(v, "$.data.id", "string").alias("id"),
        ts("$.data.start").alias("start"),
        ts("$.data.finish").alias("finish"),
        location.alias("location"),
    ))
    return F.struct(
        F.variant_get(v, "$.event", "string").alias("event"),
        F.variant_get(v, "$.on", "string").alias("on"),
        ts("$.at").alias("at"),
        data.alias("data"),
        F.variant_get(v, "$.organization_id", "string").alias("organization_id"),
    )


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    The text is wrapped as the first element of a JSON array, once alone and
    once followed by a second element.  Anything after a complete first
    value either breaks the array, adds elements, or closes it early; only a
    single value gives lengths 1 and 2.  Both counts use Spark's streaming
    JSON parser, so nesting depth costs nothing extra.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    paired = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (paired == 2), F.lit(False))


def judge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank`` (bool), ``reason`` (NULL for valid and blank lines: 'not_json', 'not_object' or
    'bad_value') and ``envelope`` (the parsed struct for valid lines) to a DataFrame of lines."""
    line = F.col(line_col)
    judged = lines.withColumn("_blank", is_blank(line)) \
        .withColumn("_v", F.try_parse_json(line)) \
        .withColumn("_single", single_json_value(line))
    v = F.col("_v")
    judged = with_fields(judged, v)
    top = F.schema_of_variant(v)
    fields_ok = F.lit(True)
    for paths, ok in ((TEXT_FIELDS, _text_ok), (NUMBER_FIELDS, _number_ok), (OBJECT_FIELDS, _object_ok)):
        for path in paths:
            fields_ok = fields_ok & ok(F.col(_kind(path)))
    for path in TIME_FIELDS:
        fields_ok = fields_ok & _time_ok(F.col(_kind(path)), F.col(_time(path)))
    reason = (
        F.when(F.col("_blank"), F.lit(None))
        .when(v.isNull() | ~F.col("_single"), "not_json")
        .when(~top.startswith("OBJECT"), "not_object")
        .when(~fields_ok, "bad_value")
    )
    out = judged.withColumn("reason", reason).withColumn("blank", F.col("_blank"))
    out = out.withColumn("envelope", F.when(~F.col("blank") & F.col("reason").isNull(), envelope_from_variant(v)))
    return out.drop("_blank", "_v", "_single", *map(_kind, FIELDS), *map(_time, TIME_FIELDS))

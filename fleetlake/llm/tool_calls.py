"""Tool calls of conversations joined to their results, ordered, checked and written as JSON.

Calls and results are rows, however many a conversation has, so no task gathers a
conversation.  A call may use an earlier call's result by ``{"$result": "<call id>"}``
anywhere in its arguments; calls stand after all those whose results they use.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stored
from .arrays import small_batches

TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None), "number": (int, float), "integer": int}


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Each tool call with its result, its place, its faults and its canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``
    (JSON); ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``;
    ``tools`` has ``name`` and ``parameters``, a JSON schema.  Further columns are
    ignored.  Returns one row per distinct call, and one per result without a call:

    * ``step``: 0 for calls that use no other result of their conversation, else one
      more than the latest call they use; null in a circle of uses.  Order by
      ``step``, ``turn`` and ``call_id`` puts every call after what it needs.
    * ``faults``: what is wrong, sorted; empty for a sound call.
    * ``message``: the call and its result as JSON with sorted keys and no white
      space, null without a call.

    Arguments that are no JSON, nested too deep or hold numbers out of range are reported and kept as
    text; half a surrogate pair is reported and written as an escape.  A schema that makes no sense
    is reported as ``schema_invalid``.  So every message is valid JSON in UTF-8.

    Of several calls or results with one id in a conversation the earliest counts,
    by turn and then by content; ``repeated_call`` and ``repeated_result`` report the
    others.  Rows without an id are linked with nothing.  Calls of tools that
    ``tools`` lacks are reported; of a tool named twice the smaller schema counts.
    """
    small_batches(calls.sparkSession)
    keys = ["conv_id", "call_id"]
    first = lambda rows, *fields: rows.groupBy(*keys).agg(
        F.min(F.struct("turn", *fields)).alias("first"), F.count_distinct(F.struct(*[F.coalesce(F.col(f).cast("string"), F.lit(""))
                                                                                   for f in ("turn", *fields)])).alias("times"))
    named = first(calls.where("call_id is not null"), "name", "arguments").select(*keys, "first.*", F.col("times").alias("calls"))
    lone = calls.where("call_id is null").select(*keys, "turn", "name", "arguments", F.lit(1).cast("long").alias("calls"))
    answers = first(results.where("call_id is not null"), "content").select(
        *keys, F.col("first.turn").alias("result_turn"), F.col("first.content").alias("content"), F.col("times").alias("results"))
    schemas = tools.where("name is not null").groupBy("name").agg(F.min(F.coalesce("parameters", F.lit("{}"))).alias("parameters"))

    named = stored(named.unionByName(lone), "tool-calls")
    steps = _steps(named)
    # Null ids and conversations must not drop out: an id of a null conversation is its own key.
    answers = answers.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), "result_turn", "content", "results")
    linked = named.join(answers, named["conv_id"].eqNullSafe(answers["_conv"]) & (named["call_id"] == answers["_call"]), "full") \
        .select(F.coalesce("conv_id", "_conv").alias("conv_id"), F.coalesce("call_id", "_call").alias("call_id"),
                "turn", "name", "arguments", "calls", "result_turn", "content", "results")
    steps = steps.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), "step")
    linked = linked.join(steps, linked["conv_id"].eqNullSafe(steps["_conv"]) & (linked["call_id"] == steps["_call"]), "left") \
        .drop("_conv", "_call").withColumn("step", F.when(F.col("call_id").isNull(), 0).otherwise(F.col("step"))) \
        .join(schemas, "name", "left")
    kind = calls.schema["conv_id"].dataType.simpleString()
    return linked.select(F.col("conv_id"), "call_id", F.col("turn").cast("long").alias("turn"), "step", "name", "arguments",
                         "parameters", "calls", F.col("result_turn").cast("long").alias("result_turn"), "content", "results") \
        .mapInArrow(_written, f"conv_id {kind}, call_id string, turn long, step int, faults array<string>, message string")


def _steps(calls: DataFrame) -> DataFrame:
    """Peel calls off layer by layer: a call's step is known once those of all it uses are."""
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all(
        "arguments", F.lit(r'\{\s*"\$result"\s*:\s*"([^"\\]*)"\s*\}'), 1))).alias("used")).where("call_id is not null")
    known = calls.where("call_id is not null").select("conv_id", "call_id")
    needed = known.withColumnRenamed("call_id", "used")
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"]) & (a["used"] == b["used"])
    waiting = stored(uses.join(needed, same(uses, needed), "left_semi"), "uses")
    open_calls = waiting.select("conv_id", "call_id").distinct()
    done = known.exceptAll(open_calls).withColumn("step", F.lit(0))
    layers, step = [done], 0
    while not waiting.isEmpty():
        step += 1
        last = layers[-1].select("conv_id", F.col("call_id").alias("used"))
        left = stored(waiting.join(last, same(waiting, last), "left_anti"), "uses")
        ready = stored(waiting.select("conv_id", "call_id").distinct().exceptAll(left.select("conv_id", "call_id").distinct())
                       .withColumn("step", F.lit(step)), "ready")
        if ready.isEmpty():
            break  # what is left uses itself in a circle
        layers.append(ready)
        waiting = left
    steps = layers[0]
    for layer in layers[1:]:
        steps = steps.unionByName(layer)
    return steps


def canonical(value) -> str:
    """JSON with sorted keys, no white space, characters as they are, and whole numbers without a fraction."""
    def plain(x):
        if isinstance(x, float) and x.is_integer() and abs(x) < 1 << 53:
            return int(x)
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x
    return _writable(json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _writable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _number(kind):
    def read(text: str):
        try:
            value = kind(text)
        except ValueError:  # more digits than Python converts
            value = math.inf
        if value in (math.inf, -math.inf):
            raise OverflowError(text[:40])
        return value
    return read


def _refused(constant: str):
    raise ValueError(f"{constant} is no JSON")


def read_json(text: str):
    """The value of a JSON text; NaN and infinity are none, and numbers out of range raise ``OverflowError``."""
    return json.loads(text, parse_int=_number(int), parse_float=_number(float), parse_constant=_refused)


def schema_faults(value, schema: dict, path: str = "$") -> Iterator[str]:
    """Where ``value`` breaks the schema: types, enum, required, properties, items, bounds, pattern."""
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return  # only known when the call runs
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    is_a = lambda kind: isinstance(value, TYPES.get(kind, object)) and not (isinstance(value, bool) and kind in ("number", "integer")) \
        or kind == "integer" and isinstance(value, float) and value.is_integer()
    if kinds and not any(map(is_a, kinds)):
        yield f"{path}: not {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{path}: not an allowed value"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            yield f"{path}: out of bounds"
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            yield f"{path}: length out of bounds"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            yield f"{path}: does not match the pattern"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from schema_faults(item, schema.get("items", {}), f"{path}[{i}]")
    if isinstance(value, dict):
        own = schema.get("properties", {})
        yield from (f"{path}.{k}: missing" for k in schema.get("required", ()) if k not in value)
        for k, item in value.items():
            if k in own:
                yield from schema_faults(item, own[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                yield f"{path}.{k}: unknown"


@lru_cache(maxsize=256)
def _schema(text: str) -> dict | None:
    try:
        schema = read_json(text)
    except (ValueError, OverflowError, RecursionError):
        return None
    return schema if isinstance(schema, dict) else None


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        faults, messages = [], []
        for row in zip(*(batch.column(c).to_pylist() for c in (
                "call_id", "turn", "step", "name", "arguments", "parameters", "calls", "result_turn", "content", "results"))):
            found, message = _message(*row)
            faults.append(sorted(found))
            messages.append(message)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "call_id", "turn", "step")),
                                          pa.array(faults, pa.list_(pa.string())), pa.array(messages, pa.string())],
                                         ["conv_id", "call_id", "turn", "step", "faults", "message"])


def _message(call_id, turn, step, name, arguments, parameters, calls, result_turn, content, results) -> tuple[list[str], str | None]:
    found = ["repeated_result"] if (results or 0) > 1 else []
    if calls is None:
        return [*found, "no_call"], None
    found += ["repeated_call"] * (calls > 1) + ["no_id"] * (call_id is None) + ["no_result"] * (results is None) \
        + ["circular_use"] * (step is None)
    if results is not None and turn is not None and result_turn is not None and result_turn < turn:
        found.append("result_before_call")
    text = arguments or "{}"
    try:
        value = read_json(text)
        message = canonical({"id": call_id, "name": name, "arguments": value, "result": content})
    except (ValueError, OverflowError, RecursionError) as err:
        fault = {OverflowError: "number_out_of_range", RecursionError: "arguments_too_deep"}.get(type(err), "arguments_not_json")
        return [*found, fault], canonical({"id": call_id, "name": name, "arguments": text, "result": content})
    if "\\ud" in message and re.search("[\ud800-\udfff]", json.dumps(value, ensure_ascii=False)):
        found.append("half_character")
    return found + _checked(value, parameters), message


def _checked(value, parameters: str | None) -> list[str]:
    if parameters is None:
        return ["unknown_tool"]
    schema = _schema(parameters)
    if schema is None:
        return ["schema_not_json"]
    try:
        return [_writable(fault) for fault in schema_faults(value, schema)]
    except (TypeError, AttributeError, ValueError, RecursionError, re.error):
        return ["schema_invalid"]  # a bound that is no number, a broken pattern, properties that are no object

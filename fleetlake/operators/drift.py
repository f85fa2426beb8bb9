"""Fields of landed lines that the envelope doesn't know."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import ENVELOPE

KINDS = {str: "string", int: "number", bool: "boolean", type(None): "null", list: "array", tuple: "object"}
FOUND = "path string, json_type string, object_name string, lines long"


def envelope_paths(schema: T.StructType = ENVELOPE, above: str = "") -> set[str]:
    """The paths of all fields, those of nested structs included."""
    paths = set()
    for field in schema.fields:
        paths.add(above + field.name)
        if isinstance(field.dataType, T.StructType):
            paths |= envelope_paths(field.dataType, f"{above}{field.name}.")
    return paths


def _number(text: str) -> int:
    return 0


def _refused(constant: str):
    raise ValueError(f"{constant} is no JSON")


def fields_of(line: str | None) -> set[tuple[str, str]]:
    """Path and JSON type of every field of a line that is exactly one JSON object; other lines have none.

    Repeated keys all count.  A line nested deeper than Python's parser goes (some thousand levels) has none.
    """
    try:
        # Objects become tuples of pairs, so that repeated keys stay; numbers needn't be worked out.
        top = json.loads(line or "", object_pairs_hook=tuple, parse_int=_number, parse_float=_number, parse_constant=_refused)
    except (ValueError, RecursionError):
        return set()
    found, stack = set(), [("", top)] if isinstance(top, tuple) else []
    while stack:
        above, pairs = stack.pop()
        for key, value in pairs:
            path = above + key
            found.add((path, KINDS[type(value)]))
            if isinstance(value, tuple):
                stack.append((path + ".", value))
    return found


def schema_drift(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Unknown fields in landed lines: path, type, lines and objects that have them, and when the first of these landed."""
    known = envelope_paths()

    def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, str, str]] = Counter()
            for name, line in zip(*(column.to_pylist() for column in batch.columns)):
                counts.update((path, kind, name) for path, kind in fields_of(line) if path not in known)
            paths, kinds, names = zip(*counts) if counts else ((), (), ())
            # Half a surrogate pair can't be written as UTF-8.
            paths = [path.encode("utf-8", "replace").decode() for path in paths]
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(names, pa.string()), pa.array(counts.values(), pa.int64())],
                ["path", "json_type", "object_name", "lines"])

    found = lines.select("object_name", "line").mapInArrow(unknown, FOUND).groupBy("path", "json_type", "object_name").agg(
        F.sum("lines").alias("lines"))
    return found.join(objects.select("object_name", "landed_at"), "object_name", "left").groupBy("path", "json_type").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("objects"), F.min("landed_at").alias("first_landed_at"))

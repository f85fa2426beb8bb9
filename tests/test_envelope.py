"""Line validation against a plain-Python reading of the envelope rules."""

import json
import os
import re
from datetime import datetime

import duckdb
import pytest

from fleetlake.functions.envelope import FIELDS, judge_lines

TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)$")


def ts_ok(v):
    if v is None:
        return True
    if not isinstance(v, str) or not TS.match(v):
        return False
    try:
        datetime.fromisoformat(v.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def judge(line):
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    for k in ("event", "on", "organization_id"):
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return "bad_value"
    if not ts_ok(obj.get("at")):
        return "bad_value"
    data = obj.get("data")
    if data is not None:
        if not isinstance(data, dict):
            return "bad_value"
        if data.get("id") is not None and not isinstance(data["id"], str):
            return "bad_value"
        if not ts_ok(data.get("start")) or not ts_ok(data.get("finish")):
            return "bad_value"
        loc = data.get("location")
        if loc is not None:
            if not isinstance(loc, dict):
                return "bad_value"
            for k in ("lat", "lng"):
                v = loc.get(k)
                if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                    return "bad_value"
            if not ts_ok(loc.get("at")):
                return "bad_value"
    return "valid"


def spark_verdicts(spark, rows):
    df = spark.createDataFrame(rows, "object_name string, line_number int, line string")
    out = {}
    for r in judge_lines(df).collect():
        out[(r.object_name, r.line_number)] = "blank" if r.blank else (r.reason or "valid")
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd", "sf0.1"])
def test_landed_lines_match_python_rules(spark, data_dir, sample):
    path = os.path.join(data_dir, sample, "landing_lines.parquet")
    rows = duckdb.sql(f"SELECT object_name, line_number, line FROM '{path}'").fetchall()
    got = spark_verdicts(spark, rows)
    expected = {(o, n): judge(line) for o, n, line in rows}
    assert got == expected
    assert {"valid", "not_json", "bad_value"} <= set(expected.values())


# Hand-made lines, invented for this test, covering the shapes the rules name.
ODD_LINES = [
    '{"event":"update","on":"vehicle","at":"2026-03-01T10:00:00Z","data":{"id":"v","location":{"lat":1,"lng":2.5,"at":"2026-03-01T10:00:00.5+00:00"}},"organization_id":"o"}',
    '{"organization_id":"o","on":"vehicle","event":"update"}',
    '{"event":"update","data":null,"extra":{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":{"i":[1,[2,[3]]]}}}}}}}}}}',
    '{"event":"update"}{"event":"update"}',
    '{"event":"update"},{"event":"update"}',
    '{"event":"update","x":{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":{"i":{"j":1}}}}}}}}}}} {"k":2}',
    '[{"event":"update"},{"event":"update"}]',
    '"just text"',
    "null",
    "   \t ",
    "",
    '{"event":"update","at":"2026-02-30T10:00:00Z"}',
    '{"event":"update","at":"2026-03-01 10:00:00Z"}',
    '{"event":"update","at":"2026-03-01T10:00:00.1234567Z"}',
    '{"event":"update","data":{"location":{"lat":"5.0","lng":1}}}',
    '{"event":5}',
    '{"at":{"a":1}}',
    '{"at":["2026-03-01T10:00:00Z"]}',
    '{"at":20260301}',
    '{"data":{"start":true,"finish":null}}',
    '{"data":{"location":[1,2]}}',
    '{"event":"update","data":{"location":{"lat":true,"lng":1}}}',
    '{"event":"update","data":"v1"}',
    '{"event":"update","note":"a \\" quoted } brace ] inside"}',
    '{"event":"update"}\r',
    '{"event": "café ☃"}',
    '{oops',
    '{"event":"update"}]',
    '{"event":"update"},2]',
    '{"event":"update"},"x"]',
    '{"event":"update"}] ,0',
    '{"event":"update"} // note',
    '{"a":' * 60 + '1' + '}' * 60,
    '{"a":' * 60 + '1' + '}' * 60 + ' {"b":1}',
]


def test_hand_made_lines(spark):
    rows = [("o", i + 1, line) for i, line in enumerate(ODD_LINES)]
    got = spark_verdicts(spark, rows)
    assert got == {("o", i + 1): judge(line) for i, line in enumerate(ODD_LINES)}


def test_type_of_a_field_is_read_once(spark):
    """Conditions use the type several times; written out in them, it would be read as often."""
    df = spark.createDataFrame([("o", 1, "{}")], "object_name string, line_number int, line string")
    plan = judge_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"{path}, VariantType") for path in FIELDS] == [1] * len(FIELDS)
    assert judge_lines(df).columns == [*df.columns, "reason", "blank", "envelope"]


def py_ts(v):
    if v is None:
        return None
    return datetime.fromisoformat(v.replace("Z", "+00:00")).replace(tzinfo=None)


def py_row(obj):
    data = obj.get("data")
    if data is not None:
        loc = data.get("location")
        if loc is not None:
            loc = (None if loc.get("lat") is None else float(loc["lat"]),
                   None if loc.get("lng") is None else float(loc["lng"]), py_ts(loc.get("at")))
        data = (data.get("id"), py_ts(data.get("start")), py_ts(data.get("finish")), loc)
    return (obj.get("event"), obj.get("on"), py_ts(obj.get("at")), data, obj.get("organization_id"))


def _tuple(v):
    if hasattr(v, "asDict"):
        return tuple(_tuple(x) for x in v)
    return v


def test_parsed_values_match_python(spark, data_dir):
    from fleetlake.plans.ingest import parse_lines
    path = os.path.join(data_dir, "odd", "landing_lines.parquet")
    rows = duckdb.sql(f"SELECT object_name, line_number, line FROM '{path}'").fetchall()
    df = spark.createDataFrame(rows, "object_name string, line_number int, line string")
    got = {(r.object_name, r.line_number): tuple(_tuple(x) for x in list(r)[2:]) for r in parse_lines(df).collect()}
    expected = {(o, n): py_row(json.loads(line)) for o, n, line in rows if judge(line) == "valid"}
    assert got == expected

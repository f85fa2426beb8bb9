"""Unknown fields in landed lines; all lines are made up for the test."""

from datetime import datetime

from fleetlake.operators.drift import envelope_paths, fields_of, schema_drift


def test_fields_of_odd_lines():
    assert fields_of('{"a":1,"a":"x","a":1,"b":{"c":[{"d":1}],"c":null," C ":{}},"e.f":true}') == {
        ("a", "number"), ("a", "string"), ("b", "object"), ("b.c", "array"), ("b.c", "null"), ("b. C ", "object"), ("e.f", "boolean")}
    for line in (None, "", " ", "[1]", "1", "{}{}", "{} x", '{"a":NaN}', '{"a":1,}', "{'a':1}", '{"a":01}', "\ufeff{}", "[" * 10 ** 6):
        assert fields_of(line) == set()
    assert fields_of(' {"n":' + "9" * 5000 + ',"x":1e999}\r') == {("n", "number"), ("x", "number")}
    deep = 400
    assert len(fields_of('{"a":' * deep + "1" + "}" * deep)) == deep


def test_drift(spark):
    assert {"at", "data", "data.location.lat"} <= envelope_paths() and len(envelope_paths()) == 12
    lines = [("a", 1, '{"event":5,"data":{"id":"x","speed":1},"meta":{"v":"2"}}'), ("a", 2, '{"meta":{"v":2},"meta":{"v":3}}'),
             ("a", 3, "broken"), ("b", 1, '{"meta":null,"Event":"x","\\ud83d":1}'), ("gone", 1, '{"data":{"speed":2}}'), ("only", 1, '{"lost":[]}')]
    objects = [("a", datetime(2026, 3, 2)), ("b", datetime(2026, 3, 1)), ("c", datetime(2026, 1, 1))]
    got = schema_drift(spark.createDataFrame(objects, "object_name string, landed_at timestamp"),
                       spark.createDataFrame(lines, "object_name string, line_number int, line string"))
    assert {tuple(r) for r in got.collect()} == {
        ("data.speed", "number", 2, 2, datetime(2026, 3, 2)), ("meta", "object", 2, 1, datetime(2026, 3, 2)),
        ("meta.v", "string", 1, 1, datetime(2026, 3, 2)), ("meta.v", "number", 1, 1, datetime(2026, 3, 2)),
        ("meta", "null", 1, 1, datetime(2026, 3, 1)), ("Event", "string", 1, 1, datetime(2026, 3, 1)),
        ("?", "number", 1, 1, datetime(2026, 3, 1)), ("lost", "array", 1, 1, None)}

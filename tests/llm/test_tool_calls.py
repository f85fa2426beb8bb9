"""Tool calls, all made up for the test: links, order, faults and canonical JSON."""

import json

from fleetlake.llm.tool_calls import canonical, linked_calls

WEATHER = {"type": "object", "required": ["city"], "additionalProperties": False,
           "properties": {"city": {"type": "string", "minLength": 1}, "days": {"type": "integer", "minimum": 1, "maximum": 7}}}


def run(spark, calls, results):
    tools = spark.createDataFrame([("weather", json.dumps(WEATHER)), ("add", "{}"), (None, "{}")], "name string, parameters string")
    rows = linked_calls(spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
                        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"), tools).collect()
    return {(r.conv_id, r.call_id): (r.step, r.faults, r.message) for r in rows}


def test_links_order_and_faults(spark):
    use = lambda *ids: json.dumps({"of": [{"$result": i} for i in ids]})
    got = run(spark, [
        (1, 1, "a", "weather", '{"days": 2.0, "city": "Köln"}'), (1, 3, "b", "add", use("a")), (1, 3, "c", "add", use("a", "b", "zz")),
        (2, 1, "a", "weather", '{"days": 9, "town": "x"}'), (2, 1, "a", "weather", '{"days": 9, "town": "x"}'), (2, 2, "a", "add", "{}"),
        (3, 1, "x", "add", use("y")), (3, 1, "y", "add", use("x")), (3, 1, None, "add", None), (None, 1, "n", "fly", "{"), (4, 5, "q", "fly", "{}"),
    ], [(1, 2, "a", "sun"), (1, 4, "b", "3"), (1, 4, "c", None), (2, 2, "a", "r"), (2, 3, "a", "s"), (5, 1, "lost", "r"),
        (None, 2, "n", "r"), (4, 1, "q", "early"), (3, 9, None, "r")])
    assert got[1, "a"] == (0, [], '{"arguments":{"city":"Köln","days":2},"id":"a","name":"weather","result":"sun"}')
    assert [got[1, k][0] for k in "abc"] == [0, 1, 2]
    assert got[2, "a"][1] == ["$.city: missing", "$.days: out of bounds", "$.town: unknown", "repeated_call", "repeated_result"]
    assert got[3, "x"][:2] == (None, ["circular_use", "no_result"])
    assert got[3, None][:2] == (0, ["no_id", "no_result"])
    assert got[None, "n"][1] == ["arguments_not_json"]
    assert got[4, "q"][1] == ["result_before_call", "unknown_tool"]
    assert got[5, "lost"] == (None, ["no_call"], None)
    assert len(got) == 10


def test_canonical_json_is_stable():
    text = '{"b": [1.0, 2.5, {"z": null, "a": "é\\n"}], "a": true}'
    assert canonical(json.loads(text)) == '{"a":true,"b":[1,2.5,{"a":"é\\n","z":null}]}'
    assert canonical(json.loads(canonical(json.loads(text)))) == canonical(json.loads(text))


def test_no_calls(spark):
    assert run(spark, [], []) == {}


def test_odd_json_is_reported_and_never_stops_the_job(spark):
    schemas = {"weather": WEATHER, "broken": {"properties": {"x": {"pattern": "("}, "y": {"minimum": "low"}}}, "odd": {"properties": [1], "required": 5}}
    tools = spark.createDataFrame([(name, json.dumps(schema)) for name, schema in schemas.items()] + [("deep", "[" * 10 ** 5)], "name string, parameters string")
    cases = {
        "half": ("weather", r'{"city":"\ud83d"}', ["half_character"]), "key": ("weather", r'{"city":"a","\ud83d":1}', [r"$.\ud83d: unknown", "half_character"]),
        "whole": ("weather", r'{"city":"\ud83d\ude00"}', []), "escape": ("weather", r'{"city":"\\ud83d"}', []),
        "deep": ("weather", '{"city":' * 10 ** 5, ["arguments_too_deep"]), "nan": ("weather", '{"city":NaN}', ["arguments_not_json"]),
        "large": ("weather", '{"city":1e999}', ["number_out_of_range"]), "long": ("weather", '{"city":' + "9" * 5000 + "}", ["number_out_of_range"]),
        "pattern": ("broken", '{"x":"a"}', ["schema_invalid"]), "bound": ("broken", '{"y":1}', ["schema_invalid"]),
        "list": ("odd", '{"z":1}', ["schema_invalid"]), "schema": ("deep", "{}", ["schema_not_json"]), "text": ("weather", "x" * (1 << 21), ["arguments_not_json"]),
    }
    calls = [(1, 1, key, name, arguments, "x", "y") for key, (name, arguments, _) in cases.items()]
    answers = [(1, 2, key, None, "z") for key in cases]
    rows = linked_calls(spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, step string, calls string"),
                        spark.createDataFrame(answers, "conv_id long, turn int, call_id string, content string, parameters string"), tools).collect()
    assert {r.call_id: r.faults for r in rows} == {key: faults for key, (_, _, faults) in cases.items()}
    for row in rows:
        assert json.loads(row.message.encode(), parse_constant=lambda x: 1 / 0)["id"] == row.call_id

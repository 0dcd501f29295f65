import json

from orderlens.llm import tool_calls


def call(name, key, **arguments):
    return {"id": key, "name": name, "arguments": arguments}


def test_calls_are_linked_ordered_checked_and_canonical(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "hello"), (1, 1, "assistant", json.dumps({"tool_calls": [
            call("add", "b", y=2, x="${a}"), call("add", "a", x=1, y=2.5), call("add", "c", y="${b}", x="${a}", z=1)]})),
        (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "3.5"})),
        (1, 3, "tool", json.dumps({"tool_call_id": "a", "content": "again"})),
        (1, 4, "tool", json.dumps({"tool_call_id": "lost", "content": "?"})),
        (2, 0, "assistant", json.dumps({"tool_calls": [call("add", "a", x="${b}"), call("sub", "b", x="${a}")]})),
        (3, 0, "assistant", "{broken"), (3, 1, "assistant", None), (None, 1, None, "x"), (4, 0, "tool", "{}"),
    ]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    schemas = spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", True)],
                                    "name string, parameter string, type string, required boolean")
    linked = tool_calls.link_tool_calls(messages, schemas).collect()
    found = {(r.conv_id, r.call_id): r for r in linked if r.use == 1}
    assert [(r.call_id, r.errors) for r in linked if r.use > 1] == [("a", ["no call"])]
    assert set(found) == {(1, "a"), (1, "b"), (1, "c"), (1, "lost"), (2, "a"), (2, "b")}
    assert [found[1, k].level for k in "abc"] == [0, 1, 2] and found[2, "a"].level is None
    assert found[1, "a"].json == '{"arguments":{"x":1,"y":2.5},"id":"a","name":"add","result":"3.5"}'
    assert found[1, "a"].errors == [] and found[1, "a"].answered and not found[1, "b"].answered
    assert found[1, "b"].errors == ["x is string, not number"]
    assert found[1, "c"].errors == ["unknown z", "x is string, not number", "y is string, not number"] or \
        set(found[1, "c"].errors) == {"unknown z", "x is string, not number", "y is string, not number"}
    assert found[1, "lost"].errors == ["no call"]
    assert set(found[2, "a"].errors) == {"missing y", "x is string, not number", "circular"}
    assert set(found[2, "b"].errors) == {"unknown tool", "unknown x", "circular"}
    assert tool_calls.link_tool_calls(messages.limit(0), schemas).count() == 0


def test_calls_that_share_an_id_keep_their_own_results(spark):
    # Chat turns made up for this test.
    rows = [(1, 2 * i, "assistant", json.dumps({"tool_calls": [call("add", "a", x=i)]})) for i in range(3)]
    rows += [(1, 2 * i + 1, "tool", json.dumps({"tool_call_id": "a", "content": f"r{i}"})) for i in range(2)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    found = {r.use: json.loads(r.json) for r in tool_calls.link_tool_calls(messages, schemas).collect()}
    assert {k: (v["arguments"]["x"], v.get("result")) for k, v in found.items()} == {1: (0, "r0"), 2: (1, "r1"), 3: (2, None)}

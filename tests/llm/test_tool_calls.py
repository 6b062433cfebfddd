"""Linking of tool calls; all calls and outputs are made up for the test."""

import json

from cadastra.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, name string, arguments string, after string"
SCHEMAS = "name string, parameter string, type string, required boolean"


def test_links_orders_and_checks(spark):
    chain = [(2, f"n{i}", "search", '{"query":"q"}', f"n{i - 1}" if i else None) for i in range(9)]
    calls = spark.createDataFrame([
        (1, "a", "search", '{"query": "x", "limit": 3}', None),
        (1, "b", "search", '{"z": 1, "query": 1.50}', "a"), (1, "b", "search", '{"z": 1, "query": 1.50}', "a"),
        (1, "c", "other", "[1]", "d"), (1, "d", "search", None, "c"), (None, None, "search", "{}", "gone"), *chain], CALLS)
    results = spark.createDataFrame([(1, "a", "second"), (1, "a", "first"), (1, None, "lost"), (3, "a", "other chat")],
                                    "conv_id long, call_id string, output string")
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)], SCHEMAS)
    got = {r.call_id: r for r in link_tool_calls(calls, results, schemas).collect()}
    assert len(got) == 14
    assert got["a"].record == '{"arguments":{"limit":3,"query":"x"},"depth":0,"id":"a","name":"search","problems":[],"result":"first"}'
    assert got["b"].problems == ["query: not of type string", "z: unknown"] and got["b"].depth == 1
    assert json.loads(got["b"].record)["arguments"] == {"query": 1.5, "z": 1}
    assert got["c"].depth is None and got["d"].problems == ["arguments: not an object", "after: circular"]
    assert got[None].problems == ["query: missing"] and not got[None].has_result
    assert [got[f"n{i}"].depth for i in range(9)] == list(range(9))


def test_conversations_may_use_the_same_ids(spark):
    calls = spark.createDataFrame([(c, "a", "search", "{}", None) for c in (1, 2, 3)], CALLS)
    results = spark.createDataFrame([(1, "a", "one"), (2, "a", "two")], "conv_id long, call_id string, output string")
    got = {r.conv_id: json.loads(r.record).get("result") for r in link_tool_calls(calls, results, spark.createDataFrame([], SCHEMAS)).collect()}
    assert got == {1: "one", 2: "two", 3: None}


def test_empty_tables(spark):
    empty = link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], "conv_id long, call_id string, output string"),
                            spark.createDataFrame([], SCHEMAS))
    assert empty.count() == 0

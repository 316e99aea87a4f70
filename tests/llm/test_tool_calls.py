"""Tool calls linked to results.  The calls are made up for the tests."""

from carteira.llm.tool_calls import link_tool_calls

CALLS = [
    ("c", 1, "a", None, "search", '{"query": "x", "limit": 3}'), ("c", 2, "b", "a", "search", '{"limit": "3"}'),
    ("c", 3, "d", "b", "none", "{}"), ("c", 4, "e", "f", "search", "no json"), ("c", 5, "f", "e", "search", '{"query": "y"}'),
    ("c", 1, "a", None, "search", '{"query": "x", "limit": 3}'), (None, 1, "z", None, "search", "{}"),
]


def test_links_order_errors_and_canonical_json(spark):
    calls = spark.createDataFrame(CALLS, "conv_id string, turn int, call_id string, parent_id string, tool string, arguments string")
    results = spark.createDataFrame([("c", "a", "found"), ("c", "b", None), ("c", "q", "lost")], "conv_id string, call_id string, content string")
    tools = spark.createDataFrame(
        [("search", [("query", "string", True), ("limit", "integer", False)])],
        "tool string, parameters array<struct<name:string,type:string,required:boolean>>",
    )
    found = {r["call_id"]: r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: r["depth"] for k, r in found.items()} == {"a": 0, "b": 1, "d": 2, "e": None, "f": None, "q": None}
    assert found["a"]["errors"] == []
    assert found["a"]["call_json"] == '{"arguments":{"limit":3,"query":"x"},"call_id":"a","tool":"search"}'
    assert found["a"]["result_json"] == '{"call_id":"a","content":"found"}'
    assert found["b"]["errors"] == ["missing query", "mistyped limit"]
    assert found["d"]["errors"] == ["unknown tool", "no result"]
    assert found["e"]["errors"] == ["arguments are no object", "no result", "circle of calls"]
    assert found["q"]["errors"] == ["result without call"]

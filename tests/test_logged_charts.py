"""Series of logged charts whose specifications are made up for the test."""

import json

from tessera.operators.charts import logged_series


def chart(mark, encoding, values):
    return json.dumps({"vegaSpec": {"mark": mark, "encoding": encoding, "data": {"values": values}}})


def test_each_chart_follows_its_own_encoding(spark):
    name, amount = {"field": "a b", "type": "nominal"}, {"field": "n.1", "type": "quantitative"}
    values = [{"a b": "x", "n.1": 2, "k": True}, {"a b": "x", "n.1": 0.5, "k": 1}, {"a b": None, "n.1": "7"}, {"k": "u"}, 5, None]
    rows = {
        "bar": chart({"type": "bar"}, {"x": name, "y": amount}, values),
        "flat": chart("bar", {"x": amount, "y": {"field": "k"}, "color": {"field": "k"}}, values),
        "pie": chart({"type": "arc"}, {"theta": {"field": "n.1"}, "color": name}, values),
        "plain pie": chart("arc", {"theta": {"field": "n.1"}}, values),
        "no measure": chart("bar", {"x": name, "y": name}, values), "no records": chart("bar", {"x": name, "y": amount}, []),
        "no data": json.dumps({"vegaSpec": {"mark": "bar"}}), "text": '{"vegaSpec": "bar"}', "broken": '{"vegaSpec": {}} x', "none": None}
    log = spark.createDataFrame([(i, "generate_Vega_chart", p) for i, p in rows.items()] * 2 + [("other", "RUN_SQL", rows["bar"])],
                                "id string, api_type string, response_payload string")
    got = {tuple(r) for r in logged_series(log).collect()}
    assert got == {
        ("bar", "bar", "x", "x", 2.5, 2), ("bar", "bar", None, None, None, 2),
        ("flat", "bar", "true", "true", 2.0, 1), ("flat", "bar", "1", "1", 0.5, 1), ("flat", "bar", None, None, None, 1),
        ("flat", "bar", "u", "u", None, 1),
        ("pie", "arc", None, "x", 2.5, 2), ("pie", "arc", None, None, None, 2), ("plain pie", "arc", None, None, 2.5, 4)}

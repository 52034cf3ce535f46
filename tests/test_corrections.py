"""Results on small rows that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.scalars import strict_json
from tessera.functions.text import clean_sql_reply
from tessera.operators.generation import describe_columns
from tessera.operators.graph import connected_components
from tessera.operators.relational import latest_slice
from tessera.streaming.jobs import MetricStore, UsageStore, dashboard_batch, usage_batch

CASE = ("case_id long, gold_ordered boolean, gold_columns array<string>, gold_rows array<array<string>>, "
        "pred_columns array<string>, pred_rows array<array<string>>")


def test_connected_components_of_a_long_chain(spark):
    chain = [(i * 7919 % 301, (i + 1) * 7919 % 301) for i in range(300)] + [(1000, 1000), (None, 5), (2000, 2001)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 2000: 2000, 2001: 2000}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_json_must_end_with_the_value(spark):
    texts = ['{"k": 5}', '{"k": 5} junk', '{"k": 5}, 1', "[1, 2]", "1, 2", "", None, '{"k"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in rows.select("i", strict_json("t").isNotNull().alias("ok")).orderBy("i").collect()] == [
        True, False, False, True, False, False, False, False]
    assert rows.where("i < 2").select(clean_sql_reply(F.regexp_replace("t", "k.: 5", 'sql": "SELECT 1;')).alias("s")) \
        .collect()[0].s.startswith("{")
    reply = spark.createDataFrame([('{"sql": "SELECT 1;"}',), ('{"sql": "SELECT 1"} x',)], "t string")
    assert [r.s for r in reply.select(clean_sql_reply(F.col("t")).alias("s")).collect()] == [
        "SELECT 1", '{"sql": "SELECT 1"} x']


def test_each_column_is_described_once(spark):
    """The replies are made up: they name a column twice and invent another."""
    columns = spark.createDataFrame([(1, 1, "m", i, f"c{i}", i, "INT") for i in range(3)],
                                    "project_id long, model_id long, model_name string, column_id long, "
                                    "column_name string, ordinal int, data_type string")
    reply = '[{"name":"c0","description":"first"},{"name":"c0","description":"again"},{"name":"no","description":"x"}]'
    got = describe_columns(columns, lambda prompts: [reply for _ in prompts], 2).collect()
    assert [(r.column_id, r.description) for r in got] == [(0, "first")]


def test_latest_slice_bound_reaches_the_scan(spark, tmp_path):
    rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i)) for i in range(60)]
    spark.createDataFrame(rows, "i int, ts timestamp_ntz").write.parquet(str(tmp_path / "t"))
    got = latest_slice(spark.read.parquet(str(tmp_path / "t")), "ts", "5 minutes")
    assert sorted(r.i for r in got.collect()) == list(range(54, 60))
    assert "NestedLoop" not in got._jdf.queryExecution().toString()


def test_streams_pass_a_first_batch_without_times(spark, tmp_path):
    events = spark.createDataFrame([(1, None, 1, "view", 1.0, "{}")],
                                   "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    dashboard_batch(MetricStore(str(tmp_path / "m")))(events, 0)
    calls = spark.createDataFrame([("a", 1, None, "RUN_SQL", 200, 5)], "id string, project_id long, created_at timestamp_ntz, "
                                  "api_type string, status_code int, duration_ms long")
    usage_batch(UsageStore(str(tmp_path / "u")))(calls, 0)

"""Streams must end in the batch answer, across restarts and replayed batches.

Each test splits a real table into several files in a fresh folder, streams
them one file per batch, stops half way, resumes from the checkpoint, and
compares with the batch computation over the whole table.
"""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tessera.streaming import jobs
from tests.compare import assert_same, data_dir



def _write_part(table, i, step, folder):
    """Write slice ``i``; distinct modification times make batch ``i`` read file ``i``."""
    path = f"{folder}/part-{i:03d}.parquet"
    pq.write_table(table.slice(i * step, step), path)
    stamp = time.time() - 1000 + i
    os.utime(path, (stamp, stamp))


def _two_phase(spark, name, scale, start, store, parts=4):
    src = tempfile.mkdtemp(prefix="stream-src-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    table = pq.read_table(f"{data_dir(scale)}/{name}.parquet")
    schema = spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").schema
    step = -(-table.num_rows // parts)
    for i in range(parts // 2):
        _write_part(table, i, step, src)
    start(spark, jobs.stream_source(spark, src, schema, max_files=1), store, ckpt).awaitTermination()
    for i in range(parts // 2, parts):
        _write_part(table, i, step, src)
    start(spark, jobs.stream_source(spark, src, schema, max_files=1), store, ckpt).awaitTermination()
    return src, schema


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_api_usage_stream_equals_batch(spark, scale):
    store = jobs.UsageStore(tempfile.mkdtemp(prefix="usage-"))
    src, schema = _two_phase(spark, "api_history", scale, jobs.start_api_usage, store)
    from tessera.plans.log_queries import API_USAGE_DAILY_SQL
    assert_same(jobs.read_usage(spark, store), API_USAGE_DAILY_SQL, data_dir(scale))
    replay = spark.read.schema(schema).parquet(f"{src}/part-003.parquet")
    jobs.usage_batch(store)(replay, 3)
    assert_same(jobs.read_usage(spark, store), API_USAGE_DAILY_SQL, data_dir(scale))
    jobs.usage_batch(store)(replay, 4)
    assert_same(jobs.read_usage(spark, store), API_USAGE_DAILY_SQL, data_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_stream_equals_batch(spark, scale):
    store = jobs.MetricStore(tempfile.mkdtemp(prefix="metric-"))
    _two_phase(spark, "events", scale, jobs.start_dashboard, store)
    assert_same(jobs.read_metric(spark, store), jobs.HOURLY_EVENT_METRIC_SQL, data_dir(scale))
    log = spark.read.parquet(store.log)
    assert log.where("status = 'SUCCEEDED'").count() == log.count() >= 4


@pytest.mark.parametrize("kind", ["sql_pairs", "instructions"])
def test_knowledge_stream_equals_batch(spark, kind):
    scale = "odd"
    store = jobs.KnowledgeStore(tempfile.mkdtemp(prefix="kn-"), kind)
    src, schema = _two_phase(spark, kind, scale, jobs.start_knowledge, store)
    feed = spark.read.parquet(f"{data_dir(scale)}/{kind}.parquet")
    _, _, importer, documents = jobs.KINDS[kind]
    want = documents(importer(feed).accepted)
    got = jobs.read_documents(spark, store)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
    last = jobs._versions(spark, f"{store.root}/{kind}/state")[-1]
    jobs.knowledge_batch(store)(spark.read.schema(schema).parquet(f"{src}/part-003.parquet"), last)
    again = jobs.read_documents(spark, store)
    assert sorted(map(tuple, again.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)



def test_knowledge_batch_rewrites_only_touched_parts(spark, tmp_path):
    """One pair is replaced and one deleted (a made-up feed); the parts of all others keep their version."""
    def feed(*rows):
        return spark.createDataFrame([(p, i, f"question {i}", sql, op, at, at) for p, i, sql, op, at in rows],
                                     "project_id long, pair_id string, question string, sql string, op string, created_at long, updated_at long")

    store = jobs.KnowledgeStore(str(tmp_path), "sql_pairs", parts=8)
    handle = jobs.knowledge_batch(store)
    assert jobs.read_documents(spark, store) is None
    handle(feed(*[(1, f"p{n}", f"SELECT {n}", "upsert", 1) for n in range(40)]), 0)
    change = feed((1, " p3", "SELECT 'new'", "upsert", 2), (1, "p4", None, "delete", 2))
    for _ in range(2):
        handle(change, 1)
        owners = jobs._owners(spark, store)
        assert 1 <= sum(v == 1 for v in owners.values()) <= 2 and len(owners) == 8
        want = {f"p{n}": f"SELECT {n}" for n in range(40) if n != 4} | {"p3": "SELECT 'new'"}
        docs = jobs.read_documents(spark, store).collect()
        assert {d.item_id: d.sql for d in docs} == want and len(docs) == len(want)
    handle(change.limit(0), 2)
    assert jobs.read_documents(spark, store).count() == 39

"""Queries without SQL twins, checked against direct Python computations of
their definitions over the same tables."""

import collections
import math
import re

import pyarrow.parquet as pq
import pytest
from tessera.plans import log_queries as lq
from tests.compare import data_dir


def _rows(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def _calls(scale):
    return list({r["id"]: r for r in _rows(scale, "api_history")}.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_within_one_percent(spark, scale):
    groups = collections.defaultdict(list)
    for r in _calls(scale):
        if r["duration_ms"] is not None and r["created_at"] is not None:
            key = (r["api_type"].strip().upper(), r["created_at"].date().replace(day=1))
            groups[key].append(r["duration_ms"])
    got = {(r.api_type, r.month): r for r in lq.api_latency_quantiles(spark, data_dir(scale)).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].calls == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= math.ceil(0.01 * n), (key, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_threads_within_five_percent(spark, scale):
    threads, calls = collections.defaultdict(set), collections.defaultdict(set)
    for r in _rows(scale, "api_history"):
        tid = (r["thread_id"] or "").strip()
        if r["created_at"] is None or not tid:
            continue
        key = (r["project_id"], r["created_at"].date().replace(day=1))
        threads[key].add(tid)
        calls[key].add(r["id"])
    got = {(r.project_id, r.month): r for r in lq.active_threads_approx(spark, data_dir(scale)).collect()}
    assert got.keys() == threads.keys()
    for key in threads:
        exact = len(threads[key])
        assert abs(got[key].threads - exact) <= math.ceil(0.05 * exact)
        assert got[key].calls == len(calls[key])


def _ref(name):
    out = re.sub(r"""[!@#$%^&*()+{}\[\]'",. \-]""", "_", name)
    return out if re.match("[A-Za-z]", out) else "col_" + out

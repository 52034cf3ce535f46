"""Physical plans: relational queries stay in the JVM, never form Cartesian
products, and push filters and column pruning into the Parquet scan."""

import importlib
import inspect
import re

import pytest

from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _relational_plans():
    names = ["semantic_queries", "workload_queries", "chart_queries", "log_queries",
             "evaluation_queries"]
    out = []
    for name in names:
        mod = importlib.import_module(f"tessera.plans.{name}")
        for attr in dir(mod):
            if attr.isupper() or attr.startswith("_"):
                continue
            fn = getattr(mod, attr)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out.append(pytest.param(fn, id=f"{name}.{attr}"))
    return out


def test_period_filter_reaches_scan(spark):
    from tessera.plans.workload_queries import orders_in_last_months
    plan = _plan(orders_in_last_months(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in plan
    assert "ReadSchema: struct<o_orderstatus:string,o_totalprice:double,o_orderdate:timestamp_ntz>" in plan


def test_scans_read_only_needed_columns(spark):
    from tessera.plans.semantic_queries import top_nations_by_spend
    plan = _plan(top_nations_by_spend(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<o_custkey:bigint,o_totalprice:double>" in plan
    assert "c_name" not in plan and "o_orderdate" not in plan


def test_similarity_never_pairs_rows(spark):
    from tessera.plans.retrieval_queries import similarity_top_k
    plan = _plan(similarity_top_k(spark, data_dir("sf0.001")))
    assert "MapInPandas" in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_similarity_streams_single_vectors(spark):
    from tessera.plans.retrieval_queries import quantized_recall, retrieval_hit_rate, similarity_top_k
    for query in (similarity_top_k, retrieval_hit_rate, quantized_recall):
        assert "collect_list" not in _plan(query(spark, data_dir("sf0.001")))


def test_shortlist_never_meets_the_vectors_again(spark):
    from tessera.plans.retrieval_queries import quantized_top_k
    after_search = _plan(quantized_top_k(spark, data_dir("sf0.001"))).split("MapInPandas")[0]
    assert "Window" in after_search and "Join" not in after_search


def test_threads_are_not_sketched_per_call(spark):
    from tessera.plans.log_queries import active_threads_approx
    plan = _plan(active_threads_approx(spark, data_dir("sf0.001")))
    assert re.search(r"keys=\[[^]]*\bid#\d+L?\], functions=\[\]", plan)
    assert not re.search(r"keys=\[[^]]*\bid#\d+L?\], functions=\[\w", plan)

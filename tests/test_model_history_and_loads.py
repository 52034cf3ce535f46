"""Cohorts, join paths, deployment changes, catalogs of cases, chart limits and CSV loads on small rows."""

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.charts import first_values, fit_budget
from tessera.operators.cohorts import cohort_retention
from tessera.operators.deployments import deployment_changes
from tessera.operators.join_paths import join_paths
from tessera.sources.csv_files import load_csv, write_csv


def test_months_without_orders_have_rows(spark):
    rows = [(1, dt.datetime(2024, 11, 30), 5.0), (1, dt.datetime(2024, 11, 1), None), (1, dt.datetime(2025, 1, 31), 7.0),
            (2, dt.datetime(2024, 11, 2), None), (3, dt.datetime(2025, 1, 1), 1.0), (None, dt.datetime(2026, 1, 1), 1.0), (4, None, 1.0)]
    got = cohort_retention(spark.createDataFrame(rows, "c long, at timestamp_ntz, v double"), "c", "at", "v")
    november, january = dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    assert sorted(map(tuple, got.collect())) == [
        (november, 0, 2, 2, 1.0, 5.0), (november, 1, 2, 0, 0.0, None), (november, 2, 2, 1, 0.5, 7.0), (january, 0, 1, 1, 1.0, 1.0)]


def walk(links, start, lookup):
    """Shortest relationship lists from one model to all others, one step at a time."""
    best, edge = {start: []}, {start: []}
    while edge:
        found = {}
        for model, path in edge.items():
            for i, a, b, kind in links:
                for x, y, single in ((a, b, "MANY_TO_ONE"), (b, a, "ONE_TO_MANY")):
                    if x == model and y not in best and (not lookup or kind in (single, "ONE_TO_ONE")):
                        found[y] = min(found.get(y, [float("inf")]), path + [i])
        best |= found
        edge = found
    del best[start]
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_join_paths_are_shortest(spark, seed):
    rng = random.Random(seed)
    chain = [(n, f"m{n}", f"m{n + 1}", rng.choice(["MANY_TO_ONE", "ONE_TO_ONE"])) for n in range(11)]
    kinds = ["MANY_TO_ONE", "ONE_TO_MANY", "ONE_TO_ONE", "MANY_TO_MANY"]
    dense = [(100 + n, f"d{rng.randrange(9)}", f"d{rng.randrange(9)}", rng.choice(kinds)) for n in range(14)]
    links = chain + dense
    rng.shuffle(links)
    rows = [(1, *link) for link in links] + [(2, 500, "m0", "d0", "ONE_TO_ONE")]
    got = join_paths(spark.createDataFrame(rows, "project_id long, relationship_id long, from_model string, to_model string, join_type string"))
    want = {(2, "m0", "d0"): ([500], [500]), (2, "d0", "m0"): ([500], [500])}
    for start in {m for _, a, b, _ in links for m in (a, b)}:
        lookups = walk(links, start, True)
        want |= {(1, start, end): (path, lookups.get(end)) for end, path in walk(links, start, False).items()}
    assert {(r.project_id, r.from_model, r.to_model): (r.path, r.lookup_path) for r in got.collect()} == want
    assert got.count() == len(want)


def test_deployment_changes(spark):
    def manifest(**models):
        return json.dumps({"models": [{"name": m, "columns": [{"name": c, "type": t} for c, t in cols]} for m, cols in models.items()]})

    first = manifest(a=[("x", "INT"), ("y", "TEXT"), ("z", None)], b=[("k", "INT")])
    # Other order, other spelling of a type, a repeated name of which the first counts, and objects without a name.
    same = json.dumps({"models": [{"name": "b", "columns": [{"name": "k", "type": " int\t"}, {"type": "INT"}]}, {"columns": []}, {"name": "a", "columns": [
        {"name": "z"}, {"name": "y", "type": "text"}, {"name": "x", "type": "int"}, {"name": "x", "type": "DATE"}]}, {"name": "a"}]})
    changed = manifest(a=[("X", "INT"), ("y", "DATE"), ("z", "INT")], c=[("k", "INT")])
    logs = [(1, "SUCCESS", first), (2, "FAILED", changed), (3, "SUCCESS", same), (4, "SUCCESS", "[1]"), (5, "SUCCESS", "{"), (6, "SUCCESS", None),
            (7, "SUCCESS", changed), (8, "SUCCESS", changed), (9, "SUCCESS", "{}"), (10, "SUCCESS", '{"models": [{"name": "a"}]}')]
    rows = [(1, i, s, m, dt.datetime(2025, 1, i)) for i, s, m in logs] + [(2, 20, "SUCCESS", changed, dt.datetime(2025, 1, 4))]
    got = deployment_changes(spark.createDataFrame(rows, "project_id long, deploy_id long, status string, manifest string, created_at timestamp_ntz"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (1, 7, 3, "REMOVED_MODEL", "b", None, None, None), (1, 7, 3, "ADDED_MODEL", "c", None, None, None),
        (1, 7, 3, "ADDED_COLUMN", "a", "X", None, "INT"), (1, 7, 3, "REMOVED_COLUMN", "a", "x", "int", None),
        (1, 7, 3, "CHANGED_TYPE", "a", "y", "text", "DATE"), (1, 7, 3, "CHANGED_TYPE", "a", "z", None, "INT"),
        (1, 9, 8, "REMOVED_MODEL", "a", None, None, None), (1, 9, 8, "REMOVED_MODEL", "c", None, None, None),
        (1, 10, 9, "ADDED_MODEL", "a", None, None, None)], key=repr)


def test_csv_keeps_every_text(spark, tmp_path):
    parts = ["", " ", "\\", '"', ",", "\n", "\r", "é ", "x"]
    texts = ["".join(p) for n in range(4) for p in itertools.product(parts, repeat=n)] + [None, "null", "\\N"]
    rows = spark.createDataFrame([(i, t, dt.datetime(2025, 1, 1, 0, 0, 0, i)) for i, t in enumerate(texts)],
                                 "id long, record string, at timestamp_ntz")
    write_csv(rows, f"{tmp_path}/csv", rows_per_file=100)
    loaded, aside = load_csv(spark, f"{tmp_path}/csv", rows.schema, f"{tmp_path}/table")
    assert loaded.schema == rows.schema and aside.count() == 0
    assert sorted(loaded.collect()) == sorted(rows.collect())


def test_rows_that_do_not_fit_are_set_aside(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,name,day\n1,a,2025-01-31\n2,b\n3,c,2025-01-01,more\n"",,""\n1.5,e,\n6,f,2025-02-30\n9999999999,g,\n')
    schema = spark.createDataFrame([], "id int, name string, day date").schema
    loaded, aside = load_csv(spark, str(tmp_path / "in.csv"), schema, f"{tmp_path}/table")
    assert sorted(map(tuple, loaded.collect()), key=repr) == [(1, "a", dt.date(2025, 1, 31)), (None, None, None)]
    assert {(r.id, r.day, r.record) for r in aside.collect()} == {
        ("2", None, "2,b"), ("3", "2025-01-01", "3,c,2025-01-01,more"), ("1.5", None, None), ("6", "2025-02-30", None), ("9999999999", None, None)}


@pytest.mark.parametrize("by_text", [False, True])
def test_budget_keeps_the_longest_head(spark, by_text):
    """Any budget gives the head that adding up row by row gives, whatever the type of the key."""
    rng = random.Random(5)
    rows = [(f"{n:04d}" if by_text else n, rng.choice([1, 1, 5, 40])) for n in range(700)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), ["k", "size"])
    whole = sum(size for _, size in rows)
    for budget in (0, 60, whole // 2, whole - 1, whole):
        kept = len(rows)
        while kept > 0 and sum(size for _, size in rows[:kept]) + 7 > budget + 7:
            kept -= 50
        got = fit_budget(table, "k", budget + 7, tokens=F.col("size"), base_tokens=7).orderBy("k").collect()
        assert [r.k for r in got] == [k for k, _ in rows[:max(kept, 0)]]
        assert [r.row_no for r in got] == list(range(1, len(got) + 1))


def test_first_values_of_each_column(spark):
    rng = random.Random(6)
    rows = [(n, rng.choice(["a", "b", None]), rng.choice([None] * 30 + [1.5, 2.0, float("nan")]), None, "x" * (n % 40)) for n in range(400)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "k long, few string, `rare.one` double, none string, many string")
    want = set()
    for at, column in enumerate(table.columns):
        texts = [r[at] for r in rows if r[at] is not None]
        texts = ["NaN" if t != t else str(t) for t in texts]
        want |= {(column, n, t) for n, t in enumerate(list(dict.fromkeys(texts))[:5], 1)}
    got = first_values(table, "k").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)

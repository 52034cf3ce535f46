"""Edge cases worked out by hand from the operator rules, on small rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_sql_reply, reference_name
from tessera.operators import charts, relational, retrieval, semantic


def test_reference_name(spark):
    df = spark.createDataFrame([("1st col.x",), ("Name",), ("a-b c",), ("ü",), ("_x",)], "c string")
    got = [r[0] for r in df.select(reference_name(F.col("c"))).collect()]
    assert got == ["col_1st_col_x", "Name", "a_b_c", "col_ü", "col__x"]


def test_two_to_many_paths_do_not_inflate(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    items = spark.createDataFrame([(1, 10.0), (1, 20.0)], "pid long, v double")
    reviews = spark.createDataFrame([(1, 5), (1, 4), (1, 3), (None, 1)], "pid long, s int")
    out = semantic.calculated_aggregate(parent, "id", items, "pid", {"items": ("count", None),
                                                                     "total": ("sum", "v")})
    out = semantic.calculated_aggregate(out, "id", reviews, "pid", {"reviews": ("count", None)})
    got = {r.id: (r.items, r.total, r.reviews) for r in out.collect()}
    assert got == {1: (2, 30.0, 3), 2: (0, None, 0)}


def test_top_categories_rank_by_largest_row(spark):
    df = spark.createDataFrame([("A", 5.0), ("A", 5.0), ("B", 8.0), (None, None)], "k string, m double")
    assert [r.k for r in charts.top_categories(df, ["k"], "m", 1).collect()] == ["B"]


def test_fit_budget_steps_of_fifty(spark):
    df = spark.range(120).withColumnRenamed("id", "k")
    kept = charts.fit_budget(df, "k", budget=100, tokens=F.lit(1).cast("bigint"))
    assert kept.count() == 70
    assert charts.fit_budget(df, "k", budget=10, tokens=F.lit(1).cast("bigint")).count() == 0
    assert charts.fit_budget(df, "k", budget=500, tokens=F.lit(1).cast("bigint")).count() == 120


def test_similarity_scores_rescaled(spark):
    q = spark.createDataFrame([(1, 7, [1.0] + [0.0] * 63)], "question_id long, project_id long, "
                              "embedding array<float>")
    p = spark.createDataFrame([("a", 7, [1.0] + [0.0] * 63), ("b", 7, [0.0, 1.0] + [0.0] * 62),
                               ("c", 7, [-1.0] + [0.0] * 63), ("d", 8, [1.0] + [0.0] * 63),
                               ("e", 7, [0.0] * 64), ("f", 7, None)],
                              "point_id string, project_id long, embedding array<float>")
    got = [(r.point_id, r.score) for r in retrieval.similarity_top_k(q, p, 10).orderBy("rank").collect()]
    assert got == [("a", 1.0), ("b", 0.5), ("c", 0.0)]


def test_similarity_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    base = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(30)]
    points = [(f"p{i:03d}", i % 2, base[i % 30]) for i in range(200)]
    questions = [(i, i % 2, [rng.uniform(-1, 1) for _ in range(64)]) for i in range(40)]
    p = spark.createDataFrame(points, "point_id string, project_id long, embedding array<float>")
    q = spark.createDataFrame(questions, "question_id long, project_id long, embedding array<float>")
    got = retrieval.similarity_top_k(q, p, 5, block_rows=16).collect()
    import numpy as np

    def norm(v):
        a = np.asarray(np.float32(v), dtype=np.float64)
        return a / np.linalg.norm(a)
    for qid, proj, qv in questions:
        cands = sorted(((-round((float(norm(qv) @ norm(pv)) + 1) / 2, 12), pid)
                        for pid, pp, pv in points if pp == proj))[:5]
        mine = sorted((r.rank, r.point_id) for r in got if r.question_id == qid)
        assert [pid for _, pid in mine] == [pid for _, pid in cands]


def test_run_steps_bad_index(spark):
    steps = [("s1", "SELECT 1 AS x"), ("s2", "SELECT x + 1 AS y FROM s1")]
    assert semantic.run_steps(spark, steps, 2).collect()[0].y == 2
    for bad in (0, 3):
        with pytest.raises(IndexError):
            semantic.run_steps(spark, steps, bad)


def test_grouped_prefix_sum_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([1.0, 2.5, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o long, v double")
    got = relational.prefix_sum(df, "o", "v", "r", partitions=7, partition_by=["g"])
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("r", F.sum(F.coalesce("v", F.lit(0.0))).over(w))
    assert sorted(map(tuple, got.select("g", "o", "v", "r").collect()), key=lambda t: t[1]) == \
        sorted(map(tuple, want.select("g", "o", "v", "r").collect()), key=lambda t: t[1])


def test_running_total_shares_ties_and_nulls(spark):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(1, d1, None), (2, d2, 3.0), (3, d2, 4.0)],
                               "k long, d timestamp_ntz, v double")
    got = {r.k: r.running_total for r in relational.running_total(df, "d", "v").collect()}
    assert got == {1: None, 2: 7.0, 3: 7.0}


def test_clean_sql_reply(spark):
    # Replies below are made up for the test.
    replies = ['```sql\nSELECT 1;\n```', '{"sql": "SELECT a FROM t;"}', "  SELECT ';' ;  ", "",
               '{"other": 1}', "```\nSELECT 2\n```\n"]
    df = spark.createDataFrame([(r,) for r in replies], "r string")
    got = [r[0] for r in df.select(clean_sql_reply(F.col("r"))).collect()]
    assert got == ["SELECT 1", "SELECT a FROM t", "SELECT ';'", "", '{"other": 1}', "SELECT 2"]


def test_map_enum_and_spine(spark):
    df = spark.createDataFrame([("1-URGENT",), ("4-NOT SPECIFIED",), ("x",), (None,)], "p string")
    members = {"1-URGENT": "1", "4-NOT SPECIFIED": None}
    assert [r[0] for r in df.select(semantic.map_enum("p", members)).collect()] == \
        ["1", "4-NOT SPECIFIED", None, None]
    spine = semantic.date_spine(spark, dt.date(2024, 1, 30), dt.date(2024, 2, 2))
    assert spine.count() == 4
    assert semantic.date_spine(spark, dt.date(2024, 2, 2), dt.date(2024, 1, 1)).count() == 0


def test_block_size_does_not_change_a_search(spark):
    """Numeric ids, many equal vectors and projects without questions or points."""
    rng = random.Random(3)
    base = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(12)]
    p = spark.createDataFrame([(2 ** 60 + i, i % 3, base[i % 12]) for i in range(400)],
                              "point_id long, project_id long, embedding array<float>")
    q = spark.createDataFrame([(2 ** 60 + i, i % 2 * 5, [rng.uniform(-1, 1) for _ in range(64)]) for i in range(50)],
                              "question_id long, project_id int, embedding array<double>")
    for search in (retrieval.similarity_top_k, retrieval.quantized_top_k):
        small, large = (sorted(map(tuple, search(q, p, 5, block_rows=n).select("question_id", "rank", "point_id").collect()))
                        for n in (7, 10000))
        assert len(small) == 25 * 5 and small == large


def test_only_the_best_points_leave_a_block():
    """However many parts its points come in, a block returns k rows per question, from few points at a time."""
    import numpy as np
    import pandas as pd
    rng, sizes = np.random.default_rng(5), []
    rows = lambda names, is_point: pd.DataFrame({"project_id": 1, "block": 0, "is_point": is_point, "__grp": "", "key": names,
                                                 "vec": list(rng.normal(size=(len(names), 64)).astype(np.float32))})
    asked, points = rows([f"q{i}" for i in range(9)], False), rows([f"p{i:03d}" for i in range(500)], True)

    def distance(asked, met):
        sizes.append(len(met["vec"]))
        return retrieval._angle(asked, met)
    batches = iter([asked, points[:130], points[130:]])
    found = pd.concat(retrieval._search(distance, 4, 4, 100)(batches))
    unit = lambda x: (v := np.stack(x["vec"]).astype(float)) / np.linalg.norm(v, axis=1, keepdims=True)
    best = np.argsort(-unit(asked) @ unit(points).T, axis=1)[:, :4]
    assert list(zip(found["question_id"], found["point_id"], strict=True)) == \
        [(f"q{i}", f"p{j:03d}") for i, row in enumerate(best) for j in row]
    assert max(sizes) == 100


def test_recall_of_the_quantized_search(spark, tmp_path):
    """Hits are compared per question without dealing out both result lists again by question and point."""
    from tessera.plans.retrieval_queries import quantized_recall
    rng = random.Random(11)
    vector = lambda: [rng.uniform(-1, 1) for _ in range(64)]
    q = spark.createDataFrame([(i, i % 2, vector()) for i in range(20)], "question_id long, project_id long, embedding array<float>")
    p = spark.createDataFrame([(f"p{i}", i % 2, "sql_pairs", vector()) for i in range(300)],
                              "point_id string, project_id long, collection string, embedding array<float>")
    q.write.parquet(f"{tmp_path}/asked_questions.parquet")
    p.write.parquet(f"{tmp_path}/index_points.parquet")
    exact, approx = ({(r.question_id, r.point_id) for r in search(q, p, 10).collect()}
                     for search in (retrieval.similarity_top_k, retrieval.quantized_top_k))
    recall = quantized_recall(spark, str(tmp_path))
    for row in recall.collect():
        each = [sum(hit in approx for hit in exact if hit[0] == i) / 10 for i in range(20) if i % 2 == row.project_id]
        assert (round(row.mean_recall, 9), row.min_recall, row.questions) == (round(sum(each) / 10, 9), min(each), 10)
    plan = recall._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(question_id" in plan and not [
        line for line in plan.splitlines() if "hashpartitioning(question_id" in line and "point_id" in line.split("hashpartitioning(")[1].split(")")[0]]

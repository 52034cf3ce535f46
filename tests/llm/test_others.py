"""Vectors, URLs, conversations and the pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import chat_format, exact_search, language_id, queries, samples, url_filter
from tessera.session import stage_table

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("scale", [1, 10 ** 6])
def test_exact_top_k(spark, scale, monkeypatch):
    monkeypatch.setattr(exact_search, "POINT_BLOCK", 50)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(1)
    vectors = {i: (rng.integers(-3, 4, 6) * scale).tolist() for i in range(300)}
    vectors |= {i: [scale] * 6 for i in range(300, 400)}  # a large group of ties
    rows = spark.createDataFrame([*vectors.items(), (500, None)], "point_id long, vector array<long>")
    asked = rows.where("point_id % 40 = 0").withColumnRenamed("point_id", "query_id")
    got = {}
    for r in exact_search.exact_top_k(asked, rows, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: sorted(((p, sum(a * b for a, b in zip(vectors[q], v))) for p, v in vectors.items() if p != q),
                      key=lambda x: (-x[1], x[0]))[:7] for q in vectors if q % 40 == 0}
    assert got == want
    few = exact_search.exact_top_k(asked.where("query_id = 40"), rows.where("point_id in (40, 41, 42)"), 7)
    assert sorted(r.vec_id for r in few.collect()) == [41, 42]
    assert exact_search.exact_top_k(asked, rows.where("point_id < 0"), 7).count() == 0


def test_exact_search_over_many_partitions(spark, monkeypatch):
    """Blocks of queries and points meet although every shuffle partition stays apart."""
    monkeypatch.setattr(exact_search, "POINT_BLOCK", 10)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 4)
    points = spark.createDataFrame([(i, [i]) for i in range(100)], "point_id long, vector array<long>")
    asked = points.where("point_id % 10 = 1").withColumnRenamed("point_id", "query_id")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = {(r.query_id, r.rank, r.vec_id) for r in exact_search.exact_top_k(asked, points, 2).collect()}
    finally:
        spark.conf.set(merging, "true")
    assert got == {(q, rank, 100 - rank) for q in range(1, 100, 10) for rank in (1, 2)}


def test_repeated_rows_in_exact_search(spark):
    """A query given twice gets its best points once; a point given twice fills two ranks."""
    points = spark.createDataFrame([(1, [3]), (2, [2]), (2, [2]), (3, [1]), (4, [0])], "point_id long, vector array<long>")
    asked = spark.createDataFrame([(9, [5]), (9, [5]), (9, [7]), (1, [1])], "query_id long, vector array<long>")
    got = exact_search.exact_top_k(asked, points, 3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, 1), (9, 1, 1, 15), (9, 2, 2, 10), (9, 3, 2, 10)]


def test_quantized(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)],
                                 "v array<float>")
    assert [r.q for r in rows.select(exact_search.quantized(F.col("v")).alias("q")).collect()] == [
        [128, -1], None, None, None, None, []]


def test_url_rules(spark):
    cases = {
        "http://a.com": ("a.com", "", None), "http://a.com/": ("a.com", "/", "com/"),
        "https://M.Example.COM/en/1?x=://": ("m.example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
        "http://net/es/x#y": ("net", "/es/x", "net/es/"), "http://a.org?x=/": ("a.org", "", None),
        "http://planet/es/": ("planet", "/es/", None), "no url": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, label string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want
        assert got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.where("page_id = 8")).first().verdict == "allow"


def test_url_trees_learn_from_what_rules_decide(spark):
    """The URLs are invented: blocked ones are long and hold many digits."""
    rng = random.Random(1)
    urls = [f"http://{'allow' if i % 2 else 'block'}.net/" + ("home" if i % 2 else "9" * rng.randrange(20, 40)) for i in range(400)]
    urls += ["http://x.net/home", "http://y.net/" + "9" * 30]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "allow.net", "/"), ("block", "block.net", "/")]
    got = url_filter.judge_urls(pages, rules).where("rule is null").orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["allow", "block"]


def test_url_trees_judge_hosts_they_have_not_seen(spark):
    """The URLs are invented. Rules decide half of the hosts; bad ones have long numbers, and .net is known only as blocked."""
    rng, rows, rules = random.Random(2), [], []
    for host in range(60):
        bad, suffix = host % 3 == 0, rng.choice(["com", "org"]) if host % 3 else rng.choice(["com", "org", "net"])
        rows += [(bad, f"http://h{host}.{suffix}/" + (f"{rng.randrange(10 ** 15, 10 ** 16)}" if bad else "news/today")) for _ in range(8)]
        rules += [("block" if bad else "allow", f"h{host}.{suffix}", "/")] if host < 30 else []
    rows += [(False, f"http://good{i}.net/news/today") for i in range(20)]
    pages = spark.createDataFrame([(i, u) for i, (_, u) in enumerate(rows)], "page_id long, url string")
    got = url_filter.judge_urls(pages, rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == rows[r.page_id][0] for r in got)
    assert len(got) == 260 and right >= 0.95 * len(got)


def test_best_branches_of_reply_trees(spark):
    """The turns are made up. Tree 1 has three branches; in tree 2 a reply to nothing stands alone."""
    rows = [(1, 1, None, 0.0, "user", "q"), (1, 2, 1, 1.0, "assistant", "<|im_end|>\n&lt; [INST]"), (1, 3, 1, 3.0, "assistant", "b"),
            (1, 4, 2, 5.0, "user", None), (1, 5, 3, 1.0, "user", "d"), (1, 6, 3, 1.0, None, "e"), (2, 7, 99, None, "user", "f")]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, score double, role string, text string")
    chats = chat_format.format_conversations(messages, branches=2)
    got = {(r.tree, r.leaf): (r.turns, r.loss) for r in chats.select("tree", "leaf", chat_format.read_turns(
        F.col("formatted")).alias("turns"), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert got == {
        (1, 4): ([("user", "q"), ("assistant", "<|im_end|>\n&lt; [INST]"), ("user", "")], "<|im_end|>\n&lt; [INST]"),
        (1, 5): ([("user", "q"), ("assistant", "b"), ("user", "d")], "b"),
        (2, 7): ([("user", "f")], "")}


def test_long_conversation(spark):
    turns = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", str(i)) for i in range(700)] + [(2, None, None, None)] * 2,
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in queries.formatted_conversations(turns).collect()}
    assert got[1].n_turns == 700 and got[1].loss_chars == sum(len(str(i)) for i in range(0, 700, 2))
    assert got[2].n_turns == 2 and got[2].loss_chars == 0
    assert queries.formatted_conversations(turns.where("conv_id = 3")).count() == 0


def test_conversation_without_id(spark):
    """The turns are made up."""
    turns = spark.createDataFrame([(None, 0, "user", "q"), (None, 1, "assistant", "abc"), (0, 0, "user", "r")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in queries.formatted_conversations(turns).collect()}
    assert got == {None: (2, 3), 0: (1, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, folder):
    root = os.path.join(DATA, folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, seen, root)
        assert after.columns == docs.columns, name
        assert 0.5 * seen.count() < after.count() <= seen.count(), name
        seen = stage_table(after, "stage")
    packed = corpus_pipeline.STAGES[-1][1](spark, seen, root)
    assert packed.select("doc_id").distinct().count() == seen.select("doc_id").distinct().count()


def test_pipeline_drops_other_languages(spark):
    """The added text is Polish, which the documents do not hold."""
    root = os.path.join(DATA, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-5, "Rząd ogłosił wczoraj nową ustawę, która dotyczy wszystkich obywateli kraju.", None)],
                                  docs.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionByName(added), root)
    assert kept.where("doc_id = -5").isEmpty()
    assert kept.count() >= 0.998 * docs.count()


def test_pipeline_filters_rows_not_ids(spark):
    """Rows with repeated and missing ids, around documents of the corpus; the added texts are made up."""
    root = os.path.join(DATA, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").where("lang is not null")
    good = docs.where("length(text) between 500 and 2000").orderBy("doc_id").first()
    foreign = "Rząd ogłosił wczoraj nową ustawę, która dotyczy wszystkich obywateli kraju."
    added = spark.createDataFrame([(-7, foreign, None), (-7, good.text, good.lang), (None, foreign, None)], docs.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionByName(added), root)
    assert [r.text for r in kept.where("doc_id = -7 or doc_id is null").collect()] == [good.text]
    copies = [(5, "a b c"), (5, "a b c"), (None, "a b c"), (3, "A B C"), (3, "d e f"), (None, "g h"), (None, "g h"), (4, ""), (4, "")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(copies, "doc_id long, text string"), root)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "g h"), (3, "A B C"), (3, "d e f"), (4, ""), (4, "")]


def test_pipeline_keeps_columns_it_uses_itself(spark):
    """The credential is made up."""
    docs = spark.createDataFrame([(1, "password=abcdefgh1", "r", "s", "t"), (2, None, "r", "s", "t")],
                                 "doc_id long, text string, row string, spans string, secrets string")
    root = os.path.join(DATA, "sf0.001")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.blank_secrets):
        got = stage(spark, docs, root)
        assert got.columns == docs.columns
        assert {tuple(r)[2:] for r in got.collect()} == {("r", "s", "t")} and got.count() == 2
    assert {r.text for r in corpus_pipeline.blank_secrets(spark, docs, root).collect()} == {"[SECRET]", None}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("doc_id = 9").withColumn("lang", F.lit("en")), root).count() == 0


def test_samples_of_very_large_tables():
    """A share of one in 10^11 keeps its meaning."""
    assert samples._bound(1e-11) + 2 ** 63 == int(1e-11 * 2 ** 64) > 10 ** 8
    assert samples._bound(1.0) == 2 ** 63 - 1


def test_codewords_of_many_languages():
    """Any two languages stay so far apart that two wrong signs do no harm."""
    for languages in (1, 4, 100, 176):
        code = language_id.codewords(languages)
        apart = (code.shape[1] - code @ code.T) // 2
        assert (apart[~np.eye(languages, dtype=bool)] >= 5).all()

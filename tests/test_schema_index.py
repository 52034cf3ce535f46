"""Typed schema documents, the contexts rendered from them, and index versions."""

import json

from pyspark.sql import functions as F

from tessera.functions.text import split_outside_brackets
from tessera.operators import retrieval, schema_index
from tessera.sources.index_versions import publish_index, read_index
from tests.compare import data_dir


def test_split_outside_brackets(spark):
    cases = {"a INT, b DECIMAL(10, 2), c": ["a INT", " b DECIMAL(10, 2)", " c"], "": [""], "x": ["x"],
             "s STRUCT<a: INT, b: DECIMAL(1,2)>,t MAP<A,B>": ["s STRUCT<a: INT, b: DECIMAL(1,2)>", "t MAP<A,B>"], "a (b, c": ["a (b, c"]}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", split_outside_brackets(F.col("c")).alias("parts"))
    assert {r.c: r.parts for r in rows.collect()} == cases


def catalog(spark):
    columns = spark.createDataFrame(
        [(1, 10, "orders", 1, "order_id", 1, "BIGINT", True, False, None, None, None, None),
         (1, 10, "orders", 2, "price", 2, "DECIMAL(10, 2)", False, False, False, "net, in euro", "Price,\nwithout tax", None),
         (1, 10, "orders", 3, "line_count", 3, "BIGINT", False, True, False, "", None, "COUNT(lines.id)"),
         (1, 10, "orders", 4, "secret_note", 4, "VARCHAR", False, False, True, None, None, None),
         (1, 11, "lines", 5, "order_ref", 1, "BIGINT", False, False, False, None, None, None)],
        "project_id long, model_id long, model_name string, column_id long, column_name string, ordinal int, data_type string, "
        "is_pk boolean, is_calculated boolean, is_hidden boolean, alias string, description string, expression string")
    links = spark.createDataFrame([(1, 7, "lines", "order_ref", "orders", "order_id", "MANY_TO_ONE")],
                                  "project_id long, relationship_id long, from_model string, from_column string, to_model string, "
                                  "to_column string, join_type string")
    views = spark.createDataFrame([(3, 1, "What, exactly?", "SELECT 1, 2"), (4, 1, "none", None)],
                                  "view_id long, project_id long, content string, sql string")
    return columns, links, views


def test_contexts_from_typed_documents(spark):
    """Types, descriptions and expressions come through whole; a question's words choose the columns."""
    docs = schema_index.entry_documents(schema_index.schema_entries(*catalog(spark), batch=2)) \
        .withColumn("point_id", F.concat_ws("-", "item_id", "meta"))
    assert docs.count() == 2 + 2 + 1 + 1
    view = json.loads(docs.where("item_id = '3'").first().content)
    assert view == {"type": "VIEW", "name": "3", "statement": "SELECT 1, 2"}
    tables = schema_index.table_definitions(docs)
    questions = spark.createDataFrame([(1, 1, "What was the PRICE?"), (2, 1, "How many?"), (3, 2, "price")], "question_id long, project_id long, text string")
    hits = spark.createDataFrame([(q, t, r) for q in (1, 2, 3) for t, r in (("orders", 2), ("lines", 1), ("gone", 3))],
                                 "question_id long, table_name string, rank int")
    got = {r.question_id: r for r in schema_index.render_context(questions, hits, tables, budget_tokens=80).collect()}
    lines = "CREATE TABLE lines (\n  order_ref BIGINT,\n  FOREIGN KEY (order_ref) REFERENCES orders(order_id)\n);\n\n"
    price = "  order_id BIGINT PRIMARY KEY,\n  -- net, in euro; Price, without tax\n  price DECIMAL(10, 2),\n"
    key = "  FOREIGN KEY (order_id) REFERENCES lines(order_ref)\n);"
    assert got[1].context == lines + "CREATE TABLE orders (\n" + price + key
    assert got[2].context == lines + "CREATE TABLE orders (\n" + price + "  -- calculated as COUNT(lines.id)\n  line_count BIGINT,\n" + key
    assert [(got[q].has_calculated_field, got[q].has_metric, got[q].over_budget) for q in (1, 2)] == [(False, False, False), (True, False, True)]
    assert set(got) == {1, 2}


def test_definitions_from_text_documents(spark):
    points = spark.createDataFrame(
        [("b", '{"type": "TABLE_COLUMNS", "columns": "id INT PRIMARY KEY, v DECIMAL(10, 2), v DECIMAL(10, 2)"}', '{"name": "t"}'),
         ("a", '{"type": "METRIC", "name": "t"}', '{"name": "t"}'), ("c", '{"type": "TABLE_COLUMNS", "columns": "x INT"}', '{"name": "headless"}')],
        "point_id string, content string, meta string").withColumns({"project_id": F.lit(1), "collection": F.lit("db_schema")})
    row, = schema_index.table_definitions(points).collect()
    assert row.is_metric and [(e.name, e.data_type, e.is_primary_key) for e in row.entries] == [("id", "INT", True), ("v", "DECIMAL(10, 2)", False)]


def test_new_index_version_can_be_searched(spark, tmp_path):
    folder = str(tmp_path)
    points = spark.read.parquet(f"{data_dir('sf0.01')}/index_points.parquet")
    publish_index(points, folder)
    old, text = read_index(spark, folder), "orders of the last month"
    added = spark.createDataFrame([("new", 1, "sql_pairs", text)], "point_id string, project_id long, collection string, content string")
    publish_index(points.unionByName(retrieval.embed(added, "content", retrieval.hashing_embedder()), allowMissingColumns=True), folder)
    asked = retrieval.embed(spark.createDataFrame([(1, 1, text)], "question_id long, project_id long, text string"), "text", retrieval.hashing_embedder())
    new = read_index(spark, folder)
    assert old.count() == points.count() == new.count() - 1
    best = retrieval.similarity_top_k(asked, new.where("collection = 'sql_pairs'"), 1).first()
    assert best.point_id == "new" and best.score > 0.999

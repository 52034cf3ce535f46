"""Sinks as queries: materialized models, JSON records and table copies."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.semantic_queries import _customer_spend
from tessera.session import checkpoint_root, work_path
from tessera.sources.csv_files import load_csv, write_csv
from tessera.sources.sinks import copy_table, materialize, write_json_lines
from tessera.sources.tables import read_table


def materialized_path(spark: SparkSession, root: str, name: str) -> str:
    """A stable store location for one model over one table folder."""
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tessera/materialized/{name}-{digest}"


def materialize_customer_spend(spark: SparkSession, root: str, refresh: bool = False):
    """The customer spend model kept on storage; reused until ``refresh``."""
    model = _customer_spend(spark, root).select("c_custkey", "order_count", "spend")
    return materialize(model, materialized_path(spark, root, "customer_spend"), refresh)


def materialize_model(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the materialized customer spend model (computed on the first run)."""
    return materialize_customer_spend(spark, root).df


MATERIALIZE_MODEL_SQL = """
SELECT c.c_custkey, (SELECT count(*) FROM orders o WHERE o.o_custkey = c.c_custkey) AS order_count,
       (SELECT sum(o_totalprice) FROM orders o WHERE o.o_custkey = c.c_custkey) AS spend
FROM customer c
"""


def result_records(spark: SparkSession, root: str) -> DataFrame:
    """Orders as JSON records keyed by column name (nulls kept), also written as JSON lines."""
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey", "o_orderstatus",
                                                "o_totalprice", "o_orderdate", "o_orderpriority"])
    records = orders.select("o_orderkey", F.to_json(F.struct(*[F.col(c) for c in orders.columns]),
                                                     {"ignoreNullFields": "false"}).alias("record"))
    write_json_lines(orders, work_path(spark, "records"))
    return records


def copy_source_table(spark: SparkSession, root: str) -> DataFrame:
    """Copy the line items into the lake, in folders by return flag, and read the copy back."""
    target = work_path(spark, "lake_copy")
    lines = read_table(spark, root, "lineitem")
    copy_table(lines, target, partition_by=["l_returnflag"])
    return spark.read.parquet(target).select(*lines.columns)


COPY_SOURCE_TABLE_SQL = "SELECT * FROM lineitem"


def load_csv_source(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the answers of all threads as CSV files, then load them as a typed table.

    The declared types are those of the delivered columns; rows that do not fit them are
    set aside beside the loaded ones.
    """
    folder = work_path(spark, "csv_source")
    answers = read_table(spark, root, "thread_responses", [
        "response_id", "thread_id", "project_id", "question", "sql", "status", "view_id", "created_at"])
    write_csv(answers, f"{folder}/delivery")
    loaded, _ = load_csv(spark, f"{folder}/delivery", answers.schema, f"{folder}/table")
    return loaded


LOAD_CSV_SOURCE_SQL = """
SELECT response_id, thread_id, project_id, question, sql, status, view_id, created_at FROM thread_responses
"""

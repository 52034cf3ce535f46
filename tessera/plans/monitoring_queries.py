"""Monitoring and regular reports: source drift over time, freshness of kept results,
unanswered questions, and business activity by month and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import add_interval, truncate
from tessera.operators import monitoring
from tessera.plans.knowledge_queries import _CURRENT_PAIRS
from tessera.sources import knowledge as kn
from tessera.sources.tables import read_table


def drift_history(spark: SparkSession, root: str) -> DataFrame:
    """Per project and check of its source: tables and columns deleted and types changed."""
    return monitoring.drift_history(read_table(spark, root, "source_snapshots"))


DRIFT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT project_id, captured_at, table_schema, table_name, column_name,
             lower(trim(data_type)) AS type FROM source_snapshots),
c AS (SELECT project_id, captured_at, lag(captured_at) OVER (PARTITION BY project_id ORDER BY captured_at) AS past
      FROM (SELECT DISTINCT project_id, captured_at FROM s)),
p AS (SELECT DISTINCT c.captured_at AS checked, s.* FROM c JOIN s ON s.project_id = c.project_id AND s.captured_at = c.past),
k AS (SELECT DISTINCT p.project_id, p.checked, p.table_schema, p.table_name, p.column_name,
        EXISTS (SELECT 1 FROM s WHERE s.project_id = p.project_id AND s.captured_at = p.checked
          AND s.table_schema = p.table_schema AND s.table_name = p.table_name) AS has_table,
        EXISTS (SELECT 1 FROM s WHERE s.project_id = p.project_id AND s.captured_at = p.checked
          AND s.table_schema = p.table_schema AND s.table_name = p.table_name
          AND s.column_name = p.column_name) AS has_column,
        EXISTS (SELECT 1 FROM s JOIN p q ON q.type = s.type WHERE s.project_id = p.project_id
          AND s.captured_at = p.checked AND s.table_schema = p.table_schema AND s.table_name = p.table_name
          AND s.column_name = p.column_name AND q.project_id = p.project_id AND q.checked = p.checked
          AND q.table_schema = p.table_schema AND q.table_name = p.table_name
          AND q.column_name = p.column_name) AS same_type
      FROM p)
SELECT c.project_id, c.captured_at,
  count(DISTINCT (k.table_schema, k.table_name)) FILTER (WHERE NOT has_table) AS deleted_tables,
  count(*) FILTER (WHERE has_table AND NOT has_column) AS deleted_columns,
  count(*) FILTER (WHERE has_column AND NOT same_type) AS changed_types
FROM c LEFT JOIN k ON k.project_id = c.project_id AND k.checked = c.captured_at GROUP BY 1, 2
"""


def metric_cache_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per materialized model or dashboard metric: last refresh, rows, and whether inputs changed since."""
    return monitoring.cache_freshness(read_table(spark, root, "cache_refreshes"),
                                      read_table(spark, root, "table_loads"))


METRIC_CACHE_FRESHNESS_SQL = """
WITH i AS (SELECT DISTINCT project_id, item_kind, item_id FROM cache_refreshes),
l AS (SELECT * FROM cache_refreshes WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY project_id, item_kind, item_id
                                 ORDER BY started_at DESC, refresh_id DESC) = 1)
SELECT i.project_id, i.item_kind, i.item_id, l.started_at AS last_refresh, l.row_count,
  CASE WHEN l.refresh_id IS NOT NULL THEN EXISTS (
    SELECT 1 FROM table_loads t WHERE t.project_id = l.project_id AND list_contains(l.inputs, t.table_name)
      AND t.rows_changed > 0 AND t.loaded_at > l.started_at) END AS inputs_changed
FROM i LEFT JOIN l ON l.project_id = i.project_id AND l.item_kind = i.item_kind AND l.item_id = i.item_id
"""


def knowledge_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Questions that never led to SQL and that no saved pair covers, for curators to add."""
    asked = read_table(spark, root, "asked_questions", ["question_id", "project_id", "asked_at", "text"])
    pairs = kn.import_sql_pairs(read_table(spark, root, "sql_pairs")).accepted
    return monitoring.knowledge_gaps(asked, read_table(spark, root, "sql_attempts"), pairs)


KNOWLEDGE_GAPS_SQL = _CURRENT_PAIRS + """,
t AS (SELECT DISTINCT ON (question_id, attempt) * FROM sql_attempts WHERE attempt BETWEEN 0 AND 3),
w AS (SELECT *, coalesce(bool_or(coalesce(valid, false) OR coalesce(error_type = 'TIME_OUT', false)) OVER (
        PARTITION BY question_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS over
      FROM t),
o AS (SELECT question_id, coalesce(valid, false) AS ok, error_type FROM w WHERE NOT over
      QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY attempt DESC) = 1),
q AS (SELECT a.project_id, a.question_id, a.asked_at, coalesce(o.ok, false) AS ok,
        CASE WHEN NOT o.ok THEN o.error_type END AS error_type,
        regexp_replace(regexp_replace(a.text, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '[\\s\\p{Z}]+', ' ', 'g') AS question
      FROM asked_questions a LEFT JOIN o USING (question_id))
SELECT project_id, question, count(*) AS askings, max(asked_at) AS last_asked,
  first(error_type ORDER BY asked_at DESC, question_id DESC) AS error_type
FROM q WHERE (project_id, question) NOT IN (
  SELECT (project_id, regexp_replace(question, '[\\s\\p{Z}]+', ' ', 'g')) FROM a)
GROUP BY project_id, question HAVING NOT bool_or(ok)
"""


def monthly_report_by_nation(spark: SparkSession, root: str) -> DataFrame:
    """Per month and nation: active customers and their spending, active suppliers, and all of both.

    Orders and line items are reduced to one row per party and month before any join,
    so neither side multiplies the other.
    """
    nation = read_table(spark, root, "nation", ["n_nationkey", "n_name"]).distinct()

    def of_nation(table: str, prefix: str, key: str) -> DataFrame:
        return read_table(spark, root, table, [key, f"{prefix}_nationkey"]) \
            .join(nation, F.col(f"{prefix}_nationkey") == F.col("n_nationkey")) \
            .select(F.col(key).alias("party"), F.col("n_name").alias("nation"))

    def month(day: str):
        return F.trunc(F.to_date(day), "month").alias("month")

    customers, suppliers = of_nation("customer", "c", "c_custkey"), of_nation("supplier", "s", "s_suppkey")
    bought = read_table(spark, root, "orders", ["o_custkey", "o_orderdate", "o_totalprice"]) \
        .where("o_orderdate is not null").groupBy(F.col("o_custkey").alias("party"), month("o_orderdate")) \
        .agg(F.sum("o_totalprice").alias("value")) \
        .join(customers, "party").groupBy("month", "nation") \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("value").alias("order_value"))
    shipped = read_table(spark, root, "lineitem", ["l_suppkey", "l_shipdate"]) \
        .select(F.col("l_suppkey").alias("party"), month("l_shipdate")).distinct() \
        .join(suppliers, "party").groupBy("month", "nation").agg(F.count(F.lit(1)).alias("active_suppliers"))
    return bought.join(shipped, ["month", "nation"], "left") \
        .join(customers.groupBy("nation").agg(F.count(F.lit(1)).alias("total_customers")), "nation", "left") \
        .join(suppliers.groupBy("nation").agg(F.count(F.lit(1)).alias("total_suppliers")), "nation", "left") \
        .select("month", "nation", "active_customers", "order_value",
                (F.col("order_value") / F.col("active_customers")).alias("value_per_customer"),
                *[F.coalesce(c, F.lit(0)).alias(c)
                  for c in ("active_suppliers", "total_customers", "total_suppliers")])


MONTHLY_REPORT_BY_NATION_SQL = """
WITH o AS (SELECT date_trunc('month', o_orderdate)::DATE AS month, n_name AS nation,
             count(DISTINCT c_custkey) AS active_customers, sum(o_totalprice) AS order_value
           FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON n_nationkey = c_nationkey
           WHERE o_orderdate IS NOT NULL GROUP BY 1, 2),
l AS (SELECT date_trunc('month', l_shipdate)::DATE AS month, n_name AS nation, count(DISTINCT s_suppkey) AS n
      FROM lineitem JOIN supplier ON s_suppkey = l_suppkey JOIN nation ON n_nationkey = s_nationkey GROUP BY 1, 2)
SELECT o.month, o.nation, active_customers, order_value, order_value / active_customers AS value_per_customer,
  coalesce(l.n, 0) AS active_suppliers,
  (SELECT count(*) FROM customer JOIN nation ON n_nationkey = c_nationkey WHERE n_name = o.nation) AS total_customers,
  (SELECT count(*) FROM supplier JOIN nation ON n_nationkey = s_nationkey WHERE n_name = o.nation) AS total_suppliers
FROM o LEFT JOIN l ON l.month = o.month AND l.nation = o.nation
"""


def hourly_usage_last_week(spark: SparkSession, root: str) -> DataFrame:
    """Average active users and value per user for each hour of the day, at UTC+8, over
    the last whole week (Sunday to Saturday) before the week of the newest event.

    The week's bounds are subqueries over the times alone and are compared with the
    stored time, so the scan can skip what lies outside.
    """
    events = read_table(spark, root, "events", ["ts", "user_id", "value"])
    this_week = truncate(add_interval(F.max("ts"), "HOUR", 8), "WEEK", "SUNDAY")

    def bound(days: int):
        return events.agg(add_interval(add_interval(this_week, "DAY", -days), "HOUR", -8)).scalar()

    local = add_interval("ts", "HOUR", 8)
    users = events.where((F.col("ts") >= bound(7)) & (F.col("ts") < bound(0)) & F.col("user_id").isNotNull()) \
        .groupBy(F.hour(local).alias("hour_of_day"), F.to_date(local).alias("day"), "user_id") \
        .agg(F.sum("value").alias("value"))
    hours = users.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("user_hours"), F.sum("value").alias("value"))
    return spark.range(24).select(F.col("id").cast("int").alias("hour_of_day")).join(hours, "hour_of_day", "left") \
        .select("hour_of_day", (F.coalesce("user_hours", F.lit(0)) / 7).alias("average_user_counts"),
                (F.col("value") / F.col("user_hours")).alias("average_value_per_user"))


HOURLY_USAGE_LAST_WEEK_SQL = """
WITH e AS (SELECT ts + INTERVAL 8 HOUR AS t, user_id, value FROM events),
w AS (SELECT max(t)::DATE - dayofweek(max(t))::INTEGER AS sunday FROM e),
d AS (SELECT hour(t) AS h, count(DISTINCT user_id) AS users, sum(value) AS value
      FROM e, w WHERE t >= sunday - 7 AND t < sunday AND user_id IS NOT NULL GROUP BY hour(t), t::DATE)
SELECT r.range::INTEGER AS hour_of_day, coalesce(sum(users), 0) / 7 AS average_user_counts,
  sum(value) / sum(users) AS average_value_per_user
FROM range(24) r LEFT JOIN d ON d.h = r.range GROUP BY 1
"""

"""Chart-data queries over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import charts
from tessera.session import work_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table


def order_value_by_year_and_priority(spark: SparkSession, root: str) -> DataFrame:
    """Stacked bar data: order value by order year (x) and priority (colour)."""
    orders = read_table(spark, root, "orders", ["o_orderdate", "o_orderpriority", "o_totalprice"])
    return charts.chart_series(orders, {"x": F.year("o_orderdate"), "color": "o_orderpriority"},
                               "o_totalprice")


ORDER_VALUE_BY_YEAR_AND_PRIORITY_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS x, o_orderpriority AS color, sum(o_totalprice) AS y, count(*) AS rows
FROM orders GROUP BY 1, 2
"""


def stacked_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Stacked bounds and shares of order value per year and priority."""
    series = order_value_by_year_and_priority(spark, root) \
        .select("x", F.col("color").alias("series"), "y")
    return charts.stack(series, "x", "series", "y")


STACKED_ORDER_VALUE_SQL = """
WITH s AS (SELECT CAST(year(o_orderdate) AS INTEGER) AS x, o_orderpriority AS series, sum(o_totalprice) AS y
           FROM orders GROUP BY 1, 2 HAVING sum(o_totalprice) IS NOT NULL)
SELECT x, series, y,
  coalesce(sum(y) OVER (PARTITION BY x ORDER BY series ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS y0,
  coalesce(sum(y) OVER (PARTITION BY x ORDER BY series ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + y AS y1,
  CASE WHEN sum(y) OVER (PARTITION BY x) <> 0 THEN y / sum(y) OVER (PARTITION BY x) END AS share
FROM s
"""


def line_measures_folded(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, price and discount per return flag, folded into (metric, value) rows."""
    lines = read_table(spark, root, "lineitem",
                       ["l_returnflag", "l_quantity", "l_extendedprice", "l_discount"])
    wide = lines.groupBy("l_returnflag").agg(
        F.sum("l_quantity").alias("quantity"), F.sum("l_extendedprice").alias("price"),
        F.avg("l_discount").alias("discount"))
    return charts.fold(wide, ["l_returnflag"], ["quantity", "price", "discount"])


LINE_MEASURES_FOLDED_SQL = """
WITH w AS (SELECT l_returnflag, sum(l_quantity) AS quantity, sum(l_extendedprice) AS price,
             avg(l_discount) AS discount FROM lineitem GROUP BY 1)
SELECT l_returnflag, 'quantity' AS metric, quantity AS value FROM w
UNION ALL SELECT l_returnflag, 'price', price FROM w
UNION ALL SELECT l_returnflag, 'discount', discount FROM w
"""


def top_customer_categories(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose nation and segment both rank in the top ten by largest balance."""
    customer = read_table(spark, root, "customer",
                          ["c_custkey", "c_nationkey", "c_mktsegment", "c_acctbal"])
    return charts.top_categories(customer, ["c_nationkey", "c_mktsegment"], "c_acctbal", 10)


TOP_CUSTOMER_CATEGORIES_SQL = """
WITH n AS (SELECT c_nationkey FROM customer GROUP BY 1
           ORDER BY max(coalesce(c_acctbal, 0)) DESC, c_nationkey ASC NULLS FIRST LIMIT 10),
s AS (SELECT c_mktsegment FROM customer GROUP BY 1
      ORDER BY max(coalesce(c_acctbal, 0)) DESC, c_mktsegment ASC NULLS FIRST LIMIT 10)
SELECT c_custkey, c_nationkey, c_mktsegment, c_acctbal FROM customer c
WHERE EXISTS (SELECT 1 FROM n WHERE n.c_nationkey IS NOT DISTINCT FROM c.c_nationkey)
  AND EXISTS (SELECT 1 FROM s WHERE s.c_mktsegment IS NOT DISTINCT FROM c.c_mktsegment)
"""

CUSTOMER_ENCODING = {"x": ("c_mktsegment", "nominal"), "color": ("c_nationkey", "nominal"),
                     "y": ("c_acctbal", "quantitative")}


def customer_category_count(spark: SparkSession, root: str) -> DataFrame:
    """Categories of the first nominal channel of the customer chart."""
    customer = read_table(spark, root, "customer", ["c_mktsegment", "c_nationkey", "c_acctbal"])
    return charts.category_count(customer, CUSTOMER_ENCODING, 25)


CUSTOMER_CATEGORY_COUNT_SQL = """
SELECT 'color' AS channel, 'c_nationkey' AS field, count(*) AS categories, count(*) <= 25 AS chartable
FROM (SELECT DISTINCT c_nationkey FROM customer)
"""


def customer_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """First distinct values of every customer column, with a random sample written aside."""
    customer = read_table(spark, root, "customer")
    write_table(charts.sample_rows(customer, "c_custkey", 15), work_path(spark, "profile_sample"))
    return charts.first_values(customer, "c_custkey", 5)


def orders_within_token_budget(spark: SparkSession, root: str, budget: int = 200_000) -> DataFrame:
    """Orders by key, cut fifty rows at a time from the end until they fit the budget."""
    orders = read_table(spark, root, "orders")
    return charts.fit_budget(orders, "o_orderkey", budget)


def logged_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """The series that every logged chart draws, by its own specification."""
    return charts.logged_series(read_table(spark, root, "api_history"))


LOGGED_CHART_DATA_SQL = """
WITH c AS (SELECT DISTINCT id, json_extract(response_payload, '$.vegaSpec') AS spec FROM api_history
           WHERE upper(api_type) = 'GENERATE_VEGA_CHART' AND json_valid(response_payload)),
s AS (SELECT id, spec, coalesce(json_extract_string(spec, '$.mark.type'),
        CASE WHEN json_type(spec, '$.mark') = 'VARCHAR' THEN json_extract_string(spec, '$.mark') END) AS mark,
        json_extract(spec, '$.encoding') AS e FROM c WHERE json_type(spec) = 'OBJECT'),
f AS (SELECT id, spec, mark, CASE WHEN mark = 'arc' THEN 'theta' WHEN json_extract_string(e, '$.y.type') = 'quantitative' THEN 'y'
        WHEN json_extract_string(e, '$.x.type') = 'quantitative' THEN 'x' END AS m,
        CASE WHEN json_exists(e, '$.color.field') THEN 'color' WHEN json_extract_string(e, '$.x.type') = 'nominal' THEN 'x'
             WHEN json_extract_string(e, '$.y.type') = 'nominal' THEN 'y' END AS k, e FROM s),
g AS (SELECT id, spec, mark, json_extract_string(e, '$.' || m || '.field') AS measure, json_extract_string(e, '$.' || k || '.field') AS color,
        json_extract_string(e, CASE m WHEN 'y' THEN '$.x.field' WHEN 'x' THEN '$.y.field' END) AS category FROM f),
r AS (SELECT id, mark, measure, color, category, unnest(CAST(json_extract(spec, '$.data.values') AS JSON[])) AS rec
      FROM g WHERE measure IS NOT NULL AND json_type(spec, '$.data.values') = 'ARRAY'),
v AS (SELECT id, mark, json_extract_string(rec, '$."' || category || '"') AS category, json_extract_string(rec, '$."' || color || '"') AS color,
        CASE WHEN json_type(rec, '$."' || measure || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
             THEN CAST(json_extract_string(rec, '$."' || measure || '"') AS DOUBLE) END AS value FROM r WHERE json_type(rec) = 'OBJECT')
SELECT id, mark, category, color, sum(value) AS value, count(*) AS records FROM v GROUP BY 1, 2, 3, 4
"""

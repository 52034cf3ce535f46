"""Semantic-model queries over the order star schema.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL (DuckDB dialect) over views named like the tables; tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import top_k
from tessera.operators.semantic import (
    PathStep, calculated_aggregate, calculated_path, calculated_scalar, cumulative_metric,
    data_spine, derived_model, lookup, map_enum, metric, metric_by_grain, model,
    register_macro, register_view, related_rows, relate_many, run_steps,
)
from tessera.sources.tables import read_table


def _customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Customer model with the calculated fields spend and order_count."""
    customer = model(read_table(spark, root, "customer"),
                     {"c_custkey": "c_custkey", "c_nationkey": "c_nationkey"})
    orders = read_table(spark, root, "orders", ["o_custkey", "o_totalprice"])
    return calculated_aggregate(customer, "c_custkey", orders, "o_custkey",
                                {"spend": ("sum", "o_totalprice"), "order_count": ("count", None)})


def top_nations_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """Top five nations by the total spend of their customers.

    Customer spend is a calculated field aggregated per customer before the
    nation lookup, so the order table is reduced to one row per customer
    before it meets any dimension.
    """
    cust = _customer_spend(spark, root)
    nation = read_table(spark, root, "nation")
    cust = lookup(cust, nation, ["c_nationkey"], ["n_nationkey"], {"nation": "n_name"})
    per_nation = cust.groupBy("nation").agg(
        F.count_if(F.col("order_count") > 0).alias("customers"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("spend").alias("revenue"))
    ranked = top_k(per_nation, [F.col("revenue").desc_nulls_last(),
                                F.col("nation").asc_nulls_last()], 5)
    return ranked.select(F.col("rank").cast("int"), "nation", "customers", "orders", "revenue")


TOP_NATIONS_BY_SPEND_SQL = """
WITH cust AS (
  SELECT c.c_custkey, c.c_nationkey,
         (SELECT sum(o.o_totalprice) FROM orders o WHERE o.o_custkey = c.c_custkey) AS spend,
         (SELECT count(*) FROM orders o WHERE o.o_custkey = c.c_custkey) AS order_count
  FROM customer c),
g AS (
  SELECT n.n_name AS nation,
         count(*) FILTER (WHERE order_count > 0) AS customers,
         sum(order_count) AS orders, sum(spend) AS revenue
  FROM cust LEFT JOIN nation n ON n.n_nationkey = cust.c_nationkey
  GROUP BY n.n_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, nation ASC NULLS LAST) AS INTEGER) AS rank,
       nation, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders, revenue
FROM g ORDER BY rank LIMIT 5
"""


def model_projection(spark: SparkSession, root: str) -> DataFrame:
    """Customer model: source columns under reference names plus ``in_debt``."""
    return model(read_table(spark, root, "customer"),
                 {"custkey": "c_custkey", "name": "c_name", "nation_key": "c_nationkey",
                  "balance": "c_acctbal", "segment": "c_mktsegment"},
                 {"in_debt": "c_acctbal < 0"})


MODEL_PROJECTION_SQL = """
SELECT c_custkey AS custkey, c_name AS name, c_nationkey AS nation_key, c_acctbal AS balance,
       c_mktsegment AS segment, c_acctbal < 0 AS in_debt
FROM customer
"""


def derived_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """A model over a statement: open orders with their value."""
    read_table(spark, root, "orders").createOrReplaceTempView("orders")
    return derived_model(
        spark, "SELECT * FROM orders WHERE o_orderstatus = 'O'",
        {"orderkey": "o_orderkey", "custkey": "o_custkey", "order_date": "o_orderdate",
         "total": "o_totalprice"})


DERIVED_OPEN_ORDERS_SQL = """
SELECT o_orderkey AS orderkey, o_custkey AS custkey, o_orderdate AS order_date, o_totalprice AS total
FROM orders WHERE o_orderstatus = 'O'
"""


def orders_with_customer_and_nation(spark: SparkSession, root: str) -> DataFrame:
    """Orders followed to their customer and nation; missing references give nulls."""
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"])
    customer = read_table(spark, root, "customer")
    nation = read_table(spark, root, "nation")
    out = lookup(orders, customer, ["o_custkey"], ["c_custkey"],
                 {"customer_name": "c_name", "segment": "c_mktsegment", "__nk": "c_nationkey"})
    out = lookup(out, nation, ["__nk"], ["n_nationkey"], {"nation_name": "n_name"})
    return out.select("o_orderkey", "o_custkey", "customer_name", "segment", "nation_name")


ORDERS_WITH_CUSTOMER_AND_NATION_SQL = """
SELECT o.o_orderkey, o.o_custkey, c.c_name AS customer_name, c.c_mktsegment AS segment,
       n.n_name AS nation_name
FROM orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
"""


def nation_party_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Per nation, aggregates over its customers and over its suppliers.

    Each path is aggregated by nation key on its own and then joined, so
    neither path multiplies the other.
    """
    nation = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    customer = read_table(spark, root, "customer", ["c_nationkey", "c_acctbal"])
    supplier = read_table(spark, root, "supplier", ["s_nationkey", "s_acctbal"])
    out = calculated_aggregate(nation, "n_nationkey", customer, "c_nationkey",
                               {"customers": ("count", None),
                                "customer_balance": ("sum", "c_acctbal"),
                                "max_customer_balance": ("max", "c_acctbal")})
    out = calculated_aggregate(out, "n_nationkey", supplier, "s_nationkey",
                               {"suppliers": ("count", None),
                                "supplier_balance": ("sum", "s_acctbal")})
    return out


NATION_PARTY_AGGREGATES_SQL = """
SELECT n.n_nationkey, n.n_name,
  (SELECT count(*) FROM customer c WHERE c.c_nationkey = n.n_nationkey) AS customers,
  (SELECT sum(c_acctbal) FROM customer c WHERE c.c_nationkey = n.n_nationkey) AS customer_balance,
  (SELECT max(c_acctbal) FROM customer c WHERE c.c_nationkey = n.n_nationkey) AS max_customer_balance,
  (SELECT count(*) FROM supplier s WHERE s.s_nationkey = n.n_nationkey) AS suppliers,
  (SELECT sum(s_acctbal) FROM supplier s WHERE s.s_nationkey = n.n_nationkey) AS supplier_balance
FROM nation n
"""


def _net(price: str = "l_extendedprice", discount: str = "l_discount"):
    return F.col(price) * (F.lit(1) - F.col(discount))


def customer_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Two-hop path customer -> orders -> line items: lines and net revenue per customer."""
    customer = read_table(spark, root, "customer", ["c_custkey"])
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"])
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_extendedprice", "l_discount"])
    return calculated_path(
        customer, "c_custkey",
        [PathStep(orders, link="o_custkey", key="o_orderkey"), PathStep(lines, link="l_orderkey")],
        {"lines": ("count", None), "net_revenue": ("sum", _net())},
        reached={0: "orders_with_lines"})


CUSTOMER_LINE_REVENUE_SQL = """
SELECT c.c_custkey,
  (SELECT count(*) FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
    WHERE o.o_custkey = c.c_custkey) AS lines,
  (SELECT sum(l.l_extendedprice * (1 - l.l_discount)) FROM orders o
    JOIN lineitem l ON l.l_orderkey = o.o_orderkey WHERE o.o_custkey = c.c_custkey) AS net_revenue,
  (SELECT count(DISTINCT o.o_orderkey) FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
    WHERE o.o_custkey = c.c_custkey) AS orders_with_lines
FROM customer c
"""


def part_scalar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Type-checked scalar calculated fields on parts."""
    part = read_table(spark, root, "part", ["p_partkey", "p_retailprice", "p_size", "p_name"])
    out = calculated_scalar(part, {
        "abs_price": ("ABS", "p_retailprice"), "ceil_price": ("CEIL", "p_retailprice"),
        "floor_price": ("FLOOR", "p_retailprice"), "round_price": ("ROUND", "p_retailprice"),
        "sign_price": ("SIGN", "p_retailprice"), "cbrt_price": ("CBRT", "p_retailprice"),
        "ln_price": ("LN", "p_retailprice"), "log10_price": ("LOG10", "p_retailprice"),
        "exp_size": ("EXP", "p_size"), "name_length": ("LENGTH", "p_name"),
        "name_reversed": ("REVERSE", "p_name")})
    return out.select("p_partkey", "abs_price", "ceil_price", "floor_price", "round_price",
                      "sign_price", "cbrt_price", "ln_price", "log10_price", "exp_size",
                      "name_length", "name_reversed")


PART_SCALAR_FIELDS_SQL = """
SELECT p_partkey, abs(p_retailprice) AS abs_price, CAST(ceil(p_retailprice) AS DOUBLE) AS ceil_price,
  CAST(floor(p_retailprice) AS DOUBLE) AS floor_price,
  CAST(round(CAST(p_retailprice AS DECIMAL(38, 10)), 0) AS DOUBLE) AS round_price,
  CAST(sign(p_retailprice) AS DOUBLE) AS sign_price, cbrt(p_retailprice) AS cbrt_price,
  CASE WHEN p_retailprice > 0 THEN ln(p_retailprice) END AS ln_price,
  CASE WHEN p_retailprice > 0 THEN log10(p_retailprice) END AS log10_price,
  exp(p_size) AS exp_size, CAST(length(p_name) AS BIGINT) AS name_length,
  reverse(p_name) AS name_reversed
FROM part
"""


def order_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Calculated fields on calculated fields: per order line count, net value,
    whether it has several lines and the gap to its stated total."""
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_totalprice"])
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_extendedprice", "l_discount"])
    out = calculated_aggregate(orders, "o_orderkey", lines, "l_orderkey",
                               {"line_count": ("count", None), "net_value": ("sum", _net())})
    out = out.withColumns({"multi_line": F.col("line_count") > 1,
                           "price_gap": F.col("o_totalprice") - F.col("net_value")})
    return out.select("o_orderkey", "line_count", "net_value", "multi_line", "price_gap")


ORDER_LINE_FIELDS_SQL = """
WITH a AS (
  SELECT o.o_orderkey, o.o_totalprice,
    (SELECT count(*) FROM lineitem l WHERE l.l_orderkey = o.o_orderkey) AS line_count,
    (SELECT sum(l_extendedprice * (1 - l_discount)) FROM lineitem l WHERE l.l_orderkey = o.o_orderkey) AS net_value
  FROM orders o)
SELECT o_orderkey, line_count, net_value, line_count > 1 AS multi_line, o_totalprice - net_value AS price_gap
FROM a
"""


def order_line_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each order's line items as an ordered array."""
    orders = read_table(spark, root, "orders", ["o_orderkey"])
    lines = read_table(spark, root, "lineitem",
                       ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"])
    return related_rows(orders, "o_orderkey", lines, "l_orderkey",
                        {"linenumber": "l_linenumber", "partkey": "l_partkey",
                         "quantity": "l_quantity", "extendedprice": "l_extendedprice"},
                        name="lines")


def customers_with_local_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Many-to-many on nation: per customer the suppliers of the same nation."""
    customer = read_table(spark, root, "customer", ["c_custkey", "c_nationkey"])
    supplier = read_table(spark, root, "supplier", ["s_nationkey", "s_acctbal"])
    out = relate_many(customer, "c_nationkey", supplier, "s_nationkey",
                      {"suppliers": ("count", None), "supplier_balance": ("sum", "s_acctbal")})
    return out.select("c_custkey", "suppliers", "supplier_balance")


CUSTOMERS_WITH_LOCAL_SUPPLIERS_SQL = """
SELECT c.c_custkey,
  (SELECT count(*) FROM supplier s WHERE s.s_nationkey = c.c_nationkey) AS suppliers,
  (SELECT sum(s_acctbal) FROM supplier s WHERE s.s_nationkey = c.c_nationkey) AS supplier_balance
FROM customer c
"""


def revenue_metric(spark: SparkSession, root: str) -> DataFrame:
    """Revenue metric by nation, market segment and order year.

    Line items are first reduced to one partial row per order key, so the
    join with orders and the dimension lookups work on order-sized data.
    Distinct orders per group equal the matched order rows, since each
    partial row holds exactly one order key.
    """
    lines = read_table(spark, root, "lineitem",
                       ["l_orderkey", "l_extendedprice", "l_discount", "l_quantity"])
    per_order = lines.groupBy("l_orderkey").agg(
        F.sum(_net()).alias("rev"), F.count(F.lit(1)).alias("n"),
        F.sum("l_quantity").alias("q_sum"), F.count("l_quantity").alias("q_n"))
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])
    customer = read_table(spark, root, "customer")
    nation = read_table(spark, root, "nation")
    base = lookup(per_order, orders, ["l_orderkey"], ["o_orderkey"],
                  {"o_orderkey": "o_orderkey", "o_custkey": "o_custkey", "o_orderdate": "o_orderdate"})
    base = lookup(base, customer, ["o_custkey"], ["c_custkey"],
                  {"segment": "c_mktsegment", "__nk": "c_nationkey"})
    base = lookup(base, nation, ["__nk"], ["n_nationkey"], {"nation": "n_name"})
    out = metric(base, {"nation": "nation", "segment": "segment", "year": F.year("o_orderdate")},
                 {"revenue": F.sum("rev"), "lines": F.sum("n").cast("bigint"),
                  "orders": F.count("o_orderkey"),
                  "avg_quantity": F.try_divide(F.sum("q_sum"), F.sum("q_n"))})
    return out


REVENUE_METRIC_SQL = """
SELECT n.n_name AS nation, c.c_mktsegment AS segment, CAST(year(o.o_orderdate) AS INTEGER) AS year,
  sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue, count(*) AS lines,
  count(DISTINCT o.o_orderkey) AS orders, avg(l.l_quantity) AS avg_quantity
FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY 1, 2, 3
"""


def order_metric_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """Order metric at the declared YEAR, QUARTER and MONTH grains."""
    orders = read_table(spark, root, "orders", ["o_orderdate", "o_totalprice", "o_custkey"])
    return metric_by_grain(orders, "o_orderdate", ["YEAR", "QUARTER", "MONTH"], {
        "orders": F.count(F.lit(1)), "total": F.sum("o_totalprice"),
        "avg_total": F.avg("o_totalprice"), "customers": F.count_distinct("o_custkey")})


ORDER_METRIC_BY_GRAIN_SQL = """
SELECT g.grain, date_trunc(lower(g.grain), o_orderdate) AS period_start, count(*) AS orders,
  sum(o_totalprice) AS total, avg(o_totalprice) AS avg_total, count(DISTINCT o_custkey) AS customers
FROM orders, (VALUES ('YEAR'), ('QUARTER'), ('MONTH')) g(grain)
WHERE o_orderdate IS NOT NULL
GROUP BY 1, 2
"""

CUMULATIVE_WINDOW = (dt.date(1998, 1, 1), dt.date(1998, 12, 31))


def cumulative_order_total(spark: SparkSession, root: str) -> DataFrame:
    """Running order total per day over a fixed window, empty days carried forward."""
    start, end = CUMULATIVE_WINDOW
    orders = read_table(spark, root, "orders", ["o_orderdate", "o_totalprice"])
    out = cumulative_metric(spark, orders, "o_orderdate", F.sum("o_totalprice"), start, end,
                            "DAY", "day")
    return out.select("day", F.col("value").alias("day_total"), "running_total")


CUMULATIVE_ORDER_TOTAL_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '1998-01-01', DATE '1999-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(o_orderdate AS DATE) AS day, sum(o_totalprice) AS t FROM orders
          WHERE o_orderdate IS NOT NULL GROUP BY 1)
SELECT s.day, coalesce(d.t, 0) AS day_total,
       sum(coalesce(d.t, 0)) OVER (ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM spine s LEFT JOIN daily d ON d.day = s.day
"""


def daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily order counts on a dense calendar spanning the order dates."""
    orders = read_table(spark, root, "orders", ["o_orderdate"])
    spine = data_spine(orders, "o_orderdate", "DAY", "day")
    counts = orders.where(F.col("o_orderdate").isNotNull()) \
        .groupBy(F.to_date("o_orderdate").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    return spine.join(counts, "day", "left") \
        .select("day", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"))


DAILY_ORDER_COUNTS_SQL = """
WITH b AS (SELECT min(CAST(o_orderdate AS DATE)) lo, max(CAST(o_orderdate AS DATE)) hi FROM orders),
spine AS (SELECT CAST(d AS DATE) AS day FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
          WHERE b.lo IS NOT NULL),
c AS (SELECT CAST(o_orderdate AS DATE) AS day, count(*) AS n FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1)
SELECT s.day, coalesce(c.n, 0) AS orders FROM spine s LEFT JOIN c ON c.day = s.day
"""

# Declared members of the order priority enum; a member without a value maps to its name.
PRIORITY_ENUM = {"1-URGENT": "1", "2-HIGH": "2", "3-MEDIUM": "3", "4-NOT SPECIFIED": None,
                 "5-LOW": "5"}


def order_priority_values(spark: SparkSession, root: str) -> DataFrame:
    """Order priority names mapped to their declared enum values."""
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_orderpriority"])
    return orders.withColumn("priority_value", map_enum("o_orderpriority", PRIORITY_ENUM))


ORDER_PRIORITY_VALUES_SQL = """
SELECT o_orderkey, o_orderpriority,
  CASE o_orderpriority WHEN '1-URGENT' THEN '1' WHEN '2-HIGH' THEN '2' WHEN '3-MEDIUM' THEN '3'
    WHEN '4-NOT SPECIFIED' THEN '4-NOT SPECIFIED' WHEN '5-LOW' THEN '5' END AS priority_value
FROM orders
"""

BIG_SPENDER_THRESHOLD = 500000


def big_spenders_view(spark: SparkSession, root: str) -> DataFrame:
    """Register the saved view ``big_spenders`` and query it like a table."""
    read_table(spark, root, "customer").createOrReplaceTempView("customer")
    read_table(spark, root, "orders").createOrReplaceTempView("orders")
    register_view(spark, "big_spenders", f"""
        SELECT c.c_custkey, c.c_name, s.spend
        FROM customer c
        JOIN (SELECT o_custkey, sum(o_totalprice) AS spend FROM orders GROUP BY o_custkey) s
          ON s.o_custkey = c.c_custkey
        WHERE s.spend > {BIG_SPENDER_THRESHOLD}""")
    return spark.sql("SELECT c_custkey, c_name, spend FROM big_spenders")


BIG_SPENDERS_VIEW_SQL = """
SELECT c.c_custkey, c.c_name, s.spend FROM customer c
JOIN (SELECT o_custkey, sum(o_totalprice) AS spend FROM orders GROUP BY o_custkey) s ON s.o_custkey = c.c_custkey
WHERE s.spend > 500000
"""


def order_steps(root: str):
    """The three named steps of the 1998 customer analysis."""
    return [
        ("orders_1998", lambda s: read_table(s, root, "orders")
            .where(F.year("o_orderdate") == 1998)),
        ("per_customer", "SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS total "
                         "FROM orders_1998 GROUP BY o_custkey"),
        ("top", lambda s: s.table("per_customer")
            .join(read_table(s, root, "customer"), F.col("o_custkey") == F.col("c_custkey"))
            .orderBy(F.col("total").desc_nulls_last(), "o_custkey").limit(10)),
    ]


def step_per_customer(spark: SparkSession, root: str, upto: int = 2) -> DataFrame:
    """Run the step chain and return the per-customer step."""
    return run_steps(spark, order_steps(root), upto)


STEP_PER_CUSTOMER_SQL = """
SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS total
FROM orders WHERE year(o_orderdate) = 1998 GROUP BY o_custkey
"""


def net_price_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Register the ``net_price`` macro and use it from SQL."""
    register_macro(spark, "net_price", {"price": "DOUBLE", "discount": "DOUBLE"}, "DOUBLE",
                   "round(price * (1 - discount), 2)")
    read_table(spark, root, "lineitem").createOrReplaceTempView("lineitem")
    return spark.sql("""
        SELECT l_returnflag, l_linestatus, count(*) AS lines,
               sum(net_price(l_extendedprice, l_discount)) AS net
        FROM lineitem GROUP BY l_returnflag, l_linestatus""")


NET_PRICE_BY_STATUS_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS lines,
  sum(CAST(round(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38, 10)), 2) AS DOUBLE)) AS net
FROM lineitem GROUP BY 1, 2
"""

"""Relational queries in the shapes of a saved BI workload.

Filters reach the Parquet scan, aggregates are partial before every shuffle,
large inputs are reduced to one row per join key before they meet another
table, and the only explicit broadcasts are of frames whose size is fixed by
construction (a parameter table or a one-row aggregate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cohorts import cohort_retention
from tessera.operators.relational import (
    expand_interval, filter_period, latest_slice, ratio, running_total, string_agg, top_k,
    week_start_sunday, whole_months_before,
)
from tessera.functions.scalars import epoch_seconds, strict_json
from tessera.operators.semantic import lookup
from tessera.sources.tables import read_table

AS_OF = dt.date(2000, 1, 15)


def orders_in_last_months(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          months: int = 3) -> DataFrame:
    """Orders of the whole months before ``as_of``'s month, per order status."""
    start, end = whole_months_before(as_of, months)
    orders = read_table(spark, root, "orders",
                        ["o_orderstatus", "o_orderdate", "o_totalprice"])
    return filter_period(orders, "o_orderdate", start, end).groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("total"),
        F.min("o_orderdate").alias("first_date"), F.max("o_orderdate").alias("last_date"))


ORDERS_IN_LAST_MONTHS_SQL = """
SELECT o_orderstatus, count(*) AS orders, sum(o_totalprice) AS total,
       min(o_orderdate) AS first_date, max(o_orderdate) AS last_date
FROM orders WHERE o_orderdate >= TIMESTAMP '1999-10-01' AND o_orderdate < TIMESTAMP '2000-01-01'
GROUP BY 1
"""


def recent_event_slice(spark: SparkSession, root: str, span: str = "5 minutes") -> DataFrame:
    """Events in the span up to the newest event, per event type."""
    events = read_table(spark, root, "events", ["ts", "event_type", "user_id", "value"])
    return latest_slice(events, "ts", span).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.sum("value").alias("value_sum"))


RECENT_EVENT_SLICE_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, sum(value) AS value_sum
FROM events WHERE ts >= (SELECT max(ts) FROM events) - INTERVAL 5 MINUTE
  AND ts <= (SELECT max(ts) FROM events)
GROUP BY 1
"""


def parts_matching_name(spark: SparkSession, root: str) -> DataFrame:
    """Parts whose name contains 'ring' in any case but does not start with 'small'."""
    part = read_table(spark, root, "part", ["p_partkey", "p_name", "p_brand"])
    return part.where(F.lower("p_name").contains("ring") & ~F.col("p_name").startswith("small"))


PARTS_MATCHING_NAME_SQL = """
SELECT p_partkey, p_name, p_brand FROM part
WHERE lower(p_name) LIKE '%ring%' AND p_name NOT LIKE 'small%'
"""

BALANCE_BANDS = ["debt", "low", "high", "unknown"]


def customers_by_balance_band(spark: SparkSession, root: str) -> DataFrame:
    """Customers per market segment in balance bands, one column per band."""
    customer = read_table(spark, root, "customer", ["c_mktsegment", "c_acctbal"])
    bal = F.col("c_acctbal")
    band = F.when(bal.isNull(), "unknown").when(bal < 0, "debt").when(bal < 5000, "low") \
        .otherwise("high")
    pivoted = customer.withColumn("band", band).groupBy("c_mktsegment") \
        .pivot("band", BALANCE_BANDS).count()
    zero = F.lit(0).cast("bigint")
    counts = [F.coalesce(F.col(b), zero).alias(b) for b in BALANCE_BANDS]
    total = sum((F.coalesce(F.col(b), zero) for b in BALANCE_BANDS), zero)
    return pivoted.select("c_mktsegment", *counts, total.alias("total"))


CUSTOMERS_BY_BALANCE_BAND_SQL = """
SELECT c_mktsegment,
  count(*) FILTER (WHERE c_acctbal < 0) AS debt,
  count(*) FILTER (WHERE c_acctbal >= 0 AND c_acctbal < 5000) AS low,
  count(*) FILTER (WHERE c_acctbal >= 5000) AS high,
  count(*) FILTER (WHERE c_acctbal IS NULL) AS unknown,
  count(*) AS total
FROM customer GROUP BY 1
"""


def daily_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct counts per day, plain, conditional and composite."""
    events = read_table(spark, root, "events", ["ts", "user_id", "event_type"])
    return events.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("buyers"),
        F.count_distinct("user_id", "event_type").alias("user_types"),
        F.count(F.lit(1)).alias("events"))


DAILY_DISTINCT_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS users,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers,
  count(DISTINCT CASE WHEN user_id IS NOT NULL AND event_type IS NOT NULL THEN (user_id, event_type) END) AS user_types,
  count(*) AS events
FROM events WHERE ts IS NOT NULL GROUP BY 1
"""


def users_completing_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least one view, click and purchase, with their totals."""
    events = read_table(spark, root, "events", ["user_id", "event_type", "ts"])
    t = F.col("event_type")
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(t == "purchase").alias("purchases"),
        F.min("ts").alias("first_ts"), F.count_if(t == "view").alias("__v"),
        F.count_if(t == "click").alias("__c")) \
        .where((F.col("__v") > 0) & (F.col("__c") > 0) & (F.col("purchases") > 0)) \
        .drop("__v", "__c")


USERS_COMPLETING_FUNNEL_SQL = """
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       min(ts) AS first_ts
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE event_type = 'view') > 0 AND count(*) FILTER (WHERE event_type = 'click') > 0
   AND count(*) FILTER (WHERE event_type = 'purchase') > 0
"""


def nation_segment_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each nation's distinct customer segments joined into one string."""
    nation = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    customer = read_table(spark, root, "customer", ["c_nationkey", "c_mktsegment"])
    per = customer.where(F.col("c_nationkey").isNotNull()).groupBy("c_nationkey").agg(
        string_agg("c_mktsegment").alias("segments"),
        F.count_distinct("c_mktsegment").alias("segment_count"))
    out = nation.join(per, nation["n_nationkey"] == per["c_nationkey"], "left")
    return out.select("n_nationkey", "n_name", F.coalesce("segments", F.lit("")).alias("segments"),
                      F.coalesce("segment_count", F.lit(0).cast("bigint")).alias("segment_count"))


NATION_SEGMENT_LISTS_SQL = """
SELECT n.n_nationkey, n.n_name,
  coalesce((SELECT string_agg(DISTINCT c_mktsegment, ',' ORDER BY c_mktsegment) FROM customer c
            WHERE c.c_nationkey = n.n_nationkey), '') AS segments,
  (SELECT count(DISTINCT c_mktsegment) FROM customer c WHERE c.c_nationkey = n.n_nationkey) AS segment_count
FROM nation n
"""


def segment_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of returned line items per market segment.

    Line items are reduced to one partial row per order before the joins.
    """
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_returnflag", "l_discount"])
    per_order = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("l_returnflag") == "R").alias("r"),
        F.sum("l_discount").alias("d_sum"), F.count("l_discount").alias("d_n"))
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"])
    customer = read_table(spark, root, "customer", ["c_custkey", "c_mktsegment"])
    base = lookup(per_order, orders, ["l_orderkey"], ["o_orderkey"], {"__ck": "o_custkey"})
    base = lookup(base, customer, ["__ck"], ["c_custkey"], {"segment": "c_mktsegment"})
    agg = base.groupBy("segment").agg(
        F.sum("n").cast("bigint").alias("lines"), F.sum("r").cast("bigint").alias("returned"),
        F.try_divide(F.sum("d_sum"), F.sum("d_n")).alias("avg_discount"))
    return agg.select("segment", "lines", "returned",
                      ratio("returned", "lines", 4).alias("return_rate"), "avg_discount")


SEGMENT_RETURN_RATES_SQL = """
SELECT c.c_mktsegment AS segment, count(*) AS lines,
  count(*) FILTER (WHERE l.l_returnflag = 'R') AS returned,
  round(CAST(count(*) FILTER (WHERE l.l_returnflag = 'R') AS DOUBLE) / nullif(count(*), 0), 4) AS return_rate,
  avg(l.l_discount) AS avg_discount
FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey GROUP BY 1
"""


def order_value_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Running total of order value by date; orders on one date share a total."""
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_orderdate", "o_totalprice"])
    dated = orders.where(F.col("o_orderdate").isNotNull())
    return running_total(dated, "o_orderdate", "o_totalprice") \
        .select("o_orderkey", "o_orderdate", "running_total")


ORDER_VALUE_RUNNING_TOTAL_SQL = """
SELECT o_orderkey, o_orderdate, sum(o_totalprice) OVER (ORDER BY o_orderdate) AS running_total
FROM orders WHERE o_orderdate IS NOT NULL
"""


def most_valuable_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most valuable orders with a three-key sort."""
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_totalprice", "o_orderdate"])
    ranked = top_k(orders, [F.col("o_totalprice").desc_nulls_last(),
                            F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "o_orderkey", "o_totalprice", "o_orderdate")


MOST_VALUABLE_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderdate ASC NULLS LAST, o_orderkey) AS INTEGER) AS rank,
       o_orderkey, o_totalprice, o_orderdate
FROM orders ORDER BY rank LIMIT 10
"""


def party_directory(spark: SparkSession, root: str) -> DataFrame:
    """Customer and supplier names in one directory, with the rows behind each."""
    c = read_table(spark, root, "customer").select(F.col("c_name").alias("name"),
                                                   F.col("c_nationkey").alias("nationkey"))
    s = read_table(spark, root, "supplier").select(F.col("s_name").alias("name"),
                                                   F.col("s_nationkey").alias("nationkey"))
    return c.unionAll(s).groupBy("name", "nationkey").agg(F.count(F.lit(1)).alias("sources"))


PARTY_DIRECTORY_SQL = """
SELECT name, nationkey, count(*) AS sources FROM (
  SELECT c_name AS name, c_nationkey AS nationkey FROM customer
  UNION ALL SELECT s_name, s_nationkey FROM supplier) GROUP BY 1, 2
"""


def repeat_and_lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers of 1997 who ordered again in 1998 ('both') or not ('lapsed')."""
    orders = read_table(spark, root, "orders", ["o_custkey", "o_orderdate"])
    year = F.year("o_orderdate")
    a = orders.where(year == 1997).select("o_custkey")
    b = orders.where(year == 1998).select("o_custkey")
    both = a.intersect(b).withColumn("status", F.lit("both"))
    lapsed = a.subtract(b).withColumn("status", F.lit("lapsed"))
    return both.unionByName(lapsed)


REPEAT_AND_LAPSED_CUSTOMERS_SQL = """
SELECT o_custkey, 'both' AS status FROM (
  SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997
  INTERSECT SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1998)
UNION ALL
SELECT o_custkey, 'lapsed' FROM (
  SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997
  EXCEPT SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1998)
"""


def customer_order_presence(spark: SparkSession, root: str) -> DataFrame:
    """EXISTS and NOT IN against the orders' customer keys, with SQL null rules.

    NOT IN is false for every row as soon as the subquery holds a null, so the
    null count is one global aggregate joined as a single row.
    """
    customer = read_table(spark, root, "customer", ["c_custkey"])
    orders = read_table(spark, root, "orders", ["o_custkey"])
    keys = orders.where(F.col("o_custkey").isNotNull()).select("o_custkey").distinct() \
        .withColumn("__hit", F.lit(True))
    nulls = orders.agg(F.count_if(F.col("o_custkey").isNull()).alias("__nulls"))
    out = customer.join(keys, customer["c_custkey"] == keys["o_custkey"], "left") \
        .crossJoin(F.broadcast(nulls))
    has = F.coalesce(F.col("__hit"), F.lit(False))
    kept = ~has & (F.col("__nulls") == 0) & F.col("c_custkey").isNotNull()
    return out.select("c_custkey", has.alias("has_orders"), kept.alias("kept_by_not_in"))


CUSTOMER_ORDER_PRESENCE_SQL = """
SELECT c_custkey,
  EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey) AS has_orders,
  coalesce(c_custkey NOT IN (SELECT o_custkey FROM orders), false) AS kept_by_not_in
FROM customer c
"""


def nation_trade_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue by customer nation and supplier nation (nation in two roles).

    Orders are mapped to their customer's nation key first (order-sized), line
    items take both nation keys and are aggregated on the two keys, and only
    the small aggregate meets the nation table, once per role.
    """
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey"])
    customer = read_table(spark, root, "customer", ["c_custkey", "c_nationkey"])
    supplier = read_table(spark, root, "supplier", ["s_suppkey", "s_nationkey"])
    nation = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    order_nation = lookup(orders, customer, ["o_custkey"], ["c_custkey"], {"cnk": "c_nationkey"}) \
        .select("o_orderkey", "cnk")
    lines = read_table(spark, root, "lineitem",
                       ["l_orderkey", "l_suppkey", "l_extendedprice", "l_discount"])
    lines = lookup(lines, order_nation, ["l_orderkey"], ["o_orderkey"], {"cnk": "cnk"})
    lines = lookup(lines, supplier, ["l_suppkey"], ["s_suppkey"], {"snk": "s_nationkey"})
    by_keys = lines.groupBy("cnk", "snk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    named = lookup(by_keys, nation, ["cnk"], ["n_nationkey"], {"customer_nation": "n_name"})
    named = lookup(named, nation, ["snk"], ["n_nationkey"], {"supplier_nation": "n_name"})
    out = named.groupBy("customer_nation", "supplier_nation").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").alias("revenue"))
    domestic = F.coalesce(F.col("customer_nation") == F.col("supplier_nation"), F.lit(False))
    return out.withColumn("domestic", domestic)


NATION_TRADE_MATRIX_SQL = """
SELECT cn.n_name AS customer_nation, sn.n_name AS supplier_nation, count(*) AS lines,
  sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
  coalesce(cn.n_name = sn.n_name, false) AS domestic
FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation cn ON cn.n_nationkey = c.c_nationkey
LEFT JOIN supplier s ON s.s_suppkey = l.l_suppkey
LEFT JOIN nation sn ON sn.n_nationkey = s.s_nationkey
GROUP BY 1, 2
"""

# Price bands: name, inclusive lower bound, exclusive upper bound (None = no upper end).
PRICE_BANDS = [("small", 0.0, 50000.0), ("medium", 50000.0, 150000.0),
               ("large", 150000.0, 300000.0), ("huge", 300000.0, None)]


def orders_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    """Orders assigned to price bands by a range condition; every band reported.

    The band table is a parameter of fixed size, so it is broadcast and the
    range condition is evaluated beside the scan without a shuffle of orders.
    """
    bands = spark.createDataFrame(PRICE_BANDS, "band string, lo double, hi double")
    orders = read_table(spark, root, "orders", ["o_totalprice"])
    p = F.col("o_totalprice")
    cond = (p >= F.col("lo")) & (F.col("hi").isNull() | (p < F.col("hi")))
    agg = orders.join(F.broadcast(bands), cond).groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(p).alias("total"),
        F.min(p).alias("min_price"), F.max(p).alias("max_price"))
    out = bands.select("band").join(agg, "band", "left")
    return out.select("band", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                      "total", "min_price", "max_price")


ORDERS_BY_PRICE_BAND_SQL = """
WITH bands(band, lo, hi) AS (VALUES ('small', 0.0, 50000.0), ('medium', 50000.0, 150000.0),
  ('large', 150000.0, 300000.0), ('huge', 300000.0, NULL))
SELECT b.band, count(o.o_totalprice) AS orders, sum(o.o_totalprice) AS total,
       min(o.o_totalprice) AS min_price, max(o.o_totalprice) AS max_price
FROM bands b LEFT JOIN orders o ON o.o_totalprice >= b.lo AND (b.hi IS NULL OR o.o_totalprice < b.hi)
GROUP BY b.band
"""


def open_orders_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders open in each month, from the order month to the last ship month."""
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_shipdate"])
    last_ship = lines.groupBy("l_orderkey").agg(F.max("l_shipdate").alias("last_ship"))
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_orderdate", "o_totalprice"])
    spans = orders.join(last_ship, orders["o_orderkey"] == last_ship["l_orderkey"])
    spans = expand_interval(spans, F.trunc(F.to_date("o_orderdate"), "month"),
                            F.trunc(F.to_date("last_ship"), "month"), "MONTH", "month")
    return spans.groupBy("month").agg(F.count(F.lit(1)).alias("open_orders"),
                                      F.sum("o_totalprice").alias("open_value"))


OPEN_ORDERS_PER_MONTH_SQL = """
WITH s AS (SELECT o.o_orderkey, o.o_totalprice, date_trunc('month', o.o_orderdate)::DATE AS lo,
             date_trunc('month', max(l.l_shipdate))::DATE AS hi
           FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
           GROUP BY o.o_orderkey, o.o_totalprice, o.o_orderdate)
SELECT CAST(m AS DATE) AS month, count(*) AS open_orders, sum(o_totalprice) AS open_value
FROM s, range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
WHERE s.lo IS NOT NULL AND s.hi IS NOT NULL AND s.lo <= s.hi
GROUP BY 1
"""


def lenient_int(text_col: str, path: str) -> F.Column:
    """A JSON field read as an integer: a JSON integer or a string of an optional
    sign and digits; anything else is null."""
    raw = F.get_json_object(F.col(text_col), path)
    whole = strict_json(text_col).isNotNull()
    return F.when(whole & raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint"))


def events_by_prop_value(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per lenient integer value of the payload field ``k``."""
    events = read_table(spark, root, "events", ["props", "user_id"])
    return events.withColumn("k", lenient_int("props", "$.k")).groupBy("k").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


EVENTS_BY_PROP_VALUE_SQL = """
WITH e AS (
  SELECT user_id,
    CASE WHEN json_valid(props) AND json_type(json_extract(props, '$.k')) IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT)
         WHEN json_valid(props) AND json_type(json_extract(props, '$.k')) = 'VARCHAR'
              AND regexp_full_match(json_extract_string(props, '$.k'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
  FROM events)
SELECT k, count(*) AS events, count(DISTINCT user_id) AS users FROM e GROUP BY k
"""


def weekly_events(spark: SparkSession, root: str) -> DataFrame:
    """Events per Sunday-based week and type, with a month label and epoch seconds."""
    events = read_table(spark, root, "events", ["ts", "event_type"])
    agg = events.where(F.col("ts").isNotNull()) \
        .groupBy(week_start_sunday("ts").alias("week_start"), "event_type") \
        .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("__first"))
    epoch = epoch_seconds("__first")
    return agg.select("week_start", "event_type",
                      F.date_format("week_start", "yyyy-MM").alias("label"), "events",
                      epoch.cast("bigint").alias("first_epoch"))


WEEKLY_EVENTS_SQL = """
SELECT CAST(ts AS DATE) - CAST(dayofweek(ts) AS INTEGER) AS week_start, event_type,
  strftime(CAST(ts AS DATE) - CAST(dayofweek(ts) AS INTEGER), '%Y-%m') AS label,
  count(*) AS events, CAST(floor(epoch_us(min(ts)) / 1000000) AS BIGINT) AS first_epoch
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def nation_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each nation's share of all order value (per-nation rows and a one-row total)."""
    orders = read_table(spark, root, "orders", ["o_custkey", "o_totalprice"])
    per_cust = orders.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey") \
        .agg(F.sum("o_totalprice").alias("v"))
    customer = read_table(spark, root, "customer", ["c_custkey", "c_nationkey"])
    nation = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    named = per_cust.join(customer, per_cust["o_custkey"] == customer["c_custkey"]) \
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
    per_nation = named.groupBy("n_name").agg(F.sum("v").alias("revenue"))
    total = orders.agg(F.sum("o_totalprice").alias("total"))
    out = per_nation.crossJoin(F.broadcast(total))
    return out.withColumn("share", F.when(F.col("total") != 0, F.col("revenue") / F.col("total")))


NATION_REVENUE_SHARE_SQL = """
WITH t AS (SELECT sum(o_totalprice) AS total FROM orders)
SELECT n.n_name, sum(o.o_totalprice) AS revenue, t.total,
  CASE WHEN t.total <> 0 THEN sum(o.o_totalprice) / t.total END AS share
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey JOIN nation n ON n.n_nationkey = c.c_nationkey, t
GROUP BY n.n_name, t.total
"""


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each month's new ones keep ordering later, and for how much."""
    orders = read_table(spark, root, "orders", ["o_custkey", "o_orderdate", "o_totalprice"])
    return cohort_retention(orders, "o_custkey", "o_orderdate", "o_totalprice")


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT o_custkey AS c, CAST(date_trunc('month', o_orderdate) AS DATE) AS m, o_totalprice AS v
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(m) AS cohort FROM o GROUP BY c),
g AS (SELECT cohort, count(*) AS customers,
        unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM o)) + 1)) AS n FROM f GROUP BY cohort)
SELECT g.cohort, CAST(g.n AS INTEGER) AS month_number, g.customers, count(DISTINCT a.c) AS active_customers,
  count(DISTINCT a.c) / g.customers AS retention, sum(a.v) AS order_value
FROM g LEFT JOIN (SELECT o.*, f.cohort FROM o JOIN f USING (c)) a
  ON a.cohort = g.cohort AND date_diff('month', a.cohort, a.m) = g.n
GROUP BY g.cohort, g.n, g.customers
"""

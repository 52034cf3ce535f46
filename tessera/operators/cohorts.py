"""Monthly cohorts: who comes back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_retention(rows: DataFrame, member: str, at: str, value: str) -> DataFrame:
    """Per cohort and month since its start: its size, its active members and what they spent.

    A member's cohort is the month of their earliest row.  Every cohort has a row for
    each month up to the newest month of all rows, active or not.  Rows without a member
    or a time count nowhere.  Rows are reduced to one per member and month before anything
    else, so a member with very many rows costs no more than any other.
    """
    monthly = rows.where(F.col(member).isNotNull() & F.col(at).isNotNull()) \
        .groupBy(F.col(member).alias("member"), F.trunc(F.to_date(at), "month").alias("month")) \
        .agg(F.sum(value).alias("spent"))
    first = monthly.groupBy("member").agg(F.min("month").alias("cohort"))
    active = monthly.join(first, "member").groupBy("cohort", _months("cohort", "month").alias("month_number")) \
        .agg(F.count(F.lit(1)).alias("active"), F.sum("spent").alias("order_value"))
    newest = monthly.agg(F.max("month").alias("newest")).scalar()
    grid = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers")).withColumn("newest", newest) \
        .select("cohort", "customers", F.explode(F.sequence(F.lit(0), _months("cohort", "newest"))).alias("month_number"))
    count = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(active, ["cohort", "month_number"], "left").select(
        "cohort", "month_number", "customers", count.alias("active_customers"),
        (count / F.col("customers")).alias("retention"), "order_value")


def _months(start: str, end: str):
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")

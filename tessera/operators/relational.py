"""Relational helpers that carry semantics beyond a single built-in.

Plain projections, filters, joins and set operations are written directly
with the DataFrame API in the query plans; the helpers here encode the rules
the workload relies on: half-open periods, data-derived bounds, interval
expansion, guarded ratios, Sunday weeks and a running total that never pulls
the whole table into one partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import literal
from tessera.session import checkpoint_root


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + (d.month - 1) + months, 12)
    return dt.date(y, m + 1, 1)


def whole_months_before(as_of: dt.date, months: int) -> tuple[dt.datetime, dt.datetime]:
    """The half-open range of the ``months`` whole months before ``as_of``'s month."""
    end = month_start(as_of)
    start = add_months(end, -months)
    return (dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()))


def filter_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``; the raw column is compared so the
    bounds reach the Parquet scan as pushed filters."""
    c = F.col(column)
    return df.where((c >= literal(start)) & (c < literal(end)))


def latest_slice(df: DataFrame, ts: str, span: str) -> DataFrame:
    """Rows within ``span`` (an interval literal such as '5 minutes') up to the
    newest ``ts`` in the data.

    The bound is a scalar subquery, so the scan can skip what lies before it.
    """
    bound = df.agg((F.max(ts) - F.expr(f"INTERVAL {span}")).alias("lowest")).scalar()
    return df.where(F.col(ts) >= bound)


def expand_interval(df: DataFrame, start: ColumnOrName, end: ColumnOrName, unit: str = "MONTH",
                    name: str = "period") -> DataFrame:
    """One row per ``unit`` period in each row's closed interval [start, end].

    Rows whose interval is empty (end before start) or has a null end produce
    nothing.
    """
    s, e = _c(start), _c(end)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return df.withColumn(name, F.explode(F.when(s <= e, F.sequence(s, e, step))))


ColumnOrName = str | Column


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_agg(c: ColumnOrName, sep: str = ",") -> Column:
    """Distinct non-null strings of a group, sorted by code point and joined."""
    return F.array_join(F.array_sort(F.collect_set(_c(c))), sep)


def ratio(num: ColumnOrName, den: ColumnOrName, scale: int | None = None) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null."""
    r = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return F.round(r, scale) if scale is not None else r


def week_start_sunday(c: ColumnOrName) -> Column:
    """The Sunday on or before the date of ``c``."""
    d = F.to_date(_c(c))
    return F.date_sub(d, F.dayofweek(d) - 1)


def prefix_sum(df: DataFrame, order: str | Sequence[str], value: str | Sequence[str],
               out: str | Sequence[str] = "running", partitions: int | None = None,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Running sums of ``value`` columns in ``order`` over the whole frame, or
    within each group of ``partition_by``.

    The order must be unique (within a group); null values add nothing.  A
    plain ``Window.orderBy`` would move every row (or every row of a hot group)
    into one task.  Instead rows are range-partitioned on (group, order), each
    partition computes local running sums per group, and the totals of earlier
    partitions of the same group are added as offsets.  The offset table has
    one row per (partition, group) present in it, independent of row count.
    The partition tags are checkpointed to the shared checkpoint folder, so a
    recomputation after a lost executor cannot assign a row to a different
    range than the offsets were computed for.
    """
    orders = [order] if isinstance(order, str) else list(order)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    groups = list(partition_by)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *groups, *orders) \
        .withColumn("__pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("__pid", *groups).orderBy(*orders) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"__l{i}": F.sum(F.coalesce(F.col(v), F.lit(0))).over(local_w)
                                for i, v in enumerate(values)})
    totals = local.groupBy("__pid", *groups).agg(*[F.max(f"__l{i}").alias(f"__t{i}")
                                                   for i in range(len(values))])
    offset_w = Window.partitionBy(*groups).orderBy("__pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("__pid").alias("__opid"),
                            *[F.col(g).alias(f"__g{j}") for j, g in enumerate(groups)], *[
        F.coalesce(F.sum(f"__t{i}").over(offset_w), F.lit(0)).alias(f"__o{i}")
        for i in range(len(values))])
    cond = [F.col("__pid") == F.col("__opid")] + \
        [F.col(g).eqNullSafe(F.col(f"__g{j}")) for j, g in enumerate(groups)]
    joined = local.join(F.broadcast(offsets) if not groups else offsets, cond) \
        .drop("__opid", *[f"__g{j}" for j in range(len(groups))])
    joined = joined.withColumns({o: F.col(f"__l{i}") + F.col(f"__o{i}")
                                 for i, o in enumerate(outs)})
    tmp = ["__pid"] + [f"__{p}{i}" for i in range(len(values)) for p in ("l", "o")]
    return joined.drop(*tmp)


def running_total(df: DataFrame, order: str, value: str, out: str = "running_total") -> DataFrame:
    """``SUM(value) OVER (ORDER BY order)`` with the default frame: rows with
    equal ``order`` share one total, and the total is null until a non-null
    value has been seen.

    Values are summed per distinct ``order`` first, the prefix sum runs over
    those totals, and the result is joined back to the rows.
    """
    per_key = df.groupBy(order).agg(F.sum(value).alias("__v"), F.count(value).alias("__n"))
    sums = prefix_sum(per_key, order, ["__v", "__n"], ["__rv", "__rn"])
    sums = sums.select(order, F.when(F.col("__rn") > 0, F.col("__rv")).alias(out))
    return df.join(sums, order, "left")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w))

"""Semantic-model operators.

A model exposes chosen source columns under reference names; relationships
become joins; calculated fields become either row expressions or aggregates
over the many side of a relationship.  Every to-many aggregate is computed per
join key *before* it is joined back, so two to-many paths on one parent never
multiply each other and the shuffle carries one partial row per key instead
of every child row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tessera.functions.scalars import truncate

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Models


def model(df: DataFrame, columns: Mapping[str, ColumnLike],
          expressions: Mapping[str, ColumnLike | str] | None = None) -> DataFrame:
    """Expose ``columns`` (reference name -> source column) plus expression columns.

    Expression values that are strings are parsed as Spark SQL expressions over
    the source columns.  Nothing else from the source is kept.
    """
    out = [_col(src).alias(name) for name, src in columns.items()]
    for name, e in (expressions or {}).items():
        out.append((F.expr(e) if isinstance(e, str) else e).alias(name))
    return df.select(*out)


def derived_model(spark: SparkSession, statement: str,
                  columns: Mapping[str, ColumnLike] | None = None) -> DataFrame:
    """A model over a query instead of a table; the statement is Spark SQL."""
    df = spark.sql(statement)
    return model(df, columns) if columns else df


# --------------------------------------------------------------------------
# Relationships


@dataclass(frozen=True)
class Relationship:
    """A declared link between two models on equal key columns."""

    name: str
    from_model: str
    from_columns: tuple[str, ...]
    to_model: str
    to_columns: tuple[str, ...]
    join_type: str = "MANY_TO_ONE"


def lookup(df: DataFrame, dim: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
           columns: Mapping[str, str]) -> DataFrame:
    """Follow a many-to-one or one-to-one relationship.

    Adds ``columns`` (output name -> dimension column).  Unmatched and null keys
    keep their row with nulls.  Only the key and requested columns of the
    dimension are read, and the join strategy (broadcast or shuffle) is left to
    the optimizer, which checks the dimension's size at run time.
    """
    keys = [f"__lk{i}" for i in range(len(right_on))]
    right = dim.select(*[F.col(r).alias(k) for r, k in zip(right_on, keys)],
                       *[F.col(src).alias(out) for out, src in columns.items()])
    cond = [df[l] == right[k] for l, k in zip(left_on, keys)]
    return df.join(right, cond, "left").drop(*keys)


AGG_FUNCS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def _agg(fn: str, c: ColumnLike | None) -> Column:
    fn = fn.lower()
    if fn == "count" and c is None:
        return F.count(F.lit(1))
    if fn == "count_distinct":
        return F.count_distinct(_col(c))
    return AGG_FUNCS[fn](_col(c))


def calculated_aggregate(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                         measures: Mapping[str, tuple[str, ColumnLike | None]]) -> DataFrame:
    """Aggregate the many side of a relationship, one value per parent row.

    ``measures`` maps an output name to ``(function, column)`` with function in
    sum, count, avg, min, max or count_distinct.  A parent without children
    gets 0 for counts and null otherwise; null keys match nothing.
    """
    agg = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("__ck")) \
        .agg(*[_agg(fn, c).alias(name) for name, (fn, c) in measures.items()])
    out = parent.join(agg, parent[parent_key] == agg["__ck"], "left").drop("__ck")
    counts = {name: F.coalesce(F.col(name), F.lit(0).cast("bigint"))
              for name, (fn, _) in measures.items() if fn.lower() in ("count", "count_distinct")}
    return out.withColumns(counts) if counts else out


@dataclass(frozen=True)
class PathStep:
    """One hop of a relationship path.

    ``link`` is the column of ``df`` that refers to the previous level's key;
    ``key`` is this level's own key, which the next hop refers to (None on the
    last hop).
    """

    df: DataFrame
    link: str
    key: str | None = None


_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def calculated_path(root: DataFrame, root_key: str, path: Sequence[PathStep],
                    measures: Mapping[str, tuple[str, ColumnLike | None]],
                    reached: Mapping[int, str] | None = None) -> DataFrame:
    """Aggregate over a multi-hop to-many path, one value per root row.

    The leaf is aggregated by its link first; partial results then travel up
    the path one join at a time and are merged at each level, so no level ever
    carries more than one row per key.  Measures must be sum, count, min, max
    or avg (carried as a sum and a count).  ``reached`` maps a hop index to an
    output name counting that hop's rows that have at least one leaf row.
    """
    reached = dict(reached or {})
    partials: dict[str, tuple[str, Column]] = {}
    finals: dict[str, Column] = {}
    for name, (fn, c) in measures.items():
        fn = fn.lower()
        if fn == "avg":
            partials[f"__{name}_s"] = ("sum", F.sum(_col(c)))
            partials[f"__{name}_n"] = ("count", F.count(_col(c)))
            finals[name] = F.try_divide(F.col(f"__{name}_s"), F.col(f"__{name}_n"))
        elif fn in _MERGE:
            partials[name] = (fn, _agg(fn, c))
            finals[name] = F.col(name)
        else:
            raise ValueError(f"measure {name}: {fn} cannot be merged along a path")

    leaf = path[-1]
    cur = leaf.df.where(F.col(leaf.link).isNotNull()).groupBy(F.col(leaf.link).alias("__k")) \
        .agg(*[expr.alias(n) for n, (_, expr) in partials.items()])
    reached_cols: list[str] = []
    for idx in range(len(path) - 2, -1, -1):
        step = path[idx]
        level = step.df.select(F.col(step.key).alias("__own"), F.col(step.link).alias("__k2")) \
            .where(F.col("__k2").isNotNull())
        joined = level.join(cur, level["__own"] == cur["__k"], "inner")
        merged = [_MERGE[fn](F.col(n)).alias(n) for n, (fn, _) in partials.items()]
        merged += [F.sum(F.col(n)).alias(n) for n in reached_cols]
        if idx in reached:
            merged.append(F.count(F.lit(1)).alias(reached[idx]))
            reached_cols.append(reached[idx])
        cur = joined.groupBy(F.col("__k2").alias("__k")).agg(*merged)

    out = root.join(cur, root[root_key] == cur["__k"], "left")
    zero = F.lit(0).cast("bigint")
    cols = [F.col(c) for c in root.columns]
    for name, (fn, _) in measures.items():
        e = finals[name]
        cols.append((F.coalesce(e, zero) if fn.lower() == "count" else e).alias(name))
    cols += [F.coalesce(F.col(n), zero).alias(n) for n in reached_cols]
    return out.select(*cols)


# Declared result types of scalar calculated fields; "same" keeps the input type.
SCALAR_RESULT_TYPES = {
    "ABS": "same", "CBRT": "double", "CEIL": "same", "EXP": "double", "FLOOR": "same",
    "LN": "double", "LOG10": "double", "ROUND": "same", "SIGN": "same",
    "LENGTH": "bigint", "REVERSE": "string",
}


def scalar_field(fn: str, c: ColumnLike, input_type: DataType | str | None = None) -> Column:
    """A type-checked scalar calculated field.

    CEIL, FLOOR, SIGN and ROUND keep the input type; CBRT, EXP, LN and LOG10
    give DOUBLE (LN and LOG10 are null for non-positive input); LENGTH counts
    characters as BIGINT; REVERSE reverses characters and stays a string.
    ROUND rounds halves away from zero.
    """
    fn = fn.upper()
    x = _col(c)
    body = {
        "ABS": lambda: F.abs(x),
        "CBRT": lambda: F.cbrt(x),
        "CEIL": lambda: F.ceil(x),
        "EXP": lambda: F.exp(x),
        "FLOOR": lambda: F.floor(x),
        "LN": lambda: F.when(x > 0, F.ln(x)),
        "LOG10": lambda: F.when(x > 0, F.log10(x)),
        "ROUND": lambda: F.round(x, 0),
        "SIGN": lambda: F.signum(x),
        "LENGTH": lambda: F.char_length(x),
        "REVERSE": lambda: F.reverse(x),
    }[fn]()
    target = SCALAR_RESULT_TYPES[fn]
    if target == "same":
        return body.cast(input_type) if input_type is not None else body
    return body.cast(target)


def calculated_scalar(df: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add scalar calculated fields: output name -> (function, source column)."""
    types = dict(df.dtypes)
    return df.withColumns({name: scalar_field(fn, c, types.get(c))
                           for name, (fn, c) in fields.items()})


def related_rows(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                 fields: Mapping[str, ColumnLike], name: str = "rows") -> DataFrame:
    """The many side as one ordered array per parent.

    Elements are structs of ``fields`` in the given order and sorted ascending
    on them (nulls first); repeated child rows repeat.  Parents without children
    get an empty array.  Each array holds exactly one parent's children, which
    is what the relationship means; it is built per key after a shuffle on the
    child key, never on the driver.
    """
    elem = F.struct(*[_col(c).alias(n) for n, c in fields.items()])
    agg = child.where(F.col(child_key).isNotNull()) \
        .groupBy(F.col(child_key).alias("__ck")) \
        .agg(F.sort_array(F.collect_list(elem)).alias(name))
    out = parent.join(agg, parent[parent_key] == agg["__ck"], "left").drop("__ck")
    empty = F.array().cast(agg.schema[name].dataType)
    return out.withColumn(name, F.coalesce(F.col(name), empty))


def relate_many(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                measures: Mapping[str, tuple[str, ColumnLike | None]]) -> DataFrame:
    """Many-to-many relationship on a shared attribute, measured per left row.

    The right side is aggregated by the shared attribute first, so the join is
    many-to-one and the result keeps exactly one row per left row.
    """
    return calculated_aggregate(left, left_key, right, right_key, measures)


# --------------------------------------------------------------------------
# Metrics


def metric(base: DataFrame, dimensions: Mapping[str, ColumnLike],
           measures: Mapping[str, Column]) -> DataFrame:
    """Pre-aggregated metric: group base rows by dimensions (nulls are groups)."""
    return base.groupBy(*[_col(c).alias(n) for n, c in dimensions.items()]) \
        .agg(*[m.alias(n) for n, m in measures.items()])


TIME_GRAINS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND")


def metric_by_grain(base: DataFrame, time_column: str, grains: Sequence[str],
                    measures: Mapping[str, Column]) -> DataFrame:
    """Bucket a metric at each declared time grain, each computed from base rows.

    One scan and one shuffle serve every grain: each base row is tagged with
    its period start at every grain, then grouped by (grain, period_start).
    Rows with a null time are left out.
    """
    unknown = [g for g in grains if g.upper() not in TIME_GRAINS]
    if unknown:
        raise ValueError(f"unknown time grains: {unknown}")
    ts = F.col(time_column)
    tagged = F.array(*[F.struct(F.lit(g.upper()).alias("grain"),
                                truncate(ts, g).alias("period_start"))
                       for g in grains])
    exploded = base.where(ts.isNotNull()).withColumn("__g", F.explode(tagged))
    return exploded.groupBy(F.col("__g.grain").alias("grain"),
                            F.col("__g.period_start").alias("period_start")) \
        .agg(*[m.alias(n) for n, m in measures.items()])


def date_spine(spark: SparkSession, start, end, unit: str = "DAY", name: str = "day") -> DataFrame:
    """A dense calendar from ``start`` to ``end`` inclusive, one row per unit.

    ``start`` and ``end`` may be Python dates or Columns of a one-row frame;
    the calendar's length is the span in units, independent of data volume.
    """
    s = F.lit(start) if not isinstance(start, Column) else start
    e = F.lit(end) if not isinstance(end, Column) else end
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e, step))).alias(name))


def data_spine(df: DataFrame, column: str, unit: str = "DAY", name: str = "day") -> DataFrame:
    """A dense calendar spanning the smallest to the largest value of ``column``.

    The bounds come from one global aggregate (one row), so only the calendar
    itself is exploded.  No rows when the column holds no values.
    """
    bounds = df.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi"))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", step)).alias(name))


def map_enum(c: ColumnLike, members: Mapping[str, str | None]) -> Column:
    """Member name to declared value; a member without a value maps to its name.

    Anything that is not exactly a member name (or null) maps to null.
    """
    pairs = []
    for name, value in members.items():
        pairs += [F.lit(name), F.lit(name if value is None else value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


# --------------------------------------------------------------------------
# Views, steps, queries and macros


def register_view(spark: SparkSession, name: str, statement: str | DataFrame) -> DataFrame:
    """Register a saved query under ``name`` so later SQL can read it as a table."""
    df = spark.sql(statement) if isinstance(statement, str) else statement
    df.createOrReplaceTempView(name)
    return spark.table(name)


def query(spark: SparkSession, sql: str, limit: int | None = None) -> DataFrame:
    """Run Spark SQL over registered models and views; ``limit`` caps the rows returned."""
    df = spark.sql(sql)
    return df.limit(limit) if limit is not None else df


Step = tuple[str, "str | Callable[[SparkSession], DataFrame]"]


def run_steps(spark: SparkSession, steps: Sequence[Step], upto: int | None = None) -> DataFrame:
    """Run a chain of named steps and return the data of step ``upto`` (1-based).

    Each step is SQL or a function of the session and may read earlier steps by
    name.  An index outside the chain raises ``IndexError`` before anything runs.
    """
    n = len(steps)
    target = n if upto is None else upto
    if not 1 <= target <= n:
        raise IndexError(f"step {target} is outside the chain of {n} steps")
    out = None
    for idx, (name, body) in enumerate(steps, start=1):
        df = spark.sql(body) if isinstance(body, str) else body(spark)
        df.createOrReplaceTempView(name)
        if idx == target:
            out = spark.table(name)
    return out


def register_macro(spark: SparkSession, name: str, params: Mapping[str, str],
                   returns: str, body: str) -> None:
    """Register a reusable named expression as a SQL function.

    The body is a Spark SQL expression over the parameters.  The analyzer
    inlines it, so it runs as ordinary generated code, not as a Python UDF.
    """
    args = ", ".join(f"{p} {t}" for p, t in params.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) "
              f"RETURNS {returns} RETURN {body}")


def flatten_struct_columns(df: DataFrame, separator: str = ".") -> DataFrame:
    """Expose every struct descendant of ``df`` as its own column named by its
    dotted path; arrays and maps stay leaves.  Non-struct columns are kept."""
    from pyspark.sql.types import StructType

    out: list[Column] = []

    def walk(expr: Column, name: str, dtype) -> None:
        if isinstance(dtype, StructType):
            for field in dtype.fields:
                walk(expr.getField(field.name), f"{name}{separator}{field.name}", field.dataType)
        else:
            out.append(expr.alias(name))

    for field in df.schema.fields:
        walk(F.col(f"`{field.name}`"), field.name, field.dataType)
    return df.select(*out)


def cumulative_metric(spark: SparkSession, base: DataFrame, time_column: str, measure: Column,
                      start, end, unit: str = "DAY", name: str = "period") -> DataFrame:
    """A measure per time unit from ``start`` to ``end`` (both included), with
    empty units filled with 0 and a running total from the start.

    Units come from a dense spine; the running total is a distributed prefix
    sum over the units.
    """
    from tessera.operators.relational import prefix_sum

    bucket = F.to_date(truncate(F.col(time_column), unit))
    per_unit = base.where(F.col(time_column).isNotNull()) \
        .where((bucket >= F.lit(start)) & (bucket <= F.lit(end))) \
        .groupBy(bucket.alias(name)).agg(measure.alias("value"))
    spine = date_spine(spark, start, end, unit, name)
    filled = spine.join(per_unit, name, "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    return prefix_sum(filled, name, "value", "running_total")

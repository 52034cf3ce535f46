"""Chart data on whole results.

A chart is a grouping of the result by its encoding channels; these
operators compute the series, stacks, folds, category limits and prompt
profiles on the full DataFrame instead of on a capped sample in the browser.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import literal, strict_json
from tessera.operators.logs import distinct_calls, variant_number, variant_text
from tessera.operators.relational import prefix_sum

NOMINAL_ORDER = ("xOffset", "color", "x", "y")
QUANTITATIVE_ORDER = ("theta", "x", "y")

AGGREGATES = {"sum": F.sum, "mean": F.avg, "average": F.avg, "min": F.min, "max": F.max,
              "count": F.count}


def chart_series(df: DataFrame, channels: Mapping[str, Column | str], measure: Column | str,
                 aggregate: str = "sum", measure_name: str = "y") -> DataFrame:
    """One row per combination of channel values (nulls included) with the
    aggregated measure and the number of rows behind it.

    Channels are the grouping encodings (x, color, xOffset, ...); adjusting a
    chart is another call with other channels.
    """
    cols = [(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in channels.items()]
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*cols).agg(AGGREGATES[aggregate](m).alias(measure_name),
                                 F.count(F.lit(1)).alias("rows"))


def logged_series(log: DataFrame, response: str = "response_payload") -> DataFrame:
    """(id, mark, category, color, value, records): the series that each logged chart draws.

    A chart's own specification names the fields: the measure is the angle of an arc, or else
    the first of y and x that is quantitative; the other axis gives the category.  Without a
    colour, the first of x and y that is nominal gives it.  Values of any type become text, but
    only numbers are summed.  Charts without records or without a measure draw nothing.
    """
    calls = distinct_calls(log.where(F.upper("api_type") == "GENERATE_VEGA_CHART"), ["api_type", response]) \
        .select("id", F.try_variant_get(strict_json(response), "$.vegaSpec", "map<string,variant>").alias("spec"))
    mark = F.coalesce(variant_text(F.col("mark"), "$.type"),
                      F.when(F.schema_of_variant("mark") == "STRING", F.try_variant_get("mark", "$", "string")))
    calls = calls.where("spec is not null").select(
        "id", F.try_element_at("spec", F.lit("mark")).alias("mark"),
        F.try_variant_get(F.try_element_at("spec", F.lit("encoding")), "$", "map<string,variant>").alias("encoding"),
        F.try_variant_get(F.try_element_at("spec", F.lit("data")), "$.values", "array<variant>").alias("values")) \
        .withColumn("mark", mark)

    def channel(name: str, part: str) -> Column:
        return F.try_variant_get(F.try_element_at("encoding", F.lit(name)), f"$.{part}", "string")

    def first_of(axes: str, kind: str) -> Column:
        return F.coalesce(*(F.when(channel(axis, "type") == kind, F.lit(axis)) for axis in axes))

    arc, axis = F.coalesce(F.col("mark") == "arc", F.lit(False)), first_of("yx", "quantitative")
    nominal = first_of("xy", "nominal")
    fields = calls.select(
        "id", "mark", "values",
        F.when(arc, channel("theta", "field")).when(axis == "y", channel("y", "field")).otherwise(
            F.when(axis == "x", channel("x", "field"))).alias("measure"),
        F.when(~arc & (axis == "y"), channel("x", "field")).when(~arc & (axis == "x"), channel("y", "field")).alias("category"),
        F.coalesce(channel("color", "field"), F.when(nominal == "x", channel("x", "field")).when(
            nominal == "y", channel("y", "field"))).alias("color")).where("measure is not null")
    records = fields.withColumn("record", F.explode("values")).withColumn(
        "record", F.try_variant_get("record", "$", "map<string,variant>")).where("record is not null")
    return records.select(
        "id", "mark", *(variant_text(F.try_element_at("record", c), "$").alias(c) for c in ("category", "color")),
        variant_number(F.try_element_at("record", "measure"), "$").alias("value")) \
        .groupBy("id", "mark", "category", "color").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("records"))


def fold(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
         as_: tuple[str, str] = ("metric", "value")) -> DataFrame:
    """Wide measure columns to (metric, value) rows."""
    return df.unpivot(list(ids), list(measures), as_[0], as_[1])


def stack(df: DataFrame, x: str, series: str, y: str) -> DataFrame:
    """Stacked bounds from zero per x and each series' share of the x total.

    The window is per x value over already-aggregated series rows, so each
    frame holds one row per series.
    """
    rows = df.where(F.col(y).isNotNull())
    before = Window.partitionBy(x).orderBy(F.col(series).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(x)
    y0 = F.coalesce(F.sum(y).over(before), F.lit(0.0))
    total = F.sum(y).over(whole)
    out = rows.withColumns({"y0": y0, "__total": total})
    return out.select(x, series, y, "y0", (F.col("y0") + F.col(y)).alias("y1"),
                      F.when(F.col("__total") != 0, F.col(y) / F.col("__total")).alias("share"))


def top_categories(df: DataFrame, nominals: Sequence[str], measure: str, limit: int = 25) -> DataFrame:
    """Rows whose values rank in the top ``limit`` on every nominal field.

    A value's score is the largest measure of any single row holding it (a
    missing measure counts as 0), not its sum; ties go to the smaller value,
    null first.  Each field's top list has at most ``limit`` rows, so the
    null-safe semi join broadcasts a frame of known size.
    """
    out = df
    score = F.max(F.coalesce(F.col(measure).cast("double"), F.lit(0.0)))
    for field in dict.fromkeys(nominals):
        top = df.groupBy(field).agg(score.alias("__s")) \
            .orderBy(F.col("__s").desc(), F.col(field).asc_nulls_first()).limit(limit) \
            .select(F.col(field).alias("__v"))
        out = out.join(F.broadcast(top), out[field].eqNullSafe(F.col("__v")), "left_semi")
    return out


def first_nominal(encoding: Mapping[str, tuple[str, str]]) -> tuple[str, str] | None:
    """(channel, field) of the first nominal channel in xOffset, color, x, y order."""
    for channel in NOMINAL_ORDER:
        spec = encoding.get(channel)
        if spec and spec[1] == "nominal":
            return channel, spec[0]
    return None


def category_count(df: DataFrame, encoding: Mapping[str, tuple[str, str]], limit: int = 25) -> DataFrame:
    """Distinct categories of the first nominal channel (null counts as one) and
    whether the chart can be drawn under ``limit``.

    ``encoding`` maps a channel to (field, type).
    """
    found = first_nominal(encoding)
    if found is None:
        raise ValueError("the encoding has no nominal channel")
    channel, field = found
    n = df.select(field).distinct().agg(F.count(F.lit(1)).alias("categories"))
    return n.select(F.lit(channel).alias("channel"), F.lit(field).alias("field"), "categories",
                    (F.col("categories") <= limit).alias("chartable"))


def first_values(df: DataFrame, order: str, per_column: int = 5) -> DataFrame:
    """The first ``per_column`` distinct non-null values of each column, as text,
    in order of first appearance by ``order``.

    Each pass over the rows finds the next value of every column that may have one, as an
    aggregate.  One value per column leaves a partition, however many different ones it holds.
    """
    found = {c: [] for c in df.columns}
    for position in range(per_column):
        going = [c for c in found if len(found[c]) == position]
        if not going:
            break
        texts = {c: F.col(f"`{c}`").cast("string") for c in going}
        firsts = df.agg(*[F.min(F.when(t.isNotNull() & ~t.isin(found[c]) if found[c] else t.isNotNull(),
                                       F.struct(F.col(order).alias("at"), t.alias("value")))) for c, t in texts.items()]).first()
        for column, first in zip(going, firsts, strict=True):
            if first is not None:
                found[column].append(first["value"])
    rows = [(c, i, v) for c, values in found.items() for i, v in enumerate(values, 1)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, value string")


def sample_rows(df: DataFrame, key: str, n: int = 15, seed: int = 0) -> DataFrame:
    """``n`` rows chosen at random but reproducibly: the smallest hashes of the key."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key))).limit(n)


def estimate_tokens(df: DataFrame) -> Column:
    """A tokenizer-free token estimate of a row's JSON text: a quarter of its characters."""
    return F.ceil(F.length(F.to_json(F.struct(*[F.col(c) for c in df.columns]))) / 4).cast("bigint")


# Ranges in which rows are counted before any is numbered.
RANGES = 100


def fit_budget(df: DataFrame, order: str, budget: int, step: int = 50,
               tokens: Column | None = None, base_tokens: int = 0) -> DataFrame:
    """Drop ``step`` rows at a time from the end (by ``order``) until the result
    fits ``budget`` tokens.

    Kept row counts are ``n, n - step, ...`` and finally 0; the largest one
    whose running token total fits is kept.  Rows are first counted, with their tokens, by
    ranges of ``order``.  Only those up to the range in which the budget runs out are numbered,
    by a distributed prefix sum, so the work past the budget is one scan.
    Returns the kept rows with ``row_no``, ``tokens`` and ``cumulative_tokens``.
    """
    t = tokens if tokens is not None else estimate_tokens(df)
    rows = df.withColumn("tokens", t).withColumn("__one", F.lit(1))
    key = F.col(order)
    ends = df.select(key.alias("k")).where("k is not null").orderBy(F.xxhash64("k")).limit(RANGES - 1) \
        .agg(F.array_sort(F.collect_list("k"))).first()[0]
    ranges = F.size(F.filter(F.array(*map(literal, ends)), lambda end: end < key)) if ends else F.lit(0)
    sums = rows.groupBy(ranges.alias("range")).agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("tokens")).orderBy("range").collect()
    total, used = sum(r.n for r in sums), base_tokens
    for r in sums:
        used += r.tokens or 0
        if used > budget and r.range < len(ends):
            rows = rows.where(key.isNull() | (key <= literal(ends[r.range])))
            break
    running = prefix_sum(rows, order, ["tokens", "__one"], ["cumulative_tokens", "row_no"]).withColumn("__n", F.lit(total))
    fits = (F.col("cumulative_tokens") + F.lit(base_tokens) <= F.lit(budget))
    on_step = ((F.col("__n") - F.col("row_no")) % F.lit(step)) == 0
    cut = running.where(fits & on_step).agg(F.coalesce(F.max("row_no"), F.lit(0)).alias("__keep"))
    out = running.crossJoin(F.broadcast(cut)).where(F.col("row_no") <= F.col("__keep"))
    return out.drop("__one", "__keep", "__n")

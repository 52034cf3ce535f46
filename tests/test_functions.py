"""Scalar helpers, struct flattening and the cumulative-metric operator on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import scalars
from tessera.operators import semantic


def test_scalars(spark):
    df = spark.createDataFrame([("a.b.c", 1700000000, '{"k": "12", "v": [1, 2]}',
                                 dt.datetime(2024, 1, 10, 15, 30))],
                               "s string, e long, j string, t timestamp_ntz")
    r = df.select(
        scalars.split_part("s", ".", 1).alias("p1"), scalars.split_part("s", ".", 5).alias("p5"),
        scalars.epoch_to_timestamp("e").cast("string").alias("ts"),
        scalars.json_lax("j", "$.k", "int").alias("k"),
        F.size(scalars.json_array("j", "$.v")).alias("n"),
        scalars.json_lax("j", "$.missing", "int").alias("m"),
        scalars.add_interval("t", "month", 2).alias("plus"),
        scalars.truncate("t", "week", "SUNDAY").alias("sun"),
        scalars.truncate("t", "week").alias("mon")).collect()[0]
    assert (r.p1, r.p5, r.ts, r.k, r.n, r.m) == ("b", None, "2023-11-14 22:13:20", 12, 2, None)
    assert r.plus == dt.datetime(2024, 3, 10, 15, 30)
    assert r.sun == dt.datetime(2024, 1, 7) and r.mon == dt.datetime(2024, 1, 8)


def test_flatten_struct_columns(spark):
    df = spark.createDataFrame([(1, ((2, "x"), [3]))],
                               "id int, s struct<a: struct<b: int, c: string>, d: array<int>>")
    out = semantic.flatten_struct_columns(df)
    assert out.columns == ["id", "s.a.b", "s.a.c", "s.d"]
    assert tuple(out.collect()[0]) == (1, 2, "x", [3])


def test_cumulative_metric(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), 2.0), (dt.datetime(2024, 1, 3), 3.0),
                                (dt.datetime(2023, 12, 31), 9.0), (None, 1.0)],
                               "t timestamp_ntz, v double")
    out = semantic.cumulative_metric(spark, df, "t", F.sum("v"), dt.date(2024, 1, 1),
                                     dt.date(2024, 1, 4), "DAY", "day").orderBy("day").collect()
    assert [(r.value, r.running_total) for r in out] == [(2.0, 2.0), (0.0, 2.0), (3.0, 5.0), (0.0, 5.0)]


def test_epoch_seconds_floors_and_literals_ignore_zone(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000),),
                                (dt.datetime(1970, 1, 1, 0, 0, 1, 900000),),
                                (dt.datetime(2024, 1, 1),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(scalars.epoch_seconds("t")).collect()]
    assert got == [-1, 1, 1704067200]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        n = df.where(F.col("t") >= scalars.literal(dt.datetime(2024, 1, 1))).count()
        hours = df.select(scalars.truncate("t", "hour").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert n == 1
    assert [r.h for r in hours] == [dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1, 0),
                                    dt.datetime(2024, 1, 1)]

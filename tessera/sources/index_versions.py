"""Versions of a retrieval index: written whole, then published.

Readers follow a list of published versions to the newest one.  A version is listed only
when it is complete, and earlier ones stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

LIST = "version string, published_at timestamp_ntz"


def publish_index(points: DataFrame, folder: str) -> DataFrame:
    """Write ``points`` as a new version of the index in ``folder``, list it, and return it."""
    spark, version = points.sparkSession, uuid.uuid4().hex
    points.write.parquet(f"{folder}/versions/{version}")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(version, now)], LIST).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return read_index(spark, folder, version)


def read_index(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """The given version of the index in ``folder``, or the one published last."""
    if version is None:
        version = spark.read.schema(LIST).parquet(f"{folder}/published").orderBy("published_at", ascending=False).first()["version"]
    return spark.read.parquet(f"{folder}/versions/{version}")

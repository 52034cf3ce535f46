"""Table readers.

Every reader returns a lazy DataFrame, so column pruning and filter pushdown
reach the scan.  A folder of tables holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``root``; optionally keep only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def register_tables(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    """Expose tables as temp views under their own names for SQL."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None, fetch_size: int = 10000,
               properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one range of the column, so a large table is
    read in parallel rather than through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", lower_bound).option("upperBound", upper_bound) \
            .option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()

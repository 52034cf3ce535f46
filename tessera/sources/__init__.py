"""Readers and writers: Parquet, CSV, JDBC, knowledge feeds and result sinks."""

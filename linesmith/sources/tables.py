"""Named parquet tables under a base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The line tables: one row per line of a source file (file_path, line_no, line).
LINE_TABLES = ("access_lines", "weather_lines", "int_lines", "edge_lines", "mixed_lines")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The parquet table ``name`` under folder ``base``; filters and projections push down."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A line table with its three columns."""
    return read_table(spark, base, name).select("file_path", "line_no", "line")

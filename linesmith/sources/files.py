"""Folders that jobs write: checks before a job starts, and tables that grow by new rows only."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def require_new(spark: SparkSession, *paths: str | None) -> None:
    """Fail before any work is done if one of the output ``paths`` exists."""
    for path in paths:
        if path and path_exists(spark, path):
            raise FileExistsError(f"output path {path} exists already")


def write_together(spark: SparkSession, writes: dict[str, Callable[[str], None]]) -> None:
    """Write several new outputs so that a failure leaves none of them.

    Each output is written under a name of its own next to its path, and all are renamed at the end. A
    job that failed can so be run again with the same paths.
    """
    require_new(spark, *writes)
    staged = {path: f"{path.rstrip('/')}-writing-{uuid.uuid4().hex[:12]}" for path in writes}
    for path, write in writes.items():
        write(staged[path])
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path, source in staged.items():
        files = hadoop.Path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.rename(hadoop.Path(source), hadoop.Path(path)):
            raise OSError(f"could not move {source} to {path}")


def append_new_rows(rows: DataFrame, path: str, day: str | None = None) -> None:
    """Add the distinct ``rows`` that the parquet table at ``path`` doesn't hold yet.

    Reading the same input again therefore changes nothing, and neither does a retry after a failure,
    since Spark shows the files of a write only when all are complete. With ``day`` the table is
    partitioned by that date column, only days within the new rows' span are read back, and each day is
    written in files of even size. Only one job may write to a table at a time.
    """
    spark = rows.sparkSession
    fresh = rows.distinct()
    if path_exists(spark, path):
        known = spark.read.schema(rows.schema).parquet(path)
        if day:
            first, last = rows.agg(F.min(day), F.max(day)).first()
            known = known.where(F.col(day).between(F.lit(first), F.lit(last)))
        known = known.select(*[F.col(c).alias(f"_ls_{c}") for c in rows.columns])
        same = [fresh[c].eqNullSafe(known[f"_ls_{c}"]) for c in rows.columns]
        fresh = fresh.join(known, same, "left_anti")
    if day:
        fresh.hint("rebalance", F.col(day)).write.mode("append").partitionBy(day).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def read_columns(spark: SparkSession, path: str, like: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table at ``path`` with the types of ``like``, also if no row was ever written."""
    return spark.read.schema(like.schema).parquet(path).select(*columns)

"""Jobs over web access logs: the request table, visits of hosts and daily traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import access_log
from linesmith.session import scratch_path
from linesmith.sources.files import append_new_rows, read_columns, require_new
from linesmith.sources.tables import read_line_table


def load_requests(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Add the requests of ``lines`` to the table at ``table_dir`` and return the whole table.

    The table is partitioned by UTC day and holds each distinct request once. Invalid lines go to
    ``quarantine_dir`` with their file and line number. Loading a file again changes neither.
    """
    spark = lines.sparkSession
    requests = access_log.parse_requests(lines).withColumn("day", F.expr(
        "date_from_unix_date(cast(floor(unix_seconds(request_ts) / 86400) as int))"))
    append_new_rows(requests, table_dir, day="day")
    append_new_rows(access_log.access_line_rejects(lines), quarantine_dir)
    return read_columns(spark, table_dir, requests, access_log.REQUEST_COLUMNS)


def access_log_table(spark: SparkSession, base: str, table_dir: str | None = None,
                     quarantine_dir: str | None = None) -> DataFrame:
    """All access log lines of the folder ``base`` as a request table.

    Without ``table_dir`` the table goes to a fresh folder under the checkpoint folder.
    """
    table_dir = table_dir or scratch_path(spark, "requests")
    return load_requests(read_line_table(spark, base, "access_lines"), table_dir,
                         quarantine_dir or table_dir.rstrip("/") + "-rejects")


def _written(spark: SparkSession, result: DataFrame, output_dir: str) -> DataFrame:
    result.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def access_visits(spark: SparkSession, base: str, output_dir: str | None = None,
                  idle_seconds: int = access_log.IDLE_SECONDS) -> DataFrame:
    """Visits of all hosts, written as parquet: who uses the site and for how long."""
    output_dir = output_dir or scratch_path(spark, "visits")
    require_new(spark, output_dir)
    requests = access_log.parse_requests(read_line_table(spark, base, "access_lines")).distinct()
    return _written(spark, access_log.host_visits(requests, idle_seconds), output_dir)


def access_traffic(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Daily traffic of each section and of the whole site, written as parquet."""
    output_dir = output_dir or scratch_path(spark, "traffic")
    require_new(spark, output_dir)
    requests = access_log.parse_requests(read_line_table(spark, base, "access_lines")).distinct()
    return _written(spark, access_log.daily_traffic(requests), output_dir)

"""Jobs that write a report over the line tables and set malformed lines aside.

Result and quarantine appear together once both are complete. Without ``output_dir`` they go to fresh
folders under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesmith.operators import climate, graph, parsing
from linesmith.operators.filters import drop_header_by_field
from linesmith.session import scratch_path
from linesmith.sources.files import require_new, write_together
from linesmith.sources.tables import read_line_table


def month_anomalies(spark: SparkSession, base: str, output_dir: str | None = None,
                    base_period: tuple[int, int] = climate.BASE_PERIOD) -> DataFrame:
    """Warm and cold months: each month's mean temperature against that of the base period."""
    output_dir = output_dir or scratch_path(spark, "month-anomalies")
    lines = read_line_table(spark, base, "weather_lines")
    write_together(spark, {
        output_dir: climate.month_anomalies(lines, base_period).write.parquet,
        output_dir.rstrip("/") + "-rejects": lines.where(~climate.has_month_reading()).write.parquet})
    return spark.read.parquet(output_dir)


def record_days(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Days that were warmer than the same calendar day in every earlier year."""
    output_dir = output_dir or scratch_path(spark, "record-days")
    lines = read_line_table(spark, base, "weather_lines")
    write_together(spark, {
        output_dir: climate.record_days(lines).write.parquet,
        output_dir.rstrip("/") + "-rejects": lines.where(climate.reading_date().isNull()).write.parquet})
    return spark.read.parquet(output_dir)


def family_table(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """The family edges without loops, in loading steps that put parents before their children.

    Edges whose parent descends from their child go to ``<output>-impossible``.
    """
    output_dir = output_dir or scratch_path(spark, "family-table")
    require_new(spark, output_dir)
    lines = read_line_table(spark, base, "edge_lines")
    edges = parsing.parse_pairs(drop_header_by_field(lines))
    impossible, _ = graph.save_round(graph.impossible_edges(edges))
    write_together(spark, {
        output_dir: graph.loading_order(edges, impossible).write.parquet,
        output_dir.rstrip("/") + "-impossible": impossible.write.parquet,
        output_dir.rstrip("/") + "-rejects": parsing.edge_line_rejects(lines).write.parquet})
    return spark.read.parquet(output_dir)

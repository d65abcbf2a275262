"""End-to-end jobs: read a folder of text files, transform, write text results.

Each job takes its input and output paths as arguments, fails at once if an output exists, raises on any
failure, and returns the rows it wrote as a DataFrame. Malformed input lines go to a quarantine table
(parquet) with their file and text rather than being silently lost; ``on_error="fail"`` stops at the
first one instead. Result and quarantine appear together when both are complete, so a job that failed
can be repeated with the same arguments.

Results that are both written and returned are checkpointed first (numbered results already are,
inside ``position_rows``), so the heavy part of the plan runs once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import aggregates as agg
from linesmith.operators import joins, ordering, parsing, queue_load, timing
from linesmith.operators.filters import drop_header_by_field, is_header_by_field
from linesmith.session import scratch_path
from linesmith.sources.files import require_new, write_together
from linesmith.sources.tables import read_table
from linesmith.sources.text import (
    read_lines_with_origin,
    write_tsv_header,
    write_tsv_in_position_order,
    write_tsv_sorted,
)

GRANDPARENT_HEADER = ("grandChild", "grandparent")
FACTORY_ADDRESS_HEADER = ("factoryname", "addressname")


def _input_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line of every file under ``input_dir`` with its file path and a row identity."""
    origin = read_lines_with_origin(spark, input_dir)
    return origin.select(
        "file_path", F.xxhash64("file_path", "block_start", "row_in_split").alias("row_id"), "line")


def _outputs(spark: SparkSession, output_dir: str, quarantine_dir: str | None) -> tuple[str, str]:
    """Result and quarantine folder, neither of which may exist."""
    quarantine_dir = quarantine_dir or output_dir.rstrip("/") + "-rejects"
    require_new(spark, output_dir, quarantine_dir)
    return output_dir, quarantine_dir


def _write(outputs: tuple[str, str], write: Callable[[str], None], rejects: DataFrame) -> None:
    write_together(rejects.sparkSession, {outputs[0]: write, outputs[1]: rejects.write.parquet})


def dedup_access_log(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Keep each distinct line once and write ``line TAB`` lines in UTF-8 byte order.

    Returns ``(position, line)``: the 1-based byte-order rank of each distinct line.
    """
    require_new(spark, output_dir)
    lines = read_lines_with_origin(spark, input_dir).select("line")
    # Numbering checkpoints its range layout, so writing and returning reuse it.
    ranked = ordering.sort_by_text_key(agg.distinct_lines(lines), "line")
    write_tsv_in_position_order(ranked.withColumn("value", F.lit("")), output_dir,
                                cols=["line", "value"])
    return ranked


def yearly_max_temperature(spark: SparkSession, input_dir: str, output_dir: str,
                           quarantine_dir: str | None = None,
                           on_error: str = "drop") -> DataFrame:
    """Highest temperature per year from fixed-width readings, written ``year TAB max``."""
    outputs = _outputs(spark, output_dir, quarantine_dir)
    lines = _input_lines(spark, input_dir)
    readings = parsing.parse_fixed_width(lines, on_error=on_error)
    result = agg.max_by_key(readings, "year", "temperature").checkpoint(eager=True)
    _write(outputs, lambda path: write_tsv_sorted(result, path, ["year"]),
           parsing.weather_line_rejects(lines).drop("row_id"))
    return result


def yearly_max_digit(spark: SparkSession, input_dir: str, output_dir: str,
                     quarantine_dir: str | None = None, on_error: str = "drop") -> DataFrame:
    """Largest digit among characters 5-10 per year, written ``year TAB digit`` by year."""
    outputs = _outputs(spark, output_dir, quarantine_dir)
    lines = _input_lines(spark, input_dir)
    digits_ok = (F.length("line") >= 10) & F.substring("line", 5, 6).rlike(r"^[0-9]{6}\z")
    rejects = lines.where(~F.coalesce(digits_ok, F.lit(False))).select(
        "file_path", "line", F.lit("malformed").alias("reason"))
    result = agg.max_digit_by_key(parsing.explode_digits(lines, on_error=on_error)).checkpoint(
        eager=True)
    _write(outputs, lambda path: write_tsv_sorted(result, path, ["year"]),
           rejects)
    return result


def integer_sort(spark: SparkSession, input_dir: str, output_dir: str,
                 quarantine_dir: str | None = None, on_error: str = "drop") -> DataFrame:
    """All valid integers in ascending order, written ``0 TAB value`` across ordered part files.

    Returns ``(position, label, value)`` with positions 1..n; duplicates stay.
    """
    outputs = _outputs(spark, output_dir, quarantine_dir)
    lines = _input_lines(spark, input_dir)
    values = parsing.parse_ints(lines, on_error=on_error)
    ranked = ordering.sort_values(values, "value")
    _write(outputs, lambda path: write_tsv_in_position_order(ranked, path, cols=["label", "value"]),
           parsing.int_line_rejects(lines).drop("row_id"))
    return ranked


def grandparents(spark: SparkSession, input_dir: str, output_dir: str,
                 quarantine_dir: str | None = None, on_error: str = "drop") -> DataFrame:
    """Every grandchild-grandparent pair of the edge files, written under one header line."""
    outputs = _outputs(spark, output_dir, quarantine_dir)
    raw = _input_lines(spark, input_dir)
    lines = drop_header_by_field(raw)
    removed = F.col("line").isNull() | is_header_by_field("line")
    edges = parsing.parse_pairs(lines, on_error=on_error, excused=removed)
    pairs = joins.two_hop_join(edges).checkpoint(eager=True)
    _write(outputs, lambda path: write_tsv_header(pairs, path, GRANDPARENT_HEADER),
           parsing.edge_line_rejects(lines).drop("row_id"))
    return pairs


def factory_addresses(spark: SparkSession, input_dir: str, output_dir: str,
                      quarantine_dir: str | None = None, on_error: str = "drop") -> DataFrame:
    """Factories joined to addresses on the text id, written under one header line."""
    outputs = _outputs(spark, output_dir, quarantine_dir)
    lines = _input_lines(spark, input_dir)
    factories, addresses = parsing.split_mixed(lines, on_error=on_error)
    pairs = joins.lookup_join(factories, addresses).checkpoint(eager=True)
    _write(outputs, lambda path: write_tsv_header(pairs, path, FACTORY_ADDRESS_HEADER),
           parsing.mixed_line_rejects(lines).drop("row_id"))
    return pairs


def exam_release(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Release plan of every queued item (rank in queue, deadline flag), written as parquet.

    Without ``output_dir`` the table goes to a fresh folder under the checkpoint folder.
    """
    output_dir = output_dir or scratch_path(spark, "exam-release")
    require_new(spark, output_dir)
    plan = timing.exam_release_plan(read_table(spark, base, "delay_items"),
                                    read_table(spark, base, "queue_deadlines"))
    plan.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def timer_occurrences(spark: SparkSession, base: str, output_dir: str | None = None,
                      invalid_dir: str | None = None) -> DataFrame:
    """Every run of every timer schedule, written as parquet; invalid schedules reported.

    Without ``output_dir`` the tables go to fresh folders under the checkpoint folder.
    """
    output_dir = output_dir or scratch_path(spark, "timer-occurrences")
    schedules = read_table(spark, base, "timer_schedules")
    write_together(spark, {
        output_dir: timing.expand_recurrences(schedules).write.parquet,
        invalid_dir or output_dir.rstrip("/") + "-invalid": timing.invalid_schedules(schedules).write.parquet})
    return spark.read.parquet(output_dir)


def queue_workers(spark: SparkSession, base: str, output_dir: str | None = None,
                  work_ms: int = queue_load.WORK_MS) -> DataFrame:
    """When each queued item starts if every queue has one worker, written as parquet.

    Queues with long waits need more workers. Without ``output_dir`` the plan goes to a fresh folder
    under the checkpoint folder.
    """
    output_dir = output_dir or scratch_path(spark, "worker-starts")
    require_new(spark, output_dir)
    queue_load.worker_starts(read_table(spark, base, "delay_items"), work_ms).write.parquet(output_dir)
    return spark.read.parquet(output_dir)

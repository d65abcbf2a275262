"""Files of binary records, written and read by Spark.

Spark's text writer puts down each string's bytes followed by a separator. Records whose last byte
is always the same can therefore be written as they are, with that byte as the separator: the files
hold the records one after another and nothing else, and Spark's commit protocol keeps the output of
failed or repeated tasks out of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(records: DataFrame, column: str, path: str, last_byte: str,
                  records_per_file: int) -> None:
    """Write the binary ``column`` to files under ``path``, in row order within each partition.

    Every record must end in ``last_byte`` (one ASCII character).
    """
    body = F.expr(f"substring(`{column}`, 1, octet_length(`{column}`) - 1)")
    (records.select(body.cast("string").alias("value")).write
     .option("lineSep", last_byte).option("maxRecordsPerFile", records_per_file).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of each file that ``write_records`` made."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .where("length > 0").select("path", "content"))

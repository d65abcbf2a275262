"""Row filters for line tables: NULL lines and header rows.

All three are plain ``where`` clauses, so they fuse into the scan's code-generated stage and run
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions.text import contains_any, first_field

# Header markers of the mixed factory/address input; "addreddID" is the misspelling real files
# carry, kept next to the correct spelling.
DEFAULT_HEADER_MARKERS = ("factoryname", "addreddID", "addressID")

# First field that marks a header row in a child-parent edge list.
DEFAULT_HEADER_TOKEN = "child"


def drop_null_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Remove rows whose line is NULL; empty and blank lines stay."""
    return df.where(F.col(line).isNotNull())


def is_header_by_field(line: str = "line", token: str = DEFAULT_HEADER_TOKEN):
    """True for rows whose first space-separated field equals ``token`` exactly."""
    return first_field(line) == F.lit(token)


def drop_header_by_field(df: DataFrame, token: str = DEFAULT_HEADER_TOKEN,
                         line: str = "line") -> DataFrame:
    """Drop every row whose first field equals ``token`` (case-sensitive) and NULL lines."""
    return df.where(F.col(line).isNotNull() & ~is_header_by_field(line, token))


def is_header_by_marker(line: str = "line",
                        markers: Sequence[str] = DEFAULT_HEADER_MARKERS):
    return contains_any(line, list(markers))


def drop_header_by_marker(df: DataFrame, markers: Sequence[str] = DEFAULT_HEADER_MARKERS,
                          line: str = "line") -> DataFrame:
    """Drop every row containing any of ``markers`` as a substring, and NULL lines."""
    return df.where(F.col(line).isNotNull() & ~is_header_by_marker(line, markers))

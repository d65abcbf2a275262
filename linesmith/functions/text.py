"""Column expressions for validating and slicing text lines.

Java regular expressions (used by ``rlike`` and ``regexp_extract``) let ``$`` match before a
final line terminator, so ``"12\\r"`` would pass ``^[0-9]+$``. Every pattern here anchors with
``\\z`` (true end of input) and uses ``(?s)`` where ``.`` must also cross CR and other terminators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A name, one space, then ASCII digits that end the line (the id is the last token).
TRAILING_KEY = r"(?s)^(.+) ([0-9]+)\z"
# ASCII digits, one space, then a non-empty name (the id is the leading token).
LEADING_KEY = r"(?s)^([0-9]+) (.+)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chars(c: str | Column, start: int, width: int) -> Column:
    """Characters ``start`` .. ``start + width - 1`` (1-based) of a text column."""
    return F.substring(col_of(c), start, width)


def is_signed_int_text(c: str | Column) -> Column:
    """True when the text is an optional + or - followed by one or more ASCII digits only."""
    return col_of(c).rlike(SIGNED_DIGITS)


def first_field(c: str | Column, sep: str = " ") -> Column:
    """Text before the first separator, or the whole text when there is none."""
    return F.substring_index(col_of(c), sep, 1)


def after_first(c: str | Column, sep: str = " ") -> Column:
    """Text after the first separator (empty when the separator ends the text)."""
    col = col_of(c)
    return F.substring(col, F.instr(col, sep) + F.lit(len(sep)), F.lit(2**31 - 1))


def starts_with_ascii_digit(c: str | Column) -> Column:
    return col_of(c).rlike("^[0-9]")


def contains_any(c: str | Column, markers: list[str]) -> Column:
    """True when the text contains any of the markers (case-sensitive substring test)."""
    col = col_of(c)
    cond = F.lit(False)
    for marker in markers:
        cond = cond | col.contains(marker)
    return cond


def guard(ok: Column, message: str) -> Column:
    """A filter predicate that raises ``message`` on the first row where ``ok`` is false.

    ``assert_true`` inside a filter survives column pruning, unlike ``raise_error`` in a
    projection that a later ``select`` may drop.
    """
    return F.assert_true(ok, F.lit(message)).isNull()

"""Parsers from text lines to typed rows, and the matching reject (quarantine) reports.

Each parser keeps the input's other columns (for line tables: ``file_path`` and ``line_no``),
replaces ``line`` with typed fields, and takes ``on_error``:

- ``"drop"``: malformed lines give no row (see the ``*_rejects`` functions for what was dropped);
- ``"fail"``: the job raises on the first malformed line.

Everything is a column expression, so parsing fuses with the scan in one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions.text import (
    LEADING_KEY,
    TRAILING_KEY,
    after_first,
    chars,
    first_field,
    guard,
    is_signed_int_text,
    starts_with_ascii_digit,
)
from linesmith.operators.filters import (
    DEFAULT_HEADER_MARKERS,
    DEFAULT_HEADER_TOKEN,
    is_header_by_field,
    is_header_by_marker,
)

# Fixed-width weather layout: field -> (first character, width, type). Year in characters 1-4,
# temperature in 9-10.
WEATHER_LAYOUT = {"year": (1, 4, "string"), "temperature": (9, 2, "int")}


def _others(df: DataFrame, line: str) -> list[str]:
    return [c for c in df.columns if c != line]


def _apply(df: DataFrame, ok: Column, on_error: str, what: str,
           excused: Column | None = None) -> DataFrame:
    """Keep rows where ``ok``; in fail mode raise on the first other row.

    ``excused`` marks rows an earlier filter of the caller removes (NULLs, headers, the other
    record kind). Catalyst may evaluate predicates in another order, so the guard must not fire
    on them.
    """
    if on_error == "drop":
        return df.where(ok)
    if on_error == "fail":
        allowed = ok if excused is None else (ok | F.coalesce(excused, F.lit(False)))
        return df.where(guard(allowed, f"malformed {what} line")).where(ok)
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


# ---------------------------------------------------------------- fixed width (weather readings)

def _layout_end(layout: Mapping[str, tuple[int, int, str]]) -> int:
    return max(start + width - 1 for start, width, _ in layout.values())


def fixed_width_valid(line: str = "line",
                      layout: Mapping[str, tuple[int, int, str]] = WEATHER_LAYOUT) -> Column:
    """True when the line covers every field and every integer field is signed ASCII digits."""
    ok = F.length(F.col(line)) >= _layout_end(layout)
    for start, width, kind in layout.values():
        if kind == "int":
            ok = ok & is_signed_int_text(chars(line, start, width))
    return F.coalesce(ok, F.lit(False))


def parse_fixed_width(df: DataFrame, layout: Mapping[str, tuple[int, int, str]] = WEATHER_LAYOUT,
                      on_error: str = "drop", line: str = "line") -> DataFrame:
    """Fixed-width lines to typed fields (default: ``year`` text and ``temperature`` int).

    A line is valid when it reaches the last field and each integer field is an optional sign
    followed by ASCII digits; characters beyond the layout are ignored, text fields unchecked.
    """
    checked = _apply(df, fixed_width_valid(line, layout), on_error, "fixed-width")
    fields = []
    for name, (start, width, kind) in layout.items():
        text = chars(line, start, width)
        fields.append((text.try_cast("int") if kind == "int" else text).alias(name))
    return checked.select(*_others(df, line), *fields)


def weather_line_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Weather lines the fixed-width parser rejects, with the first reason that applies."""
    text = F.col(line)
    reason = (
        F.when(text.isNull(), "null")
        .when(F.length(text) < _layout_end(WEATHER_LAYOUT), "short")
        .when(~fixed_width_valid(line), "bad_temperature")
    )
    return df.select(*df.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def explode_digits(df: DataFrame, start: int = 5, width: int = 6, on_error: str = "drop",
                   line: str = "line") -> DataFrame:
    """One row per character of positions ``start`` .. ``start + width - 1``, as a digit.

    Valid lines reach the last position and hold only ASCII digits there; ``year`` is characters
    1-4 and ``pos`` counts from 0.
    """
    window = chars(line, start, width)
    ok = F.coalesce(
        (F.length(F.col(line)) >= start + width - 1) & window.rlike(rf"^[0-9]{{{width}}}\z"),
        F.lit(False))
    checked = _apply(df, ok, on_error, "digit")
    return checked.select(
        *_others(df, line), chars(line, 1, 4).alias("year"),
        F.posexplode(F.split(window, "")).alias("pos", "digit_text"),
    ).select(*_others(df, line), "year", F.col("pos").cast("int").alias("pos"),
             F.col("digit_text").cast("int").alias("digit"))


# ---------------------------------------------------------------- one integer per line

def int_valid(line: str = "line") -> Column:
    return F.coalesce(is_signed_int_text(line) & F.col(line).try_cast("int").isNotNull(),
                      F.lit(False))


def parse_ints(df: DataFrame, on_error: str = "drop", line: str = "line",
               out: str = "value") -> DataFrame:
    """Lines holding one 32-bit integer (optional sign, ASCII digits, leading zeros allowed)."""
    checked = _apply(df, int_valid(line), on_error, "integer")
    return checked.select(*_others(df, line), F.col(line).try_cast("int").alias(out))


def int_line_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Integer lines the parser rejects: ``null``, ``not_integer`` or ``out_of_range``."""
    text = F.col(line)
    reason = (
        F.when(text.isNull(), "null")
        .when(~is_signed_int_text(line), "not_integer")
        .when(text.try_cast("int").isNull(), "out_of_range")
    )
    return df.select(*df.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- child parent pairs

def parse_pairs(df: DataFrame, on_error: str = "drop", line: str = "line",
                excused: Column | None = None) -> DataFrame:
    """Split at the first space: ``child`` before it, ``parent`` all text after it."""
    ok = F.coalesce(F.instr(F.col(line), " ") > 0, F.lit(False))
    checked = _apply(df, ok, on_error, "edge", excused)
    return checked.select(*_others(df, line), first_field(line).alias("child"),
                          after_first(line).alias("parent"))


def edge_line_rejects(df: DataFrame, token: str = DEFAULT_HEADER_TOKEN,
                      line: str = "line") -> DataFrame:
    """Edge lines that are neither headers nor ``child parent`` pairs: ``null`` or ``no_space``."""
    text = F.col(line)
    reason = F.when(text.isNull(), "null").when(F.instr(text, " ") == 0, "no_space")
    not_header = text.isNull() | ~is_header_by_field(line, token)
    return (df.where(not_header).select(*df.columns, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- mixed factory / address input

def route_kind(line: str = "line") -> Column:
    """``address`` for lines starting with an ASCII digit, else ``factory`` (NULL stays NULL)."""
    return (F.when(F.col(line).isNull(), F.lit(None).cast("string"))
            .when(starts_with_ascii_digit(line), "address").otherwise("factory"))


def route_records(df: DataFrame, line: str = "line") -> DataFrame:
    """Label each line ``address`` or ``factory`` by its first character."""
    return df.select(*df.columns, route_kind(line).alias("kind"))


def parse_trailing_key(df: DataFrame, on_error: str = "drop", line: str = "line",
                       excused: Column | None = None) -> DataFrame:
    """``name id`` lines to ``factory_name, address_id``; the id is the final digit run."""
    ok = F.coalesce(F.col(line).rlike(TRAILING_KEY), F.lit(False))
    checked = _apply(df, ok, on_error, "factory", excused)
    keep = [c for c in _others(df, line) if c != "kind"]
    return checked.select(*keep,
                          F.regexp_extract(line, TRAILING_KEY, 1).alias("factory_name"),
                          F.regexp_extract(line, TRAILING_KEY, 2).alias("address_id"))


def parse_leading_key(df: DataFrame, on_error: str = "drop", line: str = "line",
                      excused: Column | None = None) -> DataFrame:
    """``id name`` lines to ``address_id, address_name``; the id is the leading digit run."""
    ok = F.coalesce(F.col(line).rlike(LEADING_KEY), F.lit(False))
    checked = _apply(df, ok, on_error, "address", excused)
    keep = [c for c in _others(df, line) if c != "kind"]
    return checked.select(*keep,
                          F.regexp_extract(line, LEADING_KEY, 1).alias("address_id"),
                          F.regexp_extract(line, LEADING_KEY, 2).alias("address_name"))


def split_mixed(df: DataFrame, markers=DEFAULT_HEADER_MARKERS, on_error: str = "drop",
                line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Headers dropped, lines routed, then parsed: ``(factories, addresses)``."""
    routed = route_records(df.where(F.col(line).isNotNull() & ~is_header_by_marker(line, markers)),
                           line)
    removed = F.col(line).isNull() | is_header_by_marker(line, markers)
    factories = parse_trailing_key(routed.where(F.col("kind") == "factory"), on_error, line,
                                   excused=removed | (F.col("kind") != "factory"))
    addresses = parse_leading_key(routed.where(F.col("kind") == "address"), on_error, line,
                                  excused=removed | (F.col("kind") != "address"))
    return factories, addresses


def mixed_line_rejects(df: DataFrame, markers=DEFAULT_HEADER_MARKERS,
                       line: str = "line") -> DataFrame:
    """Mixed-input lines failing their record form: ``null``, ``bad_factory``, ``bad_address``."""
    text = F.col(line)
    kind = route_kind(line)
    reason = (
        F.when(text.isNull(), "null")
        .when((kind == "factory") & ~text.rlike(TRAILING_KEY), "bad_factory")
        .when((kind == "address") & ~text.rlike(LEADING_KEY), "bad_address")
    )
    not_header = text.isNull() | ~is_header_by_marker(line, markers)
    return (df.where(not_header)
            .select(*df.columns, kind.alias("kind"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))

"""Reports over the named tables of a base folder.

Every function takes ``(spark, base)``: ``base`` holds ``<table>.parquet`` files. Each reads what
it needs (projections and filters push into the parquet scan) and composes the operators. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import aggregates as agg
from linesmith.operators import approx, graph, ordering, parsing, queue_load, relatives
from linesmith.operators.filters import (
    drop_header_by_field,
    drop_header_by_marker,
    drop_null_lines,
)
from linesmith.session import scratch_path
from linesmith.sources.tables import LINE_TABLES, read_line_table, read_table

# ------------------------------------------------------------------ parsed inputs, as DuckDB SQL

WEATHER_READINGS_SQL = """
SELECT file_path, line_no, substr(line, 1, 4) AS year,
       CAST(substr(line, 9, 2) AS INTEGER) AS temperature
FROM weather_lines
WHERE length(line) >= 10 AND regexp_matches(substr(line, 9, 2), '^[+-]?[0-9]+$')
"""

WEATHER_DIGITS_SQL = """
SELECT file_path, line_no, substr(line, 1, 4) AS year, CAST(p AS INTEGER) AS pos,
       CAST(substr(line, 5 + p, 1) AS INTEGER) AS digit
FROM (SELECT *, unnest(range(0, 6)) AS p FROM weather_lines
      WHERE length(line) >= 10 AND regexp_matches(substr(line, 5, 6), '^[0-9]{6}$'))
"""

PARSED_INTS_SQL = """
SELECT file_path, line_no, CAST(line AS INTEGER) AS value FROM int_lines
WHERE regexp_matches(line, '^[+-]?[0-9]+$') AND TRY_CAST(line AS INTEGER) IS NOT NULL
"""

EDGES_WITHOUT_HEADERS_SQL = """
SELECT file_path, line_no, line FROM edge_lines
WHERE line IS NOT NULL
  AND (CASE WHEN instr(line, ' ') > 0 THEN substr(line, 1, instr(line, ' ') - 1)
            ELSE line END) <> 'child'
"""

EDGE_PAIRS_SQL = f"""
SELECT file_path, line_no, substr(line, 1, instr(line, ' ') - 1) AS child,
       substr(line, instr(line, ' ') + 1) AS parent
FROM ({EDGES_WITHOUT_HEADERS_SQL}) WHERE instr(line, ' ') > 0
"""

MIXED_WITHOUT_HEADERS_SQL = """
SELECT file_path, line_no, line FROM mixed_lines
WHERE line IS NOT NULL AND NOT (contains(line, 'factoryname') OR contains(line, 'addreddID')
                                OR contains(line, 'addressID'))
"""

ROUTED_MIXED_SQL = f"""
SELECT file_path, line_no, line,
       CASE WHEN regexp_matches(line, '^[0-9]') THEN 'address' ELSE 'factory' END AS kind
FROM ({MIXED_WITHOUT_HEADERS_SQL})
"""

FACTORIES_SQL = f"""
SELECT file_path, line_no, regexp_extract(line, '(?s)^(.+) ([0-9]+)$', 1) AS factory_name,
       regexp_extract(line, '(?s)^(.+) ([0-9]+)$', 2) AS address_id
FROM ({ROUTED_MIXED_SQL})
WHERE kind = 'factory' AND regexp_matches(line, '(?s)^(.+) ([0-9]+)$')
"""

ADDRESSES_SQL = f"""
SELECT file_path, line_no, regexp_extract(line, '(?s)^([0-9]+) (.+)$', 1) AS address_id,
       regexp_extract(line, '(?s)^([0-9]+) (.+)$', 2) AS address_name
FROM ({ROUTED_MIXED_SQL})
WHERE kind = 'address' AND regexp_matches(line, '(?s)^([0-9]+) (.+)$')
"""


def _with(ctes: str, sql: str) -> str:
    body = sql.strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {ctes}, {body[15:]}"
    if body.upper().startswith("WITH "):
        return f"WITH {ctes}, {body[5:]}"
    return f"WITH {ctes} {body}"


def with_edges(sql: str) -> str:
    """``sql`` over ``edges``: the parsed (child, parent) rows of edge_lines."""
    return _with(f"edges AS ({EDGE_PAIRS_SQL})", sql)


def with_factories_addresses(sql: str) -> str:
    """``sql`` over ``factories`` and ``addresses``: the parsed records of mixed_lines."""
    return _with(f"factories AS ({FACTORIES_SQL}), addresses AS ({ADDRESSES_SQL})", sql)


# ------------------------------------------------------------------ report SQL

NON_NULL_ACCESS_LINES_SQL = "SELECT file_path, line_no, line FROM access_lines WHERE line IS NOT NULL"

WEATHER_REJECTS_SQL = """
SELECT file_path, line_no, line,
       CASE WHEN line IS NULL THEN 'null' WHEN length(line) < 10 THEN 'short'
            ELSE 'bad_temperature' END AS reason
FROM weather_lines
WHERE line IS NULL OR length(line) < 10 OR NOT regexp_matches(substr(line, 9, 2), '^[+-]?[0-9]+$')
"""

INT_REJECTS_SQL = """
SELECT file_path, line_no, line,
       CASE WHEN line IS NULL THEN 'null'
            WHEN NOT regexp_matches(line, '^[+-]?[0-9]+$') THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM int_lines
WHERE line IS NULL OR NOT regexp_matches(line, '^[+-]?[0-9]+$') OR TRY_CAST(line AS INTEGER) IS NULL
"""

EDGE_REJECTS_SQL = """
SELECT file_path, line_no, line, CASE WHEN line IS NULL THEN 'null' ELSE 'no_space' END AS reason
FROM edge_lines
WHERE line IS NULL OR (instr(line, ' ') = 0 AND line <> 'child')
"""

MIXED_REJECTS_SQL = """
WITH r AS (
  SELECT file_path, line_no, line,
         CASE WHEN line IS NULL THEN NULL WHEN regexp_matches(line, '^[0-9]') THEN 'address'
              ELSE 'factory' END AS kind
  FROM mixed_lines
  WHERE line IS NULL OR NOT (contains(line, 'factoryname') OR contains(line, 'addreddID')
                             OR contains(line, 'addressID')))
SELECT file_path, line_no, line, kind,
       CASE WHEN line IS NULL THEN 'null' WHEN kind = 'factory' THEN 'bad_factory'
            ELSE 'bad_address' END AS reason
FROM r
WHERE line IS NULL
   OR (kind = 'factory' AND NOT regexp_matches(line, '(?s)^(.+) ([0-9]+)$'))
   OR (kind = 'address' AND NOT regexp_matches(line, '(?s)^([0-9]+) (.+)$'))
"""

UNION_ODD_EVEN_LINES_SQL = "SELECT DISTINCT line FROM access_lines"

ORDERED_INTS_SQL = f"""
SELECT row_number() OVER (ORDER BY value) AS position, value FROM ({PARSED_INTS_SQL})
"""

SORTED_INTS_SQL = f"""
SELECT row_number() OVER (ORDER BY value) AS position, 0 AS label, value FROM ({PARSED_INTS_SQL})
"""

RANKED_INT_VALUES_SQL = f"""
SELECT value, dense_rank() OVER (ORDER BY value) AS dense_rank, count(*) AS occurrences
FROM ({PARSED_INTS_SQL}) GROUP BY value
"""

ORDERED_DISTINCT_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line) AS position, line
FROM (SELECT DISTINCT line FROM access_lines WHERE line IS NOT NULL)
"""

FILE_LINE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, file_path, count(*) AS lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(DISTINCT line) AS distinct_lines, CAST(max(length(line)) AS INTEGER) AS max_chars,
       max(line_no) AS max_line_no
FROM {t} GROUP BY file_path""" for t in LINE_TABLES)

WRITTEN_DISTINCT_LINES_SQL = """
SELECT line || chr(9) AS line FROM (SELECT DISTINCT line FROM access_lines WHERE line IS NOT NULL)
"""

# ------------------------------------------------------------------ inputs


def _lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_line_table(spark, base, name)


def weather_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed (year, temperature) rows of the weather lines; malformed lines dropped."""
    return parsing.parse_fixed_width(_lines(spark, base, "weather_lines"))


def edge_pairs(spark: SparkSession, base: str) -> DataFrame:
    """(child, parent) rows of the edge lines, headers and malformed lines dropped."""
    return parsing.parse_pairs(drop_header_by_field(_lines(spark, base, "edge_lines")))


def parsed_ints(spark: SparkSession, base: str) -> DataFrame:
    """Valid 32-bit integers of the integer lines; malformed lines dropped."""
    return parsing.parse_ints(_lines(spark, base, "int_lines"))


def factories_and_addresses(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Factory and address records of the mixed lines, headers and malformed lines dropped."""
    return parsing.split_mixed(_lines(spark, base, "mixed_lines"))


# ------------------------------------------------------------------ filters and parsers

def non_null_access_lines(spark: SparkSession, base: str) -> DataFrame:
    """Access log rows without NULL lines (empty lines kept)."""
    return drop_null_lines(_lines(spark, base, "access_lines"))


def edge_lines_without_headers(spark: SparkSession, base: str) -> DataFrame:
    """Edge lines without header rows (first field exactly ``child``) and NULLs."""
    return drop_header_by_field(_lines(spark, base, "edge_lines"))


def mixed_lines_without_headers(spark: SparkSession, base: str) -> DataFrame:
    """Mixed factory/address lines without header rows and NULLs."""
    return drop_header_by_marker(_lines(spark, base, "mixed_lines"))


def weather_digits(spark: SparkSession, base: str) -> DataFrame:
    """One row per digit of characters 5-10 of each valid weather line."""
    return parsing.explode_digits(_lines(spark, base, "weather_lines"))


def routed_mixed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Mixed lines labelled ``address`` or ``factory`` by their first character."""
    return parsing.route_records(mixed_lines_without_headers(spark, base))


def factory_records(spark: SparkSession, base: str) -> DataFrame:
    """Factory records (``name id`` lines) of the mixed input."""
    return factories_and_addresses(spark, base)[0]


def address_records(spark: SparkSession, base: str) -> DataFrame:
    """Address records (``id name`` lines) of the mixed input."""
    return factories_and_addresses(spark, base)[1]


def weather_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Weather lines the fixed-width parser rejects, with reasons."""
    return parsing.weather_line_rejects(_lines(spark, base, "weather_lines"))


def int_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Integer lines the parser rejects, split into malformed text and overflow."""
    return parsing.int_line_rejects(_lines(spark, base, "int_lines"))


def edge_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Edge lines that are neither headers nor child-parent pairs."""
    return parsing.edge_line_rejects(_lines(spark, base, "edge_lines"))


def mixed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Factory and address lines failing their record form."""
    return parsing.mixed_line_rejects(_lines(spark, base, "mixed_lines"))


# ------------------------------------------------------------------ aggregates

def distinct_access_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct access log line once (NULL counts as one value)."""
    return agg.distinct_lines(_lines(spark, base, "access_lines"))


def union_of_odd_and_even_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines over two inputs: rows with odd line numbers and rows with even ones."""
    lines = _lines(spark, base, "access_lines")
    odd = lines.where(F.col("line_no") % 2 == 1)
    even = lines.where(F.col("line_no") % 2 == 0)
    return agg.union_distinct(odd, even)


def max_temperature_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Highest temperature of each year."""
    return agg.max_by_key(weather_readings(spark, base), "year", "temperature")


def max_digit_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Largest digit among characters 5-10 of each year's valid lines."""
    return agg.max_digit_by_key(weather_digits(spark, base))


def temperature_list_by_year(spark: SparkSession, base: str) -> DataFrame:
    """All temperatures of each year as one ascending text list."""
    return agg.list_by_key(weather_readings(spark, base))


def access_line_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Access log lines held by two or more rows, with row and file counts."""
    return agg.line_duplicate_counts(_lines(spark, base, "access_lines"))


def line_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per file of every line table: line, NULL, empty and distinct counts, longest line."""
    return agg.file_line_profile({t: _lines(spark, base, t) for t in LINE_TABLES})


def max_temperature_by_year_month(spark: SparkSession, base: str) -> DataFrame:
    """Highest temperature per year and month."""
    return agg.max_by_year_month(_lines(spark, base, "weather_lines"))


def yearly_max_temperature_dates(spark: SparkSession, base: str) -> DataFrame:
    """For each year, the dates its highest temperature was read, with counts."""
    return agg.yearly_max_dates(_lines(spark, base, "weather_lines"))


def ranked_int_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct integers with dense rank and multiplicity."""
    return ordering.dense_rank_values(parsed_ints(spark, base))


# ------------------------------------------------------------------ approximate

def approx_distinct_lines_per_day(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct lines per log day (the path segment after /logs/access/)."""
    lines = _lines(spark, base, "access_lines")
    day = F.regexp_extract("file_path", "/logs/access/([^/]+)", 1)
    dated = lines.select(day.alias("day"), "line").where(F.col("day") != "")
    return approx.approx_distinct_per_key(dated, "day", "line", relative_error=0.01)


def approx_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile temperature per year."""
    return approx.approx_quantiles_per_key(weather_readings(spark, base), "year", "temperature",
                                           [0.5, 0.9, 0.99], accuracy=10_000, out="temperature")


def approx_heavy_parents(spark: SparkSession, base: str) -> DataFrame:
    """Parents holding at least 1 % of all child edges, with count estimates."""
    return approx.heavy_hitters(edge_pairs(spark, base), "parent", min_share=0.01,
                                out="count_estimate")


def approx_int_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of the parsed integers (usable as range cut points)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx.approx_quantiles_per_key(parsed_ints(spark, base), None, "value", qs,
                                           accuracy=100_000)


# ------------------------------------------------------------------ ordering

def ordered_ints(spark: SparkSession, base: str) -> DataFrame:
    """Every parsed integer with its 1-based position in ascending order."""
    return ordering.number_rows(parsed_ints(spark, base), "value").select("position", "value")


def sorted_ints(spark: SparkSession, base: str) -> DataFrame:
    """Parsed integers in ascending order with positions and the constant 0 label."""
    return ordering.sort_values(parsed_ints(spark, base), "value")


def ordered_distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-NULL access lines with their rank in UTF-8 byte order."""
    lines = agg.distinct_lines(non_null_access_lines(spark, base))
    return ordering.sort_by_text_key(lines, "line")


# ------------------------------------------------------------------ joins


# ------------------------------------------------------------------ graph

def ancestors_of_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Every (node, ancestor) pair with the fewest generations between them."""
    return graph.ancestor_closure(edge_pairs(spark, base))


def founders_of_nodes(spark: SparkSession, base: str) -> DataFrame:
    """For each node, the founders (parentless ancestors) it descends from."""
    return graph.root_ancestors(edge_pairs(spark, base))


def generations_to_founder(spark: SparkSession, base: str) -> DataFrame:
    """For each node, the fewest generations to a founder (NULL if none)."""
    return graph.generation_depth(edge_pairs(spark, base))


def connected_families(spark: SparkSession, base: str) -> DataFrame:
    """Each node with the smallest node text of its connected group."""
    return graph.family_components(edge_pairs(spark, base))


def nodes_in_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Nodes that are their own ancestors, with the shortest cycle length."""
    return graph.cycle_members(edge_pairs(spark, base))


def generation_sizes(spark: SparkSession, base: str) -> DataFrame:
    """How many nodes lie at each depth below the founders (NULL: nodes that lead only into cycles)."""
    return graph.generation_histogram(edge_pairs(spark, base))


def children_of_related_parents(spark: SparkSession, base: str) -> DataFrame:
    """Children with two parents of one ancestry, and those parents' nearest common ancestor."""
    return relatives.related_parents(edge_pairs(spark, base))


# ------------------------------------------------------------------ delay queues and timers

def _items(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delay_items")


def _deadlines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "queue_deadlines")


def _schedules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "timer_schedules")


def queue_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Per queue: the most items that ever waited at once, and when, to size its storage."""
    return queue_load.peak_backlog(_items(spark, base))


# ------------------------------------------------------------------ written outputs


FACTORY_ADDRESS_HEADER = ("factoryname", "addressname")

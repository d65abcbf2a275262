"""Grouping operators: distinct lines, per-key maxima and lists, duplicate and file profiles.

Every aggregate here is decomposable, so Spark combines map-side before the shuffle (partial
``HashAggregate``): a key holding a third of all rows still ships one partial row per task.
Lists are built from per-value counts, never by collecting raw rows of a group.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.operators.parsing import WEATHER_LAYOUT, parse_fixed_width

# DuckDB SQL over the raw line tables, stating what the aggregates return.
DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM access_lines"

MAX_BY_KEY_SQL = """
SELECT substr(line, 1, 4) AS year, max(CAST(substr(line, 9, 2) AS INTEGER)) AS max_temperature
FROM weather_lines
WHERE length(line) >= 10 AND regexp_matches(substr(line, 9, 2), '^[+-]?[0-9]+$')
GROUP BY 1
"""

MAX_DIGIT_BY_KEY_SQL = """
SELECT substr(line, 1, 4) AS year,
       max(greatest(CAST(substr(line, 5, 1) AS INTEGER), CAST(substr(line, 6, 1) AS INTEGER),
                    CAST(substr(line, 7, 1) AS INTEGER), CAST(substr(line, 8, 1) AS INTEGER),
                    CAST(substr(line, 9, 1) AS INTEGER), CAST(substr(line, 10, 1) AS INTEGER)))
         AS max_digit
FROM weather_lines
WHERE length(line) >= 10 AND regexp_matches(substr(line, 5, 6), '^[0-9]{6}$')
GROUP BY 1
"""

LIST_BY_KEY_SQL = """
SELECT substr(line, 1, 4) AS year,
       string_agg(CAST(CAST(substr(line, 9, 2) AS INTEGER) AS VARCHAR), ', '
                  ORDER BY CAST(substr(line, 9, 2) AS INTEGER)) AS value_list
FROM weather_lines
WHERE length(line) >= 10 AND regexp_matches(substr(line, 9, 2), '^[+-]?[0-9]+$')
GROUP BY 1
"""

LINE_DUPLICATE_COUNTS_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM access_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2
"""

MAX_BY_YEAR_MONTH_SQL = """
SELECT substr(line, 1, 4) AS year, substr(line, 5, 2) AS month,
       max(CAST(substr(line, 9, 2) AS INTEGER)) AS max_temperature
FROM weather_lines
WHERE length(line) >= 10 AND regexp_matches(substr(line, 9, 2), '^[+-]?[0-9]+$')
GROUP BY 1, 2
"""

YEARLY_MAX_DATES_SQL = """
WITH r AS (
  SELECT substr(line, 1, 4) AS year, substr(line, 1, 8) AS date,
         CAST(substr(line, 9, 2) AS INTEGER) AS t
  FROM weather_lines
  WHERE length(line) >= 10 AND regexp_matches(substr(line, 9, 2), '^[+-]?[0-9]+$')),
m AS (SELECT year, max(t) AS mx FROM r GROUP BY year)
SELECT r.year, r.date, m.mx AS max_temperature, count(*) AS readings
FROM r JOIN m ON r.year = m.year AND r.t = m.mx
GROUP BY r.year, r.date, m.mx
"""


def distinct_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Exact whole-line deduplication (no trimming or case folding; NULL is one value)."""
    return df.select(line).distinct()


def union_distinct(*dfs: DataFrame, line: str = "line") -> DataFrame:
    """Merge several line inputs and keep each distinct line once across all of them."""
    merged = reduce(lambda a, b: a.unionByName(b), [d.select(line) for d in dfs])
    return merged.distinct()


def max_by_key(df: DataFrame, key: str | list[str] = "year", value: str = "temperature",
               out: str = "max_temperature") -> DataFrame:
    """Numeric maximum of ``value`` per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.max(value).alias(out))


def max_digit_by_key(digits: DataFrame, key: str = "year") -> DataFrame:
    """Largest digit per key, from the rows of ``explode_digits``."""
    return digits.groupBy(key).agg(F.max("digit").alias("max_digit"))


def list_by_key(df: DataFrame, key: str = "year", value: str = "temperature",
                sep: str = ", ", out: str = "value_list") -> DataFrame:
    """All values of each key as one text list, repeats included, in ascending numeric order.

    Rows are first counted per (key, value); the list is then rebuilt from those counts, so a
    group only ever holds its distinct values, however many rows it has.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("_ls_n"))
    parts = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                 F.col("_ls_n").alias("n"))))
    text = F.array_join(
        F.flatten(F.transform(parts, lambda p: F.array_repeat(p["v"].cast("string"),
                                                              p["n"].cast("int")))), sep)
    return counted.groupBy(key).agg(text.alias(out))


def line_duplicate_counts(df: DataFrame, line: str = "line",
                          file_path: str = "file_path") -> DataFrame:
    """Line values held by two or more non-NULL rows, with row and distinct-file counts."""
    return (df.where(F.col(line).isNotNull()).groupBy(line)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct(file_path).alias("files"))
            .where(F.col("occurrences") >= 2))


def file_line_profile(tables: Mapping[str, DataFrame], line: str = "line") -> DataFrame:
    """Per (source table, file): line, NULL, empty and distinct counts, longest line, last line_no."""
    parts = [t.select(F.lit(name).alias("source"), "file_path", "line_no", line)
             for name, t in tables.items()]
    merged = reduce(lambda a, b: a.unionByName(b), parts)
    text = F.col(line)
    return merged.groupBy("source", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text.isNull()).alias("null_lines"),
        F.count_if(text == "").alias("empty_lines"),
        F.countDistinct(text).alias("distinct_lines"),
        F.max(F.length(text)).cast("int").alias("max_chars"),
        F.max("line_no").alias("max_line_no"),
    )


def max_by_year_month(lines: DataFrame, line: str = "line") -> DataFrame:
    """Highest temperature per (year, month), month being characters 5-6 as text."""
    layout = {"year": (1, 4, "string"), "month": (5, 2, "string"),
              **{k: v for k, v in WEATHER_LAYOUT.items() if k != "year"}}
    parsed = parse_fixed_width(lines.select(line), layout, line=line)
    return max_by_key(parsed, ["year", "month"])


def yearly_max_dates(lines: DataFrame, line: str = "line") -> DataFrame:
    """For each year, the dates (characters 1-8) on which its highest temperature was read.

    Readings are counted per (year, date, temperature) first; the per-year maximum is taken from
    and joined back to that small table, never to raw rows.
    """
    layout = {"year": (1, 4, "string"), "date": (1, 8, "string"),
              **{k: v for k, v in WEATHER_LAYOUT.items() if k != "year"}}
    parsed = parse_fixed_width(lines.select(line), layout, line=line)
    counted = parsed.groupBy("year", "date", "temperature").agg(
        F.count(F.lit(1)).alias("readings"))
    yearly = counted.groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    return (counted.join(yearly, "year")
            .where(F.col("temperature") == F.col("max_temperature"))
            .select("year", "date", "max_temperature", "readings"))

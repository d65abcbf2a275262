"""Warm and cold months, and record days, from fixed-width temperature readings.

A line holds the date in characters 1-8 (``YYYYMMDD``) and the temperature in characters 9-10: two digits,
or a sign and one digit. What follows is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Years that make up the long-term mean, both included.
BASE_PERIOD = (1991, 2020)

MONTH_READING = r"^[0-9]{4}(0[1-9]|1[0-2])(?s:..)([0-9]{2}|[+-][0-9])"
DAY_READING = r"^[0-9]{8}([0-9]{2}|[+-][0-9])"

MONTH_ANOMALIES_SQL = f"""
WITH r AS (SELECT line[1:4] AS year, line[5:6] AS month, CAST(line[9:10] AS INTEGER) AS t FROM weather_lines
           WHERE regexp_matches(line, '^[0-9]{{4}}(0[1-9]|1[0-2])(?s:..)([0-9]{{2}}|[+-][0-9])')),
m AS (SELECT year, month, count(*) AS readings, avg(t) AS mean_temperature FROM r GROUP BY 1, 2),
n AS (SELECT month, avg(t) AS normal_temperature FROM r
      WHERE CAST(year AS INTEGER) BETWEEN {BASE_PERIOD[0]} AND {BASE_PERIOD[1]} GROUP BY 1)
SELECT m.*, n.normal_temperature, mean_temperature - normal_temperature AS anomaly
FROM m LEFT JOIN n ON n.month = m.month
"""

RECORD_DAYS_SQL = """
WITH r AS (SELECT TRY_CAST(line[1:4] || '-' || line[5:6] || '-' || line[7:8] AS DATE) AS day,
                  CAST(line[9:10] AS INTEGER) AS t FROM weather_lines
           WHERE regexp_matches(line, '^[0-9]{8}([0-9]{2}|[+-][0-9])') AND line[1:4] <> '0000'),
d AS (SELECT day, max(t) AS t FROM r WHERE day IS NOT NULL GROUP BY 1),
e AS (SELECT d.day, d.t, max(o.t) AS old, arg_max(o.day, (o.t, -year(o.day))) AS old_date
      FROM d JOIN d o ON month(o.day) = month(d.day) AND day(o.day) = day(d.day) AND o.day < d.day GROUP BY 1, 2)
SELECT day AS record_date, t AS temperature, old AS old_temperature, old_date FROM e WHERE t > old
"""


def _temperature(line: str) -> Column:
    return F.substring(line, 9, 2).try_cast("int")


def has_month_reading(line: str = "line") -> Column:
    """Whether a line has a year, a month and a temperature; the day is not looked at."""
    return F.coalesce(F.col(line).rlike(MONTH_READING), F.lit(False))


def reading_date(line: str = "line") -> Column:
    """The date of a line with a real date and a temperature, else NULL."""
    text = F.concat_ws("-", *[F.substring(line, start, width) for start, width in ((1, 4), (5, 2), (7, 2))])
    return F.when(F.col(line).rlike(DAY_READING) & ~F.startswith(F.col(line), F.lit("0000")), text.try_cast("date"))


def month_anomalies(lines: DataFrame, base_period: tuple[int, int] = BASE_PERIOD, line: str = "line") -> DataFrame:
    """Each month's mean temperature, the long-term mean of its calendar month and the difference.

    All readings weigh the same. The last two are NULL if the base period has no reading for the month.
    """
    months = lines.where(has_month_reading(line)).groupBy(
        F.substring(line, 1, 4).alias("year"), F.substring(line, 5, 2).alias("month")).agg(
        F.count("*").alias("readings"), F.sum(_temperature(line)).alias("total"))
    # A row for each calendar month.
    normals = months.where(F.col("year").cast("int").between(*base_period)).groupBy("month").agg(
        (F.sum("total") / F.sum("readings")).alias("normal_temperature"))
    mean = F.col("total") / F.col("readings")
    return months.join(F.broadcast(normals), "month", "left").select(
        "year", "month", "readings", mean.alias("mean_temperature"), "normal_temperature",
        (mean - F.col("normal_temperature")).alias("anomaly"))


def record_days(lines: DataFrame, line: str = "line") -> DataFrame:
    """Dates warmer than the same calendar day in every earlier year, with the record they broke.

    The first year of a calendar day sets no record; ``old_date`` is the first date with the old one.
    """
    days = (lines.select(reading_date(line).alias("record_date"), _temperature(line).alias("temperature"))
            .where("record_date is not null").groupBy("record_date").agg(F.max("temperature").alias("temperature")))
    # One row a year for each calendar day.
    earlier = (Window.partitionBy(F.month("record_date"), F.dayofmonth("record_date")).orderBy("record_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    old = F.max(F.struct("temperature", (-F.year("record_date")).alias("age"), F.col("record_date").alias("date")))
    return days.withColumn("old", old.over(earlier)).where("temperature > old.temperature").select(
        "record_date", "temperature", F.col("old.temperature").alias("old_temperature"), F.col("old.date").alias("old_date"))

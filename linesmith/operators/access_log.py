"""Web access logs: typed requests, each host's visits and the daily traffic of site sections.

A line is ``date time host method path status bytes "agent"`` with one space between fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["request_ts", "host", "method", "path", "status", "bytes", "agent"]

# The agent ends at the line's last quote, after which only spaces and CRs may follow.
ACCESS_LINE = (r'(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ ]+) ([^ ]+) ([^ ]+)'
               r' ([0-9]{3}) ([0-9]+) "(.*)"[ \r]*\z')

#: Requests without activity for longer than this start a new visit.
IDLE_SECONDS = 1_800
_DAY_SECONDS = 86_400

# DuckDB SQL over the table access_lines.
REQUESTS_SQL = r"""
WITH p AS (
  SELECT regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ ]+) ([^ ]+) ([^ ]+) ([0-9]{3}) ([0-9]+) "(.*)"[ \r]*$',
                        ['ts', 'host', 'method', 'path', 'status', 'bytes', 'agent'], 's') AS f
  FROM access_lines WHERE line IS NOT NULL)
SELECT DISTINCT TRY_CAST(f.ts AS TIMESTAMP) AS request_ts, f.host, f.method, f.path,
       CAST(f.status AS INTEGER) AS status, TRY_CAST(f.bytes AS BIGINT) AS bytes, f.agent
FROM p WHERE f.ts <> '' AND TRY_CAST(f.ts AS TIMESTAMP) IS NOT NULL AND TRY_CAST(f.bytes AS BIGINT) IS NOT NULL
"""

VISITS_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
b AS (SELECT *, request_ts - lag(request_ts) OVER (PARTITION BY host ORDER BY request_ts) AS gap FROM r),
v AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 1800 SECOND)
                OVER (PARTITION BY host ORDER BY request_ts) AS visit FROM b)
SELECT host, min(request_ts) AS visit_start, max(request_ts) AS visit_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""

TRAFFIC_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
s AS (SELECT CAST(request_ts AS DATE) AS day,
             path[1] || split_part(split_part(path[2:], '/', 1), '?', 1) AS section, * FROM r)
SELECT day, section, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, CAST(sum(bytes) AS DECIMAL(38, 0)) AS bytes
FROM s GROUP BY GROUPING SETS ((day, section), (day))
"""


def read_requests(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with the fields of each request; ``request_ts`` is NULL where a line is invalid."""
    def field(i):
        return F.regexp_extract(line, ACCESS_LINE, i)

    size = field(6).try_cast("long")
    # The zone makes the time independent of the session's.
    ts = F.when(size.isNotNull(), F.concat(field(1), F.lit("Z")).try_cast("timestamp"))
    return lines.select("*", ts.alias("request_ts"), field(2).alias("host"), field(3).alias("method"),
                        field(4).alias("path"), field(5).try_cast("int").alias("status"), size.alias("bytes"),
                        field(7).alias("agent"))


def parse_requests(lines: DataFrame, line: str = "line") -> DataFrame:
    """The requests of all valid lines, one row for each line."""
    return read_requests(lines.select(line), line).where("request_ts is not null").select(*REQUEST_COLUMNS)


def access_line_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Non-NULL lines that are no request, empty ones included, with their own columns."""
    return read_requests(lines.where(F.col(line).isNotNull()), line).where("request_ts is null").select(
        *lines.columns)


def host_visits(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Each host's requests grouped into visits, which end where nothing follows within the idle time.

    A busy host is split by day: requests of one second are counted first, each day's visits are found
    on their own, and visits of neighbouring days are joined where the gap allows. The last step sees at
    most one row for each idle time that a host was active, however many requests it made.
    """
    seconds = requests.groupBy("host", F.unix_seconds("request_ts").alias("at")).agg(
        F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    parts = seconds.select("host", F.floor(F.col("at") / _DAY_SECONDS).alias("day"), F.col("at").alias("begin"),
                           F.col("at").alias("end"), "requests", "bytes")
    for keys in (["host", "day"], ["host"]):
        in_order = Window.partitionBy(*keys).orderBy("begin")
        apart = F.coalesce(F.col("begin") - F.lag("end").over(in_order) > idle_seconds, F.lit(True))
        parts = (parts.withColumn("apart", apart.cast("long"))
                 .withColumn("visit", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy(*keys, "visit").agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                                              F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")))
    return parts.select("host", F.timestamp_seconds("begin").alias("visit_start"),
                        F.timestamp_seconds("end").alias("visit_end"), "requests", "bytes")


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Requests, distinct hosts, server errors and bytes by UTC day and section, and for the whole site.

    A section is the path up to the first ``/`` or ``?`` after its first character; the whole site has a
    NULL section. Hosts are counted from one row for each host, so no set of hosts is kept in memory.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("request_ts") / _DAY_SECONDS).cast("int"))
    sums = [F.sum(c).alias(c) for c in ("requests", "server_errors", "bytes")]
    by_host = requests.groupBy(
        day.alias("day"), F.regexp_extract("path", r"(?s)^.[^/?]*", 0).alias("section"), "host").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum(F.col("bytes").cast("decimal(20,0)")).cast("decimal(28,0)").alias("bytes"))
    site = by_host.groupBy("day", "host").agg(*sums).withColumn("section", F.lit(None).cast("string"))
    return (by_host.unionByName(site).groupBy("day", "section").agg(F.count("*").alias("hosts"), *sums)
            .select("day", "section", "requests", "hosts", "server_errors",
                    F.col("bytes").cast("decimal(38,0)").alias("bytes")))

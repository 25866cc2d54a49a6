"""Request-event filters, breakdowns and the error monitor's counts.

Two meanings of "error" exist side by side: the monitors trust the sent
``is_error`` flag (status >= 400 at the sender), while the investigation SQL
counts server errors (status >= 500). Both are kept, each where it belongs.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_COLUMNS = (
    "timestamp", "ip", "method", "endpoint", "status",
    "response_ms", "bytes", "is_error", "ingested_at",
)


def flag_errors(requests: DataFrame, min_status: int = 400) -> DataFrame:
    """Recompute ``is_error`` as ``status >= min_status`` (null when status is null)."""
    return requests.withColumn("is_error", F.col("status") >= F.lit(min_status))


def filter_term(events: DataFrame, field: str = "is_error", value: Any = True) -> DataFrame:
    """Rows whose ``field`` equals ``value`` exactly; null never matches."""
    return events.filter(F.col(field) == F.lit(value))


def filter_range(events: DataFrame, field: str = "timestamp", gt: Any = None, gte: Any = None,
                 lt: Any = None, lte: Any = None) -> DataFrame:
    """Rows whose ``field`` satisfies every given bound; null never satisfies one.

    With no bound, all rows with a non-null ``field``. Bounds on a timestamp
    field may be given as 'yyyy-MM-dd HH:mm:ss' text in UTC.
    """
    col = F.col(field)
    dtype = dict(events.dtypes)[field]

    def bound(v: Any):
        b = F.lit(v)
        return b.cast(dtype) if isinstance(v, str) else b

    cond = col.isNotNull()
    if gt is not None:
        cond = cond & (col > bound(gt))
    if gte is not None:
        cond = cond & (col >= bound(gte))
    if lt is not None:
        cond = cond & (col < bound(lt))
    if lte is not None:
        cond = cond & (col <= bound(lte))
    return events.filter(cond)


def status_breakdown(requests: DataFrame) -> DataFrame:
    """Requests per non-null HTTP status."""
    return requests.filter(F.col("status").isNotNull()).groupBy("status").agg(
        F.count("*").alias("requests")
    )


def requests_per_endpoint(requests: DataFrame) -> DataFrame:
    """Requests per non-null endpoint, compared exactly."""
    return requests.filter(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(
        F.count("*").alias("requests")
    )


def error_count(requests: DataFrame) -> DataFrame:
    """All-time number of rows with ``is_error`` true; one row even on empty input."""
    return requests.agg(F.count_if(F.col("is_error")).cast("long").alias("errors"))


def error_alert(requests: DataFrame, threshold: int = 2) -> DataFrame:
    """'ALERT' when the all-time error count is strictly above ``threshold``, else 'OK'."""
    return error_count(requests).select(
        "errors",
        F.lit(threshold).cast("long").alias("threshold"),
        F.when(F.col("errors") > threshold, "ALERT").otherwise("OK").alias("verdict"),
    )


def errors_by_endpoint(requests: DataFrame, size: int = 10) -> DataFrame:
    """Top ``size`` endpoints by error count, ties by endpoint code point.

    ``orderBy(...).limit(size)`` plans as a per-partition top-k followed by a
    merge of at most ``size`` rows per partition, so nothing unbounded reaches
    one task; the rank is numbered on those ``size`` rows only.
    """
    counts = (
        requests.filter(F.col("is_error") & F.col("endpoint").isNotNull())
        .groupBy("endpoint")
        .agg(F.count("*").alias("errors"))
    )
    top = counts.orderBy(F.desc("errors"), F.asc("endpoint")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("errors"), F.asc("endpoint")))
    return top.select(rank.cast("int").alias("rank"), "endpoint", "errors")


def request_columns(df: DataFrame) -> DataFrame:
    """The request-event columns, in their declared order."""
    return df.select(*REQUEST_COLUMNS)


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above. Timestamps are returned as naive UTC values.

ERROR_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors FROM api_requests
"""

ERROR_ALERT_SQL = """
SELECT errors, CAST(2 AS BIGINT) AS threshold, CASE WHEN errors > 2 THEN 'ALERT' ELSE 'OK' END AS verdict
FROM (SELECT CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors FROM api_requests)
"""

ERRORS_BY_ENDPOINT_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, endpoint, errors FROM (
  SELECT endpoint, errors, row_number() OVER (ORDER BY errors DESC, endpoint ASC) AS rank
  FROM (SELECT endpoint, CAST(count(*) AS BIGINT) AS errors FROM api_requests
        WHERE is_error AND endpoint IS NOT NULL GROUP BY endpoint)
) WHERE rank <= 10
"""

STATUS_BREAKDOWN_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS requests FROM api_requests WHERE status IS NOT NULL GROUP BY status
"""

REQUESTS_PER_ENDPOINT_SQL = """
SELECT endpoint, CAST(count(*) AS BIGINT) AS requests FROM api_requests
WHERE endpoint IS NOT NULL GROUP BY endpoint
"""

ERROR_REQUESTS_SQL = """
SELECT timezone('UTC', "timestamp") AS "timestamp", ip, method, endpoint, status, response_ms, bytes,
       is_error, timezone('UTC', ingested_at) AS ingested_at
FROM api_requests WHERE is_error = true
"""

FLAG_ERRORS_SQL = """
SELECT timezone('UTC', "timestamp") AS "timestamp", ip, method, endpoint, status, response_ms, bytes,
       status >= 400 AS is_error, timezone('UTC', ingested_at) AS ingested_at
FROM api_requests
"""

REQUESTS_IN_RANGE_SQL = """
SELECT timezone('UTC', "timestamp") AS "timestamp", ip, method, endpoint, status, response_ms, bytes,
       is_error, timezone('UTC', ingested_at) AS ingested_at
FROM api_requests
WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2026-04-06 20:00:00'
  AND timezone('UTC', "timestamp") < TIMESTAMP '2026-04-06 22:00:00'
"""

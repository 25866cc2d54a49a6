"""Incident analysis over request events: who failed, how, and what it hit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.network import ip_origin
from vigil.functions.numeric import safe_pct

# Business functions of the banking API, by exact endpoint.
DEFAULT_FUNCTIONS = {"/api/transfer": "payment transfers", "/api/login": "logins"}

# Endpoints whose contract allows only some methods.
DEFAULT_ALLOWED_METHODS = {"/api/login": ("POST",), "/api/transfer": ("POST",)}


def classify_ip_origin(requests: DataFrame) -> DataFrame:
    """Every request with its client address labelled 'Internal' or 'External'."""
    return requests.withColumn("origin", ip_origin(F.col("ip")))


def errors_by_ip(requests: DataFrame) -> DataFrame:
    """Errors per stored client address, with origin and share of all errors.

    The share's denominator is a scalar subquery over the same filter, so no
    unpartitioned window gathers all addresses into one task.
    """
    errors = requests.filter(F.col("is_error") & F.col("ip").isNotNull())
    total = errors.select(F.count("*")).scalar()
    return errors.groupBy("ip").agg(F.count("*").alias("errors")).select(
        "ip", "errors",
        (F.col("errors") * 100.0 / total).alias("share_pct"),
        ip_origin(F.col("ip")).alias("origin"),
    )


def error_origin_share(requests: DataFrame) -> DataFrame:
    """Percentage of errors from internal, external and unclassified addresses."""
    errors = requests.filter(F.col("is_error"))
    total = errors.select(F.count("*")).scalar()
    return errors.groupBy(ip_origin(F.col("ip")).alias("origin")).agg(
        F.count("*").alias("errors")
    ).withColumn("pct", F.col("errors") * 100.0 / total)


def error_latency_range(requests: DataFrame, by: str = "ip") -> DataFrame:
    """Fastest and slowest failed call per value of ``by`` (null forms a group)."""
    return requests.filter(F.col("is_error")).groupBy(by).agg(
        F.count("*").alias("errors"),
        F.min("response_ms").alias("min_response_ms"),
        F.max("response_ms").alias("max_response_ms"),
    )


def incident_impact(requests: DataFrame, functions: Mapping[str, str] | None = None) -> DataFrame:
    """Requests and failures per business function; every listed function appears.

    The function map is a parameter-sized table, so broadcasting it is safe;
    the request side is pre-aggregated per endpoint before the join.
    """
    functions = dict(DEFAULT_FUNCTIONS if functions is None else functions)
    spark = requests.sparkSession
    mapping = spark.createDataFrame(list(functions.items()), "endpoint string, function string")
    per_endpoint = (
        requests.filter(F.col("endpoint").isin(*functions.keys()))
        .groupBy("endpoint")
        .agg(F.count("*").alias("requests"), F.count_if(F.col("is_error")).cast("long").alias("failures"))
    )
    joined = F.broadcast(mapping).join(per_endpoint, "endpoint", "left")
    return joined.groupBy("function").agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def wrong_method_calls(requests: DataFrame,
                       allowed: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Failed calls per address, endpoint and method that break the endpoint's method contract.

    The contract is a small literal map; it is inlined as a CASE expression, so
    no join is needed at all.
    """
    allowed = dict(DEFAULT_ALLOWED_METHODS if allowed is None else allowed)
    endpoint, method = F.col("endpoint"), F.col("method")
    breaks = F.lit(False)
    for ep, methods in allowed.items():
        breaks = breaks | ((endpoint == ep) & ~method.isin(*methods))
    rows = requests.filter(
        F.col("is_error") & endpoint.isin(*allowed.keys()) & method.isNotNull() & breaks
    )
    return rows.groupBy("ip", "endpoint", "method").agg(F.count("*").alias("failures"))


def client_activity_profile(requests: DataFrame) -> DataFrame:
    """Per stored client address: traffic, errors, endpoints touched, first and last seen, origin."""
    rows = requests.filter(F.col("ip").isNotNull())
    return rows.groupBy("ip").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("is_error")).cast("long").alias("errors"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).select(
        "ip", "requests", "errors",
        (F.col("errors") * 100.0 / F.col("requests")).alias("error_pct"),
        "endpoints", "first_seen", "last_seen",
        ip_origin(F.col("ip")).alias("origin"),
    )


def late_arrivals(requests: DataFrame, late_after: str = "5 minutes") -> DataFrame:
    """Per event day: rows, rows arriving later than ``late_after``, and the worst delay."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    is_late = F.col("ingested_at") > F.col("timestamp") + F.expr(f"INTERVAL {late_after}")
    agg = requests.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(is_late).cast("long").alias("late_rows"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return agg.select(
        "day", "rows", "late_rows",
        (F.col("late_rows") * 100.0 / F.col("rows")).alias("late_pct"),
        (F.col("max_delay_us") / F.lit(1e6)).alias("max_delay_s"),
    )


def incident_context(requests: DataFrame, cluster_states: DataFrame, service_states: DataFrame) -> DataFrame:
    """Each hour's API availability next to cluster and service failures in that hour.

    Each input is reduced to one row per hour before the join, so the joins
    only ever see the hourly series.
    """
    def hour(c):
        return F.date_trunc("hour", c).alias("bucket_start")

    api = requests.groupBy(hour("timestamp")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("is_error")).cast("long").alias("errors"),
    )
    status = F.col("status")
    cluster = cluster_states.groupBy(hour("ts")).agg(
        F.count_if(~F.coalesce(status.isin("green", "yellow"), F.lit(False))).cast("long").alias("cluster_bad")
    )
    service = service_states.groupBy(hour("ts")).agg(
        F.count_if(F.col("active") == F.lit(False)).cast("long").alias("service_down")
    )
    joined = api.join(cluster, "bucket_start", "left").join(service, "bucket_start", "left")
    return joined.select(
        "bucket_start", "requests", "errors",
        safe_pct(F.col("requests") - F.col("errors"), F.col("requests")).alias("availability_pct"),
        F.coalesce("cluster_bad", F.lit(0)).cast("long").alias("cluster_bad"),
        F.coalesce("service_down", F.lit(0)).cast("long").alias("service_down"),
    )


def endpoint_error_anomalies(requests: DataFrame, min_errors: int = 5, min_hours: int = 12,
                             sigmas: float = 3.0) -> DataFrame:
    """Endpoint-hours whose error rate jumps far above the endpoint's previous day.

    The baseline is a range frame over the previous 24 hours of the
    endpoint's hourly series; windows are partitioned by endpoint, and each
    partition holds one row per hour, so its size follows the time span.
    """
    hourly = requests.filter(F.col("endpoint").isNotNull()).groupBy(
        "endpoint", F.date_trunc("hour", "timestamp").alias("bucket_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("is_error")).cast("long").alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("requests"))
    day = (
        Window.partitionBy("endpoint")
        .orderBy(F.unix_seconds("bucket_start"))
        .rangeBetween(-24 * 3600, -3600)
    )
    with_base = hourly.select(
        "*",
        F.count("error_rate").over(day).alias("baseline_hours"),
        F.avg("error_rate").over(day).alias("baseline_mean"),
        F.stddev_pop("error_rate").over(day).alias("baseline_std"),
    )
    flagged = with_base.filter(
        (F.col("baseline_hours") >= min_hours)
        & (F.col("errors") >= min_errors)
        & (F.col("error_rate") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    )
    return flagged.select(
        "endpoint", "bucket_start", "requests", "errors", "error_rate", "baseline_mean", "baseline_std"
    )


def approx_distinct_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests and approximate distinct client addresses per endpoint and UTC day.

    HyperLogLog++ sketches merge across partitions; ``rsd`` 1% keeps each
    estimate well inside 5% of the true count.
    """
    return requests.filter(F.col("endpoint").isNotNull()).groupBy(
        "endpoint", F.to_date("timestamp").alias("day")
    ).agg(
        F.count("*").alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("long").alias("distinct_ips"),
    )


def noisiest_address(by_ip: DataFrame) -> DataFrame:
    """The row of ``errors_by_ip`` with most errors, ties to the smallest address."""
    ranked = by_ip.orderBy(F.desc("errors"), F.asc("ip")).limit(1)
    return ranked.select(F.col("ip").alias("top_ip"), F.col("errors").alias("top_ip_errors"))




def contract_violations_by_hour(requests: DataFrame, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Calls per address and hour whose method an endpoint does not take, whether or not they failed.

    Shows when a misconfigured client started and stopped.
    """
    rules = allowed or {"/api/login": ["POST"], "/api/transfer": ["POST"]}
    breaks = F.lit(False)
    for endpoint, methods in rules.items():
        breaks = breaks | ((F.col("endpoint") == endpoint) & ~F.col("method").isin(*methods))
    return requests.filter(breaks).groupBy("ip", F.date_trunc("hour", "timestamp").alias("bucket_start")).agg(
        F.count("*").alias("violations"), F.count_if(F.col("is_error")).cast("long").alias("failures"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above. ORIGIN_SQL is the address classification as an expression.

_ADDR = r"regexp_replace(ip, '^\s+|\s+$', '', 'g')"
_PART = r"TRY_CAST(regexp_extract(" + _ADDR + r", '^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$', {i}) AS INTEGER)"
_IS_V4 = (
    r"(regexp_matches(" + _ADDR + r", '^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$') AND "
    + " AND ".join(_PART.replace("{i}", str(i)) + " <= 255" for i in (1, 2, 3, 4)) + ")"
)
ORIGIN_SQL = (
    "CASE WHEN contains(" + _ADDR + ", ':') THEN 'External' "
    "WHEN " + _IS_V4 + " AND (" + _PART.replace("{i}", "1") + " = 10 OR (" + _PART.replace("{i}", "1") + " = 172 AND "
    + _PART.replace("{i}", "2") + " BETWEEN 16 AND 31) OR (" + _PART.replace("{i}", "1") + " = 192 AND "
    + _PART.replace("{i}", "2") + " = 168)) THEN 'Internal' "
    "WHEN " + _IS_V4 + " THEN 'External' ELSE NULL END"
)

CLASSIFY_IP_ORIGIN_SQL = f"""
SELECT timezone('UTC', "timestamp") AS "timestamp", ip, method, endpoint, status, response_ms, bytes,
       is_error, timezone('UTC', ingested_at) AS ingested_at, {ORIGIN_SQL} AS origin
FROM api_requests
"""

ERRORS_BY_IP_SQL = f"""
SELECT ip, errors, CAST(errors AS DOUBLE) * 100 / CAST(sum(errors) OVER () AS DOUBLE) AS share_pct,
       {ORIGIN_SQL} AS origin
FROM (SELECT ip, CAST(count(*) AS BIGINT) AS errors FROM api_requests
      WHERE is_error AND ip IS NOT NULL GROUP BY ip)
"""

ERROR_ORIGIN_SHARE_SQL = f"""
SELECT origin, errors, CAST(errors AS DOUBLE) * 100 / CAST(sum(errors) OVER () AS DOUBLE) AS pct
FROM (SELECT {ORIGIN_SQL} AS origin, CAST(count(*) AS BIGINT) AS errors FROM api_requests
      WHERE is_error GROUP BY 1)
"""

ERROR_LATENCY_RANGE_SQL = """
SELECT ip, CAST(count(*) AS BIGINT) AS errors, min(response_ms) AS min_response_ms,
       max(response_ms) AS max_response_ms
FROM api_requests WHERE is_error GROUP BY ip
"""

INCIDENT_IMPACT_SQL = """
SELECT f.function, CAST(count(r.endpoint) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE r.is_error) AS BIGINT) AS failures
FROM (VALUES ('/api/transfer', 'payment transfers'), ('/api/login', 'logins')) f(endpoint, function)
LEFT JOIN api_requests r ON r.endpoint = f.endpoint
GROUP BY f.function
"""

WRONG_METHOD_CALLS_SQL = """
SELECT ip, endpoint, method, CAST(count(*) AS BIGINT) AS failures FROM api_requests
WHERE is_error AND endpoint IN ('/api/login', '/api/transfer') AND method IS NOT NULL AND method <> 'POST'
GROUP BY ip, endpoint, method
"""

CLIENT_ACTIVITY_PROFILE_SQL = f"""
SELECT ip, requests, errors, CAST(errors AS DOUBLE) * 100 / CAST(requests AS DOUBLE) AS error_pct,
       endpoints, first_seen, last_seen, {ORIGIN_SQL} AS origin
FROM (SELECT ip, CAST(count(*) AS BIGINT) AS requests,
             CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors,
             CAST(count(DISTINCT endpoint) AS BIGINT) AS endpoints,
             timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen
      FROM api_requests WHERE ip IS NOT NULL GROUP BY ip)
"""

LATE_ARRIVALS_SQL = """
SELECT day, rows, late_rows, CAST(late_rows AS DOUBLE) * 100 / CAST(rows AS DOUBLE) AS late_pct, max_delay_s
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE ingested_at > "timestamp" + INTERVAL 5 MINUTE) AS BIGINT) AS late_rows,
             CAST(max(epoch_us(ingested_at) - epoch_us("timestamp")) AS DOUBLE) / 1e6 AS max_delay_s
      FROM api_requests GROUP BY 1)
"""

INCIDENT_CONTEXT_SQL = """
WITH a AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS bucket_start, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors
  FROM api_requests GROUP BY 1
), c AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS bucket_start,
         CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('green', 'yellow')) AS BIGINT) AS cluster_bad
  FROM cluster_states GROUP BY 1
), s AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS bucket_start,
         CAST(count(*) FILTER (WHERE active = false) AS BIGINT) AS service_down
  FROM service_states GROUP BY 1
)
SELECT a.bucket_start, requests, errors,
       CAST(requests - errors AS DOUBLE) * 100 / CAST(requests AS DOUBLE) AS availability_pct,
       COALESCE(cluster_bad, 0) AS cluster_bad, COALESCE(service_down, 0) AS service_down
FROM a LEFT JOIN c ON a.bucket_start = c.bucket_start LEFT JOIN s ON a.bucket_start = s.bucket_start
"""

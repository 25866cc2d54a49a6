"""Stored hourly summaries of the request stream, kept up to date one ingest day at a time.

A load aggregates the requests that arrived on one day and stores what they add
to each hour as that load's own part. Late requests so reach earlier hours
without history being read again, and repeating a load replaces its part.
Readers add up the parts of the hours they ask for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.sinks import replace_day
from vigil.sources.storage import exists

LOADED, HOUR_DAY = "loaded", "hour_day"  # folders: ingest day of the load, day of the hours in it
REQUEST_PARTS = ("bucket_start timestamp, endpoint string, status int, requests long, errors long, timed_requests long, "
                 "response_ms_sum long, bytes_sum long")
LATENCY_PARTS = "bucket_start timestamp, endpoint string, sketch binary"
SKETCH_K = 2000  # keeps ranks within about 0.2 percent in at most some 50 KB


def ingest_days(requests: DataFrame) -> list[dt.date]:
    """The UTC days on which ``requests`` arrived, oldest first."""
    return sorted(r[0] for r in requests.select(F.to_date("ingested_at")).distinct().collect() if r[0])


def _load(requests: DataFrame, day: dt.date, table: str, summarize: Callable[[DataFrame], DataFrame]) -> None:
    start, end = (F.lit(f"{d} 00:00:00").cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
    arrived = requests.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
    parts = summarize(arrived.withColumn("bucket_start", F.date_trunc("hour", "timestamp")))
    replace_day(parts.withColumns({HOUR_DAY: F.date_format("bucket_start", "yyyy-MM-dd"), LOADED: F.lit(str(day))}),
                table, LOADED, str(day), HOUR_DAY)


def _read(spark: SparkSession, table: str, schema: str, first: dt.date | None, last: dt.date | None) -> DataFrame:
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(f"{schema}, {LOADED} string, {HOUR_DAY} string").parquet(table)
    if first:
        parts = parts.filter(F.col(HOUR_DAY) >= str(first))
    if last:
        parts = parts.filter(F.col(HOUR_DAY) <= str(last))
    return parts.drop(LOADED, HOUR_DAY)


def load_request_day(requests: DataFrame, day: dt.date, table: str) -> None:
    """Store what the requests ingested on ``day`` (UTC) add to the hourly request summary."""
    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value.cast("long")), F.lit(0)).cast("long").alias(name)

    _load(requests, day, table, lambda rows: rows.groupBy("bucket_start", "endpoint", "status").agg(
        F.count("*").alias("requests"), F.count_if(F.col("is_error")).cast("long").alias("errors"),
        F.count("response_ms").alias("timed_requests"), total(F.col("response_ms"), "response_ms_sum"),
        total(F.col("bytes"), "bytes_sum")))


def request_summary(spark: SparkSession, table: str, first: dt.date | None = None,
                    last: dt.date | None = None) -> DataFrame:
    """Requests per hour, endpoint and status from ``first`` to ``last`` day (UTC, both included)."""
    parts = _read(spark, table, REQUEST_PARTS, first, last)
    return parts.groupBy("bucket_start", "endpoint", "status").agg(
        *[F.sum(c).alias(c) for c in ("requests", "errors", "timed_requests", "response_ms_sum", "bytes_sum")])


def load_latency_day(requests: DataFrame, day: dt.date, table: str) -> None:
    """Store response-time sketches per endpoint and hour of the requests ingested on ``day`` (UTC)."""
    _load(requests.filter("response_ms is not null and endpoint is not null and timestamp is not null"), day, table,
          lambda rows: rows.groupBy("bucket_start", "endpoint").agg(
              F.kll_sketch_agg_bigint(F.col("response_ms").cast("long"), F.lit(SKETCH_K)).alias("sketch")))


def latency_percentiles(spark: SparkSession, table: str, unit: str = "week", first: dt.date | None = None,
                        last: dt.date | None = None) -> DataFrame:
    """Calls and response-time percentiles per endpoint and ``unit`` (hour, day, week, month) from stored sketches alone.

    Weeks begin on Monday. Percentiles are values that occurred, with a rank within 1 percent of the exact one.
    """
    parts = _read(spark, table, LATENCY_PARTS, first, last)
    merged = parts.groupBy(F.date_trunc(unit, "bucket_start").alias("start"), "endpoint").agg(
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_K)).alias("sketch"))
    return merged.select(
        "start", "endpoint", F.kll_sketch_get_n_bigint("sketch").alias("calls"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name)
          for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms"))])


# The request summary as SQL (DuckDB dialect) over all stored requests at once, used to test the loads.
REQUEST_SUMMARY_SQL = """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS bucket_start, endpoint, status,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE is_error) AS BIGINT) AS errors,
       CAST(count(response_ms) AS BIGINT) AS timed_requests,
       CAST(COALESCE(sum(response_ms), 0) AS BIGINT) AS response_ms_sum, CAST(COALESCE(sum(bytes), 0) AS BIGINT) AS bytes_sum
FROM api_requests GROUP BY 1, 2, 3
"""

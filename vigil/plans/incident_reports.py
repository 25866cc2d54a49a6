"""One report for every period in which the API missed its objective."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.network import ip_origin
from vigil.functions.numeric import pct_truncated, safe_pct
from vigil.operators.incidents import ORIGIN_SQL
from vigil.operators.logs import error_lines, with_pattern

REPORTS, BY_ENDPOINT, BY_ADDRESS = "reports", "errors_by_endpoint", "errors_by_address"


def _hour(column: str):
    return F.date_trunc("hour", column)


def breach_hours(requests: DataFrame, target: float = 99) -> DataFrame:
    """The hours of every incident: (start, end, hour, requests, errors).

    An hour is in breach when fewer than ``target`` percent of its requests went
    well. Hours that follow each other without a gap are one incident. The windows
    run over one row per hour of history.
    """
    hourly = requests.groupBy(_hour("timestamp").alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("is_error")).cast("long").alias("errors"))
    bad = hourly.filter((F.col("requests") - F.col("errors")) * 100 < F.lit(target) * F.col("requests"))
    number = F.row_number().over(Window.orderBy("hour"))
    run = bad.withColumn("run", F.unix_seconds("hour") - 3600 * number)
    whole = Window.partitionBy("run")
    return run.select(F.min("hour").over(whole).alias("start"),
                      (F.max("hour").over(whole) + F.expr("INTERVAL 1 HOUR")).alias("end"), "hour", "requests", "errors")


def file_incident_reports(spark: SparkSession, requests: DataFrame, transactions: DataFrame, customers: DataFrame,
                          out: str, target: float = 99) -> DataFrame:
    """Find every incident, write its report and its errors per endpoint and per address, and return the reports.

    Requests and transactions meet incidents on the hours that these consist of,
    which is a plain equality join with a table of one row per hour. Errors are
    counted per address and endpoint first, and all three tables follow from that.
    """
    hours = breach_hours(requests, target)
    incidents = hours.groupBy("start", "end").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    of_hour = hours.select("start", "hour")
    counted = requests.filter("is_error").groupBy(_hour("timestamp").alias("hour"), "ip", "endpoint").agg(
        F.count("*").alias("errors")).join(of_hour, "hour").groupBy("start", "ip", "endpoint").agg(
        F.sum("errors").alias("errors"))
    counted.write.parquet(f"{out}/counted")
    counted = spark.read.schema(counted.schema).parquet(f"{out}/counted")
    counted.groupBy("start", "endpoint").agg(F.sum("errors").alias("errors")).write.parquet(f"{out}/{BY_ENDPOINT}")
    by_address = counted.groupBy("start", "ip").agg(F.sum("errors").alias("errors")).withColumn(
        "origin", ip_origin(F.col("ip")))
    by_address.write.parquet(f"{out}/{BY_ADDRESS}")
    by_address = spark.read.schema(by_address.schema).parquet(f"{out}/{BY_ADDRESS}")

    def failures(endpoint: str, name: str):
        return F.sum(F.when(F.col("endpoint") == endpoint, F.col("errors")).otherwise(0)).alias(name)

    functions = counted.groupBy("start").agg(failures("/api/transfer", "transfer_failures"),
                                             failures("/api/login", "login_failures"))
    # Most errors, then the smallest address: the least pair of negated count and address.
    origins = by_address.groupBy("start").agg(
        F.sum(F.when(F.col("origin") == "Internal", F.col("errors")).otherwise(0)).alias("internal_errors"),
        F.min(F.when(F.col("ip").isNotNull(), F.struct((-F.col("errors")).alias("fewest"), "ip"))).alias("top"))
    accounts = transactions.filter("status = 'failed'").select(_hour("created_at").alias("hour"), "account_number").join(
        of_hour, "hour").select("start", "account_number").distinct()
    affected = accounts.join(customers.select("account_number"), "account_number").groupBy("start").agg(
        F.count("*").alias("customers_affected"))
    reports = incidents.join(functions, "start", "left").join(origins, "start", "left").join(affected, "start", "left").select(
        "start", "end", "requests", "errors",
        pct_truncated(F.col("requests") - F.col("errors"), F.col("requests")).alias("availability_pct"),
        "transfer_failures", "login_failures", safe_pct(F.col("internal_errors"), F.col("errors")).alias("internal_error_pct"),
        F.col("top.ip").alias("top_ip"), (-F.col("top.fewest")).alias("top_ip_errors"),
        F.coalesce("customers_affected", F.lit(0)).cast("long").alias("customers_affected"))
    reports.write.parquet(f"{out}/{REPORTS}")
    return spark.read.schema(reports.schema).parquet(f"{out}/{REPORTS}")


def incident_log_patterns(requests: DataFrame, lines: DataFrame, target: float = 99, baseline_hours: int = 24) -> DataFrame:
    """Error log patterns seen during each incident, set against the hours before it.

    ``surge`` compares their lines per hour with those of the ``baseline_hours`` before the
    incident, and is null for a pattern that is new. Incidents begin and end on
    the hour, so lines are counted per hour once and meet incidents by equality.
    """
    incidents = breach_hours(requests, target).select("start", "end").distinct()
    hour = F.expr("INTERVAL 1 HOUR")
    hours = incidents.select("start", "end", F.explode(F.sequence(
        F.col("start") - F.expr(f"INTERVAL {baseline_hours} HOURS"), F.col("end") - hour, hour)).alias("hour"))
    counted = with_pattern(error_lines(lines)).groupBy(
        _hour("event_ts").alias("hour"), "log_type", "pattern", "host").agg(F.count("*").alias("n"))
    during = F.col("hour") >= F.col("start")
    found = counted.join(hours, "hour").groupBy("start", "end", "log_type", "pattern").agg(
        F.sum(F.when(during, F.col("n")).otherwise(0)).alias("lines"), F.count_distinct(F.when(during, F.col("host"))).alias("hosts"),
        F.sum(F.when(~during, F.col("n")).otherwise(0)).alias("baseline_lines")).filter("lines > 0")
    length = (F.unix_seconds("end") - F.unix_seconds("start")) / 3600
    return found.withColumn("surge", F.when(F.col("baseline_lines") > 0, (F.col("lines") / length) / (
        F.col("baseline_lines") / baseline_hours)))


# The reports as SQL (DuckDB dialect) over the stored tables, used to test the job.
INCIDENT_REPORTS_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', timezone('UTC', "timestamp")) AS hour FROM api_requests),
h AS (SELECT hour, count(*) AS requests, count(*) FILTER (WHERE is_error) AS errors FROM r GROUP BY hour
      HAVING (count(*) - count(*) FILTER (WHERE is_error)) * 100 < 99 * count(*)),
g AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour) AS run FROM h),
i AS (SELECT min(hour) AS start, max(hour) + INTERVAL 1 HOUR AS "end", sum(requests) AS requests, sum(errors) AS errors
      FROM g GROUP BY run),
e AS (SELECT i.start, r.endpoint, r.ip, {ORIGIN_SQL} AS origin FROM r JOIN i ON r.hour >= i.start AND r.hour < i."end"
      WHERE r.is_error),
t AS (SELECT start, ip, count(*) AS n, row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, ip) AS place
      FROM e WHERE ip IS NOT NULL GROUP BY start, ip),
c AS (SELECT i.start, count(*) AS n FROM i JOIN customers k ON EXISTS (
        SELECT 1 FROM bank_transactions b WHERE b.account_number = k.account_number AND b.status = 'failed'
        AND timezone('UTC', b.created_at) >= i.start AND timezone('UTC', b.created_at) < i."end") GROUP BY i.start)
SELECT i.start, i."end", CAST(i.requests AS BIGINT) AS requests, CAST(i.errors AS BIGINT) AS errors,
       CAST((i.requests - i.errors) * 10000 // i.requests AS DOUBLE) / 100 AS availability_pct,
       CAST((SELECT count(*) FROM e WHERE e.start = i.start AND endpoint = '/api/transfer') AS BIGINT) AS transfer_failures,
       CAST((SELECT count(*) FROM e WHERE e.start = i.start AND endpoint = '/api/login') AS BIGINT) AS login_failures,
       CAST((SELECT count(*) FROM e WHERE e.start = i.start AND origin = 'Internal') AS DOUBLE) * 100 / CAST(i.errors AS DOUBLE)
         AS internal_error_pct,
       t.ip AS top_ip, t.n AS top_ip_errors, COALESCE(c.n, 0) AS customers_affected
FROM i LEFT JOIN t ON t.start = i.start AND t.place = 1 LEFT JOIN c ON c.start = i.start
"""

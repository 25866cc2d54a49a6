"""Whole batch jobs built from the operators.

Each job writes its tables under paths it is given and returns what it
wrote, read back from storage: the read-back both proves the write and cuts
the lineage, so a lost executor never recomputes the job from raw input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import compliance, health, incidents, logs, requests as req, slo, transactions
from vigil.operators.metrics import label_metric_samples
from vigil.sources import sinks
from vigil.sources.json_events import decode_json_events
from vigil.sources.schemas import API_REQUESTS, HEALTH_EVENTS, JSON_REQUEST_EVENT
from vigil.sources.storage import exists
from vigil.sources.tables import api_logs
from vigil.sources.text import file_lines, shipped_files

STRUCTURED_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    *[T.StructField(n, T.StringType()) for n in (
        "day", "month", "monthday", "time", "year", "module", "severity",
        "syslog_timestamp", "hostname", "program")],
    T.StructField("pid", T.LongType()),
    T.StructField("tid", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("syslog_message", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("index", T.StringType()),
])

DECODED_EVENT = T.StructType(list(JSON_REQUEST_EVENT.fields) + [
    T.StructField("host", T.StringType()), T.StructField("ingest_ts", T.TimestampType()),
])


# ── Log pipeline ──────────────────────────────────────────────────────────────

def log_ingest_batch(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Structure and tag every shipped line and append it to its daily folder.

    Nothing is dropped or deduplicated; the index date is the UTC ingest date.
    Returns the folder's content read back.
    """
    records = sinks.with_index(logs.structure_logs(lines))
    sinks.write_daily_logs(records, out)
    return sinks.read_daily_logs(spark, out, STRUCTURED_SCHEMA)


def ingest_log_files(spark: SparkSession, files: str, log_types: Mapping[str, str], out: str) -> DataFrame:
    """Structure, tag and store every line of the log files under ``files``; see ``shipped_files``."""
    return log_ingest_batch(spark, file_lines(shipped_files(spark.read, files, log_types)), out)


def write_daily_report(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Route structured records to <log_type>-<yyyy.MM.dd> folders and count what each holds."""
    written = log_ingest_batch(spark, lines, out)
    return written.groupBy("index").agg(F.count("*").alias("rows")).select(
        "index",
        F.regexp_extract("index", r"^(.*)-\d{4}\.\d{2}\.\d{2}$", 1).alias("log_type"),
        F.regexp_extract("index", r"(\d{4}\.\d{2}\.\d{2})$", 1).alias("log_date"),
        "rows",
    )


def backfill_daily_logs(spark: SparkSession, lines: DataFrame, out: str,
                        days: Sequence[dt.date | str]) -> DataFrame:
    """Rebuild the daily folders of ``days`` (UTC ingest dates) from raw lines.

    Each listed day's folder is replaced as a whole, so a log type that the
    rebuild no longer has is gone too; a re-run gives the same content. Every
    day scans only the lines ingested on it. Returns the rows now stored for
    those days.
    """
    wanted = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in days})
    for day in wanted:
        start, end = (F.lit(f"{d} 00:00:00").cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
        chosen = lines.filter((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < end))
        records = sinks._partitioned(sinks.with_index(logs.structure_logs(chosen)))
        sinks.replace_day(records, out, sinks.LOG_DATE, day.strftime("%Y.%m.%d"),
                          sinks.LOG_KIND, sinks.LOG_LOAD)
    stamps = [d.strftime("%Y.%m.%d") for d in wanted]
    stored = spark.read.schema(sinks.daily_schema(STRUCTURED_SCHEMA)).parquet(out).filter(F.col(sinks.LOG_DATE).isin(*stamps))
    return stored.select(*STRUCTURED_SCHEMA.fieldNames())


def json_event_ingest(spark: SparkSession, lines: DataFrame, request_table: str,
                      quarantine_table: str) -> DataFrame:
    """Decode tcp JSON lines; good events go to the request table, bad ones to quarantine.

    The decoded rows are checkpointed once so both writes read the same
    result. ``is_error`` is kept as sent. Returns the rows appended.
    """
    decoded = decode_json_events(lines).checkpoint()
    bad_schema = T.StructType([
        T.StructField("host", T.StringType()), T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ])
    good = decoded.filter(F.col("corrupt_record").isNull())
    bad = decoded.filter(F.col("corrupt_record").isNotNull()).select(
        "host", "ingest_ts", F.col("corrupt_record").alias("message")
    )
    sinks.append_events(bad, quarantine_table, bad_schema)
    batch = sinks.append_events(good, request_table, DECODED_EVENT)
    return spark.read.schema(DECODED_EVENT).parquet(batch)


def request_event_append(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """Append request events as given; returns exactly the rows appended."""
    batch = sinks.append_events(events, table, API_REQUESTS)
    return spark.read.schema(API_REQUESTS).parquet(batch)


# ── Monitoring and investigation ─────────────────────────────────────────────

REPORT_ENTRY = "array<struct<endpoint:string,errors:bigint>>"


def error_monitor_report(requests: DataFrame, threshold: int = 2, size: int = 10) -> DataFrame:
    """One monitor run: all-time error count, threshold verdict and top endpoints.

    Count and breakdown read the same DataFrame, whose file listing is fixed
    when it is created, so both see one snapshot. The breakdown holds at
    most ``size`` rows before it is folded into an array.
    """
    total = req.error_count(requests).select("errors").scalar()
    top = req.errors_by_endpoint(requests, size)
    folded = top.agg(
        F.array_sort(F.collect_list(F.struct("rank", "endpoint", "errors"))).alias("ranked")
    )
    by_endpoint = F.transform(
        F.coalesce(F.col("ranked"), F.array().cast("array<struct<rank:int,endpoint:string,errors:bigint>>")),
        lambda e: F.struct(e["endpoint"].alias("endpoint"), e["errors"].alias("errors")),
    ).cast(REPORT_ENTRY)
    return folded.select(
        total.alias("total_errors"),
        F.lit(threshold).cast("long").alias("threshold"),
        F.when(total > threshold, "ALERT").otherwise("OK").alias("verdict"),
        by_endpoint.alias("by_endpoint"),
    )


def record_monitor_report(spark: SparkSession, requests: DataFrame, table: str,
                          threshold: int = 2, size: int = 10) -> DataFrame:
    """Run the monitor once and append its report row, stamped with the run time."""
    report = error_monitor_report(requests, threshold, size)
    stamped = report.withColumn("run_at", F.current_timestamp())
    schema = T.StructType([
        T.StructField("total_errors", T.LongType()), T.StructField("threshold", T.LongType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("by_endpoint", T.ArrayType(T.StructType([
            T.StructField("endpoint", T.StringType()), T.StructField("errors", T.LongType())]))),
        T.StructField("run_at", T.TimestampType()),
    ])
    batch = sinks.append_events(stamped, table, schema)
    return spark.read.schema(schema).parquet(batch).drop("run_at")


def db_investigation_report(spark: SparkSession, tx: DataFrame, customers: DataFrame,
                            requests: DataFrame, out: str) -> DataFrame:
    """The five investigation queries on one snapshot, each saved as a named table.

    The three input DataFrames are created once and shared, so every query
    reads the same file listing. Returns each query's row count, counted
    from the saved tables.
    """
    logs_view = api_logs(requests)
    results = {
        "transaction_status_share": transactions.transaction_status_share(tx),
        "failed_transactions": transactions.failed_transactions(tx),
        "slow_api_calls": slow_api_calls(logs_view),
        "endpoint_availability": slo.endpoint_availability(logs_view),
        "customers_with_failures": transactions.customers_with_failures(customers, tx),
    }
    counts = None
    for name, df in results.items():
        path = f"{out.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        row = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("query"), "rows"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def slow_api_calls(api_logs_view: DataFrame, over_ms: int = 500) -> DataFrame:
    """Calls strictly slower than ``over_ms``, slowest first."""
    return api_logs_view.filter(F.col("response_ms") > over_ms).select(
        "endpoint", "method", "status_code", "response_ms", "ip_address", "created_at"
    ).orderBy(F.desc("response_ms"))


def incident_error_analysis(requests: DataFrame, target: float = 99) -> DataFrame:
    """One row of incident findings over all requests.

    Each finding is a scalar subquery over the same request DataFrame, so the
    row is assembled without joins and every figure sees the same snapshot.
    """
    base = requests.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_error")).cast("long").alias("errors"),
        F.min(F.when(F.col("is_error"), F.col("response_ms"))).alias("min_error_ms"),
        F.max(F.when(F.col("is_error"), F.col("response_ms"))).alias("max_error_ms"),
    )
    from vigil.functions.numeric import pct_truncated

    origin = incidents.error_origin_share(requests)
    internal = origin.agg(
        F.coalesce(F.max(F.when(F.col("origin") == "Internal", F.col("pct"))), F.lit(0.0))
    ).scalar()
    top = incidents.noisiest_address(incidents.errors_by_ip(requests))
    top_ip = top.select("top_ip").scalar()
    top_errors = top.select("top_ip_errors").scalar()
    wrong = incidents.wrong_method_calls(requests).filter(F.col("ip").isNotNull()).agg(
        F.array_sort(F.collect_set("ip"))
    ).scalar()
    pct = pct_truncated(F.col("total") - F.col("errors"), F.col("total"))
    return base.select(
        F.when(F.col("total") > 0, F.col("total")).alias("total"),
        F.when(F.col("total") > 0, F.col("errors")).alias("errors"),
        pct.alias("availability_pct"),
        F.when(F.col("total") > 0, F.when(pct < F.lit(float(target)), "FAIL").otherwise("PASS")).alias("verdict"),
        F.when(F.col("errors") > 0, internal).alias("internal_error_pct"),
        top_ip.alias("top_ip"),
        top_errors.alias("top_ip_errors"),
        "min_error_ms", "max_error_ms",
        wrong.alias("wrong_method_ips"),
    )


def record_incident_findings(spark: SparkSession, requests: DataFrame, table: str) -> DataFrame:
    """Write the incident findings table and return its row."""
    findings = incident_error_analysis(requests)
    findings.write.mode("errorifexists").parquet(table)
    return spark.read.schema(findings.schema).parquet(table)


# ── Health and compliance ────────────────────────────────────────────────────

def health_check_round(spark: SparkSession, samples: DataFrame, processes: DataFrame,
                       services: DataFrame, clusters: DataFrame, table: str) -> DataFrame:
    """Run every check over collected telemetry and append the events.

    No remedy is carried out. Running twice appends twice. Returns the
    events this round appended.
    """
    events = health.health_events(samples, processes, services, clusters)
    batch = sinks.append_events(events, table, HEALTH_EVENTS)
    return spark.read.schema(HEALTH_EVENTS).parquet(batch)


VIOLATION_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("detail", T.StringType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("missing_packages", T.LongType()),
    T.StructField("banned_packages", T.LongType()),
    T.StructField("permission_violations", T.LongType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])

# Columns of the stored report besides its own: the audit that wrote the row, and the host's folder.
REPORT_AUDIT, REPORT_BUCKET, REPORT_BUCKETS = "audit", "bucket", 64


def compliance_audit(spark: SparkSession, facts: DataFrame, violations_table: str,
                     report_table: str) -> DataFrame:
    """Check every host, record each violation, and upsert one status row per host.

    Violations are computed once and checkpointed; the report counts them, so
    the status is measured, never a constant. The report table deals hosts into
    a fixed number of folders. An audit rewrites those of its hosts, with its
    own rows and the stored rows of the folders' other hosts. Returns this
    audit's report rows.
    """
    missing = compliance.missing_packages(facts)
    banned = compliance.banned_packages(facts)
    drift = compliance.permission_drift(facts)
    found = (
        missing.select("host", F.lit("missing_package").alias("kind"), F.col("package").alias("item"),
                       F.lit(None).cast("string").alias("detail"))
        .unionByName(banned.select("host", F.lit("banned_package").alias("kind"),
                                   F.col("package").alias("item"), F.lit(None).cast("string").alias("detail")))
        .unionByName(drift.select("host", F.lit("permission").alias("kind"), F.col("path").alias("item"),
                                  F.col("issue").alias("detail")))
    ).checkpoint()
    sinks.append_events(found, violations_table, VIOLATION_SCHEMA)
    report = compliance.compliance_report(
        facts,
        found.filter(F.col("kind") == "missing_package"),
        found.filter(F.col("kind") == "banned_package"),
        found.filter(F.col("kind") == "permission"),
    )
    audit = uuid.uuid4().hex
    fresh = report.withColumns({REPORT_BUCKET: F.pmod(F.xxhash64("host"), F.lit(REPORT_BUCKETS)).cast("int"),
                                REPORT_AUDIT: F.lit(audit)}).checkpoint()
    rows = fresh
    if exists(spark, report_table):
        touched = [r[0] for r in fresh.select(REPORT_BUCKET).distinct().collect()]
        stored = _stored_report(spark, report_table).filter(F.col(REPORT_BUCKET).isin(touched))
        audited = fresh.select(F.col("host").alias("audited"))
        kept = stored.join(audited, F.col("host").eqNullSafe(F.col("audited")), "left_anti")
        rows = fresh.unionByName(kept.checkpoint())  # the write replaces the files that these rows come from
    (
        rows.hint("rebalance", REPORT_BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(REPORT_BUCKET)
        .parquet(report_table)
    )
    written = _stored_report(spark, report_table).filter(F.col(REPORT_AUDIT) == audit)
    return written.filter(F.col("host").isNotNull()).select(*REPORT_SCHEMA.fieldNames())


def _stored_report(spark: SparkSession, report_table: str) -> DataFrame:
    return spark.read.schema(T.StructType([
        *REPORT_SCHEMA.fields, T.StructField(REPORT_AUDIT, T.StringType()), T.StructField(REPORT_BUCKET, T.IntegerType()),
    ])).parquet(report_table)


def read_compliance_report(spark: SparkSession, report_table: str) -> DataFrame:
    """Current compliance status of every host ever audited."""
    return _stored_report(spark, report_table).select(*REPORT_SCHEMA.fieldNames())


# ── Metrics ──────────────────────────────────────────────────────────────────

METRIC_TABLE_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("step_ts", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])


def read_metric_table(spark: SparkSession, table: str) -> DataFrame:
    """The labelled per-step metric table, without its partition columns."""
    full = T.StructType(list(METRIC_TABLE_SCHEMA.fields) + [
        T.StructField("day", T.StringType()), T.StructField("job_part", T.StringType()),
    ])
    if not exists(spark, table):
        return spark.createDataFrame([], METRIC_TABLE_SCHEMA)
    return spark.read.schema(full).parquet(table).select(*METRIC_TABLE_SCHEMA.fieldNames())


def metric_ingest(spark: SparkSession, samples: DataFrame, targets: DataFrame, table: str,
                  step: str = "15 seconds") -> DataFrame:
    """Merge one batch of scraped samples into the day- and job-partitioned step table.

    The batch is reduced to one row per series and step. The days it touches
    are read, merged with it by the same "latest wins" rule, labelled by the
    targets as they are now, and written back as whole days, so a series whose
    job changed leaves its old job's folder. Loading batches in any order, or
    twice, gives the same final content. Returns the whole table.
    """
    full = T.StructType(list(METRIC_TABLE_SCHEMA.fields) + [
        T.StructField("day", T.StringType()), T.StructField("job_part", T.StringType()),
    ])
    batch = label_metric_samples(samples, targets, step).withColumn(
        "day", F.date_format("step_ts", "yyyy-MM-dd")).checkpoint()
    days = sorted(r.day for r in batch.select("day").distinct().collect())
    combined = batch
    if exists(spark, table):
        stored = spark.read.schema(full).parquet(table).filter(F.col("day").isin(*days))
        combined = batch.unionByName(stored.drop("job_part"))
    jobs_now = targets.select(F.col("target").alias("instance"), F.col("job_name").alias("job")).distinct()
    merged = (
        combined.groupBy("instance", "metric", "step_ts", "day").agg(F.max(F.struct("ts", "value")).alias("w"))
        .join(jobs_now, "instance", "left")
        .select("job", "instance", "metric", "step_ts", "w.ts", "w.value", "day",
                F.coalesce("job", F.lit("__none__")).alias("job_part"))
        .checkpoint()
    )
    for day in days:
        sinks.replace_day(merged.filter(F.col("day") == day), table, "day", day, "job_part")
    return read_metric_table(spark, table)

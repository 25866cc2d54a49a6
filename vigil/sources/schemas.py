"""Explicit schemas of every input table.

Jobs read with these schemas instead of inferring them, so a file with an
unexpected column type fails loudly instead of silently changing a plan.
"""

from pyspark.sql import types as T

API_REQUESTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response_ms", T.IntegerType()),
    T.StructField("bytes", T.IntegerType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LOG_LINES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

HOST_SAMPLES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("disk_pct", T.DoubleType()),
    T.StructField("memory_pct", T.DoubleType()),
    T.StructField("load1", T.DoubleType()),
])

PROCESS_SAMPLES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("memory_percent", T.DoubleType()),
])

SERVICE_STATES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("restart_ok", T.BooleanType()),
])

CONTAINER_PROBES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("container", T.StringType()),
    T.StructField("running", T.BooleanType()),
])

CONTAINER_STATES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("container", T.StringType()),
    T.StructField("has_healthcheck", T.BooleanType()),
    T.StructField("health", T.StringType()),
    T.StructField("running", T.BooleanType()),
])

CLUSTER_STATES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

SCRAPE_TARGETS = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("scrape_interval_s", T.IntegerType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

HOST_FACTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("group_name", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("balance", T.DecimalType(18, 2)),
])

BANK_TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

HEALTH_EVENTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("action", T.StringType()),
])

# Fields of a request event as the API gateway encodes it in JSON over tcp.
JSON_REQUEST_EVENT = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response_ms", T.IntegerType()),
    T.StructField("bytes", T.IntegerType()),
    T.StructField("is_error", T.BooleanType()),
])

CLIENT_NETWORKS = T.StructType([
    T.StructField("cidr", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("owner", T.StringType()),
])

# Facts of successive audits, with the time at which they were received.
AUDIT_FACTS = T.StructType([*HOST_FACTS.fields, T.StructField("received_at", T.TimestampType())])

TABLES = {
    "client_networks": CLIENT_NETWORKS,
    "audit_facts": AUDIT_FACTS,
    "api_requests": API_REQUESTS,
    "log_lines": LOG_LINES,
    "host_samples": HOST_SAMPLES,
    "process_samples": PROCESS_SAMPLES,
    "service_states": SERVICE_STATES,
    "container_states": CONTAINER_STATES,
    "container_probes": CONTAINER_PROBES,
    "cluster_states": CLUSTER_STATES,
    "scrape_targets": SCRAPE_TARGETS,
    "metric_samples": METRIC_SAMPLES,
    "host_facts": HOST_FACTS,
    "customers": CUSTOMERS,
    "bank_transactions": BANK_TRANSACTIONS,
}

"""Ready-to-run entry points: each takes a session and the folder holding the
tables (one ``<name>.parquet`` dataset per table) and returns the result.

Days and hours are UTC; the entry points set the session time zone to UTC.
Jobs that write take a fresh folder under the session's shared
``spark.checkpoint.dir`` for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import asof, compliance, health, incidents, logs, metrics, requests as req, slo, transactions
from vigil.operators.sketches import heavy_hitter_clients as _heavy_hitters
from vigil.operators.owners import client_owners as _client_owners
from vigil.plans import compliance_history as audits
from vigil.plans import incident_reports as reports
from vigil.plans import jobs, summaries
from vigil.sources.json_events import decode_json_events as _decode
from vigil.sources.storage import run_folder
from vigil.sources.tables import api_logs, read_table

# Incident window of the sample data: the outage hour and the fix after it.
INCIDENT_FIXED_AT = "2026-04-06 22:00:00"


def _session(spark: SparkSession) -> SparkSession:
    """UTC session; reliable checkpoints go under the shared folder when one is set."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not spark.sparkContext.getCheckpointDir():
        from vigil.sources.storage import shared_root

        try:
            spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/vigil/rdd-checkpoints")
        except RuntimeError:
            pass  # read-only queries need no checkpoint folder; writing jobs raise in run_folder
    return spark


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(_session(spark), root, name)


# ── Logs ─────────────────────────────────────────────────────────────────────

def structure_logs(spark, root):
    return logs.structure_logs(_t(spark, root, "log_lines"))


def apache_error_table(spark, root):
    return logs.apache_error_table(_t(spark, root, "log_lines"))


def syslog_table(spark, root):
    return logs.syslog_table(_t(spark, root, "log_lines"))


def tag_apache_critical(spark, root):
    return logs.tag_apache_critical(_t(spark, root, "log_lines"))


def tag_syslog_errors(spark, root):
    return logs.tag_syslog_errors(_t(spark, root, "log_lines"))


def parse_failures(spark, root):
    return logs.parse_failures(_t(spark, root, "log_lines"))


def parse_failure_rate(spark, root):
    return logs.parse_failure_rate(_t(spark, root, "log_lines"))


def triage_logs(spark, root):
    return logs.triage_logs(_t(spark, root, "log_lines"))


def syslog_errors_by_program(spark, root):
    return logs.syslog_errors_by_program(_t(spark, root, "log_lines"))


def apache_critical_by_module(spark, root):
    return logs.apache_critical_by_module(_t(spark, root, "log_lines"))


def log_volume_by_host_day(spark, root):
    return logs.log_volume_by_host_day(_t(spark, root, "log_lines"))


def dedupe_log_lines(spark, root):
    return logs.dedupe_log_lines(_t(spark, root, "log_lines"))


def log_event_times(spark, root):
    return logs.log_event_times(_t(spark, root, "log_lines"))


def document_counts(spark, root):
    return logs.document_counts(_t(spark, root, "log_lines"), _t(spark, root, "api_requests"))


def merge_log_sources(spark, root):
    return logs.merge_shipped_and_requests(_t(spark, root, "log_lines"), _t(spark, root, "api_requests"))


def decode_json_events(spark, root):
    return _decode(_t(spark, root, "log_lines"))


def log_ingest_batch(spark, root):
    out = run_folder(_session(spark), "log_ingest_batch")
    return jobs.log_ingest_batch(spark, _t(spark, root, "log_lines"), f"{out}/daily_logs")


def write_daily_logs(spark, root):
    out = run_folder(_session(spark), "write_daily_logs")
    return jobs.write_daily_report(spark, _t(spark, root, "log_lines"), f"{out}/daily_logs")


def backfill_daily_logs(spark, root):
    """Load every day, then rebuild two chosen days; returns the rebuilt rows."""
    out = run_folder(_session(spark), "backfill_daily_logs")
    lines = _t(spark, root, "log_lines")
    jobs.log_ingest_batch(spark, lines, f"{out}/daily_logs")
    return jobs.backfill_daily_logs(spark, lines, f"{out}/daily_logs", ["2026-04-06", "2026-04-07"])


def json_event_ingest(spark, root):
    out = run_folder(_session(spark), "json_event_ingest")
    return jobs.json_event_ingest(spark, _t(spark, root, "log_lines"), f"{out}/requests", f"{out}/quarantine")


def request_event_append(spark, root):
    out = run_folder(_session(spark), "request_event_append")
    return jobs.request_event_append(spark, _t(spark, root, "api_requests"), f"{out}/requests")


# ── Requests, monitor and SLO ────────────────────────────────────────────────

def flag_errors(spark, root):
    return req.flag_errors(_t(spark, root, "api_requests"))


def error_requests(spark, root):
    return req.filter_term(_t(spark, root, "api_requests"), "is_error", True)


def requests_in_range(spark, root):
    return req.filter_range(
        _t(spark, root, "api_requests"), "timestamp",
        gte="2026-04-06 20:00:00", lt="2026-04-06 22:00:00",
    )


def status_breakdown(spark, root):
    return req.status_breakdown(_t(spark, root, "api_requests"))


def requests_per_endpoint(spark, root):
    return req.requests_per_endpoint(_t(spark, root, "api_requests"))


def error_count(spark, root):
    return req.error_count(_t(spark, root, "api_requests"))


def error_alert(spark, root):
    return req.error_alert(_t(spark, root, "api_requests"))


def errors_by_endpoint(spark, root):
    return req.errors_by_endpoint(_t(spark, root, "api_requests"))


def error_monitor_report(spark, root):
    out = run_folder(_session(spark), "error_monitor_report")
    return jobs.record_monitor_report(spark, _t(spark, root, "api_requests"), f"{out}/monitor_reports")


def availability_slo(spark, root):
    return slo.availability_slo(_t(spark, root, "api_requests"))


def endpoint_availability(spark, root):
    return slo.endpoint_availability(api_logs(_t(spark, root, "api_requests")))


def slo_timeseries(spark, root):
    return slo.slo_timeseries(_t(spark, root, "api_requests"))


def error_budget_burn(spark, root):
    return slo.error_budget_burn(_t(spark, root, "api_requests"))


def error_burst_windows(spark, root):
    return slo.error_burst_windows(_t(spark, root, "api_requests"))


def recovery_watch(spark, root):
    return slo.recovery_watch(_t(spark, root, "api_requests"), INCIDENT_FIXED_AT)


def latency_percentiles_by_endpoint(spark, root):
    return slo.latency_percentiles_by_endpoint(_t(spark, root, "api_requests"))


def approx_latency_quantiles(spark, root):
    return slo.approx_latency_quantiles(_t(spark, root, "api_requests"))


def slow_api_calls(spark, root):
    return jobs.slow_api_calls(api_logs(_t(spark, root, "api_requests")))


# ── Incidents ────────────────────────────────────────────────────────────────

def classify_ip_origin(spark, root):
    return incidents.classify_ip_origin(_t(spark, root, "api_requests"))


def errors_by_ip(spark, root):
    return incidents.errors_by_ip(_t(spark, root, "api_requests"))


def error_origin_share(spark, root):
    return incidents.error_origin_share(_t(spark, root, "api_requests"))


def error_latency_range(spark, root):
    return incidents.error_latency_range(_t(spark, root, "api_requests"))


def incident_impact(spark, root):
    return incidents.incident_impact(_t(spark, root, "api_requests"))


def wrong_method_calls(spark, root):
    return incidents.wrong_method_calls(_t(spark, root, "api_requests"))


def client_activity_profile(spark, root):
    return incidents.client_activity_profile(_t(spark, root, "api_requests"))


def late_arrivals(spark, root):
    return incidents.late_arrivals(_t(spark, root, "api_requests"))


def incident_context(spark, root):
    return incidents.incident_context(
        _t(spark, root, "api_requests"), _t(spark, root, "cluster_states"), _t(spark, root, "service_states")
    )


def endpoint_error_anomalies(spark, root):
    return incidents.endpoint_error_anomalies(_t(spark, root, "api_requests"))


def approx_distinct_clients(spark, root):
    return incidents.approx_distinct_clients(_t(spark, root, "api_requests"))


def heavy_hitter_clients(spark, root):
    return _heavy_hitters(_t(spark, root, "api_requests"))


def incident_error_analysis(spark, root):
    out = run_folder(_session(spark), "incident_error_analysis")
    return jobs.record_incident_findings(spark, _t(spark, root, "api_requests"), f"{out}/findings")


# ── Banking ──────────────────────────────────────────────────────────────────

def transaction_status_share(spark, root):
    return transactions.transaction_status_share(_t(spark, root, "bank_transactions"))


def failed_transactions(spark, root):
    return transactions.failed_transactions(_t(spark, root, "bank_transactions"))


def customers_with_failures(spark, root):
    return transactions.customers_with_failures(_t(spark, root, "customers"), _t(spark, root, "bank_transactions"))


def failed_transaction_reasons(spark, root):
    return transactions.failed_transaction_reasons(_t(spark, root, "bank_transactions"))


def transaction_failure_by_type_hour(spark, root):
    return transactions.transaction_failure_by_type_hour(_t(spark, root, "bank_transactions"))


def db_investigation_report(spark, root):
    out = run_folder(_session(spark), "db_investigation_report")
    return jobs.db_investigation_report(
        spark, _t(spark, root, "bank_transactions"), _t(spark, root, "customers"),
        _t(spark, root, "api_requests"), out,
    )


# ── Fleet health ─────────────────────────────────────────────────────────────

def disk_health(spark, root):
    return health.disk_health(_t(spark, root, "host_samples"))


def memory_health(spark, root):
    return health.memory_health(_t(spark, root, "host_samples"))


def latest_host_state(spark, root):
    return health.latest_host_state(_t(spark, root, "host_samples"))


def fleet_health_summary(spark, root):
    return health.fleet_health_summary(_t(spark, root, "host_samples"))


def top_memory_process(spark, root):
    return health.top_memory_process(_t(spark, root, "host_samples"), _t(spark, root, "process_samples"))


def service_health(spark, root):
    return health.service_health(_t(spark, root, "service_states"))


def container_health(spark, root):
    return health.container_health(_t(spark, root, "container_states"))


def cluster_health(spark, root):
    return health.cluster_health(_t(spark, root, "cluster_states"))


def _events(spark, root):
    return health.health_events(
        _t(spark, root, "host_samples"), _t(spark, root, "process_samples"),
        _t(spark, root, "service_states"), _t(spark, root, "cluster_states"),
    )


def health_events(spark, root):
    return _events(spark, root)


def health_event_daily_counts(spark, root):
    return health.health_event_daily_counts(_events(spark, root))


def health_level_changes(spark, root):
    return health.health_level_changes(_t(spark, root, "host_samples"))


def service_restart_outcomes(spark, root):
    return health.service_restart_outcomes(_t(spark, root, "service_states"))


def stale_hosts(spark, root):
    return health.stale_hosts(_t(spark, root, "host_samples"))


def health_check_round(spark, root):
    out = run_folder(_session(spark), "health_check_round")
    return jobs.health_check_round(
        spark, _t(spark, root, "host_samples"), _t(spark, root, "process_samples"),
        _t(spark, root, "service_states"), _t(spark, root, "cluster_states"), f"{out}/health_events",
    )


def shift_report(spark, root):
    requests = _t(spark, root, "api_requests")
    docs = logs.document_counts(_t(spark, root, "log_lines"), requests)
    total = docs.filter(F.col("index").isNull()).select("docs").scalar()
    return health.shift_report(
        _t(spark, root, "host_samples"), _t(spark, root, "service_states"),
        _t(spark, root, "container_states"), _t(spark, root, "cluster_states"),
        slo.availability_slo(requests), total,
    )


# ── Compliance ───────────────────────────────────────────────────────────────

def missing_packages(spark, root):
    return compliance.missing_packages(_t(spark, root, "host_facts"))


def banned_packages(spark, root):
    return compliance.banned_packages(_t(spark, root, "host_facts"))


def permission_drift(spark, root):
    return compliance.permission_drift(_t(spark, root, "host_facts"))


def compliance_report(spark, root):
    return compliance.compliance_report(_t(spark, root, "host_facts"))


def compliance_audit(spark, root):
    out = run_folder(_session(spark), "compliance_audit")
    return jobs.compliance_audit(spark, _t(spark, root, "host_facts"), f"{out}/violations", f"{out}/report")


# ── Metrics ──────────────────────────────────────────────────────────────────

def label_metric_samples(spark, root):
    return metrics.label_metric_samples(_t(spark, root, "metric_samples"), _t(spark, root, "scrape_targets"))


def metric_downsample(spark, root):
    return metrics.metric_downsample(_t(spark, root, "metric_samples"))


def counter_rates(spark, root):
    return metrics.counter_rates(_t(spark, root, "metric_samples"))


def target_uptime(spark, root):
    return metrics.target_uptime(_t(spark, root, "scrape_targets"), _t(spark, root, "metric_samples"))


def metric_ingest(spark, root):
    out = run_folder(_session(spark), "metric_ingest")
    return jobs.metric_ingest(
        spark, _t(spark, root, "metric_samples"), _t(spark, root, "scrape_targets"), f"{out}/metric_steps"
    )


def endpoint_contract_violations_by_hour(spark, root):
    return incidents.contract_violations_by_hour(_t(spark, root, "api_requests"))


def container_restart_flapping(spark, root):
    return health.restart_flapping(_t(spark, root, "container_probes"))


# ── Summaries and reports that build on stored results ───────────────────────

def log_error_patterns(spark, root):
    return logs.log_error_patterns(_t(spark, root, "log_lines"))


def host_resources_at_errors(spark, root):
    return asof.host_resources_at_errors(_t(spark, root, "log_lines"), _t(spark, root, "host_samples"))


def dashboard_rollup(spark, root):
    """Load every ingest day into a new request summary, one run a day, and read it back."""
    requests = _t(spark, root, "api_requests")
    out = run_folder(spark, "dashboard_rollup")
    for day in summaries.ingest_days(requests):
        summaries.load_request_day(requests, day, out)
    return summaries.request_summary(spark, out)


def latency_history(spark, root):
    """Load every ingest day into new latency sketches and ask them for each week's percentiles."""
    requests = _t(spark, root, "api_requests")
    out = run_folder(spark, "latency_history")
    for day in summaries.ingest_days(requests):
        summaries.load_latency_day(requests, day, out)
    weeks = summaries.latency_percentiles(spark, out, "week")
    return weeks.select(F.to_date("start").alias("week_start"), "endpoint", "calls", "p50_ms", "p95_ms", "p99_ms")


def incident_reports(spark, root):
    tables = [_t(spark, root, name) for name in ("api_requests", "bank_transactions", "customers")]
    return reports.file_incident_reports(spark, *tables, run_folder(spark, "incident_reports"))


def incident_log_patterns(spark, root):
    return reports.incident_log_patterns(_t(spark, root, "api_requests"), _t(spark, root, "log_lines"))


def client_owners(spark, root):
    return _client_owners(_t(spark, root, "api_requests"), _t(spark, root, "client_networks"))


def metric_grid(spark, root):
    return metrics.metric_grid(_t(spark, root, "metric_samples"))


def disk_fill_forecast(spark, root):
    return health.disk_fill_forecast(_t(spark, root, "host_samples"))


def compliance_history(spark, root):
    """Load the audits week by week, in the order in which they were received, and read the history back."""
    facts = _t(spark, root, "audit_facts")
    out = run_folder(spark, "compliance_history")
    week = F.date_trunc("week", "received_at")
    for (start,) in facts.select(week.cast("string").alias("week")).distinct().orderBy("week").collect():
        audits.load_audits(spark, facts.filter(week == F.lit(start).cast("timestamp")), out)
    return audits.compliance_history(spark, out)

"""Whole jobs: writes read back equal, re-runs are idempotent, upserts replace."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.rows import log_lines, requests
from vigil.operators import logs
from vigil.operators.metrics import label_metric_samples
from vigil.plans import jobs
from vigil.sources.json_events import decode_json_events
from vigil.sources.schemas import HOST_FACTS, METRIC_SAMPLES, SCRAPE_TARGETS

D1 = dt.datetime(2026, 4, 6, 10, 0)
D2 = dt.datetime(2026, 4, 7, 10, 0)


def _lines(spark):
    return log_lines(spark, [
        ("syslog", "2026-04-06T01:52:01+03:00 web-01 a[1]: error x", "h", D1, 1),
        ("syslog", "2026-04-06T01:52:01+03:00 web-01 a[1]: error x", "h", D1, 1),
        ("apache_error", "[Mon Apr 06 01:52:01 2026] [core:crit] [pid 1:tid 2] y", "h", D1, 2),
        (None, '{"ip": "1.2.3.4"}', "h", D2, None),
        ("Syslog", "whatever", "h", D2, 3),
    ])


def _bag(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_log_ingest_reads_back_equal(spark, scratch):
    lines = _lines(spark)
    written = jobs.log_ingest_batch(spark, lines, f"{scratch}/logs")
    expected = logs.structure_logs(lines)
    cols = list(logs.STRUCTURED_COLUMNS)
    assert _bag(written, cols) == _bag(expected, cols)
    assert sorted({r["index"] for r in written.collect()}) == [
        "Syslog-2026.04.07", "apache_error-2026.04.06", "syslog-2026.04.06", "unknown-2026.04.07"]


def test_backfill_replaces_only_listed_days(spark, scratch):
    lines = _lines(spark)
    out = f"{scratch}/logs"
    jobs.log_ingest_batch(spark, lines, out)
    jobs.log_ingest_batch(spark, lines, out)  # a doubled load the backfill must repair
    for _ in range(2):
        rebuilt = jobs.backfill_daily_logs(spark, lines, out, ["2026-04-06"])
    assert rebuilt.count() == 3
    stored = jobs.STRUCTURED_SCHEMA
    from vigil.sources.sinks import read_daily_logs

    everything = read_daily_logs(spark, out, stored)
    per_index = {r["index"]: r["n"] for r in everything.groupBy("index").agg(F.count("*").alias("n")).collect()}
    assert per_index["syslog-2026.04.06"] == 2 and per_index["apache_error-2026.04.06"] == 1
    assert per_index["unknown-2026.04.07"] == 2  # other days untouched


def test_request_append_twice_stores_twice(spark, scratch):
    r = requests(spark, [("a", "GET", "/x", 200, 1, False), ("a", "GET", "/x", 200, 1, False)])
    first = jobs.request_event_append(spark, r, f"{scratch}/req")
    second = jobs.request_event_append(spark, r, f"{scratch}/req")
    assert first.count() == 2 and second.count() == 2
    from vigil.sources.schemas import API_REQUESTS
    from vigil.sources.sinks import read_events

    assert read_events(spark, f"{scratch}/req", API_REQUESTS).count() == 4


def test_json_ingest_splits_good_and_bad(spark, scratch):
    # Made-up tcp lines for the test, including malformed ones.
    msgs = [
        '{"timestamp": "2026-04-06T10:00:00", "ip": "1.2.3.4", "status": 500, "is_error": true}',
        '\ufeff {"timestamp": "2026-04-06T10:00:01", "status": 200, "client": {"ip": "x"}} ',
        '{"timestamp": "2026-04-06T10:00:02", "status": "500"}',
        '{"timestamp": "2026-04-06T10:00:03", "ip": "1.2',
        "",
        "not json",
        '{"ip": "a"} trailing',
        '{"timestamp": "2026-04-06T10:00:04", "ip": 12}',
        '{"timestamp": 1775469600, "ip": "a"}',
        '{"endpoint": {"path": "/x"}}',
    ]
    lines = log_lines(spark, [(None, m) for m in msgs])
    decoded = decode_json_events(lines).collect()
    assert sum(r.corrupt_record is None for r in decoded) == 2
    assert all(r.status is None for r in decoded if r.corrupt_record is not None)
    good = jobs.json_event_ingest(spark, lines, f"{scratch}/req", f"{scratch}/bad")
    assert good.count() == 2
    assert spark.read.parquet(f"{scratch}/bad").count() == 8


def test_metric_ingest_any_batch_order(spark, scratch):
    rows = [(D1 + dt.timedelta(seconds=s), "a:9100", "up", float(v)) for s, v in
            [(0, 1), (3, 0), (16, 1), (20, 0), (40, 1)]]
    t = spark.createDataFrame([("a:9100", "node", "nbo", 15)], SCRAPE_TARGETS)
    first = spark.createDataFrame(rows[:3], METRIC_SAMPLES)
    second = spark.createDataFrame(rows[1:], METRIC_SAMPLES)
    jobs.metric_ingest(spark, second, t, f"{scratch}/m")
    jobs.metric_ingest(spark, first, t, f"{scratch}/m")
    final = jobs.metric_ingest(spark, first, t, f"{scratch}/m")
    want = label_metric_samples(spark.createDataFrame(rows, METRIC_SAMPLES), t)
    cols = ["job", "instance", "metric", "step_ts", "ts", "value"]
    assert _bag(final, cols) == _bag(want, cols)


def test_compliance_audit_upserts_hosts(spark, scratch):
    def facts(host, pkgs):
        return spark.createDataFrame([(host, D1, "package", p, None, None, None, None) for p in pkgs], HOST_FACTS)

    required = ["curl", "wget", "git", "jq", "htop", "net-tools", "sysstat", "unzip"]
    jobs.compliance_audit(spark, facts("a", ["curl"]).unionByName(facts("b", required)),
                          f"{scratch}/v", f"{scratch}/r")
    jobs.compliance_audit(spark, facts("a", required), f"{scratch}/v", f"{scratch}/r")
    report = {r.host: (r.missing_packages, r.status) for r in
              jobs.read_compliance_report(spark, f"{scratch}/r").collect()}
    assert report == {"a": (0, "non-compliant"), "b": (0, "non-compliant")}


def test_compliance_report_has_few_folders_and_keeps_other_hosts(spark, scratch):
    def audit(hosts, package):
        facts = spark.createDataFrame([(h, D1, "package", package, None, None, None, None) for h in hosts], HOST_FACTS)
        return {r.host: r.banned_packages for r in
                jobs.compliance_audit(spark, facts, f"{scratch}/v", f"{scratch}/r").collect()}

    hosts = [f"host-{i}" for i in range(300)]
    assert audit([*hosts, None], "curl") == dict.fromkeys(hosts, 0)
    assert audit([*hosts[:20], "new", None], "telnet") == dict.fromkeys([*hosts[:20], "new"], 1)
    stored = [(r.host, r.banned_packages) for r in jobs.read_compliance_report(spark, f"{scratch}/r").collect()]
    assert Counter(stored) == Counter([*((h, int(i < 20)) for i, h in enumerate(hosts)), ("new", 1), (None, 0)])
    assert len([f for f in os.listdir(f"{scratch}/r") if "=" in f]) <= jobs.REPORT_BUCKETS

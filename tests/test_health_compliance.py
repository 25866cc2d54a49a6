"""Threshold boundaries, latest-reading rules and policy checks."""

from __future__ import annotations

import datetime as dt

from vigil.operators import compliance, health
from vigil.sources.schemas import (
    CLUSTER_STATES, CONTAINER_STATES, HOST_FACTS, HOST_SAMPLES, PROCESS_SAMPLES, SERVICE_STATES,
)

T = dt.datetime(2026, 4, 6, 12, 0)


def samples(spark, rows):
    return spark.createDataFrame(rows, HOST_SAMPLES)


def test_disk_and_memory_boundaries(spark):
    values = [70.0, 70.1, 75.0, 75.1, 85.0, 85.1, 90.0, 90.1, 90.4]
    df = samples(spark, [("h", T + dt.timedelta(seconds=i), v, v, 1.0) for i, v in enumerate(values)])
    disk = {r.disk_pct: r.level for r in health.disk_health(df).collect()}
    mem = {r.memory_pct: r.level for r in health.memory_health(df).collect()}
    assert [disk[v] for v in (70.0, 70.1, 85.0, 85.1)] == ["info", "warning", "warning", "critical"]
    assert [mem[v] for v in (75.0, 75.1, 90.0, 90.1, 90.4)] == ["info", "warning", "warning", "critical", "critical"]


def test_shift_report_rounds_memory_first(spark):
    df = samples(spark, [("h", T, 50.0, 90.4, 1.0)])
    empty = spark.createDataFrame([], SERVICE_STATES)
    report = health.shift_report(df, empty, spark.createDataFrame([], CONTAINER_STATES),
                                 spark.createDataFrame([], CLUSTER_STATES),
                                 spark.createDataFrame([(10, 0, 100.0, 99.0, "PASS")],
                                                       "total long, errors long, availability_pct double, "
                                                       "target double, verdict string"),
                                 __import__("pyspark.sql.functions", fromlist=["lit"]).lit(5))
    got = {(r.host, r.check): r.verdict for r in report.collect()}
    assert got[("h", "memory")] == "WARN"
    assert got[("h", "load")] == "PASS" and got[(None, "slo")] == "PASS" and got[(None, "documents")] == "PASS"


def test_latest_state_ties(spark):
    df = samples(spark, [("h", T, 10.0, 50.0, 1.0), ("h", T, 20.0, 60.0, None), ("h", T, 30.0, None, 2.0),
                         ("g", T, None, None, None)])
    got = {r.host: (r.disk_pct, r.memory_pct) for r in health.latest_host_state(df).collect()}
    assert got == {"h": (20.0, 60.0), "g": (None, None)}


def test_top_memory_process_ties(spark):
    s = samples(spark, [("h", T, 1.0, 95.0, 1.0), ("h", T + dt.timedelta(minutes=1), 1.0, 50.0, 1.0)])
    p = spark.createDataFrame([
        ("h", T, 5, "zeta", 40.0), ("h", T, 3, "alpha", 40.0), ("h", T, 1, None, 40.0),
        ("h", T, 2, "big", None), ("h", T + dt.timedelta(minutes=1), 9, "other", 99.0),
    ], PROCESS_SAMPLES)
    rows = health.top_memory_process(s, p).collect()
    assert [(r.name, r.pid) for r in rows] == [("alpha", 3)]


def test_service_health_latest_and_missing(spark):
    st = spark.createDataFrame([
        ("h", T, "docker", True, None), ("h", T, "docker", False, True),
        ("h", T - dt.timedelta(hours=1), "filebeat", True, None),
        ("h", T, "Docker", False, None), ("h", T, "apache2.service", True, None),
    ], SERVICE_STATES)
    got = {r.service: (r.active, r.restart_ok, r.level) for r in health.service_health(st).collect()}
    assert got == {"docker": (False, True, "critical"), "filebeat": (True, None, "info"),
                   "apache2": (None, None, "critical")}


def test_container_and_cluster_levels(spark):
    c = spark.createDataFrame([
        ("h", T, "elasticsearch", True, "healthy", True), ("h", T, "kibana", True, "Healthy", True),
        ("h", T, "logstash", False, None, True),
    ], CONTAINER_STATES)
    got = {r.container: r.verdict for r in health.container_health(c).collect()}
    assert got == {"elasticsearch": "PASS", "kibana": "FAIL", "logstash": "PASS"}
    cl = spark.createDataFrame([("h", T, s) for s in ("green", "yellow", "red", "GREEN", None, "")], CLUSTER_STATES)
    levels = [r.level for r in health.cluster_health(cl).orderBy("status").collect()]
    assert sorted(levels) == sorted(["info", "warning", "critical", "critical", "critical", "critical"])


def test_health_events_actions(spark):
    s = samples(spark, [("h", T, 90.0, 95.0, 1.0), ("h", T + dt.timedelta(minutes=1), 72.0, None, 1.0)])
    p = spark.createDataFrame([("h", T, 1, "java", 60.0)], PROCESS_SAMPLES)
    st = spark.createDataFrame([("h", T, "docker", False, None), ("h", T, "nginx", False, None),
                                ("h", T, "filebeat", None, None)], SERVICE_STATES)
    cl = spark.createDataFrame([("h", T, "yellow"), ("h", T, None)], CLUSTER_STATES)
    ev = {(r.check, r.level): r for r in health.health_events(s, p, st, cl).collect()}
    assert len(health.health_events(s, p, st, cl).collect()) == 6
    assert ev[("disk", "critical")].action == "recommend: clean journal logs older than 3 days"
    assert ev[("disk", "warning")].action == "none — monitoring"
    assert ev[("memory", "critical")].action == "reported top process — manual intervention needed"
    assert "java" in ev[("memory", "critical")].message
    assert ev[("service", "critical")].action == "recommend: restart docker"
    assert ev[("elasticsearch", "warning")].action == "expected on single node"
    assert ev[("elasticsearch", "critical")].action == "check if container is running"


def facts(spark, rows):
    full = [(h, T, k, n, None, m, o, g) for h, k, n, m, o, g in rows]
    return spark.createDataFrame(full, HOST_FACTS)


def test_compliance_checks(spark):
    required = ["curl", "wget", "git", "jq", "htop", "net-tools", "sysstat", "unzip"]
    f = facts(spark, [("a", "package", p, None, None, None) for p in required]
              + [("a", "package", "Telnet", None, None, None),
                 ("a", "file", "/etc/passwd", "644", "root", "root"),
                 ("a", "file", "/etc/shadow", "0640", "root", "shadow"),
                 ("a", "file", "/var/log/sre-audit", "0750", "root", "adm"),
                 ("b", "package", "curl", None, None, None), ("b", "package", "telnet", None, None, None),
                 ("b", "package", "telnet", None, None, None),
                 ("b", "file", "/etc/passwd", "0666", "root", None)])
    missing = compliance.missing_packages(f).collect()
    assert {r.host for r in missing} == {"b"} and len(missing) == 7
    assert [(r.host, r.package) for r in compliance.banned_packages(f).collect()] == [("b", "telnet")]
    drift = {(r.host, r.path): r.issue for r in compliance.permission_drift(f).collect()}
    assert drift == {("b", "/etc/passwd"): "drift", ("b", "/etc/shadow"): "missing",
                     ("b", "/var/log/sre-audit"): "missing"}
    report = {r.host: (r.violations, r.status) for r in compliance.compliance_report(f).collect()}
    assert report == {"a": (0, "compliant"), "b": (11, "non-compliant")}

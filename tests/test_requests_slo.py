"""Monitor counts, SLO rounding rules and the incident figures."""

from __future__ import annotations

import datetime as dt

from tests.rows import incident_requests, requests
from vigil.operators import incidents
from vigil.operators import requests as req
from vigil.plans import jobs
from vigil.sources.tables import api_logs


def test_incident_analysis_figures(spark):
    r = incident_requests(spark)
    by_ip = {x.ip: x.errors for x in incidents.errors_by_ip(r).collect()}
    assert sorted(by_ip.values(), reverse=True) == [4, 2, 1, 1]
    share = {x.origin: x.pct for x in incidents.error_origin_share(r).collect()}
    assert share["Internal"] == 75.0
    lat = incidents.error_latency_range(r).collect()
    assert (min(x.min_response_ms for x in lat), max(x.max_response_ms for x in lat)) == (1278, 1390)
    impact = {x.function: x.failures for x in incidents.incident_impact(r).collect()}
    assert impact == {"payment transfers": 2, "logins": 3}
    wrong = sorted((x.ip, x.endpoint, x.method) for x in incidents.wrong_method_calls(r).collect())
    assert wrong == [("10.0.0.1", "/api/login", "PUT"), ("10.0.0.1", "/api/transfer", "DELETE")]
    row = jobs.incident_error_analysis(r).collect()[0]
    assert (row.top_ip, row.top_ip_errors, row.internal_error_pct, row.wrong_method_ips) == (
        "10.0.0.1", 4, 75.0, ["10.0.0.1"])


def test_alert_threshold_is_strict(spark):
    two = requests(spark, [("1.1.1.1", "GET", "/a", 500, 1, True)] * 2)
    three = requests(spark, [("1.1.1.1", "GET", "/a", 500, 1, True)] * 3)
    assert req.error_alert(two).collect()[0].verdict == "OK"
    assert req.error_alert(three).collect()[0].verdict == "ALERT"
    empty = two.limit(0)
    assert [tuple(x) for x in req.error_alert(empty).collect()] == [(0, 2, "OK")]


def test_flag_errors_boundaries(spark):
    r = requests(spark, [("a", "GET", "/x", s, 1, None) for s in (399, 400, 499, 500)]
                 + [("a", "GET", "/x", None, 1, True)])
    got = sorted((x.status or 0, x.is_error) for x in req.flag_errors(r).collect())
    assert got == [(0, None), (399, False), (400, True), (499, True), (500, True)]


def test_slow_call_limit_is_strict(spark):
    r = requests(spark, [("a", "GET", "/x", 200, ms, False) for ms in (499, 500, 501, None)])
    assert [x.response_ms for x in jobs.slow_api_calls(api_logs(r)).collect()] == [501]


def test_origin_classification(spark):
    ips = ["10.0.0.1", " 192.168.1.50 ", "172.16.0.1", "172.32.0.1", "100.64.1.1", "2001:db8::1",
           "-", "unknown", None, "256.1.1.1", "8.8.8.8"]
    r = requests(spark, [(ip, "GET", "/x", 200, 1, False) for ip in ips])
    got = {x.ip: x.origin for x in incidents.classify_ip_origin(r).collect()}
    assert got == {"10.0.0.1": "Internal", " 192.168.1.50 ": "Internal", "172.16.0.1": "Internal",
                   "172.32.0.1": "External", "100.64.1.1": "External", "2001:db8::1": "External",
                   "-": None, "unknown": None, None: None, "256.1.1.1": None, "8.8.8.8": "External"}

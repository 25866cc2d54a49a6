"""Small hand-built tables for behaviour tests."""

from __future__ import annotations

import datetime as dt

from vigil.sources.schemas import API_REQUESTS, LOG_LINES

T0 = dt.datetime(2026, 4, 6, 12, 0, 0)


def requests(spark, rows):
    """Request rows from (ip, method, endpoint, status, response_ms, is_error[, ts, ingested_at]) tuples."""
    full = []
    for i, r in enumerate(rows):
        ip, method, endpoint, status, ms, err = r[:6]
        ts = r[6] if len(r) > 6 else T0 + dt.timedelta(seconds=i)
        ing = r[7] if len(r) > 7 else ts
        full.append((ts, ip, method, endpoint, status, ms, 100, err, ing))
    return spark.createDataFrame(full, API_REQUESTS)


def incident_requests(spark):
    """The 50-request incident: 42 successful calls and 8 failures."""
    failures = [
        ("10.0.0.1", "PUT", "/api/login", 500, 1278),
        ("10.0.0.1", "PUT", "/api/login", 404, 1300),
        ("10.0.0.1", "DELETE", "/api/transfer", 500, 1390),
        ("10.0.0.1", "DELETE", "/api/transfer", 503, 1350),
        ("192.168.1.50", "POST", "/api/login", 404, 1310),
        ("192.168.1.50", "GET", "/api/balance", 500, 1320),
        ("102.0.0.5", "GET", "/api/users", 404, 1330),
        ("197.232.4.2", "GET", "/health", 503, 1340),
    ]
    ok = [("41.90.64.1", "GET", "/api/balance", 200, 100 + i) for i in range(42)]
    rows = [(ip, m, e, s, ms, s >= 400) for ip, m, e, s, ms in failures + ok]
    return requests(spark, rows)


def log_lines(spark, rows):
    """Log lines from (log_type, message[, host, ingest_ts, offset]) tuples."""
    full = []
    for i, r in enumerate(rows):
        log_type, message = r[0], r[1]
        host = r[2] if len(r) > 2 else "web-01"
        ts = r[3] if len(r) > 3 else T0 + dt.timedelta(seconds=i)
        offset = r[4] if len(r) > 4 else i * 100
        source = {"syslog": "/var/log/syslog", "apache_error": "/var/log/apache2/error.log"}.get(
            log_type, "tcp:5000" if log_type is None else "/var/log/other")
        full.append((host, source, offset, log_type, message, ts))
    return spark.createDataFrame(full, LOG_LINES)

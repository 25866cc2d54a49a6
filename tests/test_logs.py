"""Parsing and tagging of shipped log lines."""

from __future__ import annotations

import datetime as dt

from tests.rows import log_lines
from vigil.operators import logs

APACHE = [
    ("[Mon Apr 06 23:52:01.123456 2026] [core:error] [pid 812:tid 140234567890123] Invalid URI", ["apache_critical"]),
    ("[Mon Apr 06 23:52:02.000001 2026] [ssl:emerg] [pid 812:tid 7] no certificate", []),
    ("[Mon Apr 06 23:52:03.000001 2026] [mpm_prefork:error] [pid 812] server busy", ["grok_parse_failed"]),
    ("[Mon Apr 06 23:52:04.000001 2026] [:crit] [pid 9:tid 10] [client 10.0.0.1:5123] out of memory",
     ["apache_critical"]),
    ("[Mon Apr 06 23:52:05 2026] [core:Error] [pid 1:tid 2] capital severity", []),
]
SYSLOG = [
    ("2026-04-06T01:52:01.123456+03:00 web-01 systemd[1]: Failed to start unit", ["syslog_error"]),
    ("2026-04-06T01:52:02.000000+03:00 web-01 kernel: 0 errors found", ["syslog_error"]),
    ("2026-04-06T01:52:03.000000+03:00 web-01 sshd[77]: FAILED login", []),
    ("2026-04-06T01:52:04.000000+03:00 web-01 systemd-resolved[5]: lookup failed", ["grok_parse_failed"]),
    ("Apr  6 01:52:05 web-01 cron[9]: error", ["grok_parse_failed"]),
]


def test_apache_tags(spark):
    df = logs.apache_error_table(log_lines(spark, [("apache_error", m) for m, _ in APACHE]))
    got = {r.message: list(r.tags) for r in df.collect()}
    assert got == {m: t for m, t in APACHE}


def test_apache_fields(spark):
    df = logs.apache_error_table(log_lines(spark, [("apache_error", APACHE[0][0]), ("apache_error", APACHE[3][0])]))
    rows = {r.severity: r for r in df.collect()}
    first = rows["error"]
    assert (first.day, first.month, first.monthday, first.time, first.year) == (
        "Mon", "Apr", "06", "23:52:01.123456", "2026")
    assert first.module == "core" and first.pid == 812 and first.tid == 140234567890123
    assert first.error_message == "Invalid URI"
    assert rows["crit"].module == ""  # an empty module still parses


def test_unparsed_apache_line_has_null_fields(spark):
    df = logs.apache_error_table(log_lines(spark, [("apache_error", APACHE[2][0])]))
    row = df.collect()[0]
    assert row.severity is None and row.pid is None and row.tid is None and row.error_message is None


def test_tid_out_of_range_is_null(spark):
    line = "[Mon Apr 06 23:52:01 2026] [core:warn] [pid 1:tid 99999999999999999999999] x"
    row = logs.apache_error_table(log_lines(spark, [("apache_error", line)])).collect()[0]
    assert row.severity == "warn" and row.tid is None


def test_syslog_tags_and_pid(spark):
    df = logs.syslog_table(log_lines(spark, [("syslog", m) for m, _ in SYSLOG]))
    rows = {r.message: r for r in df.collect()}
    assert {m: list(r.tags) for m, r in rows.items()} == {m: t for m, t in SYSLOG}
    assert rows[SYSLOG[0][0]].pid == 1 and rows[SYSLOG[0][0]].program == "systemd"
    assert rows[SYSLOG[1][0]].pid is None and rows[SYSLOG[1][0]].syslog_message == "0 errors found"


def test_structure_logs_passes_other_types_through(spark):
    lines = log_lines(spark, [
        ("apache_error", APACHE[0][0]), ("syslog", SYSLOG[0][0]), ("Syslog", SYSLOG[0][0]),
        ("auth", "anything"), (None, '{"ip": "1.2.3.4"}'),
    ])
    rows = logs.structure_logs(lines).collect()
    assert len(rows) == 5
    by_type = {r.log_type: r for r in rows}
    assert by_type["Syslog"].program is None and list(by_type["Syslog"].tags) == []
    assert list(by_type[None].tags) == [] and by_type["auth"].severity is None
    assert by_type["apache_error"].program is None and by_type["syslog"].severity is None
    assert all(r.tags is not None for r in rows)


def test_message_line_break_ends_the_match(spark):
    line = "2026-04-06T01:52:01+03:00 web-01 app[3]: first part\rError in second part"
    row = logs.syslog_table(log_lines(spark, [("syslog", line)])).collect()[0]
    assert row.syslog_message == "first part"
    assert list(row.tags) == []


def test_parse_failures_and_rate(spark):
    lines = log_lines(spark, [("apache_error", m) for m, _ in APACHE] + [("syslog", m) for m, _ in SYSLOG]
                      + [("auth", "garbage")])
    failed = logs.parse_failures(lines).collect()
    assert len(failed) == 3 and all(list(r.tags) == ["grok_parse_failed"] for r in failed)
    rate = {r.log_type: (r.lines, r.failed) for r in logs.parse_failure_rate(lines).collect()}
    assert rate == {"apache_error": (5, 1), "syslog": (5, 2)}


def test_event_times_honour_offsets_and_source_zone(spark):
    lines = log_lines(spark, [
        ("syslog", "2026-04-06T01:52:01+03:00 web-01 a: x"),
        ("syslog", "2026-04-06 01:52:01Z web-01 a: x"),
        ("syslog", "2026-04-06T01:52:01 web-01 a: x"),
        ("syslog", "2026-02-30T01:52:01+0300 web-01 a: x"),
        ("apache_error", "[Mon Apr 06 01:52:01.5 2026] [core:warn] [pid 1:tid 2] y"),
    ])
    def order(x):
        return (x[0], x[1] or dt.datetime.min)

    got = sorted(((r.log_type, r.event_ts) for r in logs.log_event_times(lines).collect()), key=order)
    assert got == sorted([
        ("syslog", dt.datetime(2026, 4, 5, 22, 52, 1)),
        ("syslog", dt.datetime(2026, 4, 6, 1, 52, 1)),
        ("syslog", dt.datetime(2026, 4, 5, 22, 52, 1)),
        ("syslog", None),
        ("apache_error", dt.datetime(2026, 4, 5, 22, 52, 1, 500000)),
    ], key=order)


def test_dedupe_keeps_first_delivery(spark):
    t = dt.datetime(2026, 4, 6, 12, 0)
    lines = log_lines(spark, [
        ("syslog", "a", "h", t + dt.timedelta(minutes=5), 10),
        ("syslog", "a", "h", t, 10),
        ("syslog", "b", "h", t, 20),
        (None, "{}", "h", t, None),
        (None, "{}", "h", t, None),
        (None, "{}", "h", t + dt.timedelta(seconds=1), None),
    ])
    rows = logs.dedupe_log_lines(lines).collect()
    assert sorted((r.message, r.ingest_ts) for r in rows if r.offset == 10) == [("a", t)]
    assert len([r for r in rows if r.offset is None]) == 2
    assert len(rows) == 4


def test_document_counts_empty_input_has_no_rows(spark):
    empty_lines = log_lines(spark, [("syslog", "x")]).limit(0)
    from tests.rows import requests

    empty_req = requests(spark, [("1.1.1.1", "GET", "/x", 200, 1, False)]).limit(0)
    assert logs.document_counts(empty_lines, empty_req).count() == 0


def test_document_counts_totals(spark):
    from tests.rows import requests

    lines = log_lines(spark, [("syslog", "x"), ("syslog", "y"), (None, "z")])
    req = requests(spark, [("1.1.1.1", "GET", "/x", 200, 1, False)])
    got = {r["index"]: r["docs"] for r in logs.document_counts(lines, req).collect()}
    assert got == {"syslog-2026.04.06": 2, "unknown-2026.04.06": 1, "nginx-logs": 1, None: 4}

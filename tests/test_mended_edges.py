"""Edge cases in which rows must be neither lost nor kept too long. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.rows import log_lines, requests
from tests.test_streaming import DRAIN, T, _land, _run, _stream
from vigil.operators import health, incidents, transactions
from vigil.plans import jobs
from vigil.sources import schemas, sinks
from vigil.sources.json_events import decode_json_events
from vigil.streaming import logs as log_stream
from vigil.streaming import slo

HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


def test_lines_that_are_not_one_json_object_are_quarantined_whole(spark):
    bad = ["{'ip': 'a'}", '{"ip":"a"} {"ip":"b"}', '{"ip":"a"} junk}', '{"ip": NaN}', '{"timestamp":"10:00:00"}',
           '{"timestamp":"2026"}', '{"ip":"a"}] }', '{"ip":"a"}} }', "[]", "", '{"status":"500"}', '{"ip":"a"']
    good = ['{"ip":"a"}', ' ﻿{"ip":"a"}'.strip(), '{"timestamp":"2026-04-06T10:00:00","x":{"y":[1]}}', "{}"]
    rows = decode_json_events(log_lines(spark, [(None, m) for m in bad + good])).collect()
    assert {r.corrupt_record for r in rows if r.corrupt_record is not None} == set(bad)
    assert len(rows) == len(bad) + len(good)


def test_json_stream_equals_the_batch_job_after_a_restart(spark, scratch):
    lines = [log_lines(spark, [(None, '{"ip":"a"}'), (None, "junk")]), log_lines(spark, [(None, '{"ip":"a"}')])]
    out = [f"{scratch}/requests", f"{scratch}/bad", f"{scratch}/checkpoint"]
    for i, part in enumerate(lines):
        _land(part, f"{scratch}/land", f"b{i}")
        _run(log_stream.stream_json_events(_stream(spark, schemas.LOG_LINES, f"{scratch}/land"), *out, DRAIN))
    assert [r.ip for r in sinks.read_events(spark, out[0], jobs.DECODED_EVENT).collect()] == ["a", "a"]
    assert spark.read.parquet(out[1]).select("message").collect() == [("junk",)]


def test_overlapping_files_of_several_hosts_lose_no_line(spark, scratch):
    rows = {h: [(h, "/var/log/syslog", i, "syslog", f"line {i}", T + i * 10 * MINUTE) for i in range(30)] for h in "abc"}
    for host, lines in rows.items():
        _land(spark.createDataFrame(lines + lines[:3], schemas.LOG_LINES), f"{scratch}/land", host)
    stream = _stream(spark, schemas.LOG_LINES, f"{scratch}/land")
    _run(log_stream.stream_dedupe_log_lines(stream, f"{scratch}/out", f"{scratch}/ckpt", buckets=4, trigger=DRAIN))
    got = Counter(map(tuple, spark.read.schema(schemas.LOG_LINES).parquet(f"{scratch}/out").collect()))
    assert got == Counter(r for lines in rows.values() for r in lines)


def test_a_quiet_recovery_window_gives_one_verdict(spark, scratch):
    quiet = [("a", "GET", "/x", 200, 1, False, T - HOUR, T - HOUR), ("a", "GET", "/x", 200, 1, False, T + HOUR, T + HOUR)]
    early = [("a", "GET", "/x", 200, 1, False, T + 5 * MINUTE, T - MINUTE), quiet[1]]
    for name, rows, total in (("quiet", quiet, 0), ("early", early, 1)):
        _land(requests(spark, rows), f"{scratch}/{name}", "b0")
        for _ in range(2):
            stream = _stream(spark, schemas.API_REQUESTS, f"{scratch}/{name}")
            _run(slo.stream_recovery_watch(stream, "2026-04-06 20:00:00", f"{scratch}/{name}-out",
                                           f"{scratch}/{name}-ckpt", trigger=DRAIN))
        got = slo.read_recovery_verdict(spark, f"{scratch}/{name}-out").collect()
        assert [(r.total, r.can_close) for r in got] == [(total, total > 0)]


def test_backfill_drops_types_that_a_day_no_longer_has(spark, scratch):
    day = dt.datetime(2026, 4, 6, 12)
    before = [("syslog", "x", "h", day), ("auth", "y", "h", day), ("auth", "z", "h", day + 24 * HOUR)]
    jobs.log_ingest_batch(spark, log_lines(spark, before), f"{scratch}/daily")
    left = log_lines(spark, [before[0], before[2]])
    for _ in range(2):
        got = jobs.backfill_daily_logs(spark, left, f"{scratch}/daily", ["2026-04-06"])
        assert [r.message for r in got.collect()] == ["x"]
    stored = sinks.read_daily_logs(spark, f"{scratch}/daily", jobs.STRUCTURED_SCHEMA)
    assert sorted(r.message for r in stored.collect()) == ["x", "z"]


def test_a_series_moves_when_its_target_gets_a_job(spark, scratch):
    samples = spark.createDataFrame([(T, "web:9100", "up", 1.0)], schemas.TABLES["metric_samples"])
    targets = spark.createDataFrame([("web:9100", "node", "x", 15)], schemas.TABLES["scrape_targets"])
    jobs.metric_ingest(spark, samples, targets.limit(0), f"{scratch}/metrics")
    got = jobs.metric_ingest(spark, samples, targets, f"{scratch}/metrics")
    assert [(r.job, r.value) for r in got.collect()] == [("node", 1.0)]


def test_a_host_without_service_readings_fails_its_checks(spark):
    samples = spark.createDataFrame([("h", T, 10.0, 10.0, 0.1)], schemas.TABLES["host_samples"])
    none = [spark.createDataFrame([], schemas.TABLES[t]) for t in ("service_states", "container_states", "cluster_states")]
    slo_row = spark.sql("select 'PASS' as verdict, 100.0D as availability_pct")
    report = health.shift_report(samples, *none, slo_row, F.lit(0))
    assert [r.verdict for r in report.filter("check like 'service:%'").collect()] == ["FAIL"] * 3


def test_customers_with_failures_counts_per_customer_worst_first(spark):
    customers = spark.createDataFrame([(1, "A", "x", None), (2, "B", "y", None), (3, "C", "x", None), (4, "D", "z", None)],
                                      schemas.TABLES["customers"])
    made = [(i, a, "transfer", None, s, None, None) for i, (a, s) in enumerate(
        [("x", "failed"), ("x", "completed"), ("y", "failed"), ("y", "failed"), ("z", "FAILED")])]
    got = transactions.customers_with_failures(customers, spark.createDataFrame(made, schemas.TABLES["bank_transactions"]))
    rows = [(r.full_name, r.total_transactions, r.failed_transactions) for r in got.collect()]
    assert rows[0] == ("B", 2, 2) and sorted(rows[1:]) == [("A", 2, 1), ("C", 2, 1)]


def test_containers_that_flip_more_than_three_times_within_an_hour(spark):
    states = [True, False, True, False, True, True, False]
    rows = [("h", T + i * 10 * MINUTE, "kibana", s) for i, s in enumerate(states)] + [("h", T, "kibana", None)]
    steady = [("h", T + i * 30 * MINUTE, "logstash", i % 2 == 0) for i in range(8)]
    got = health.restart_flapping(spark.createDataFrame(rows + steady, schemas.TABLES["container_probes"])).collect()
    assert [tuple(r) for r in got] == [("h", "kibana", 5, T + 40 * MINUTE, T + 60 * MINUTE)]


def test_wrong_methods_count_per_address_and_hour(spark):
    rows = [("a", "PUT", "/api/login", 500, 1, True), ("a", "post", "/api/login", 200, 1, False),
            ("a", "POST", "/api/login", 200, 1, False), (None, "GET", "/api/transfer", 200, 1, None),
            ("a", None, "/api/login", 500, 1, True), ("a", "PUT", "/other", 500, 1, True)]
    got = incidents.contract_violations_by_hour(requests(spark, rows)).select("ip", "violations", "failures").collect()
    assert set(map(tuple, got)) == {("a", 2, 1), (None, 1, 0)}

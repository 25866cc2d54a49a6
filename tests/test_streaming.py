"""Streaming jobs equal their batch forms across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.rows import log_lines, requests
from vigil.operators import logs
from vigil.plans import jobs
from vigil.sources import sinks
from vigil.sources.schemas import API_REQUESTS, LOG_LINES
from vigil.streaming import logs as log_stream
from vigil.streaming import monitor, slo

DRAIN = {"availableNow": True}
T = dt.datetime(2026, 4, 6, 20, 0)


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _req_rows(n, start, every_s=30, error_every=3, late=None):
    rows = []
    for i in range(n):
        ts = start + dt.timedelta(seconds=i * every_s)
        ing = ts + (late if late and i % 5 == 0 else dt.timedelta(seconds=1))
        err = i % error_every == 0
        rows.append((f"10.0.0.{i % 4}", "GET", f"/api/e{i % 3}", 500 if err else 200, 100 + i, err, ts, ing))
    return rows


def test_error_monitor_restart_continues_counts(spark, scratch):
    land = f"{scratch}/land"
    rows = _req_rows(90, T)
    for k in range(3):
        _land(requests(spark, rows[k * 30:(k + 1) * 30]), land, f"b{k}")
    ckpt, reports = f"{scratch}/ckpt", f"{scratch}/reports"
    _run(monitor.stream_error_monitor(_stream(spark, API_REQUESTS, land), reports, ckpt, trigger=DRAIN))
    more = _req_rows(30, T + dt.timedelta(hours=3))
    _land(requests(spark, more), land, "b3")
    _run(monitor.stream_error_monitor(_stream(spark, API_REQUESTS, land), reports, ckpt, trigger=DRAIN))
    got = monitor.latest_report(spark, reports).collect()[0]
    want = jobs.error_monitor_report(requests(spark, rows + more)).collect()[0]
    assert (got.total_errors, got.verdict, [tuple(x) for x in got.by_endpoint]) == (
        want.total_errors, want.verdict, [tuple(x) for x in want.by_endpoint])


def test_log_stream_equals_batch_after_restart(spark, scratch):
    land = f"{scratch}/land"
    first = log_lines(spark, [("syslog", "2026-04-06T01:52:01+03:00 web-01 a[1]: error x"),
                              ("syslog", "2026-04-06T01:52:01+03:00 web-01 a[1]: error x")])
    second = log_lines(spark, [("apache_error", "[Mon Apr 06 01:52:01 2026] [core:crit] [pid 1:tid 2] y"),
                               (None, "{}")])
    _land(first, land, "b0")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    _run(log_stream.stream_log_pipeline(_stream(spark, LOG_LINES, land), out, ckpt, DRAIN))
    _land(second, land, "b1")
    _run(log_stream.stream_log_pipeline(_stream(spark, LOG_LINES, land), out, ckpt, DRAIN))
    _run(log_stream.stream_log_pipeline(_stream(spark, LOG_LINES, land), out, ckpt, DRAIN))
    got = sinks.read_daily_logs(spark, out, jobs.STRUCTURED_SCHEMA)
    want = sinks.with_index(logs.structure_logs(first.unionByName(second)))
    cols = ["host", "offset", "log_type", "message", "index", "severity", "program"]
    assert Counter(map(tuple, got.select(cols).collect())) == Counter(map(tuple, want.select(cols).collect()))


def _brute_dedupe(rows, horizon_s):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: r[5]):
        key = (r[0], r[1], r[2], r[4]) if r[2] is not None else r
        prev = last.get(key)
        if prev is None or (r[5] - prev).total_seconds() > horizon_s:
            kept.append(r)
            last[key] = r[5]
    return Counter(kept)


def test_stream_dedupe_matches_brute_force(spark, scratch):
    land = f"{scratch}/land"
    base = T
    rows = []
    for minute in range(0, 200, 7):
        t = base + dt.timedelta(minutes=minute)
        rows.append(("h", "/var/log/syslog", 1, "syslog", "same line", t))
        rows.append(("h", "/var/log/syslog", minute, "syslog", f"line {minute}", t))
        rows.append(("h", "tcp:5000", None, None, "{}", t))
    rows.append(("h", "tcp:5000", None, None, "{}", base))
    rows.sort(key=lambda r: r[5])
    third = len(rows) // 3
    for k, chunk in enumerate([rows[:third], rows[third:2 * third], rows[2 * third:]]):
        _land(spark.createDataFrame(chunk, LOG_LINES), land, f"b{k}")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    _run(log_stream.stream_dedupe_log_lines(_stream(spark, LOG_LINES, land), out, ckpt, "1 hour",
                                            buckets=4, trigger=DRAIN))
    got = Counter(tuple(r) for r in spark.read.schema(LOG_LINES).parquet(out).collect())
    assert got == _brute_dedupe(rows, 3600)


def test_slo_stream_counts_only_rows_within_lateness(spark, scratch):
    land = f"{scratch}/land"
    rows = _req_rows(240, T, every_s=60, late=dt.timedelta(minutes=50))
    rows.sort(key=lambda r: r[7])
    for k in range(4):
        _land(requests(spark, rows[k * 60:(k + 1) * 60]), land, f"b{k}")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    _run(slo.stream_slo_timeseries(_stream(spark, API_REQUESTS, land), out, ckpt, trigger=DRAIN))
    batch = requests(spark, rows)
    got = slo.slo_series_at_end_of_input(spark, out, batch)
    cutoff = F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 90 MINUTES")
    want_counts = batch.filter(F.col("ingested_at") <= cutoff).groupBy(
        F.date_trunc("hour", "timestamp").alias("bucket_start")).count()
    assert {r.bucket_start: r.requests for r in got.collect()} == {
        r.bucket_start: r["count"] for r in want_counts.collect()}
    closed = slo.read_slo_series(spark, out).count()
    assert closed == 4  # the last row was ingested after the last hour closed


def test_files_of_several_servers_may_cover_the_same_hours(spark, scratch):
    land, out = f"{scratch}/land", f"{scratch}/out"
    servers = [_req_rows(240, T + dt.timedelta(seconds=k)) for k in range(3)]  # two hours each, one file after another
    for k, rows in enumerate(servers):
        _land(requests(spark, rows), land, f"server-{k}")
    allowed = 4 * 3600
    _run(slo.stream_slo_timeseries(_stream(spark, API_REQUESTS, land), out, f"{scratch}/ckpt", disorder_s=allowed, trigger=DRAIN))
    batch = requests(spark, [r for rows in servers for r in rows])
    got = slo.slo_series_at_end_of_input(spark, out, batch, disorder_s=allowed).collect()
    assert {r.bucket_start: r.requests for r in got} == {T: 360, T + dt.timedelta(hours=1): 360}

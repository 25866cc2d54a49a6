"""As-of joins against looking every reading up by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tests.rows import T0, log_lines
from vigil.operators.asof import host_resources_at_errors, last_reading
from vigil.operators.logs import log_error_patterns
from vigil.sources.schemas import HOST_SAMPLES


def _greatest(values):
    known = [v for v in values if v is not None]
    return max(known, key=lambda v: (math.isnan(v), v), default=None)


def test_last_reading_equals_lookup_by_hand(spark):
    rng = random.Random(9)

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    hosts = ["busy"] * 8 + ["calm", "odd", "silent", None]
    events = [(i, rng.choice(hosts), at(rng.randint(0, 600)) if rng.random() < 0.95 else None) for i in range(500)]
    events += events[:5]
    readings = [(rng.choice(["busy", "busy", "calm", "odd", "never"]), at(rng.choice([-9000, -50, 0, rng.randint(0, 600)])),
                 rng.choice([None, 1.0, 2.5, float("nan"), rng.random()]), rng.choice([None, rng.random()])) for _ in range(200)]
    want = []
    for i, host, ts in events:
        before = [r for r in readings if ts and r[0] == host and r[1] <= ts]
        newest = max((r[1] for r in before), default=None)
        same = [r for r in before if r[1] == newest]
        want.append((i, host, ts, newest, _greatest(r[2] for r in same), _greatest(r[3] for r in same)))
    got = last_reading(
        spark.createDataFrame(events, "id int, host string, ts timestamp").repartition(4),
        spark.createDataFrame(readings, "host string, seen timestamp, a double, b double"), "host", "ts", "seen", ["a", "b"])
    assert got.columns == ["id", "host", "ts", "seen", "a", "b"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_errors_get_their_hosts_last_reading(spark):
    syslog = "2026-04-06T15:00:00 inner sshd[7]: error: no route to 10.2.3.45 port 4100 "
    lines = log_lines(spark, [
        ("syslog", syslog, "a"), ("syslog", syslog.replace("45", "9"), "b"), ("syslog", "2026-04-06T15:00:00 a cron: fine", "a"),
        ("apache_error", "[Mon Apr 06 15:00:01.5 2026] [core:error] [pid 1:tid 2] error 17", "a")])
    samples = spark.createDataFrame([("a", T0, 1.0, None, 3.0), ("a", T0 - dt.timedelta(1), 9.0, 9.0, 9.0)], HOST_SAMPLES)
    # 15:00 in the servers' zone is 12:00 UTC.
    got = host_resources_at_errors(lines, samples).select("host", "log_type", F.unix_seconds("event_ts") - F.unix_seconds(
        "sample_ts"), "disk_pct", "memory_pct", "load1").collect()
    syslog_rows = sorted(tuple(r) for r in got if r.log_type == "syslog")
    assert syslog_rows == [("a", "syslog", 0, 1.0, None, 3.0), ("b", "syslog", None, None, None, None)]
    patterns = {(r.log_type, r.pattern): (r.lines, r.hosts) for r in log_error_patterns(lines).collect()}
    assert patterns["syslog", "error: no route to #.#.#.# port #"] == (2, 2)

"""The log file job: byte positions, arrivals, restarts, and one folder shared with other jobs. All files are made up."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from tests.rows import T0, log_lines
from vigil.plans import jobs
from vigil.sources.sinks import read_daily_logs
from vigil.sources.text import file_lines, shipped_files
from vigil.streaming.logs import stream_log_files, stream_log_pipeline

TYPES = {"/var/log/syslog": "syslog", "/var/log/auth.log": "auth"}
DRAIN = {"availableNow": True}


def _write(root, host, source, name, data):
    folder = f"{root}/host={host}/source={source.replace('/', '%2F')}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data)


def _lines(host, source, data):
    """(host, source, offset, log_type, message) of every line, by hand."""
    out = []
    for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|$)", data):
        if m.group(0) or m.start() < len(data):
            out.append((host, source, m.start(), TYPES[source], m.group(1).decode()))
    return out


def _content(df):
    return Counter(map(tuple, df.select("host", "source", "offset", "log_type", "message").collect()))


def test_every_line_has_its_byte_position(spark, scratch):
    odd = "one\n\ntwo\r\nthree\rfour\r\r\nfünf\n\r\nlast".encode()
    long = b"".join(b"line %d %s\n" % (i, b"x" * (i * 37 % 200)) for i in range(4000))
    files = {("web-1", "/var/log/syslog"): odd, ("db é", "/var/log/syslog"): long, ("web-1", "/var/log/auth.log"): b"a\n"}
    for (host, source), data in files.items():
        _write(scratch, host, source, "f.log", data)
    _write(scratch, "web-1", "/var/log/other", "f.log", b"not read\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # the long file is read in several blocks
    try:
        got = _content(file_lines(shipped_files(spark.read, scratch, TYPES)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == Counter(x for (h, s), data in files.items() for x in _lines(h, s, data))


def test_files_stream_in_once_and_equal_the_batch_run(spark, scratch):
    files, out = f"{scratch}/files", f"{scratch}/daily"

    def run():
        query = stream_log_files(spark, files, TYPES, out, f"{scratch}/checkpoint", max_files=1, trigger=DRAIN)
        query.awaitTermination()

    message = b"2026-04-06T12:00:00+03:00 web-1 sshd[7]: Failed password\n"
    _write(files, "web-1", "/var/log/syslog", "1", message * 3)
    _write(files, "web-2", "/var/log/auth.log", "1", b"x\n")
    run()
    _write(files, "web-1", "/var/log/syslog", "2", b"later\n")
    run()
    run()
    stored = read_daily_logs(spark, out, jobs.STRUCTURED_SCHEMA)
    batch = jobs.ingest_log_files(spark, files, TYPES, f"{scratch}/batch")
    same = [c for c in stored.columns if c not in ("ingest_ts", "index")]
    assert Counter(map(str, stored.select(same).collect())) == Counter(map(str, batch.select(same).collect()))
    assert stored.count() == 5 and stored.filter("array_contains(tags, 'syslog_error')").count() == 3
    assert {(r.log_type, r["index"]) for r in stored.collect()} == {
        (t, f"{t}-{dt.datetime.now(dt.timezone.utc):%Y.%m.%d}") for t in TYPES.values()}


def test_many_files_take_few_listing_tasks_and_no_shuffle(spark, scratch):
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    for host in range(40):
        _write(f"{scratch}/files", f"web-{host}", "/var/log/syslog", "1", b"x\n")
    spark.conf.unset(tasks)
    stream_log_files(spark, f"{scratch}/files", TYPES, f"{scratch}/daily", f"{scratch}/checkpoint",
                     trigger=DRAIN).awaitTermination()
    assert int(spark.conf.get(tasks)) <= 4 * spark.sparkContext.defaultParallelism
    assert read_daily_logs(spark, f"{scratch}/daily", jobs.STRUCTURED_SCHEMA).count() == 40
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = file_lines(shipped_files(spark.read, f"{scratch}/files", TYPES))
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stream_batch_and_backfill_share_one_folder(spark, scratch):
    day = dt.timedelta(days=1)
    first = log_lines(spark, [("syslog", "a", "h", T0), ("syslog", "b", "h", T0 + day)])
    second = log_lines(spark, [("auth", "c", "h", T0), ("syslog", "d", "h", T0 + day)])
    out = f"{scratch}/daily"
    first.write.parquet(f"{scratch}/land/1")
    stream = spark.readStream.schema(first.schema).parquet(f"{scratch}/land/*")
    stream_log_pipeline(stream, out, f"{scratch}/checkpoint", DRAIN).awaitTermination()
    jobs.log_ingest_batch(spark, second, out)

    def messages():
        return sorted(r.message for r in read_daily_logs(spark, out, jobs.STRUCTURED_SCHEMA).collect())

    assert messages() == ["a", "b", "c", "d"]
    for _ in range(2):
        kept = jobs.backfill_daily_logs(spark, log_lines(spark, [("syslog", "new", "h", T0)]), out, [T0.date()])
        assert [r.message for r in kept.collect()] == ["new"]
        assert messages() == ["b", "d", "new"]

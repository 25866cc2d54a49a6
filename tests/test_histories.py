"""Owners of addresses, metric grids, compliance periods and incident patterns against plain versions."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import T0, requests
from vigil.functions.network import address_bits
from vigil.operators.compliance import compliance_report
from vigil.operators.logs import error_lines, with_pattern
from vigil.operators.metrics import metric_grid
from vigil.operators.owners import client_owners
from vigil.plans import compliance_history as history
from vigil.plans import runs
from vigil.plans.incident_reports import breach_hours
from vigil.sources.schemas import CLIENT_NETWORKS, HOST_FACTS, METRIC_SAMPLES
from vigil.sources.tables import read_table


def _bits(text):
    try:
        address = ipaddress.ip_address(text)
        return None if "%" in text else format(int(address), f"0{address.max_prefixlen}b")
    except ValueError:
        return None


def test_addresses_in_every_notation(spark):
    texts = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "1.2.3", "::", "::1", "1::", "2001:DB8::1", "2001:db8:0:0:0:0:0:1",
             "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1::2::3", "1:2:3:4:5:6:7:8::", ":1", "1:",
             "::ffff:10.0.0.1", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.256", "1.2.3.4::", "12345::", "g::", "fe80::1%eth0", "", "-", ":::"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", address_bits(F.col("t")).alias("b")).collect()
    assert {r.t: r.b for r in got} == {t: _bits(t) for t in texts}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_most_specific_network_wins(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    nets = []
    for r in read_table(spark, root, "client_networks").collect():
        base, _, length = r.cidr.partition("/")
        if _bits(base) and length.isdigit() and int(length) <= len(_bits(base)):
            nets.append((-int(length), r.cidr, len(_bits(base)), _bits(base)[:int(length)], r.network, r.owner))
    nets.sort(key=lambda n: (n[0], n[1].encode()))
    for r in runs.client_owners(spark, root).collect():
        bits = _bits(r.ip.strip(" \t\n\x0b\f\r")) or ""
        best = next((n for n in nets if n[2] == len(bits) and bits.startswith(n[3])), [None] * 6)
        assert (r.cidr, r.network, r.owner) == (best[1], best[4], best[5]), r.ip


def test_no_networks(spark):
    one = requests(spark, [(" 10.0.0.1", "GET", "/a", 200, 1, True)])
    got = client_owners(one, spark.createDataFrame([], CLIENT_NETWORKS)).collect()
    assert [tuple(r) for r in got] == [(" 10.0.0.1", None, None, None, 1, 1)]


def test_grid_equals_its_definition(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 4, 6, 11, 57)
    rows = [(start + dt.timedelta(seconds=rng.choice([rng.randint(0, 600), rng.randint(3000, 3700)]), microseconds=rng.choice([0, 7])),
             "a", m, rng.choice([1.0, 2.0, float("nan")])) for m in ("up", "load") for _ in range(60)]
    frame = spark.createDataFrame([(*r[:3], r[3]) for r in rows + rows[:9]], METRIC_SAMPLES)
    want = set()
    for metric in ("up", "load"):
        for i in range(0, 5000, 15):
            g = start + dt.timedelta(seconds=i)
            near = [r for r in rows if r[2] == metric and g - dt.timedelta(seconds=300) < r[0] <= g]
            if near:
                best = max(near, key=lambda r: (r[0], math.isnan(r[3]), r[3]))
                if not math.isnan(best[3]):
                    want.add(("a", metric, g, best[0], best[3]))
    for slice_s in (600, 21600):
        got = metric_grid(frame, slice_s=slice_s).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_audits_give_one_history_in_any_order(spark, scratch):
    rng = random.Random(6)
    facts = []
    for host in ("a", "b", "c"):
        for day in range(6):
            names = [p for p in ("curl", "wget", "git", "jq", "htop", "net-tools", "sysstat", "unzip", "telnet")
                     if p in ("curl", "wget", "git") or day % 3 or rng.random() < 0.5]
            facts += [(host, T0 + dt.timedelta(days=day), "package", n, "1", None, None, None) for n in names]
    frame = spark.createDataFrame(facts, HOST_FACTS)
    want = []
    for host in ("a", "b", "c"):
        for day in range(6):
            at = T0 + dt.timedelta(days=day)
            one = spark.createDataFrame([f for f in facts if f[0] == host and f[1] == at], HOST_FACTS)
            v = compliance_report(one).first()
            counts = [v.missing_packages, v.banned_packages, v.permission_violations]
            if want and want[-1][0] == host and want[-1][3:6] == counts:
                want[-1][7] += 1
                continue
            if want and want[-1][0] == host:
                want[-1][2] = at
            want.append([host, at, None, *counts, v.status, 1])
    pieces = [frame.filter(F.pmod(F.xxhash64("host", "collected_at", "name"), F.lit(3)) == i) for i in (2, 0, 1)]
    for piece in [*pieces, pieces[0]]:
        history.load_audits(spark, piece, f"{scratch}/audits")
    got = history.compliance_history(spark, f"{scratch}/audits").collect()
    assert sorted(map(str, map(list, got))) == sorted(map(str, want))


def test_patterns_of_incidents_equal_counting_by_hand(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spans = breach_hours(read_table(spark, root, "api_requests")).select("start", "end").distinct().collect()
    lines = with_pattern(error_lines(read_table(spark, root, "log_lines"))).select(
        "log_type", "pattern", "host", "event_ts").filter("event_ts is not null").collect()
    want = {}
    for start, end in spans:
        now, before, hosts = Counter(), Counter(), defaultdict(set)
        for log_type, pattern, host, at in lines:
            if start <= at < end:
                now[log_type, pattern] += 1
                hosts[log_type, pattern].add(host)
            elif start - dt.timedelta(days=1) <= at < start:
                before[log_type, pattern] += 1
        for key, n in now.items():
            want[(start, *key)] = (n, len(hosts[key]), before[key])
    got = runs.incident_log_patterns(spark, root).collect()
    assert want and {(r.start, r.log_type, r.pattern): (r.lines, r.hosts, r.baseline_lines) for r in got} == want
    assert all((r.surge is None) == (r.baseline_lines == 0) for r in got)

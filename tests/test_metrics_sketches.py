"""Metric reduction rules and the bounded-memory sketches, checked by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.rows import requests
from vigil.operators import incidents, metrics
from vigil.operators.sketches import heavy_hitter_clients
from vigil.sources.schemas import METRIC_SAMPLES, SCRAPE_TARGETS

T = dt.datetime(2026, 4, 6, 12, 0)
NAN = float("nan")


def test_last_value_per_step_with_nan_on_ties(spark):
    s = spark.createDataFrame([
        (T, "a:9100", "up", 1.0), (T + dt.timedelta(seconds=3), "a:9100", "up", 0.0),
        (T + dt.timedelta(seconds=3), "a:9100", "up", NAN), (T + dt.timedelta(seconds=16), "a:9100", "up", 1.0),
        (T, "stray:9100", "up", 1.0),
    ], METRIC_SAMPLES)
    t = spark.createDataFrame([("a:9100", "node", "nbo", 15)], SCRAPE_TARGETS)
    rows = {(r.instance, r.step_ts): r for r in metrics.label_metric_samples(s, t).collect()}
    first = rows[("a:9100", T)]
    assert math.isnan(first.value) and first.job == "node"
    assert rows[("a:9100", T + dt.timedelta(seconds=15))].value == 1.0
    assert rows[("stray:9100", T)].job is None


def test_counter_rates_allow_resets(spark):
    s = spark.createDataFrame([
        (T, "a", "x_total", 10.0), (T + dt.timedelta(seconds=15), "a", "x_total", 20.0),
        (T + dt.timedelta(seconds=30), "a", "x_total", 5.0), (T + dt.timedelta(seconds=30), "a", "x_total", 5.0),
        (T + dt.timedelta(seconds=45), "a", "x_total", NAN), (T + dt.timedelta(seconds=60), "a", "x_total", 8.0),
        (T + dt.timedelta(minutes=7), "a", "x_total", 1.0),
    ], METRIC_SAMPLES)
    rows = metrics.counter_rates(s).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.samples, r.increase, r.resets) == (4, 10.0 + 5.0 + 3.0, 1)
    assert r.rate_per_s == 18.0 / 60


def test_heavy_hitters_against_exact_counts(spark):
    rnd = random.Random(3)
    ips = ["10.0.0.1"] * 3000 + ["10.0.0.2"] * 150 + ["10.0.0.3"] * 95 + [None] * 500
    ips += [f"198.51.{rnd.randint(0, 255)}.{rnd.randint(0, 255)}" for _ in range(8000)]
    rnd.shuffle(ips)
    r = requests(spark, [(ip, "GET", "/x", 200, 1, False) for ip in ips]).repartition(8)
    phi, eps = 0.01, 0.001
    got = {x.ip: x.requests for x in heavy_hitter_clients(r, phi, eps).collect()}
    n = len(ips)
    true = Counter(ip for ip in ips if ip is not None)
    for ip, c in true.items():
        if c > phi * n:
            assert ip in got
        if c < (phi - eps) * n:
            assert ip not in got
    for ip, est in got.items():
        assert true[ip] - eps * n <= est <= true[ip]


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"10.1.{i // 256}.{i % 256}", "GET", "/x", 200, 1, False) for i in range(5000)] * 2
    r = requests(spark, rows).withColumn("timestamp", F.lit(T))
    got = incidents.approx_distinct_clients(r).collect()[0]
    assert got.requests == 10000
    assert abs(got.distinct_ips - 5000) <= 0.05 * 5000

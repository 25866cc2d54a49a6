"""Stored summaries: days load in any order and twice with the same result."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from tests.rows import T0, requests
from vigil.plans import summaries


def _rows():
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        ts = T0 + dt.timedelta(minutes=rng.randint(0, 5000))
        late = dt.timedelta(days=rng.choice([0, 0, 0, 2]), seconds=3)
        ms = rng.choice([None, 5, 5, int(rng.lognormvariate(5, 1))])
        rows.append(("10.0.0.1", "GET", rng.choice(["/a", "/b", None]), rng.choice([200, 500, None]), ms,
                     rng.choice([True, False, None]), ts, ts + late))
    return rows


def test_days_load_in_any_order_and_again(spark, scratch):
    frame = requests(spark, _rows())
    days = summaries.ingest_days(frame)
    assert len(days) > 4

    def content(order, name):
        for day in order:
            summaries.load_request_day(frame, day, f"{scratch}/{name}")
        return sorted(map(str, summaries.request_summary(spark, f"{scratch}/{name}").collect()))

    once = content(days, "once")
    assert content([*reversed(days), days[2], days[0]], "again") == once
    part = summaries.request_summary(spark, f"{scratch}/once", days[1], days[1])
    assert {r[0] for r in part.selectExpr("date(bucket_start)").collect()} == {days[1]}
    assert summaries.request_summary(spark, f"{scratch}/none").count() == 0
    # A load that has become smaller leaves nothing of the former one behind.
    summaries.load_request_day(frame.filter("endpoint = '/a'"), days[0], f"{scratch}/once")
    left = summaries.request_summary(spark, f"{scratch}/once").groupBy().sum("requests").first()[0]
    gone = frame.filter("endpoint is distinct from '/a'").filter(f"date(ingested_at) = date'{days[0]}'").count()
    assert left == frame.count() - gone


def test_percentiles_of_any_span_come_from_sketches(spark, scratch):
    rows = _rows()
    frame = requests(spark, rows)
    days = summaries.ingest_days(frame)
    for day in [*days[::-1], days[1]]:
        summaries.load_latency_day(frame, day, scratch + "/latency")
    for unit in ("day", "month"):
        groups = defaultdict(list)
        for r in rows:
            if r[2] and r[4] is not None:
                groups[r[6].date() if unit == "day" else r[6].date().replace(day=1), r[2]].append(r[4])
        got = summaries.latency_percentiles(spark, scratch + "/latency", unit).selectExpr("date(start) as day", "*").collect()
        assert {(r.day, r.endpoint): r.calls for r in got} == {k: len(v) for k, v in groups.items()}
        for r in got:
            values = sorted(groups[r.day, r.endpoint])
            for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
                first = values.index(value) + 1
                last = first + values.count(value) - 1
                wanted = math.ceil(q * len(values))
                assert max(first - wanted, wanted - last, 0) <= 0.01 * len(values)

"""Health events of the streams equal the batch result, whatever order the telemetry arrives in."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from vigil.operators import health
from vigil.sources.schemas import CLUSTER_STATES, HOST_SAMPLES, PROCESS_SAMPLES, SERVICE_STATES
from vigil.streaming.health import read_health_events, stream_health_events

T0 = dt.datetime(2026, 4, 6, 12, 0)
T1 = T0 + dt.timedelta(minutes=1)

# Two batches of each table: processes arrive before, with and after their reading.
BATCHES = {
    "samples": (HOST_SAMPLES, [
        [("a", T0, 50.0, 97.0, 1.0), ("b", T0, None, 20.0, 1.0)],
        [("b", T1, 99.0, 98.0, 1.0), ("c", T1, 10.0, None, 1.0), ("c", T0, 10.0, 99.0, 1.0)]]),
    "processes": (PROCESS_SAMPLES, [
        [("b", T1, 1, "early", 40.0), ("a", T0, 2, "small", 5.0)],
        [("a", T0, 3, "late", 60.0), ("b", T1, 4, "minor", 1.0), ("b", T0, 5, "healthy", 9.0)]]),
    "services": (SERVICE_STATES, [[("a", T0, "docker", False, True)], [("a", T1, "docker", True, None)]]),
    "clusters": (CLUSTER_STATES, [[("a", T0, "green")], [("a", T1, None)]]),
}


def test_events_do_not_depend_on_arrival(spark, scratch):
    def run():
        streams = [spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}")
                   for name, (schema, _) in BATCHES.items()]
        for query in stream_health_events(*streams, f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True}):
            query.awaitTermination()
            assert query.exception() is None

    for number in range(2):
        for name, (schema, batches) in BATCHES.items():
            spark.createDataFrame(batches[number], schema).coalesce(1).write.parquet(f"{scratch}/{name}/{number}")
        run()
    run()  # a restart without new input adds nothing

    whole = [spark.createDataFrame(batches[0] + batches[1], schema) for schema, batches in BATCHES.values()]
    want = health.health_events(*whole).collect()
    got = read_health_events(spark, f"{scratch}/out").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
    assert any("late" in r.message for r in got) and any("early" in r.message for r in got)

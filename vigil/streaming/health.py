"""Continuous health checks over arriving telemetry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import health
from vigil.sources.schemas import HEALTH_EVENTS, HOST_SAMPLES, PROCESS_SAMPLES

# Folders beside each other under the output path.
EVENTS, CRITICAL_READINGS, TOP_PROCESSES = "events", "critical_readings", "top_processes"
MEMORY_CRITICAL = "memory_critical"


def _writer(stream: DataFrame, out: str, name: str, checkpoint: str,
            events: Callable[[DataFrame], DataFrame], trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        events(batch).write.mode("overwrite").parquet(f"{out}/{EVENTS}/stream={name}/part={batch_id}")

    return _start(stream, name, checkpoint, write, trigger)


def _start(stream: DataFrame, name: str, checkpoint: str, write: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        .foreachBatch(write)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


def _is_critical() -> Column:
    return F.coalesce(F.col("memory_pct") > health.MEMORY_CRITICAL, F.lit(False))


def _top_processes(processes: DataFrame) -> DataFrame:
    """The largest process of every reading in a batch, with the columns of process samples."""
    readings = processes.select("host", "ts", F.lit(100.0).alias("memory_pct"))
    return health.top_memory_process(readings, processes).select(*PROCESS_SAMPLES.fieldNames())


def _memory_writer(samples: DataFrame, processes: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None) -> StreamingQuery:
    """Events of memory-critical readings, each with its top process, whichever of the two arrives first.

    Both tables run through one query. A micro-batch stores its critical
    readings and the largest process of each reading by day, then writes anew
    the events of the days it touched from all that is stored for them. In
    steady running that is the current day, of whose readings few are critical. A late process corrects its
    reading's event and no event is missing or doubled.
    """
    day = F.date_format("ts", "yyyyMMdd").cast("long").alias("part")
    both = samples.filter(_is_critical()).unionByName(processes, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        readings = batch.filter("memory_pct is not null").select(*HOST_SAMPLES.fieldNames())
        top = _top_processes(batch.filter("memory_pct is null").select(*PROCESS_SAMPLES.fieldNames()))
        for folder, rows in ((CRITICAL_READINGS, readings), (TOP_PROCESSES, top)):
            rows.select("*", day, F.lit(batch_id).alias("batch_id")).hint("rebalance", "part").write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch_id").parquet(
                f"{out}/{folder}")
        days = [r.part for r in batch.select(day).distinct().collect()]
        batch.unpersist()

        def stored(folder: str, schema: T.StructType) -> DataFrame:
            full = f"{schema.toDDL()}, part long, batch_id long"
            return spark.read.schema(full).parquet(f"{out}/{folder}").filter(F.col("part").isin(days)).select(
                *schema.fieldNames())

        events = health.memory_events(stored(CRITICAL_READINGS, HOST_SAMPLES), stored(TOP_PROCESSES, PROCESS_SAMPLES))
        events.select("*", F.date_format("timestamp", "yyyyMMdd").cast("long").alias("part")).hint(
            "rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "part").parquet(f"{out}/{EVENTS}/stream={MEMORY_CRITICAL}")

    return _start(both, MEMORY_CRITICAL, checkpoint, write, trigger)


def stream_health_events(samples: DataFrame, processes: DataFrame, services: DataFrame, clusters: DataFrame,
                         out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Turn telemetry into health events as it arrives, one query per kind of telemetry.

    All events but one kind depend on a single reading and are appended at once,
    each micro-batch in a folder of its own. Events of memory-critical readings
    also name the top process; see ``_memory_writer``. A restart from the checkpoint
    neither loses nor repeats events.
    """
    out = out.rstrip("/")

    def sample_events(batch: DataFrame) -> DataFrame:
        no_processes = batch.sparkSession.createDataFrame([], PROCESS_SAMPLES)
        return health.disk_events(batch).unionByName(health.memory_events(batch.filter(~_is_critical()), no_processes))

    return [
        _writer(samples, out, "host_samples", checkpoint, sample_events, trigger),
        _memory_writer(samples, processes, out, checkpoint, trigger),
        _writer(services, out, "service_states", checkpoint, health.service_events, trigger),
        _writer(clusters, out, "cluster_states", checkpoint, health.cluster_events, trigger),
    ]


def read_health_events(spark: SparkSession, out: str) -> DataFrame:
    """The event table: every event of the health streams so far."""
    full = f"{HEALTH_EVENTS.toDDL()}, stream string, part long"
    return spark.read.schema(full).parquet(f"{out.rstrip('/')}/{EVENTS}").select(*HEALTH_EVENTS.fieldNames())

"""As-of joins: what was last known at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.logs import error_lines, event_time


def last_reading(events: DataFrame, readings: DataFrame, key: str, event_ts: str, reading_ts: str,
                 values: list[str], slice_s: int = 3600) -> DataFrame:
    """Each event with the newest reading of its key at or before it, however old.

    Adds ``reading_ts`` and ``values``, all null without such a reading or without an
    event time. Of several readings at one moment each value is the greatest
    non-null one; a value that is null then stays null.

    Both tables are merged by time and the last reading is carried forward. A key
    is cut into slices of ``slice_s`` seconds, so a key with very many rows is
    spread over many tasks. What a slice needs from before its start is one row,
    found among the last readings of all slices.
    """
    def slice_of(column: str):
        return F.floor(F.unix_seconds(column) / slice_s)

    timed = events.filter(F.col(event_ts).isNotNull() & F.col(key).isNotNull()).withColumn("_slice", slice_of(event_ts))
    newest = readings.groupBy(key, reading_ts).agg(*[F.max(v).alias(v) for v in values]).select(
        key, slice_of(reading_ts).alias("_slice"), F.struct(reading_ts, *values).alias("_reading"))
    lasts = newest.groupBy(key, "_slice").agg(F.max_by("_reading", F.col("_reading")[reading_ts]).alias("_reading"))
    wanted = timed.select(key, "_slice").distinct().withColumn("_reading", F.lit(None).cast(lasts.schema["_reading"].dataType))
    earlier = Window.partitionBy(key).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = lasts.withColumn("_wanted", F.lit(False)).unionByName(wanted.withColumn("_wanted", F.lit(True))).withColumn(
        "_before", F.last("_reading", ignorenulls=True).over(earlier)).filter("_wanted").select(
        key, "_slice", F.col("_before").alias("_reading")).filter("_reading is not null")

    row = F.struct(*[F.col(c) for c in events.columns]).alias("_event")
    merged = (
        newest.unionByName(carried).withColumn("_at", F.col("_reading")[reading_ts])
        .unionByName(timed.select(key, "_slice", row, F.col(event_ts).alias("_at")), allowMissingColumns=True)
    )
    # At the same moment readings come before events.
    so_far = Window.partitionBy(key, "_slice").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_found", F.last("_reading", ignorenulls=True).over(so_far)).filter("_event is not null")
    fields = [F.col("_found")[c].alias(c) for c in (reading_ts, *values)]
    untimed = events.filter(F.col(event_ts).isNull() | F.col(key).isNull())
    return found.select("_event.*", *fields).unionByName(untimed, allowMissingColumns=True)


def host_resources_at_errors(lines: DataFrame, samples: DataFrame, source_zone: str = "+03:00") -> DataFrame:
    """Every error log line with the disk, memory and load its host last reported before the error.

    The time of the error is the one written in the line, in ``source_zone`` where it names no zone.
    """
    errors = error_lines(lines).select("host", "log_type", "message", "ingest_ts", event_time(source_zone).alias("event_ts"))
    readings = samples.select("host", F.col("ts").alias("sample_ts"), "disk_pct", "memory_pct", "load1")
    return last_reading(errors, readings, "host", "event_ts", "sample_ts", ["disk_pct", "memory_pct", "load1"])

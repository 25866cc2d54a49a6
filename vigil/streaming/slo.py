"""Event-time SLO series and the recovery watch over the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.numeric import safe_pct
from vigil.operators.slo import slo_series_columns
from vigil.sources.storage import is_written


def on_time(requests: DataFrame, lateness: str) -> DataFrame:
    """Rows that count in their event-time hour: ingested by hour end plus ``lateness``."""
    hour_end = F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 1 HOUR")
    return requests.filter(F.col("ingested_at") <= hour_end + F.expr(f"INTERVAL {lateness}"))


PART_SCHEMA = "bucket_start timestamp, response_ms int, requests long, errors long"
PARTS = 4
# Rows may arrive this far behind the latest ingest time. Set it above the time that one server's files may be
# behind another's, since rows further behind are not counted.
DISORDER_S = 60


def _closes_at(lateness: str):
    return F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")


def stream_slo_timeseries(requests: DataFrame, out: str, checkpoint: str, lateness: str = "30 minutes",
                          disorder_s: int = DISORDER_S, trigger: dict | None = None) -> StreamingQuery:
    """Hourly SLO series from the request stream; each hour is appended once it closes.

    A row counts only if it was ingested by its hour's end plus ``lateness``.
    An hour closes when the ingest time, not the client's clock, has passed that
    moment by ``disorder_s`` seconds, so a request stamped in the future closes
    nothing but its own hour, and servers may deliver the same hours one after another.
    The state holds counts per hour and response time, spread over ``PARTS``
    groups an hour; closed groups are appended and ``read_slo_series`` sums them up.
    """
    rows = on_time(requests.withWatermark("ingested_at", f"{disorder_s} seconds"), lateness).select(
        F.date_trunc("hour", "timestamp").alias("bucket_start"),
        F.pmod(F.coalesce("response_ms", F.lit(-1)), F.lit(PARTS)).alias("part"),
        (F.unix_micros(_closes_at(lateness)) / 1000).cast("long").alias("closes_ms"),
        "response_ms", "is_error", "ingested_at",
    )
    counts = rows.groupBy("bucket_start", "part", "closes_ms").applyInPandasWithState(
        _count_until_closed, PART_SCHEMA, "response_ms array<int>, requests array<long>, errors array<long>",
        "append", "EventTimeTimeout")
    writer = (
        counts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return writer.start(out)


def _count_until_closed(key, batches, state):
    """Counts per response time (-1 stands for none), handed out when the hour closes."""
    import numpy as np
    import pandas as pd

    start, _, closes_ms = key
    if state.hasTimedOut:
        times, requests, errors = state.get
        state.remove()
        yield pd.DataFrame({"bucket_start": pd.Timestamp(start), "response_ms": list(times),
                            "requests": list(requests), "errors": list(errors)})
        return
    counts = {t: (n, e) for t, n, e in zip(*state.get)} if state.exists else {}
    for batch in batches:
        times, place = np.unique(batch["response_ms"].fillna(-1).to_numpy(int), return_inverse=True)
        failed = np.bincount(place, batch["is_error"].eq(True))
        for t, n, e in zip(times.tolist(), np.bincount(place).tolist(), failed.tolist()):
            before = counts.get(t, (0, 0))
            counts[t] = (before[0] + n, before[1] + int(e))
    state.update((list(counts), [n for n, _ in counts.values()], [e for _, e in counts.values()]))
    state.setTimeoutTimestamp(max(int(closes_ms), state.getCurrentWatermarkMs()) + 1)


def _series(parts: DataFrame) -> DataFrame:
    """One row per hour from counts per hour and response time."""
    times = F.when(F.col("response_ms") >= 0, F.col("response_ms"))
    by_time = parts.groupBy("bucket_start", times.alias("response_ms")).agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    hour = Window.partitionBy("bucket_start")
    timed = F.when(F.col("response_ms").isNotNull(), F.col("requests")).otherwise(0)
    ranked = by_time.withColumns({
        "below": F.sum(timed).over(hour.orderBy(F.asc_nulls_first("response_ms"))), "timed": F.sum(timed).over(hour)})
    agg = ranked.groupBy("bucket_start").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("errors").cast("long").alias("errors"),
        (F.sum(F.col("response_ms") * F.col("requests")) / F.nullif(F.max("timed"), F.lit(0))).alias("avg_response_ms"),
        F.min(F.when(F.col("below") * 100 >= F.col("timed") * 95, F.col("response_ms"))).cast("int")
        .alias("p95_response_ms"),
    )
    return slo_series_columns(agg)


def read_slo_series(spark: SparkSession, out: str) -> DataFrame:
    """Hours the stream has closed and appended."""
    return _series(spark.read.schema(PART_SCHEMA).parquet(out))


def slo_series_at_end_of_input(spark: SparkSession, out: str, requests: DataFrame,
                               lateness: str = "30 minutes", disorder_s: int = DISORDER_S) -> DataFrame:
    """Closed hours plus the hours still open when a bounded input ends.

    At the end of a bounded input no later row can arrive, so the open hours
    are final. Only they are computed in batch, from the rows whose hour had
    not closed by the last ingest time.
    """
    last_ms = requests.select((F.unix_micros(F.max("ingested_at")) / 1000).cast("long")).first()[0]
    if last_ms is None:
        return read_slo_series(spark, out)
    last_ms -= 1000 * disorder_s + 1
    earliest = F.timestamp_millis(F.lit(last_ms)) - F.expr(f"INTERVAL {lateness}") - F.expr("INTERVAL 1 HOUR")
    still_open = on_time(requests, lateness).filter(F.col("timestamp") >= F.date_trunc("hour", earliest)).filter(
        (F.unix_micros(_closes_at(lateness)) / 1000).cast("long") >= last_ms)
    counted = still_open.groupBy(
        F.date_trunc("hour", "timestamp").alias("bucket_start"), F.coalesce("response_ms", F.lit(-1)).alias("response_ms")
    ).agg(F.count("*").alias("requests"), F.count_if(F.col("is_error")).cast("long").alias("errors"))
    return read_slo_series(spark, out).unionByName(_series(counted))


def stream_recovery_watch(requests: DataFrame, fixed_at: str, out: str, checkpoint: str,
                          span: str = "30 minutes", lateness: str = "10 minutes", target: float = 99,
                          trigger: dict | None = None) -> StreamingQuery:
    """Emit one close-or-keep-open verdict once the watch window after a fix has closed.

    Rows count when their event time is in ``[fixed_at, fixed_at + span)`` and
    they were ingested by the window's end plus ``lateness``. The state is one
    row of counters and the latest ingest time. The first micro-batch that
    brings a row from after that deadline writes the verdict, even if nothing
    was counted; no later row can change the counters.
    """
    w_start = F.lit(fixed_at).cast("timestamp")
    w_end = w_start + F.expr(f"INTERVAL {span}")
    deadline = w_end + F.expr(f"INTERVAL {lateness}")
    counted = (F.col("timestamp") >= w_start) & (F.col("timestamp") < w_end) & (F.col("ingested_at") <= deadline)
    totals = requests.agg(
        F.count_if(counted).cast("long").alias("total"),
        F.count_if(counted & F.col("is_error")).cast("long").alias("errors"),
        F.max("ingested_at").alias("latest"),
    )

    def write_verdict(batch: DataFrame, batch_id: int) -> None:
        if is_written(batch.sparkSession, out):
            return
        pct = safe_pct(F.col("total") - F.col("errors"), F.col("total"))
        verdict = batch.filter(F.col("latest") > deadline).select(
            w_start.alias("window_start"), w_end.alias("window_end"), "total", "errors",
            pct.alias("availability_pct"),
            F.coalesce(pct > F.lit(float(target)), F.lit(False)).alias("can_close"),
        ).collect()
        if verdict:
            batch.sparkSession.createDataFrame(verdict, VERDICT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_verdict)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return writer.start()


def read_recovery_verdict(spark: SparkSession, out: str) -> DataFrame:
    """The verdict row, once the watch window has closed (no row before)."""
    if not is_written(spark, out):
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return spark.read.schema(VERDICT_SCHEMA).parquet(out)


VERDICT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("availability_pct", T.DoubleType()),
    T.StructField("can_close", T.BooleanType()),
])

"""Continuous log ingestion and bounded-state deduplication of shipped lines."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.logs import RAW_COLUMNS, structure_logs
from vigil.sources import sinks
from vigil.sources.json_events import decode_json_events
from vigil.sources.schemas import LOG_LINES
from vigil.sources.text import file_lines, shipped_files

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _start(writer, trigger: dict | None, default: dict):
    return writer.trigger(**(trigger or default))


def _store_daily(lines: DataFrame, to_lines: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                 trigger: dict | None) -> StreamingQuery:
    """Each micro-batch is a load of its own in the daily folders, named after the checkpoint and the batch."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_daily_logs(sinks.with_index(structure_logs(to_lines(batch))), out, f"{stream}-{batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger, {"processingTime": "1 minute"}).start()


def stream_log_pipeline(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Structure, tag and route shipped lines into the daily folders as they arrive.

    Stateless: each record depends only on its own line. A micro-batch that is
    repeated after a restart replaces what it wrote before, so no row is lost or
    doubled. Batch loads and backfills may write to the same folders.
    """
    return _store_daily(lines, lambda batch: batch, out, checkpoint, trigger)


def stream_log_files(spark: SparkSession, files: str, log_types: Mapping[str, str], out: str, checkpoint: str,
                     max_files: int = 10_000, trigger: dict | None = None) -> StreamingQuery:
    """Pick up log files as they appear, structure and tag every line, and store them in the daily folders.

    ``files`` and ``log_types`` are as in ``shipped_files``. A line's ``ingest_ts`` is the
    time of its micro-batch, which a repeated batch takes over. The session then lists
    files with a few tasks per core, where Spark by default starts one for every file.
    """
    few = min(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get(LISTING_TASKS)))
    spark.conf.set(LISTING_TASKS, str(few))
    rows = shipped_files(spark.readStream.option("maxFilesPerTrigger", max_files), files, log_types)
    return _store_daily(rows, file_lines, out, checkpoint, trigger)


def stream_dedupe_log_lines(lines: DataFrame, out: str, checkpoint: str, horizon: str = "1 hour",
                            buckets: int = 256, keep_for: str = "1 day",
                            trigger: dict | None = None) -> StreamingQuery:
    """Drop shipper re-deliveries with bounded state, keeping each line's first delivery.

    A line is (host, source, offset, message) when it has an offset, else all
    its columns. Taking rows in ingest order, a copy is dropped when a kept
    copy of the same line came at most ``horizon`` earlier.

    Each line is reduced to a 128-bit hash in the JVM and spread over
    ``buckets`` state groups by that hash, so a host that ships a large share
    of the lines still spreads over every bucket. The state holds (hash, last
    kept ingest time) and forgets what is more than ``keep_for`` older than the
    bucket's newest line. There is no watermark: a line that arrives behind the
    others, as when several hosts' files overlap in time, is still looked at, and
    only an equal line can drop it. ``buckets`` must stay the same across
    restarts of one checkpoint.
    """
    keep_us = max(int(interval_seconds(keep_for) * 1_000_000), int(interval_seconds(horizon) * 1_000_000))
    horizon_us = int(interval_seconds(horizon) * 1_000_000)
    off = F.col("offset").isNull()
    key_cols = [
        F.col("host"), F.col("source"), F.col("offset"), F.col("message"),
        F.when(off, F.col("log_type")), F.when(off, F.col("ingest_ts")),
    ]
    keyed = lines.select(
        *RAW_COLUMNS,
        F.xxhash64(F.lit("line-a"), *key_cols).alias("key_a"),
        F.xxhash64(F.lit("line-b"), *key_cols).alias("key_b"),
    ).withColumn("bucket", F.pmod(F.col("key_a"), F.lit(buckets)))
    out_schema = LOG_LINES.simpleString().replace("struct<", "").rstrip(">")
    deduped = (
        keyed.groupBy("bucket")
        .applyInPandasWithState(
            _first_delivery(horizon_us, keep_us), out_schema,
            "key_a array<long>, key_b array<long>, kept_us array<long>", "append", "NoTimeout",
        )
    )
    writer = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger, {"processingTime": "1 minute"}).start(out)


def interval_seconds(text: str) -> float:
    """Seconds in a simple interval such as '1 hour' or '90 seconds'."""
    value, unit = text.split()
    unit = unit.rstrip("s")
    return float(value) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]


def _first_delivery(horizon_us: int, keep_us: int):
    """State function for ``applyInPandasWithState``; self-contained for executors."""
    columns = list(RAW_COLUMNS)

    def keep_first(key, batches, state):
        import numpy as np
        import pandas as pd

        if state.exists:
            a, b, kept = state.get
            known = pd.DataFrame({"key_a": list(a), "key_b": list(b), "prev_us": list(kept)})
        else:
            known = pd.DataFrame({"key_a": [], "key_b": [], "prev_us": []}, dtype="int64")

        frames = [f for f in batches if len(f)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        stamps = pd.to_datetime(rows["ingest_ts"], utc=True)
        rows["ts_us"] = stamps.astype("int64") // 1000
        rows = rows.sort_values("ts_us", kind="stable").reset_index(drop=True)
        rows = rows.merge(known, on=["key_a", "key_b"], how="left")
        single = (rows.groupby(["key_a", "key_b"])["ts_us"].transform("size") == 1).to_numpy()
        ts = rows["ts_us"].to_numpy()
        prev = rows["prev_us"].to_numpy(dtype="float64")
        keep = single & (np.isnan(prev) | (np.abs(ts - prev) > horizon_us))
        # Lines with several copies in this batch: walk them in ingest order.
        for _, group in rows[~single].groupby(["key_a", "key_b"], sort=False):
            last = group["prev_us"].iloc[0]
            last = None if pd.isna(last) else int(last)
            for idx, t in zip(group.index, group["ts_us"]):
                if last is None or abs(t - last) > horizon_us:
                    keep[idx] = True
                    last = int(t)
        kept_rows = rows[keep]
        newest = kept_rows.groupby(["key_a", "key_b"], as_index=False)["ts_us"].max().rename(
            columns={"ts_us": "prev_us"})
        merged = pd.concat([known, newest], ignore_index=True)
        merged = merged.groupby(["key_a", "key_b"], as_index=False)["prev_us"].max()
        merged = merged.astype("int64")
        merged = merged[merged["prev_us"] >= merged["prev_us"].max() - keep_us]
        state.update((merged["key_a"].tolist(), merged["key_b"].tolist(), merged["prev_us"].tolist()))
        if len(kept_rows):
            yield kept_rows[columns]

    return keep_first


def stream_json_events(lines: DataFrame, request_table: str, quarantine_table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Decode tcp JSON lines as they arrive; good events and bad lines go to a table each.

    Every micro-batch overwrites its own folder in both tables, so a batch that
    is replayed after a restart neither loses nor repeats a row. The decoded
    batch is kept while both tables are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_json_events(batch).persist()
        good = decoded.filter("corrupt_record is null").drop("corrupt_record")
        bad = decoded.filter("corrupt_record is not null").select("host", "ingest_ts", F.col("corrupt_record").alias("message"))
        for rows, table in ((bad, quarantine_table), (good, request_table)):
            rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")
        decoded.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger, {"processingTime": "1 minute"}).start()

"""The error monitor as a stream: cumulative counts re-evaluated every minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

REPORT_SCHEMA = T.StructType([
    T.StructField("total_errors", T.LongType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("by_endpoint", T.ArrayType(T.StructType([
        T.StructField("endpoint", T.StringType()), T.StructField("errors", T.LongType())]))),
    T.StructField("run_at", T.TimestampType()),
])


def report_from_counts(counts: DataFrame, threshold: int = 2, size: int = 10) -> DataFrame:
    """One report row from per-endpoint error counts (null endpoint included in the total)."""
    total = counts.agg(F.coalesce(F.sum("errors"), F.lit(0)).cast("long")).scalar()
    top = counts.filter(F.col("endpoint").isNotNull()).orderBy(F.desc("errors"), F.asc("endpoint")).limit(size)
    folded = top.agg(F.array_sort(F.collect_list(
        F.struct((-F.col("errors")).alias("neg"), "endpoint", "errors"))).alias("ranked"))
    by_endpoint = F.transform(
        F.col("ranked"), lambda e: F.struct(e["endpoint"].alias("endpoint"), e["errors"].alias("errors"))
    )
    return folded.select(
        total.alias("total_errors"),
        F.lit(threshold).cast("long").alias("threshold"),
        F.when(total > threshold, "ALERT").otherwise("OK").alias("verdict"),
        by_endpoint.alias("by_endpoint"),
        F.current_timestamp().alias("run_at"),
    )


def stream_error_monitor(requests: DataFrame, reports: str, checkpoint: str, threshold: int = 2,
                         size: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Cumulative error count, alert and endpoint breakdown, re-emitted every trigger.

    The stateful part is a complete-mode count of errors per endpoint: no
    window and no watermark, so late rows always count, and the state holds
    one counter per distinct endpoint. Each micro-batch turns the complete
    counts into one report row, written to ``reports/batch_id=<n>`` with
    overwrite, so a replayed batch rewrites the same folder.
    """
    counts = requests.filter(F.col("is_error")).groupBy("endpoint").agg(F.count("*").alias("errors"))

    def write_report(batch: DataFrame, batch_id: int) -> None:
        counted = batch.persist()  # the report reads the counts twice
        report = report_from_counts(counted, threshold, size)
        report.write.mode("overwrite").parquet(f"{reports.rstrip('/')}/batch_id={batch_id}")
        counted.unpersist()

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_report)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    return writer.start()


def latest_report(spark: SparkSession, reports: str) -> DataFrame:
    """The newest report row the monitor has written."""
    full = T.StructType(list(REPORT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(reports)
    newest = rows.select(F.max("batch_id")).scalar()
    return rows.filter(F.col("batch_id") == newest).select(
        "total_errors", "threshold", "verdict", "by_endpoint"
    )

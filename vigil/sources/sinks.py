"""Writers: daily log indices, append-only event tables and keyed upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition columns of the daily log folders: date first, then type, so a
# day can be replaced as a whole, then the load that wrote the files, so a
# load can be repeated.
LOG_DATE, LOG_KIND, LOG_LOAD = "log_date", "log_kind", "load"


def index_kind(log_type: Column) -> Column:
    """Log type used in an index name; rows with no type go to 'unknown'."""
    return F.coalesce(log_type, F.lit("unknown"))


def index_date(ts: Column) -> Column:
    """Day of ``ts`` as yyyy.MM.dd in the session time zone (UTC for these jobs)."""
    return F.date_format(ts, "yyyy.MM.dd")


def with_index(records: DataFrame, time_col: str = "ingest_ts") -> DataFrame:
    """Add ``index`` = <log_type>-<yyyy.MM.dd> of the record's UTC ``time_col`` date."""
    return records.withColumn(
        "index", F.concat(index_kind(F.col("log_type")), F.lit("-"), index_date(F.col(time_col)))
    )


def _partitioned(records: DataFrame, load: str | None = None) -> DataFrame:
    """Add the partition columns; a load without a name gets a new one."""
    parts = F.split(F.col("index"), "-(?=[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}$)")
    return records.withColumns({LOG_KIND: parts[0], LOG_DATE: parts[1], LOG_LOAD: F.lit(load or uuid.uuid4().hex)})


def write_daily_logs(records: DataFrame, path: str, load: str | None = None) -> None:
    """Write records with an ``index`` column into day and type folders under ``path``.

    Every load has its own folder in there. Writing a load again under the same
    name replaces what it wrote before, so a stream's repeated micro-batch adds
    nothing, and streams, batch loads and backfills can share one ``path``.

    Rows are clustered by folder with a ``rebalance`` hint before the write:
    each task writes few files, and adaptive execution splits a folder that
    is too large for one task (a busy day of syslog) across several.
    """
    (
        _partitioned(records, load)
        .hint("rebalance", LOG_DATE, LOG_KIND)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOG_DATE, LOG_KIND, LOG_LOAD)
        .parquet(path)
    )


def replace_day(rows: DataFrame, path: str, day_column: str, day: str, *kind_columns: str) -> None:
    """Make ``rows`` the whole content of one day's folder, partitioned by ``kind_columns`` inside it.

    Kinds that the day held before and ``rows`` lacks are gone afterwards; other days stay untouched.
    """
    (
        rows.drop(day_column).hint("rebalance", *kind_columns)
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(*kind_columns)
        .parquet(f"{path.rstrip('/')}/{day_column}={day}")
    )


def read_daily_logs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the daily folders back with the records' own schema (partition columns dropped)."""
    return spark.read.schema(daily_schema(schema)).parquet(path).select(*schema.fieldNames())


def daily_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with the partition columns of the daily folders."""
    return T.StructType(list(schema.fields) + [
        T.StructField(c, T.StringType()) for c in (LOG_DATE, LOG_KIND, LOG_LOAD)])


def append_events(events: DataFrame, path: str, schema: T.StructType) -> str:
    """Append events to an append-only table; no key, so no deduplication.

    Each call lands in its own ``batch=<id>`` folder under ``path``; the
    table is every batch together. Returns the batch folder just written.
    """
    batch = f"{path.rstrip('/')}/batch={uuid.uuid4().hex}"
    events.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
        "errorifexists"
    ).parquet(batch)
    return batch


def read_events(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every event of an append-only table (all batches), with its declared schema."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in schema.fields])

"""Scans of the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a relational table or an event index with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    read is a plain ``spark.read.parquet`` with no eager step.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    A table stored as a folder streams its files as they land; a table
    stored as a single file is picked out of ``root`` by name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def api_logs(requests: DataFrame) -> DataFrame:
    """The request events under the relational names of the investigation SQL."""
    return requests.select(
        F.col("endpoint"),
        F.col("method"),
        F.col("status").alias("status_code"),
        F.col("response_ms"),
        F.col("ip").alias("ip_address"),
        F.col("timestamp").alias("created_at"),
    )

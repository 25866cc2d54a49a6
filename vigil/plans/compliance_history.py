"""The compliance of every host over time, from audits that may arrive late or in pieces."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.compliance import compliance_report
from vigil.sources.schemas import HOST_FACTS
from vigil.sources.storage import exists

FACTS, PERIODS = "facts", "periods"
BUCKETS = 64  # hosts are dealt into this many folders; a load rewrites those of its hosts
COUNTS = ["missing_packages", "banned_packages", "permission_violations"]
PERIOD = ("host string, valid_from timestamp, valid_to timestamp, missing_packages long, banned_packages long, "
          "permission_violations long, status string, audits long")


def audit_verdicts(facts: DataFrame) -> DataFrame:
    """Violation counts and status of every audit, which is all facts of one host and ``collected_at``."""
    audit = F.struct("host", "collected_at")
    return compliance_report(facts.withColumn("host", audit)).select("host.host", "host.collected_at", *COUNTS, "status")


def unchanged_periods(verdicts: DataFrame) -> DataFrame:
    """Runs of audits with equal counts, each valid until the host's next run begins."""
    by_time = Window.partitionBy("host").orderBy("collected_at")
    same = [F.col(c) == F.lag(c).over(by_time) for c in COUNTS]
    changed = F.coalesce((~(same[0] & same[1] & same[2])).cast("int"), F.lit(1))
    runs = verdicts.withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_time)).groupBy(
        "host", "run", *COUNTS, "status").agg(F.min("collected_at").alias("valid_from"), F.count("*").alias("audits"))
    until = F.lead("valid_from").over(Window.partitionBy("host").orderBy("valid_from"))
    return runs.withColumn("valid_to", until).select("host", "valid_from", "valid_to", *COUNTS, "status", "audits")


def load_audits(spark: SparkSession, facts: DataFrame, table: str) -> None:
    """Add audit facts to the history under ``table``, in any order and as often as they come.

    The facts are kept, since a later piece of an audit can change its verdict.
    Only hosts in folders that the load touches are judged anew.
    """
    columns = HOST_FACTS.fieldNames()
    bucket = F.pmod(F.xxhash64("host"), F.lit(BUCKETS)).cast("int").alias("bucket")
    facts.select(*columns).distinct().select("*", bucket, F.lit(uuid.uuid4().hex).alias("load")).hint(
        "rebalance", "bucket").write.mode("append").partitionBy("bucket", "load").parquet(f"{table}/{FACTS}")
    touched = [r.bucket for r in facts.select(bucket).distinct().collect()]
    stored = spark.read.schema(f"{HOST_FACTS.toDDL()}, bucket int, load string").parquet(f"{table}/{FACTS}")
    periods = unchanged_periods(audit_verdicts(stored.filter(F.col("bucket").isin(touched)).select(*columns).distinct()))
    periods.select("*", bucket).hint("rebalance", "bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{table}/{PERIODS}")


def compliance_history(spark: SparkSession, table: str) -> DataFrame:
    """All periods of unchanged compliance. A day's status is in the period with valid_from <= day < valid_to."""
    if not exists(spark, f"{table}/{PERIODS}"):
        return spark.createDataFrame([], PERIOD)
    return spark.read.schema(f"{PERIOD}, bucket int").parquet(f"{table}/{PERIODS}").drop("bucket")

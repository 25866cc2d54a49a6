"""Scraped metric samples: labelling, per-step reduction, roll-ups and rates.

A series is (instance, metric). NaN marks a stale sample; Spark orders NaN
above every number, which is the tie rule the per-step reduction needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def step_start(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def _seconds(step: str) -> int:
    value, unit = step.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(value) * factor


def label_metric_samples(samples: DataFrame, targets: DataFrame, step: str = "15 seconds") -> DataFrame:
    """Job label per sample, and the last sample per series and step.

    The per-step reduction runs before the label join, so the join sees one
    row per series and step. Targets are a small dimension table; the
    adaptive planner broadcasts it when its measured size allows.
    """
    seconds = _seconds(step)
    reduced = samples.groupBy(
        "instance", "metric", step_start(F.col("ts"), seconds).alias("step_ts")
    ).agg(F.max(F.struct("ts", "value")).alias("last"))
    labels = targets.select(F.col("target").alias("instance"), F.col("job_name").alias("job"))
    return reduced.join(labels, "instance", "left").select(
        "job", "instance", "metric", "step_ts", F.col("last.ts").alias("ts"), F.col("last.value").alias("value")
    )


def _clean(samples: DataFrame) -> DataFrame:
    return samples.distinct().filter(~F.isnan("value"))


def metric_downsample(samples: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Five-minute roll-up per series: count, min, max, mean and last value."""
    rows = _clean(samples)
    return rows.groupBy(
        "instance", "metric", step_start(F.col("ts"), bucket_seconds).alias("bucket_start")
    ).agg(
        F.count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max(F.struct("ts", "value")).getField("value").alias("last_value"),
    )


def counter_rates(samples: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per-second rate of each counter series in five-minute buckets, across resets.

    Consecutive samples are paired with ``lag`` inside each (series, bucket)
    window partition, which holds one bucket's samples only.
    """
    counters = _clean(samples.filter(F.col("metric").endswith("_total")))
    per_ts = counters.groupBy("instance", "metric", "ts").agg(F.max("value").alias("value"))
    bucketed = per_ts.withColumn("bucket_start", step_start(F.col("ts"), bucket_seconds))
    w = Window.partitionBy("instance", "metric", "bucket_start").orderBy("ts")
    prev = F.lag("value").over(w)
    paired = bucketed.select(
        "*",
        F.when(prev.isNull(), None).when(F.col("value") >= prev, F.col("value") - prev)
        .otherwise(F.col("value")).alias("inc"),
        F.when(prev.isNull(), None).when(F.col("value") < prev, 1).otherwise(0).alias("reset"),
    )
    agg = paired.groupBy("instance", "metric", "bucket_start").agg(
        F.count("*").alias("samples"),
        F.coalesce(F.sum("inc"), F.lit(0.0)).alias("increase"),
        F.coalesce(F.sum("reset"), F.lit(0)).cast("int").alias("resets"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1e6)).alias("seconds"),
    ).filter(F.col("samples") >= 2)
    return agg.select(
        "instance", "metric", "bucket_start", "samples", "increase", "resets",
        (F.col("increase") / F.col("seconds")).alias("rate_per_s"),
    )


def target_uptime(targets: DataFrame, samples: DataFrame) -> DataFrame:
    """Share of 'up' samples reporting 1, per configured scrape target."""
    up = samples.filter((F.col("metric") == "up") & ~F.isnan("value")).groupBy("instance").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("value") == 1).cast("long").alias("up_samples"),
    )
    joined = targets.join(up, targets["target"] == up["instance"], "left")
    n = F.coalesce(F.col("samples"), F.lit(0)).cast("long")
    return joined.select(
        "target", "job_name", n.alias("samples"),
        F.when(n > 0, F.col("up_samples") * 100.0 / n).alias("up_pct"),
    )


def metric_grid(samples: DataFrame, step_s: int = 15, staleness_s: int = 300, slice_s: int = 21600) -> DataFrame:
    """All series on one time grid, each value carried forward until the next sample or until it is stale.

    Grid times are multiples of ``step_s`` since the epoch. NaN ends a series until
    its next value. Of several samples at one time the greatest counts. Each
    sample fills the grid up to its successor, so nothing is joined; series are
    cut into slices of ``slice_s`` seconds, which also see the first samples after
    their end, so a long series is spread over many tasks.
    """
    at = F.unix_micros("ts")
    slice_no = F.floor(at / (slice_s * 1_000_000))
    into = at - slice_no * slice_s * 1_000_000
    seen_by = F.when(into < staleness_s * 1_000_000, F.array(slice_no, slice_no - 1)).otherwise(F.array(slice_no))
    single = samples.groupBy("instance", "metric", "ts").agg(F.max("value").alias("value")).select(
        "*", slice_no.alias("own"), F.explode(seen_by).alias("slice"))
    following = F.lead(at).over(Window.partitionBy("instance", "metric", "slice").orderBy("ts"))
    stale = at + staleness_s * 1_000_000
    ends = single.withColumn("until", F.least(F.coalesce(following, stale), stale)).filter("own = slice").filter(~F.isnan("value"))
    step = F.lit(step_s * 1_000_000)
    first = F.call_function("div", at + step - 1, step)
    last = F.call_function("div", F.col("until") - 1, step)
    filled = ends.withColumns({"first": first, "last": last}).filter(F.col("first") <= F.col("last"))
    return filled.select("instance", "metric", F.explode(F.sequence("first", "last")).alias("g"), F.col("ts").alias("sample_ts"),
                         "value").select("instance", "metric", F.timestamp_micros(F.col("g") * step).alias("grid_ts"),
                                         "sample_ts", "value")


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above. DuckDB, like Spark, orders NaN above every number; NaN
# is recognised by its text, since DuckDB's isnan misses some NaN encodings.

LABEL_METRIC_SAMPLES_SQL = """
SELECT t.job_name AS job, s.instance, s.metric, s.step_ts, timezone('UTC', s.ts) AS ts, s.value FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, metric, step_ts ORDER BY ts DESC, value DESC) AS r
  FROM (SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 15000000) AS step_ts FROM metric_samples)
) s LEFT JOIN scrape_targets t ON t.target = s.instance
WHERE r = 1
"""

METRIC_DOWNSAMPLE_SQL = """
WITH d AS (
  SELECT DISTINCT ts, instance, metric, value FROM metric_samples WHERE lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
), b AS (
  SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 300000000) AS bucket_start FROM d
)
SELECT instance, metric, bucket_start, CAST(count(*) AS BIGINT) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, arg_max(value, (ts, value)) AS last_value
FROM b GROUP BY instance, metric, bucket_start
"""

TARGET_UPTIME_SQL = """
SELECT t.target, t.job_name, CAST(count(s.value) AS BIGINT) AS samples,
       CASE WHEN count(s.value) > 0
            THEN CAST(count(*) FILTER (WHERE s.value = 1) AS DOUBLE) * 100 / CAST(count(s.value) AS DOUBLE) END
         AS up_pct
FROM scrape_targets t
LEFT JOIN (SELECT * FROM metric_samples WHERE metric = 'up' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%') s ON s.instance = t.target
GROUP BY t.target, t.job_name
"""

"""Fleet health: classify collected telemetry the way the health daemon and
the start-of-shift check judge a single machine, for every host at once.

Nothing here probes a machine or runs a remedy; actions are recorded as
recommendations unless the input holds an outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.levels import threshold_level

DISK_WARN, DISK_CRITICAL = 70.0, 85.0
MEMORY_WARN, MEMORY_CRITICAL = 75.0, 90.0

# Services the daemon requires on every host.
REQUIRED_SERVICES = ("docker", "filebeat", "apache2")

# Containers of the log stack.
EXPECTED_CONTAINERS = ("elasticsearch", "kibana", "logstash")

# Health-event actions, as the event index records them.
ACTION_NONE = "none"
ACTION_MONITORING = "none — monitoring"
ACTION_DISK_CRITICAL = "recommend: clean journal logs older than 3 days"
ACTION_MEMORY_CRITICAL = "reported top process — manual intervention needed"
ACTION_CLUSTER_YELLOW = "expected on single node"
ACTION_CLUSTER_UNREACHABLE = "check if container is running"
ACTION_CLUSTER_CRITICAL = "immediate investigation required"

HEALTH_EVENT_COLUMNS = ("timestamp", "host", "level", "check", "message", "action")


def disk_health(samples: DataFrame, warn: float = DISK_WARN, critical: float = DISK_CRITICAL) -> DataFrame:
    """Level of each non-null disk reading: critical above 85, warning above 70."""
    return samples.filter(F.col("disk_pct").isNotNull()).select(
        "host", "ts", "disk_pct", threshold_level(F.col("disk_pct"), warn, critical).alias("level")
    )


def memory_health(samples: DataFrame, warn: float = MEMORY_WARN, critical: float = MEMORY_CRITICAL) -> DataFrame:
    """Level of each non-null memory reading on the unrounded value."""
    return samples.filter(F.col("memory_pct").isNotNull()).select(
        "host", "ts", "memory_pct", threshold_level(F.col("memory_pct"), warn, critical).alias("level")
    )


def cluster_level(status: Column) -> Column:
    """'info' for exactly green, 'warning' for exactly yellow, else 'critical'."""
    return (
        F.when(status == "green", "info")
        .when(status == "yellow", "warning")
        .otherwise("critical")
    )


def cluster_health(states: DataFrame) -> DataFrame:
    """Level of each search-cluster status reading; unreachable (null) is critical."""
    return states.select("host", "ts", "status", cluster_level(F.col("status")).alias("level"))


def latest_state(samples: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 values: Sequence[str]) -> DataFrame:
    """Newest reading per key: the row with the greatest ``order`` struct.

    A ``max`` over a struct is an ordinary hash aggregate with a map-side
    partial, so a key with many readings never gathers them in one task.
    Struct comparison puts nulls below any value.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(fields))]
    packed = F.struct(*[f.alias(n) for f, n in zip(fields, names)], *[F.col(v) for v in values])
    best = samples.groupBy(*keys).agg(F.max(packed).alias("best"))
    return best.select(*keys, *[F.col(f"best.{v}").alias(v) for v in values])


def latest_host_state(samples: DataFrame) -> DataFrame:
    """Newest resource reading per host; ties to larger memory, disk, then load."""
    return latest_state(
        samples, ["host"], ["ts", "memory_pct", "disk_pct", "load1"],
        ["ts", "disk_pct", "memory_pct", "load1"],
    )


def fleet_health_summary(samples: DataFrame) -> DataFrame:
    """Hosts at each disk and memory level, from each host's latest reading."""
    latest = latest_host_state(samples)
    disk = F.coalesce(threshold_level(F.col("disk_pct"), DISK_WARN, DISK_CRITICAL), F.lit("unknown"))
    mem = F.coalesce(threshold_level(F.col("memory_pct"), MEMORY_WARN, MEMORY_CRITICAL), F.lit("unknown"))
    pairs = latest.select(
        F.explode(F.array(
            F.struct(F.lit("disk").alias("check"), disk.alias("level")),
            F.struct(F.lit("memory").alias("check"), mem.alias("level")),
        )).alias("p")
    )
    return pairs.groupBy(F.col("p.check").alias("check"), F.col("p.level").alias("level")).agg(
        F.count("*").alias("hosts")
    )


def top_memory_process(samples: DataFrame, processes: DataFrame,
                       critical: float = MEMORY_CRITICAL) -> DataFrame:
    """Largest process of each memory-critical reading.

    Processes are first semi-joined to the critical readings, so only their
    rows are aggregated. Ties go to the smallest name (null last), then pid.
    """
    readings = samples.filter(F.col("memory_pct") > critical).select("host", "ts").distinct()
    procs = processes.filter(F.col("memory_percent").isNotNull()).join(readings, ["host", "ts"], "left_semi")
    best = procs.groupBy("host", "ts").agg(
        F.min(F.struct(
            (-F.col("memory_percent")).alias("neg_mem"),
            F.col("name").isNull().alias("no_name"),
            F.col("name"),
            F.col("pid"),
            F.col("memory_percent"),
        )).alias("best")
    )
    return best.select("host", "ts", "best.name", "best.pid", "best.memory_percent")


def _host_items(hosts: DataFrame, name: str, items: Sequence[str]) -> DataFrame:
    """Every host paired with every item of a parameter-sized list (a generator, no join)."""
    return hosts.select("host", F.explode(F.array(*[F.lit(i) for i in items])).alias(name))


def service_health(states: DataFrame, required: Sequence[str] = REQUIRED_SERVICES) -> DataFrame:
    """Each required service per host: critical unless its latest reading is active.

    On a tie at the latest time a failing (false or null) reading wins.
    """
    hosts = states.select("host").distinct()
    wanted = _host_items(hosts, "service", required)
    failing = ~F.coalesce(F.col("active"), F.lit(False))
    latest = latest_state(
        states.filter(F.col("service").isin(*required)),
        ["host", "service"],
        ["ts", failing, F.col("restart_ok").isNull(), "restart_ok"],
        ["ts", "active", "restart_ok"],
    )
    joined = wanted.join(latest, ["host", "service"], "left")
    level = F.when(F.col("active") == F.lit(True), "info").otherwise("critical")
    return joined.select("host", "service", "ts", "active", "restart_ok", level.alias("level"))


def container_verdict(has_healthcheck: Column, health: Column, running: Column) -> Column:
    """PASS for a healthy health-checked container or a running unchecked one."""
    ok = (
        ((has_healthcheck == F.lit(True)) & (health == F.lit("healthy")))
        | ((has_healthcheck == F.lit(False)) & (running == F.lit(True)))
    )
    return F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise("FAIL")


def container_health(states: DataFrame, expected: Sequence[str] = EXPECTED_CONTAINERS) -> DataFrame:
    """Each expected container per host from its latest reading; a failing row wins ties."""
    hosts = states.select("host").distinct()
    wanted = _host_items(hosts, "container", expected)
    verdict = container_verdict(F.col("has_healthcheck"), F.col("health"), F.col("running"))
    latest = latest_state(
        states.filter(F.col("container").isin(*expected)).withColumn("verdict", verdict),
        ["host", "container"],
        ["ts", F.col("verdict") == "FAIL", "has_healthcheck", "health", "running"],
        ["ts", "has_healthcheck", "health", "running", "verdict"],
    )
    joined = wanted.join(latest, ["host", "container"], "left")
    return joined.select(
        "host", "container", "ts", "has_healthcheck", "health", "running",
        F.coalesce(F.col("verdict"), F.lit("FAIL")).alias("verdict"),
    )


def _fmt_pct(value: Column) -> Column:
    """A reading as text, the shortest form that reads back to the same double."""
    return value.cast("string")


def disk_events(samples: DataFrame, warn: float = DISK_WARN, critical: float = DISK_CRITICAL) -> DataFrame:
    """One disk health event per non-null disk reading."""
    rows = disk_health(samples, warn, critical)
    pct = _fmt_pct(F.col("disk_pct"))
    level = F.col("level")
    message = (
        F.when(level == "critical", F.format_string("Root file system almost full at %s%%", pct))
        .when(level == "warning", F.format_string("Root file system filling up, now %s%%", pct))
        .otherwise(F.format_string("Root file system at %s%%", pct))
    )
    action = (
        F.when(level == "critical", ACTION_DISK_CRITICAL)
        .when(level == "warning", ACTION_MONITORING)
        .otherwise(ACTION_NONE)
    )
    return rows.select(
        F.col("ts").alias("timestamp"), "host", "level", F.lit("disk").alias("check"),
        message.alias("message"), action.alias("action"),
    )


def memory_events(samples: DataFrame, processes: DataFrame, warn: float = MEMORY_WARN,
                  critical: float = MEMORY_CRITICAL) -> DataFrame:
    """One memory health event per non-null memory reading; critical ones name the top process."""
    rows = memory_health(samples, warn, critical)
    top = top_memory_process(samples, processes, critical).select(
        "host", "ts", F.col("name").alias("top_name"), F.col("memory_percent").alias("top_pct")
    )
    rows = rows.join(top, ["host", "ts"], "left")
    pct = _fmt_pct(F.col("memory_pct"))
    level = F.col("level")
    top_text = F.when(
        F.col("top_pct").isNotNull(),
        F.format_string(", most of it in %s (%.1f%%)", F.coalesce("top_name", F.lit("")), F.col("top_pct")),
    ).otherwise(F.lit(", no process listed"))
    message = (
        F.when(level == "critical", F.concat(F.format_string("Memory nearly exhausted at %s%%", pct), top_text))
        .when(level == "warning", F.format_string("Memory use high at %s%%", pct))
        .otherwise(F.format_string("Memory use at %s%%", pct))
    )
    action = (
        F.when(level == "critical", ACTION_MEMORY_CRITICAL)
        .when(level == "warning", ACTION_MONITORING)
        .otherwise(ACTION_NONE)
    )
    return rows.select(
        F.col("ts").alias("timestamp"), "host", "level", F.lit("memory").alias("check"),
        message.alias("message"), action.alias("action"),
    )


def service_events(states: DataFrame, required: Sequence[str] = REQUIRED_SERVICES) -> DataFrame:
    """One service event per reading of a required service with a known state."""
    rows = states.filter(F.col("service").isin(*required) & F.col("active").isNotNull())
    svc = F.col("service")
    active = F.col("active")
    restart = F.col("restart_ok")
    action = (
        F.when(active, F.lit(ACTION_NONE))
        .when(restart == F.lit(True), F.format_string("restarted %s successfully", svc))
        .when(restart == F.lit(False), F.format_string("failed to restart %s", svc))
        .otherwise(F.format_string("recommend: restart %s", svc))
    )
    return rows.select(
        F.col("ts").alias("timestamp"), "host",
        F.when(active, "info").otherwise("critical").alias("level"),
        F.lit("service").alias("check"),
        F.when(active, F.format_string("%s is active", svc))
        .otherwise(F.format_string("%s is not active", svc)).alias("message"),
        action.alias("action"),
    )


def cluster_events(states: DataFrame) -> DataFrame:
    """One elasticsearch event per cluster status reading."""
    status = F.col("status")
    level = cluster_level(status)
    message = F.when(status.isNull(), F.lit("No status from the search cluster")).otherwise(
        F.format_string("Search cluster reports %s", status)
    )
    action = (
        F.when(status.isNull(), ACTION_CLUSTER_UNREACHABLE)
        .when(level == "info", ACTION_NONE)
        .when(level == "warning", ACTION_CLUSTER_YELLOW)
        .otherwise(ACTION_CLUSTER_CRITICAL)
    )
    return states.select(
        F.col("ts").alias("timestamp"), "host", level.alias("level"),
        F.lit("elasticsearch").alias("check"), message.alias("message"), action.alias("action"),
    )


def health_events(samples: DataFrame, processes: DataFrame, services: DataFrame,
                  clusters: DataFrame) -> DataFrame:
    """Every check result, healthy ones included, as a six-field health event.

    Each check is its own branch of a union, so a bad reading in one check
    never removes events of another.
    """
    return (
        disk_events(samples)
        .unionByName(memory_events(samples, processes))
        .unionByName(service_events(services))
        .unionByName(cluster_events(clusters))
    )


def health_event_daily_counts(events: DataFrame) -> DataFrame:
    """Health events per UTC day, host, check and level."""
    return events.groupBy(F.to_date("timestamp").alias("day"), "host", "check", "level").agg(
        F.count("*").alias("events")
    )


def health_level_changes(samples: DataFrame) -> DataFrame:
    """Readings whose disk or memory level differs from the host's previous reading.

    Both checks are stacked into one (host, check, ts, value) series; equal
    (host, ts) readings collapse to the larger value; ``lag`` runs per host
    and check, so each window partition holds one host's readings.
    """
    stacked = samples.select(
        "host", "ts",
        F.explode(F.array(
            F.struct(F.lit("disk").alias("check"), F.col("disk_pct").alias("value")),
            F.struct(F.lit("memory").alias("check"), F.col("memory_pct").alias("value")),
        )).alias("r"),
    ).select("host", "ts", "r.check", "r.value").filter(F.col("value").isNotNull())
    collapsed = stacked.groupBy("host", "check", "ts").agg(F.max("value").alias("value"))
    level = (
        F.when(F.col("check") == "disk", threshold_level(F.col("value"), DISK_WARN, DISK_CRITICAL))
        .otherwise(threshold_level(F.col("value"), MEMORY_WARN, MEMORY_CRITICAL))
    )
    w = Window.partitionBy("host", "check").orderBy("ts")
    with_prev = collapsed.withColumn("level", level).withColumn("previous_level", F.lag("level").over(w))
    return with_prev.filter(
        F.col("previous_level").isNotNull() & (F.col("previous_level") != F.col("level"))
    ).select("host", "check", "ts", "previous_level", "level", "value")


def disk_fill_forecast(samples: DataFrame, limit: float = DISK_CRITICAL, window: str = "7 days",
                       as_of: str | None = None) -> DataFrame:
    """Days until each host's disk passes ``limit`` percent, from a straight line through its last readings.

    The line is fitted by least squares to the readings of ``window`` up to ``as_of``
    (the newest reading of all by default). A disk above the limit has 0 days left; one
    that grows by less than 0.01 points a day has none. With fewer than two
    readings there is no forecast.
    """
    now = F.lit(as_of).cast("timestamp") if as_of else samples.select(F.max("ts")).scalar()
    value = F.when((F.col("ts") > now - F.expr(f"INTERVAL {window}")) & (F.col("ts") <= now) & ~F.isnan("disk_pct")
                   & (F.abs("disk_pct") != float("inf")), F.col("disk_pct"))
    single = samples.groupBy("host", "ts").agg(F.max(value).alias("disk_pct"))
    day = (F.unix_micros("ts") - F.unix_micros(now)) / F.lit(86400e6)
    line = single.groupBy("host").agg(
        F.count("disk_pct").alias("readings"), F.regr_slope("disk_pct", day).alias("slope"),
        F.regr_intercept("disk_pct", day).alias("level"))
    fitted = F.col("readings") > 1
    growth, current = F.when(fitted, F.col("slope")), F.when(fitted, F.col("level"))
    left = F.when(current > limit, 0.0).when(growth >= 0.01, (limit - current) / growth)
    return line.select("host", "readings", growth.alias("growth_per_day"), current.alias("current_pct"), left.alias("days_left"))


def service_restart_outcomes(states: DataFrame) -> DataFrame:
    """Per service: readings found down, and how the recorded restarts went."""
    down = states.filter(F.col("active") == F.lit(False))
    agg = down.groupBy("service").agg(
        F.count("*").alias("down_readings"),
        F.count_if(F.col("restart_ok") == F.lit(True)).cast("long").alias("restarted_ok"),
        F.count_if(F.col("restart_ok") == F.lit(False)).cast("long").alias("restart_failed"),
        F.count_if(F.col("restart_ok").isNull()).cast("long").alias("no_outcome"),
    )
    services = states.select("service").distinct()
    joined = services.join(agg, "service", "left")
    ok, bad = F.coalesce("restarted_ok", F.lit(0)), F.coalesce("restart_failed", F.lit(0))
    return joined.select(
        "service",
        F.coalesce("down_readings", F.lit(0)).cast("long").alias("down_readings"),
        ok.cast("long").alias("restarted_ok"),
        bad.cast("long").alias("restart_failed"),
        F.coalesce("no_outcome", F.lit(0)).cast("long").alias("no_outcome"),
        F.when(ok + bad > 0, ok * 100.0 / (ok + bad)).alias("success_pct"),
    )


def stale_hosts(samples: DataFrame, as_of: str | None = None, max_silence: str = "10 minutes") -> DataFrame:
    """Hosts whose newest reading is older than ``as_of - max_silence``.

    By default ``as_of`` is the newest reading of the whole fleet, computed as
    a scalar subquery.
    """
    ref = samples.select(F.max("ts")).scalar() if as_of is None else F.to_timestamp(F.lit(as_of))
    last = samples.groupBy("host").agg(F.max("ts").alias("last_seen"))
    return last.filter(F.col("last_seen") < ref - F.expr(f"INTERVAL {max_silence}")).select(
        "host", "last_seen",
        ((F.unix_micros(ref) - F.unix_micros("last_seen")) / F.lit(60e6)).alias("silent_minutes"),
    )


def _check_rows(df: DataFrame, check: str, verdict: Column, value: Column) -> DataFrame:
    return df.select(
        "host", F.lit(check).alias("check"), verdict.alias("verdict"), value.cast("double").alias("value")
    )


def shift_report(samples: DataFrame, services: DataFrame, containers: DataFrame, clusters: DataFrame,
                 slo_row: DataFrame, documents_total: Column) -> DataFrame:
    """Start-of-shift PASS/WARN/FAIL per host and check, plus fleet SLO and document total.

    ``slo_row`` is the one-row result of ``availability_slo`` and
    ``documents_total`` a scalar column with the document count.
    """
    from vigil.functions.levels import verdict_level

    latest = latest_host_state(samples)
    hosts = latest.select("host")
    disk = _check_rows(latest.filter(F.col("disk_pct").isNotNull()), "disk",
                       verdict_level(F.col("disk_pct"), DISK_WARN, DISK_CRITICAL), F.col("disk_pct"))
    mem_whole = F.bround(F.col("memory_pct"), 0)
    memory = _check_rows(latest.filter(F.col("memory_pct").isNotNull()), "memory",
                         verdict_level(mem_whole, MEMORY_WARN, MEMORY_CRITICAL), mem_whole)
    load = _check_rows(latest, "load", F.lit("PASS"), F.col("load1"))
    # Start from the hosts that send readings: one whose services never report is not healthy.
    expected = hosts.select("host", F.explode(F.array(*[F.lit(s) for s in REQUIRED_SERVICES])).alias("service"))
    svc = expected.join(service_health(services), ["host", "service"], "left").select(
        "host", F.concat(F.lit("service:"), "service").alias("check"),
        F.when(F.col("level") == "info", "PASS").otherwise("FAIL").alias("verdict"),
        F.lit(None).cast("double").alias("value"),
    )
    ctr = container_health(containers).select(
        "host", F.concat(F.lit("container:"), "container").alias("check"), "verdict",
        F.lit(None).cast("double").alias("value"),
    )
    status = F.col("status")
    worse = F.when(status == "green", 0).when(status == "yellow", 1).otherwise(2)
    cl = latest_state(clusters.withColumn("badness", worse), ["host"], ["ts", "badness"], ["status"])
    cluster = cl.select(
        "host", F.lit("cluster").alias("check"),
        F.when(status == "green", "PASS").when(status == "yellow", "WARN").otherwise("FAIL").alias("verdict"),
        F.lit(None).cast("double").alias("value"),
    )
    fleet_slo = slo_row.select(
        F.lit(None).cast("string").alias("host"), F.lit("slo").alias("check"), "verdict",
        F.col("availability_pct").alias("value"),
    )
    docs = slo_row.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("host"), F.lit("documents").alias("check"),
        F.lit("PASS").alias("verdict"), documents_total.cast("double").alias("value"),
    )
    out = disk
    for part in (memory, load, svc, ctr, cluster, fleet_slo, docs):
        out = out.unionByName(part)
    return out


def restart_flapping(probes: DataFrame, n: int = 3) -> DataFrame:
    """Containers whose running state changed more than ``n`` times within some hour, and when.

    Readings of one moment count as one, which is not running if any of them is not.
    """
    states = probes.filter("running is not null").groupBy("host", "container", "ts").agg(F.min("running").alias("running"))
    series = Window.partitionBy("host", "container").orderBy("ts")
    flips = states.withColumn("before", F.lag("running").over(series)).filter("running != before")
    hour = Window.partitionBy("host", "container").orderBy(F.unix_micros("ts")).rangeBetween(1 - 3_600_000_000, 0)
    return flips.withColumn("flips", F.count("*").over(hour)).filter(F.col("flips") > n).groupBy("host", "container").agg(
        F.max("flips").alias("max_flips"), F.min("ts").alias("flapping_from"), F.max("ts").alias("flapping_until"))


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above.

DISK_FILL_FORECAST_SQL = """
WITH n AS (SELECT max(ts) AS now FROM host_samples),
r AS (SELECT host, ts, max(disk_pct) AS pct FROM host_samples, n
      WHERE ts > now - INTERVAL 7 DAY AND isfinite(disk_pct) GROUP BY host, ts),
l AS (SELECT host, count(*) AS readings, regr_slope(pct, (epoch_us(ts) - epoch_us(now)) / 86400e6) AS growth,
             regr_intercept(pct, (epoch_us(ts) - epoch_us(now)) / 86400e6) AS pct FROM r, n GROUP BY host)
SELECT h.host, COALESCE(l.readings, 0) AS readings, CASE WHEN readings > 1 THEN growth END AS growth_per_day,
       CASE WHEN readings > 1 THEN pct END AS current_pct,
       CASE WHEN readings < 2 OR readings IS NULL THEN NULL WHEN pct > 85 THEN 0.0
            WHEN growth >= 0.01 THEN (85 - pct) / growth END AS days_left
FROM (SELECT DISTINCT host FROM host_samples) h LEFT JOIN l USING (host)
"""

DISK_HEALTH_SQL = """
SELECT host, timezone('UTC', ts) AS ts, disk_pct,
       CASE WHEN disk_pct > 85 THEN 'critical' WHEN disk_pct > 70 THEN 'warning' ELSE 'info' END AS level
FROM host_samples WHERE disk_pct IS NOT NULL
"""

MEMORY_HEALTH_SQL = """
SELECT host, timezone('UTC', ts) AS ts, memory_pct,
       CASE WHEN memory_pct > 90 THEN 'critical' WHEN memory_pct > 75 THEN 'warning' ELSE 'info' END AS level
FROM host_samples WHERE memory_pct IS NOT NULL
"""

CLUSTER_HEALTH_SQL = """
SELECT host, timezone('UTC', ts) AS ts, status,
       CASE WHEN status = 'green' THEN 'info' WHEN status = 'yellow' THEN 'warning' ELSE 'critical' END AS level
FROM cluster_states
"""

LATEST_HOST_STATE_SQL = """
SELECT host, timezone('UTC', ts) AS ts, disk_pct, memory_pct, load1 FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts DESC, memory_pct DESC NULLS LAST,
                               disk_pct DESC NULLS LAST, load1 DESC NULLS LAST) AS r
  FROM host_samples
) WHERE r = 1
"""

FLEET_HEALTH_SUMMARY_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts DESC, memory_pct DESC NULLS LAST,
                                 disk_pct DESC NULLS LAST, load1 DESC NULLS LAST) AS r
    FROM host_samples
  ) WHERE r = 1
), levels AS (
  SELECT 'disk' AS "check", CASE WHEN disk_pct IS NULL THEN 'unknown' WHEN disk_pct > 85 THEN 'critical'
         WHEN disk_pct > 70 THEN 'warning' ELSE 'info' END AS level FROM latest
  UNION ALL
  SELECT 'memory', CASE WHEN memory_pct IS NULL THEN 'unknown' WHEN memory_pct > 90 THEN 'critical'
         WHEN memory_pct > 75 THEN 'warning' ELSE 'info' END FROM latest
)
SELECT "check", level, CAST(count(*) AS BIGINT) AS hosts FROM levels GROUP BY 1, 2
"""

SERVICE_RESTART_OUTCOMES_SQL = """
SELECT service, down_readings, restarted_ok, restart_failed, no_outcome,
       CASE WHEN restarted_ok + restart_failed > 0
            THEN CAST(restarted_ok AS DOUBLE) * 100 / CAST(restarted_ok + restart_failed AS DOUBLE) END AS success_pct
FROM (SELECT service,
             CAST(count(*) FILTER (WHERE active = false) AS BIGINT) AS down_readings,
             CAST(count(*) FILTER (WHERE active = false AND restart_ok = true) AS BIGINT) AS restarted_ok,
             CAST(count(*) FILTER (WHERE active = false AND restart_ok = false) AS BIGINT) AS restart_failed,
             CAST(count(*) FILTER (WHERE active = false AND restart_ok IS NULL) AS BIGINT) AS no_outcome
      FROM service_states GROUP BY service)
"""

STALE_HOSTS_SQL = """
SELECT host, timezone('UTC', last_seen) AS last_seen,
       CAST(epoch_us(as_of) - epoch_us(last_seen) AS DOUBLE) / 60e6 AS silent_minutes
FROM (SELECT host, max(ts) AS last_seen FROM host_samples GROUP BY host),
     (SELECT max(ts) AS as_of FROM host_samples)
WHERE last_seen < as_of - INTERVAL 10 MINUTE
"""

SERVICE_HEALTH_SQL = """
WITH hosts AS (SELECT DISTINCT host FROM service_states),
wanted AS (SELECT host, service FROM hosts, (VALUES ('docker'), ('filebeat'), ('apache2')) s(service)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY host, service
                                 ORDER BY ts DESC, COALESCE(active, false) ASC, restart_ok IS NULL DESC,
                                          restart_ok DESC NULLS LAST) AS r
    FROM service_states WHERE service IN ('docker', 'filebeat', 'apache2')
  ) WHERE r = 1
)
SELECT w.host, w.service, timezone('UTC', l.ts) AS ts, l.active, l.restart_ok,
       CASE WHEN l.active = true THEN 'info' ELSE 'critical' END AS level
FROM wanted w LEFT JOIN latest l ON w.host = l.host AND w.service = l.service
"""

HEALTH_EVENT_DAILY_COUNTS_SQL = """
WITH e AS (
  SELECT ts, host, 'disk' AS "check",
         CASE WHEN disk_pct > 85 THEN 'critical' WHEN disk_pct > 70 THEN 'warning' ELSE 'info' END AS level
  FROM host_samples WHERE disk_pct IS NOT NULL
  UNION ALL
  SELECT ts, host, 'memory',
         CASE WHEN memory_pct > 90 THEN 'critical' WHEN memory_pct > 75 THEN 'warning' ELSE 'info' END
  FROM host_samples WHERE memory_pct IS NOT NULL
  UNION ALL
  SELECT ts, host, 'service', CASE WHEN active THEN 'info' ELSE 'critical' END
  FROM service_states WHERE service IN ('docker', 'filebeat', 'apache2') AND active IS NOT NULL
  UNION ALL
  SELECT ts, host, 'elasticsearch',
         CASE WHEN status = 'green' THEN 'info' WHEN status = 'yellow' THEN 'warning' ELSE 'critical' END
  FROM cluster_states
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, host, "check", level, CAST(count(*) AS BIGINT) AS events
FROM e GROUP BY 1, 2, 3, 4
"""

CONTAINER_HEALTH_SQL = """
WITH hosts AS (SELECT DISTINCT host FROM container_states),
wanted AS (SELECT host, container FROM hosts, (VALUES ('elasticsearch'), ('kibana'), ('logstash')) c(container)),
judged AS (
  SELECT *, CASE WHEN COALESCE((has_healthcheck = true AND health = 'healthy')
                               OR (has_healthcheck = false AND running = true), false)
                 THEN 'PASS' ELSE 'FAIL' END AS verdict
  FROM container_states WHERE container IN ('elasticsearch', 'kibana', 'logstash')
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY host, container
                                 ORDER BY ts DESC, verdict = 'FAIL' DESC, has_healthcheck DESC NULLS LAST,
                                          health DESC NULLS LAST, running DESC NULLS LAST) AS r
    FROM judged
  ) WHERE r = 1
)
SELECT w.host, w.container, timezone('UTC', l.ts) AS ts, l.has_healthcheck, l.health, l.running,
       COALESCE(l.verdict, 'FAIL') AS verdict
FROM wanted w LEFT JOIN latest l ON w.host = l.host AND w.container = l.container
"""

"""Structuring, tagging and profiling of shipped log lines.

A shipped line carries ``host, source, offset, log_type, message, ingest_ts``.
Structuring is a single narrow projection: no shuffle, one pass per line, and
the regular expression of a type is only evaluated on lines of that type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.patterns import (
    APACHE_ERROR_FIELDS,
    APACHE_ERROR_PATTERN,
    CRITICAL_SEVERITIES,
    MONTHS,
    SYSLOG_ERROR_WORDS,
    SYSLOG_FIELDS,
    SYSLOG_PATTERN,
    TAG_APACHE_CRITICAL,
    TAG_PARSE_FAILED,
    TAG_SYSLOG_ERROR,
)
from vigil.functions.text import utf8_length

RAW_COLUMNS = ("host", "source", "offset", "log_type", "message", "ingest_ts")

STRUCTURED_COLUMNS = RAW_COLUMNS + (
    "day", "month", "monthday", "time", "year", "module", "severity",
    "syslog_timestamp", "hostname", "program", "pid", "tid",
    "error_message", "syslog_message", "tags",
)

_BIGINT_FIELDS = ("pid", "tid")


def _tags(*values: str) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _no_tags() -> Column:
    return F.array().cast("array<string>")


def _quote(word: str) -> str:
    """Quote a literal for use inside a Java regular expression."""
    return r"\Q" + word + r"\E"


def _extract(message: Column, pattern: str, names: Sequence[str], matched: Column) -> dict[str, Column]:
    fields = {}
    for i, name in enumerate(names, start=1):
        text = F.regexp_extract(message, pattern, i)
        if name in _BIGINT_FIELDS:
            # An optional group that did not take part comes back as ''.
            value = F.nullif(text, F.lit("")).try_cast("bigint")
        else:
            value = text
        fields[name] = F.when(matched, value)
    return fields


def apache_fields(message: Column, severities: Sequence[str] = CRITICAL_SEVERITIES) -> dict[str, Column]:
    """Columns parsed from an Apache error line, plus its ``tags``."""
    matched = message.rlike(APACHE_ERROR_PATTERN)
    fields = _extract(message, APACHE_ERROR_PATTERN, APACHE_ERROR_FIELDS, matched)
    fields["tags"] = (
        F.when(~matched, _tags(TAG_PARSE_FAILED))
        .when(fields["severity"].isin(*severities), _tags(TAG_APACHE_CRITICAL))
        .otherwise(_no_tags())
    )
    return fields


def syslog_fields(message: Column, error_words: Sequence[str] = SYSLOG_ERROR_WORDS) -> dict[str, Column]:
    """Columns parsed from an ISO-8601 syslog line, plus its ``tags``."""
    matched = message.rlike(SYSLOG_PATTERN)
    fields = _extract(message, SYSLOG_PATTERN, SYSLOG_FIELDS, matched)
    is_error = fields["syslog_message"].rlike("|".join(_quote(w) for w in error_words))
    fields["tags"] = (
        F.when(~matched, _tags(TAG_PARSE_FAILED))
        .when(is_error, _tags(TAG_SYSLOG_ERROR))
        .otherwise(_no_tags())
    )
    return fields


def apache_error_table(lines: DataFrame, severities: Sequence[str] = CRITICAL_SEVERITIES) -> DataFrame:
    """Apache error lines → ten typed fields and tags; unmatched lines kept and tagged.

    Input rows are those whose ``log_type`` is exactly 'apache_error'.
    ``pid`` and ``tid`` become bigint (null when out of range).
    """
    rows = lines.filter(F.col("log_type") == "apache_error")
    fields = apache_fields(F.col("message"), severities)
    return rows.select(
        *RAW_COLUMNS,
        *[fields[n].alias(n) for n in APACHE_ERROR_FIELDS],
        fields["tags"].alias("tags"),
    )


def syslog_table(lines: DataFrame, error_words: Sequence[str] = SYSLOG_ERROR_WORDS) -> DataFrame:
    """ISO-8601 syslog lines → timestamp, host, program, optional pid, message, tags."""
    rows = lines.filter(F.col("log_type") == "syslog")
    fields = syslog_fields(F.col("message"), error_words)
    return rows.select(
        *RAW_COLUMNS,
        *[fields[n].alias(n) for n in SYSLOG_FIELDS],
        fields["tags"].alias("tags"),
    )


def structure_logs(lines: DataFrame) -> DataFrame:
    """Every shipped line as one typed, tagged record chosen by its ``log_type``.

    'apache_error' and 'syslog' rows (exact, case-sensitive) are parsed; every
    other row passes through with parsed columns null and empty tags. One
    projection, so the whole job is a single narrow stage.
    """
    log_type = F.col("log_type")
    is_apache = log_type == "apache_error"
    is_syslog = log_type == "syslog"
    apache = apache_fields(F.col("message"))
    syslog = syslog_fields(F.col("message"))
    cols = [F.col(c) for c in RAW_COLUMNS]
    for name in ("day", "month", "monthday", "time", "year", "module", "severity"):
        cols.append(F.when(is_apache, apache[name]).alias(name))
    for name in ("syslog_timestamp", "hostname", "program"):
        cols.append(F.when(is_syslog, syslog[name]).alias(name))
    cols.append(F.when(is_apache, apache["pid"]).when(is_syslog, syslog["pid"]).alias("pid"))
    cols.append(F.when(is_apache, apache["tid"]).alias("tid"))
    cols.append(F.when(is_apache, apache["error_message"]).alias("error_message"))
    cols.append(F.when(is_syslog, syslog["syslog_message"]).alias("syslog_message"))
    cols.append(
        F.when(is_apache, apache["tags"]).when(is_syslog, syslog["tags"]).otherwise(_no_tags()).alias("tags")
    )
    return lines.select(*cols)


def tag_apache_critical(lines: DataFrame) -> DataFrame:
    """Apache error lines tagged critical (severity exactly 'error' or 'crit')."""
    table = apache_error_table(lines)
    return table.filter(F.array_contains("tags", TAG_APACHE_CRITICAL)).select(
        "host", "ingest_ts", "module", "severity", "pid", "tid", "error_message"
    )


def tag_syslog_errors(lines: DataFrame) -> DataFrame:
    """Parsed syslog lines tagged as errors."""
    table = syslog_table(lines)
    return table.filter(F.array_contains("tags", TAG_SYSLOG_ERROR)).select(
        "host", "ingest_ts", "syslog_timestamp", "hostname", "program", "pid", "syslog_message"
    )


def parse_failures(lines: DataFrame) -> DataFrame:
    """Syslog and Apache lines that do not match their type's pattern, tagged."""
    log_type = F.col("log_type")
    msg = F.col("message")
    failed = (
        ((log_type == "apache_error") & ~msg.rlike(APACHE_ERROR_PATTERN))
        | ((log_type == "syslog") & ~msg.rlike(SYSLOG_PATTERN))
    )
    return lines.filter(failed).select(*RAW_COLUMNS, _tags(TAG_PARSE_FAILED).alias("tags"))


def parse_failure_rate(lines: DataFrame) -> DataFrame:
    """Share of syslog and Apache lines per host and type that fail to parse."""
    log_type = F.col("log_type")
    msg = F.col("message")
    failed = F.when(log_type == "apache_error", ~msg.rlike(APACHE_ERROR_PATTERN)).otherwise(
        ~msg.rlike(SYSLOG_PATTERN)
    )
    return (
        lines.filter(log_type.isin("syslog", "apache_error"))
        .groupBy("host", "log_type")
        .agg(F.count("*").alias("lines"), F.count_if(failed).alias("failed"))
        .withColumn("failed_pct", F.col("failed") * 100.0 / F.col("lines"))
    )


def triage_logs(
    lines: DataFrame,
    programs: Sequence[str] = ("systemd", "kernel", "sshd", "dockerd", "filebeat"),
    tags: Sequence[str] = (TAG_SYSLOG_ERROR,),
    since: str = "2026-04-06 00:00:00",
) -> DataFrame:
    """Syslog lines from chosen programs that carry one of ``tags``, ingested since ``since`` (UTC)."""
    since_ts = F.to_timestamp(F.lit(since))
    table = syslog_table(lines.filter(F.col("ingest_ts") >= since_ts))
    wanted = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    return table.filter(
        F.col("program").isin(*programs) & F.arrays_overlap("tags", wanted)
    ).select("host", "ingest_ts", "hostname", "program", "pid", "syslog_message")


def syslog_errors_by_program(lines: DataFrame) -> DataFrame:
    """Daily lines and error-tagged lines per syslog program."""
    table = syslog_table(lines).filter(F.col("program").isNotNull())
    return table.groupBy("program", F.to_date("ingest_ts").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count_if(F.array_contains("tags", TAG_SYSLOG_ERROR)).alias("error_lines"),
    )


def apache_critical_by_module(lines: DataFrame) -> DataFrame:
    """Apache lines and critical-tagged lines per module and severity."""
    table = apache_error_table(lines).filter(F.col("severity").isNotNull())
    return table.groupBy("module", "severity").agg(
        F.count("*").alias("lines"),
        F.count_if(F.array_contains("tags", TAG_APACHE_CRITICAL)).alias("critical_lines"),
    )


def log_volume_by_host_day(lines: DataFrame) -> DataFrame:
    """Lines and UTF-8 bytes shipped per host, log type and ingest day."""
    return lines.groupBy("host", "log_type", F.to_date("ingest_ts").alias("day")).agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum(utf8_length(F.col("message"))), F.lit(0)).cast("long").alias("bytes"),
    )


def dedupe_log_lines(lines: DataFrame) -> DataFrame:
    """Drop shipper re-deliveries, keeping each line's first delivery.

    A file line (offset not null) is identified by host, source, offset and
    message; its earliest ``ingest_ts`` copy is kept. Lines without an offset
    are only duplicates when equal in every column. Both are hash aggregates
    with map-side combine, so a host that sends a large share of the lines
    still spreads over many keys.
    """
    keyed = lines.filter(F.col("offset").isNotNull())
    first = keyed.groupBy("host", "source", "offset", "message").agg(
        F.min(F.struct("ingest_ts", F.col("log_type").isNull().alias("untyped"), "log_type")).alias("first")
    )
    kept_files = first.select(
        "host", "source", "offset", F.col("first.log_type").alias("log_type"),
        "message", F.col("first.ingest_ts").alias("ingest_ts"),
    )
    others = lines.filter(F.col("offset").isNull()).dropDuplicates(list(RAW_COLUMNS))
    return kept_files.unionByName(others.select(*RAW_COLUMNS))


def syslog_event_ts(stamp: Column, source_zone: str = "+03:00") -> Column:
    """UTC instant of an ISO-8601 syslog stamp; no offset means ``source_zone``."""
    has_offset = stamp.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    text = F.when(has_offset, stamp).otherwise(F.concat(stamp, F.lit(source_zone)))
    return text.try_cast("timestamp")


def apache_event_ts(year: Column, month: Column, monthday: Column, time: Column,
                    source_zone: str = "+03:00") -> Column:
    """UTC instant of an Apache stamp written in local time ``source_zone``.

    The weekday is ignored; an unknown month or impossible date gives null.
    """
    month_no = F.element_at(
        F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(f"{i:02d}"))]),
        month,
    )
    clock = F.when(time.rlike(r"^\d:"), F.concat(F.lit("0"), time)).otherwise(time)
    text = F.concat(year, F.lit("-"), month_no, F.lit("-"), F.lpad(monthday, 2, "0"),
                    F.lit("T"), clock, F.lit(source_zone))
    return text.try_cast("timestamp")


def event_time(source_zone: str = "+03:00") -> Column:
    """UTC instant written inside a structured record; null for other log types and unparsed lines."""
    apache_ok = (F.col("log_type") == "apache_error") & F.col("severity").isNotNull()
    syslog_ok = (F.col("log_type") == "syslog") & F.col("program").isNotNull()
    return F.when(syslog_ok, syslog_event_ts(F.col("syslog_timestamp"), source_zone)).when(
        apache_ok, apache_event_ts(F.col("year"), F.col("month"), F.col("monthday"), F.col("time"), source_zone))


def log_event_times(lines: DataFrame, source_zone: str = "+03:00") -> DataFrame:
    """Event time written inside each parsed syslog or Apache line, and shipping delay."""
    s = structure_logs(lines)
    parsed = ((F.col("log_type") == "apache_error") & F.col("severity").isNotNull()) | (
        (F.col("log_type") == "syslog") & F.col("program").isNotNull())
    out = s.filter(parsed).select(
        "host", "source", "offset", "log_type", "ingest_ts", event_time(source_zone).alias("event_ts")
    )
    return out.withColumn(
        "delay_s",
        (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1e6),
    )


def error_lines(lines: DataFrame) -> DataFrame:
    """Structured records tagged as errors: failing syslog lines and critical Apache ones."""
    wanted = _tags(TAG_SYSLOG_ERROR, TAG_APACHE_CRITICAL)
    return structure_logs(lines).filter(F.arrays_overlap("tags", wanted))


def with_pattern(errors: DataFrame, source_zone: str = "+03:00") -> DataFrame:
    """Add ``pattern``, an error line's message with ``#`` for each run of digits, and its ``event_ts``."""
    text = F.when(F.col("log_type") == "syslog", F.col("syslog_message")).otherwise(F.col("error_message"))
    return errors.withColumns({"pattern": F.regexp_replace(F.trim(text), "[0-9]+", "#"), "event_ts": event_time(source_zone)})


def log_error_patterns(lines: DataFrame) -> DataFrame:
    """Error lines across all hosts by what they say, numbers apart.

    A pattern is the message without blanks at its ends and with ``#`` for each
    run of digits, so the same fault on many addresses or ports is one row. It
    shows how often a fault occurs, on how many hosts, and since when.
    """
    by_host = with_pattern(error_lines(lines)).groupBy("log_type", "pattern", "host").agg(
        F.count("*").alias("lines"), F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"))
    return by_host.groupBy("log_type", "pattern").agg(
        F.sum("lines").alias("lines"), F.count("host").alias("hosts"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def document_counts(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Records per index and in total: daily log indices plus the request index.

    ``rollup`` adds the total row (index null) in the same aggregate; on empty
    input it returns no rows at all.
    """
    from vigil.sources.sinks import index_date, index_kind

    log_index = F.concat(index_kind(F.col("log_type")), F.lit("-"), index_date(F.col("ingest_ts")))
    indices = lines.select(log_index.alias("index")).unionByName(
        requests.select(F.lit("nginx-logs").alias("index"))
    )
    return indices.rollup("index").agg(F.count("*").alias("docs"))


def merge_shipped_and_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Bag union of shipped lines and request events with all their fields and an ``origin``."""
    from vigil.sources.text import merge_log_sources

    return merge_log_sources(
        lines.withColumn("origin", F.lit("log_lines")),
        requests.withColumn("origin", F.lit("api_requests")),
    ).select(
        *RAW_COLUMNS, "timestamp", "ip", "method", "endpoint", "status",
        "response_ms", "bytes", "is_error", "ingested_at", "origin",
    )


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above.

LOG_VOLUME_BY_HOST_DAY_SQL = """
SELECT host, log_type, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines,
       CAST(COALESCE(sum(octet_length(encode(message))), 0) AS BIGINT) AS bytes
FROM log_lines GROUP BY 1, 2, 3
"""

DOCUMENT_COUNTS_SQL = """
WITH i AS (
  SELECT COALESCE(log_type, 'unknown') || '-' || strftime(timezone('UTC', ingest_ts), '%Y.%m.%d') AS index
  FROM log_lines
  UNION ALL
  SELECT 'nginx-logs' FROM api_requests
)
SELECT index, CAST(count(*) AS BIGINT) AS docs FROM i GROUP BY ROLLUP (index)
"""

DEDUPE_LOG_LINES_SQL = """
SELECT host, source, "offset", log_type, message, timezone('UTC', ingest_ts) AS ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY host, source, "offset", message
                               ORDER BY ingest_ts, log_type IS NULL, log_type) AS r
  FROM log_lines WHERE "offset" IS NOT NULL
) WHERE r = 1
UNION ALL
SELECT DISTINCT host, source, "offset", log_type, message, timezone('UTC', ingest_ts) FROM log_lines
WHERE "offset" IS NULL
"""

"""Filtering of crawled pages by dated URL lists: what counts is the list as it was when a page was fetched.

Lists change over time: each change adds or removes an entry. Successive
changes of an entry become intervals in which it is listed, and every capture
is joined with the intervals that hold its fetch time. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"


def host_of(url: Column) -> Column:
    """Host of an absolute URL in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def listed_names(url: Column) -> Column:
    """The entries that would match a URL: its host and every parent domain, each alone and with the first folder."""
    host, folder = host_of(url), F.regexp_extract(url, r"://[^/?#]*/([^/?#]+)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    with_folder = F.transform(domains, lambda d: F.concat(d, F.lit("/"), folder))
    return F.when(folder == "", domains).otherwise(F.concat(domains, with_folder))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) in which an entry is listed; a null end means it still is.

    ``changes`` has list_name, action, entry, changed_at and listed (whether the
    change adds or removes it). Of several changes at one time a removal wins.
    Changes with a null entry, time or direction are ignored.
    """
    known = changes.filter("entry is not null and changed_at is not null and listed is not null")
    states = known.groupBy("list_name", "action", F.lower("entry").alias("entry"), "changed_at").agg(
        F.min("listed").alias("listed"))
    order = Window.partitionBy("list_name", "action", "entry").orderBy("changed_at")
    return (
        states.withColumn("valid_to", F.lead("changed_at").over(order)).filter("listed")
        .select("list_name", "action", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture (url, fetched_at, ...) with ``host``, ``matched_lists`` and ``kept``.

    A capture is dropped if a blocking list names its host, a parent domain or
    either with its first folder at the time of the fetch, unless an allowing
    list does so too. Captures with no usable URL or time match nothing and are
    kept. Columns of the three names are replaced.
    """
    intervals = validity_intervals(changes)
    visits = captures.select("url", "fetched_at").filter("url is not null and fetched_at is not null").distinct()
    matches = (
        visits.withColumn("entry", F.explode(listed_names(F.col("url"))))
        .join(intervals, "entry")
        .filter("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("matched_lists"),
             (F.max(F.col("action") == BLOCK) & ~F.max(F.col("action") == ALLOW)).alias("_blocked"))
    )
    plain = captures.drop("matched_lists", "host", "kept")
    return plain.join(matches, ["url", "fetched_at"], "left").select(
        *plain.columns, host_of(F.col("url")).alias("host"),
        F.coalesce("matched_lists", F.array().cast("array<string>")).alias("matched_lists"),
        (~F.coalesce("_blocked", F.lit(False))).alias("kept"))

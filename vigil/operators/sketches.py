"""Bounded-memory frequency sketches.

``heavy_hitter_clients`` finds the addresses that send more than a fraction
``phi`` of all requests with mergeable Misra-Gries summaries: each partition
keeps at most ``ceil(1/eps)`` counters, summaries are merged by key with an
ordinary aggregate, and every reported count underestimates the true count
by at most ``eps * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "ip string, requests long, is_total boolean"


def misra_gries(column: str, capacity: int):
    """A ``mapInPandas`` function emitting one partition's Misra-Gries summary.

    Memory per task is one Arrow batch plus ``capacity`` counters. The last
    row of each summary carries the partition's total row count. The
    function is self-contained so executors need only pandas to run it.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def prune(counts: pd.Series) -> pd.Series:
            # Keep at most ``capacity`` counters: subtract the next-largest count from all.
            if len(counts) <= capacity:
                return counts
            cut = counts.nlargest(capacity + 1).iloc[-1]
            kept = counts - cut
            return kept[kept > 0]

        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[column].dropna().value_counts()
            if len(counts):
                summary = prune(summary.add(counts, fill_value=0).astype("int64"))
        out = pd.DataFrame({"ip": summary.index.astype(object), "requests": summary.values.astype("int64"),
                            "is_total": False})
        total = pd.DataFrame({"ip": [None], "requests": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitter_clients(requests: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Client addresses sending more than ``phi`` of all requests, with approximate counts.

    Guarantees, with N all rows (null ip included): every ip above ``phi * N``
    is reported, none below ``(phi - eps) * N`` is, and each reported count
    lies in ``[true - eps * N, true]``.
    """
    capacity = math.ceil(1 / eps)
    summaries = requests.select("ip").mapInPandas(misra_gries("ip", capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("ip", "is_total").agg(F.sum("requests").alias("requests"))
    n = merged.filter("is_total").select(F.sum("requests")).scalar()
    return merged.filter(~F.col("is_total") & (F.col("requests") > F.lit(phi - eps) * n)).select(
        "ip", "requests"
    )

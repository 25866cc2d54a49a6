"""How a corpus's filters overlap, counted while its documents stream in.

Each document fails some of a set of filters, written as a bit mask. One of
them, the copy filter, depends on other documents: a text fails it if any
document with a smaller id has the same text. As files may arrive in any order,
a stream keeps the smallest id of every text as state. When a smaller id turns
up, the mask counted earlier for the former first document is taken back and
counted again as a copy. All that leaves the stream are changes of counts per
part, mask and label, so every order of the filters can be worked out from a
table that does not grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import md5
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from vigil.sources.storage import exists

TEXT_ROWS = "digest string, part string, mask int, kind int, first_id long, first_rows long, rows long"
CHANGES = "part string, mask int, kind int, change long"
GOOD, TOXIC = 1, 2  # bits of a row's kind
COPY_BIT = 1 << 4  # after the bits of TextFilters
NO_ID = (1 << 63) - 1
SHARDS_PER_PARTITION = 8
_ROWS_AT_ONCE = 200_000
_CAPITALS = bytes(range(65, 91))
_LATER_BYTES = bytes(range(128, 192))  # all bytes of a UTF-8 character but its first
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each small store takes megabytes of disk
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TextFilters:
    """Limits of the filters that look at one text alone; a text fails a filter beyond its limit.

    Words lie between ASCII white space. In order of their bits: too few words,
    too few distinct ones in percent, too many capitals A-Z in percent of the
    characters, and any of the unwanted characters (ASCII).
    """

    least_words: int = 100
    least_distinct_pct: int = 80
    most_capitals_pct: int = 10
    unwanted: str = "#$%&*|"

    def failed(self, text: bytes) -> int:
        """The bits of the filters that a UTF-8 text fails."""
        words = text.split()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        characters = len(text.translate(None, _LATER_BYTES))
        return ((len(words) < self.least_words)
                | (100 * len(set(words)) < self.least_distinct_pct * len(words)) << 1
                | (100 * capitals > self.most_capitals_pct * characters) << 2
                | (len(text.translate(None, self.unwanted.encode())) < len(text)) << 3)


def measured(documents: DataFrame, filters: TextFilters = TextFilters()) -> DataFrame:
    """The narrow rows the stream works on: id, text digest, part and mask of each document.

    A null text is an empty one, a null ``part`` the empty string.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "part": batch["part"],
                "digest": [md5(t, usedforsecurity=False).hexdigest() for t in batch["text"]],
                "mask": [filters.failed(t) for t in batch["text"]]})

    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
                             F.coalesce("part", F.lit("")).alias("part"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(measure, "doc_id long, part string, digest string, mask int")


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``kind``, which says whether a document is labelled good (quality 1) and toxic (toxic 1).

    Of repeated label rows for one document the largest value of each label counts.
    """
    known = labels.filter("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(
        (F.when(F.max("quality") == 1, GOOD).otherwise(0) + F.when(F.max("toxic") == 1, TOXIC).otherwise(0))
        .cast("int").alias("kind"))
    return rows.join(known, "doc_id", "left").withColumn("kind", F.coalesce("kind", F.lit(0)))


def _fold_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the rows of a task that share text, part and kind, so a common text sends few rows on."""
    keys = ["digest", "part", "mask", "kind"]
    held: list[pd.DataFrame] = []

    def fold() -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        held.clear()
        groups = rows.groupby(keys, sort=False)["doc_id"]
        rows["first_rows"] = (rows["doc_id"] == groups.transform("min")).astype("int64")
        return rows.groupby(keys, sort=False, as_index=False).agg(
            first_id=("doc_id", "min"), first_rows=("first_rows", "sum"), rows=("doc_id", "size"))

    n = 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            n += len(batch)
        if n >= _ROWS_AT_ONCE:
            yield fold()
            n = 0
    if held:
        yield fold()


class SmallestIds(StatefulProcessor):
    """Keeps each text's smallest id and who holds it; hands out changes of the counts."""

    def init(self, handle) -> None:
        self.texts = handle.getMapState(
            "texts", "digest string", "first_id long, parts array<string>, kinds array<int>, rows array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        texts: dict[str, list] = {}
        for batch in rows:
            for row in batch[["digest", "part", "mask", "kind", "first_id", "first_rows", "rows"]].itertuples(
                    index=False, name=None):
                texts.setdefault(row[0], []).append(row[1:])
        changes: Counter = Counter()
        for digest, found in texts.items():
            self._take(digest, found, changes)
        moved = [(part, mask, kind, n) for (part, mask, kind), n in changes.items() if n]
        yield pd.DataFrame(moved, columns=["part", "mask", "kind", "change"])

    def _take(self, digest: str, found: list, changes: Counter) -> None:
        mask = found[0][1]
        first = min(row[3] for row in found)
        holders: Counter = Counter()
        for part, _, kind, first_id, first_rows, n in found:
            changes[part, mask | COPY_BIT, kind] += n  # a copy, unless it proves to be the first
            if first_id == first:
                holders[part, kind] += first_rows
        known = self.texts.getValue((digest,))
        if known is not None and known[0] < first:
            return
        before = Counter({(p, k): n for p, k, n in zip(*known[1:])}) if known is not None else Counter()
        if known is not None and known[0] > first:
            self._move(before, mask | COPY_BIT, mask, changes)
            before.clear()
        self._move(holders, mask, mask | COPY_BIT, changes)
        holders.update(before)
        self.texts.updateValue((digest,), (
            first, [p for p, _ in holders], [k for _, k in holders], list(holders.values())))

    @staticmethod
    def _move(holders: Counter, to: int, out_of: int, changes: Counter) -> None:
        for (part, kind), n in holders.items():
            changes[part, to, kind] += n
            changes[part, out_of, kind] -= n

    def close(self) -> None:
        pass


def stream_filter_counts(rows: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Count the documents of a stream by part, mask and kind, copies included.

    ``rows`` is a stream of (doc_id, digest, part, mask, kind). Rows without an
    id come after all others; rows that repeat an id and a text are the first
    ones together. Every micro-batch overwrites its own folder of changes under
    ``out``, so a restart from ``checkpoint`` neither loses nor repeats any.
    """
    spark = rows.sparkSession
    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folded = rows.select("doc_id", "digest", "part", "mask", "kind").mapInPandas(_fold_copies, TEXT_ROWS).withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    changes = folded.groupBy("shard").transformWithStateInPandas(
        SmallestIds(), CHANGES, "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("part", "mask", "kind").agg(F.sum("change").alias("change")).coalesce(1).write.mode(
            "overwrite").parquet(f"{out}/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:  # the query keeps the settings it was started with
        return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(
            **(trigger or {"availableNow": True})).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def filter_counts(spark: SparkSession, out: str) -> DataFrame:
    """Documents per part, mask and kind, from all changes so far."""
    if not exists(spark, out):
        return spark.createDataFrame([], CHANGES.replace("change", "rows"))
    changes = spark.read.schema(CHANGES + ", batch long").parquet(out)
    return changes.groupBy("part", "mask", "kind").agg(F.sum("change").alias("rows"))


def filter_interactions(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes at each place of every order of the filters, per part.

    ``filters`` are one-letter names in the order of the mask's bits. All
    orders are listed, so this is meant for up to about six filters. ``shapley``
    is the sum of what the step's filter removes over all orders.
    """
    def bits(letters: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.when(letters.contains(f), 1 << i).otherwise(0)
                                           for i, f in enumerate(filters)])

    orders = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(filters)])).alias("filter_order")
    steps = counts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    steps = steps.withColumns({"letter": letter, "own": bits(letter), "earlier": bits(
        F.substring(F.col("filter_order"), F.lit(1), F.col("step") - 1))})
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0)).cast("long").alias(name)

    summed = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~gone & ~fails, "kept"), total(~gone & fails, "removed"), total(gone & fails, "redundant"),
        total(F.col("mask") == F.col("own"), "unique_fails"),
        total(~gone & fails & (F.col("kind").bitwiseAND(GOOD) != 0), "good_lost"),
        total(~gone & fails & (F.col("kind").bitwiseAND(TOXIC) != 0), "toxic_lost"))
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")

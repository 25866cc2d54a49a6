"""Groups of nearly equal documents: MinHash candidates, exact confirmation, connected components.

A document is the set of its distinct word shingles. Equal sets are folded
into one first, so thousands of copies cost as much as one. The rest goes
through these steps:

1. Each set gets a signature of universal-hash minima, cut into bands. Sets
   that agree in a band share a bucket.
2. In small buckets all pairs are candidates. A pair must agree in a second
   band before its full sets are fetched and compared.
3. Large buckets hold clouds of mutually similar documents, with far too many
   pairs to list. Overlapping large buckets are merged into one cloud and dealt into
   blocks. Each block is compared with a few anchors of its cloud, which joins most
   copies of a text. Those left out are then compared with all others, two blocks at
   a time. Only links that join something new leave such a task: fewer than it has members.
4. Confirmed links are joined into components.

With 32 bands of 4 minima a pair of similarity 0.8 is missed with a chance of
about one in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.components import connected_components
from vigil.llm.shared import settle, small_parts
from vigil.llm.word_hashes import FACTOR, distinct, hash_words, key_filter, may_hold, mix

SHINGLE_WORDS, SIMILARITY_PCT = 5, 80
BANDS, ROWS = 32, 4
SMALL_BUCKET, BLOCK, ANCHORS = 16, 256, 32

_SEEDS = np.random.default_rng(2024).integers(1, 2**32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32)
_MULTIPLIERS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The set of word shingles of each text, as a sorted array of 64-bit hashes.

    A text with fewer words than a shingle is one shingle; one without words is
    the empty set.
    """
    hashed, text, _ = hash_words(texts)
    edges = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
    n = max(0, len(hashed) - words + 1)
    rolled = np.full(n, words, np.uint64)
    for i in range(words):
        rolled = mix(rolled * FACTOR + hashed[i:i + n])
    return [distinct(rolled[a:b - words + 1]) if b - a >= words else _short_set(hashed[a:b])
            for a, b in zip(edges[:-1], edges[1:])]


def _short_set(hashed: np.ndarray) -> np.ndarray:
    out = np.full(min(1, len(hashed)), len(hashed), np.uint64)
    for h in hashed:
        out = mix(out * FACTOR + h)
    return out


def signatures(sets: list[np.ndarray]) -> list[bytes]:
    """Minima of 128 universal hashes over each non-empty set, 16 bits of each."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    edges = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), BANDS * ROWS), np.uint16)
    for i, (a, b) in enumerate(zip(_MULTIPLIERS, _SHIFTS)):
        # The low bits of a minimum are as good as random; its high bits are nearly always 0.
        out[:, i] = np.minimum.reduceat(flat * a + b, edges)
    return [row.tobytes() for row in out]


def _describe(documents: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, a digest of the whole set, and its signature."""
    schema = "doc_id long, n_shingles long, set_key binary, signature binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_parts(batches):
            sets = shingle_sets(list(batch["text"]), words)
            full = [i for i, s in enumerate(sets) if len(s)]
            signed = dict(zip(full, signatures([sets[i] for i in full]))) if full else {}
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "signature": [signed.get(i) for i in range(len(sets))],
            })

    return documents.select("doc_id", "text").mapInPandas(run, schema)


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents in ``wanted`` (doc_id), without moving texts between tasks."""
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(wanted, "doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_parts(batches):
            batch = batch[may_hold(shared.value, batch["doc_id"].to_numpy(np.int64))]
            sets = [s.view(np.int64) for s in shingle_sets(list(batch["text"]), words)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "shingles": pd.Series(sets, dtype=object)})

    texts = documents.select("doc_id", "text").filter("doc_id is not null")
    return texts.mapInPandas(run, "doc_id long, shingles array<long>").join(wanted, "doc_id", "left_semi")


def similar_sets(sets: list[np.ndarray], similarity_pct: int) -> np.ndarray:
    """Which pairs of a bounded number of sets have at least the given Jaccard similarity."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    if len(column):
        column = np.cumsum(np.r_[0, np.diff(column) > 0])
        for low in range(0, int(column[-1]) + 1, width):
            a, b = np.searchsorted(column, [low, low + width])
            dense = np.zeros((n, width), np.float32)
            dense[owner[a:b], column[a:b] - low] = 1
            common += dense @ dense.T
    return 100 * common >= similarity_pct * (sizes[:, None] + sizes[None, :] - common)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], similarity_pct: int) -> list[tuple[int, int]]:
    """Links that connect all sets of at least the given similarity, at most one fewer than there are sets."""
    n = len(sets)
    linked = similar_sets(sets, similarity_pct)
    links, left = [], np.ones(n, bool)
    for root in range(n):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            node = queue.pop()
            found = np.flatnonzero(linked[node] & left)
            left[found] = False
            links += [(int(ids[node]), int(ids[i])) for i in found]
            queue += found.tolist()
    return links


def deal_to_anchors(members: DataFrame, sets: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Deal each cloud of more than two blocks into blocks, and add the cloud's anchors to every block.

    ``members`` has ``key`` and cloud. Anchors are the first members, by the columns ``order`` of
    ``sets``, of up to ``ANCHORS`` random parts. A group (cloud, low) holds a block and the anchors.
    """
    sizes = members.groupBy("cloud").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 2")
    dealt = members.join(sizes, "cloud").withColumn("low", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    anchors = (
        dealt.join(sets.select(key, F.struct(*order).alias("place")), key)
        .groupBy("cloud", "blocks", F.pmod(F.xxhash64(F.lit("part"), key), F.lit(ANCHORS)))
        .agg(F.min_by(F.struct(key, "low"), "place").alias("first"))
        .select("cloud", "first.*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .filter("other != low").select(key, "cloud", F.col("other").alias("low"))
    )
    return dealt.select(key, "cloud", "low").union(anchors).join(sets, key)


def deal_blocks(members: DataFrame, sets: DataFrame, key: str) -> DataFrame:
    """Deal the members (``key``, cloud, joined) of each cloud into blocks, and give every two blocks a group.

    Members that are ``joined`` need no comparison with each other, so two blocks of them get no group.
    A group (cloud, low, high) holds the rows of ``sets`` of at most about ``2 * BLOCK`` members.
    """
    sizes = members.groupBy("cloud").agg(
        F.ceil(F.count_if(~F.col("joined")) / BLOCK).cast("int").alias("open"),
        F.ceil(F.count_if("joined") / BLOCK).cast("int").alias("closed")).filter("open > 0")
    place = F.xxhash64(key)
    return (
        members.join(sizes, "cloud").join(sets, key)
        .withColumn("own", F.when(F.col("joined"), F.col("open") + F.pmod(place, F.greatest("closed", F.lit(1))))
                    .otherwise(F.pmod(place, F.col("open"))).cast("int"))
        .withColumn("partners", F.col("open") + F.when(F.col("joined"), 0).otherwise(F.col("closed")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select("cloud", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *sets.columns)
    )


def _links_in_clouds(members: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Links that connect the similar members (doc_id, cloud) of each cloud.

    Members are first compared with a few anchors and their own block. Most copies of one text
    then form one component, and only the others are compared with the whole cloud.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        links = link_sets(group["doc_id"].to_numpy(), list(group["shingles"]), similarity_pct)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    anchored = deal_to_anchors(members, sets, "doc_id", ["doc_id"])
    first = settle(anchored.groupBy("cloud", "low").applyInPandas(run, "a long, b long"), "anchor_links")
    component = connected_components(first).withColumnRenamed("node", "doc_id")
    named = members.join(component, "doc_id", "left")
    largest = (
        named.filter("component is not null").groupBy("cloud", "component").count().filter(F.col("count") > BLOCK)
        .groupBy("cloud").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    )
    known = settle(named.join(largest, "cloud", "left").select(
        "doc_id", "cloud", F.coalesce(F.col("component") == F.col("largest"), F.lit(False)).alias("joined")), "members")
    dealt = deal_blocks(known, sets, "doc_id")
    return first.union(dealt.groupBy("cloud", "low", "high").applyInPandas(run, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS,
                          similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """One row per document (doc_id, text): its set size, group and whether it stays.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``similarity_pct`` percent Jaccard similarity; the document that bears it is
    ``kept``. Texts without words are linked with nothing. A doc_id that occurs
    on several rows counts as one document, and a null doc_id is in no group.
    """
    described = settle(_describe(documents, words), "shingled")
    sets = settle(
        described.filter("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct_sets")

    one_band = 2 * ROWS
    bands = sets.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * one_band + 1, F.lit(one_band))))).alias("band"))
    size = F.count("*").over(_by_band())
    buckets = settle(
        bands.select("band", "doc_id", size.alias("members"), F.min("doc_id").over(_by_band()).alias("first"))
        .filter("members > 1"), "buckets")

    small = buckets.filter(F.col("members") <= SMALL_BUCKET).select("band", "doc_id")
    pairs = (
        small.withColumnRenamed("doc_id", "a").join(small.withColumnRenamed("doc_id", "b"), "band")
        .filter("a < b").groupBy("a", "b").count().filter("count > 1").select("a", "b")
    )
    pairs = settle(pairs, "pairs")
    large = buckets.filter(F.col("members") > SMALL_BUCKET)
    clouds = settle(
        connected_components(large.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
        .select(F.col("node").alias("doc_id"), F.col("component").alias("cloud")), "clouds")

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(clouds.select("doc_id"))
    full = settle(_full_sets(documents, wanted.distinct(), words), "full_sets")
    common = F.size(F.array_intersect("left", "right"))
    confirmed = (
        pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .filter(100 * common >= similarity_pct * (F.size("left") + F.size("right") - common))
        .select("a", "b")
    )
    if not clouds.isEmpty():  # without clouds these joins would only cost memory for their plans and broadcasts
        confirmed = confirmed.union(_links_in_clouds(clouds, full, similarity_pct))
    groups = connected_components(confirmed)

    component = sets.select("set_key", F.col("doc_id").alias("first")).join(
        groups.withColumnRenamed("node", "first"), "first", "left"
    ).select("set_key", F.coalesce("component", "first").alias("component"))
    return (
        described.join(component, "set_key", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _by_band():
    return Window.partitionBy("band")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of an earlier doc_id, with their own columns."""
    dropped = near_duplicate_groups(documents).filter("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)

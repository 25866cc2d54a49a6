"""Removal of repeated and nearly repeated lines across documents, by an exact set-similarity join.

A line is the set of its five-word shingles, its tokens; a shorter line is one
token of all its words, so only an equal line matches it. Equal sets are folded
into one first. The others are joined on their prefixes: with tokens ordered
from rare to frequent, two sets of the given similarity must share one of their
first few tokens, so only those are compared. Lengths and the places of the
shared token rule out more pairs, and the rest is verified on full sets.

A token shared by many lines, as in thousands of slightly changed copies, would
give too many pairs to list. Such lines are compared in blocks inside tasks,
and only the lines that have an earlier match come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.near_duplicates import SMALL_BUCKET, deal_blocks, deal_to_anchors, similar_sets
from vigil.llm.shared import fresh_name, settle, small_parts
from vigil.llm.word_hashes import FACTOR, distinct, hash_words, key_filter, may_hold, mix

TOKEN_WORDS, SIMILARITY_PCT = 5, 80
# Tokens are counted in a table of fixed size, cut into slices. Tokens that share a counter share a rank.
COUNTERS, SLICE = 1 << 22, 1 << 16
# Keys of lines that a task remembers, one per place.
SEEN = 1 << 16

_TOKEN_BITS = 44
_TOKEN = np.uint64((1 << _TOKEN_BITS) - 1)


class LineSets:
    """The token sets of all lines in a batch of texts, as flat arrays in order of line.

    ``text`` and ``line`` say where each set's line stands, ``owner`` and ``token``
    list the sets' tokens, ``size`` their number and ``key`` a hash of the whole set.
    Lines of one to four words are apart, with ``short_text``, ``short_line`` and ``short_key``.
    """

    def __init__(self, texts: list[str | None]):
        hashed, text, line = hash_words(texts)
        first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (line[1:] != line[:-1])]) if len(text) else text
        counts = np.diff(np.r_[first, len(text)])
        long = counts >= TOKEN_WORDS
        self.text, self.line = text[first][long], line[first][long]
        self.short_text, self.short_line = text[first][~long], line[first][~long]
        self.short_key = _short_keys(hashed, first[~long], counts[~long])
        number = np.repeat(np.where(long, np.cumsum(long) - 1, -1), counts)
        n = max(0, len(hashed) - TOKEN_WORDS + 1)
        token = np.zeros(n, np.uint64)
        for i in range(TOKEN_WORDS):
            token = mix(token * FACTOR + hashed[i:i + n])
        whole = (number[:n] == number[len(number) - n:]) & (number[:n] >= 0)
        # One sort puts the tokens of each line together and in order, so that repeated ones can go.
        both = distinct(number[:n][whole].astype(np.uint64) << np.uint64(_TOKEN_BITS) | token[whole] & _TOKEN)
        self.owner, self.token = (both >> np.uint64(_TOKEN_BITS)).astype(np.int64), both & _TOKEN
        self.size = np.bincount(self.owner, minlength=len(self.line))
        self.start = np.cumsum(self.size) - self.size
        self.key = (np.add.reduceat(mix(self.token + np.uint64(1)), self.start) if len(self.start)
                    else np.zeros(0, np.uint64)).view(np.int64)


def _short_keys(hashed: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of all words of each short line, given where it begins and how many words it has."""
    key = counts.astype(np.uint64)
    for i in range(TOKEN_WORDS - 1):
        more = counts > i
        key[more] = mix(key[more] * FACTOR + hashed[first[more] + i])
    return key.view(np.int64)


def _lines(documents: DataFrame) -> DataFrame:
    """A row per line with its set's key; and, with a null line, each task's token counts (up to 255), by slice."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.uint8)
        for batch in small_parts(batches):
            sets = LineSets(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[np.r_[sets.text, sets.short_text]],
                                "line": np.r_[sets.line, sets.short_line], "key": np.r_[sets.key, sets.short_key],
                                "counts": None})
            counter, times = np.unique(_counter(sets.token), return_counts=True)
            counts[counter] = np.minimum(counts[counter] + times, 255)
        used = np.flatnonzero(counts.reshape(-1, SLICE).any(axis=1))
        yield pd.DataFrame({"doc_id": None, "line": None, "key": used,
                            "counts": [counts[i * SLICE:(i + 1) * SLICE].tobytes() for i in used]})

    known = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return known.mapInPandas(run, "doc_id long, line int, key long, counts binary")


def _counter(token: np.ndarray) -> np.ndarray:
    return (token & np.uint64(COUNTERS - 1)).astype(np.uint32)


def _token_ranks(counts: DataFrame) -> np.ndarray:
    """For each counter how frequent its tokens are in all documents, on a logarithmic scale, from (key, counts)."""

    def add(batches: Iterator[pd.DataFrame], kind: type) -> dict[int, np.ndarray]:
        total = {}
        for batch in batches:
            for key, part in zip(batch["key"], batch["counts"]):
                total[key] = total.get(key, np.uint64(0)) + np.frombuffer(part, kind).astype(np.uint64)
        return total

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = add(batches, np.uint8)
        yield pd.DataFrame({"key": list(total), "counts": [t.tobytes() for t in total.values()]})

    def logarithms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = add(batches, np.uint64)
        yield pd.DataFrame({"key": list(total), "ranks": [
            (4 * np.log2(t + 1.0)).astype(np.uint8).tobytes() for t in total.values()]})

    # The first sum shrinks what is shuffled: each task reads the counts of many earlier ones. Only ranks, one byte
    # for each counter, leave the tasks: the sums take eight times as much, all at once if one task has every slice.
    rows = (counts.mapInPandas(sums, "key long, counts binary").repartition("key")
            .mapInPandas(logarithms, "key long, ranks binary"))
    ranks = np.zeros(COUNTERS, np.uint8)
    for key, part in rows.collect():
        ranks[key * SLICE:(key + 1) * SLICE] = np.frombuffer(part, np.uint8)
    return ranks


def _prefixes(documents: DataFrame, ranks: np.ndarray, similarity_pct: int) -> DataFrame:
    """The prefix of every line's set: its rarest tokens, as many as a similar set cannot all lack.

    Each task leaves out most copies of lines it has seen, so a line that many documents share stays small.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(SEEN, np.int64)
        seen[0] = 1  # belongs to another place, so it stands for no key
        for batch in small_parts(batches):
            sets = LineSets(list(batch["text"]))
            slot = sets.key & (SEEN - 1)
            new = np.zeros(len(sets.key), bool)
            new[np.unique(sets.key, return_index=True)[1]] = True
            new &= seen[slot] != sets.key
            seen[slot] = sets.key
            # Tokens are already in order within a line, so a stable sort leaves ties in that order.
            rank = shared.value[_counter(sets.token)].astype(np.int64)
            order = np.argsort(sets.owner << 8 | rank, kind="stable")
            place = np.arange(len(order)) - sets.start[sets.owner]
            size = sets.size[sets.owner]
            first = (place <= size - -(-similarity_pct * size // 100)) & new[sets.owner]
            yield pd.DataFrame({"token": sets.token[order][first].view(np.int64), "key": sets.key[sets.owner[first]],
                                "size": size[first], "place": place[first]})

    known = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return known.mapInPandas(run, "token long, key long, size int, place int")


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Token sets of the wanted lines (key, doc_id, line), without moving texts between tasks."""
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(wanted, "key"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_parts(batches):
            sets = LineSets(list(batch["text"]))
            keep = np.flatnonzero(may_hold(shared.value, sets.key))
            tokens = sets.token.view(np.int64)
            yield pd.DataFrame({
                "key": sets.key[keep], "doc_id": batch["doc_id"].to_numpy()[sets.text[keep]], "line": sets.line[keep],
                "tokens": pd.Series([tokens[sets.start[i]:sets.start[i] + sets.size[i]] for i in keep], dtype=object)})

    known = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    found = known.mapInPandas(run, "key long, doc_id long, line int, tokens array<long>")
    return found.join(wanted, ["key", "doc_id", "line"], "left_semi")


def repeated_lines(documents: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """The lines (doc_id, line) that match an earlier line, in order of doc_id and line number from 0.

    Lines without words are never listed, nor are those of a null text or doc_id.
    """
    found = settle(_lines(documents), "lines")
    ranks = _token_ranks(found.filter("line is null").select("key", "counts"))
    lines = found.filter("line is not null").select("key", "doc_id", "line")
    firsts = settle(lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
                    .select("key", "first.doc_id", "first.line"), "first_lines")

    by_token = Window.partitionBy("token")
    shared = (
        _prefixes(documents, ranks, similarity_pct)
        .withColumns({"first": F.min("key").over(by_token), "last": F.max("key").over(by_token)})
        .filter("first < last").drop("last").dropDuplicates(["token", "key"])
    )
    postings = settle(shared.withColumn("members", F.count("*").over(by_token)), "postings")

    small = postings.filter(F.col("members") <= SMALL_BUCKET).select("token", "key", "size", "place")
    a, b = small.alias("a"), small.alias("b")
    least_common = F.col("similarity") / (100 + F.col("similarity")) * (F.col("a.size") + F.col("b.size"))
    reachable = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) - 1
    pairs = settle(
        a.join(b, "token").withColumn("similarity", F.lit(similarity_pct)).filter(F.col("a.key") < F.col("b.key"))
        .filter(F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * similarity_pct)
        .filter(reachable >= least_common - 1e-6)
        .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct(), "line_pairs")
    large = postings.filter(F.col("members") > SMALL_BUCKET).select(F.col("key").alias("a"), F.col("first").alias("b"))
    clouds = settle(connected_components(large).select(F.col("node").alias("key"), F.col("component").alias("cloud")),
                    "line_clouds")

    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(clouds.select("key")).distinct()
    sets = settle(_full_sets(documents, firsts.join(wanted, "key", "left_semi")), "line_sets")
    left = sets.select(F.col("key").alias("a"), F.struct("doc_id", "line").alias("at_a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.struct("doc_id", "line").alias("at_b"), F.col("tokens").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    later = (
        pairs.join(left, "a").join(right, "b")
        .filter(100 * common >= similarity_pct * (F.size("left") + F.size("right") - common))
        .select(F.when(F.col("at_a") > F.col("at_b"), F.col("a")).otherwise(F.col("b")).alias("key"))
    )
    if not clouds.isEmpty():  # without clouds these joins would only cost memory for their plans and broadcasts
        later = later.union(_later_in_clouds(clouds, sets, similarity_pct))
    return (
        lines.join(firsts.select("key", F.struct("doc_id", "line").alias("first")), "key")
        .join(later.distinct().withColumn("matched", F.lit(True)), "key", "left")
        .filter(F.col("matched") | (F.struct("doc_id", "line") > F.col("first")))
        .select("doc_id", "line")
    )


def _later_in_clouds(clouds: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Keys of the lines in each cloud that match an earlier line of it."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "line"], ignore_index=True)
        matched = np.tril(similar_sets(list(group["tokens"]), similarity_pct), -1).any(axis=1)
        return group.loc[matched, ["key"]]

    anchored = deal_to_anchors(clouds, sets, "key", ["doc_id", "line"])
    first = settle(anchored.groupBy("cloud", "low").applyInPandas(run, "key long").distinct(), "anchored_lines")
    # A line known to go still has to be compared with later ones, but only with those not known to go.
    members = clouds.join(first.withColumn("joined", F.lit(True)), "key", "left").fillna(False, "joined")
    dealt = deal_blocks(members, sets, "key")
    return first.union(dealt.groupBy("cloud", "low", "high").applyInPandas(run, "key long"))


def remove_repeated_lines(documents: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """The documents with their own columns, ``text`` without the lines that match an earlier one.

    Adds ``n_lines`` and ``n_removed``, in place of columns of these names. Null texts stay null. A text can become empty.
    """
    number, lost = fresh_name(documents, "_doc_id"), fresh_name(documents, "_dropped")
    dropped = repeated_lines(documents, similarity_pct).groupBy(F.col("doc_id").alias(number)).agg(
        F.collect_set("line").alias(lost))
    joined = documents.join(dropped, F.col("doc_id") == F.col(number), "left")
    lines = F.split(F.col("text"), "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(F.col(lost), i)), "\n")
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_removed": F.coalesce(F.size(lost), F.lit(0)),
        "text": F.when(F.col(lost).isNull(), F.col("text")).otherwise(kept),
    }).drop(number, lost)

"""Fixed phrases of a corpus: word sequences that occur far more often than their parts suggest.

Counting every sequence of up to five words would need far more room than the
few that matter. ``count_phrases`` therefore counts dynamically. The texts are
dealt into shards, which are scanned in turn, again and again. Words are counted
from the first scan on, a longer phrase as soon as both phrases it consists of
(without its last and without its first word) have reached the threshold, and
each for one full cycle of shards. So phrases of all lengths are counted in the
same scans, and most counts are complete long before five passes are over.

Which phrases have reached the threshold is sent to the tasks as bitmaps of
bounded size. These may let other phrases pass as well. That costs room but no
accuracy: a phrase's count is kept per shard, so counting a shard again changes
nothing, and only complete counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.shared import discard, settle
from vigil.llm.word_hashes import FACTOR, mix
from vigil.sources.storage import run_folder

SHARDS = 3
BLOCKS = "lang string, words array<string>, ids binary"
FOUND = "size int, left long, right long, lang string, word string, n long"
_BLOCK = 8_000_000  # bytes of text that a task counts at once
_FEWEST_BITS, _MOST_BITS, _BUCKET = 1 << 20, 1 << 28, 32768
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 10)


def phrase_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase whose first words have key ``left`` and whose last words, one further on, ``right``."""
    return mix(left * FACTOR + right)


class Bitmap:
    """Says of 64-bit keys whether they may be in a set; never wrongly no."""

    def __init__(self, bits: int, buckets: list[tuple[int, bytes]]):
        self.bits = bits
        self.map = np.zeros(max(bits, _BUCKET) // 8, np.uint8)
        for bucket, part in buckets:
            at = (bucket - 1) * _BUCKET // 8
            self.map[at:at + _BUCKET // 8] = np.frombuffer(bytes(part), np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64(self.bits - 1)
        return (self.map[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmaps(reached: DataFrame, since: int) -> tuple[Bitmap, Bitmap]:
    """Bitmaps of all phrases in ``reached`` and of those that reached the threshold at step ``since`` or later."""
    @F.pandas_udf("long")
    def key(size: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        first, last = (x.to_numpy(np.int64).view(np.uint64) for x in (left, right))
        return pd.Series(np.where(size == 1, first, phrase_keys(first, last)).view(np.int64))

    bits = _FEWEST_BITS
    wanted = 32 * reached.count()
    while bits < min(wanted, _MOST_BITS):
        bits *= 2
    bit = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    parts = reached.select(key("size", "left", "right").alias("key"), (F.col("reached") >= since).alias("recent")).groupBy(
        "recent", F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("part")).collect()
    recent = Bitmap(bits, [(r.bucket, r.part) for r in parts if r.recent])
    every = Bitmap(bits, [(r.bucket, r.part) for r in parts if not r.recent])
    every.map |= recent.map
    return every, recent


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, text) rows as blocks of many texts: their distinct words, and each word's number among these.

    Number 0 stands for the end of a piece, across which no phrase reaches.
    """
    def block(lang: str, texts: list[bytes]) -> pd.DataFrame:
        tokens = b".".join(texts).translate(_PLAIN).replace(b".", b" . ").split()
        number = {w: i for i, w in enumerate(dict.fromkeys([b".", *tokens]))}
        ids = np.fromiter(map(number.__getitem__, tokens), "<u4", len(tokens))
        return pd.DataFrame({"lang": [lang], "words": [[w.decode("utf-8", "replace") for w in number]], "ids": [ids.tobytes()]})

    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= _BLOCK:
                for item in held.items():
                    yield block(*item)
                held, size = {}, 0
    for item in held.items():
        yield block(*item)


def _scan(longest: int, count_words: bool, filters: tuple[Bitmap, Bitmap] | None):
    """Counts of words (size 1), of all words together (size 0) and of active phrases in encoded blocks."""

    def rows(size: int, left: np.ndarray, right, lang, word, n) -> pd.DataFrame:
        return pd.DataFrame({"size": np.int32(size), "left": left.view(np.int64), "right": right, "lang": lang,
                             "word": word, "n": n})

    def count(lang: str, words: np.ndarray, ids: np.ndarray) -> Iterator[pd.DataFrame]:
        key = phrase_keys(pd.util.hash_array(np.array([lang], object), categorize=False),
                          pd.util.hash_array(words, categorize=False))
        if count_words:
            n = np.bincount(ids, minlength=len(words))
            yield rows(0, np.zeros(1, np.int64), 0, lang, None, int(n[1:].sum()))
            yield rows(1, key[1:], 0, lang, words[1:], n[1:])
        if filters is None:
            return
        every, recent = filters
        known, fresh = every.may_hold(key), recent.may_hold(key)
        known[0] = False
        at = np.flatnonzero(known[ids])
        key, fresh = key[ids[at]], fresh[ids[at]]
        for size in range(2, longest + 1):
            pair = np.flatnonzero(at[1:] == at[:-1] + 1)
            left, right, active = key[pair], key[pair + 1], fresh[pair] | fresh[pair + 1]
            at, key = at[pair], phrase_keys(left, right)
            _, first, n = np.unique(key[active], return_index=True, return_counts=True)
            yield rows(size, left[active][first], right[active][first].view(np.int64), None, None, n)
            known = every.may_hold(key)
            at, key = at[known], key[known]
            fresh = recent.may_hold(key)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, ids in zip(batch["lang"], batch["words"], batch["ids"]):
                yield from count(lang, np.asarray(words, object), np.frombuffer(ids, "<u4"))

    return scan


def count_phrases(documents: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs at least ``least`` times in its language.

    ``documents`` has (lang, text); a null text is empty and a null language
    ``und``. A-Z count as a-z. Phrases don't reach across ``.,;:!?`` or line ends;
    words lie between blanks and tabs. Returns (lang, words, n), with an empty
    array of words and any ``n`` for all words of a language together. Phrases
    are told apart by two 64-bit hashes, words by one.
    """
    spark = documents.sparkSession
    store = run_folder(spark, "phrases")
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInPandas(_encode, BLOCKS).withColumn(
        "shard", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(shards)).cast("int"),
    ).write.partitionBy("shard").parquet(f"{store}/blocks")
    blocks = spark.read.schema(f"{BLOCKS}, shard int").parquet(f"{store}/blocks")

    per_shard = [f"n{i}" for i in range(shards)]
    total = reduce(lambda a, b: a + b, [F.col(c) for c in per_shard])
    identity = ["size", "left", "right", "lang", "word"]
    counts, filters, step = None, None, 0
    while True:
        now = per_shard[step % shards]
        found = blocks.filter(F.col("shard") == step % shards).drop("shard").mapInPandas(
            _scan(longest, step < shards, filters), FOUND)
        merged = found.withColumns({"seen": F.lit(step), "reached": F.lit(None).cast("int"),
                                    **{c: F.lit(0).cast("long") for c in per_shard}})
        if counts is not None:
            merged = merged.unionByName(counts.withColumn("n", F.lit(0).cast("long")))
        merged = merged.groupBy(*identity).agg(
            F.sum("n").alias("n"), F.max("seen").alias("seen"), F.min("reached").alias("reached"),
            *[F.max(c).alias(c) for c in per_shard])
        merged = merged.withColumn(now, F.greatest(now, "n")).drop("n").withColumn(
            "reached", F.coalesce("reached", F.when((total >= least) & (F.col("size") > 0), step)))
        # What has not been seen for a cycle is complete, and too rare.
        kept = merged.filter((F.col("size") == 0) | F.col("reached").isNotNull() | (F.col("seen") + shards - 1 > step))
        kept.write.parquet(f"{store}/counts_{step}")
        if counts is not None:
            discard(spark, f"{store}/counts_{step - 1}")
        counts = spark.read.schema(kept.schema).parquet(f"{store}/counts_{step}")
        step += 1
        parts = counts.filter((F.col("size") < longest) & F.col("reached").isNotNull())
        if step >= shards and parts.filter(F.col("reached") >= step - shards).isEmpty():
            break
        filters = _bitmaps(parts, step - shards)
    discard(spark, f"{store}/blocks")
    return settle(_in_words(counts.withColumn("n", total), longest), "phrases")


def _in_words(counts: DataFrame, longest: int) -> DataFrame:
    """Spell out the counted phrases, each from the two phrases one word shorter that it consists of."""
    @F.pandas_udf("long")
    def key(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(phrase_keys(*(x.to_numpy(np.int64).view(np.uint64) for x in (left, right))).view(np.int64))

    complete = counts.filter(F.col("reached").isNotNull())
    shorter = complete.filter("size = 1").select(F.col("left").alias("key"), "lang", F.array("word").alias("words"), "n")
    spelled = [counts.filter("size = 0").select("lang", F.array().cast("array<string>").alias("words"), "n"),
               shorter.drop("key")]
    for size in range(2, longest + 1):
        first = shorter.select(F.col("key").alias("left"), "lang", "words")
        last = shorter.select(F.col("key").alias("right"), F.element_at("words", -1).alias("end"))
        shorter = complete.filter(F.col("size") == size).select("left", "right", "n").join(first, "left").join(
            last, "right").select(key("left", "right").alias("key"), "lang", F.concat("words", F.array("end")).alias("words"), "n")
        spelled.append(shorter.drop("key"))
    return reduce(DataFrame.unionByName, spelled)


def best_phrases(counts: DataFrame, most: int = 2000, share: int = 100) -> DataFrame:
    """The ``most`` strongest phrases of each language, from what ``count_phrases`` returns.

    A phrase of count ``a`` is cut in two after each of its words; parts with
    counts ``l`` and ``r`` among ``n`` words give floor(1000 * a * n / (l * r)), and
    the weakest cut is the phrase's score (the first of equals). A phrase is left
    out if a longer one that contains it has at least ``share`` percent of its
    count. Ranked by score, count and text.
    """
    text = counts.select("lang", F.array_join("words", " ").alias("phrase"), "words", "n")
    phrases = text.filter(F.size("words") > 1)
    known = text.filter(F.size("words") > 0).select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    words = text.filter(F.size("words") == 0).select("lang", F.col("n").alias("all_words"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    longer = phrases.filter(F.size("words") > 2).select(
        "lang", "n", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")).select(
        "lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    inside = longer.groupBy("lang", joined(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    free = phrases.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("n")))

    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"),
                       "words").select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                                       joined(F.col("k") + 1, F.size("words")).alias("rest"))
    l, r = (known.select("lang", F.col("part").alias(c), F.col("times").alias(t)) for c, t in (("first", "l"), ("rest", "r")))
    exact = "decimal(19,0)"
    scored = cuts.join(l, ["lang", "first"]).join(r, ["lang", "rest"]).join(words, "lang").withColumn(
        "score", F.expr(f"(cast(a as {exact}) * cast(all_words as {exact}) * 1000) div (cast(l as {exact}) * cast(r as {exact}))"))
    weakest = scored.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase")))
    return weakest.withColumn("rank", place).filter(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

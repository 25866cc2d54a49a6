"""Quality rules for documents, with limits that adapt to language and source.

Shares of symbols, repeated lines and repeated word triples, and the mean word
length are compared with what is usual for the document's language and source.
What is usual comes from mergeable quantile sketches: one per language and
source, merged into one per language that backs up groups with few documents.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.shared import settle

SPACES = r"[ \t\n\x0B\f\r]+"
MIN_WORDS, MAX_REPEAT_PCT = 50, 50

# Per measure: the least spread a group can have, which is what chance does to the shortest text that passes
# the base rules: one symbol in 50 words of five letters, one repeated line, one repeated window of three words,
# and the standard error of the mean length of 50 words. Without it a group whose documents mostly have none of
# something would turn away any that has it once.
MEASURES = {"symbol_share": 1 / (5 * MIN_WORDS), "dup_line_share": 10 / MIN_WORDS, "repeat_share": 3 / MIN_WORDS,
            "word_length": 0.35}
FENCE = 6.0
SKETCH_SIZE = 200
SMALL_GROUP = 200


def words_in(text: Column) -> Column:
    """Array of the words between ASCII white space; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def text_measures(documents: DataFrame) -> DataFrame:
    """Add counts of words, symbols and repetitions in ``text`` to every document.

    ``n_repeat_words`` counts the words inside any three-word window that occurs
    at least twice in the text. A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    out = documents.withColumns({"_words": words_in(F.col("text")), "_lines": lines})
    out = out.withColumns({
        "_triples": F.when(F.size("_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))),
        ).otherwise(F.array().cast("array<bigint>")),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    out = out.withColumn("_sorted", F.sort_array("_triples"))
    out = out.withColumn("_twice", F.array_distinct(
        F.filter("_sorted", lambda x, i: x == F.get(F.col("_sorted"), i - 1))))
    places = F.filter(
        F.sequence(F.lit(0), F.size("_triples") - 1),
        lambda i: F.array_contains(F.col("_twice"), F.get(F.col("_triples"), i)))
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")),
        lambda s, p: F.struct(p.alias("last"), (s["total"] + F.least(F.lit(3), p - s["last"])).alias("total")))
    repeats = F.when(F.size("_twice") > 0, covered["total"]).otherwise(0)
    return out.withColumn("n_repeat_words", repeats.cast("long")).drop("_triples", "_sorted", "_twice")


def _fence(sketch: str, least_spread: float) -> Column:
    low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
    high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
    return high + FENCE * F.greatest(high - low, F.lit(least_spread))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per ``lang`` and ``source``: far outside the middle half of its documents.

    Groups with few documents use the limits of their language where those are wider.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.col(m), F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES])
    by_language = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(F.col(m)).alias(f"all_{m}") for m in MEASURES]).withColumnRenamed("lang", "_lang")
    limits = []
    for measure, least_spread in MEASURES.items():
        own = _fence(measure, least_spread)
        wide = F.greatest(own, _fence(f"all_{measure}", least_spread))
        limits.append(F.when(F.col("n") < SMALL_GROUP, wide).otherwise(own).alias(f"max_{measure}"))
    joined = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")))
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measures of every document (doc_id, text, lang, source), ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated windows. Otherwise it is kept unless a measure
    exceeds its adaptive limit, which comes from the documents that pass the base
    rules. Documents with a null language or source form groups of their own.
    """
    measured = text_measures(documents.select("doc_id", "text", "lang", "source")).drop("text")
    some_words, some_chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = settle(measured.withColumns({
        "symbol_share": F.col("n_symbols") / some_chars,
        "dup_line_share": F.col("n_dup_lines") / some_words * 10,
        "repeat_share": F.col("n_repeat_words") / some_words,
        "word_length": F.col("word_chars") / some_words,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")),
    }), "text_measures")
    judged = measured.join(
        adaptive_limits(measured.filter(~F.col("base_failed"))),
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for measure in MEASURES:
        within = within & (F.col(measure) <= F.col(f"max_{measure}"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop("_lang", "_source")

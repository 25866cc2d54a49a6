"""Document fingerprints by winnowing, and their likeness.

Hashes of all runs of five words slide under a window of eight; the smallest
hash of each window is kept, the rightmost one if several are equal. Two texts
that share a run of twelve words therefore share a fingerprint. Positions are
kept with the hashes. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.quality import words_in

GRAM_WORDS, WINDOW = 5, 8
# A selected hash and its place share one long: 40 bits of hash above 24 bits that count places down,
# so the smallest value is the smallest hash and, of equal ones, the rightmost.
PLACE_BITS = 24
LAST_PLACE = (1 << PLACE_BITS) - 1
MAX_RANGES, RANGE_ROWS = 4096, 1000


def add_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the selected hashes of column ``text`` with their places, in order of place.

    A text of fewer than five words has the hash of all its words, one without
    words or a null text has none. Equal texts have equal fingerprints.
    """
    grams, words = f"_{name}_grams", f"_{name}_words"
    out = texts.withColumn(words, words_in(F.col(text)))
    place = lambda h, i: F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS) + (F.lit(LAST_PLACE) - i % LAST_PLACE)
    out = out.withColumn(grams, F.when(
        F.size(words) >= GRAM_WORDS,
        F.transform(F.sequence(F.lit(0), F.size(words) - GRAM_WORDS),
                    lambda i: place(F.xxhash64(*[F.get(words, i + k) for k in range(GRAM_WORDS)]), i)),
    ).when(F.size(words) > 0, F.array(place(F.xxhash64(F.col(words)), F.lit(0)))
           ).otherwise(F.array().cast("array<bigint>")))
    smallest = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(grams) - WINDOW + 1, F.lit(1))),
        lambda i: F.array_min(F.slice(F.col(grams), i, WINDOW)))
    chosen = F.when(F.size(grams) > 0, F.array_distinct(smallest)).otherwise(F.col(grams))
    return out.withColumn(name, chosen).drop(words, grams)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: ``place:hash`` for each selected hash, comma-joined."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(
        ":", F.lit(LAST_PLACE) - x.bitwiseAND(F.lit(LAST_PLACE)), F.hex(F.shiftrightunsigned(x, PLACE_BITS)))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of selected hashes that two fingerprints have in common, 0 to 1; two empty ones are alike."""
    left, right = (F.transform(x, lambda v: F.shiftright(v, PLACE_BITS)) for x in (a, b))
    total = F.size(F.array_union(left, right))
    return F.when(total == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / total)


def with_next_document(documents: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text) and put the next one in descending doc_id beside it.

    Adds ``fingerprint``, ``next_text`` and ``next_fingerprint``; after the last
    document comes the first. Ids are dealt into ranges of similar size, so
    texts move once. The last document of each range also goes to the range
    above, where it is the next one of the lowest. Rows with a null doc_id come
    last; those with equal doc_id follow one another.
    """
    spark = documents.sparkSession
    ids = documents.select("doc_id").filter("doc_id is not null")
    ranges = max(1, min(MAX_RANGES, ids.count() // RANGE_ROWS))
    cuts = None
    if ranges > 1:
        cuts = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    bounds = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>")
    in_range = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    tops = sorted(tuple(r) for r in ids.groupBy(in_range.alias("part")).agg(F.max("doc_id")).collect())
    above = [p for p, _ in tops[1:]] + [0]
    edges = spark.createDataFrame([(top, p) for (_, top), p in zip(tops, above)], "doc_id long, _above int")

    placed = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), in_range.alias("_own"))
        .join(F.broadcast(edges), "doc_id", "left")
        .select("doc_id", "text", F.posexplode(F.array_compact(F.array("_own", "_above"))).alias("_copy", "_part"))
        .repartition("_part")
    )
    order = Window.partitionBy("_part").orderBy(F.desc("_copy"), F.asc_nulls_first("doc_id"), F.xxhash64("text"))
    return (
        add_fingerprint(placed, "text", "fingerprint")
        .withColumns({"next_text": F.lag("text").over(order), "next_fingerprint": F.lag("fingerprint").over(order)})
        .filter("_copy = 0").drop("_copy", "_part")
    )

"""Filter overlap against counting by hand, with files that arrive in an unlucky order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from vigil.llm import filter_overlap as overlap

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def _fails(text):
    words = WORD.findall(text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def _by_hand(rows, labels):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    out, removed = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for i, text, part in rows:
            fails = _fails(text or "") | {"E": i > first[text or ""]}
            quality, toxic = labels.get(i, (0, 0))
            gone = False
            for step, f in enumerate(order, 1):
                line = out.setdefault((part or "", order, step), Counter())
                now = fails[f] and not gone
                line.update(kept=not gone and not fails[f], removed=now, redundant=gone and fails[f],
                            unique_fails=fails[f] and sum(fails.values()) == 1,
                            good_lost=now and quality == 1, toxic_lost=now and toxic == 1)
                removed[part or "", f] += now
                gone |= fails[f]
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(*k, *(v[n] for n in names), removed[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_counting_by_hand(spark, scratch):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long + " é", None, "", "SHOUT " * 120, "a # b", long + " $", "a b " * 80, long]
    rows = [(i, texts[(i * 7) % 9], ("en", "fr", None)[i % 3]) for i in range(60)]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 60, 2)}
    schema = "doc_id long, text string, part string, mask string"
    for turn, piece in enumerate((rows[40:], rows[20:40], rows[:20])):  # smaller ids come later
        spark.createDataFrame([(*r, "other") for r in piece], schema).coalesce(1).write.parquet(f"{scratch}/in/{turn}")
    known = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")

    def run(pattern):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/{pattern}")
        rows_ = overlap.with_labels(overlap.measured(stream), known)
        overlap.stream_filter_counts(rows_, f"{scratch}/out", f"{scratch}/state").awaitTermination()

    run("[0-2]")
    counts = overlap.filter_counts(spark, f"{scratch}/out")
    got = {tuple(r) for r in overlap.filter_interactions(counts, "ABCDE").collect()}
    assert got == _by_hand(rows, labels)
    assert spark.read.parquet(f"{scratch}/out").filter("change < 0").count() > 0  # masks were taken back
    run("[0-2]")  # nothing new: a restart repeats nothing
    assert overlap.filter_counts(spark, f"{scratch}/out").groupBy().sum("rows").first()[0] == 60


def test_no_documents(spark, scratch):
    counts = overlap.filter_counts(spark, f"{scratch}/none")
    assert overlap.filter_interactions(counts, "ABCDE").count() == 0

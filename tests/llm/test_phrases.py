"""Phrase counts and scores against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from vigil.llm import phrases


def _count(rows, longest=5):
    counts = defaultdict(Counter)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def _best(counts, least, most):
    out = set()
    for lang, times in counts.items():
        found = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if a >= found[p[i:i + n]]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * times[()] // (times[p[:k]] * times[p[k:]]), k, times[p[:k]], times[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, times[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return out


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["en", "fr", "Das", "ñu", "x\x1cy", "w#"] + [f"w{i}" for i in range(30)]
    fixed = ["en fr en", "Das ñu w1 w2 w3", "w5 w5 w5 w5", "w7\tw8"]
    rows = [("en", None), (None, ""), (None, "a b. " * 30), ("fr", "w1 " * 3000)]
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        rows.append((("en", "fr")[i % 2], "".join(p + rng.choice("   \t  .,\n") for p in parts)))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(6)
    want = _count(rows)
    counts = phrases.count_phrases(documents, least=20)
    got = {(r.lang, tuple(r.words)): r.n for r in counts.collect()}
    assert got == {(lang, p): n for lang, times in want.items() for p, n in times.items() if n >= 20 or not p}
    assert {tuple(r) for r in phrases.best_phrases(counts, most=40).collect()} == _best(want, 20, 40)


def test_huge_counts_stay_exact_and_no_documents(spark):
    big = 10 ** 13
    rows = [("en", [], 9 * big), ("en", ["a"], 3 * big), ("en", ["b"], 2 * big + 1), ("en", ["a", "b"], big + 7)]
    counts = spark.createDataFrame(rows, "lang string, words array<string>, n long")
    got = phrases.best_phrases(counts).collect()
    assert got[0].score == 1000 * (big + 7) * 9 * big // (3 * big * (2 * big + 1))
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.best_phrases(phrases.count_phrases(empty)).count() == 0

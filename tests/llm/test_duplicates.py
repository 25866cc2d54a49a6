"""Duplicate detection against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import random

import pytest

from vigil.llm.components import connected_components
from vigil.llm.line_dedup import COUNTERS, remove_repeated_lines
from vigil.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string"


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=60) for _ in range(12)]
    out = [(0, None), (1, ""), (2, " \n "), (3, "One two"), (4, "one TWO"), (5, "x" * 5000)]
    for i in range(6, 400):
        text = list(base[0] if i % 2 else rng.choice(base))  # one large cloud of changed copies
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(60)] = rng.choice(words)
        out.append((i, " ".join(text[:30]) + "\n" + " ".join(text[30:])))
    return out


def test_groups_equal_brute_force(spark, rows):
    sets = {i: _shingles(t, 4) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and _similar(sets[a], sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    got = near_duplicate_groups(documents, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicate_groups(documents.limit(0)).count() == 0
    assert keep_one_of_each_group(documents).columns == documents.columns


def test_lines_equal_brute_force(spark, rows):
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            tokens = _shingles(line, 5)
            if not any(_similar(tokens, s) for s in seen):
                kept.append(line)
            if tokens:
                seen.append(tokens)
        want[i] = None if text is None else "\n".join(kept)
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    assert {r.doc_id: r.text for r in remove_repeated_lines(documents).collect()} == want
    assert remove_repeated_lines(documents.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}
    assert len(got) == 43


def test_partitions_without_any_duplicate(spark):
    copy = "the same ten words stand in both of these texts"
    rows = [(i, f"text {i} has words {i}a {i}b {i}c that no other text has", "x") for i in range(40)]
    documents = spark.createDataFrame([*rows, (98, copy, "x"), (99, copy + " twice", "x")], SCHEMA).repartitionByRange(8, "doc_id")
    assert documents.count() - keep_one_of_each_group(documents).count() == 1
    assert [r.doc_id for r in remove_repeated_lines(documents).filter("n_removed > 0").collect()] == [99]


def test_large_clouds_equal_brute_force(spark):
    """Two texts with many changed copies each, more than fit in two blocks, and copies of copies."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    bases = [rng.choices(words, k=50) for _ in range(2)]
    rows = []
    for i in range(1400):
        text = list(bases[i % 7 == 0])
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(50)] = rng.choice(words)
        rows.append((i, " ".join(text), "x"))
    documents = spark.createDataFrame(rows, SCHEMA)
    sets = [_shingles(t, 5) for _, t, _ in rows]
    repeated = {i for i in range(len(rows)) if any(_similar(sets[i], sets[j]) for j in range(i))}
    got = remove_repeated_lines(documents).filter("n_removed > 0").collect()
    assert {r.doc_id for r in got} == repeated

    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if _similar(sets[i], sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(documents).collect()} == dict(enumerate(group))


def test_columns_with_the_names_used_inside(spark):
    rows = [(1, "same line", 7, 8), (2, "same line", 9, 10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _doc_id long, _dropped long")
    got = {r.doc_id: (r.text, r._doc_id, r._dropped) for r in remove_repeated_lines(documents).collect()}
    assert got == {1: ("same line", 7, 8), 2: ("", 9, 10)}


def test_tasks_return_at_most_a_byte_for_each_counter(spark, rows, monkeypatch):
    """Token counts come back as ranks of one byte, also where a single task has them all."""
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    returned = []

    def measured(collect):
        def run(self, *args, **kwargs):
            out = list(collect(self, *args, **kwargs))
            returned.append(sum(len(v) for row in out for v in row if isinstance(v, (bytes, bytearray))))
            return out
        return run

    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(documents), name, measured(getattr(type(documents), name)))
    remove_repeated_lines(documents)
    assert 0 < max(returned) <= COUNTERS

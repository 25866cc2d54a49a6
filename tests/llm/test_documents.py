"""Measures, fingerprints, personal data, URL lists and classifiers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from vigil.llm import fingerprints, language, pii, quality, runs, toxicity
from vigil.llm.url_lists import judge_captures

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def test_text_measures(spark):
    rows = [(1, None, None, None, "x"), (2, "a b c a b c\n\nx #\nx #\n \n", "en", None, "x"), (3, "a a a a", "en", "s", "x")]
    got = quality.text_measures(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(map(tuple, got.collect())) == [(0, 0, 0, 0, 0), (10, 10, 2, 1, 6), (4, 4, 0, 0, 4)]


def test_quality_keeps_ordinary_documents_and_drops_symbol_soup(spark):
    plain = [(i, " ".join(f"word{i * 60 + k}" for k in range(60)), None, "s", "x") for i in range(40)]
    soup = [(99, " ".join(f"w{k}###" for k in range(60)), None, "s", "x"), (98, None, "en", None, "x")]
    got = quality.judge_quality(spark.createDataFrame(plain + soup, SCHEMA)).filter("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in got) == list(range(40))


def test_symbols_count_against_what_is_usual_in_the_group(spark):
    def text(i: int, symbols: int) -> str:
        return " ".join(f"w{i:02}{k:02}" + "#" * (k < symbols) for k in range(60))

    prose = [(i, text(i, 0), "en", "prose", "x") for i in range(40)]
    code = [(100 + i, text(i, 10 + i % 20), "xx", "code", "x") for i in range(40)]
    odd = [(98, text(98, 23), "en", "prose", "x"), (99, text(99, 2), "en", "prose", "x")]
    judged = quality.judge_quality(spark.createDataFrame(prose + code + odd, SCHEMA))
    assert [r.doc_id for r in judged.filter("not kept").collect()] == [98]


def test_equal_runs_of_twelve_words_share_a_fingerprint(spark):
    run = " ".join(f"s{i}" for i in range(12))
    rows = [(1, "a b c " + run + " d e", "", "", ""), (2, run + " z", "", "", ""), (3, None, "", "", ""), (4, "a b", "", "", "")]
    got = fingerprints.with_next_document(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "near", fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")))
    rows = {r.doc_id: r for r in got.collect()}
    assert 0 < rows[2].near <= 1 and rows[1].next_text == "a b" and rows[4].next_text == "" and rows[3].near == 0


def test_the_next_document_of_one_or_two(spark):
    for rows, expected in ([(1, "a")], {1: "a"}), ([(1, "a"), (2, "b")], {1: "b", 2: "a"}):
        got = fingerprints.with_next_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.next_text for r in got} == expected


def test_personal_data_is_confirmed_and_masked():
    text = "mail a.b@x.org, 4111 1111 1111 1111 or 4111 1111 1111 1112, 10.0.0.1 not 10.0.0.256; IBAN GB82 WEST 1234 5698 7654 32"
    assert [text[s:e] for _, s, e, _ in pii.find_spans(text)] == [
        "a.b@x.org", "10.0.0.1", "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"]
    assert pii.mask("call +254 700 000 001 now") == "call [PHONE] now"
    assert pii.mask(None) is None and pii.find_spans("1" * 50_000 + "@" + "a" * 50_000) == []


def test_iban_ends_where_its_country_says():
    # Made-up sentences around the usual sample IBANs.
    for text, left in [
        ("IBAN GB82 WEST 1234 5698 7654 32 BIC NWBKGB2L", "IBAN [IBAN] BIC NWBKGB2L"),
        ("to DE89370400440532013000 2500 EUR", "to [IBAN] 2500 EUR"),
        ("REF DE12 GB82 WEST 1234 5698 7654 32 7 NO93 8601 1117 947 OK", "REF DE12 [IBAN] 7 [IBAN] OK"),
        ("GB82 WEST 1234 5698 7654 33 BIC", "GB82 WEST 1234 5698 7654 33 BIC"),
    ]:
        assert pii.mask(text) == left


def test_lists_count_as_they_were_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    changes = spark.createDataFrame(
        [("spam", "block", "bad.org", day(5), True), ("spam", "block", "bad.org", day(9), False),
         ("ok", "allow", "good.bad.org", day(1), True), ("spam", "block", "x.com/ads", day(1), True)],
        "list_name string, action string, entry string, changed_at timestamp, listed boolean")
    visits = [("http://www.BAD.org/a", 4, True), ("http://www.bad.org/a", 5, False), ("http://bad.org", 9, True),
              ("http://good.bad.org/", 6, True), ("https://x.com/ads/1", 2, False), ("https://x.com/1", 2, True),
              ("http://notbad.org", 6, True), (None, 6, True), ("no url", 6, True)]
    captures = spark.createDataFrame([(u, day(d), str(k)) for u, d, k in visits], "url string, fetched_at timestamp, host string")
    got = judge_captures(captures, changes).select("url", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((u, k)) for u, _, k in visits)


def test_held_out_languages_and_toxicity(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = runs.document_languages(spark, root).filter("held_out").join(truth, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = runs.document_toxicity(spark, root).filter("held_out").join(labels, "doc_id").toPandas()
    assert scored[scored.toxic == 1].predicted.mean() > 0.8
    assert scored[scored.toxic == 0].predicted.mean() < 0.05


def test_texts_in_an_unlearned_language_are_rejected(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).filter("n_chars > 200")
    for learned in (["en"], ["en", "de"], ["en", "de", "es"]):
        known = F.col("lang").isin(learned)
        model = language.train_language(documents.filter(known & (F.col("doc_id") % 5 != 0)))
        found = language.keep_known_languages(documents.filter(~known | (F.col("doc_id") % 5 == 0)), model)
        foreign, own = documents.filter(~known), documents.filter(known & (F.col("doc_id") % 5 == 0))
        assert found.filter(~known).count() <= 0.02 * foreign.count()
        assert found.filter(known).count() >= 0.98 * own.count()


def test_classifiers_without_labels_or_words(spark):
    model = toxicity.fit([], [])
    rows = spark.createDataFrame([(1, None, None, None, None), (2, "12 ?", None, None, None)], SCHEMA)
    assert all(0 <= r[0] <= 1 for r in rows.select(toxicity.toxicity_score(F.col("text"), model)).collect())
    known = language.fit(["der die das und"] * 9 + ["the of and that"] * 9, ["de"] * 9 + ["en"] * 9)
    got = rows.select(language.detect_language(F.col("text"), known).alias("x")).select("x.*").collect()
    assert {tuple(r) for r in got} == {("und", 0.0, False)}

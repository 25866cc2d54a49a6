"""Ready-to-run corpus jobs: each takes the session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import filter_overlap, fingerprints, language, packing, phrases, pieces, pii, toxicity
from vigil.llm.line_dedup import remove_repeated_lines
from vigil.llm.near_duplicates import near_duplicate_groups
from vigil.llm.quality import judge_quality
from vigil.llm.shared import fold, prepare_session, stream_files
from vigil.sources.storage import run_folder
from vigil.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return prepare_session(spark).read.parquet(table_path(root, "documents"))


def _digest(joined):
    return F.sha2(joined.cast("binary"), 256)


def _span_list(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds and the place of each span."""
    found = _documents(spark, root).select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    basic = ("email", "ip", "card", "phone")

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(k) for k in basic],
        _digest(_span_list(F.filter("found", lambda s: s["kind"].isin(*basic)))).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
    )


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with the 32k byte-pair model and decoded again, as digests."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(_documents(spark, root).select("doc_id", "text"), model)
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("piece_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("decoded_text")).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model that never saw the fifth of them marked held_out."""
    documents = _documents(spark, root)
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.train_language(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"),
                             language.detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"),
                        F.col("found.accepted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the fourth marked held_out."""
    documents = _documents(spark, root)
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: where each piece lies, with a checksum."""
    packed = packing.pack_documents(_documents(spark, root), packing.read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of four words, 80 percent in common."""
    return near_duplicate_groups(_documents(spark, root), words=4)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    judged = judge_quality(_documents(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document.

    The edited copy has its last third replaced by the start of the next document.
    """
    paired = fingerprints.with_next_document(_documents(spark, root))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - third),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third)))
    edited = fingerprints.add_fingerprint(edited, "edited", "edited_marks")
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), _digest(F.col("edited")).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_marks")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_marks")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", F.array().cast("array<bigint>")))
        .alias("near_next"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier line of the corpus."""
    documents = _documents(spark, root).select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five usual filters remove from each language, in every order they could be applied.

    A: fewer than 100 words; B: under 80 percent distinct words; C: over 10
    percent capital letters; D: special characters; E: copies of a document with a smaller id.
    """
    prepare_session(spark)
    out = run_folder(spark, "filter_audit")
    stream = stream_files(spark, root, "documents", batches=4).select("doc_id", F.col("lang").alias("part"), "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    rows = filter_overlap.with_labels(filter_overlap.measured(stream), labels)
    filter_overlap.stream_filter_counts(rows, f"{out}/changes", f"{out}/checkpoint").awaitTermination()
    return filter_overlap.filter_interactions(filter_overlap.filter_counts(spark, f"{out}/changes"), "ABCDE")


def fixed_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest fixed phrases of each language."""
    counts = phrases.count_phrases(_documents(spark, root).select("lang", "text"))
    return phrases.best_phrases(counts).withColumn("rank", F.col("rank").cast("long"))

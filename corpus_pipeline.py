"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, tables folder) and returns the documents it
keeps, with their own columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.language import keep_known_languages, train_language
from vigil.llm.line_dedup import remove_repeated_lines
from vigil.llm.near_duplicates import keep_one_of_each_group
from vigil.llm.packing import pack_documents, read_tokenizer
from vigil.llm.pii import mask_personal_data
from vigil.llm.shared import prepare_session, settle
from vigil.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the corpus is labelled with."""
    prepare_session(spark)
    return keep_known_languages(documents, train_language(documents))


def without_repeated_lines(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document or line has, and documents of which nothing else is left."""
    prepare_session(spark)
    left = remove_repeated_lines(documents)
    return _as_documents(left.filter((F.col("n_removed") == 0) | (F.trim("text") != "")))


def one_of_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    prepare_session(spark)
    return keep_one_of_each_group(documents)


def without_personal_data(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks."""
    prepare_session(spark)
    return _as_documents(mask_personal_data(documents))


def packed(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    prepare_session(spark)
    return pack_documents(documents, read_tokenizer())


STAGES = [
    ("language", known_languages),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def _as_documents(changed: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each one keeps is written and read again."""
    documents = prepare_session(spark).read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        documents = settle(stage(spark, documents, sf_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, documents, sf_dir)

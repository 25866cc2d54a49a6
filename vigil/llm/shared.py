"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.storage import run_folder
from vigil.sources.tables import table_path

# Rows per Arrow batch: texts can be long, so few rows at a time keep Python workers small.
ARROW_ROWS = 500
PART_CHARACTERS = 1 << 19


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings the text operators rely on: UTC and small Arrow batches."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Later steps then start from the files instead of the whole lineage, so a
    lost executor costs a re-read and nothing is computed twice.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_parts(batches: Iterator[pd.DataFrame], characters: int = PART_CHARACTERS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in parts of about ``characters`` of ``text``, so that long texts come few at a time.

    A batch without rows is one part. A text longer than that stays whole.
    """
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // characters if len(batch) else None
        yield from [batch] if part is None else (
            rows.reset_index(drop=True) for _, rows in batch.groupby(part, sort=False))


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = "_" + name
    return name


def hash_sample(rows: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` of ``rows`` for each value of column ``label``, and the labels' counts.

    Rows are picked by a hash of ``doc_id``, so the sample is the same however the table is partitioned.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows, counts
    scale = 1 << 40
    limit = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(scale, scale * per_label // n))])
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < limit[F.col(label)]), counts


def labelled_sample(documents: DataFrame, label: str, per_label: int) -> tuple[pd.DataFrame, dict]:
    """The texts of a ``hash_sample``. Rows with a null text or label are left out."""
    known = documents.filter(F.col(label).isNotNull() & F.col("text").isNotNull())
    picked, counts = hash_sample(known, label, per_label)
    return picked.select("doc_id", "text", label).toPandas().sort_values(["doc_id", "text"], ignore_index=True), counts


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def stream_files(spark: SparkSession, root: str, name: str, batches: int) -> DataFrame:
    """The files of table ``name`` as a stream, dealt over at most ``batches`` micro-batches."""
    path = table_path(root, name)
    table = spark.read.parquet(path)
    files = table.inputFiles()
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, -(-len(files) // batches)))
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):  # the table is one file among others
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate rows that the calling job has written in this run and needs no more."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)

"""Raw log files as one row per line."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_log_files(spark: SparkSession, paths_by_type: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Every line of every file under the given paths, with its log type and file path.

    A line ends at \\n, \\r\\n or a lone \\r and the break is not part of the
    message; empty lines are kept. Each type is its own text scan, and the
    scans are a bag union, so files are split across tasks as usual.
    """
    parts = []
    for log_type, paths in paths_by_type.items():
        scan = spark.read.option("recursiveFileLookup", "true").text(_as_list(paths))
        parts.append(scan.select(
            F.col("value").alias("message"),
            F.lit(log_type).alias("log_type"),
            F.col("_metadata.file_path").alias("path"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shipped_files(reader: DataFrameReader | DataStreamReader, root: str, log_types: Mapping[str, str]) -> DataFrame:
    """Log files gathered from many hosts, in batch or as a stream of new files, one row per ``\\n``.

    Files lie under ``root`` in ``host=<host>/source=<path on the host>`` with each
    slash of the path written as %2F. Only sources listed in ``log_types`` are
    read, each as the log type it maps to. Files must be complete when they
    appear, as rotated ones are.
    """
    sources = ",".join(s.replace("/", "%2F") for s in log_types)
    path = F.url_decode(F.col("_metadata.file_path"))  # which has % itself as %25
    source = F.url_decode(F.regexp_extract(path, r"/source=([^/]*)/[^/]*$", 1))
    types = F.create_map(*[F.lit(x) for item in log_types.items() for x in item])
    return reader.option("lineSep", "\n").text(f"{root.rstrip('/')}/host=*/source={{{sources}}}").select(
        F.col("value").alias("message"), F.url_decode(F.regexp_extract(path, r"/host=([^/]*)/source=", 1)).alias("host"),
        source.alias("source"), types[source].alias("log_type"), F.current_timestamp().alias("ingest_ts"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        (F.col("_metadata.file_size") > F.col("_metadata.file_block_length")).alias("is_split"))


def _offsets_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the bytes of each block's lines from 0; a task reads its blocks one after the other, in order."""
    block, position = None, 0
    for batch in batches:
        sizes = np.asarray(pc.add(pc.binary_length(batch["message"].cast("binary")), 1), np.int64)
        keys = pa.Table.from_batches([batch]).select(["file", "block"]).to_pandas()
        new = (keys != keys.shift()).any(axis=1).to_numpy()
        if len(new):
            new[0] = block != tuple(keys.iloc[0])
            before = np.cumsum(sizes) - sizes
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            offset = before - np.where(start >= 0, before[start], -position)
            block, position = tuple(keys.iloc[-1]), int(offset[-1] + sizes[-1])
            yield batch.append_column("offset", pa.array(offset, pa.int64()))


def file_lines(files: DataFrame) -> DataFrame:
    """Rows of ``shipped_files`` as shipped log lines, each with its byte position in its file.

    A line ends at \\n, \\r\\n or a lone \\r; empty lines are kept. Large files are
    read in several blocks. Where a block's first line starts follows from the
    bytes of the blocks before it, for which such files are read a second time.
    """
    schema = T.StructType([*files.schema.fields, T.StructField("offset", T.LongType())])
    placed = files.mapInArrow(_offsets_in_block, schema)
    blocks = files.filter("is_split").groupBy("file", "block").agg(
        F.sum(F.octet_length("message") + 1).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a large file, so lines need no shuffle to find theirs.
    starts = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    placed = placed.join(F.broadcast(starts), ["file", "block"], "left").withColumn(
        "offset", F.col("offset") + F.coalesce("start", F.lit(0)))
    # Of a line that ends in \r\n the text source has left the \r; any other \r ends a line of its own.
    parts = F.split(F.regexp_replace("message", r"\r\z", ""), "\r")
    before = F.octet_length(F.array_join(F.slice("parts", F.lit(1), F.col("part")), "\r")) + F.when(
        F.col("part") > 0, 1).otherwise(0)
    return placed.withColumn("parts", parts).select("*", F.posexplode("parts").alias("part", "text")).select(
        "host", "source", (F.col("offset") + before).alias("offset"), "log_type", F.col("text").alias("message"), "ingest_ts")


def merge_log_sources(*sources: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a source is null there."""
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out

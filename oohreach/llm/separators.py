"""Token counts of the documents in flat token files.

A flat file is nothing but token ids, each document closed by a separator id,
and a document may run on into the next file. Every file is a block: its
separators are found in one vectorised search, and a prefix scan over the
blocks' totals joins the parts of documents that cross a border.

An unclosed document at the end counts as one. Files without ids, and files
without separators, are allowed. No files, or no folder, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oohreach.llm.files import TokenFiles, write_token_files
from oohreach.session import materialize
from oohreach.sources.versions import path_exists


def flat_frame(ids: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids of 2 bytes each and nothing else."""
    return ids.astype("<u2").tobytes(), counts * 2


def write_flat_files(docs: DataFrame, tokenizer_file: str, separator: int, folder: str) -> TokenFiles:
    """Write ``docs`` (doc_id, text) as flat files, in no order of ids; only ends of documents yield the separator."""
    return write_token_files(docs, tokenizer_file, separator, folder, flat_frame, None, plain=True)


def count_tokens_by_id(spark: SparkSession, files: TokenFiles, separator: int) -> DataFrame:
    """doc_id, start and n_tokens of each document, counted from the files and named by their index."""
    held = files.index.groupBy("file").agg(F.count("*").alias("held"))
    before = held.select("file", (F.sum("held").over(Window.orderBy("file")) - F.col("held")).alias("before"))
    numbers = files.index.join(F.broadcast(before), "file").select((F.col("before") + F.col("row")).alias("number"), "doc_id")
    return count_document_tokens(spark, files.folder, separator).join(numbers, "number").select("doc_id", "start", "n_tokens")


def count_document_tokens(spark: SparkSession, folder: str, separator: int, id_type: str = "<u2") -> DataFrame:
    """One row per document, in file order: its number, its first token's place and n_tokens with the separator."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "number long, start long, n_tokens long")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                ids = np.frombuffer(content.as_buffer(), id_type)
                ends = np.flatnonzero(ids == separator) + 1
                # The last row is what follows the last separator; it is open.
                ends = np.append(ends, len(ids))
                n = len(ends)
                yield pa.RecordBatch.from_pydict({"path": pa.array([path] * n), "k": np.arange(n), "end": ends, "open": np.arange(n) == n - 1})

    blocks = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "content")
    parts = materialize(blocks.mapInArrow(scan, "path string, k long, end long, open boolean"))

    # Totals of each block, and what stands before it.
    totals = parts.filter("open").select("path", F.col("k").alias("closed"), F.col("end").alias("size"))
    last = parts.filter("not open").groupBy("path").agg(F.max("end").alias("last"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("size").over(before), F.lit(0))
    scanned = (totals.join(last, "path", "left").withColumn("begin", begin)
               .withColumn("number", F.coalesce(F.sum("closed").over(before), F.lit(0)))
               .withColumn("since", F.coalesce(F.max(F.col("begin") + F.col("last")).over(before), F.lit(0)))
               .withColumn("final", F.lead("path").over(Window.orderBy("path")).isNull())
               .select("path", "begin", "number", "since", "final"))

    in_block = Window.partitionBy("path").orderBy("k")
    start = F.coalesce(F.col("begin") + F.lag("end").over(in_block), F.col("since"))
    whole = parts.join(F.broadcast(scanned), "path").select((F.col("number") + F.col("k")).alias("number"), start.alias("start"), (F.col("begin") + F.col("end")).alias("stop"), "open", "final")
    return (whole.filter(~F.col("open") | (F.col("final") & (F.col("stop") > F.col("start"))))
            .select("number", "start", (F.col("stop") - F.col("start")).alias("n_tokens")))

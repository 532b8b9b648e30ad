"""Writing and reading token files from inside tasks.

Files go to a folder that all executors share. Each task writes its own file
under a temporary name and renames it when it is complete, so a task that is
lost and run again replaces its file by the same bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.llm.encode import encoder

# Stands for a null doc_id in the files.
NULL_ID = -(1 << 63)

# Turns the ids of several documents into bytes; also gives the length in bytes of each.
Frame = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[bytes, np.ndarray]]


@dataclass
class TokenFiles:
    """The folder that holds the files, and the stored index of what is in them."""

    folder: str
    index: DataFrame


def located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri.replace("file:", "file://", 1))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, frame: Frame, partitions: int | None, plain: bool = False) -> TokenFiles:
    """Encode ``docs`` (doc_id, text) and write them to ``partitions`` files in ascending doc_id order.

    Without ``partitions`` every partition of ``docs`` is written as it stands, in no order of ids and without a shuffle.
    With ``plain``, texts that hold a special token's name never yield its id, so a special ``end_id`` only closes documents.

    The index has one row per document: file, place in the file (row, offset
    in bytes and length in bytes), doc_id and n_tokens. It is kept as a
    Parquet table beside the files. File names sort as the documents do. In
    ordered files rows with equal ids are ordered by text; null ids come first.
    """
    run = uuid.uuid4().hex[:12]
    data = f"{folder.rstrip('/')}/tokens-{run}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = located(data)
        task = TaskContext.get()
        name = f"{task.partitionId():06d}.bin"
        part = f"{top}/.{name}.{task.taskAttemptId()}"
        store.create_dir(top, recursive=True)
        row = offset = 0
        with store.open_output_stream(part) as out:
            for batch in batches:
                ids, counts = encoder(tokenizer_file, plain).encode(batch.column("text"), end_id)
                keys = batch.column("doc_id").fill_null(NULL_ID).to_numpy()
                raw, sizes = frame(ids, counts, keys)
                out.write(raw)
                n = len(counts)
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([name] * n), "row": np.arange(row, row + n), "offset": offset + np.cumsum(sizes) - sizes,
                    "length": sizes.astype(np.int64), "doc_id": batch.column("doc_id"), "n_tokens": counts})
                row, offset = row + n, offset + len(raw)
        store.move(part, f"{top}/{name}")

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if partitions:
        rows = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    index = rows.mapInArrow(write, "file string, row long, offset long, length long, doc_id long, n_tokens long")
    index.write.parquet(f"{data}-index")
    return TokenFiles(data, index.sparkSession.read.parquet(f"{data}-index"))

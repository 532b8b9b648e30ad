"""Token ids as length-delimited binary records with an offset index.

A record is its payload's length (8 bytes), the masked checksum of that
length (4), the payload, and the payload's masked checksum (4), all little
endian. The payload is the document's id (8 bytes) followed by its token ids,
2 bytes each where the vocabulary allows and else 4. The index gives file,
offset and length of every record, so single records can be read in any order.

Null and empty texts are records that hold the end id alone. Repeated rows
are repeated records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oohreach.llm.files import NULL_ID, TokenFiles, located, write_token_files
from oohreach.session import materialize
from oohreach.sources.versions import path_exists


def masked_crc(raw: bytes) -> int:
    """A CRC-32 turned by 15 bits plus a constant, so that a checksum of checksums stays useful."""
    crc = zlib.crc32(raw)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame_records(id_type: str) -> object:
    """A function that frames the ids of several documents as records."""
    def frame(ids: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> tuple[bytes, np.ndarray]:
        if len(ids) and ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"token id {ids.max()} does not fit into {id_type}")
        raw, width, out, at = ids.astype(id_type).tobytes(), np.dtype(id_type).itemsize, [], 0
        for n, key in zip((counts * width).tolist(), keys.tolist(), strict=True):
            payload = key.to_bytes(8, "little", signed=True) + raw[at:at + n]
            length = len(payload).to_bytes(8, "little")
            out += [length, masked_crc(length).to_bytes(4, "little"), payload, masked_crc(payload).to_bytes(4, "little")]
            at += n
        return b"".join(out), counts * width + 24

    return frame


def read_record(stream: object, id_type: str) -> tuple[int, np.ndarray] | None:
    """The next record's document id and token ids; None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_crc(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError("a record's length is damaged")
    payload = stream.read(int.from_bytes(head[:8], "little"))
    if masked_crc(payload) != int.from_bytes(stream.read(4), "little"):
        raise ValueError("a record's payload is damaged")
    return int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload, id_type, offset=8)


def write_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, partitions: int, id_type: str = "<u2") -> TokenFiles:
    """Write ``docs`` as records in doc_id order, with an index of them."""
    return write_token_files(docs, tokenizer_file, end_id, folder, frame_records(id_type), partitions)


def read_records(spark: SparkSession, folder: str, id_type: str = "<u2") -> DataFrame:
    """Read every record back from the files alone.

    One row per record: doc_id, start (ids in all records before it), n_tokens
    and the CRC-32 of its ids as 32-bit numbers. A missing folder has no records.
    """
    schema = "path string, doc_id long, before long, n_tokens long, ids_crc32 long"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema).selectExpr("doc_id", "before as start", "n_tokens", "ids_crc32")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = located(path)
                keys, counts, sums = [], [], []
                with store.open_input_stream(place, buffer_size=1 << 20) as stream:
                    while (record := read_record(stream, id_type)) is not None:
                        key, ids = record
                        keys.append(None if key == NULL_ID else key)
                        counts.append(len(ids))
                        sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                sizes = np.array(counts, np.int64)
                yield pa.RecordBatch.from_pydict({"path": pa.array([path] * len(keys), pa.string()), "doc_id": pa.array(keys, pa.int64()),
                                                  "before": np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": np.array(sums, np.int64)})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path")
    spread = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    content = materialize(files.repartition(spread, "path").mapInArrow(read, schema))
    held = content.groupBy("path").agg(F.sum("n_tokens").alias("held"))
    starts = held.select("path", (F.sum("held").over(Window.orderBy("path")) - F.col("held")).alias("file_start"))
    return content.join(F.broadcast(starts), "path").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")

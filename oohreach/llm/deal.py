"""Sending numpy columns between tasks.

Hash tables of a corpus hold one short entry per word or passage. Sent as
single rows, each entry would carry far more row overhead than data. Here a
task packs all entries that go to one partition into one row of binary
columns, Spark shuffles those rows by partition number, and the receiving
task gets plain arrays back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

@dataclass
class Ragged:
    """Entries of different lengths: each is ``data[start:end]``. They arrive joined, so send their lengths too."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


Columns = dict[str, np.ndarray | Ragged]


def pack(part: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """One row for each partition number in ``part``, holding its entries of every column."""
    order = np.argsort(part.astype(np.uint16 if part.size and part.max() < 65536 else np.int64), kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    edges = np.concatenate([[0], cuts, [len(part)]]) if len(part) else np.zeros(1, np.int64)
    out = {"part": pa.array(part[edges[:-1]].astype(np.int32), pa.int32())}
    for name, values in columns.items():
        if isinstance(values, Ragged):
            size = (values.end - values.start)[order]
            raw = pa.py_buffer(take_ranges(values.data, values.start[order], values.end[order]))
            cuts = np.concatenate([[0], np.cumsum(size)])[edges]
            out[name] = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(cuts), raw]).cast(pa.binary())
            continue
        values = np.ascontiguousarray(values[order])
        width = values.dtype.itemsize * int(np.prod(values.shape[1:]))
        raw = pa.py_buffer(values)
        out[name] = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64) * width), raw]).cast(pa.binary())
    return pa.RecordBatch.from_pydict(out)


def unpack(batches: Iterator[pa.RecordBatch], types: dict[str, np.dtype]) -> Columns:
    """All entries of a partition, joined to one array per column, with ``part`` repeated for each.

    The last column must have one fixed-width value for each entry.
    """
    parts, got = [], {name: [] for name in types}
    for batch in batches:
        lengths = None
        for name, kind in types.items():
            column = batch.column(name).cast(pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            raw = column.buffers()[2]
            data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
            got[name].append(np.frombuffer(data.tobytes(), kind))
            lengths = np.diff(offsets) // np.dtype(kind).itemsize
        parts.append(np.repeat(batch.column("part").to_numpy(), lengths))
    joined = {name: np.concatenate(x) if x else np.zeros(0, types[name]) for name, x in got.items()}
    return {"part": np.concatenate(parts) if parts else np.zeros(0, np.int32), **joined}


def deal(df: DataFrame, send: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, Columns]]],
         types: dict[str, str], receive: Callable[[Columns], Iterator[pa.RecordBatch]], schema: str,
         partitions: int) -> DataFrame:
    """Run ``send`` on each batch of df, shuffle what it yields by partition, run ``receive`` on each partition.

    Both functions depend on their input alone, so a lost task can be run again anywhere.
    """
    def out(batches):
        for batch in batches:
            for part, columns in send(batch):
                if len(part):
                    yield pack(part, columns)

    def back(batches):
        got = unpack(batches, {name: np.dtype(kind) for name, kind in types.items()})
        if len(got["part"]):
            yield from receive(got)

    packed = df.mapInArrow(out, "part int, " + ", ".join(f"{name} binary" for name in types))
    return packed.repartition(partitions, "part").mapInArrow(back, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def take_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The ranges ``data[start:end]`` one after the other."""
    size = end - start
    return data[np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)]


def by_key(packed: DataFrame, types: dict[str, str], value: str, partitions: int) -> DataFrame:
    """Gather packed entries to one row for each ``key``: the key and all its ``value`` entries as bytes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = unpack(batches, {name: np.dtype(kind) for name, kind in types.items()})
        order = np.argsort(got["key"], kind="stable")
        key, values = got["key"][order], got[value][order]
        edge = np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key)) if len(key) else np.zeros(1, np.int64)
        for some in np.array_split(np.arange(len(edge) - 1), max(1, len(key) // 1_000_000)):
            if len(some):
                low, high = edge[some[0]], edge[some[-1] + 1]
                offsets = pa.py_buffer((np.append(edge[some], high) - low) * values.dtype.itemsize)
                column = pa.Array.from_buffers(pa.large_binary(), len(some), [None, offsets, pa.py_buffer(np.ascontiguousarray(values[low:high]))])
                yield pa.RecordBatch.from_pydict({"key": key[edge[some]], value: column.cast(pa.binary())})

    return packed.repartition(partitions, "part").mapInArrow(gather, f"key long, {value} binary")

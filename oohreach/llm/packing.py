"""Packing token sequences of documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces; what is left over is
the first piece. How many pieces there are of each length is all that the plan
needs, and this histogram has one number for each length, however large the
corpus is. The plan is a list of patterns, lengths that fill a sequence
together, each with the number of times it is used:

1. Enumerate the patterns of one, two and three documents that fill a sequence.
2. Fit how often each is used to the histogram, by least squares without
   negative numbers, and round. Part of the pieces is left to the next step.
3. Pack the remaining pieces, the longest piece first, each sequence
   filled up with the lengths that fit it best.

The pieces of a length are then numbered, and the number says which sequence
and which place in it a piece takes. Null and empty texts are a piece of the
end id alone, repeated rows are packed like others, and no rows give no
sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.llm.encode import encoder
from oohreach.llm.order import number_rows

# Part of the fitted patterns that is used, and part of the shortest pieces that they are fitted to;
# it grows to all pieces at half a sequence. The rest fills gaps, which short pieces do best.
FITTED_SHARE = 0.8
SHORT_SHARE = 0.3

# A pattern and how many sequences use it.
Plan = list[tuple[tuple[int, ...], int]]


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start (the document's ids before it),
    length, the CRC-32 of its ids as 32-bit numbers and, with ``keep_ids``,
    those numbers as bytes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = encoder(tokenizer_file).encode(batch.column("text"), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            # The first piece takes what full pieces leave.
            first = counts - (pieces - 1) * capacity
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            low = ((np.cumsum(counts) - counts)[row] + start) * 4
            parts = [raw[a:b] for a, b in zip(low.tolist(), (low + length * 4).tolist(), strict=True)]
            out = {"doc_id": batch.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start, "length": length,
                   "ids_crc32": np.fromiter(map(zlib.crc32, parts), np.int64, len(parts))}
            yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array(map(bytes, parts), pa.binary())} if keep_ids else {}))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def full_patterns(counts: np.ndarray, most: int = 200_000) -> np.ndarray:
    """Rows of three lengths that fill a sequence, made of lengths that occur; 0 stands for no document.

    Of very long sequences, evenly spaced patterns are taken, about ``most`` of them.
    """
    capacity = len(counts) - 1
    step = max(1, capacity * capacity // (12 * most))
    longest, middle = (x.ravel() for x in np.meshgrid(np.arange(1, capacity + 1), np.arange(0, capacity + 1, step), indexing="ij"))
    shortest = capacity - longest - middle
    right = (longest >= middle) & (middle >= shortest) & (shortest >= 0)
    patterns = np.stack([longest[right], middle[right], shortest[right]], axis=1)
    return patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each pattern so that their lengths come nearest to the pieces they are for, by least squares, never below 0.

    Multiplicative updates keep every number positive and never enlarge the error.
    """
    target = counts * np.minimum(1, np.linspace(SHORT_SHARE, 2 - SHORT_SHARE, len(counts)))
    target[0] = 0
    weight = (patterns > 0).astype(float)
    wanted = (target[patterns] * weight).sum(axis=1)
    repeats = np.full(len(patterns), target.sum() / max(1.0, weight.sum()))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), (repeats[:, None] * weight).ravel(), len(counts))
        repeats *= wanted / np.maximum((used[patterns] * weight).sum(axis=1), 1e-12)
    return repeats


def fill(gap: int, left: np.ndarray) -> list[int]:
    """Lengths that fill ``gap`` best: one or two that fill it exactly, else the longest that fits, and so on."""
    out, left = [], left.copy()
    while gap:
        if left[gap]:
            return [*out, gap]
        lower = np.arange(1, gap // 2 + 1)
        pairs = lower[(left[lower] > 0) & (left[gap - lower] > (lower == gap - lower))]
        if len(pairs):
            return [*out, int(gap - pairs[0]), int(pairs[0])]
        fitting = np.flatnonzero(left[1:gap + 1])
        if not len(fitting):
            return out
        out.append(int(fitting[-1]) + 1)
        left[out[-1]] -= 1
        gap -= out[-1]
    return out


def plan_sequences(counts: np.ndarray) -> Plan:
    """Patterns and their repeats that hold exactly ``counts[n]`` pieces of each length n."""
    left, plan = counts.copy(), []

    def use(pattern: tuple[int, ...], times: int) -> None:
        lengths, each = np.unique(pattern, return_counts=True)
        times = min(times, int((left[lengths] // each).min()))
        if times > 0:
            left[lengths] -= each * times
            plan.append((pattern, times))

    patterns = full_patterns(counts)
    if len(patterns):
        # Rounding running totals keeps the sum; patterns in a row have lengths close to each other.
        totals = np.floor(FITTED_SHARE * np.cumsum(fit_repeats(patterns, counts)) + 0.5).astype(np.int64)
        repeats = np.diff(totals, prepend=0)
        for k in np.flatnonzero(repeats):
            use(tuple(int(x) for x in patterns[k] if x), int(repeats[k]))
    capacity = len(counts) - 1
    while len(longest := np.flatnonzero(left)):
        first = int(longest[-1])
        left[first] -= 1
        rest = fill(capacity - first, left)
        left[first] += 1
        use((first, *rest), int(left[first]))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with the ``sequence_id`` and ``offset`` that each takes.

    ``pieces`` is read twice, so it should be stored. Sorted rows go to ``folder``.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]

    slots, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in plan_sequences(counts):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    # A few numbers for each pattern, however many pieces there are.
    plan = pieces.sparkSession.sparkContext.broadcast((table[:, 0] << 48 | table[:, 1], table[:, 1], table[:, 2], table[:, 3]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, since, first, offset = plan.value
        for batch in batches:
            rank = batch.column("place").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(first[at] + rank - since[at]), pa.array(offset[at])], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return number_rows(pieces, "length", ["doc_id", "piece"], folder).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence as bytes, from packed pieces that kept theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate(F.transform("parts", lambda x: x.ids), F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, folder: str, keep_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and pack them; stored pieces go to ``folder``."""
    cut_documents(docs, tokenizer_file, end_id, capacity, keep_ids).write.parquet(f"{folder}/pieces")
    return pack_pieces(docs.sparkSession.read.parquet(f"{folder}/pieces"), capacity, f"{folder}/sorted")

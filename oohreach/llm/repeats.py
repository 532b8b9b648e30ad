"""Passages that also stand in a document with a smaller id.

Texts are sequences of symbols, words or bytes. A passage is a window of fifty
consecutive symbols; two documents share one if all its symbols are equal.
The smallest hash of the short runs in a window is its mark, so equal windows
have equal marks wherever they stand. Neighbouring windows with one mark form
a segment.

First, the marks that only one document has drop out, and copies of a segment
are traced to the smallest document that has it. Then each different segment
goes to the shard of its mark, where an index over the shard's segments finds
the windows that start in a smaller document. Every window meets all its
copies in one shard, so no document is compared with every shard, and a
passage that very many documents share is sent and indexed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.llm.deal import Columns, Ragged, by_key, deal, pack, shuffle_partitions, take_ranges
from oohreach.llm.scan import BYTE_VALUES, CHUNK_BYTES, mix, run_hashes, text_chunks, window_starts, words_of

WINDOW = 50

# Finds repeats in a shard. Gets symbols, where each distinct segment begins in
# them (with the end), the rank of its smallest document and its mark; returns
# segment, start and end of ranges whose windows all stand in a segment of
# smaller rank.
Finder = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class Symbols:
    """What a text's symbols are, and how long the runs are whose hashes mark windows."""

    words: bool
    run: int

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all texts, each text's first one, and the byte range of each symbol."""
        if self.words:
            words = words_of(data, bounds)
            return words.hash, words.first, words.start, words.end
        place = np.arange(len(data))
        return data, bounds, place, place + 1


def hashed(symbols: np.ndarray) -> np.ndarray:
    """Symbols as 64-bit values; words already are."""
    return BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:-(width - size)], x[width - size:]) if size < width else x


def segments(symbols: np.ndarray, first: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and mark of every segment."""
    at = window_starts(first, WINDOW)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    start = np.arange(len(symbols) - run + 1)
    hashes = run_hashes(hashed(symbols), start, start + run)
    # Of equal hashes the first counts: the low bits hold the place.
    place_bits = np.uint64(28)
    least = sliding_least(hashes >> place_bits << place_bits | start.astype(np.uint64), WINDOW - run + 1)[at]
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)]))
    closes = np.append(opens[1:], len(at)) - 1
    return at[opens], at[closes] + WINDOW, hashes[place[opens]]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two values."""
    return mix(a + mix(b))


# Bits of a segment's content hash that tell segments of one mark apart.
_CONTENT = np.uint64((1 << 48) - 1)
# Lowest bit of a segment's name: set if a smaller document has the same segment.
_COPY = np.uint64(1)


def _join_ranges(start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending ranges with those of a text joined where they touch."""
    opens = np.flatnonzero(np.concatenate([[True], (start[1:] > end[:-1]) | (doc[1:] != doc[:-1])]))
    return start[opens], end[np.append(opens[1:], len(start)) - 1], doc[opens]


def _low_bytes(values: np.ndarray, width: int) -> np.ndarray:
    return np.frombuffer(values.tobytes(), np.uint8).reshape(-1, 8)[:, :width]


def _from_bytes(raw: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 8), np.uint8)
    out[:, :width] = raw.reshape(-1, width)
    return out.view(np.uint64).ravel()


def repeated_ranges(docs: DataFrame, kind: Symbols, find: Finder) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, row_key) with repeats: key and symbol ranges to remove, as bytes."""
    parts = shuffle_partitions(docs)

    def chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, keys = batch.column("doc_id").to_numpy(), batch.column("row_key").to_numpy()
        for low, high, data, bounds in text_chunks(batch.column("text")):
            symbols, first, begin, end = kind.read(data, bounds)
            a, b, mark = segments(symbols, first, kind.run)
            content = run_hashes(hashed(symbols), a, b) & _CONTENT
            yield low, high, data, begin, end, first, a, b, mark, content, np.searchsorted(first, a, "right") - 1, ids[low:high], keys[low:high]

    def shard(mark: np.ndarray) -> np.ndarray:
        return ((mark >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)

    def name(mark: np.ndarray, content: np.ndarray) -> np.ndarray:
        """A segment's name; the low 40 bits of its mark and its shard stand for the mark."""
        short = (mark & np.uint64((1 << 40) - 1)) | shard(mark).astype(np.uint64) << np.uint64(40)
        return _pair(short, content) & ~_COPY

    # Marks and contents of each document's segments, to find marks that several documents have.
    def send_marks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        for *_, mark, content, doc, ids, keys in chunks(batch):
            _, one = np.unique(_pair(_pair(mark, content), doc.astype(np.uint64)), return_index=True)
            one.sort()
            yield shard(mark[one]), {"low": _low_bytes(mark[one], 5), "content": _low_bytes(content[one], 6), "id": ids[doc[one]], "key": keys[doc[one]]}

    def shared_marks(got: Columns) -> Iterator[pa.RecordBatch]:
        mark = _from_bytes(got["low"], 5) | got["part"].astype(np.uint64) << np.uint64(40)
        content = _from_bytes(got["content"], 6)
        order = np.lexsort((got["id"], content, mark))
        mark, content, ids, keys = mark[order], content[order], got["id"][order], got["key"][order]
        new_mark = np.concatenate([[True], mark[1:] != mark[:-1]])
        new = new_mark | np.concatenate([[True], content[1:] != content[:-1]])
        opens, group = np.flatnonzero(new_mark), np.cumsum(new_mark) - 1
        several = (np.minimum.reduceat(ids, opens) != np.maximum.reduceat(ids, opens))[group]
        copy = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        # A segment that is the only one of its mark has no other to be compared with.
        differ = (np.add.reduceat(new.astype(np.int64), opens) > 1)[group]
        keep = np.flatnonzero(several & (copy | differ))
        names = (_pair(mark[keep], content[keep]) & ~_COPY) | copy[keep].astype(np.uint64)
        for some in np.array_split(np.arange(len(keep)), max(1, len(keep) // 500_000)):
            if len(some):
                own = keys[keep[some]]
                yield pack((own.view(np.uint64) % np.uint64(parts)).astype(np.int64), {"mark": names[some], "key": own})

    compared = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    marks = by_key(deal(compared, send_marks, {"low": "u1", "content": "u1", "id": "<i8", "key": "<i8"}, shared_marks, "part int, mark binary, key binary", parts),
                   {"mark": "<u8", "key": "<i8"}, "mark", parts)

    # Different segments with such marks, each to the shard of its mark. Copies are removed as they are.
    def send_segments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Columns]]:
        shared = batch.column("mark").to_pylist()
        for low, high, data, begin, end, first, a, b, mark, content, doc, ids, keys in chunks(batch):
            lists = [np.frombuffer(x, np.uint64) for x in shared[low:high]]
            names = np.concatenate(lists)
            known = _pair(names & ~_COPY, np.repeat(np.arange(high - low, dtype=np.uint64), [len(x) for x in lists]))
            order = np.argsort(known)
            own = _pair(name(mark, content), doc.astype(np.uint64))
            at = order[np.minimum(np.searchsorted(known[order], own), len(known) - 1)]
            found, copy = known[at] == own, (names[at] & _COPY).astype(bool)

            def columns(start: np.ndarray, stop: np.ndarray, doc: np.ndarray, content: np.ndarray, text: Ragged) -> Columns:
                return {"bytes": text, "length": (text.end - text.start).astype(np.int32), "content": content, "size": (stop - start).astype(np.int32),
                        "at": (start - first[doc]).astype(np.int32), "id": ids[doc], "key": keys[doc]}

            if (one := found & copy).any():
                start, stop, of = _join_ranges(a[one], b[one], doc[one])
                nothing = np.zeros(len(start), np.int64)
                yield (keys[of].view(np.uint64) % np.uint64(parts)).astype(np.int64), columns(start, stop, of, nothing.view(np.uint64), Ragged(data, nothing, nothing))
            if (one := found & ~copy).any():
                start, stop = a[one], b[one]
                yield shard(mark[one]), columns(start, stop, doc[one], content[one], Ragged(data, begin[start], end[stop - 1]))

    def spans(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
        packed = (start.astype(np.uint64) << np.uint64(32)) | end.astype(np.uint64)
        for some in np.array_split(np.arange(len(keys)), max(1, len(keys) // 500_000)):
            if len(some):
                yield pack((keys[some].view(np.uint64) % np.uint64(parts)).astype(np.int64), {"span": packed[some], "key": keys[some]})

    def search(got: Columns) -> Iterator[pa.RecordBatch]:
        got["at"], got["size"], got["stop"] = got["at"].astype(np.int64), got["size"].astype(np.int64), np.cumsum(got["length"], dtype=np.int64)
        copy = got["length"] == 0
        yield from spans(got["key"][copy], got["at"][copy], (got["at"] + got["size"])[copy])
        content, ids, keys, at, size, length, stop = (got[x][~copy] for x in ("content", "id", "key", "at", "size", "length", "stop"))
        if not len(ids):
            return

        # Each distinct segment is indexed once, under the smallest document that has it.
        order = np.lexsort((ids, content))
        new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
        one = order[new]
        of = np.zeros(len(ids), np.int64)
        of[order] = np.cumsum(new) - 1
        rank = np.unique(ids[one], return_inverse=True)[1]
        stop, length = stop[one], length[one].astype(np.int64)
        symbols, marks, edges = [], [], np.concatenate([[0], np.cumsum(size[one])])
        for some in np.array_split(np.arange(len(one)), max(1, int(length.sum()) // CHUNK_BYTES)):
            raw = take_ranges(got["bytes"], stop[some] - length[some], stop[some])
            read, first, _, _ = kind.read(raw, np.concatenate([[0], np.cumsum(length[some])]))
            symbols.append(read)
            marks.append(segments(read, first, kind.run)[2])
        segment, start, end = find(np.concatenate(symbols), edges, rank, np.concatenate(marks))

        # Rows with one id may hold the same segment; each gets what the search found.
        order = np.argsort(segment, kind="stable")
        segment, start, end = segment[order], start[order], end[order]
        low, high = np.searchsorted(segment, of, "left"), np.searchsorted(segment, of, "right")
        which, owner = take_ranges(np.arange(len(segment)), low, high), np.repeat(np.arange(len(ids)), high - low)
        yield from spans(keys[owner], at[owner] + start[which], at[owner] + end[which])

    # The same shuffle of the texts serves this join and the last one in with_ranges.
    marked = docs.join(marks.withColumnRenamed("key", "row_key"), "row_key").select("doc_id", "text", "row_key", "mark")
    types = {"bytes": "u1", "length": "<i4", "content": "<u8", "size": "<i4", "at": "<i4", "id": "<i8", "key": "<i8"}
    return by_key(deal(marked, send_segments, types, search, "part int, span binary, key binary", parts), {"span": "<u8", "key": "<i8"}, "span", parts)


def with_ranges(docs: DataFrame, kind: Symbols, find: Finder) -> DataFrame:
    """``docs`` as (doc_id, text, span), where ``span`` holds start << 32 | end of each range to remove."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = repeated_ranges(keyed, kind, find).withColumnRenamed("key", "row_key")
    return keyed.join(found, "row_key", "left").select("doc_id", "text", "span")


def span_ranges(spans: list[bytes | None], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of several texts, whose symbols begin at ``first``, as places among all symbols."""
    lists = [np.frombuffer(x or b"", np.uint64) for x in spans]
    shift = np.repeat(first[:len(lists)], [len(x) for x in lists])
    every = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return (every >> np.uint64(32)).astype(np.int64) + shift, (every & np.uint64(0xFFFFFFFF)).astype(np.int64) + shift

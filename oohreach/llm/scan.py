"""Vectorised scanning of text columns inside tasks.

An Arrow text column is one long byte buffer with offsets. The helpers here
find words, hash them and hash runs of words with a fixed number of numpy
passes over that buffer, so no Python code runs per row or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; one longer text is still taken whole.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base or of its inverse, modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        base = int(_BASE) if kind == "up" else pow(int(_BASE), -1, 1 << 64)
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[kind] = have = np.multiply.accumulate(have)
    return have[:n]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", len(values) + 1)[start] + (end - start).astype(np.uint64))


WHITE_SPACE = b" \t\n\x0b\x0c\r"
_ALNUM = set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | set(range(128, 256))
NOT_SPACE = np.array([b not in WHITE_SPACE for b in range(256)])
ALNUM = np.array([b in _ALNUM for b in range(256)])

# A random value for each byte; in the folded table A-Z share the values of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@dataclass
class Words:
    """Words of several texts: byte range, hash and text of each, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, bounds) of consecutive rows; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(n, max(low + 1, high))
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def runs_of(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true places; a run never crosses a bound."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words_of(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE,
             values: np.ndarray = BYTE_VALUES) -> Words:
    """The words of the texts that ``bounds`` cuts from ``data``."""
    start, end = runs_of(is_word[data], bounds)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(start, end, run_hashes(values[data], start, end), doc, first)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Start of every window of ``size`` consecutive words that lies within one text."""
    room = np.maximum(np.diff(first) - size + 1, 0)
    total = int(room.sum())
    return np.arange(total) + np.repeat(first[:-1] - (np.cumsum(room) - room), room)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth)[:-1] > 0


def joined_words(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end, doc = words.start[keep], words.end[keep], words.doc[keep]
    # Copy every word with a space after it, then leave out the last space of each text.
    size = end - start + 1
    edge = np.concatenate([[0], np.cumsum(size)])
    take = np.arange(edge[-1]) + np.repeat(start - edge[:-1], size)
    out = data[np.minimum(take, len(data) - 1)] if len(data) else data
    out[edge[1:] - 1] = 32
    cut = edge[np.searchsorted(doc, np.arange(len(words.first)))]
    full = np.diff(cut) > 0
    solid = np.ones(len(out), bool)
    solid[cut[1:][full] - 1] = False
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(np.diff(cut) - full)]).astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(cut) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(out[solid]))]).cast(pa.string())

"""Removing repeated passages of words, found with a compressed index of each shard.

The index is the Burrows-Wheeler transform of a shard's segments in a wavelet
matrix of packed bits. Backward search extends a match to the left one word at
a time and keeps the smallest document that has it, which gives matching
statistics against all smaller documents. Ranges of fifty words and more are
reported.

Null and empty texts have no words. Rows without an id are kept whole and
never compared. Repeated rows have the same id, so they leave each other alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oohreach.llm.repeats import WINDOW, Symbols, span_ranges, with_ranges
from oohreach.llm.scan import covered, text_chunks, words_of


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the length that is sorted."""
    n, width = len(text), 1
    rank = text.astype(np.int64)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(0, n - width)] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.zeros(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        width *= 2
        if rank[order[-1]] == n - 1 or width > 2 * n:
            return order


class WaveletIndex:
    """Backward search over numbered words; number 0 closes a segment."""

    def __init__(self, text: np.ndarray, rank: np.ndarray) -> None:
        order = suffix_order(text)
        last = text[order - 1]
        self.n, self.bits = len(text), max(1, int(text.max()).bit_length())
        counts = np.bincount(text, minlength=int(text.max()) + 1)
        self.before = np.cumsum(counts) - counts
        self.levels, self.zeros, self.base = [], [], np.zeros(len(counts), np.int64)
        for bit in reversed(range(self.bits)):
            one = (last >> bit & 1).astype(bool)
            packed = np.zeros((self.n // 64 + 2) * 8, np.uint8)
            raw = np.packbits(one, bitorder="little")
            packed[:len(raw)] = raw
            packed = packed.view(np.uint64)
            self.levels.append((packed, np.cumsum(np.concatenate([[0], np.bitwise_count(packed[:-1])]), dtype=np.int64)))
            self.zeros.append(self.n - int(one.sum()))
            last = np.concatenate([last[~one], last[one]])
        self.base = self._walk(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        # Smallest rank in any range of the order, from ranges of each power of two.
        self.least = [rank[order].astype(np.int32)]
        while 2 ** len(self.least) <= self.n:
            half, x = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(x[:-half], x[half:]))

    def _walk(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for (packed, blocks), zeros, bit in zip(self.levels, self.zeros, reversed(range(self.bits)), strict=True):
            block = at >> 6
            inside = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = blocks[block] + np.bitwise_count(inside)
            at = np.where(word >> bit & 1, zeros + ones, at - ones)
        return at

    def smallest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - 2 ** int(k)])
        return out

    def reach(self, text: np.ndarray, start: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How far left of ``end``, at most to ``start``, the words also stand in a segment of smaller rank."""
        left = end.copy()
        active, low, high = np.arange(len(end)), np.zeros(len(end), np.int64), np.full(len(end), self.n)
        while len(active):
            word = text[left[active] - 1]
            both = self._walk(np.concatenate([word, word]), np.concatenate([low, high])) + np.tile(self.before[word] - self.base[word], 2)
            low, high = both[:len(active)], both[len(active):]
            alive = high > low
            alive[alive] = self.smallest(low[alive], high[alive]) < rank[active[alive]]
            active, low, high = active[alive], low[alive], high[alive]
            left[active] -= 1
            more = left[active] > start[active]
            active, low, high = active[more], low[more], high[more]
        return left


def search_index(symbols: np.ndarray, bounds: np.ndarray, rank: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each segment that also stand in segments of smaller documents."""
    numbers = np.unique(symbols, return_inverse=True)[1] + 1
    size = np.diff(bounds)
    segment = np.repeat(np.arange(len(size)), size)
    text = np.zeros(len(numbers) + len(size), np.int64)
    text[np.arange(len(numbers)) + segment] = numbers
    begin = bounds[:-1] + np.arange(len(size))
    stop = begin + size
    index = WaveletIndex(text, np.repeat(rank, size + 1))

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    active, start = np.arange(len(size)), begin.copy()
    while len(active):
        # The first open window of each segment; where it fails, no window holds the words that failed.
        end = start + WINDOW
        left = index.reach(text, start, end, rank[active])
        hit = left == start
        # A window that is found is made as long as it can be, by halving what is left.
        good, bad = end[hit], stop[active[hit]] + 1
        trial = bad - 1
        while (open_ := np.flatnonzero(bad - good > 1)).size:
            reached = index.reach(text, start[hit][open_], trial[open_], rank[active[hit]][open_]) == start[hit][open_]
            good[open_[reached]] = trial[open_[reached]]
            bad[open_[~reached]] = trial[open_[~reached]]
            trial = (good + bad) // 2
        found.append((active[hit], start[hit] - begin[active[hit]], good - begin[active[hit]]))
        start = left.copy()
        start[hit] = good - WINDOW + 1
        more = start + WINDOW <= stop[active]
        active, start = active[more], start[more]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


WORDS = Symbols(words=True, run=10)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, the words left, joined by spaces."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("span").to_pylist()
            for low, high, data, bounds in text_chunks(batch.column("text")):
                words = words_of(data, bounds)
                gone = covered(*span_ranges(spans[low:high], words.first), len(words.start))
                # Copy the kept words, each followed by a space, then leave out every text's last space.
                start, end, doc = words.start[~gone], words.end[~gone], words.doc[~gone]
                size = end - start + 1
                edge = np.concatenate([[0], np.cumsum(size)])
                out = np.full(int(edge[-1]), 32, np.uint8)
                steps = np.arange(int(size.sum()) - len(size)) - np.repeat(edge[:-1] - np.arange(len(size)), size - 1)
                out[np.repeat(edge[:-1], size - 1) + steps] = data[np.repeat(start, size - 1) + steps]
                raw, cut = out.tobytes(), edge[np.searchsorted(doc, np.arange(high - low + 1))]
                kept = [raw[a:max(a, b - 1)] for a, b in zip(cut[:-1], cut[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(low, high - low), "n_words": words.counts.astype(np.int64),
                    "n_removed": np.bincount(words.doc[gone], minlength=high - low).astype(np.int64),
                    "kept": pa.array(kept, pa.binary()).cast(pa.string()), "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]})

    return with_ranges(docs, WORDS, search_index).mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")

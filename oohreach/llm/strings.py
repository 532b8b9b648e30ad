"""Removing repeated byte strings, found with a transform that is built column by column.

A shard's segments are short strings. Each round puts one more symbol in front
of every string's sorted suffix: the transform lists, in suffix order, the
symbol before each suffix, so one stable pass over it by symbol gives the order
of the suffixes that are one symbol longer. When all strings are used up,
suffixes with fifty common first bytes stand side by side.

Null texts are empty. Rows without an id are kept whole and never compared.
Repeated rows have the same id, so they leave each other alone. A removed range
may cut a character in two, so what is left is bytes, not text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oohreach.llm.deal import take_ranges
from oohreach.llm.repeats import WINDOW, Symbols, span_ranges, with_ranges
from oohreach.llm.scan import covered, runs_of, text_chunks


def column_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes of the strings in ``text`` in order. A 0 precedes each string and stands nowhere else; ``ends`` is where each stops."""
    place = ends.astype(np.int32)
    while True:
        transform = text[place - 1]
        longer = np.flatnonzero(transform)
        order = longer[np.argsort(transform[longer], kind="stable")]
        if len(order) + len(ends) == len(place):
            return place[len(ends):]
        place = np.concatenate([ends.astype(np.int32), place[order] - 1])


def search_columns(symbols: np.ndarray, bounds: np.ndarray, rank: np.ndarray, marks: np.ndarray,
                   together: int = 2_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of each segment that also stand in segments of smaller documents.

    Equal windows have equal marks, so strings are taken in groups of about
    ``together`` with all those of a mark in one group.
    """
    size, by_mark = np.diff(bounds), np.argsort(marks, kind="stable")
    opens = np.flatnonzero(np.concatenate([[True], np.diff(marks[by_mark]) != 0]))
    cuts = np.unique(np.append(opens[np.searchsorted(opens, np.arange(0, len(marks), together), "right") - 1], len(marks)))
    found = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        own = by_mark[low:high]
        ends = np.cumsum(size[own] + 1)
        text = np.zeros(int(ends[-1]) + WINDOW, np.uint16)
        string = np.repeat(np.arange(len(own)), size[own])
        # Bytes count from 1, as a text may hold the byte 0.
        text[np.arange(len(string)) + string + 1] = take_ranges(symbols, bounds[own], bounds[own + 1]).astype(np.uint16) + 1

        order = column_order(text, ends)
        string = np.searchsorted(ends, order, "left")
        whole = order + WINDOW <= ends[string]
        order, string = order[whole], string[whole]
        # Whole windows hold no mark, so their symbols differ in the low byte.
        windows = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint8), WINDOW)
        first = np.flatnonzero(np.concatenate([[True], (windows[order[1:]] != windows[order[:-1]]).any(1)]))
        least = np.repeat(np.minimum.reduceat(rank[own][string], first), np.diff(np.append(first, len(order))))
        hit = np.zeros(len(text), bool)
        hit[order[least < rank[own][string]]] = True
        start, end = runs_of(hit, np.array([0, len(hit)]))
        string = np.searchsorted(ends, start, "left")
        begin = ends[string] - size[own][string]
        found.append((own[string], start - begin, end - 1 + WINDOW - begin))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


BYTES = Symbols(words=False, run=16)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("span").to_pylist()
            for low, high, data, bounds in text_chunks(batch.column("text")):
                gone = covered(*span_ranges(spans[low:high], bounds), len(data))
                start, _ = runs_of(gone, bounds)
                left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
                raw = data[~gone].tobytes()
                kept = [raw[a:b] for a, b in zip(left[:-1], left[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(low, high - low), "n_bytes": np.diff(bounds), "n_removed": np.diff(bounds) - np.diff(left),
                    "n_spans": np.diff(np.searchsorted(start, bounds)), "kept": pa.array(kept, pa.binary()),
                    "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]})

    return with_ranges(docs, BYTES, search_columns).mapInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

"""Runs: stretches of a text that repeat themselves with a period of one or more words.

A run is a longest stretch whose words equal those one period further on, at
least twice the period long. All runs of a text are found by their Lyndon
roots: for either order of the words, the longest Lyndon word at each place
reaches up to the next smaller suffix, and every run has such a word as its
root. How far the period holds to the right of a root and to the left is the
longest common extension of two places. A suffix tree of the words, built by
Ukkonen's method, answers it through the lowest common ancestor of two leaves,
and a tree of the reversed words does so to the left. Ancestors are looked up
in constant time in an Euler tour of the tree.

Trees are built only for stretches that can hold a run: a run of ``least``
words and more is covered by windows of half that length, each of which stands
twice in the same stretch. This leaves out most of an ordinary text and no
run. A null text has no words; texts of any length are searched as a whole.
Rows keep their number, repeated rows too, and other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oohreach.llm.scan import covered, joined_words, mix, run_hashes, runs_of, text_chunks, window_starts, words_of


class SuffixTree:
    """Suffix tree of a sequence of small numbers, for longest common extensions of its suffixes."""

    def __init__(self, word: list[int]) -> None:
        # A number that occurs nowhere else ends the text, so every suffix has a leaf of its own.
        self.n = len(word)
        self._build([*word, 0])
        self._tour()

    def _build(self, text: list[int]) -> None:
        """Ukkonen's construction: one letter at a time, with a suffix link from each inner node.

        Node 0 is the root. An edge has the number of its lower node, which begins at ``start`` and ends before ``end``.
        """
        size, n = max(text) + 1, len(text)
        start, end, link, child = [0], [0], [0], {}
        node = edge = length = pending = 0
        for at, letter in enumerate(text):
            pending += 1
            last = 0
            while pending:
                if not length:
                    edge = at
                key = node * size + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(at)
                    end.append(n)
                    link.append(0)
                    if last:
                        link[last] = node
                    last = 0
                else:
                    low = start[below]
                    span = min(end[below], at + 1) - low
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[low + length] == letter:
                        if last and node:
                            link[last] = node
                        length += 1
                        break
                    split = len(start)
                    start += [low, at]
                    end += [low + length, n]
                    link += [0, 0]
                    child[key] = split
                    child[split * size + letter] = split + 1
                    start[below] = low + length
                    child[split * size + text[low + length]] = below
                    if last:
                        link[last] = split
                    last = split
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self.below = np.fromiter(child.values(), np.int64, len(child))
        self.above, self.letter = np.divmod(keys, size)
        self.start, self.end = np.array(start), np.array(end)

    def _tour(self) -> None:
        """Order the leaves as an Euler tour meets them, and keep the depth of the node between neighbours."""
        count = len(self.start)
        order = np.lexsort((self.letter, self.above))
        children, first = self.below[order], np.searchsorted(self.above[order], np.arange(count + 1)).tolist()
        lengths, children = (self.end - self.start).tolist(), children.tolist()
        rank, between, low = np.zeros(self.n + 1, np.int64), [], 0
        stack = [(0, 0, 0)]
        leaves = []
        while stack:
            node, depth, turn = stack.pop()
            # ``turn`` is the depth of the ancestor at which the tour turned into this branch.
            depth += lengths[node]
            low, high = first[node], first[node + 1]
            if low == high:
                leaves.append(self.n + 1 - depth)
                between.append(turn)
                continue
            for k in range(high - 1, low, -1):
                stack.append((children[k], depth, depth))
            stack.append((children[low], depth, turn))
        self.order = np.array(leaves)
        rank[self.order] = np.arange(len(leaves))
        self.rank = rank
        # Least depth over 2 ** k neighbours from each place on.
        self.least = [np.array(between, np.int64)]
        while 2 ** len(self.least) <= len(between):
            half, x = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(x[:-half], x[half:]))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes at ``a`` and ``b``, which differ, have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - 2 ** int(k)])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank; the length if there is none."""
    out, stack = [len(rank)] * len(rank), []
    for k, value in enumerate(rank):
        while stack and rank[stack[-1]] > value:
            out[stack.pop()] = k
        stack.append(k)
    return np.array(out, np.int64)


def runs_in(word: np.ndarray) -> np.ndarray:
    """All runs of a sequence as rows of start, end and period, in this order."""
    letters = (np.unique(word, return_inverse=True)[1] + 1).tolist()
    n = len(letters)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    ahead, back = SuffixTree(letters), SuffixTree(letters[::-1])
    place, rank, found = np.arange(n), ahead.rank[:n], []
    # Reversing the order of words reverses the ranks. Only suffixes that begin others keep
    # theirs, and they matter for runs up to the end of the text, which the first order finds.
    for root in (next_smaller(rank.tolist()), next_smaller((-rank).tolist())):
        a, b = place[root < n], root[root < n]
        left, inner = np.zeros(len(a), np.int64), a > 0
        left[inner] = back.extension(n - a[inner], n - b[inner])
        right = ahead.extension(a, b)
        found.append(np.stack([a - left, b + right, b - a], axis=1)[left + right >= b - a])
    return np.unique(np.concatenate(found), axis=0)


def stretches(hashes: np.ndarray, first: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Ranges of words that can hold a run of at least two windows; ``first`` says where each text begins.

    All windows of such a run stand twice in it, or lie between two that do. So only places under windows that
    stand twice in a range are kept, until no range changes.
    """
    start = window_starts(first, window)
    shape, bounds = run_hashes(hashes, start, start + window), first
    while len(start):
        own = np.searchsorted(bounds, start, "right").astype(np.uint64)
        again = np.unique(shape + mix(own), return_inverse=True, return_counts=True)
        twice = again[2][again[1]] > 1
        if twice.all() and bounds is not first:
            break
        start, shape = start[twice], shape[twice]
        inside = covered(start, start + window, len(hashes))
        low, high = runs_of(inside, first)
        bounds = np.unique(np.concatenate([low, high]))
    return list(zip(low.tolist(), high.tolist(), strict=True)) if len(start) else []


_RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find all runs of ``least`` words and more in ``docs`` (doc_id, text), and write each run once.

    One row per document: doc_id, n_words, runs (start, length and period in
    words, by start, then period) and ``kept``, the text without the words that
    lie in a run after its first period, joined by single spaces.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in text_chunks(batch.column("text")):
                words = words_of(data, bounds)
                found = [np.zeros((0, 3), np.int64)]
                for begin, end in stretches(words.hash, words.first, least // 2):
                    if end - begin >= least:
                        found.append(runs_in(words.hash[begin:end]) + [begin, begin, 0])
                runs = np.concatenate(found)
                start, end, period = runs[(runs[:, 1] - runs[:, 0] >= least)].T
                gone = covered(start + period, end, len(words.start))
                doc = words.doc[start]
                fields = [pa.array(x) for x in (start - words.first[doc], end - start, period)]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(high - low + 1)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(low, high - low), "n_words": words.counts.astype(np.int64),
                                                  "runs": lists, "kept": joined_words(data, words, ~gone)})

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, runs {_RUNS}, kept string")

"""Encoding whole texts to token ids with a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from oohreach.llm.deal import take_ranges
from oohreach.llm.scan import BYTE_VALUES, run_hashes, text_chunks

_GRAPH = np.array([33 <= b <= 126 for b in range(256)])


def pieces_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their ids: at their starts and before words.

    Byte-level tokenizers keep a space with the word after it, so they never
    join a visible character to a following space, nor white space before the
    last space to a visible character after it.
    """
    cut = data == 32
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = _GRAPH[data[:-1]], _GRAPH[data[1:]]
    cut &= before | after
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class PieceTable:
    """Finds the number of a piece by its 64-bit hash, for many pieces at a time.

    An open-addressing table in numpy: a piece stands in the first free slot from its hash on.
    """

    def __init__(self, memory: int) -> None:
        size = 1 << (2 * memory - 1).bit_length()
        self.mask, self.hashes, self.numbers = np.uint64(size - 1), np.zeros(size, np.uint64), np.full(size, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        slot = (hashes & self.mask).astype(np.int64)
        numbers = self.numbers[slot]
        open_ = np.flatnonzero((self.hashes[slot] != hashes) & (numbers >= 0))
        while len(open_):
            slot[open_] = slot[open_] + 1 & int(self.mask)
            numbers[open_] = self.numbers[slot[open_]]
            open_ = open_[(self.hashes[slot[open_]] != hashes[open_]) & (numbers[open_] >= 0)]
        return numbers

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Store pieces that are not in the table; no hash may come twice."""
        slot = (hashes & self.mask).astype(np.int64)
        while len(slot):
            free = self.numbers[slot] < 0
            self.numbers[slot[free]], self.hashes[slot[free]] = numbers[free], hashes[free]
            left = self.numbers[slot] != numbers
            slot, hashes, numbers = slot[left] + 1 & int(self.mask), hashes[left], numbers[left]


class Encoder:
    """Encodes each distinct piece of text once and remembers up to ``memory`` pieces, then those met again lately.

    With ``plain``, a special token's name inside a text is encoded as the characters it consists of.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False, memory: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.memory = Tokenizer.from_file(tokenizer_file), memory
        if self.tokenizer.normalizer is not None or type(self.tokenizer.pre_tokenizer).__name__ != "ByteLevel":
            raise ValueError("only byte-level tokenizers without a normalizer keep their ids when texts are cut into words")
        special = {number: token for number, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.mark = next(((token.content, number) for number, token in special.items() if not (token.lstrip or token.rstrip)), ("", -1))
        self.plain, self.apart = plain, [token.content for token in special.values()] if plain else [self.mark[0]]
        self._keep(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _keep(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember these pieces and no others."""
        self.table, self.count, self.used = PieceTable(self.memory), len(hashes), len(ids)
        self.hashes, self.again = np.zeros(self.memory, np.uint64), np.zeros(self.memory, bool)
        self.edges, self.ids = np.zeros(self.memory + 1, np.int64), np.zeros(max(1 << 16, 2 * len(ids)), np.uint32)
        self.hashes[:self.count], self.edges[1:self.count + 1], self.ids[:self.used] = hashes, np.cumsum(sizes), ids
        self.table.add(hashes, np.arange(self.count, dtype=np.int32))

    def _make_room(self, new: int) -> None:
        """Forget pieces that did not come again, and all if the others fill more than half of the memory."""
        kept = np.flatnonzero(self.again[:self.count])
        if 2 * len(kept) > self.memory or len(kept) + new > self.memory:
            kept = kept[:0]
        low, high = self.edges[kept], self.edges[kept + 1]
        self._keep(self.hashes[kept], high - low, take_ranges(self.ids, low, high))

    def _encode(self, pieces: list[str], together: int = 100) -> list[np.ndarray]:
        """Ids of each piece. Pieces go to the library in groups, held apart by a special token."""
        mark, mark_id = self.mark
        if not mark or any(name in piece for piece in pieces for name in self.apart):
            self.tokenizer.encode_special_tokens = self.plain
            found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            self.tokenizer.encode_special_tokens = False
            return found
        found = []
        for k in range(0, len(pieces), together):
            ids = np.array(self.tokenizer.encode_batch_fast([mark + mark.join(pieces[k:k + together])], add_special_tokens=False)[0].ids, np.uint32)
            edges = [*np.flatnonzero(ids == mark_id).tolist(), len(ids)]
            found += [ids[a + 1:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return found

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = self._encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, new = self.count, int(lengths.sum())
        while len(self.ids) < self.used + new:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + new] = np.concatenate(found)
        self.hashes[n:n + len(found)], self.edges[n + 1:n + len(found) + 1] = hashes, self.used + np.cumsum(lengths)
        self.table.add(hashes, np.arange(n, n + len(found), dtype=np.int32))
        self.count, self.used = n + len(found), self.used + new

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and how many each has."""
        ids, counts = [], []
        for _, _, data, bounds in text_chunks(column):
            start = pieces_of(data, bounds)
            end = np.append(start[1:], len(data))[:len(start)]
            hashes = run_hashes(BYTE_VALUES[data], start, end)
            at = self.table.find(hashes)
            self.again[at[at >= 0]] = True
            missing = np.flatnonzero(at < 0)
            if len(missing):
                new, first = np.unique(hashes[missing], return_index=True)
                if self.count + len(new) > self.memory or self.used > 16 * self.memory:
                    self.memory = max(self.memory, len(hashes))
                    self._make_room(len(new))
                    missing = np.flatnonzero(self.table.find(hashes) < 0)
                    new, first = np.unique(hashes[missing], return_index=True)
                first, raw = missing[first], data.tobytes()
                self._learn(new, [raw[a:b].decode() for a, b in zip(start[first], end[first], strict=True)])
                at = self.table.find(hashes)
            low, size = self.edges[at], self.edges[at + 1] - self.edges[at]

            # Room for every piece, and for one end id after each text.
            text = np.searchsorted(bounds, start, "right") - 1
            put = np.cumsum(size) - size + text
            total = int(size.sum()) + len(bounds) - 1
            out = np.full(total, end_id, np.uint32)
            steps = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(put, size) + steps] = self.ids[np.repeat(low, size) + steps]
            ids.append(out)
            counts.append(np.bincount(text, weights=size, minlength=len(bounds) - 1).astype(np.int64) + 1)
        return (np.concatenate(ids), np.concatenate(counts)) if ids else (np.zeros(0, np.uint32), np.zeros(0, np.int64))


@cache
def encoder(tokenizer_file: str, plain: bool = False) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(tokenizer_file, plain)

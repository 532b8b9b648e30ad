"""Packed sequences hold every id once, and are about as few as a plain best-fit packing needs."""

import bisect
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from oohreach.llm import packing

END, CAPACITY = 2, 64


def best_fit(counts):
    """Number of sequences when each piece, longest first, goes where it leaves the least room."""
    room, n, capacity = [], 0, len(counts) - 1
    for length in range(capacity, 0, -1):
        for _ in range(int(counts[length])):
            at = bisect.bisect_left(room, length)
            n += at == len(room)
            bisect.insort(room, (room.pop(at) if at < len(room) else capacity) - length)
    return n


@pytest.mark.parametrize("kind", ["even", "long", "short", "few lengths", "one length", "none", "single pieces"])
def test_plan_uses_every_piece_once(kind):
    rng = np.random.default_rng(3)
    counts = {"even": rng.integers(0, 300, 257), "long": np.where(np.arange(257) > 128, 50, 0), "short": np.where(np.arange(257) < 20, 900, 0),
              "few lengths": np.where(np.arange(257) % 50 == 49, 5000, 0), "one length": np.where(np.arange(257) == 100, 10**9, 0),
              "none": np.zeros(257, np.int64), "single pieces": rng.integers(0, 2, 257)}[kind].astype(np.int64)
    counts[0] = 0
    used = np.zeros_like(counts)
    plan = packing.plan_sequences(counts)
    for pattern, times in plan:
        assert sum(pattern) <= 256 and times > 0
        np.add.at(used, list(pattern), times)
    assert (used == counts).all()
    sequences, total = sum(times for _, times in plan), int((counts * np.arange(257)).sum())
    if kind == "one length":
        assert sequences == 10**9 // 2
    else:
        assert sequences <= max(best_fit(counts) * 1.01, -(-total // 256) * 1.005) + 2


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_hold_whole_documents(table, texts, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed = packing.pack_documents(table(texts), tokenizer_file, END, CAPACITY, str(tmp_path), keep_ids=True)
    rows, sequences = packed.collect(), {row.sequence_id: row.ids for row in packing.join_sequences(packed).collect()}
    held, docs = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
        assert sequences[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)] == row.ids
        held[row.sequence_id].append((row.offset, row.length))
        docs[row.doc_id].append((row.piece, row.start, row.length, row.ids))
    for parts in held.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= CAPACITY
    want = defaultdict(list)
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4")
        cuts = [0, *range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)]
        want[doc_id] += [(k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    assert {k: sorted(x) for k, x in docs.items()} == {k: sorted(x) for k, x in want.items()}


def test_nothing_is_packed_into_nothing(table, tokenizer_file, tmp_path):
    assert packing.pack_documents(table([]), tokenizer_file, END, CAPACITY, str(tmp_path)).isEmpty()

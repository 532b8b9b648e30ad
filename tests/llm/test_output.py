"""Mixes against their targets, and token files against direct encoding."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from oohreach.llm import mixing, records
from oohreach.llm.files import write_token_files
from oohreach.llm.encode import Encoder
from oohreach.llm.separators import count_document_tokens, count_tokens_by_id, flat_frame, write_flat_files

END = 2


def test_targets_share_by_weight_and_stop_at_the_limit():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.source_targets([10, 100, 190], [5, 2, 1], 3) == [30.0, 180.0, 90.0]
    assert mixing.source_targets([0, 50], [5, 2], 3) == [0.0, 50.0]
    assert mixing.source_targets([], [], 3) == []


@pytest.mark.parametrize("budget", [0, 1, 7, 50, 163, 10_000])
def test_budget_is_met_as_nearly_as_lengths_allow(budget):
    lengths, counts = np.array([3, 5, 11, 40]), np.array([6, 4, 3, 2])
    take = mixing.fit_budget(lengths, counts, budget)
    sums = {0}
    for length, count in zip(lengths, counts, strict=True):
        sums = {s + k * int(length) for s in sums for k in range(count + 1)}
    assert (take >= 0).all() and (take <= counts).all()
    assert int((take * lengths).sum()) == max(s for s in sums if s <= budget)


@pytest.mark.parametrize("share", [0.1, 0.4, 0.9])
def test_single_copies_of_all_lengths_fill_a_budget(share):
    lengths, counts = np.unique(np.random.default_rng(1).integers(1, 800, 300), return_counts=True)
    budget = int(share * (lengths * counts).sum())
    take = mixing.fit_budget(lengths, counts, budget, further=2)
    assert (take <= counts).all() and (take * lengths).sum() == budget
    assert abs(budget / take.sum() - np.average(lengths, weights=counts)) < 120


def test_further_copies_close_a_gap():
    assert mixing.fit_budget(np.array([4, 30]), np.array([1, 1]), 12, further=2).tolist() == [3, 0]


def test_mix(docs, texts, found):
    mixed = mixing.mix_sources(docs).selectExpr("row.doc_id", "row.source", "size", "source_size", "target", "size * copies as taken").collect()
    assert sorted(((row.doc_id, row.size) for row in mixed), key=repr) == sorted(((k, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for k, t in texts), key=repr)
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for row in mixed:
        words[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert 0 <= row.taken <= 3 * row.size
    assert all(row.source_size == words[row.source] for row in mixed)
    order = sorted(words, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == pytest.approx(mixing.source_targets([words[s] for s in order], [(5, 2, 1)[k % 3] for k in range(len(order))], 3))
    # A document longer than a source's target cannot be part of it, and repeated rows of up to 400 words are taken together.
    reachable = {s: min(target[s], sum(3 * row.size for row in mixed if row.source == s and row.size <= target[s])) for s in order}
    assert all(abs(taken[s] - reachable[s]) <= 400 for s in order), (taken, target)
    again = mixing.mix_sources(docs.repartition(3)).selectExpr("row.doc_id", "row.source", "size", "source_size", "target", "size * copies as taken")
    assert found(again, *again.columns) == sorted(map(tuple, mixed), key=repr)


def test_mix_of_nothing(table):
    assert mixing.mix_sources(table([])).isEmpty() and mixing.mixed_documents(table([(1, None), (2, "")])).isEmpty()


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(texts, tokenizer_file, end, plain=False):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    tokenizer.encode_special_tokens = plain
    for doc_id, text in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, (x[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")
        yield doc_id, start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)


SPACES = [(900, "  two  spaces \n\n and\tmore  "), (901, " '' 's it's  'll 　x"), (902, "a  <|endoftext|> b"), (903, "12 345 67,8\n 9"), (904, "\n \n  x \r\n"), (905, "  wide    gaps")]


def test_records_hold_the_ids_of_whole_texts(spark, table, texts, tokenizer_file, tmp_path, found):
    rows = texts + SPACES
    written = records.write_records(table(rows), tokenizer_file, END, str(tmp_path), 4)
    assert found(records.read_records(spark, written.folder), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(encoded(rows, tokenizer_file, END), key=repr)


def test_damaged_records_are_noticed(table, tokenizer_file, tmp_path):
    written = records.write_records(table([(1, "some words"), (2, "more words")]), tokenizer_file, END, str(tmp_path), 1)
    row = written.index.orderBy("offset").collect()[1]
    path = f"{written.folder}/{row.file}"
    with open(path, "r+b") as stream:
        stream.seek(row.offset + 22)
        stream.write(b"\xff")
    with open(path, "rb") as stream:
        records.read_record(stream, "<u2")
        with pytest.raises(ValueError, match="payload"):
            records.read_record(stream, "<u2")


def test_separators_count_documents_across_files(spark, tmp_path):
    # Ids made up for the test; 9 closes a document.
    files = [[1, 2, 9, 3], [4, 4], [], [9, 9, 5, 9], [6, 7]]
    for k, ids in enumerate(files):
        (tmp_path / f"{k}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    counts = count_document_tokens(spark, str(tmp_path), 9).orderBy("number").collect()
    assert [tuple(row) for row in counts] == [(0, 0, 3), (1, 3, 4), (2, 7, 1), (3, 8, 2), (4, 10, 2)]


@pytest.mark.parametrize("partitions", [4, None])
def test_flat_files_count_like_the_encoder(spark, table, texts, tokenizer_file, tmp_path, partitions):
    # Some texts hold the separator's name.
    rows = texts + SPACES + [(906, "<|endoftext|>"), (907, "x<|endoftext|><|endoftext|>y")]
    files = write_token_files(table(rows), tokenizer_file, 50256, str(tmp_path), flat_frame, partitions, plain=True)
    counts = count_document_tokens(spark, files.folder, 50256).orderBy("start").collect()
    want = [x[1:3] for x in encoded(rows, tokenizer_file, 50256, plain=True)]
    if partitions:
        assert [(row.start, row.n_tokens) for row in counts] == want
    else:
        assert sorted(row.n_tokens for row in counts) == sorted(n for _, n in want)


def test_flat_files_name_their_documents(spark, table, tokenizer_file, tmp_path, found):
    rows = [(k, " word" * (k % 7)) for k in range(60)]
    counts = count_tokens_by_id(spark, write_flat_files(table(rows), tokenizer_file, 50256, str(tmp_path / "some")), 50256)
    assert found(counts, "doc_id", "n_tokens") == sorted(((k, k % 7 + 1) for k, _ in rows), key=repr)
    nothing = write_flat_files(table([]), tokenizer_file, 50256, str(tmp_path / "none"))
    assert count_tokens_by_id(spark, nothing, 50256).isEmpty()
    assert records.read_records(spark, str(tmp_path / "missing")).isEmpty()


def test_encoder_with_little_memory_keeps_its_ids(texts, tokenizer_file):
    column = pa.array([text for _, text in texts + SPACES])
    small, large = Encoder(tokenizer_file, memory=50), Encoder(tokenizer_file)
    for part in (column, column.slice(3, 40), column.slice(100), column):
        for a, b in zip(small.encode(part, END), large.encode(part, END), strict=True):
            assert (a == b).all()


def test_ids_that_do_not_fit_are_refused():
    with pytest.raises(ValueError, match="70000"):
        records.frame_records("<u2")(np.array([5, 70_000], np.uint32), np.array([2]), np.array([1]))

"""Repeated passages and strings against a brute-force search for every window."""

import hashlib
import re

import pytest

from oohreach.llm import passages, strings

WINDOW = 50


def removed(texts, symbols_of):
    """For each text its symbols and whether a window that a smaller id has covers each."""
    symbols = [symbols_of(text or "") for _, text in texts]
    first = {}
    for (doc_id, _), own in zip(texts, symbols, strict=True):
        for k in range(len(own) - WINDOW + 1) if doc_id is not None else ():
            window = own[k:k + WINDOW]
            window = window if isinstance(window, bytes) else tuple(window)
            first[window] = min(first.get(window, doc_id), doc_id)
    for (doc_id, _), own in zip(texts, symbols, strict=True):
        gone = [False] * len(own)
        for k in range(len(own) - WINDOW + 1) if doc_id is not None else ():
            window = own[k:k + WINDOW]
            if first[window if isinstance(window, bytes) else tuple(window)] < doc_id:
                gone[k:k + WINDOW] = [True] * WINDOW
        yield doc_id, own, gone


def expected_words(texts):
    for doc_id, words, gone in removed(texts, lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)):
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        yield doc_id, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


def expected_bytes(texts):
    for doc_id, raw, gone in removed(texts, str.encode):
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield doc_id, len(raw), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(raw, gone, strict=True) if not g)).hexdigest()


def test_passages(docs, texts, found):
    assert found(passages.remove_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected_words(texts), key=repr)


def test_strings(docs, texts, found):
    assert found(strings.remove_repeated_strings(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected_bytes(texts), key=repr)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(2, "short"), (None, None)]])
def test_nothing_to_compare(table, rows, found):
    df = table(rows)
    assert found(passages.remove_repeated_passages(df), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected_words(rows), key=repr)
    assert found(strings.remove_repeated_strings(df), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected_bytes(rows), key=repr)


def test_strings_that_hold_byte_zero(table, found):
    shared = "thirty bytes before the middle\x00and thirty bytes that follow."
    rows = [(1, f"one text {shared} ends here"), (2, f"another begins {shared} and goes on"), (3, "\x00" * 70), (4, "z" + "\x00" * 55)]
    got = found(strings.remove_repeated_strings(table(rows)), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == sorted(expected_bytes(rows), key=repr)
    assert got[1][2] >= len(shared)


def test_string_repeated_inside_characters_and_periods(table, found):
    rows = [(1, "ab" * 60), (2, "x" + "ab" * 40 + "y"), (3, "é" * 40), (4, "à" + "é" * 30), (5, "b" * 49), (6, "b" * 200)]
    assert found(strings.remove_repeated_strings(table(rows)), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected_bytes(rows), key=repr)

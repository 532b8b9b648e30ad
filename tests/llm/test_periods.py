"""Runs and what is left of texts, against a search of every period at every place."""

import random
import re

import numpy as np
import pytest

from oohreach.llm import periods


def every_run(word, least):
    """Longest stretches that repeat with their smallest period, by trying all periods from small to large."""
    found = {}
    for period in range(1, len(word) // 2 + 1):
        k = 0
        while k + period < len(word):
            end = k
            while end + period < len(word) and word[end] == word[end + period]:
                end += 1
            if end - k >= period:
                found.setdefault((k, end + period), period)
            k = end + 1
    return sorted((a, b, p) for (a, b), p in found.items() if b - a >= max(least, 2 * p))


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_runs_of_short_words(letters):
    rng = random.Random(letters)
    for _ in range(150):
        word = [rng.randrange(letters) for _ in range(rng.randrange(0, 40))]
        if rng.random() < 0.3:
            word = (word[:7] * 9)[:rng.randrange(60)] + word
        assert periods.runs_in(np.array(word, np.int64)).tolist() == [list(x) for x in every_run(word, 0)], word


def test_extension_is_the_common_part_of_two_suffixes():
    rng = random.Random(1)
    word = [rng.randrange(1, 4) for _ in range(300)]
    tree = periods.SuffixTree(word)
    for _ in range(500):
        a, b = rng.sample(range(300), 2)
        want = next((k for k in range(300 - max(a, b)) if word[a + k] != word[b + k]), 300 - max(a, b))
        assert tree.extension(np.array([a]), np.array([b])).tolist() == [want]


def test_documents(table, texts, found):
    rng = random.Random(8)
    rows = [*texts, (1000, " ".join(["same"] * 3000)), (1001, "a b c " * 2000 + "end"), (1002, "x y " * 5 + "x"), (1003, "x y " * 6), (1004, ("long line of eleven words that comes twice in a row\n") * 2)]
    for k in range(60):
        words = [f"w{rng.randrange(6)}" for _ in range(rng.randrange(1, 90))]
        unit = words[:rng.randrange(1, len(words) + 1)]
        rows.append((2000 + k, " ".join(words + unit * rng.randrange(1, 5) + unit[:3]) + rng.choice(["", "\n", " \t "])))
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) == 3000 and len(set(words)) == 1 else every_run(words, 12) if len(words) < 5000 or doc_id == 1001 else []
        gone = {k for a, b, p in runs for k in range(a + p, b)}
        want.append((doc_id, len(words), [(a, b - a, p) for a, b, p in runs], " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(row.doc_id, row.n_words, [tuple(x) for x in row.runs], row.kept) for row in periods.find_runs(table(rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periods.find_runs(table([])).isEmpty()

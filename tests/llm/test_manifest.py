"""The manifest against a plain tree that is built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from oohreach.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root, and each leaf's siblings (left, right) level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(own):
            low = k // 8 * 8
            paths[leaf].append(("".join(nodes[low:k]), "".join(nodes[k + 1:low + 8])))
        own = [k // 8 for k in own]
        nodes = [digest("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 100, 512, 513, 4097])
def test_positions_follow_the_order_of_completion(n):
    log = []
    for leaf in range(n):
        log.append((0, leaf))
        level = 1
        while level <= manifest.height(n) and ((leaf + 1) % 8**level == 0 or leaf == n - 1):
            log.append((level, leaf // 8**level))
            level += 1
    assert [manifest.log_position(level, index, n) for level, index in log] == list(range(len(log)))


def value(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def expected(rows):
    """Result of check_documents for rows of (doc_id, source, lang, n_chars, text, received)."""
    by_lang = {}
    for row in rows:
        leaf, claim = (digest("".join(map(value, [*row[:4], text]))) for text in row[4:6])
        by_lang.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf, claim))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in sorted(by_lang[x])]) for x in langs]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = []
    for lang, (subroot, paths), top in zip(langs, trees, tops, strict=True):
        for ((known, doc_id), leaf, claim), path in zip(sorted(by_lang[lang]), paths, strict=True):
            node = claim
            for left, right in path + top:
                node = digest(left + node + right)
            out.append((doc_id if known else None, leaf, subroot, root, "".join(a + b for a, b in path + top), node, node == root))
    return sorted(out, key=repr)


def check(spark, found, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string, n long, tree string, steps int")
    got = manifest.check_documents(docs.repartition(4), "received", str(folder))
    got = got.withColumn("proof", F.array_join(F.transform("steps", lambda x: F.concat(x.left, x.right)), ""))
    return found(got, "doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")


def test_every_document_is_proven(spark, found, tmp_path):
    rng = random.Random(2)
    rows = []
    for k in range(9000):
        text = rng.choice([None, "", "Some Text", f"é text {k}"])
        received = text.lower() if text and k % 3 == 0 else text
        lang = "en" if k % 3 else rng.choice([None, "", "de", "fr", "日本", "é"])
        rows.append((k, rng.choice([None, "web"]), lang, rng.choice([None, k]), text, received, k, "tree", 1))
    # Repeated rows, null ids, and a language with a single document.
    rows += [rows[5], rows[5], rows[6], (None, None, None, None, None, None, None, None, None), (70_000, "x", "only", 1, "Alone", "alone", 1, "", 2)]
    got = check(spark, found, tmp_path / "a", rows)
    assert got == expected(rows)
    assert {row[-1] for row in got} == {True, False}


def test_small_tables(spark, found, tmp_path):
    one = [(1, "s", "en", 3, "One", "One", 0, "", 0)]
    assert check(spark, found, tmp_path / "one", one) == expected(one)
    assert check(spark, found, tmp_path / "none", []) == []

"""Classes of near copies against a comparison of all pairs."""

import re

import pytest

from oohreach.llm import similar


def shingles(text):
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(text) for _, text in texts]
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and min(len(sets[a]), len(sets[b])) * 100 >= 75 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return sorted(((doc_id, len(own), least.get(find(k)) if own else doc_id) for k, ((doc_id, _), own) in enumerate(zip(texts, sets, strict=True))), key=repr)


@pytest.mark.parametrize("slices", [None, 1, 5])
def test_classes(docs, texts, found, slices):
    """Many slices spread every group over many tasks."""
    assert found(similar.similar_documents(docs, slices), "doc_id", "n_shingles", "component_id") == expected(texts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, "a")]])
def test_nothing_to_link(table, rows, found):
    assert found(similar.similar_documents(table(rows)), "doc_id", "n_shingles", "component_id") == expected(rows)
    assert similar.keep_one_of_each(table(rows)).count() == len(rows)


def test_one_of_each_class_stays(docs, texts):
    classes = expected(texts)
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.filter("doc_id is not null").select("doc_id").collect()]
    wordless = {doc_id for doc_id, n, _ in classes if not n}
    assert {x for x in ids if x not in wordless} == {c for _, n, c in classes if n}
    assert len([x for x in ids if x not in wordless]) == len({c for _, n, c in classes if n})


def test_only_sets_that_may_have_a_partner_are_compared(table):
    """Texts made up for the test: a common beginning alone makes no near copies."""
    def text(k, n=60):
        return " ".join(["all of them begin with these words"] + [f"w{k}x{i}" for i in range(n)])

    docs = table([(k, text(k)) for k in range(40)] + [(50, text(7)), (51, text(8) + " end"), (52, None)])
    assert {row.text for row in similar.with_neighbours(docs, similar.set_keys(docs)).collect()} == {text(8), text(8) + " end"}

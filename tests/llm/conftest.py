"""Made-up documents for the corpus tests: copies, shared passages and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, part int, size string"


def prose(rng: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text) of some two hundred documents."""
    rng = random.Random(4)
    passage, long_passage = prose(rng, 60), prose(rng, 300)
    out: list[tuple[int | None, str | None]] = []
    for _ in range(90):
        out.append((len(out), " ".join(prose(rng, rng.randrange(5, 160)))))
    for _ in range(40):
        own = prose(rng, rng.randrange(20, 120))
        at = rng.randrange(len(own))
        out.append((len(out), " ".join(own[:at] + (passage if rng.random() < 0.6 else long_passage) + own[at:])))
    # Near copies with a few words changed, in chains that drift apart.
    base = prose(rng, 140)
    for _ in range(30):
        base = list(base)
        base[rng.randrange(len(base))] = f"new{rng.randrange(10**6)}"
        out.append((len(out), " ".join(base)))
    # Exact copies; one copy in upper case.
    out += [(len(out) + k, " ".join(base)) for k in range(12)]
    out.append((len(out), " ".join(base).upper()))
    odd = [None, "", " \n\t ", "word", "one two three four", "one two three four", "Ünï cödé ñ 日本語 " * 12, "é" * 60, "é" * 60,
           "a b " * 80, "x" * 5000, "line one\nline one\n\nline two\r\nline one", "tail\n", "  mit license ", "nul\x00in the middle",
           " ".join(prose(rng, 30_000, 5_000)), " ".join(passage), " ".join(passage[:49]), " ".join(passage[5:55]) + "  " + passage[56]]
    out += [(len(out) + k, text) for k, text in enumerate(odd)]
    out += [out[95], out[95], out[3], (None, " ".join(base)), (None, None), (None, " ".join(base))]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table with more columns, some named like those that the operators make."""
    def make(rows: list[tuple], source=lambda k: None if k % 7 == 0 else f"src{k % 4}"):
        return spark.createDataFrame([(i, t, None if k % 9 == 0 else "en", source(k), None, "row", k, "size") for k, (i, t) in enumerate(rows)], SCHEMA).repartition(5)
    return make


@pytest.fixture(scope="session")
def docs(table, texts):
    return table(texts).cache()


def rows_of(df, *columns: str) -> list[tuple]:
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="session")
def found():
    return rows_of

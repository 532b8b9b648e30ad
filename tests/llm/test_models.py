"""Rule statistics against plain counts, and both fitted models on rows held back."""

import random
import re
from collections import Counter

import pytest

from oohreach.llm import language, quality


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {at for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for at in range(k, k + 5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_rule_statistics(docs, texts, spark, found):
    labels = spark.createDataFrame([(k, k % 5 > 0, None) for k in range(120)], "doc_id long, quality boolean, toxic int")
    judged = quality.judge_documents(docs, quality.fit_quality_rules(docs, labels)).cache()
    names = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    assert found(judged, *names) == sorted(((doc_id, *statistics(text)) for doc_id, text in texts), key=repr)
    assert judged.filter("kept and base_failed").isEmpty()


def test_forest_rejects_what_looks_like_no_other(table, spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "of", "the", "in", str(rng.randrange(900))]) for _ in range(rng.randrange(60, 200)))) for k in range(400)]
    rows += [(1000 + k, " ".join(rng.choice("#*$%&|<>") * rng.randrange(1, 60) + str(rng.random()) for _ in range(80))) for k in range(4)]
    docs, labels = table(rows), spark.createDataFrame([(k, 1) for k in range(200)], "doc_id long, quality int")
    rules = quality.fit_quality_rules(docs, labels)
    kept = {row.doc_id for row in quality.keep_good_documents(docs, rules).select("doc_id").collect()}
    passing = {k for k, text in rows if not statistics(text)[5]}
    assert not {k for k in kept if k >= 1000} and len({k for k in passing if k < 1000} - kept) <= 4


def test_limit_lies_between_good_and_bad(table, spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "of", "the", "in", str(rng.randrange(900))]) for _ in range(rng.randrange(60, 200)))) for k in range(300)]
    # Bad documents with more and more symbols.
    rows += [(1000 + k, " ".join("#" * (k % 10) + str(rng.randrange(10**6)) for _ in range(80))) for k in range(60)]
    docs, labels = table(rows), spark.createDataFrame([(k, int(k < 1000)) for k, _ in rows], "doc_id long, quality int")
    # Few documents for the trees leave the limit to all labelled ones.
    rules = quality.fit_quality_rules(docs, labels, sample_rows=40, margin=1.0)
    scores = {row.doc_id: row.anomaly for row in quality.judge_documents(docs, rules).filter("not base_failed").collect()}
    good = max(score for k, score in scores.items() if k < 1000)
    above = [score for k, score in scores.items() if k >= 1000 and score > good + 0.001]
    assert above and rules.limit == pytest.approx((good + min(above)) / 2, abs=0.001)


def test_no_labels_and_no_documents(table, texts):
    some = table(texts[:30])
    rules = quality.fit_quality_rules(some, None)
    assert quality.judge_documents(some, rules).filter("kept = base_failed").isEmpty()
    empty = table([])
    assert quality.keep_good_documents(empty, quality.fit_quality_rules(empty, None)).isEmpty()


# Short word lists to make up sentences from.
LEXICON = {
    "en": "the house with river and water through between which their because morning light would",
    "de": "das haus mit fluss und wasser durch zwischen welche ihre weil morgen licht würde nicht",
    "fr": "la maison avec rivière et eau entre laquelle leur parce matin lumière voudrait pas une",
}


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(LEXICON[lang].split(), k=rng.randrange(8, 60))), lang) for k in range(600) for lang in [rng.choice(list(LEXICON))]]
    return spark.createDataFrame(rows + [(700, None, "en"), (701, "12 34 --", "en"), (702, "", None), (None, "la maison", None)], "doc_id long, text string, lang string")


def test_languages_of_rows_held_back(spoken):
    model = language.fit_language_model(spoken.filter("doc_id % 4 <> 2"), sample_rows=300)
    found = {row.doc_id: row for row in language.identify_languages(spoken, model).collect()}
    held = [row for row in spoken.filter("doc_id % 4 = 2 and doc_id < 600").collect()]
    assert sum(found[row.doc_id].lang_pred == row.lang for row in held) >= 0.97 * len(held)
    assert [found[k].lang_pred for k in (700, 701, 702)] == ["und"] * 3 and len(found) == spoken.count()
    assert all(0 <= row.score <= 1 for row in found.values())


def test_no_labelled_rows(spoken):
    assert language.fit_language_model(spoken.filter("false")) is None
    assert language.identify_languages(spoken, None).filter("lang_pred = 'und'").count() == spoken.count()

"""License scan and benchmark overlap against plain searches over word lists."""

import re

import pytest

from oohreach.llm import decontaminate, licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def phrase_places(text):
    own, out = words(text), []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        out += [(k, label) for k in range(len(own)) if own[k:k + len(parts)] == parts]
    return len(own), len(out), min(out)[0] if out else None, max(out)[0] if out else None, ",".join(sorted({x for _, x in out}))


# License lines made up for the test.
LICENSED = [
    "Released under the MIT License. MIT license, mit-license!", "see the GNU General Public License version 2 or later", "the Apache\nLicense, Version 2.0",
    "SPDX-License-Identifier: BSD-3-Clause", "permit license", "MIT  licenses", "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit license ", "Mit License\x00mit license", "general public license general public license", "MİT license", "no words of that kind"]


def test_phrases_stand_in_every_place(docs, texts, table, found):
    columns = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    rows = list(enumerate(LICENSED))
    assert found(licenses.license_labels(table(rows)), *columns) == sorted(((k, *phrase_places(text)) for k, text in rows), key=repr)
    assert found(licenses.license_labels(docs), *columns) == sorted(((k, *phrase_places(text)) for k, text in texts), key=repr)
    assert found(licenses.license_labels(table([])), *columns) == []


@pytest.mark.parametrize("number, labels", [(0, "mit"), (1, "gpl,gpl-2.0"), (2, "apache,apache-2.0"), (3, "bsd-3-clause"), (4, ""), (6, "mit"), (11, "")])
def test_rules_add_labels(table, number, labels):
    row = licenses.license_labels(table([(1, LICENSED[number])])).first()
    assert row.labels == labels
    assert (row.score > 0) == bool(labels) and 0 <= row.score <= 1


def matches(pattern):
    """All strings that a pattern of groups, choices, optional parts and digits matches."""
    def choices(at):
        found, own = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, own, at = found + own, [""], at + 1
                continue
            if pattern[at] == "(":
                part, at = choices(at + (3 if pattern.startswith("(?:", at) else 1))
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1:end]), end + 1
            elif pattern.startswith("\\d", at):
                part, at = ["4"], at + 2
            else:
                part, at = [pattern[at]], at + 1
            if pattern[at:at + 1] == "?":
                part, at = [*part, ""], at + 1
            own = [a + b for a in own for b in part]
        return found + own, at
    return choices(0)[0]


def test_every_match_holds_a_keyword():
    for rule in licenses.license_rules():
        for text in matches(rule["pattern"].removesuffix("(?= |\\z)")):
            assert re.fullmatch(rule["pattern"].replace("\\z", "$"), text)
            assert any(keyword in text for keyword in rule["keywords"]), (text, rule)


def test_every_match_passes_the_gates():
    rules = licenses.license_rules()
    gates = licenses.text_gates(rules)
    for rule in rules:
        for text in matches(rule["pattern"].removesuffix("(?= |\\z)")):
            assert any(gate in text for gate in gates), (text, rule)


# Notices made up for the test, none with the word "license", and their labels.
WITHOUT_THE_WORD = {
    "Released under GPL-3.0": "gpl-3.0", "distributed under the MIT": "mit", "Published under the terms of the Apache 2.0": "apache-2.0", "provided under ISC": "isc",
    "available under zlib": "zlib", "Apache 2.0": "apache-2.0", "LGPL 2.1": "lgpl-2.1", "dedicated to the public\n  domain": "public-domain"}

# Names in their less common forms, made up for the test.
OTHER_FORMS = {
    "Licensed under GPL v2": "gpl-2.0", "Licensed under GPL v3": "gpl-3.0", "LGPL v3": "lgpl-3.0", "AGPL v3": "agpl-3.0", "LGPL v2.1": "lgpl-2.1", "MPL v1.1": "mpl-1.1", "MPL v2.0": "mpl-2.0",
    "EPL v2.0": "epl-2.0", "MIT No Attribution License": "mit-0", "FreeBSD license": "bsd-2-clause", "Zero-Clause BSD license": "0bsd"}


@pytest.mark.parametrize("notices", [WITHOUT_THE_WORD, OTHER_FORMS])
def test_notices_in_all_forms(table, found, notices):
    rows = [(k, f"Some words. {text}, and more.") for k, text in enumerate(notices)]
    assert found(licenses.license_labels(table(rows)), "doc_id", "labels") == sorted(enumerate(notices.values()), key=repr)


def overlap(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        size = min(10, len(parts))
        for k in range(len(parts) - size + 1) if parts else ():
            for at in range(len(own) - size + 1):
                if own[at:at + size] == parts[k:k + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(own), len(hit), len(found), sorted(found), bool(hit)


@pytest.mark.parametrize("broadcast_rows", [decontaminate.BROADCAST_ROWS, 0])
def test_every_shared_window_is_found(spark, table, texts, found, broadcast_rows):
    rows = [x for x in texts if len(x[1] or "") < 20_000][:120]
    whole = [text.split() for _, text in rows if text and len(text.split()) > 40]
    items = [(3, " ".join(whole[0][5:30])), (20, " ".join(whole[1][:10]).upper()), (100, " ".join(whole[2][3:12])), (4, whole[3][7]), (5, None), (6, " -- "),
             (7, " ".join(whole[4][:9]) + " other words that nothing else has here"), (None, " ".join(whole[5][10:25])), (3, " ".join(whole[6][1:14])), (8, " ".join(whole[7]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = found(decontaminate.find_contamination(table(rows), benchmark, broadcast_rows), "doc_id", "n_words", "n_hit", "n_items", "items", "contaminated")
    assert got == sorted(((doc_id, *overlap(text, items)) for doc_id, text in rows), key=repr)
    clean = decontaminate.drop_contaminated(table(rows), benchmark)
    assert clean.count() == sum(not overlap(text, items)[4] for _, text in rows)


def test_no_benchmark_and_no_documents(spark, table, texts):
    nothing = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert decontaminate.find_contamination(table(texts[:9]), nothing).filter("not contaminated and n_items = 0").count() == 9
    assert decontaminate.find_contamination(table([]), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("text, label", [
    ("Licensed under GPLv2", "gpl-2.0"), ("GPLv3", "gpl-3.0"), ("CC BY-SA 4.0", "cc-by-sa"), ("SPDX-License-Identifier: CC-BY-4.0", "cc-by"),
    ("SPDX-License-Identifier: BSL-1.0", "boost"), ("Creative Commons Attribution-ShareAlike 4.0 International", "cc-by-sa"),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"), ("distributed under python", ""), ("distributed under the Python license", "python"),
])
def test_common_forms_of_notices(table, text, label):
    found = licenses.license_labels(table([(1, f"word {text} word")])).first().labels.split(",")
    assert label in found


def test_many_notices_in_one_text(table):
    row = licenses.scan_licenses(table([(1, "see the mit license now " * 20_000)])).selectExpr("n_words", "size(phrases) as n", "phrases[19999].start as last", "size(detections) as d").first()
    assert tuple(row) == (100_000, 20_000, 99_997, 20_000)

"""License scan: ordered signature rules over whole texts, in native expressions.

Every license has a name pattern, and each name is looked for in several
wordings: identifier tags, notices and the bare name. A rule's regular
expression runs only on texts that hold one of its keywords. Where detections
overlap, one that lies inside another of the same or a higher rank is dropped.

Null and empty texts have no words and no labels. Repeated rows are scanned
one by one, each with the same result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oohreach.llm.text import BETWEEN_WORDS, count_words, fold_ascii

# Label, keywords and name pattern of each license. Whatever the pattern matches
# holds one of the keywords, which "|" parts. Texts are lower-cased and their
# words joined by single spaces, so "GPL-2.0" reads "gpl 2 0".
NAMES = [
    ("mit", " mit", r"mit"),
    ("mit-0", " mit 0| mit no attribution", r"mit 0|mit no attribution"),
    ("apache", " apache", r"apache(?: software)?"),
    ("apache-2.0", " apache", r"apache(?: software)?(?: license)?(?: version| v)? ?v?2(?: 0)?"),
    ("apache-1.1", " apache", r"apache(?: software)?(?: license)?(?: version| v)? ?v?1 1"),
    ("gpl", " general public", r"(?:gnu )?general public"),
    ("gpl-2.0", " gpl| general public license", r"(?:gnu )?(?:gpl|general public license)(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3.0", " gpl| general public license", r"(?:gnu )?(?:gpl|general public license)(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl", " lesser general", r"(?:gnu )?lesser general public"),
    ("lgpl-2.1", " lgpl| lesser general public license", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?2 1"),
    ("lgpl-3.0", " lgpl| lesser general public license", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("agpl", " affero", r"(?:gnu )?affero general public"),
    ("agpl-3.0", " agpl| affero general public license", r"(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?v?3(?: 0)?"),
    ("gfdl", " free documentation", r"(?:gnu )?free documentation"),
    ("bsd", " bsd", r"bsd"),
    ("bsd-2-clause", " bsd| freebsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", " bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", " bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", " 0bsd| zero clause bsd", r"(?:0bsd|zero clause bsd)"),
    ("mpl", " mozilla", r"mozilla public"),
    ("mpl-1.1", " mpl| mozilla public license", r"(?:mpl|mozilla public license)(?: version| v)? ?v?1 1"),
    ("mpl-2.0", " mpl| mozilla public license", r"(?:mpl|mozilla public license)(?: version| v)? ?v?2 0"),
    ("epl", " eclipse", r"eclipse public"),
    ("epl-2.0", " epl| eclipse public license", r"(?:epl|eclipse public license)(?: version| v)? ?v?2 0"),
    ("cddl", " common development", r"common development and distribution"),
    ("cpl", " common public", r"common public"),
    ("isc", " isc", r"isc"),
    ("zlib", " zlib", r"zlib(?: libpng)?"),
    ("libpng", " libpng", r"libpng"),
    ("boost", " boost| bsl 1 0", r"(?:boost(?: software)?|bsl 1 0)"),
    ("artistic", " artistic", r"artistic"),
    ("artistic-2.0", " artistic", r"artistic license 2 0"),
    ("python", " python", r"python(?: software foundation)?"),
    ("php", " php", r"php"),
    ("ruby", " ruby", r"ruby"),
    ("openssl", " openssl", r"openssl"),
    ("unlicense", " unlicense", r"unlicense"),
    ("wtfpl", " wtfpl", r"wtfpl"),
    ("ms-pl", " microsoft public", r"microsoft public"),
    ("ms-rl", " microsoft reciprocal", r"microsoft reciprocal"),
    ("eupl", " european union public", r"european union public"),
    ("osl", " open software", r"open software"),
    ("afl", " academic free", r"academic free"),
    ("ofl", " open font", r"(?:sil )?open font"),
    ("odbl", " open database", r"(?:odc )?open database"),
    ("pddl", " public domain dedication", r"(?:odc )?public domain dedication and"),
    ("ncsa", " ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("postgresql", " postgresql", r"postgresql"),
    ("x11", " x11", r"x11"),
    ("qpl", " q public", r"q public"),
    ("upl", " universal permissive", r"universal permissive"),
    ("vim", " vim", r"vim"),
    ("bsl", " business source", r"business source"),
    ("sspl", " server side public", r"server side public"),
    ("elastic", " elastic", r"elastic"),
    ("cc0", " cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", " attribution| cc by", r"(?:(?:creative commons|cc) attribution(?: \d \d)?(?: international| unported| generic)?|cc by(?: \d \d)?)"),
    ("cc-by-sa", " attribution share| cc by sa", r"(?:(?:creative commons|cc) attribution share ?alike(?: \d \d)?(?: international| unported| generic)?|cc by sa(?: \d \d)?)"),
    ("cc-by-nd", " attribution no| cc by nd", r"(?:(?:creative commons|cc) attribution no ?deriv(?:ative)?s(?: \d \d)?(?: international| unported| generic)?|cc by nd(?: \d \d)?)"),
    ("cc-by-nc", " attribution non| cc by nc", r"(?:(?:creative commons|cc) attribution non ?commercial(?: \d \d)?(?: international| unported| generic)?|cc by nc(?: \d \d)?)"),
    ("cc-by-nc-sa", " attribution non| cc by nc sa", r"(?:(?:creative commons|cc) attribution non ?commercial share ?alike(?: \d \d)?(?: international| unported| generic)?|cc by nc sa(?: \d \d)?)"),
]

# Names that are also ordinary words or products; only the word "license" after them makes a notice of them.
PLAIN_WORDS = {"boost", "artistic", "python", "php", "ruby", "openssl", "postgresql", "x11", "vim", "elastic"}

# Wordings around a name: rank (0 is the highest), confidence, fragments of which every match holds one, and pattern.
WORDINGS = [
    (0, 1.0, "licen", r"spdx license identifier (?:{name})"),
    (1, 0.9, "ed under| available under", r"(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[sc]e)?"),
    (1, 0.9, "licen", r"subject to (?:the )?(?:terms of (?:the )?)?(?:{name}) licen[sc]e"),
    (1, 0.8, "licen", r"licen[sc]e (?:is )?(?:the )?(?:{name})"),
    (2, 0.6, "licen", r"(?:{name}) licen[sc]es?"),
]

# Sentences that open or mark a license's own text: label, keyword and pattern.
FULL_TEXTS = [
    ("mit", " permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", " permission to use copy", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", " redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", " without any express", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("gpl", " general public license", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("unlicense", " public domain", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", " public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", " all rights reserved", r"all rights reserved no part of this (?:work|publication|document) may be reproduced"),
]

# Phrases whose every place is reported.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

_RULE = "struct<label:string,keywords:array<string>,pattern:string,rank:int,score:double,phrase:boolean>"
_FOUND = "array<struct<start:bigint,end:bigint,label:string,rank:int,score:double,phrase:boolean>>"


def license_rules() -> list[dict]:
    """All rules in order of rank. Every match holds one of its rule's ``keywords`` and one of its ``gates``."""
    def rule(label: str, keywords: str, pattern: str, rank: int, score: float, gates: str | None = None, phrase: bool = False) -> dict:
        return dict(label=label, keywords=keywords.split("|"), gates=(gates or keywords).split("|"), pattern=f" ({pattern})(?= |\\z)", rank=rank, score=score, phrase=phrase)

    rules = [rule(label, f" {phrase}", phrase, 2, 0.6, phrase=True) for label, phrase in PHRASES.items()]
    rules += [rule(label, keyword, pattern, 0, 1.0) for label, keyword, pattern in FULL_TEXTS]
    for rank, score, gates, wording in WORDINGS:
        strict = wording.replace("(?: licen[sc]e)?", " licen[sc]e")
        rules += [rule(label, keywords, (strict if label in PLAIN_WORDS else wording).format(name=name), rank, score, gates) for label, keywords, name in NAMES]
    # A name that holds the word "license" itself, or that of a family of licenses, needs no words around it.
    rules += [rule(label, keywords, name, 1, 0.7) for label, keywords, name in NAMES if "license" in name or "creative commons" in name]
    return sorted(rules, key=lambda rule: rule["rank"])


def text_gates(rules: list[dict]) -> list[str]:
    """The fewest fragments of which every text with a match of any rule holds one."""
    gates = {gate for rule in rules for gate in rule["gates"]}
    return sorted(gate for gate in gates if not any(other in gate for other in gates - {gate}))


def _n_words(text: Column) -> Column:
    """Words of a piece of normalised text, each of which follows one space."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


# Stands before a match; no word holds it.
_MARK = "\x01"


def _places(words: Column, rule: Column) -> Column:
    """Word range of every match of a rule, null if there is none."""
    matches = F.regexp_extract_all(words, rule.pattern, F.lit(0))
    marked = F.split(F.regexp_replace(words, rule.pattern, F.lit(f" {_MARK}$1")), " ")
    # The text begins with a space, so its first word is the second piece.
    starts = F.filter(F.transform(marked, lambda word, k: F.when(F.startswith(word, F.lit(_MARK)), k - 1)), lambda k: k.isNotNull())
    found = F.zip_with(starts, matches, lambda start, match: F.struct(
        start.cast("long").alias("start"), (start + _n_words(match)).alias("end"), rule.label.alias("label"), rule["rank"].alias("rank"), rule.score.alias("score"), rule.phrase.alias("phrase")))
    return F.when(F.size(matches) > 0, found)


def _outermost(found: Column) -> Column:
    """Drop every detection that lies inside another of the same or a higher rank."""
    ordered = F.array_sort(found, lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start)).when(a.end != b.end, F.signum(b.end - a.end))
                           .otherwise(F.signum((a["rank"] - b["rank"]).cast("double"))).cast("int"))
    nothing = F.lit(-1).cast("long")
    start = F.struct(*[nothing.alias(f"end{rank}") for rank in range(3)], F.lit("").alias("kept"))

    def step(done: Column, one: Column) -> Column:
        reach = F.greatest(done.end0, F.when(one["rank"] >= 1, done.end1).otherwise(nothing), F.when(one["rank"] >= 2, done.end2).otherwise(nothing))
        ends = [F.when(one["rank"] == rank, F.greatest(done[f"end{rank}"], one.end)).otherwise(done[f"end{rank}"]).alias(f"end{rank}") for rank in range(3)]
        # One letter for each detection; growing a list of them would copy it every time.
        return F.struct(*ends, F.concat(done.kept, F.when(reach >= one.end, "-").otherwise("+")).alias("kept"))

    marks = F.split(F.aggregate(ordered, start, step, lambda done: done.kept), "")
    return F.filter(F.zip_with(ordered, marks, lambda one, mark: F.when(mark == "+", one)), lambda one: one.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, the places of ``PHRASES`` and all detections that stand."""
    every_rule = license_rules()
    rules = F.from_json(F.lit(json.dumps(every_rule)), f"array<{_RULE}>")
    folded = F.regexp_replace(fold_ascii(F.col("text")), BETWEEN_WORDS, " ")
    text = docs.select("doc_id", count_words(F.col("text")).alias("n_words"), F.concat(F.lit(" "), F.trim(folded)).alias("words"))
    gate = F.lit(False)
    for fragment in text_gates(every_rule):
        gate = gate | F.contains(F.col("words"), F.lit(fragment))
    gated = text.select("doc_id", "n_words", F.when(gate, F.col("words")).alias("words"))
    held = F.filter(rules, lambda rule: F.exists(rule.keywords, lambda keyword: F.contains(F.col("words"), keyword)))
    every = F.flatten(F.filter(F.transform(held, lambda rule: _places(F.col("words"), rule)), lambda found: found.isNotNull()))
    found = gated.select("doc_id", "n_words", F.coalesce(F.when(F.col("words").isNotNull(), every), F.array().cast(_FOUND)).alias("found"))
    return found.select("doc_id", "n_words", F.filter("found", lambda one: one.phrase).alias("phrases"), _outermost(F.col("found")).alias("detections"))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document with its phrase places and labels in brief."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda one: one.start)
    phrase_labels = F.transform("phrases", lambda one: one.label)
    labels = F.concat(phrase_labels, F.transform("detections", lambda one: one.label))
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(phrase_labels).alias("base_labels"), joined(labels).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda one: one.score)), F.lit(0.0)).alias("score"))

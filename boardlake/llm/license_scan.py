"""License notices in texts, by ordered signature rules behind a keyword gate.

Rules are regexes over a text's lower-case words, joined by single blanks.  A
rule runs only if its keyword occurs.  Where detections overlap, one that lies
within another of the same or a higher priority is suppressed, so that "gnu
lesser general public license" is not also reported as a plain mention of the
general public license.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boardlake.llm.decontamination import word_list
from boardlake.llm.texts import map_texts

# Phrases that are always reported, wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, keyword, and a regex of the names by which the license goes.  Every match
# contains the keyword, so names that have none in common stand in rows of their own.
LICENSES = [
    ("agpl", "affero", r"(gnu )?affero general public licen[sc]e|gnu affero gpl"),
    ("lgpl", "lesser", r"(gnu )?lesser general public licen[sc]e"),
    ("lgpl", "library", r"gnu library general public licen[sc]e"),
    ("fdl", "documentation", r"gnu free documentation licen[sc]e"),
    ("gpl", "gnu", r"gnu (general public licen[sc]e|gpl)"),
    ("apache", "apache", r"apache( software)? licen[sc]e"),
    ("mit", "mit", r"mit licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mit", "x11", r"x11 licen[sc]e"),
    ("mit-0", "attribution", r"mit no attribution( licen[sc]e)?"),
    ("bsd", "bsd", r"((new|modified|revised|simplified|original|[0-4] clause) )?bsd( [0-4] clause)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("edl", "eclipse", r"eclipse distribution licen[sc]e"),
    ("cddl", "development", r"common development and distribution licen[sc]e"),
    ("cpl", "common", r"common public licen[sc]e"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("artistic", "artistic", r"(clarified |perl )?artistic licen[sc]e"),
    ("zlib", "zlib", r"zlib( libpng)? licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e"),
    ("unlicense", "unlicen", r"the unlicen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf", "python", r"python( software foundation)? licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("curl", "curl", r"curl licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa( open source)? licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ofl", "font", r"(sil )?open font licen[sc]e"),
    ("odbl", "database", r"open database licen[sc]e"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e"),
    ("pddl", "dedication", r"public domain dedication and licen[sc]e"),
    ("cecill", "cecill", r"cecill( [abc])?( free software)? licen[sc]e"),
    ("osl", "open", r"open software licen[sc]e"),
    ("afl", "academic", r"academic free licen[sc]e"),
    ("qpl", "q public", r"q public licen[sc]e"),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c (software|document) licen[sc]e"),
    ("bsl", "business", r"business source licen[sc]e"),
    ("sspl", "server", r"server side public licen[sc]e"),
    ("elastic", "elastic", r"elastic licen[sc]e"),
    ("openrail", "rail", r"(bigscience |creativeml )?open ?rail( m| d| s)?( licen[sc]e)?"),
    ("cc0", "cc0", r"cc0"),
    ("cc0", "zero", r"(cc|creative commons) zero"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa"),
    ("cc-by-nc", "nc", r"cc by nc"),
    ("cc-by-nd", "nd", r"cc by nd"),
    ("cc-by-sa", "sa", r"cc by sa"),
    ("cc-by-nc", "commercial", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "share", r"creative commons attribution share ?alike"),
    ("cc-by-nd", "deriv", r"creative commons attribution no ?deriv\w*"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("agpl", "agpl", r"agpl( ?(v|version )?\d( \d)?( only| or later)?)?"),
    ("lgpl", "lgpl", r"lgpl( ?(v|version )?\d( \d)?( only| or later)?)?"),
    ("gpl", "gpl", r"the gpl|gpl ?(v|version )?\d( \d)?( only| or later)?"),
    ("apache", "apache", r"apache v?2 0"),
    ("bsd", "clause", r"bsd [1-4] clause|[1-4] clause bsd"),
    ("mpl", "mpl", r"mpl v?[12] [01]"),
]
# Label, keyword, and a regex of SPDX identifiers and names as short.  Many are
# common words too ("mit" is German for "with"), so they count only where a
# license is expected.
IDENTIFIERS = [
    ("agpl", "agpl", r"agpl( ?v?\d( \d)?)?( only| or later)?"),
    ("lgpl", "lgpl", r"lgpl( ?v?\d( \d)?)?( only| or later)?"),
    ("fdl", "gfdl", r"gfdl( \d \d)?( no invariants| invariants)?( only| or later)?"),
    ("gpl", "gpl", r"gpl( ?v?\d( \d)?)?( only| or later)?"),
    ("apache", "apache", r"apache( ?v?\d( \d)?)?"),
    ("mit", "mit", r"mit"),
    ("mit", "x11", r"x11"),
    ("mit-0", "mit 0", r"mit 0"),
    ("bsd", "bsd", r"0bsd|bsd( [1-4] clause( clear| patent| views)?)?"),
    ("isc", "isc", r"isc"),
    ("mpl", "mpl", r"mpl( ?v?\d( \d)?)?( no copyleft exception)?"),
    ("epl", "epl", r"epl( ?v?\d( \d)?)?"),
    ("cddl", "cddl", r"cddl( \d \d)?"),
    ("cpl", "cpl", r"cpl 1 0"),
    ("eupl", "eupl", r"eupl( \d \d)?"),
    ("artistic", "artistic", r"artistic \d \d( perl| cl8)?"),
    ("zlib", "zlib", r"zlib"),
    ("boost", "bsl", r"bsl 1 0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf", "psf", r"psf 2 0"),
    ("psf", "python", r"python 2 0( 1)?"),
    ("php", "php", r"php 3 01?"),
    ("ruby", "ruby", r"ruby"),
    ("openssl", "openssl", r"openssl"),
    ("curl", "curl", r"curl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ncsa", "ncsa", r"ncsa"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ms-rl", "ms rl", r"ms rl"),
    ("ofl", "ofl", r"ofl( 1 [01]( no rfn| rfn)?)?"),
    ("odbl", "odbl", r"odbl( 1 0)?"),
    ("odc-by", "odc by", r"odc by( 1 0)?"),
    ("pddl", "pddl", r"pddl( 1 0)?"),
    ("cecill", "cecill", r"cecill( [bc]| \d \d)?"),
    ("osl", "osl", r"osl \d \d"),
    ("afl", "afl", r"afl \d \d"),
    ("qpl", "qpl", r"qpl 1 0"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c( 19980720| 20150513)?"),
    ("bsl", "busl", r"busl 1 1"),
    ("sspl", "sspl", r"sspl( 1 0)?"),
    ("elastic", "elastic", r"elastic 2 0"),
    ("cc0", "cc0", r"cc0( 1 0)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd( \d \d)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa( \d \d)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc( \d \d)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd( \d \d)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa( \d \d)?"),
    ("cc-by", "cc by", r"cc by( \d \d)?"),
]
# Ways to state a license, most telling first: priority, words before, words after, certainty.
STATEMENTS = [
    (4, r"(licen[sc]ed|released|distributed|published|available|provided|covered) (under|by|with) (the )?(terms of the )?", r"( (version|v) ?\d+( \d+)*)?", 1.0),
    (3, r"(subject to|governed by|according to|in accordance with|under) (the )?(terms of the )?", r"( (version|v) ?\d+( \d+)*)?", 0.9),
    (2, r"", r" (version|v) ?\d+( \d+)*( or( any)? later)?", 0.8),
    (1, r"", r"", 0.6),
]
# Where identifiers are expected: priority, keyword (else the identifier's own), words before, certainty.
TAGS = [
    (5, "spdx", r"spdx licen[sc]e identifier ", 1.0),
    (5, "org licenses", r"(opensource|spdx) org licenses ", 1.0),
    (4, None, r"(licen[sc]ed|released|distributed|available) under (the )?(terms of the )?", 1.0),
]
# Identifiers that come before another one in an expression, as in "MIT OR Apache-2.0".
_OPERANDS = rf"(({'|'.join(regex for _, _, regex in IDENTIFIERS)})( with( \w+){{1,4}} (exception|note)( \d+)*)? (or|and) (the )?)*"
# Names that are also things one can speak of: after "licensed under" they need the word "license".
THINGS = {"ruby", "vim", "curl", "elastic", "sleepycat"}
# Wording and addresses of licenses that need not be named: label, keyword, regex, certainty.
TEXTS = [
    ("mit", "documentation", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 1.0),
    ("boost", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software", 1.0),
    ("isc", "without fee", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted", 1.0),
    ("postgresql", "written agreement", r"without fee and without a written agreement is hereby granted", 1.0),
    ("bsd", "binary forms", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 1.0),
    ("zlib", "held liable", r"in no event will the authors be held liable for any damages arising from the use of this software", 0.9),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 1.0),
    ("copyleft", "free software", r"free software you can redistribute it and or modify it", 0.8),
    ("copyleft", "free software", r"free software you can redistribute it", 0.7),
    ("licensed", "in compliance", r"you may not use this (file|work) except in compliance with the licen[sc]e", 0.7),
    ("apache", "agreed to in writing", r"required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", 0.9),
    ("apache", "apache org", r"apache org licenses", 1.0),
    ("agpl", "gnu org", r"gnu org licenses agpl", 1.0),
    ("lgpl", "gnu org", r"gnu org( copyleft)? (licenses )?(old licenses )?(lgpl|lesser)", 1.0),
    ("gpl", "gnu org", r"gnu org( copyleft)? (licenses )?(old licenses )?gpl", 1.0),
    ("fdl", "gnu org", r"gnu org licenses fdl", 1.0),
    ("mpl", "mozilla org", r"mozilla org mpl", 1.0),
    ("epl", "eclipse org", r"eclipse org legal epl", 1.0),
    ("boost", "boost org", r"boost org license 1 0", 1.0),
    ("unlicense", "unlicense org", r"unlicense org", 1.0),
    ("ofl", "sil org", r"scripts sil org ofl", 1.0),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero", 1.0),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd", 1.0),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa", 1.0),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc", 1.0),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd", 1.0),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa", 1.0),
    ("cc-by", "creativecommons", r"creativecommons org licenses by", 1.0),
]
# Notices without a license's name: label, keyword, regex, certainty.
NOTICES = [
    ("copyright", "copyright", r"copyright( c)? (19|20)\d\d", 0.5),
    ("copyright", "copyright", r"(c|©) copyright", 0.5),
    ("public-domain", "domain", r"(dedicated to|released into|placed in|in) the public domain", 0.8),
    ("permissive", "permission", r"permission is hereby granted free of charge to any person obtaining a copy", 0.9),
    ("permissive", "redistribution", r"redistribution and use in source and binary forms with or without modification", 0.9),
    ("warranty", "warrant", r"provided as is without (any )?(express or implied )?warrant(y|ies)", 0.5),
    ("proprietary", "proprietary", r"proprietary and confidential", 0.7),
    ("proprietary", "permission", r"(no part of|reproduction|may not be reproduced)( \w+){0,12} without( \w+){0,4} permission", 0.7),
]


# One of these occurs in every text that any rule matches.
_GATE = (
    "licen", "gpl", "wtfpl", "cc0", "cc zero", "cc by", "creative commons", "rail", "mit no attribution",
    "copyright", "public domain", "permission", "redistribution", "warrant", "proprietary",
    "released under", "distributed under", "available under", "apache 2 0", "apache v2 0", "clause", "mpl ",
    "without fee", "held liable", "free software", "agreed to in writing", "gnu org", "mozilla org", "eclipse org", "sil org", "creativecommons",
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    pattern: re.Pattern
    certainty: float
    part: str | int = 0  # the group of the pattern that a detection covers


def signature_rules() -> list[Rule]:
    """All rules, highest priority first: every license in every kind of statement, then notices."""
    made = [
        Rule(label, tag or keyword, priority, re.compile(rf"\b{before}{_OPERANDS}(?P<id>{name})\b"), certainty, "id")
        for priority, tag, before, certainty in TAGS
        for label, keyword, name in IDENTIFIERS
        if tag or label not in THINGS
    ]
    made += [
        Rule(label, keyword, priority, re.compile(rf"\b{before}({name}){after}\b"), certainty)
        for priority, before, after, certainty in STATEMENTS
        for label, keyword, name in LICENSES
    ]
    made += [Rule(label, keyword, 1, re.compile(rf"\b{regex}\b"), certainty) for label, keyword, regex, certainty in TEXTS]
    return made + [Rule(label, keyword, 0, re.compile(rf"\b{regex}\b"), certainty) for label, keyword, regex, certainty in NOTICES]


def detect(joined: str, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of all detections that no other one suppresses, in order."""
    found: list[tuple[int, int, Rule]] = []
    present: dict[str, bool] = {}
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in joined
        if present[rule.keyword]:
            found += [(*m.span(rule.part), rule) for m in rule.pattern.finditer(joined)]
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
    # What lies within another starts no earlier, so the furthest end so far, by priority, decides.
    kept, furthest = [], {}
    for start, end, rule in found:
        if all(end > e for priority, e in furthest.items() if priority >= rule.priority):
            kept.append((start, end, rule))
            furthest[rule.priority] = max(end, furthest.get(rule.priority, 0))
    return kept


def scan_text(text: str, rules: list[Rule]) -> dict:
    """The columns that scan_licenses describes, for one text."""
    words = word_list(text)
    joined = " " + b" ".join(words).decode() + " "
    places = []
    for phrase, label in PHRASES.items():
        at = joined.find(f" {phrase} ")
        while at >= 0:
            places.append((at, label))
            at = joined.find(f" {phrase} ", at + 1)
    found = detect(joined, rules) if any(k in joined for k in _GATE) else []
    base = sorted({label for _, label in places})
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": joined.count(" ", 0, min(places)[0]) if places else None,
        "last_word": joined.count(" ", 0, max(places)[0]) if places else None,
        "base_labels": ",".join(base),
        "labels": ",".join(sorted({*base, *(rule.label for _, _, rule in found)})),
        "score": max([1.0 if places else 0.0, *(rule.certainty for _, _, rule in found)]),
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the license notices in its whole text.

    Columns: doc_id; n_words; n_base, first_word and last_word (places of the
    fixed PHRASES, smallest and largest start in words, else null); base_labels;
    labels (those of the rules too), both distinct, sorted and joined by commas;
    and score, the certainty of the surest detection.  Null texts are empty:
    no words, no labels, score 0.  Repeated rows come back repeated.
    """

    def start():
        rules = signature_rules()

        def run(texts: list[str]) -> dict:
            rows = [scan_text(t, rules) for t in texts]
            return {name: [row[name] for row in rows] for name in scan_text("", rules)}

        return run

    return map_texts(
        docs, start,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )

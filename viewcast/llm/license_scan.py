"""License scans with ordered signature rules.

A text is reduced to its words in lower case, joined by single spaces, and matched
against a few hundred signatures. A signature is tried only if the keyword it needs
occurs in the text. Detections are then resolved: one that lies inside a longer one,
or inside an equal one with a higher priority, is suppressed, so "gpl 3.0" inside a
full notice counts once. Three base phrases are reported wherever they stand.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Base phrases and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Families: label, keyword every signature needs, names, versions, and how sure a bare name is
# (0: the name means a license only with a version).
FAMILIES = [
    ("apache", "apache", ["apache software license", "apache license"], ["1.0", "1.1", "2.0"], 0.8),
    ("apache", "apache", ["apache"], ["1.0", "1.1", "2.0"], 0),
    ("gpl", "gpl", ["gnu gpl", "gpl v", "gplv", "gpl"], ["1.0", "2.0", "3.0", "1", "2", "3"], 0.6),
    ("gpl", "general public", ["gnu general public license", "general public license"],
     ["1.0", "2.0", "3.0", "1", "2", "3"], 0.8),
    ("lgpl", "lgpl", ["gnu lgpl", "lgpl v", "lgplv", "lgpl"], ["2.0", "2.1", "3.0", "2", "3"], 0.6),
    ("lgpl", "lesser general", ["gnu lesser general public license", "lesser general public license"],
     ["2.1", "3.0", "3"], 0.8),
    ("agpl", "agpl", ["gnu agpl", "agpl v", "agplv", "agpl"], ["1.0", "3.0", "3"], 0.6),
    ("agpl", "affero", ["gnu affero general public license", "affero general public license"],
     ["1.0", "3.0", "3"], 0.8),
    ("mpl", "mozilla", ["mozilla public license"], ["1.0", "1.1", "2.0"], 0.8),
    ("mpl", "mpl", ["mpl"], ["1.0", "1.1", "2.0"], 0),
    ("epl", "epl", ["epl"], ["1.0", "2.0"], 0),
    ("cddl", "cddl", ["cddl"], ["1.0", "1.1"], 0.6),
    ("eupl", "eupl", ["eupl"], ["1.0", "1.1", "1.2"], 0.6),
    ("epl", "eclipse", ["eclipse public license"], ["1.0", "2.0"], 0.8),
    ("cddl", "common development", ["common development and distribution license"], ["1.0", "1.1"], 0.8),
    ("eupl", "european union public", ["european union public licence", "european union public license"], ["1.0", "1.1", "1.2"], 0.8),
    ("artistic", "artistic license", ["perl artistic license", "artistic license"], ["1.0", "2.0"], 0.8),
    ("osl", "open software license", ["open software license"], ["1.0", "2.0", "2.1", "3.0"], 0.8),
    ("gfdl", "free documentation", ["gnu free documentation license"], ["1.1", "1.2", "1.3"], 0.8),
    ("odbl", "open database", ["open database license"], ["1.0"], 0.8),
    ("bsl", "boost software", ["boost software license"], ["1.0"], 0.8),
    ("mit", "mit license", ["the mit license", "mit license"], [], 0.8),
    ("isc", "isc license", ["isc license"], [], 0.8),
    ("unlicense", "unlicense", ["the unlicense", "released under the unlicense"], [], 0.8),
    ("wtfpl", "wtfpl", ["wtfpl"], ["2"], 0.8),
    ("zlib", "zlib", ["zlib libpng license", "zlib license"], [], 0.8),
]
CC_PARTS = {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s",
            "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
            "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
PHRASES = [
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 0.9),
    ("public-domain", "public domain", r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain", 0.8),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms", 1.0),
    ("bsd", "bsd", r"(?:the )?(?:new |modified |simplified |revised |original |2 clause |3 clause |4 clause )?"
                   r"bsd(?: [0234] clause)? license", 0.8),
    ("bsd", "bsd", r"(?:0bsd|bsd [234] clause)", 0.9),
    # Identifiers in source files that are ordinary words elsewhere.
    ("mit", "spdx license identifier", r"spdx license identifier mit", 1.0),
    ("isc", "spdx license identifier", r"spdx license identifier isc", 1.0),
    ("zlib", "spdx license identifier", r"spdx license identifier zlib", 1.0),
    ("unlicense", "spdx license identifier", r"spdx license identifier unlicense", 1.0),
    ("reserved", "rights reserved", r"(?:copyright (?:c )?(?:[0-9]{4} )?(?:[^ ]+ ){0,6})?all rights reserved", 0.5),
    ("copyright", "copyright", r"copyright (?:c )?[0-9]{4}", 0.3),
]


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    score: float


@functools.cache
def signature_rules() -> tuple[Rule, ...]:
    """All signatures, most specific first; a smaller ``priority`` wins."""
    notice = r"(?:(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?)?"
    found: list[tuple[str, str, str, float]] = []
    for label, keyword, names, versions, sure in FAMILIES:
        for name in names:
            for version in versions:
                found.append((f"{label}-{version}", keyword,
                              f"{notice}{name} ?(?:version |v ?)?{version.replace('.', ' ')}", 1.0))
        found += [(label, keyword, notice + name, sure) for name in names if sure]
    for short, full in CC_PARTS.items():
        label = "cc-" + short.replace(" ", "-")
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            found.append((f"{label}-{version}", "cc by", f"{notice}cc {short} {number}", 1.0))
            found.append((f"{label}-{version}", "creative commons",
                          f"{notice}creative commons {full} {number}", 1.0))
            found.append((f"{label}-{version}", "creativecommons",
                          f"creativecommons org licenses {short} {number}", 1.0))
        found += [(label, "cc by", f"{notice}cc {short}", 0.8),
                  (label, "creative commons", f"{notice}creative commons {full}", 0.8)]
    found += PHRASES
    return tuple(Rule(label, keyword.encode(), re.compile(rb"(?<![^ ])" + pattern.encode() + rb"(?![^ ])"), i, score)
                 for i, (label, keyword, pattern, score) in enumerate(found))


_WORDS = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256))
_PHRASE = re.compile(rb"(?<![^ ])(?:" + b"|".join(p.encode() for p in BASE) + rb")(?![^ ])")


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop detections inside a longer one, or inside an equal one of higher priority."""
    kept, reach = [], -1
    for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], x[2].priority)):
        if end > reach:
            kept.append((start, end, rule))
            reach = end
    return kept


def scan_text(text: str | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one whole text."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_WORDS).split()
    joined = b" ".join(words)
    places = [(m.start(), BASE[m[0].decode()]) for m in _PHRASE.finditer(joined)]
    base = sorted({label for _, label in places})
    at = [joined.count(b" ", 0, places[i][0]) for i in (0, -1)] if places else [None, None]
    active: dict[bytes, bool] = {}
    found = []
    for rule in signature_rules():
        if rule.keyword not in active:
            active[rule.keyword] = rule.keyword in joined
        if active[rule.keyword]:
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(joined)]
    rules = [rule for _, _, rule in resolve(found)]
    labels = sorted({rule.label for rule in rules}.union(base))
    score = max((rule.score for rule in rules), default=0.5 if base else 0.0)
    return len(words), len(places), *at, ",".join(base), ",".join(labels), score


def license_labels(docs: DataFrame) -> DataFrame:
    """License phrases and labels of every whole text of ``docs(doc_id, text)``.

    Words are runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z.
    ``n_base`` counts the places of base phrases; ``first_word`` and ``last_word`` are
    the smallest and largest of their starts, in words from 0, null without one.
    ``labels`` adds those of the detections that remain, and ``score`` is the surest
    one's. Null texts are empty. Every row gives one row; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            columns = list(zip(*map(scan_text, batch.column(1).to_pylist()))) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")

"""Licence notices in documents, by the Dice coefficient over word bigrams.

Every line and every paragraph is normalised to lower-case words and compared with the
templates whose size allows a sufficient similarity. Notices inside longer passages are
found by windows of a template's size, placed where telling word pairs occur. All of it
is Spark expressions on each document's own row; nothing is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

LEAST_SIMILARITY = 0.75



def _gnu(kind: str, version: str, date: str, thing: str = "program") -> tuple[str, ...]:
    """Notices of a GNU licence, and the opening of its full text."""
    name = f"GNU {kind}General Public License"
    terms = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name}"
    return (
        f"This work is licensed under the {name}, version {version}",
        f"Licensed under the {name} v{version}",
        f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"{terms} version {version} as published by the Free Software Foundation.",
        f"{name} Version {version}, {date}",
    )


def _creative_commons(short: str, long: str, version: str, edition: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} {version}",
        f"This work is licensed under a Creative Commons {long} {version} {edition} License",
        f"Creative Commons {long} {version} {edition} Public License",
    )


_CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_EDITIONS = {"4.0": "International", "3.0": "Unported", "2.0": "Generic"}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# The notices by which texts and source files declare their licence, and the openings of full licence texts.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "bsd": (
        "Licensed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "bsd-2-clause": ("Licensed under the BSD 2-Clause License", _BSD_CONDITIONS),
    "bsd-3-clause": (
        "Licensed under the BSD 3-Clause License",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    "isc": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "unlicense": (
        "Released under the Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    "gpl-2.0": _gnu("", "2", "June 1991"),
    "gpl-3.0": _gnu("", "3", "29 June 2007"),
    "lgpl-2.1": _gnu("Lesser ", "2.1", "February 1999", "library"),
    "lgpl-3.0": _gnu("Lesser ", "3", "29 June 2007"),
    "agpl-3.0": _gnu("Affero ", "3", "19 November 2007"),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "cc0-1.0": (
        "Licensed under CC0 1.0",
        "This work is released under the CC0 1.0 Universal Public Domain Dedication",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC0 1.0 Universal",
    ),
} | {
    f"cc-{short.lower()}-{version}": _creative_commons(short, long, version, edition)
    for short, long in _CC_KINDS.items()
    for version, edition in _CC_EDITIONS.items()
}


# Words too common to tell a notice from other text.
COMMON = frozenset("a an and as at by for from in is it language of on or program public source subject the this to under use with you".split())


def _template_pairs(text: str) -> list[str]:
    """All word bigrams in order."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _template_bigrams(text: str) -> list[str]:
    return sorted(set(_template_pairs(text)))


def _may_lack(bigrams: list[str], least: float) -> int:
    """How many of a template's bigrams a sufficiently similar passage can lack."""
    return len(bigrams) - math.ceil(len(bigrams) * least / (2 - least) - 1e-9)


def _telling_words(templates=TEMPLATES, least: float = LEAST_SIMILARITY) -> list[str]:
    """Words of which every sufficiently similar passage has at least one.

    Such a passage lacks only so many of its template's bigrams. So of each template,
    rare and long words first, as many are taken as touch more bigrams than that.
    """
    chosen = set()
    for text in (t for texts in templates.values() for t in texts):
        bigrams = _template_bigrams(text)
        may_lack = _may_lack(bigrams, least)
        words = sorted({w for b in bigrams for w in b.split()}, key=lambda w: (w not in chosen, w in COMMON, -len(w), w))
        while sum(not chosen.isdisjoint(b.split()) for b in bigrams) <= may_lack:
            chosen.add(next(w for w in words if w not in chosen))
    return sorted(chosen)


def _anchors(templates=TEMPLATES, least: float = LEAST_SIMILARITY) -> dict[str, list[dict]]:
    """Bigrams of which every sufficiently similar passage has at least one, with their places in the templates.

    Those that few templates have come first.
    """
    texts = [t for own in templates.values() for t in own]
    holders, places = Counter(b for t in texts for b in _template_bigrams(t)), defaultdict(list)
    for number, text in enumerate(texts):
        pairs, bigrams = _template_pairs(text), _template_bigrams(text)
        chosen = sorted(bigrams, key=lambda b: (holders[b], pairs.count(b), b))[: _may_lack(bigrams, least) + 1]
        for at, pair in enumerate(pairs):
            if pair in chosen:
                places[pair].append({"template": number, "at": at})
    return dict(places)


def _constant(value, kind: str) -> Column:
    """A nested literal, which Spark evaluates once when it plans."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _known(templates) -> Column:
    """All templates: ``licence``, their distinct bigrams ``own``, and the number of all their bigrams ``length``."""
    rows = [
        {"licence": name, "own": _template_bigrams(text), "length": len(_template_pairs(text))}
        for name, texts in templates.items()
        for text in texts
    ]
    return _constant(rows, "array<struct<licence: string, own: array<string>, length: int>>")


def _once(value: Column) -> Column:
    """Exploding an array of one value makes Spark compute it once; later uses would otherwise repeat it."""
    return F.explode(F.array(value))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also within a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _match(bigrams: Column, template: Column, start: Column, length: Column) -> Column:
    """How well the passage of ``length`` bigrams from ``start`` on fits a template.

    ``weight`` is the number of bigrams they share less those that only one of them has.
    """
    both = F.size(bigrams) + F.size(template["own"])
    return _let(
        F.size(F.array_intersect(bigrams, template["own"])),
        lambda common: F.struct(
            (3 * common - both).alias("weight"),
            (2.0 * common / both).alias("similarity"),
            template["licence"].alias("licence"),
            start.alias("start"),
            length.alias("length"),
        ),
    )


def _whole_matches(pairs: Column, spans: Column, known: Column, least: float) -> Column:
    """Matches of whole passages, given as spans ``(start, length)`` of bigrams.

    With ``a`` and ``b`` bigrams, the coefficient is at most ``2 * min(a, b) / (a + b)``, so
    only templates of a similar size are compared.
    """

    def matches(span: Column, bigrams: Column) -> Column:
        n = F.size(bigrams)
        near = F.filter(known, lambda t: 2.0 * F.least(n, F.size(t["own"])) >= least * (n + F.size(t["own"])) - 1e-9)
        return F.transform(near, lambda t: _match(bigrams, t, span["start"], span["length"]))

    own = lambda span: F.array_distinct(F.slice(pairs, span["start"] + 1, span["length"]))
    return F.flatten(F.transform(spans, lambda span: _let(own(span), lambda bigrams: matches(span, bigrams))))


def _window_matches(pairs: Column, windows: Column, known: Column) -> Column:
    """Matches of windows ``(template, start)``, cut to begin and end with a bigram of their template."""

    def cut(window: Column, template: Column) -> Column:
        start = F.greatest(window["start"], F.lit(0))
        inside = F.slice(pairs, start + 1, window["start"] + template["length"] - start)
        hits = F.filter(F.transform(inside, lambda b, i: F.when(F.array_contains(template["own"], b), start + i)), lambda i: i.isNotNull())
        return _let(hits, lambda h: F.struct(F.get(h, F.lit(0)).alias("first"), (F.element_at(h, -1) - F.get(h, F.lit(0)) + 1).alias("length")))

    def match(window: Column, template: Column) -> Column:
        own = lambda c: F.array_distinct(F.slice(pairs, c["first"] + 1, c["length"]))
        return _let(cut(window, template), lambda c: _let(own(c), lambda bigrams: _match(bigrams, template, c["first"], c["length"])))

    return F.transform(windows, lambda w: _let(F.get(known, w["template"]), lambda template: match(w, template)))


def _apart(matches: Column) -> Column:
    """Of matches that overlap, the one of the greatest weight."""
    overlap = lambda a, b: (a["start"] <= b["start"] + b["length"]) & (b["start"] <= a["start"] + a["length"])
    add = lambda kept, m: F.when(F.exists(kept, lambda k: overlap(k, m)), kept).otherwise(F.concat(kept, F.array(m)))
    return F.aggregate(F.sort_array(matches, asc=False), F.slice(matches, 1, 0), add)


def licence_notices(docs: DataFrame, templates=TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Every notice in documents ``(doc_id, text)``: ``doc_id, passage, licence, similarity``.

    A passage is a line, a paragraph, or any other run of words. Null and empty texts have no
    notices. Repeated rows have theirs each. Other columns are not read.
    """
    telling = rf"(?<![a-z0-9])(?:{'|'.join(_telling_words(templates, least))})(?![a-z0-9])"
    known, anchors = _known(templates), _anchors(templates, least)
    places = _constant(anchors, "map<string, array<struct<template: int, at: int>>>")
    hopeful = docs.select("doc_id", "text").where(F.lower("text").rlike(telling))

    # Each word with what follows it up to the next one.
    pieces = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    pieces = hopeful.select("doc_id", _once(pieces).alias("pieces")).where(F.size("pieces") > 1)
    words = F.transform("pieces", lambda p: F.lower(F.regexp_replace(p, r"[^\p{L}\p{N}]+", "")))
    words = pieces.select("doc_id", "pieces", _once(words).alias("words"))
    n = F.size("words")
    neighbours = F.zip_with(F.slice("words", F.lit(1), n - 1), F.slice("words", F.lit(2), n - 1), lambda a, b: F.concat_ws(" ", a, b))
    paired = words.select("doc_id", "pieces", _once(neighbours).alias("pairs"))

    hits = F.filter(F.transform("pairs", lambda b, i: F.when(b.isin(list(anchors)), i)), lambda i: i.isNotNull())
    placed = paired.select("doc_id", "pieces", "pairs", _once(hits).alias("hits")).where(F.size("hits") > 0)

    def spans_between(ends: str) -> Column:
        """Spans of bigrams between the places where the text between words matches a pattern."""
        last = F.filter(F.transform("pieces", lambda p, i: F.when(p.rlike(ends), i)), lambda i: i.isNotNull())
        bounds = F.concat(F.array(F.lit(-1)), last, F.array(F.size("pairs")))
        span = lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length"))
        return F.zip_with(F.slice(bounds, F.lit(1), F.size(bounds) - 1), F.slice(bounds, F.lit(2), F.size(bounds) - 1), span)

    lines_and_paragraphs = F.array_distinct(F.concat(spans_between(r"\n"), spans_between(r"\n\s*\n")))
    placed = placed.select("*", _once(lines_and_paragraphs).alias("passages"))
    spans = F.filter("passages", lambda s: F.exists("hits", lambda h: (h >= s["start"]) & (h < s["start"] + s["length"])))
    window = lambda h: F.transform(
        F.element_at(places, F.get("pairs", h)), lambda p: F.struct(p["template"].alias("template"), (h - p["at"]).alias("start"))
    )
    windows = F.array_distinct(F.flatten(F.transform("hits", window)))
    sought = placed.select("doc_id", "pieces", "pairs", _once(spans).alias("spans"), "hits")
    sought = sought.select("doc_id", "pieces", "pairs", "spans", _once(windows).alias("windows"))

    pairs = F.col("pairs")
    matches = F.concat(_whole_matches(pairs, F.col("spans"), known, least), _window_matches(pairs, F.col("windows"), known))
    matches = F.array_distinct(F.filter(matches, lambda m: m["similarity"] >= least))
    matched = sought.select("doc_id", "pieces", _once(matches).alias("matches")).where(F.size("matches") > 0)
    found = matched.select("doc_id", "pieces", F.explode(_apart(F.col("matches"))).alias("m"))
    passage = F.array_join(F.slice("pieces", F.col("m.start") + 1, F.col("m.length") + 1), "")
    passage = F.regexp_replace(passage, r"\s[^\p{L}\p{N}]*$", "")
    return found.select("doc_id", passage.alias("passage"), "m.licence", "m.similarity")


def document_licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the whole texts of ``documents``."""
    return licence_notices(read_table(spark, tables_dir, "documents"))

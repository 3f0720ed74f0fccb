import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickpulse.llm import byte_bpe, language_id, licenses, minmax_hash, source_mix, toxicity
from tests.llm.rows import ODD, documents, prose


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rows = []
    for group in range(6):
        base = prose(group, 120).split()
        for copy in range(7):  # ever more words changed; later copies are no near copies any more
            words = list(base)
            for k in range(copy):
                words[(k * 17 + copy) % 120] = f"changed{copy}x{k}"
            rows.append((100 * group + copy, " ".join(words), "en", "a"))
    rows += [(900, rows[0][1].upper(), "en", "a"), (901, "short text", "en", "a"), (902, "Short\ttext", "en", "a"), *ODD]
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in sets}
    for _ in range(8):
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = minmax_hash.near_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, True)
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component[r.doc_id])
            assert r.kept == (r.component_id == r.doc_id)


def test_copies_of_copies_keep_every_link(spark):
    # Each copy changes a few words of an earlier one, so many resemble no hub but each other.
    draw, texts = random.Random(5), [prose(3, 120).split()]
    for copy in range(1, 250):
        words = list(draw.choice(texts))
        for at in draw.sample(range(120), draw.randrange(2, 6)):
            words[at] = f"edit{draw.randrange(4)}x{copy % 9}"
        texts.append(words)
    sets = [shingles(" ".join(words)) for words in texts]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    rows = [(i, " ".join(words), "en", "a") for i, words in enumerate(texts)]
    rows += rows[::2] + rows[::4]  # repeated rows change no link
    got = {r.doc_id: r.component_id for r in minmax_hash.near_duplicates(documents(spark, rows)).collect()}
    assert got == dict(enumerate(component))
    assert 1 < len(set(component)) < len(sets)


def test_repeated_rows_give_each_shingle_set_once(spark):
    minmax_hash.ensure_rdd_checkpoint_dir(spark)
    docs = documents(spark, [(1, prose(1, 40), "en", "a")] * 3 + [(2, prose(2, 40), "en", "a")])
    classes = docs.select("doc_id", minmax_hash.signatures(F.col("text"))["set_key"].alias("set_key")).distinct()
    sets = minmax_hash._class_sets(classes.select("set_key"), classes, docs).collect()
    assert len(sets) == len({bytes(r.set_key) for r in sets}) == 2


def test_one_row_of_each_group_is_kept(spark, scratch):
    a, b, c = (prose(k, 60) for k in range(3))
    rows = [(7, a), (7, a), (7, a), (8, a + " end"), (None, a), (None, b), (None, b), (9, c), (9, "another text under the same id")]
    documents(spark, [(*r, "en", "a") for r in rows]).repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(7, a), (None, b), *rows[-2:]], key=str)


@pytest.mark.parametrize("leaf", [1, 3, 50])
def test_joined_tokens_equal_one_pass(leaf):
    ranks = byte_bpe.read_ranks()
    tree, library = byte_bpe.ByteBpe(ranks, leaf), byte_bpe.ByteBpe(ranks)._library
    texts = ["", "a", "don't  stop\n\n\n  now!!! ", " " * 300, "x" * 500, "naïve 東京 🙂🙂 12345 6" * 9, "a\u00a0b \u2003 c\x1c d'll 's", prose(1, 200)]
    for text in texts:
        ids = tree.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_token_digests_of_odd_rows(spark):
    got = byte_bpe.token_digests(documents(spark, ODD)).collect()
    assert len(got) == len(ODD)
    empty = hashlib.sha256(b"").hexdigest()
    assert all((r.n_tokens, r.ids_sha256, r.decoded_sha256) == (0, empty, empty) for r in got if r.doc_id in (9001, 9002))
    assert all(r.intact for r in byte_bpe.with_token_ids(documents(spark, ODD)).collect())


def test_mix_comes_near_targets(spark):
    sources = {"a": 200, "b": 150, "c": 300, None: 40}
    rows = [(1000 * k + i, prose(i, 3 + i % 40), "en", s) for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    got = source_mix.with_copies(documents(spark, rows + ODD)).select("source", "size", "target", "source_size", "copies").collect()
    assert len(got) == len(rows) + len(ODD)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    for source in sources:
        own = [r for r in got if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.03)
    assert max(r.copies for r in got) <= 3


def test_targets_reshare_what_exceeds_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # a weighs 5 but stops at 30; b and c share the rest two to one; the empty source gets nothing.
    assert got == pytest.approx({"a": 30, "b": 1480 * 2 / 3, "c": 1480 / 3, None: 0})


def test_languages_are_told_apart(spark):
    # Made-up texts: each language uses letters of its own.
    letters = {"one": "abcde", "two": "fghij", "three": "klmno"}
    draw = np.random.default_rng(0)
    word = lambda s: "".join(draw.choice(list(s), 6))
    rows = [(i, " ".join(word(s) for _ in range(20)), lang, "s") for i, (lang, s) in enumerate(list(letters.items()) * 40)]
    got = language_id.with_language(documents(spark, rows + ODD)).select("doc_id", "text", "lang", "language").collect()
    assert all(r.language.lang == r.lang and not r.language.ambiguous for r in got if r.lang in letters)
    assert {r.language.lang for r in got if r.doc_id in (9001, 9002, 9003, 9004)} == {"und"}
    nothing = language_id.with_language(documents(spark, ODD[:1])).first()
    assert (nothing.language.lang, nothing.language.score) == ("und", 0.0)


def test_codewords_differ():
    for n in (2, 3, 4, 6, 9, 30):
        code = language_id.codewords(n)
        assert min((a != b).sum() for a, b in combinations(code, 2)) >= (1 if n < 3 else 2)
        assert (np.abs(code.sum(0)) < n).all()


def test_toxic_words_are_found_anywhere(spark):
    # "grumbag" stands for an insult here; it is made up, like all texts of this test.
    rows, labels = [], []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:
            words[i % 60] = words[(i * 7) % 60] = "grumbag" + "sed"[i % 3]
        rows.append((i, " ".join(words), "en", "s"))
        labels.append((i, None, int(i % 4 == 0)))
    rows += [(5001, prose(7001, 3000) + " grumbagn " + prose(7002, 3000), "en", "s"), (5002, prose(7003, 6000), "en", "s"), *ODD]
    labels = spark.createDataFrame([*labels, (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(documents(spark, rows), labels).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert got[5001] >= toxicity.THRESHOLD > got[5002]
    right = sum((got[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400))
    assert right >= 390


def test_toxicity_without_examples_of_both_kinds():
    texts = pa.array(["some words", "", None])
    assert (toxicity.fit(["a b", "c d"], np.array([False, False])).scores(texts) < 0.01).all()
    assert (toxicity.fit([], np.array([], bool)).scores(texts) < 0.01).all()


def dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b))


def test_licence_notices_equal_brute_force(spark):
    passages = [
        "Licensed under the Apache License, Version 2.0.",
        "# LICENSED under the apache   license version 2",
        "Released under the MIT License!",
        "Released under some other terms",
        "This program is free software: you can redistribute it and/or modify it under the terms of it.",
        licenses.TEMPLATES["apache-2.0"][1].replace(". ", ".\n"),
        "license",
    ]
    rows = [(i, f"{prose(i, 30)}\n\n{p}\n\n{prose(i + 50, 30)}", "en", "s") for i, p in enumerate(passages)]
    got = {(r.doc_id, r.licence): r.similarity for r in licenses.licence_notices(documents(spark, rows + ODD)).collect()}
    want = {}
    for i, p in enumerate(passages):
        own = set(licenses._template_bigrams(p))
        best = max((dice(own, set(licenses._template_bigrams(t))), name) for name, ts in licenses.TEMPLATES.items() for t in ts)
        if best[0] >= licenses.LEAST_SIMILARITY:
            want[i, best[1]] = best[0]
    assert {k: v for k, v in got.items() if k in want} == pytest.approx(want)
    assert {k[0] for k in got} == {k[0] for k in want}


def test_licence_notices_inside_other_text(spark):
    header = """# frobnicate.py - made up for the test
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# It reads all its settings from the file given as the first argument,
# and writes the results next to it."""
    running = "The tool was written last year. Released under the MIT License. The manual tells more about it."
    two = "All code here is licensed under the MIT License, while the pictures are licensed under CC BY 4.0, as the authors wished."
    rows = [(1, header, "en", "a"), (2, running, "en", "a"), (3, two, "en", "a"), (4, header.replace("#", " *"), "en", "a")]
    found = licenses.licence_notices(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "gpl-3.0"), (2, "mit"), (3, "cc-by-4.0"), (3, "mit"), (4, "gpl-3.0")]
    assert {r.passage for r in found if r.doc_id == 2} == {"Released under the MIT License."}


def test_related_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = [
        ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("lgpl-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("agpl-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("gpl-2.0", gnu.format("program", "", "2")),
        ("lgpl-2.1", gnu.format("library", "Lesser ", "2.1")),
        ("agpl-3.0", gnu.format("program", "Affero ", "3")),
        ("gpl-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
        ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("cc-by-sa-3.0", "Licensed under CC BY-SA 3.0."),
        ("cc0-1.0", "Licensed under CC0 1.0."),
        ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        ("bsd-3-clause", licenses.TEMPLATES["bsd-3-clause"][1]),
        ("bsd-2-clause", licenses.TEMPLATES["bsd-2-clause"][1]),
    ]
    rows = [(i, f"{prose(i, 9)} {text} {prose(i, 9)}", "en", "a") for i, (_, text) in enumerate(notices)]
    got = sorted((r.doc_id, r.licence) for r in licenses.licence_notices(documents(spark, rows)).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(notices)]


def test_empty_tables(spark):
    none = documents(spark, []).where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert minmax_hash.near_duplicates(none).count() == 0
    assert byte_bpe.token_digests(none).count() == 0
    assert source_mix.with_copies(none).count() == 0
    assert language_id.with_language(none).count() == 0
    assert toxicity.with_toxicity(none, labels).count() == 0
    assert licenses.licence_notices(none).count() == 0

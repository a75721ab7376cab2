"""Operators that judge each text by itself, against brute force, the library or held-out rows."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from .conftest import WORDS
from vidcharts.llm import contamination, language, licenses, pieces, quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_encoding_and_decoding_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(3)
    bits = ["the", "ing", " ", "  ", "==", "\n", "tion", "▁", "é", "中", "\U0001f600", "\x00", "0", "1", "</s>", "a", "Жи", "́"]
    texts = [None, "", " ", "  a", "x" * 3000, " " * 300, *("".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(1500))]
    rows = pieces.encode_and_decode(docs(texts), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.token_ids == " ".join(map(str, [*ids, library.eos_id()]))
        assert row.n_tokens == len(ids) + 1 and row.decoded == library.decode(ids)


def contaminated(texts, items, length=10):
    """Hit words and items by comparing every window with every stretch of words."""
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(length, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == w[i : i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item_id))
        out.append((len(own), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block_chars", [20_000_000, 200])
def test_contamination_equals_brute_force(spark, docs, block_chars):
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices(WORDS[:6], k=draw.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(30)]
    items += [(30, items[3][1]), (30, items[4][1]), (31, None), (32, "")]
    texts = [None, "", "the", " ".join(WORDS), *(", ".join([*draw.choices(WORDS[:6], k=20), draw.choice(items)[1] or "", "END"]) for _ in range(80))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(docs(texts), benchmark, block_chars=block_chars)
    rows = {r.doc_id: (r.n_words, r.hit, sorted(r["items"])) for r in found.withColumn("hit", contamination.hit_words()).collect()}
    assert [rows[i] for i in range(len(texts))] == contaminated(texts, items)


def test_contamination_without_any_items(spark, docs):
    rows = contamination.find_passages(docs(["a b"]), spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.n_words, r.hit_from, r["items"]) for r in rows] == [(2, [], [])]


def test_license_phrases_are_counted_at_their_words(docs):
    texts = [None, "MIT license. The mit-LICENSE", "CC\nBY cc by", "gnu general public", "license", "see the Apache License", "mit"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs(texts), keep=["doc_id"]).collect()}
    assert [rows[i].phrase_at for i in range(len(texts))] == [[], [0, 3], [0, 2], [], [], [2], []]
    assert rows[1].phrase_labels == ["mit", "mit"] and rows[0].score == 0 and rows[1].score > 0


GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software without restriction."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above notice."""
BSD_THIRD = """
3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("This is released under the GNU Lesser General Public License, version 2.1.", ["lgpl-2.1"]),
        ("GNU General Public License version 3", ["gpl-3.0"]),
        ("licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("Creative Commons Attribution 4.0", ["cc-by-4.0"]),
        ("SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
        ("Either the MIT License or the ISC License.", ["mit", "isc"]),
        ("Licensed under GPLv3", ["gpl-3.0"]),
        ("licensed under the GPL", ["gpl"]),
        ("Licensed under Apache 2.0", ["apache-2.0"]),
        ("Apache-2.0 license", ["apache-2.0"]),
        ("It is released under MIT.", ["mit"]),
        ("BSD 3-Clause", ["bsd-3-clause"]),
        ("LGPLv2.1", ["lgpl-2.1"]),
        (GPL_HEADER, ["gpl-2.0"]),
        (GPL_HEADER.replace("General", "Lesser General").replace("version 2", "version 2.1"), ["lgpl-2.1"]),
        ("# " + MIT_TEXT.replace("\n", "\n# "), ["mit"]),
        (BSD_TEXT, ["bsd-2-clause"]),
        (BSD_TEXT + BSD_THIRD, ["bsd-3-clause"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["gpl-3.0"]),
        ("We submit licensed goods; a limited licence.", []),
        ("MIT released its report under new rules. Apache 2.0 was slow, and BSD is a system.", []),
    ],
)
def test_the_widest_detection_wins(docs, text, labels):
    row = licenses.scan_licenses(docs([text])).first()
    assert row.rule_labels == labels
    assert all(0 <= a < b <= len(text) for a, b in zip(row.rule_from, row.rule_to))


def spellings(pattern):
    """Every text that a name's pattern stands for, with one space for white space."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return [pattern.replace(r"\s+", " ").replace("\\", "").replace("[cs]", "c")]
    options = group[1].split("|") + [""] * bool(group[2])
    return [s for o in options for s in spellings(pattern[: group.start()] + o + pattern[group.end() :])]


def test_each_alias_alone_triggers_its_rule(docs):
    table = [line.split(" | ") for line in licenses.SIGNATURES.strip().splitlines()]
    named = [(s.replace("@", version), label.strip()) for label, _, _, name in table for version in (" v", "v") for s in spellings(name.strip())]
    named += [("\u201cMIT License\u201d", "mit"), ("GNU\u00a0GPL", "gpl")]
    found = {r.doc_id: r.rule_labels for r in licenses.scan_licenses(docs([n for n, _ in named]), keep=["doc_id"]).collect()}
    assert [(n, found[i]) for i, (n, _) in enumerate(named)] == [(n, [label]) for n, label in named]


def test_there_are_hundreds_of_rules():
    assert len(licenses.rules()) > 200


LANGUAGES = {"en": WORDS, "xx": [w[::-1] + "q" for w in WORDS]}


def test_language_of_known_and_unseen_words(spark, docs):
    draw = random.Random(2)
    rows = [(" ".join(draw.choices(own, k=30)), lang) for lang, own in LANGUAGES.items() for _ in range(30)]
    labelled = spark.createDataFrame([*rows, (None, "en"), ("lost", None)], "text string, lang string")
    model = language.fit_language_model(labelled)
    texts = [None, "", "12 ! \u00bd \u00b2 _", "the SHIP", "pihsq", "shipping islands", "qnwadq nwadqq", " ".join(WORDS) * 500]
    found = {r.doc_id: r for r in language.identify_language(docs(texts), model).collect()}
    assert [found[i].lang_pred for i in range(len(texts))] == ["und", "und", "und", "en", "xx", "en", "xx", "en"]
    assert found[0].score == 0 and all(0.5 <= found[i].score <= 1 for i in range(3, 8))
    nothing = language.fit_language_model(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs(texts), nothing).collect()} == {"und"}


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(f"{' '.join(WORDS)} {i}", "en") for i in range(3000)] + [(f"{' '.join(LANGUAGES['xx'])} {i}", "xx") for i in range(3)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_docs=20)
    assert model.languages == ["en", "xx"]


def test_many_languages_share_a_bounded_model(spark):
    rows = [(f"w{i % 50}x{k} w{i % 50}y", f"l{i % 50:02}") for i in range(200) for k in range(3)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_counts=600)
    assert len(model.languages) == 50 and sum(len(known) for known, _ in model.tables.values()) <= 600


def test_quality_separates_held_out_rows(spark, docs):
    draw = random.Random(4)
    good = [" ".join(draw.choices(WORDS, k=draw.randint(5, 200))) + "." for _ in range(150)]
    poor = [" ".join(w.upper() + "!!" for w in g.split()) for g in good]
    labels = [(i, int(i < 100)) for i in range(200)] + [(200, None), (201, 1), (999, 0)]
    model = quality.fit_quality_model(docs([*good[:100], *poor[:100], "x", None]), spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r for r in quality.score_quality(docs([*good[100:], *poor[100:], None, ""]), model).collect()}
    assert [found[i].predicted for i in range(100)] == [1] * 50 + [0] * 50
    assert found[100].score == found[101].score and all(0 <= r.score <= 1 for r in found.values())
    assert all((r.score >= quality.CUT_SCORE) == bool(r.predicted) for r in found.values())


def test_quality_knows_words(spark, docs):
    # Both kinds look alike; only the words differ.
    draw = random.Random(5)
    kinds = [[f"{a}{b}ord" for b in "bcdfg"] for a in "ae"]
    texts = [" ".join(draw.choices(kinds[i % 2], k=30)) for i in range(300)]
    model = quality.fit_quality_model(docs(texts[:200]), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int"))
    found = quality.score_quality(docs(texts), model).where("doc_id >= 200").collect()
    assert [r.predicted for r in sorted(found, key=lambda r: r.doc_id)] == [0, 1] * 50


def test_the_quality_cut_comes_from_all_labels(spark, docs):
    texts = ["GOOD " * (i % 7) + "plain words" if i % 4 else "!! " * (3 + i % 5) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs(texts), labels, max_docs=100)
    raw = model.raw(quality.text_features(texts))
    assert model.cut == pytest.approx(np.quantile(raw, 0.25), abs=0.002)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs([])
    assert quality.score_quality(none, quality.fit_quality_model(none, none.selectExpr("doc_id", "1 AS quality"))).count() == 0
    assert licenses.scan_licenses(none).count() == 0

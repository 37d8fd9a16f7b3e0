"""License rules: base phrases against plain search, suppression against a plain comparison of all pairs, and notices as they are written."""

from __future__ import annotations

import re

import numpy as np
import pytest

from riskweave.llm import jobs, license_rules, licenses
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir

RULES = tuple(licenses.standard_rules())


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_phrases(text):
    words = plain_words(text)
    found = [(i, label) for label, phrase in license_rules.PHRASES.items() for w in [phrase.split()]
             for i in range(len(words)) if words[i:i + len(w)] == w]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    texts = dict(read_table(spark, tables_dir(name), "documents").select("doc_id", "text").collect())
    got = jobs.document_licenses(spark, tables_dir(name)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: plain_phrases(t) for i, t in texts.items()}
    for r in got:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def labels(text):
    return {f["label"] for f in licenses.detect(text.encode(), RULES)[1] if not f["always"]}


@pytest.mark.parametrize("text, want", [
    ("// SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", {"apache-2.0"}),
    ("released under the terms of the GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
    ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License", {"gpl"}),
    ("GPLv3", {"gpl-3.0"}),
    ("The new BSD licence applies.", {"bsd-3-clause"}),
    ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc-sa"}),
    ("CC-BY-4.0", {"cc-by-4.0"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", {"mit"}),
    ("Dual licensed: MIT license or Apache License 2.0", {"mit", "apache-2.0"}),
    ("Mozilla Public License, v. 2.0", {"mpl-2.0"}),
    ("Copyright (c) 2019 Some Body", {"copyright"}),
    ("An apache helicopter landed at the mit of the lake; the general was public.", set()),
])
def test_notices(text, want):
    assert labels(text) == want


def test_rules_are_many_and_each_can_match_only_with_its_keyword():
    assert len(RULES) > 300
    for _, keywords, pattern in [*licenses._listed(license_rules.TEXTS), *licenses._listed(license_rules.NOTICES)]:
        plain = set(re.sub(r"[^a-z0-9 ]", " ", pattern.replace("licen[cs]e", "license").replace("[sz]", "z")).split())
        assert plain & set(keywords), pattern


def test_outermost_against_all_pairs():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 40, 200):
        first = rng.integers(0, 60, n)
        last, rank = first + rng.integers(1, 12, n), rng.integers(0, 3, n)

        def inside(a, b):
            if not (first[b] <= first[a] and last[a] <= last[b]):
                return False
            size = (last[b] - first[b]) - (last[a] - first[a])
            return rank[b] < rank[a] or rank[b] == rank[a] and (size > 0 or size == 0 and b < a)

        want = [not any(inside(a, b) for b in range(n) if b != a) for a in range(n)]
        assert licenses.outermost(first, last, rank).tolist() == want


def test_odd_texts(documents):
    texts = [None, "", "cc by", "cc by cc by", "CC\nBY", "ccby cc-by", "all rights reserved " * 20_000, "é general public license", "general public licenses",
             "ALL RIGHTS RESERVED", "word " * 300_000 + "cc by", (3, "cc by"), (None, "cc by")]
    df = documents(texts)
    got = licenses.find_licenses(df).collect()
    for r, doc in zip(got, df.collect()):
        base = [f for f in r["found"] if f["always"]]
        starts = [f["first"] for f in base]
        assert (r["n_words"], len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted({f["label"] for f in base}))) == plain_phrases(doc["text"])


def test_no_documents(documents):
    assert licenses.find_licenses(documents([])).count() == 0

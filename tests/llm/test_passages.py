"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from riskweave.llm import jobs, passages
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def plain_removal(rows, size):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + size]) for w in texts for i in range(len(w) - size + 1))
    out = []
    for (doc, _), w in zip(rows, texts):
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    rows = [tuple(r) for r in read_table(spark, tables_dir(name), "documents").select("doc_id", "text").collect()]
    assert found(jobs.repeated_passages(spark, tables_dir(name))) == plain_removal(rows, 35)


def test_odd_texts(documents):
    shared = "the same four words"
    texts = [None, "", "few", f"{shared} here", f"there {shared}", "la la la la la la", f"{shared} {shared} twice", "A b c d", "a b c d",
             " ".join(map(str, range(50_000))) + f" {shared}", "q r s t", (10, "q r s t"), (None, "u v w x"), (None, "u v w x y"), (None, None),
             (10, "only here stands this"), (11, "z z z z"), (11, "z z z z")]
    df = documents(texts)
    got = passages.remove_repeated_passages(df, window_words=4)
    assert found(got) == plain_removal([tuple(r) for r in df.select("doc_id", "text").collect()], 4)
    whole = {r["doc_id"]: r for r in got.collect()}
    assert [tuple(x) for x in whole[5]["removed"]] == [(0, 6)] and whole[3]["kept_text"] == "here"


def test_no_documents(documents):
    assert passages.remove_repeated_passages(documents([])).count() == 0

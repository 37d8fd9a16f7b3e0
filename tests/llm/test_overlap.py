"""Benchmark passages in documents against a plain search for every window."""

from __future__ import annotations

import hashlib
import re

import pytest

from riskweave.llm import jobs, overlap
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1)) if w else ():
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if named := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= named
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    docs = read_table(spark, tables_dir(name), "documents").select("doc_id", "text").collect()
    items = read_table(spark, tables_dir(name), "benchmark").select("item_id", "text").collect()
    want = {d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in plain_overlap(docs, items)}
    got = {r[0]: tuple(r)[1:6] for r in jobs.benchmark_contamination(spark, tables_dir(name)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()}
    assert got == want
    assert any(w[4] for w in want.values())


def test_odd_texts(spark, documents):
    twelve = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10 k11 l12"
    items = [("long", twelve), ("short", "Two Words"), ("one", "z"), ("none", "!?"), ("null", None), ("twin", twelve.upper()),
             ("again", "x x x x x x x x x x x x")]
    texts = [twelve, f"then {twelve.replace(' ', ', ')} end", "two  words two-words", "z", None, "", "!!", "x " * 30,
             " ".join(twelve.split()[:9]), f"{twelve} " * 4000, (7, "z"), (7, "other"), (None, "so z"), "two é words"]
    df = documents(texts)
    got = overlap.benchmark_overlap(df, spark.createDataFrame(items, "item_id string, text string"))
    want = plain_overlap([tuple(r) for r in df.select("doc_id", "text").collect()], items)
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got.collect()), key=str) == want


def test_no_documents_and_no_items(spark, documents):
    none = spark.createDataFrame([], "item_id string, text string")
    assert overlap.benchmark_overlap(documents([]), none).count() == 0
    assert overlap.benchmark_overlap(documents(["a b"]), none).first()["n_hit"] == 0

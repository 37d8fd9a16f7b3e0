"""Filter interactions against running the filters one after another in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import jobs, survival
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def plain_failures(rows):
    """Per row (id, text), the letters of the filters that it fails."""
    first = {}
    for doc, text in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    out = []
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({x for x, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc is not None and first[text] < doc}.items() if fails})
    return out


def plain_report(rows):
    """rows: (part, failed letters, good, toxic)."""
    out, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        mine = [r[1:] for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[0] for r in mine) - len(gone), sum(r[0] == {name} for r in mine),
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    docs = [tuple(r) for r in read_table(spark, tables_dir(name), "documents").select("doc_id", "text", "source").collect()]
    labels = {r["doc_id"]: (r["quality"] == 1, r["toxic"] == 1) for r in read_table(spark, tables_dir(name), "labels").collect()}
    want = plain_report([(source or "", failed, *labels.get(doc, (False, False)))
                         for (doc, _, source), failed in zip(docs, plain_failures([d[:2] for d in docs]))])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.filter_interactions(spark, tables_dir(name)).collect()}
    assert got == want


def test_odd_texts(spark, documents):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [None, "", "", "ABC", "a | b", long, long, long + " #", "la " * 250, (7, long), (None, long), (None, "once"), (1, long), "é" * 49 + "A",
             "ünï\x0bcode\x85x\x1cy", "x" * 300_000]
    df = documents(texts)
    conditions = {k: F.expr(c) for k, c in jobs.AUDITED_FILTERS.items()}
    got = survival.measure_texts(df).select("doc_id", F.concat(*[F.when(c, k).otherwise("") for k, c in conditions.items()])).collect()
    want = plain_failures([(r["doc_id"], r["text"]) for r in df.collect()])
    rows = [(r["doc_id"], "".join(sorted(f))) for r, f in zip(df.collect(), want)]
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


def test_conditions_without_a_value_count_as_passed(spark):
    df = spark.createDataFrame([("a", True, None), ("a", None, None), (None, None, True), (None, False, None)], "part string, x boolean, kept boolean")
    counts = survival.subset_survivors(df, F.col("part"), [F.col("x"), F.lit(None).cast("boolean")], {"lost": F.col("kept")})
    assert {r["part"]: (r["kept"], r["lost"]) for r in counts.collect()} == {"a": ([2, 1, 2, 1], [0] * 4), None: ([2] * 4, [1] * 4)}
    report = {(r["part"], r["filter_order"], r["step"]): r for r in survival.interaction_report(counts, ["x", "y"]).collect()}
    assert len(report) == 8
    first = report["a", "xy", 1]
    assert (first["kept"], first["removed"], first["unique_fails"], first["shapley"]) == (1, 1, 1, 2)
    with pytest.raises(ValueError):
        survival.subset_survivors(df, F.col("part"), [F.col("x")] * 6, {})


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 1000, 4099])
def test_positional_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert survival.positional_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def test_no_documents(documents):
    measured = survival.measure_texts(documents([]))
    assert survival.interaction_report(survival.subset_survivors(measured, F.lit("p"), [F.col("is_copy")], {}), ["E"]).count() == 0

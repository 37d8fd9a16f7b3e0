"""Measurements and verdicts against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from riskweave.llm import jobs, quality
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    texts = dict(read_table(spark, tables_dir(name), "documents").select("doc_id", "text").collect())
    got = jobs.document_quality(spark, tables_dir(name)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: plain_measures(t) for i, t in texts.items()}
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_odd_texts(documents):
    texts = [None, "", "\n\n", "a b c a b c", "x " * 500, "a\nb\na\n a\n\n", "#$ é ünï \x0b <|>", "\x1cone\x85two", "w1 " + " ".join(f"w{i}" for i in range(80_000)),
             (3, "twice"), (None, "no id")]
    df = documents(texts)
    got = quality.measure(df).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r) for r in got] == [plain_measures(r["text"]) for r in df.collect()]


def test_policies_and_ablation_from_the_ledger(documents):
    plenty = " ".join(f"word{i}" for i in range(60))
    ledger = quality.quality_ledger(documents([plenty, plenty + " #" * 30, "short", "short # # #"])).cache()
    kept = [r[0] for r in ledger.select(quality.passes(quality.POLICIES["v1"])).collect()]
    assert kept == [True, False, False, False]
    rows = {(r["policy"], r["rule"]): (r["n_failed"], r["n_only"]) for r in quality.ablation(ledger).collect()}
    assert rows["v1", "few_words"] == (2, 1)
    assert rows["v1", "symbols"][0] == 2 and rows["base", "few_words"] == (2, 2)
    with pytest.raises(ValueError):
        quality.policy_mask(["no_such_rule"])


def test_no_documents(documents):
    assert quality.quality_ledger(documents([])).count() == 0

"""Fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from riskweave.llm import jobs, simhash
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable, by walking over all pairs."""
    lowest, left = {}, sorted(prints)
    while left:
        queue = [first := left.pop(0)]
        while queue:
            at = queue.pop()
            lowest[at] = first
            near = [i for i in left if (prints[i] ^ prints[at]).bit_count() <= 3]
            left = [i for i in left if i not in set(near)]
            queue += near
    return lowest


def check(df, got):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in df.select("doc_id", "text").collect()}
    lowest = plain_groups(prints)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got.collect()} == {
        i: (f"{p:016x}", lowest[i]) for i, p in prints.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    check(read_table(spark, tables_dir(name), "documents"), jobs.near_duplicate_groups(spark, tables_dir(name)))


def test_odd_texts(documents):
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    df = documents([None, "", " \n", "one", "ONE", "two words", "É é", long, long + " more", "a b c d", "a b c d"])
    check(df, simhash.near_duplicates(df))


def test_repeated_ids_and_missing_ids_keep_their_rows(documents):
    df = documents([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "e f g h i")])
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.near_duplicates(df).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_no_documents(documents):
    assert simhash.near_duplicates(documents([])).count() == 0


def test_links_of_crowded_buckets_join_what_all_pairs_join(spark, monkeypatch):
    """Chains of neighbours that meet in buckets above the limit, which are then dealt out anew."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 16)
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(40):
            values.add(at)
            for bit in rng.sample(range(20), rng.choice([1, 3, 4])):
                at ^= 1 << bit
    prints = dict(enumerate(sorted(values)))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints.values()}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fp long"), 3).collect()
    number = {signed[p]: i for i, p in prints.items()}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for link in links:
        a, b = sorted((root(number[link["a"]]), root(number[link["b"]])))
        parent[b] = a
    assert {i: root(i) for i in prints} == plain_groups(prints)

"""Balance, gapless slots and limited movement of the ring."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskweave.llm import jobs, ring
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, name):
    texts = dict(read_table(spark, tables_dir(name), "documents").select("doc_id", "text").collect())
    rows = jobs.document_shards(spark, tables_dir(name)).collect()
    check_slots(rows, 8)
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}


def test_one_more_shard_moves_few_rows(documents):
    df = documents(["x"] * 4000)
    before, after = ({r["doc_id"]: r["shard"] for r in ring.assign_shards(df, n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)  # dealing anew by a remainder moves 8 of 9


def plain_walk(sizes, ring_nodes, capacity):
    """Round after round, every row waiting at a node stays there if its shard has room, else goes to the next node."""
    nodes = [i for i, shard in enumerate(ring_nodes) if shard >= 0]
    waiting = {n: [] for n in range(len(nodes))}
    for position, size in enumerate(sizes):
        waiting[next((n for n, at in enumerate(nodes) if at >= position), 0)] += [(position, k) for k in range(size)]
    room, placed = list(capacity), {}
    while any(waiting.values()):
        moved = {n: [] for n in waiting}
        for n, rows in waiting.items():
            shard = ring_nodes[nodes[n]]
            for row in rows:
                if room[shard]:
                    placed[row], room[shard] = shard, room[shard] - 1
                else:
                    moved[(n + 1) % len(nodes)].append(row)
        waiting = moved
    return placed


def test_ring_equals_a_plain_walk():
    rng = np.random.default_rng(7)
    nodes = np.full(60, -1)
    nodes[rng.choice(60, 12, replace=False)] = np.arange(12) % 4
    for sizes in (rng.integers(0, 5, 60), np.where(np.arange(60) == 31, 200, 1), np.zeros(60, int)):
        total = int(sizes.sum())
        capacity = [total // 4 + (s < total % 4) for s in range(4)]
        got = {(p, k): shard for p, first, end, shard, _ in ring.settle(sizes, nodes, capacity) for k in range(first, end)}
        assert got == plain_walk(sizes.tolist(), nodes.tolist(), capacity)


def test_number_of_cells_moves_no_row(documents, monkeypatch):
    df = documents([(i % 40 if i % 3 else 7, f"text {i}") for i in range(900)])
    whole = sorted(map(str, ring.assign_shards(df, 5).collect()))
    monkeypatch.setattr(ring, "CELL_ROWS", 4)
    assert sorted(map(str, ring.assign_shards(df, 5).collect())) == whole


def test_odd_keys(documents):
    df = documents([(None, "a"), (None, "a"), (None, None), (1, "b"), (1, "b"), (1, ""), *[(2, "hot")] * 500])
    rows = ring.assign_shards(df, 3).collect()
    check_slots(rows, 3)
    assert Counter((r["doc_id"], r["text"], r["rank"]) for r in rows) == Counter((r["doc_id"], r["text"], "x") for r in df.collect())
    assert ring.assign_shards(documents([]), 3).count() == 0
    check_slots(ring.assign_shards(documents(["a", "b"]), 5).collect(), 5)
    with pytest.raises(ValueError):
        ring.assign_shards(df.withColumnRenamed("fp", "Slot"), 3)

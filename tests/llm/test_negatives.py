"""Hard negatives against a plain comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import negatives
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def plain_negatives(rows, every, k=5):
    """rows: (id, vector, label), one per id."""
    kept = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            new = (label, [math.floor(256 * float(x)) for x in v])
            kept[i] = min(new, kept.get(i, new))
    out = []
    for a, (label, q) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, (other, v) in kept.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_vectors(spark, name):
    rows = read_table(spark, tables_dir(name), "embeddings")
    got = found(negatives.mine_hard_negatives(rows, F.col("id") % 20 == 0))
    assert got == plain_negatives([tuple(r) for r in rows.select("vec_id", "embedding", "label").collect()], 20)
    assert got


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3).tolist(), i % 3) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5], i % 2) for i in range(300, 700)]  # ties of every kind
    rows += [(1000, None, 1), (1001, [1.0, None, 1.0], 1), (1002, [float("nan")] * 3, 1), (1003, [float("inf"), 0.0, 0.0], 1),
             (1004, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), (1005, [], 1), (1006, [2.0], 1), (1100, [0.0, 0.0, 0.0], 0),
             (600, [0.1, 0.9, 0.5], 7), (600, [0.5, 0.5, 0.5], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS id", "1 AS tree", "2 AS partner")
    assert found(negatives.mine_hard_negatives(df, F.col("id") % 50 == 0)) == plain_negatives(rows, 50)


def test_long_vectors_are_an_error(spark):
    df = spark.createDataFrame([(0, [1e30], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="use fewer steps"):
        negatives.mine_hard_negatives(df, F.col("id") == 0).collect()


@pytest.mark.parametrize("n", [1, 127, 129, 5000])
def test_tiles_hold_every_point_once(n):
    points = np.random.default_rng(n).integers(-9, 9, (n, 4)).astype(float)
    order, starts = negatives.tiles(points)
    assert sorted(order) == list(range(n)) and np.diff([*starts, n]).max() <= negatives.LEAF
    tree = negatives.Tree(order, order, points[order], starts)
    assert (tree.low[-1] == points.min(axis=0)).all() and (tree.high[-1] == points.max(axis=0)).all()


def test_boxes_are_left_out():
    """Of two far groups, only the leaves of the near one are read."""
    rng = np.random.default_rng(1)
    points = np.concatenate((rng.integers(50, 60, (2000, 2)), rng.integers(-60, -50, (2000, 2)))).astype(float)
    order, starts = negatives.tiles(points)
    tree = negatives.Tree(order, np.zeros(4000, int), points[order], starts)
    far = tree.points[:, 0] < 0
    tree.points[far] = 1e6  # would win if it were read
    who, row, score = tree.best(np.array([-1]), np.array([0]), np.array([[1.0, 1.0]]), np.array([-negatives.ANY]), np.array([negatives.ANY]), 3, True)
    want = sorted((-points[i].sum(), i) for i in range(2000))[:3]
    assert list(zip(-score, row)) == want


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine_hard_negatives(df, F.col("id") % 100 == 0).count() == 0

"""The scorecard: its coefficients are optimal, and its points add up to the scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import scorecard as C
from riskweave.operators import woe as W
from riskweave.operators.drift import band
from riskweave.plans import scorecard as P
from riskweave.plans.prepare import VALUE_BREAKS, with_start_time
from riskweave.sources.tables import read_transactions
from tests.conftest import tables_dir


def test_coefficients_leave_no_slope(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(3000, 3)), 1)
    x[:, 2] = x[:, 1]  # two features that say the same
    y = (rng.random(3000) < 1 / (1 + np.exp(4 - 3 * x[:, 0] - x[:, 1]))).astype(int)
    df = spark.createDataFrame([(*map(float, v), int(t)) for v, t in zip(x, y)], "a double, b double, c double, y int")
    a, b = C.fit_logistic(df, ["a", "b", "c"], "y", 0.0005)
    off = 1 / (1 + np.exp(-(a + x @ b))) - y
    assert abs(off.mean()) < 1e-10 and np.abs(off @ x / len(y) + 0.001 * np.array(b)).max() < 1e-10
    assert b[1] == pytest.approx(b[2], abs=1e-9)
    with pytest.raises(ValueError):
        C.fit_logistic(df.where("y = 0"), ["a", "b", "c"], "y", 0.0005)


def test_points_add_up_to_scores(spark, workdir):
    out = f"{workdir}/scorecard"
    rows = P.risk_scorecard(spark, tables_dir("sf0.001"), out).collect()
    points = {(r["variable"], r["category"]): r["points"] for r in rows}
    assert len(points) == len(rows) and all((r["woe"] is None) == (r["variable"] == "base") for r in rows)
    tx = with_start_time(read_transactions(spark, tables_dir("sf0.001"))).withColumn("Value", band("Value", VALUE_BREAKS))
    texts = tx.select("TransactionId", *[W.category_text(F.col(v)).alias(v) for v in P.VARIABLES]).collect()
    scores = {r["TransactionId"]: r["score"] for r in spark.read.parquet(f"{out}/scores").collect()}
    assert len({r["TransactionId"] for r in texts}) == len(scores)
    for r in texts:
        assert math.isclose(scores[r["TransactionId"]], points["base", "base"] + sum(points.get((v, r[v]), 0) for v in P.VARIABLES), rel_tol=1e-9)
    assert 0 <= spark.read.parquet(f"{out}/auc").first()["roc_auc"] <= 1

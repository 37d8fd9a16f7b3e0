"""Training and scoring laws on the smallest tables (kept small: model fits are slow)."""

from __future__ import annotations

import math
import os
from dataclasses import replace

import numpy as np
import pytest
from riskweave.plans import training as T
from tests.conftest import tables_dir

SMALL = tables_dir("sf0.001")


def test_forest_refit_gives_the_same_rows(spark, workdir):
    a = T.train_random_forest(spark, SMALL, output_dir=os.path.join(workdir, "rf-a")).collect()
    b = T.train_random_forest(spark, SMALL, output_dir=os.path.join(workdir, "rf-b")).collect()
    key = lambda r: r["TransactionId"]
    assert sorted(a, key=key) == sorted(b, key=key)
    assert all(0.0 <= r["probability"] <= 1.0 for r in a)
    assert all(r["prediction"] == int(r["probability"] >= 0.5) for r in a)


def made_up_fold(n=1500, features=6):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(features, n))
    y = (x[0] + x[1] * x[2] + 0.4 * rng.normal(size=n) > 0.7).astype(np.uint8)
    return x, y, rng.random(n) < 0.3

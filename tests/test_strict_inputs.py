"""Odd requests and times, long vocabularies, low scores and common values. All inputs are made up for the tests."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from riskweave.functions.parsing import parse_iso_utc
from riskweave.operators import metrics, transforms

BODY = {"TransactionId": "t1", "BatchId": "b1", "CustomerId": "c1", "Amount": 5, "ProductCategory": "x", "TransactionHour": "7"}


def test_a_time_that_ends_in_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2023-01-01T00:00:00Z",), ("2023-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_utc("t")).collect()] == [False, True]


def test_more_than_ten_thousand_categories_are_encoded(spark):
    df = spark.range(12_000).select(F.concat(F.lit('é"'), F.col("id")).alias("c"))
    words = transforms.sorted_vocabulary(df, "c")
    row = df.where("c = 'é\"77'").select(transforms.one_hot_encode(df, "c", words).alias("m")).first()["m"]
    assert len(row) == 12_000 and [k for k, v in row.items() if v] == ['c_é"77']


def test_approximate_auc_of_scores_that_lie_close_together(spark):
    rng = np.random.default_rng(2)
    label = rng.integers(0, 2, 20_000)
    for scale, shift in ((1e-7, 0.0), (1e-7, 0.9), (1.0, 0.0)):
        prob = shift + scale * np.clip(rng.normal(0.4 + 0.1 * label, 0.15), 0, 1)
        df = spark.createDataFrame([("r", int(y), float(p)) for y, p in zip(label, prob)], "run_id string, label int, probability double")
        exact, near = (f(df, ["run_id"]).first() for f in (metrics.roc_auc, metrics.approx_roc_auc))
        assert near["positives"] == exact["positives"]
        assert math.isclose(near["roc_auc"], exact["roc_auc"], rel_tol=0.01)

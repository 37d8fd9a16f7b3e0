"""Customer histories against reference SQL and a plain loop. The amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
from pyspark.sql import functions as F

from riskweave.operators.history import history_features, merge_moments, running_moments
from riskweave.plans import prepare
from tests.conftest import assert_rows_match, rows_of_duck, rows_of_spark

COLUMNS = ["TransactionId", "CustomerId", "total_amount", "avg_amount", "trans_count", "std_amount", "seconds_since_last"]


def test_matches_reference_sql(spark, dataset):
    folder, con = dataset
    got = prepare.customer_history_features(spark, folder)
    assert got.columns == COLUMNS
    assert_rows_match(rows_of_spark(got, COLUMNS), rows_of_duck(con, prepare.CUSTOMER_HISTORY_FEATURES_SQL, COLUMNS), rel=1e-6, abs_tol=1e-6)


def plain_history(rows):
    out = []
    for i, who, at, amount in rows:
        if who is None or at is None:
            out.append((i, None, None, None, None, None))
            continue
        past = [r for r in rows if r[1] == who and r[2] is not None and r[2] < at]
        x = [r[3] for r in past if r[3] is not None]
        since = int((at - max(r[2] for r in past)).total_seconds() // 1) if past else None
        out.append((i, sum(x), statistics.fmean(x) if x else None, len(x), statistics.stdev(x) if len(x) > 1 else 0.0, since))
    return out


def test_a_customer_with_half_of_the_rows(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "hot" if i % 2 else f"c{i % 37}", start + dt.timedelta(seconds=int(rng.integers(0, 400))), float(rng.choice([1e9, 1.0, 1.25])))
            for i in range(1200)]
    rows += [(5000, None, start, 1.0), (5001, "hot", None, 1.0), (5002, "hot", start, None), (5003, "only", start, None), (5004, "", start, 2.0)]
    df = spark.createDataFrame(rows, "id long, who string, at timestamp, paid double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the large group spans several ranges
    try:
        got = history_features(df, "who", F.col("at"), "paid").drop("who", "at", "paid").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_rows_match([tuple(r) for r in got], plain_history(rows), rel=1e-9, abs_tol=1e-6)


def test_moments_do_not_cancel():
    own = np.array([[1.0] * 5, [1e9, 1e9 + 1, 1e9 + 2, 7.0, 7.0], [1e9, 1e9 + 1, 1e9 + 2, 7.0, 7.0], [0.0] * 5])
    out = running_moments(own, np.array([0, 0, 0, 3, 3]))
    assert out[3].tolist() == [0.0, 0.5, 2.0, 0.0, 0.0]
    assert merge_moments(np.zeros((4, 1)), own[:, :1]).tolist() == own[:, :1].tolist()


def test_no_rows(spark):
    df = spark.createDataFrame([], "who string, at timestamp, paid double")
    assert history_features(df, "who", F.col("at"), "paid").count() == 0

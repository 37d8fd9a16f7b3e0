"""RFM metrics, k-means segments and the high-risk rule."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskweave.operators import rfm as R
from riskweave.plans import labels as L
from tests.conftest import assert_rows_match, rows_of_duck, rows_of_spark

SCHEMA = "CustomerId string, Amount double, TransactionStartTime string"

# Made up for these tests. A refund lowers what "north" spent, and both customers were last seen on the same day.
REFUND = [("north", 40.0, "2021-03-02T08:00:00Z"), ("north", 75.5, "2021-03-04T09:30:00Z"),
          ("north", -15.5, "2021-03-04T10:00:00Z"), ("south", 12.0, "2021-03-04T21:15:00Z")]
# "gone" bought once, a month before the others stopped.
ONE_GONE = [("gone", 30.0, "2021-05-01T12:00:00Z"), ("steady", 90.0, "2021-05-27T12:00:00Z"), ("steady", 60.0, "2021-05-29T07:00:00Z"),
            ("busy", 400.0, "2021-05-30T18:00:00Z"), ("busy", 20.0, "2021-05-31T06:00:00Z"), ("busy", 35.0, "2021-05-31T08:00:00Z")]


def test_rfm_metrics_match_reference_sql(spark, dataset):
    folder, con = dataset
    cols = ["CustomerId", "Recency", "Frequency", "Monetary"]
    got = rows_of_spark(L.rfm_metrics(spark, folder), cols)
    assert_rows_match(got, rows_of_duck(con, L.RFM_METRICS_SQL, cols), rel=1e-9)


def test_refunds_are_netted_and_a_recency_tie_goes_to_the_smaller_customer(spark):
    df = spark.createDataFrame(REFUND, SCHEMA)
    got = {r["CustomerId"]: r for r in R.rfm_metrics(df).collect()}
    assert {k: (r["Recency"], r["Frequency"]) for k, r in got.items()} == {"north": (1, 3), "south": (1, 1)}
    assert math.isclose(got["north"]["Monetary"], math.log1p(40 + 75.5 - 15.5))
    assert math.isclose(got["south"]["Monetary"], math.log1p(12))
    customers, _ = L.label_customers(df, k=2, seed=42)
    assert {r["CustomerId"]: r["is_high_risk"] for r in customers.collect()} == {"north": 0, "south": 1}


def test_only_the_customer_who_left_is_flagged(spark):
    df = spark.createDataFrame(ONE_GONE, SCHEMA)
    rfm = {r["CustomerId"]: r for r in R.rfm_metrics(df).collect()}
    assert {k: (r["Recency"], r["Frequency"]) for k, r in rfm.items()} == {"gone": (30, 1), "steady": (3, 2), "busy": (1, 3)}
    scaled = {r["CustomerId"]: r for r in R.rfm_kmeans(R.rfm_metrics(df), k=2, seed=42).collect()}
    days = np.array([30, 3, 1])
    assert np.allclose([scaled[c]["recency_scaled"] for c in ("gone", "steady", "busy")], (days - days.mean()) / days.std())
    customers, _ = L.label_customers(df, k=2, seed=42)
    assert {r["CustomerId"]: r["is_high_risk"] for r in customers.collect()} == {"gone": 1, "steady": 0, "busy": 0}


def test_recency_counts_elapsed_days_not_dates(spark):
    rows = [("A", 1.0, "2023-01-01T23:00:00Z"), ("B", 1.0, "2023-01-03T01:00:00Z"),
            ("A", None, "n/a"), (None, 5.0, "2023-01-05T00:00:00Z")]
    got = {r["CustomerId"]: r for r in R.rfm_metrics(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Latest time comes from the null-customer row: snapshot 2023-01-06T00:00.
    assert got["A"]["Recency"] == 4 and got["B"]["Recency"] == 2
    assert got["A"]["Frequency"] == 2


def test_net_amount_is_clamped_before_the_log(spark):
    rows = [("A", 100.0, "2023-01-01T00:00:00Z"), ("A", -300.0, "2023-01-02T00:00:00Z")]
    got = R.rfm_metrics(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert got["Monetary"] == 0.0 and got["Frequency"] == 2


def test_high_risk_rule_needs_both_minima_in_the_tied_cluster(spark):
    summary = spark.createDataFrame(
        [(0, 9.0, 5.0, 5.0, 1), (1, 9.0, 2.0, 6.0, 1), (2, 1.0, 3.0, 1.0, 1)],
        "Cluster int, Recency double, Frequency double, Monetary double, CustomerCount bigint")
    assert spark.range(1).select(R.high_risk_cluster_id(summary)).collect()[0][0] == 0
    summary2 = spark.createDataFrame(
        [(0, 9.0, 5.0, 5.0, 1), (1, 9.0, 2.0, 1.0, 1), (2, 1.0, 3.0, 3.0, 1)], summary.schema)
    assert spark.range(1).select(R.high_risk_cluster_id(summary2)).collect()[0][0] == 1
    empty = summary.limit(0)
    assert spark.range(1).select(R.high_risk_cluster_id(empty)).collect()[0][0] == 0


def test_kmeans_partition_is_a_local_optimum(spark, dataset):
    folder, _ = dataset
    out = L.rfm_kmeans(spark, folder).collect()
    x = np.array([[r["recency_scaled"], r["frequency_scaled"], r["monetary_scaled"]] for r in out])
    c = np.array([r["Cluster"] for r in out])
    assert sorted(set(c)) == [0, 1, 2]
    means = np.array([x[c == j].mean(axis=0) for j in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(c)), c]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    for col in range(3):
        assert abs(x[:, col].mean()) < 1e-9
        assert abs(x[:, col].std() - 1) < 1e-9 or x[:, col].std() < 1e-12


def test_rfm_risk_labels_flag_exactly_one_cluster(spark, dataset, workdir):
    folder, con = dataset
    import os
    out = os.path.join(workdir, "labels-" + os.path.basename(folder))
    customers = L.rfm_risk_labels(spark, folder, output_dir=out).collect()
    n = con.sql("SELECT count(DISTINCT CustomerId) FROM transactions").fetchall()[0][0]
    assert len(customers) == n
    flagged = {r["Cluster"] for r in customers if r["is_high_risk"] == 1}
    assert len(flagged) == 1
    for r in customers:
        assert (r["Cluster"] is None) == (r["Recency"] is None) == (r["is_high_risk"] is None)
    summary = spark.read.parquet(f"{out}/cluster_summary").collect()
    assert sum(r["CustomerCount"] for r in summary) == sum(r["Cluster"] is not None for r in customers)
    labelled = spark.read.parquet(f"{out}/transactions_labelled")
    assert labelled.count() == con.sql("SELECT count(*) FROM transactions").fetchall()[0][0]

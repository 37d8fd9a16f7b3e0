"""Drift, label migration and back-tests against reference SQL, laws and plain loops."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import drift as D
from riskweave.operators import metrics as M
from riskweave.plans import monitoring as MO
from riskweave.sources.tables import read_transactions
from tests.conftest import match_keyed, rows_of_duck, rows_of_spark, tables_dir


def test_drift_matches_reference_sql(spark, dataset, workdir):
    folder, con = dataset
    got = MO.drift_report(spark, folder)
    match_keyed(rows_of_spark(got, ["feature", "psi"]), rows_of_duck(con, MO.DRIFT_REPORT_SQL, ["feature", "psi"]), 1, rel=1e-6)
    assert got.count() == 17


def test_cuts_stand_at_exact_positions(spark):
    values = [float(v) for v in np.random.default_rng(3).integers(0, 40, 997)] + [5.0] * 400
    df = spark.createDataFrame([(v, None) for v in values] + [(None, None), (float("nan"), None)], "x double, nothing double")
    ordered = sorted(values)
    want = sorted({ordered[math.ceil(k * len(values) / 20) - 1] for k in range(1, 20)})
    assert D.quantile_cuts(df, ["x", "nothing"]) == {"x": want, "nothing": []}


def test_drift_of_new_categories_and_empty_periods(spark):
    fit = spark.createDataFrame([(1.0, "a", 1), (2.0, "a", 0), (None, "b", 0), (3.0, None, 0)], "x double, c string, y int")
    later = spark.createDataFrame([(0.5, "a", 1), (None, "new", 0), (9.0, "newer", 0), (9.0, "b", 1)], "x double, c string, y int")
    bins = {(r["feature"], r["bin"]): (r["fit_share"], r["later_share"]) for r in D.drift_bins(fit, later, ["x"], ["c"], "y").collect()}
    assert {k: v for k, v in bins.items() if k[0] == "c"} == {
        ("c", "a"): (0.5, 0.25), ("c", "b"): (0.25, 0.25), ("c", "missing"): (0.25, 0.0), ("c", None): (0.0, 0.5)}
    assert bins["x", "missing"] == (0.25, 0.25) and bins["x", "(-inf,1)"] == (0.0, 0.25)
    none = D.stability_index(D.drift_bins(fit, later.limit(0), ["x"], ["c"], "y"), ["x", "c"])
    assert {tuple(r) for r in none.collect()} == {("x", None), ("c", None)}


def test_label_moves_follow_each_customer(spark):
    months = [dt.date(2023, m, 1) for m in (2, 3, 4)]
    labels = {"a": (0, 1, 1), "b": (1, 1, 0), "c": (None, 0, 0), "d": (None, None, 1), "e": (0, 0, 0)}
    rows = [(m, c, own[i]) for c, own in labels.items() for i, m in enumerate(months) if own[i] is not None]
    got = {tuple(r) for r in MO.label_moves(spark.createDataFrame(rows, "month date, CustomerId string, is_high_risk int")).collect()}
    assert got == {(months[1], "other", "high", 1, 0.5), (months[1], "other", "other", 1, 0.5), (months[1], "high", "high", 1, 1.0),
                   (months[1], "new", "other", 1, 1.0), (months[2], "high", "high", 1, 0.5), (months[2], "high", "other", 1, 0.5),
                   (months[2], "other", "other", 2, 1.0), (months[2], "new", "high", 1, 1.0)}


def test_migration_counts_every_customer_seen(spark, workdir, monkeypatch):
    monkeypatch.setattr(MO, "MONTHS", MO.MONTHS[3:6])
    rows = MO.risk_label_migration(spark, tables_dir("sf0.001")).collect()
    timed = MO._timed(spark, tables_dir("sf0.001"))
    for before, month in zip(MO.MONTHS, MO.MONTHS[1:]):
        seen = [MO._before(timed, m).select(F.countDistinct("CustomerId")).first()[0] for m in (before, month)]
        own = [r for r in rows if r["month"] == month]
        assert [sum(r["customers"] for r in own if r["previous"] != "new"), sum(r["customers"] for r in own)] == seen


def test_backtest_knows_nothing_of_later_transactions(spark, workdir, monkeypatch):
    cutoff = dt.date(2023, 7, 1)
    monkeypatch.setattr(MO, "BACKTESTS", {cutoff: MO.BACKTESTS[cutoff]})
    small = f"{workdir}/until-october"
    tx = read_transactions(spark, tables_dir("sf0.001"))
    tx.where("TransactionStartTime < '2023-09'").write.parquet(f"{small}/transactions.parquet")
    whole = MO.out_of_time_backtest(spark, tables_dir("sf0.001"), f"{workdir}/backtest")
    key = lambda r: r["CustomerId"]
    got, cut = (sorted(df.collect(), key=key) for df in (whole, MO.out_of_time_backtest(spark, small)))
    assert [(r["CustomerId"], r["probability"]) for r in got] == [(r["CustomerId"], r["probability"]) for r in cut]
    assert all(0 <= r["probability"] <= 1 for r in got) and {r["cutoff"] for r in got} == {cutoff}
    stored = spark.read.parquet(f"{workdir}/backtest/metrics").first()
    assert stored["roc_auc"] == pytest.approx(M.model_comparison(whole.withColumnRenamed("is_high_risk", "label"), ["cutoff"]).first()["roc_auc"])

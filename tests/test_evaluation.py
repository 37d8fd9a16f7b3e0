"""Evaluation metrics against reference SQL and the worked case."""

from __future__ import annotations

import math

import pytest

from riskweave.operators import metrics as M
from riskweave.plans import evaluation as E
from tests.conftest import match_keyed, rows_of_duck, rows_of_spark

CASES = [
    (E.classification_metrics, E.CLASSIFICATION_METRICS_SQL,
     ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"]),
    (E.roc_auc, E.ROC_AUC_SQL, ["positives", "negatives", "roc_auc"]),
    (E.model_comparison, E.MODEL_COMPARISON_SQL, ["n_rows", "accuracy", "precision", "recall", "f1", "roc_auc"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql, cols):
    folder, con = dataset
    keys = ["run_id", "model_name"]
    match_keyed(rows_of_spark(job(spark, folder), keys + cols), rows_of_duck(con, sql, keys + cols), 2,
                rel=1e-9)


def test_score_bands(spark, dataset):
    folder, con = dataset
    cols = ["run_id", "model_name", "band", "count", "positives", "mean_probability", "observed_rate", "precision", "recall", "false_positive_rate"]
    got = rows_of_spark(E.score_band_report(spark, folder), cols)
    match_keyed(got, rows_of_duck(con, E.SCORE_BAND_REPORT_SQL, cols), 3)
    at_half = {r[:2]: r[7:9] for r in got if r[2] == 5}
    for r in E.model_comparison(spark, folder).collect():
        assert at_half[r["run_id"], r["model_name"]] == pytest.approx((r["precision"], r["recall"]))


def test_score_bands_at_their_edges(spark):
    scores = [-1.0, 0.0, 0.1, 0.3, 0.6, 0.7, 0.7 - 1e-12, 1.0, 7.0]
    df = spark.createDataFrame([("m", 0, p) for p in scores], "m string, label int, probability double")
    got = {r["band"]: (r["count"], r["recall"]) for r in M.score_bands(df, ["m"]).collect()}
    assert got == {0: (2, 0.0), 1: (1, 0.0), 3: (1, 0.0), 6: (2, 0.0), 7: (1, 0.0), 9: (2, 0.0)}


def test_select_best_model(spark, dataset):
    folder, con = dataset
    cols = ["run_id", "best_model", "best_f1"]
    match_keyed(rows_of_spark(E.select_best_model(spark, folder), cols),
                rows_of_duck(con, E.SELECT_BEST_MODEL_SQL, cols), 1)


def test_approx_auc_within_one_percent(spark, dataset):
    folder, con = dataset
    exact = {(r[0], r[1]): r for r in rows_of_duck(con, E.ROC_AUC_SQL,
                                                   ["run_id", "model_name", "positives", "negatives", "roc_auc"])}
    for r in E.approx_roc_auc(spark, folder).collect():
        e = exact[(r["run_id"], r["model_name"])]
        assert (r["positives"], r["negatives"]) == (e[2], e[3])
        assert abs(r["roc_auc"] - e[4]) <= 0.01 * e[4]


def test_worked_case(spark):
    # (label, probability) pairs of a made-up hold-out.
    rows = [("r", "m", 1, 0.9), ("r", "m", 1, 0.5), ("r", "m", 0, 0.5), ("r", "m", 0, 0.2), ("r", "m", 1, 0.1)]
    df = spark.createDataFrame(rows, "run_id string, model_name string, label int, probability double")
    m = M.model_comparison(df, ["run_id", "model_name"]).collect()[0]
    assert math.isclose(m["accuracy"], 0.6)
    for k in ("precision", "recall", "f1"):
        assert math.isclose(m[k], 2 / 3)
    assert math.isclose(m["roc_auc"], 0.583333, abs_tol=1e-6)


def test_best_model_ties_and_zero_f1(spark):
    m = spark.createDataFrame(
        [("a", "GradientBoosting", 0.5), ("a", "RandomForest", 0.5), ("b", "RandomForest", 0.0),
         ("b", "GradientBoosting", 0.0)], "run_id string, model_name string, f1 double")
    got = [tuple(r) for r in M.select_best(m).collect()]
    assert got == [("a", "RandomForest", 0.5)]


def test_auc_is_partition_independent(spark, dataset):
    folder, _ = dataset
    a = sorted(tuple(r) for r in E.roc_auc(spark, folder).collect())
    from riskweave.sources.tables import read_predictions
    shuffled = M.usable_scores(read_predictions(spark, folder).repartition(13))
    b = sorted(tuple(r) for r in M.roc_auc(shuffled, ["run_id", "model_name"]).collect())
    assert [x[:4] for x in a] == [x[:4] for x in b]
    assert all(math.isclose(x[4], y[4], rel_tol=1e-12) for x, y in zip(a, b))

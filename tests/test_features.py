"""Feature stages: fitted output, period apply with saved state, one-hot maps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskweave.operators import sparse
from riskweave.plans import features as FE
from tests.conftest import assert_rows_match, rows_of_duck, rows_of_spark

COLS = ["TransactionId", "CustomerId", *FE.FEATURE_COLUMNS]


def test_fit_woe_matches_reference_sql(spark, dataset, workdir):
    folder, con = dataset
    out = os.path.join(workdir, "fitwoe-" + os.path.basename(folder))
    df = FE.feature_table_fit_woe(spark, folder, output_dir=out)
    assert df.columns == [*COLS, "FraudResult"]
    got = rows_of_spark(df, COLS + ["FraudResult"])
    assert_rows_match(got, rows_of_duck(con, FE.FEATURE_TABLE_FIT_WOE_SQL, COLS + ["FraudResult"]),
                      rel=1e-6, abs_tol=1e-9)
    assert spark.read.parquet(f"{out}/iv_summary").count() == 7


def test_period_apply_matches_reference_sql(spark, dataset, workdir):
    folder, con = dataset
    out = os.path.join(workdir, "apply-" + os.path.basename(folder))
    df = FE.feature_table_apply(spark, folder, output_dir=out)
    assert df.columns == COLS
    assert_rows_match(rows_of_spark(df, COLS), rows_of_duck(con, FE.FEATURE_TABLE_APPLY_SQL, COLS),
                      rel=1e-6, abs_tol=1e-9)


def test_apply_uses_only_saved_state(spark, dataset, workdir):
    folder, _ = dataset
    from riskweave.sources.tables import read_transactions
    out = os.path.join(workdir, "state-" + os.path.basename(folder))
    tx = read_transactions(spark, folder)
    state = FE.fit_features(tx, out)
    a = FE.apply_features(tx.limit(200), state).collect()
    b = FE.apply_features(tx.limit(200), FE.FeatureState(spark, out)).collect()
    assert a == b
    assert state.stages().stages[0].table.first()["Amount__sd"] > 0


def test_onehot_feature_table(spark, dataset, workdir):
    folder, con = dataset
    out = os.path.join(workdir, "onehot-" + os.path.basename(folder))
    df = FE.feature_table_fit(spark, folder, output_dir=out)
    n = con.sql("SELECT count(*) FROM transactions").fetchall()[0][0]
    assert df.count() == n
    cats = {r[0] for r in con.sql("SELECT DISTINCT coalesce(ProductCategory, 'missing') FROM transactions").fetchall()}
    row = df.select("ProductCategory_onehot").first()[0]
    assert set(row) == {f"ProductCategory_{c}" for c in cats}
    ones = df.select(F.aggregate(F.map_values("ProductCategory_onehot"), F.lit(0), lambda a, b: a + b).alias("s"))
    assert ones.where("s <> 1").count() == 0


def test_sparse_rows_match_reference_sql(spark, dataset, workdir):
    folder, con = dataset
    out = os.path.join(workdir, "sparse-" + os.path.basename(folder))
    got = [(r[0], r[1], r[2], tuple(r[3])) for r in FE.sparse_one_hot_table(spark, folder, out).collect()]
    want = [(r[0], r[1], r[2], tuple(r[3])) for r in con.sql(FE.SPARSE_ONE_HOT_TABLE_SQL).fetchall()]
    key = lambda r: (r[0], r[1] or "", r[3])
    assert sorted(got, key=key) == sorted(want, key=key)
    words = spark.read.parquet(f"{out}/vocabulary")
    assert words.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (0, got[0][2] - 1, got[0][2])


def test_sparse_rows_without_a_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([("b", 2), ("a", None), (None, 2), ("é", 1)], "c string, n int")
    words = sparse.vocabulary(df.limit(3), ["c", "n"])
    assert [r["category"] for r in words.orderBy("position").collect()] == ["a", "b", "missing", "2", "missing"]
    monkeypatch.setattr(sparse, "BROADCAST_LOOKUP_ROWS", 0)
    got = {tuple(r) for r in sparse.sparse_positions(df, ["c", "n"], words).selectExpr("c", "n", "array_join(positions, ' ')").collect()}
    assert got == {("b", 2, "1 3"), ("a", None, "0 4"), (None, 2, "2 3"), ("é", 1, "")}

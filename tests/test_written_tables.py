"""Jobs that write tables: what they return and what lies beside it."""

from __future__ import annotations

import os

from riskweave.plans import prepare as P
from riskweave.plans import training as T
from tests.conftest import duck_for, match_keyed, rows_of_duck, rows_of_spark, tables_dir

SMALL = tables_dir("sf0.001")


def test_information_values_and_the_woe_table_beside_them(spark, dataset, workdir):
    folder, con = dataset
    out = os.path.join(workdir, "woe-iv-" + os.path.basename(folder))
    cols = ["Variable_Name", "Information_Value"]
    match_keyed(rows_of_spark(P.woe_iv_report(spark, folder, output_dir=out), cols),
                rows_of_duck(con, P.INFORMATION_VALUE_SQL, cols), 1)
    stored = spark.read.parquet(f"{out}/woe_table")
    assert stored.count() == len(rows_of_duck(con, P.WOE_TABLE_SQL, stored.columns))


def test_export_keeps_every_row_and_marks_one_category_at_most(spark, workdir):
    df = P.encoded_export(spark, SMALL, output_dir=os.path.join(workdir, "encoded"))
    n, currencies = duck_for(SMALL).sql("SELECT count(*), count(DISTINCT CurrencyCode) FROM transactions").fetchall()[0]
    marks = [c for c in df.columns if c.startswith("CurrencyCode_")]
    assert len(marks) == currencies - 1
    rows = df.select(*[f"`{c}`" for c in marks]).collect()
    assert len(rows) == n and all(sum(r) in (0, 1) for r in rows)


def test_training_table_keeps_the_rows_of_labelled_customers(spark, workdir):
    df = T.build_training_table(spark, SMALL, output_dir=os.path.join(workdir, "training-table"))
    got = {r["CustomerId"]: r["count"] for r in df.groupBy("CustomerId").count().collect()}
    con = duck_for(SMALL)
    want = dict(con.sql("SELECT CustomerId, count(*) FROM transactions WHERE CustomerId IS NOT NULL GROUP BY 1").fetchall())
    assert got and all(want[c] == n for c, n in got.items())
    assert df.where("is_high_risk IS NULL OR CustomerId IS NULL").count() == 0
    labels = df.groupBy("CustomerId").agg({"is_high_risk": "min", "Frequency": "min"}).collect()
    assert {r["CustomerId"]: r["min(Frequency)"] for r in labels} == got
    assert {r["min(is_high_risk)"] for r in labels} == {0, 1}

"""The distributed ordered prefix against a direct pandas computation."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskweave.operators.ranking import exact_quantiles, ordered_prefix


def test_positions_and_running_sums(spark):
    rng = np.random.default_rng(3)
    n = 3000
    # Made-up rows: three groups plus null keys, weights with nulls.
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c", None], n),
        "o": rng.permutation(n).astype("int64"),
        "w": np.where(rng.random(n) < 0.1, np.nan, rng.integers(0, 5, n).astype(float)),
    })
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, o long, w double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = ordered_prefix(df.repartition(7), ["g"], ["o"], ["w"], index_col="idx").toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = pdf.assign(g=pdf["g"].fillna("<null>")).sort_values(["g", "o"])
    want["idx"] = want.groupby("g").cumcount()
    want["cum_w"] = want.groupby("g")["w"].transform(lambda s: s.fillna(0).cumsum() - s.fillna(0))
    got = got.assign(g=got["g"].fillna("<null>")).sort_values(["g", "o"]).reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert (got["idx"].to_numpy() == want["idx"].to_numpy()).all()
    assert np.allclose(got["cum_w"].to_numpy(), want["cum_w"].to_numpy())


def test_exact_quantiles_interpolate(spark):
    # Values 1, 2, 3, 10 give quartiles 1.75, 2.5, 4.75.
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0), ("y", 5.0), ("y", None)],
                               "name string, v double")
    got = {r["name"]: r for r in exact_quantiles(df, "name", "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()}
    assert (got["x"]["q1"], got["x"]["q2"], got["x"]["q3"], got["x"]["n"]) == (1.75, 2.5, 4.75, 4)
    assert (got["y"]["q1"], got["y"]["q3"], got["y"]["n"]) == (5.0, 5.0, 1)

"""Feature stages on tables of any schema. The sales rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import functions as F

from riskweave.operators import woe as W
from riskweave.operators.stages import TableModel
from riskweave.plans import features as FE

SALES = [(1, "a", 10.0, dt.datetime(2024, 5, 1, 7), "red", 1), (2, "a", 30.0, dt.datetime(2024, 5, 2, 8), "blue", 0),
         (3, "b", None, None, "red", 0), (4, None, 50.0, dt.datetime(2024, 6, 3, 9), None, 1), (4, "b", 20.0, dt.datetime(2024, 6, 3, 9), "green", 0)]
NAMES = ["id", "who", "paid", "at", "colour", "bad"]


def sales(spark, names=NAMES):
    return spark.createDataFrame(SALES, "id long, who string, paid double, at timestamp, colour string, bad int").toDF(*names)


def table(spark, workdir, name, names=NAMES, **options):
    df = sales(spark, names)
    key, who, paid, at, _, bad = names
    return FE.feature_table(df, f"{workdir}/{name}", FE.spec_from_types(df, [key], at, who, paid, bad), bad, **options)


def test_names_do_not_matter(spark, workdir):
    plain = table(spark, workdir, "plain")
    other = table(spark, workdir, "renamed", ["k", "b c", "x.y".replace(".", "_"), "z", "A", "t"])
    assert plain.columns == ["id", "who", "paid", *FE.S.DATE_PARTS, *FE.S.AGGREGATE_COLUMNS, "colour", "bad"]
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, other.collect()), key=str)


class ShareModel(TableModel):
    """Fitted shares of the rows."""

    def _transform(self, dataset):
        shares = {(r["c"], r["v"]): r["share"] for r in self.table.collect()}
        for c in self.columns:
            known = F.create_map(*[F.lit(x) for (n, v), s in shares.items() if n == c for x in (v, s)])
            dataset = dataset.withColumn(c, F.coalesce(known[F.coalesce(c, F.lit("?"))], F.lit(0.0)))
        return dataset


class Shares(Estimator):
    """An encoder of the caller's: each category becomes its share of the rows."""

    def __init__(self, columns):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset):
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.coalesce(c, F.lit("?")).alias("v")) for c in self.columns])
        return ShareModel(self.columns, dataset.select(F.inline(pairs)).groupBy("c", "v").agg((F.count("*") / dataset.count()).alias("share")))


def test_an_encoder_of_the_callers(spark, workdir):
    got = table(spark, workdir, "shares", encoder=lambda columns, target: Shares(columns))
    assert sorted(r["colour"] for r in got.collect()) == [0.2, 0.2, 0.2, 0.4, 0.4]
    state = FE.FeatureState(spark, f"{workdir}/shares/state")
    assert isinstance(state.stages(), PipelineModel)
    later = FE.apply_features(sales(spark).withColumn("colour", F.lit("pink")), state).collect()
    assert {r["colour"] for r in later} == {0.0}


def test_names_of_added_features_are_refused(spark):
    with pytest.raises(ValueError, match="total_amount"):
        FE.spec_from_types(sales(spark, ["id", "who", "paid", "at", "total_amount", "bad"]), ["id"], "at", "who", "paid", "bad")


def test_woe_sign_and_smoothing(spark):
    df = sales(spark)
    plain = {r["category"]: r["woe"] for r in W.woe_table(df, ["colour"], "bad").collect()}
    turned = {r["category"]: r["woe"] for r in W.woe_table(df, ["colour"], "bad", good_over_bad=True).collect()}
    assert turned == {k: pytest.approx(-v) for k, v in plain.items()}
    smooth = W.woe_table(df, ["colour"], "bad", good_over_bad=True, smoothing=0.5).collect()
    bad, good = {"red": 1, "missing": 1}, {"red": 1, "blue": 1, "green": 1}
    for r in smooth:
        e, g = bad.get(r["category"], 0), good.get(r["category"], 0)
        assert r["woe"] == pytest.approx(math.log(((g + 0.5) / (3 + 2)) / ((e + 0.5) / (2 + 2))))
        assert r["iv_part"] >= 0

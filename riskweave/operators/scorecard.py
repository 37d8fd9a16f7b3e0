"""Credit scorecards: points per category from a logistic regression on Weight of Evidence.

A score falls with risk. ``POINTS_TO_DOUBLE`` points halve the odds of the event,
and ``BASE_SCORE`` points stand for odds of 1 to ``BASE_ODDS``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators import woe as W

BASE_SCORE, BASE_ODDS, POINTS_TO_DOUBLE = 600, 19, 50
FACTOR = POINTS_TO_DOUBLE / math.log(2)


def fit_logistic(df: DataFrame, features: Sequence[str], target: str, l2: float, max_steps: int = 100) -> tuple[float, list[float]]:
    """Intercept and coefficients that minimise mean log loss plus ``l2`` times the sum of squared coefficients.

    Target 1 is the event. Equal rows are counted once and for all, then each of
    Newton's steps is one aggregate over the counts, so the result is exact to
    rounding. Rows of one class only are an error.
    """
    y = F.coalesce((F.col(target) == 1).cast("long"), F.lit(0))
    rows = df.groupBy(*features).agg(F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_events")).checkpoint()
    n, events = rows.agg(F.sum("_n"), F.sum("_events")).first()
    if not n or events in (0, n):
        raise ValueError(f"{events or 0} of {n or 0} rows have the event; a regression needs rows of both classes")
    x = [F.lit(1.0), *[F.col(c) for c in features]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    penalty = np.array([0.0, *[2 * l2] * len(features)])

    def figures(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((c * float(b) for c, b in zip(x, beta)), F.lit(0.0))
        known = rows.withColumn("_z", z).withColumn("_p", 1 / (1 + F.exp(-F.col("_z"))))
        off, curve = F.col("_n") * F.col("_p") - F.col("_events"), F.col("_n") * F.col("_p") * (1 - F.col("_p"))
        loss = F.col("_n") * (F.greatest("_z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_z")))) - F.col("_events") * F.col("_z")
        found = np.array(known.agg(F.sum(loss), *[F.sum(off * c) for c in x], *[F.sum(curve * x[i] * x[j]) for i, j in pairs]).first()) / n
        curvature = np.diag(penalty)
        for (i, j), h in zip(pairs, found[1 + len(x):]):
            curvature[i, j] += h
            curvature[j, i] = curvature[i, j]
        return found[0] + penalty @ beta ** 2 / 2, found[1:1 + len(x)] + penalty * beta, curvature

    beta = np.array([math.log(events / (n - events)), *[0.0] * len(features)])
    loss, slope, curvature = figures(beta)
    for _ in range(max_steps):
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < 1e-11:
            break
        new = figures(beta - step)
        while new[0] > loss + 1e-12:  # too far: the loss is convex, so a shorter step lowers it
            step = step / 2
            new = figures(beta - step)
        beta, (loss, slope, curvature) = beta - step, new
    return float(beta[0]), beta[1:].tolist()


def scorecard(woe: DataFrame, variables: Sequence[str], intercept: float, coefficients: Sequence[float]) -> DataFrame:
    """Points per (variable, category) of a WoE table, and those that every row starts with ('base')."""
    spark = woe.sparkSession
    known = spark.createDataFrame(list(zip(variables, coefficients)), "variable string, coefficient double")
    base = [("base", "base", None, None, BASE_SCORE - FACTOR * (intercept + math.log(BASE_ODDS)))]
    rows = woe.join(F.broadcast(known), "variable").select(
        "variable", "category", "woe", "coefficient", (-FACTOR * F.col("coefficient") * F.col("woe")).alias("points"))
    return rows.unionByName(spark.createDataFrame(base, rows.schema))


def score(df: DataFrame, woe: DataFrame, variables: Sequence[str], intercept: float, coefficients: Sequence[float]) -> DataFrame:
    """``df`` with the variables replaced by their WoE, and ``score``; categories not in the table add no points."""
    encoded = W.woe_encode(df, variables, woe)
    risk: Column = sum((F.col(v) * b for v, b in zip(variables, coefficients)), F.lit(intercept))
    return encoded.withColumn("score", BASE_SCORE - FACTOR * (risk + math.log(BASE_ODDS)))

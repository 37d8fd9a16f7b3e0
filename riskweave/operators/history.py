"""What was known of a group just before each of its rows.

Count, mean and squared deviations of two sets of amounts merge into those of
both (Chan, Golub and LeVeque, 1979), so a running history is a prefix of such
merges. Rows are sorted by group and time into ranges: a group with very many
rows spans many tasks, and each task then needs only what the earlier ranges
held of its first group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalar import nan_as_null
from riskweave.session import ship_package

MOMENTS = ["n", "total", "mean", "m2"]


def merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two disjoint sets of amounts together; the rows are those of ``MOMENTS``."""
    n, gap = a[0] + b[0], b[2] - a[2]
    share = np.divide(b[0], n, out=np.zeros_like(n), where=n > 0)
    return np.stack([n, a[1] + b[1], np.where(a[0] > 0, a[2] + gap * share, b[2]),
                     np.where(a[0] > 0, a[3] + b[3] + gap * gap * a[0] * share, b[3])])


def running_moments(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Moments of each column's amounts and all earlier ones from column ``first`` on.

    A doubling scan: after k passes each column covers 2^k others.
    """
    at, out, step = np.arange(own.shape[1]), own.copy(), 1
    while len(rows := np.flatnonzero(at - step >= first)):
        out[:, rows] = merge_moments(out[:, rows - step], out[:, rows])
        step *= 2
    return out


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Moments and latest time of the earlier instants of each row's group, within the task."""
    key, carried, latest = None, np.zeros((4, 1)), None
    for pdf in batches:
        if pdf.empty:
            continue
        groups = pdf["group"].to_numpy()
        new = np.ones(len(pdf), bool)
        new[1:] = groups[1:] != groups[:-1]
        new[0] = groups[0] != key
        first = np.maximum.accumulate(np.where(new, np.arange(len(pdf)), 0))
        until = running_moments(pdf[MOMENTS].to_numpy(np.float64).T, first)
        open_rows = np.cumsum(new) == 0
        until[:, open_rows] = merge_moments(np.broadcast_to(carried, (4, open_rows.sum())), until[:, open_rows])
        before = np.concatenate((carried, until[:, :-1]), axis=1)
        before[:, new] = 0
        times = pdf["at"].to_numpy(np.int64)
        previous = pd.array(np.concatenate(([latest or 0], times[:-1])), dtype="Int64")
        previous[new] = pd.NA
        key, carried, latest = groups[-1], until[:, -1:], int(times[-1])
        yield pdf.assign(**{f"before_{m}": v for m, v in zip(MOMENTS, before)}, previous=previous)


def _carried(ends: list) -> list[tuple]:
    """For each range, the moments and latest time that earlier ranges hold of its first group."""
    out, key, state, latest = [], None, np.zeros((4, 1)), None
    for r in sorted(ends, key=lambda r: r["range"]):
        if r["first"] == key:
            out.append((r["range"], key, *state[:, 0].tolist(), latest))
        last = r["last"]
        here = merge_moments(np.array([[last[f"before_{m}"]] for m in MOMENTS]), np.array([[float(last[m])] for m in MOMENTS]))
        state = merge_moments(state, here) if last["group"] == key and r["first"] == key else here
        key, latest = last["group"], last["at"]
    return out


def history_features(df: DataFrame, group: str, time: Column, amount: str) -> DataFrame:
    """Adds to every row what its group's rows at strictly earlier times add up to.

    ``total_amount`` (0 if there are none), ``avg_amount`` (null), ``trans_count``
    and ``std_amount`` (0 below two) as in the aggregates per customer, and
    ``seconds_since_last``. Rows at the same instant are not in each other's
    history. All five are null where the group or the time is null; such rows
    are in no history. Null and NaN amounts count for the time only.

    The driver holds one row per range of the sort, whatever the number of rows.
    """
    ship_package(df.sparkSession)
    rows = df.withColumns({"_group": F.col(group).cast("string"), "_at": F.unix_micros(time)})
    x = nan_as_null(F.col(amount).cast("double"))
    instants = rows.where("_group IS NOT NULL AND _at IS NOT NULL").groupBy(F.col("_group").alias("group"), F.col("_at").alias("at")).agg(
        F.count(x).cast("double").alias("n"), F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        F.coalesce(F.avg(x), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(x) * F.count(x), F.lit(0.0)).alias("m2"))
    ordered = instants.orderBy("group", "at").withColumn("range", F.spark_partition_id())
    fields = ", ".join(f"before_{m} double" for m in MOMENTS)
    known = ", ".join(f"{m} double" for m in MOMENTS)
    scanned = ordered.mapInPandas(_scan, f"group string, at long, {known}, range int, {fields}, previous long").checkpoint()
    row = F.struct("group", "at", *MOMENTS, *[f"before_{m}" for m in MOMENTS])
    ends = scanned.groupBy("range").agg(F.min("group").alias("first"), F.max(row).alias("last")).collect()
    carried = df.sparkSession.createDataFrame(_carried(ends), "range int, group string, c_n double, c_total double,"
                                              " c_mean double, c_m2 double, c_previous long")
    gap, n = F.col("before_mean") - F.col("c_mean"), F.col("c_n") + F.col("before_n")
    both = (F.col("c_n") > 0) & (F.col("before_n") > 0)
    c_n = F.coalesce("c_n", F.lit(0.0))
    found = scanned.join(F.broadcast(carried), ["range", "group"], "left").select(
        F.col("group").alias("_group"), F.col("at").alias("_at"), (c_n + F.col("before_n")).alias("_n"),
        (F.coalesce("c_total", F.lit(0.0)) + F.col("before_total")).alias("_total"),
        F.when(both, F.col("c_mean") + gap * F.col("before_n") / n).when(c_n > 0, F.col("c_mean")).otherwise(F.col("before_mean")).alias("_mean"),
        F.when(both, F.col("c_m2") + F.col("before_m2") + gap * gap * F.col("c_n") * F.col("before_n") / n)
        .when(c_n > 0, F.col("c_m2")).otherwise(F.col("before_m2")).alias("_m2"),
        F.coalesce("previous", "c_previous").alias("_previous"))
    return rows.join(found, ["_group", "_at"], "left").select(
        *[F.col(c) for c in df.columns], F.col("_total").alias("total_amount"),
        F.when(F.col("_n") > 0, F.col("_mean")).alias("avg_amount"), F.col("_n").cast("bigint").alias("trans_count"),
        F.when(F.col("_n") >= 2, F.sqrt(F.col("_m2") / (F.col("_n") - 1))).when(F.col("_n").isNotNull(), F.lit(0.0)).alias("std_amount"),
        F.floor((F.col("_at") - F.col("_previous")) / 1_000_000).cast("bigint").alias("seconds_since_last"))

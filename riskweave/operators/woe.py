"""Weight of Evidence, Information Value and supervised binning.

Definitions (Siddiqi, Credit Risk Scorecards, 2006), with event = target 1:

    event_share     = events in the category     / events of the variable
    non_event_share = non-events in the category / non-events of the variable
    woe             = ln(event_share / non_event_share)   (0 without events or non-events)
    iv              = sum over categories of (event_share - non_event_share) * woe

A null category is the category 'missing'; categories are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.scalar import nan_as_null

MISSING = "missing"
BROADCAST_LOOKUP_ROWS = 1_000_000

WOE_COLUMNS = ["variable", "category", "count", "events", "non_events", "event_rate",
               "non_event_rate", "event_share", "non_event_share", "woe", "iv_part"]


def category_text(c: Column) -> Column:
    """Category value as text with null as 'missing' (codes as decimal text, '254')."""
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def _shares(counts: DataFrame, group: Sequence[str], good_over_bad: bool = False, smoothing: float = 0.0) -> DataFrame:
    """Add shares, woe and iv_part to (group..., count, events, non_events) rows.

    Per-group totals are a separate small aggregate (one row per variable)
    joined back by broadcast, so a variable with very many categories is not
    gathered into one task as a window over the variable would.
    """
    group = list(group)
    more = F.lit(float(smoothing)) * F.count(F.lit(1))
    totals = counts.groupBy(*group).agg((F.sum("events") + more).alias("_te"), (F.sum("non_events") + more).alias("_tn"))
    out = counts.join(F.broadcast(totals), group)
    es = F.when(F.col("_te") > 0, (F.col("events") + smoothing) / F.col("_te")).otherwise(F.lit(0.0))
    ns = F.when(F.col("_tn") > 0, (F.col("non_events") + smoothing) / F.col("_tn")).otherwise(F.lit(0.0))
    out = out.select(*[c for c in out.columns if c not in ("_te", "_tn")],
                     es.alias("event_share"), ns.alias("non_event_share"))
    over, under = ("non_event_share", "event_share") if good_over_bad else ("event_share", "non_event_share")
    woe = F.when((F.col("event_share") > 0) & (F.col("non_event_share") > 0),
                 F.log(F.col(over) / F.col(under))).otherwise(F.lit(0.0))
    out = out.withColumn("woe", woe)
    return out.withColumn("iv_part", (F.col(over) - F.col(under)) * F.col("woe"))


def woe_table(df: DataFrame, variables: Sequence[str], target: str, good_over_bad: bool = False,
              smoothing: float = 0.0) -> DataFrame:
    """Counts, rates, shares, woe and iv_part per (variable, category).

    One scan: the variables are exploded into (variable, category) pairs and
    counted with a partial aggregate. Per-variable totals are windows over the
    small counted table. Rows with a null target count in ``count`` only.

    ``good_over_bad`` turns the sign of woe round. ``smoothing`` is added to the
    events and to the non-events of every category before the shares are taken,
    so that a category without either gets a finite woe of its own, not 0.
    """
    y = F.col(target)
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), category_text(F.col(v)).alias("category"))
                      for v in variables])
    long = df.select(F.inline(pairs), y.alias("_y"))
    counts = long.groupBy("variable", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count_if(F.col("_y") == 1).cast("bigint").alias("events"),
        F.count_if(F.col("_y") == 0).cast("bigint").alias("non_events"))
    counts = counts.select("*", (F.col("events") / F.col("count")).alias("event_rate"),
                           (F.col("non_events") / F.col("count")).alias("non_event_rate"))
    return _shares(counts, ["variable"], good_over_bad, smoothing).select(*WOE_COLUMNS)


def information_value(woe: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Variable_Name and Information_Value; every listed variable appears (0 if no rows)."""
    spark = woe.sparkSession
    names = spark.createDataFrame([(v,) for v in variables], "Variable_Name string")
    iv = woe.groupBy("variable").agg(F.sum("iv_part").alias("Information_Value"))
    return names.join(iv, names["Variable_Name"] == iv["variable"], "left").select(
        "Variable_Name", F.coalesce(F.col("Information_Value"), F.lit(0.0)).alias("Information_Value"))


def rank_by_iv(iv: DataFrame) -> DataFrame:
    """Variables ordered by IV, strongest first; ties by name. One row per variable.

    IV is compared at 12 decimals, so variables whose IV is equal in exact
    arithmetic (say a country code and its currency) tie even when summation
    order leaves them a few ulps apart. The window covers one row per
    variable only.
    """
    w = Window.orderBy(F.round("Information_Value", 12).desc(), F.col("Variable_Name").asc())
    return iv.select("Variable_Name", "Information_Value", F.row_number().over(w).cast("int").alias("rank"))


def woe_encode(df: DataFrame, variables: Sequence[str], woe: DataFrame) -> DataFrame:
    """Replace each variable by its fitted woe; unseen categories get 0, null is 'missing'.

    One lookup join per variable; each lookup is broadcast when its counted
    size is small (the usual case) and shuffle-joined otherwise.
    """
    sizes = {r["variable"]: r["n"] for r in
             woe.groupBy("variable").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for i, v in enumerate(variables):
        lookup = woe.where(F.col("variable") == v).select(
            F.col("category").alias(f"_c{i}"), F.col("woe").alias(f"_w{i}"))
        if sizes.get(v, 0) <= BROADCAST_LOOKUP_ROWS:
            lookup = F.broadcast(lookup)
        out = (out.join(lookup, category_text(F.col(v)) == F.col(f"_c{i}"), "left")
               .withColumn(v, F.coalesce(F.col(f"_w{i}"), F.lit(0.0)))
               .drop(f"_c{i}", f"_w{i}"))
    return out


def _format_break(b: float) -> str:
    if math.isinf(b):
        return "inf" if b > 0 else "-inf"
    return str(int(b)) if float(b).is_integer() else repr(float(b))


def bin_labels(breaks: Sequence[float]) -> list[tuple[int, str]]:
    """(bin, label) of left-closed bins cut at ``breaks``, e.g. '[1000,10000)'."""
    edges = [-math.inf, *breaks, math.inf]
    out = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        left = "(" if math.isinf(lo) else "["
        out.append((i, f"{left}{_format_break(lo)},{_format_break(hi)})"))
    return out


def bin_index(x: Column, breaks: Sequence[float]) -> Column:
    """Left-closed bin of x: 0 below the first break, len(breaks) at or above the last; -1 for null."""
    expr = F.when(x.isNull(), F.lit(-1))
    for i, b in enumerate(breaks):
        expr = expr.when(x < F.lit(float(b)), F.lit(i))
    return expr.otherwise(F.lit(len(breaks))).cast("int")


def binned_woe(df: DataFrame, col: str, target: str, breaks: Sequence[float]) -> DataFrame:
    """Counts, woe and iv per left-closed bin of ``col``; null values form bin -1 'missing'."""
    breaks = sorted(float(b) for b in breaks)
    spark = df.sparkSession
    labels = spark.createDataFrame([(-1, MISSING), *bin_labels(breaks)], "bin int, label string")
    x = nan_as_null(F.col(col).cast("double"))
    counts = (df.select(bin_index(x, breaks).alias("bin"), F.col(target).alias("_y"))
              .groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"),
                                  F.count_if(F.col("_y") == 1).cast("bigint").alias("events"),
                                  F.count_if(F.col("_y") == 0).cast("bigint").alias("non_events")))
    scored = _shares(counts.withColumn("_all", F.lit(1)), ["_all"])
    # One row per bin: the window spans at most len(breaks) + 2 rows.
    scored = scored.withColumn("total_iv", F.sum("iv_part").over(Window.partitionBy("_all")))
    return (scored.join(F.broadcast(labels), "bin")
            .select("bin", "label", "count", "events", "non_events", "woe", "iv_part", "total_iv"))


# ---------------------------------------------------------------------------
# Monotonic binning (Mironchyk and Tchistiakov, 2017).

BINNING_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("count", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("event_rate", T.DoubleType()),
])


def _two_sample_p(n1, e1, n2, e2) -> float:
    """Two-sided z-test p-value for equal event rates of two bins."""
    p1, p2 = e1 / n1, e2 / n2
    pooled = (e1 + e2) / (n1 + n2)
    var = pooled * (1 - pooled) * (1 / n1 + 1 / n2)
    if var <= 0:
        return 1.0
    z = abs(p1 - p2) / math.sqrt(var)
    return math.erfc(z / math.sqrt(2.0))


def merge_monotone(pre: pd.DataFrame, min_rows: int, min_events: int, max_p: float,
                   rising: bool) -> pd.DataFrame:
    """Merge sorted pre-bins (lower, upper, count, events) into monotone, significant bins.

    First adjacent bins are pooled until the event rate is monotone in the
    chosen direction; then, while the largest p-value of an adjacent pair
    (plus 1 when a bin of the pair has fewer than ``min_rows`` rows or
    ``min_events`` events) exceeds ``max_p``, that pair is merged.
    """
    bins = [dict(r) for r in pre.sort_values("lower").to_dict("records")]

    def rate(b):
        return b["events"] / b["count"] if b["count"] else 0.0

    def merge(i):
        a, b = bins[i], bins[i + 1]
        bins[i] = {"lower": a["lower"], "upper": b["upper"], "count": a["count"] + b["count"],
                   "events": a["events"] + b["events"]}
        del bins[i + 1]

    changed = True
    while changed and len(bins) > 1:
        changed = False
        for i in range(len(bins) - 1):
            r0, r1 = rate(bins[i]), rate(bins[i + 1])
            if (rising and r1 < r0) or (not rising and r1 > r0):
                merge(i)
                changed = True
                break
    while len(bins) > 1:
        scores = []
        for i in range(len(bins) - 1):
            a, b = bins[i], bins[i + 1]
            p = _two_sample_p(a["count"], a["events"], b["count"], b["events"])
            if min(a["count"], b["count"]) < min_rows or min(a["events"], b["events"]) < min_events:
                p += 1.0
            scores.append(p)
        best = int(np.argmax(scores))
        if scores[best] <= max_p:
            break
        merge(best)
    out = pd.DataFrame(bins)
    out["bin"] = np.arange(len(out), dtype="int32")
    out["event_rate"] = out["events"] / out["count"]
    return out


def monotonic_binning(df: DataFrame, cols: Sequence[str], target: str, max_prebins: int = 100,
                      min_rows: int = 50, min_events: int = 10, max_p: float = 0.35,
                      rising: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Bins of each numeric column with a monotone event rate and bounded sizes.

    Pre-bins come from approximate quantiles (at most ``max_prebins`` per
    column); rows are counted per (column, pre-bin) with a partial aggregate,
    and only those bounded summaries are merged, one column per task, with
    ``applyInPandas``. ``lower`` of the first bin is -inf and ``upper`` of the
    last is +inf; the interior edges are the cut points.
    """
    from riskweave.session import ship_package
    ship_package(df.sparkSession)
    probs = [i / max_prebins for i in range(1, max_prebins)]
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"),
                               nan_as_null(F.col(c).cast("double")).alias("x")) for c in cols])
    long = df.select(F.inline(pairs), F.col(target).alias("_y")).where(
        F.col("x").isNotNull() & F.col("_y").isin(0, 1))
    edges = long.groupBy("variable").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("x", probs, accuracy))).alias("edges"))
    # Position of x among the sorted edges = number of edges <= x (left-closed bins).
    binned = long.join(F.broadcast(edges), "variable").select(
        "variable", "_y", "edges",
        F.size(F.filter("edges", lambda e: e <= F.col("x"))).alias("pre"))
    summary = binned.groupBy("variable", "pre").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("_y") == 1).alias("events"),
        F.first("edges").alias("edges"))
    summary = summary.select(
        "variable", "count", "events",
        F.when(F.col("pre") == 0, F.lit(-math.inf)).otherwise(F.col("edges")[F.col("pre") - 1]).alias("lower"),
        F.when(F.col("pre") >= F.size("edges"), F.lit(math.inf)).otherwise(F.col("edges")[F.col("pre")]).alias("upper"))

    def per_variable(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = merge_monotone(pdf[["lower", "upper", "count", "events"]], min_rows, min_events,
                                max_p, rising)
        merged["variable"] = pdf["variable"].iloc[0]
        return merged[["variable", "bin", "lower", "upper", "count", "events", "event_rate"]]

    return summary.groupBy("variable").applyInPandas(per_variable, BINNING_SCHEMA)

"""Fitted column transforms: imputation, scaling and categorical encodings.

Fitting produces a small state table (one row of statistics, or one row per
category); applying it is a projection, or a join with the state table.
One-row statistics are read through scalar subqueries, so plans stay lazy and
no driver round trip or cross join is needed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalar import nan_as_null
from riskweave.operators.ranking import ordered_prefix

# Largest lookup table broadcast to every task in a join.
BROADCAST_LOOKUP_ROWS = 1_000_000


def numeric_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: per column its mean, population sd after mean imputation, min and max.

    Mean imputation leaves the mean unchanged and scales the population
    variance by (non-null count / row count), so one pass fits imputation and
    scaling together.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = nan_as_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.var_pop(x).alias(f"{c}__var"),
                 F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    agg = df.agg(*aggs)
    out = []
    for c in cols:
        sd = F.sqrt(F.col(f"{c}__var") * F.col(f"{c}__n") / F.col("_rows"))
        out += [F.col(f"{c}__mean"), sd.alias(f"{c}__sd"), F.col(f"{c}__min"), F.col(f"{c}__max")]
    return agg.select(*out)


def _stat(stats: DataFrame, name: str) -> Column:
    return stats.select(name).scalar()


def impute_mean(df: DataFrame, cols: Sequence[str], stats: DataFrame) -> DataFrame:
    """Nulls (and NaN) replaced by the fitted mean; a column never seen stays null."""
    return df.withColumns({
        c: F.coalesce(nan_as_null(F.col(c).cast("double")), _stat(stats, f"{c}__mean")) for c in cols})


def standard_scale(df: DataFrame, cols: Sequence[str], stats: DataFrame) -> DataFrame:
    """Impute, then (x - mean) / sd with the fitted population sd; sd 0 gives 0."""
    out = {}
    for c in cols:
        mean, sd = _stat(stats, f"{c}__mean"), _stat(stats, f"{c}__sd")
        x = F.coalesce(nan_as_null(F.col(c).cast("double")), mean)
        out[c] = F.when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)
    return df.withColumns(out)


def minmax_scale(df: DataFrame, cols: Sequence[str], stats: DataFrame) -> DataFrame:
    """(x - min) / (max - min); equal min and max give 0; nulls stay null."""
    out = {}
    for c in cols:
        lo, hi = _stat(stats, f"{c}__min"), _stat(stats, f"{c}__max")
        x = nan_as_null(F.col(c).cast("double"))
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)) \
            .otherwise((x - lo) / (hi - lo))
    return df.withColumns(out)


def sorted_vocabulary(df: DataFrame, col: str, null_as: str | None = None) -> list[str]:
    """Distinct values of a column in code-point order.

    Every value becomes an entry of every encoded row, so the list reaches the
    driver; identifier columns are better served by :func:`label_encode` or WoE.
    """
    value = F.col(col).cast("string")
    if null_as is not None:
        value = F.coalesce(value, F.lit(null_as))
    distinct = df.select(value.alias("v")).where(F.col("v").isNotNull()).distinct()
    return sorted((r["v"] for r in distinct.collect()), key=lambda s: s.encode("utf-8"))


def indicator_map(value: Column, prefix: str, vocabulary: Sequence[str]) -> Column:
    """A map {prefix + v: 1 if value = v else 0} over the vocabulary (empty map if none).

    The vocabulary enters the plan as one array, however long it is.
    """
    if not vocabulary:
        return F.create_map().cast("map<string,int>")
    values = F.from_json(F.lit(json.dumps(list(vocabulary))), "array<string>")
    return F.map_from_arrays(F.transform(values, lambda v: F.concat(F.lit(prefix), v)),
                             F.transform(values, lambda v: F.coalesce((v == value).cast("int"), F.lit(0))))


def one_hot_encode(df: DataFrame, col: str, vocabulary: Sequence[str], null_as: str = "missing") -> Column:
    """One 0/1 entry per fitted category; unseen values give all zeros."""
    value = F.coalesce(F.col(col).cast("string"), F.lit(null_as))
    return indicator_map(value, f"{col}_", vocabulary)


def dummy_encode(df: DataFrame, col: str, vocabulary: Sequence[str]) -> Column:
    """As one-hot without the first category; nulls give all zeros."""
    return indicator_map(F.col(col).cast("string"), f"{col}_", list(vocabulary)[1:])


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): 0-based position of each distinct value in code-point order.

    Vocabularies of identifier columns are as large as the data, so they are
    ranked with the distributed ordered prefix instead of on the driver.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    distinct = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    return ordered_prefix(distinct, ["column_name"], ["value"], index_col="code")


def label_encode(df: DataFrame, cols: Sequence[str], codes: DataFrame) -> DataFrame:
    """Replace each column by its code (BIGINT); null stays null.

    Each column's code table is broadcast when its counted size is small and
    shuffle-joined otherwise (identifier columns of large tables).
    """
    sizes = {r["column_name"]: r["n"] for r in
             codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for i, c in enumerate(cols):
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v{i}"), F.col("code").cast("bigint").alias(f"_code{i}"))
        if sizes.get(c, 0) <= BROADCAST_LOOKUP_ROWS:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, F.col(c).cast("string") == F.col(f"_v{i}"), "left") \
            .withColumn(c, F.col(f"_code{i}")).drop(f"_v{i}", f"_code{i}")
    return out

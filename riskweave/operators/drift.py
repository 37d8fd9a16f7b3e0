"""How far distributions moved between two periods, by the population stability index.

With f and l the shares of a bin in the earlier and the later period,

    psi = sum over bins of (l - f) * ln(l / f)

Bins are set on the earlier rows alone: one per category, and value bands cut at
quantiles. A share below ``LEAST_SHARE`` counts as that, so that empty bins stay finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalar import nan_as_null
from riskweave.operators import woe as W
from riskweave.operators.ranking import ordered_prefix

LEAST_SHARE = 0.0001


def quantile_cuts(df: DataFrame, columns: Sequence[str], parts: int = 20) -> dict[str, list[float]]:
    """Per column the distinct values at the exact positions ceil(k * n / parts) of its n sorted values.

    Nulls and NaN are left out. Equal values are counted first, and ranks run over
    sorted ranges, so neither a hot value nor a long column meets in one task. At
    most ``parts - 1`` values per column reach the driver.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), nan_as_null(F.col(c).cast("double")).alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = ordered_prefix(counts, ["feature"], ["value"], ["rows"], index_col="at").withColumn("before", F.col("cum_rows").cast("long"))
    totals = ranked.groupBy("feature").agg(F.sum("rows").alias("total"))

    def passed(seen: str) -> str:
        return f"least({parts - 1}, {parts} * ({seen}) div total)"

    marks = ranked.join(F.broadcast(totals), "feature").where(f"{passed('before + rows')} > {passed('before')}")
    found: dict[str, list[float]] = {c: [] for c in columns}
    for r in marks.select("feature", "value").collect():
        found[r["feature"]].append(r["value"])
    return {c: sorted(v) for c, v in found.items()}


def band(column: str, cuts: Sequence[float]) -> Column:
    """The value band as text; a band includes its lower cut. Null for null and NaN."""
    labels = F.array(*[F.lit(label) for _, label in W.bin_labels(cuts)])
    return F.get(labels, W.bin_index(nan_as_null(F.col(column).cast("double")), cuts))


def drift_bins(fit: DataFrame, later: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str,
               parts: int = 20) -> DataFrame:
    """``feature``, ``bin``, ``fit_share``, ``later_share`` and the fit period's ``woe`` of every bin.

    Nulls have the bin 'missing'. Categories that only later rows have share one
    bin, whose name is null. A period without rows has null shares.
    """
    cuts, features = quantile_cuts(fit, numeric, parts), [*numeric, *categorical]

    def counted(df: DataFrame) -> DataFrame:
        binned = df.select(*[band(c, cuts[c]).alias(c) for c in numeric], *categorical, target)
        return W.woe_table(binned, features, target).select(F.col("variable").alias("feature"), F.col("category").alias("bin"), "count", "woe")

    known = counted(fit).withColumnRenamed("count", "n_fit")
    both = known.join(counted(later).select("feature", "bin", F.col("count").alias("n_later")), ["feature", "bin"], "full")
    new = F.col("n_fit").isNull() & F.col("feature").isin(list(categorical))
    bins = both.groupBy("feature", F.when(~new, F.col("bin")).alias("bin")).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_fit", "n_later")], F.max("woe").alias("woe"))
    totals = bins.groupBy("feature").agg(F.sum("n_fit").alias("fit_rows"), F.sum("n_later").alias("later_rows"))
    return bins.join(F.broadcast(totals), "feature").select(
        "feature", "bin", F.try_divide("n_fit", "fit_rows").alias("fit_share"),
        F.try_divide("n_later", "later_rows").alias("later_share"), "woe")


def stability_index(bins: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature`` and ``psi``, one row for each of ``features``; null where a period had no rows."""
    f, later = (F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(LEAST_SHARE))) for c in ("fit_share", "later_share"))
    psi = bins.groupBy("feature").agg(F.sum((later - f) * F.log(later / f)).alias("psi"))
    return bins.sparkSession.createDataFrame([(c,) for c in features], "feature string").join(psi, "feature", "left")

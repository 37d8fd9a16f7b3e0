"""Exact ranks and running sums without funnelling a group through one task.

``Window.partitionBy(g).orderBy(o)`` puts every row of a group into a single
task. For the few, very large groups met here (a class label, a column name,
a model) that does not scale. :func:`ordered_prefix` instead

1. range-partitions and sorts all rows by (group, order) - Spark samples the
   keys to pick balanced ranges, so a large group spans many tasks;
2. computes, inside each sorted partition, the position and exclusive running
   sums of every row (vectorised, one pass);
3. checkpoints that result, so both following steps see the same rows even if
   an executor is lost;
4. totals each (partition, group) - a table of about one row per partition -
   and turns those totals into per-partition offsets;
5. adds the offsets back with a broadcast join whose size was counted first.

The result is exact and does not depend on how the input was partitioned,
provided the order keys are unique within a group (callers add a tie-breaker).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest offset table (rows) that is broadcast; it has about one row per
# sorted partition plus one per group, so it stays far below this.
BROADCAST_ROW_LIMIT = 2_000_000

_NULL_KEY = "\u0000<null>"


def _local_prefix(group_cols: list[str], weight_cols: list[str]):
    """Per-partition running position and sums over rows already sorted."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        carry_idx = 0
        carry_sums = np.zeros(len(weight_cols))
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                pdf = pdf.assign(_lidx=pd.Series(dtype="int64"),
                                 **{f"_lcum_{w}": pd.Series(dtype="float64") for w in weight_cols})
                yield pdf
                continue
            if group_cols:
                keys = pdf[group_cols].astype(object)
                keys = keys.where(keys.notna(), _NULL_KEY)
                change = (keys != keys.shift(1)).any(axis=1).to_numpy()
                first_key = tuple(keys.iloc[0])
                change[0] = last_key is None or first_key != last_key
                last_key = tuple(keys.iloc[-1])
            else:
                change = np.zeros(n, dtype=bool)
                change[0] = last_key is None
                last_key = ()
            seg = np.cumsum(change)
            cont = seg == 0  # rows continuing the group open at the end of the last batch
            seg_series = pd.Series(seg)
            lidx = seg_series.groupby(seg).cumcount().to_numpy().astype("int64")
            lidx = lidx + np.where(cont, carry_idx, 0)
            out = {"_lidx": lidx}
            new_sums = np.zeros(len(weight_cols))
            for i, w in enumerate(weight_cols):
                vals = pd.Series(pdf[w].astype("float64").fillna(0.0).to_numpy())
                cum = vals.groupby(seg).cumsum().to_numpy() - vals.to_numpy()
                cum = cum + np.where(cont, carry_sums[i], 0.0)
                out[f"_lcum_{w}"] = cum
                new_sums[i] = cum[-1] + vals.iloc[-1]
            carry_idx = int(lidx[-1]) + 1
            carry_sums = new_sums
            yield pdf.assign(**out)

    return run


def ordered_prefix(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   weight_cols: Sequence[str] = (), index_col: str = "row_index") -> DataFrame:
    """Add each row's 0-based position within its group and exclusive running sums.

    ``index_col`` is the position in (order_cols) order within the group;
    for every weight column ``w`` a column ``cum_<w>`` holds the sum of ``w``
    over the rows of the group that come before the row (nulls count as 0).
    """
    from riskweave.session import ship_package
    ship_package(df.sparkSession)
    group_cols, order_cols, weight_cols = list(group_cols), list(order_cols), list(weight_cols)
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    ordered = df.orderBy(*sort_keys).withColumn("_pid", F.spark_partition_id())
    out_schema = T.StructType(
        ordered.schema.fields
        + [T.StructField("_lidx", T.LongType())]
        + [T.StructField(f"_lcum_{w}", T.DoubleType()) for w in weight_cols])
    local = ordered.mapInPandas(_local_prefix(group_cols, weight_cols), out_schema)
    local = local.checkpoint(eager=True)

    totals = local.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_tn"),
        *[F.sum(F.coalesce(F.col(w).cast("double"), F.lit(0.0))).alias(f"_ts_{w}")
          for w in weight_cols])
    before = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
              ).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_og_{g}") for g in group_cols],
        F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_ts_{w}").over(before), F.lit(0.0)).alias(f"_off_{w}")
          for w in weight_cols])
    if offsets.count() <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    cond = F.col("_pid") == F.col("_opid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og_{g}"))
    joined = local.join(offsets, cond, "inner")
    result = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off_n") + F.col("_lidx")).alias(index_col),
        *[(F.col(f"_off_{w}") + F.col(f"_lcum_{w}")).alias(f"cum_{w}") for w in weight_cols])
    return result


def exact_quantiles(long_df: DataFrame, name_col: str, value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per name, exact and distributed.

    ``long_df`` holds (name, value) pairs; nulls are ignored. Quantile p sits
    at 0-based position p * (n - 1) of the sorted values. Values are first
    reduced to (name, value, count) with a partial aggregate, so repeated
    values - however hot - cost one row each, then cumulative counts come
    from :func:`ordered_prefix`. Result: name, n, one column per prob label.
    """
    counted = (long_df.where(F.col(value_col).isNotNull())
               .groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias("_c")))
    ranked = ordered_prefix(counted, [name_col], [value_col], ["_c"], index_col="_vidx")
    totals = counted.groupBy(name_col).agg(F.sum("_c").alias("n"))
    labels = list(probs)
    targets = totals.select(
        name_col, "n",
        F.explode(F.array(*[
            F.struct(F.lit(lbl).alias("label"), F.lit(float(p)).alias("p")) for lbl, p in probs.items()
        ])).alias("t"))
    targets = targets.select(
        name_col, "n", F.col("t.label").alias("label"),
        (F.col("t.p") * (F.col("n") - 1)).alias("pos"))
    targets = targets.select(
        name_col, "n", "label", "pos",
        F.floor("pos").alias("lo_rank"), F.ceil("pos").alias("hi_rank"))
    ends = targets.select(
        F.col(name_col).alias("_tname"), "label", "pos", "lo_rank",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("end"), F.col("lo_rank").alias("rank")),
            F.struct(F.lit("hi").alias("end"), F.col("hi_rank").alias("rank")))).alias("e"))
    ends = ends.select("_tname", "label", "pos", "lo_rank", "e.end", "e.rank")
    hit = ranked.join(
        F.broadcast(ends),
        (F.col(name_col) == F.col("_tname"))
        & (F.col("cum__c") <= F.col("rank"))
        & (F.col("rank") < F.col("cum__c") + F.col("_c")))
    picked = (hit.groupBy(name_col, "label", "pos", "lo_rank")
              .agg(F.max(F.when(F.col("end") == "lo", F.col(value_col))).alias("v_lo"),
                   F.max(F.when(F.col("end") == "hi", F.col(value_col))).alias("v_hi")))
    picked = picked.select(
        name_col, "label",
        (F.col("v_lo") + (F.col("pos") - F.col("lo_rank")) * (F.col("v_hi") - F.col("v_lo"))
         ).alias("q"))
    wide = picked.groupBy(name_col).pivot("label", labels).agg(F.first("q"))
    return totals.join(wide, name_col, "left")

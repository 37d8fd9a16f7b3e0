"""Per-customer aggregates of transaction amounts and their attachment to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalar import nan_as_null


def customer_aggregates(df: DataFrame, key: str = "CustomerId", amount: str = "Amount") -> DataFrame:
    """total_amount, avg_amount, trans_count and std_amount per non-null key.

    Nulls (and NaN) in the amount are skipped: a customer without amounts gets
    total 0, mean null, count 0. The deviation is the sample one, 0 for fewer
    than two amounts. A hot customer costs nothing extra: the aggregate is
    combined map-side before the shuffle.
    """
    x = nan_as_null(F.col(amount))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.coalesce(F.sum(x), F.lit(0.0)).alias("total_amount"),
                 F.avg(x).alias("avg_amount"),
                 F.count(x).cast("bigint").alias("trans_count"),
                 F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("std_amount")))


def attach_customer_aggregates(df: DataFrame, aggregates: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Left-join per-customer aggregates onto every row; a null key gets nulls.

    The aggregate table grows with the number of customers, so no broadcast is
    forced: adaptive execution broadcasts it when it measures small and
    otherwise splits the hot customers' partitions of the sort-merge join.
    """
    return df.join(aggregates, key, "left")

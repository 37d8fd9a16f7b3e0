"""Recency, Frequency and Monetary segmentation and the proxy risk label.

There is no default label in the data, so customers are clustered on
standardised RFM values and the most dormant cluster is called high-risk.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riskweave.functions.parsing import parse_iso_utc
from riskweave.functions.scalar import days_between_floor, nan_as_null

RFM = ["Recency", "Frequency", "Monetary"]
SCALED = ["recency_scaled", "frequency_scaled", "monetary_scaled"]


def rfm_metrics(df: DataFrame, key: str = "CustomerId", amount: str = "Amount",
                time_col: str = "TransactionStartTime") -> DataFrame:
    """Per customer: Recency (whole days to the snapshot), Frequency (rows) and Monetary.

    The snapshot is one day after the latest parsed time over all rows, null
    keys included; it is a scalar subquery, so no cross join is planned.
    Recency is null for a customer without a parsed time. Monetary is
    ln(1 + max(S, 0)) of the net sum S of the customer's amounts.
    """
    t = df.schema[time_col].dataType.simpleString()
    ts = parse_iso_utc(time_col) if t == "string" else F.col(time_col)
    timed = df.select(F.col(key), nan_as_null(F.col(amount)).alias("_amount"), ts.alias("_ts"))
    latest = timed.select(F.max("_ts")).scalar()
    per = (timed.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.max("_ts").alias("_last"), F.count(F.lit(1)).alias("Frequency"),
                F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("_net")))
    return per.select(
        key,
        (days_between_floor(latest, F.col("_last")) + 1).cast("bigint").alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.log1p(F.greatest(F.col("_net"), F.lit(0.0))).alias("Monetary"))


def standardise(df: DataFrame, cols: list[str], out_cols: list[str]) -> DataFrame:
    """(x - mean) / population sd per column (0 when sd is 0), fitted on ``df`` itself."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
    out = {}
    for i, (c, o) in enumerate(zip(cols, out_cols)):
        m, s = stats.select(f"m{i}").scalar(), stats.select(f"s{i}").scalar()
        out[o] = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - m) / s)
    return df.withColumns(out)


def renumber_clusters(assigned: DataFrame, raw_id: str = "_raw") -> DataFrame:
    """Cluster numbers 0..k-1 by ascending mean Recency, then Frequency, then Monetary.

    The ordering window runs over the k-row summary only.
    """
    means = assigned.groupBy(raw_id).agg(*[F.avg(c).alias(f"_m{c}") for c in RFM])
    order = Window.orderBy(*[F.col(f"_m{c}").asc() for c in RFM], F.col(raw_id).asc())
    mapping = means.select(raw_id, (F.row_number().over(order) - 1).cast("int").alias("Cluster"))
    return assigned.join(F.broadcast(mapping), raw_id).drop(raw_id)


def rfm_kmeans(rfm: DataFrame, k: int = 3, seed: int = 42, starts: int = 5,
               max_iter: int = 300, key: str = "CustomerId") -> DataFrame:
    """Standardise R, F and M and partition the customers into ``k`` clusters.

    Customers with null Recency are left out. MLlib's k-means (k-means||
    seeding) runs from ``starts`` seeds until no centre moves, and the
    partition with the lowest within-cluster sum of squares is kept, so every
    customer is nearest the mean of its own cluster. Returns key, the scaled
    values, the raw R, F, M and Cluster.
    """
    eligible = rfm.where(F.col("Recency").isNotNull())
    n = eligible.count()
    if n < k:
        raise ValueError(f"need at least {k} customers with a Recency to form {k} clusters, got {n}")
    scaled = standardise(eligible, RFM, SCALED)
    data = VectorAssembler(inputCols=SCALED, outputCol="_features").transform(scaled)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = None
        for s in range(seed, seed + starts):
            steps = max_iter
            while True:
                model = KMeans(k=k, seed=s, maxIter=steps, tol=0.0, featuresCol="_features",
                               predictionCol="_raw").fit(data)
                if model.summary.numIter < steps:
                    break
                steps *= 4  # centres still moved
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        assigned = best[1].transform(data).drop("_features")
        assigned = assigned.select(key, *SCALED, *RFM, F.col("_raw").cast("int").alias("_raw"))
        result = renumber_clusters(assigned)
        return result.checkpoint(eager=True)
    finally:
        data.unpersist()


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per cluster: mean Recency, Frequency and Monetary (as logged) and CustomerCount."""
    return (clustered.where(F.col("Cluster").isNotNull()).groupBy("Cluster")
            .agg(F.avg("Recency").alias("Recency"), F.avg("Frequency").alias("Frequency"),
                 F.avg("Monetary").alias("Monetary"),
                 F.count(F.lit(1)).cast("bigint").alias("CustomerCount"))
            .select(F.col("Cluster").cast("int").alias("Cluster"), "Recency", "Frequency", "Monetary",
                    "CustomerCount"))


def high_risk_cluster_id(summary: DataFrame) -> Column:
    """The high-risk cluster as a scalar: highest mean Recency, preferring one that also
    has the lowest mean Frequency and Monetary of all clusters, then the lowest number;
    0 when there are no clusters. Evaluated over the k-row summary.
    """
    w = Window.partitionBy()
    top = F.col("Recency") == F.max("Recency").over(w)
    both = top & (F.col("Frequency") == F.min("Frequency").over(w)) & (F.col("Monetary") == F.min("Monetary").over(w))
    ranked = summary.select("Cluster", top.alias("_top"), both.alias("_both")).where("_top")
    pick = ranked.orderBy(F.col("_both").desc(), F.col("Cluster").asc()).limit(1).select("Cluster")
    return F.coalesce(pick.scalar(), F.lit(0))


def flag_high_risk(clustered: DataFrame, summary: DataFrame) -> DataFrame:
    """is_high_risk = 1 for customers of the high-risk cluster, 0 for others, null without cluster."""
    chosen = high_risk_cluster_id(summary)
    return clustered.withColumn(
        "is_high_risk",
        F.when(F.col("Cluster").isNull(), F.lit(None)).otherwise((F.col("Cluster") == chosen).cast("int")))


def attach_risk_label(df: DataFrame, labels: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Left-join only is_high_risk onto every row; null key or unlabelled customer gives null."""
    return df.join(labels.select(key, "is_high_risk"), key, "left")

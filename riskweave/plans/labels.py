"""Proxy risk label jobs: RFM per customer, k-means segments, high-risk flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schema as S
from riskweave.operators import rfm as R
from riskweave.plans.prepare import DUCK_PARSE_TIME
from riskweave.session import job_dir
from riskweave.sources.tables import read_transactions

CUSTOMER_RFM_COLUMNS = ["CustomerId", "Recency", "Frequency", "Monetary", "Cluster", "is_high_risk"]


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rfm_metrics(read_transactions(spark, tables_dir))


def rfm_kmeans(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    rfm = R.rfm_metrics(read_transactions(spark, tables_dir)).checkpoint()
    return R.rfm_kmeans(rfm, k=k, seed=seed).select("CustomerId", *R.SCALED, "Cluster")


def label_customers(transactions: DataFrame, k: int = 3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(customer table, cluster summary) from raw transactions.

    The customer table has one row per customer: RFM, Cluster and
    is_high_risk (null Cluster and label when the customer has no Recency).
    The RFM table is stored once; scaling, clustering and labelling all read it.
    """
    rfm = R.rfm_metrics(transactions).checkpoint()
    clustered = R.rfm_kmeans(rfm, k=k, seed=seed).select("CustomerId", "Cluster")
    customers = rfm.join(clustered, "CustomerId", "left")
    summary = R.cluster_summary(customers)
    labelled = R.flag_high_risk(customers, summary)
    return labelled.select(*CUSTOMER_RFM_COLUMNS), summary


def rfm_risk_labels(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    k: int = 3, seed: int = 42) -> DataFrame:
    """Label customers and write the customer table, the cluster summary and the
    transactions with is_high_risk; returns the customer table as written."""
    out = output_dir or job_dir(spark, "labels", "rfm_risk_labels", unique=True)
    tx = read_transactions(spark, tables_dir)
    customers, summary = label_customers(tx, k=k, seed=seed)
    customers.write.parquet(f"{out}/customers")
    stored = spark.read.parquet(f"{out}/customers")
    R.cluster_summary(stored).write.parquet(f"{out}/cluster_summary")
    R.attach_risk_label(tx, stored).select(*S.TRANSACTION_COLUMNS, "is_high_risk") \
        .write.parquet(f"{out}/transactions_labelled")
    return stored


def recency_bands(rfm: DataFrame) -> DataFrame:
    """Fixed segments by Recency: 0 up to 120 days, 1 up to 365, 2 beyond; none without Recency."""
    band = (F.when(F.col("Recency").isNull(), F.lit(None))
            .when(F.col("Recency") <= 120, F.lit(0))
            .when(F.col("Recency") <= 365, F.lit(1)).otherwise(F.lit(2)))
    return rfm.withColumn("Cluster", band.cast("int"))


# Reference SQL (DuckDB dialect) for the RFM metrics; the test suite compares.
RFM_CTE_SQL = f"""
    t AS (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
                 {DUCK_PARSE_TIME.format(c="TransactionStartTime")} AS ts FROM transactions),
    latest AS (SELECT max(ts) AS mx FROM t),
    rfm AS (SELECT CustomerId,
                   CAST(floor(epoch_us(mx + INTERVAL 1 DAY - max(ts)) / 86400000000) AS BIGINT) AS Recency,
                   count(*) AS Frequency, ln(1 + greatest(coalesce(sum(a), 0), 0)) AS Monetary
            FROM t, latest WHERE CustomerId IS NOT NULL GROUP BY CustomerId, mx)"""

RFM_METRICS_SQL = f"""
WITH {RFM_CTE_SQL}
SELECT CustomerId, Recency, Frequency, Monetary FROM rfm
"""

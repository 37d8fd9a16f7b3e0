"""Readers for the workload's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.session import job_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once below the shared folder and read back from there.

    Unlike a checkpoint, the copy is columnar: later steps read only the columns
    that they need, in as few tasks as its size asks for.
    """
    path = job_dir(df.sparkSession, "stored", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction export, as stored."""
    return read_table(spark, tables_dir, "transactions")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read from landed transaction CSV files, all fields as text."""
    return read_table(spark, tables_dir, "transaction_feed")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of scoring requests (raw JSON bodies)."""
    return read_table(spark, tables_dir, "score_requests")


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged hold-out scores of trained models."""
    return read_table(spark, tables_dir, "predictions")

"""One-hot encoding for vocabularies of any size: a row lists the positions of its categories.

The vocabulary is a table (variable, category, position). It is numbered and
looked up by Spark and never gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ranking import ordered_prefix
from riskweave.operators.woe import BROADCAST_LOOKUP_ROWS, category_text


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``variable``, ``category`` and ``position``, numbered from 0 by column in the given order, then by category.

    Categories are compared exactly and sorted by code point; null is 'missing'.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("variable"), category_text(F.col(c)).alias("category"))
                      for i, c in enumerate(columns)])
    found = df.select(F.inline(pairs)).distinct()
    return ordered_prefix(found, [], ["place", "category"], index_col="position").select("variable", "category", "position")


def sparse_positions(df: DataFrame, columns: Sequence[str], words: DataFrame) -> DataFrame:
    """``df`` with ``positions``: the ascending positions of a row's categories; those not in ``words`` have none.

    A small part of the vocabulary is broadcast. For a large one, both sides meet
    by category, and adaptive execution splits the partitions of hot categories.
    """
    sizes = {r["variable"]: r["n"] for r in words.groupBy("variable").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for i, c in enumerate(columns):
        own = words.where(F.col("variable") == c).select(F.col("category").alias(f"_c{i}"), F.col("position").alias(f"_p{i}"))
        if sizes.get(c, 0) <= BROADCAST_LOOKUP_ROWS:
            own = F.broadcast(own)
        out = out.join(own, category_text(F.col(c)) == F.col(f"_c{i}"), "left").drop(f"_c{i}")
    found = [f"_p{i}" for i in range(len(columns))]
    return out.withColumn("positions", F.array_compact(F.array(*found))).drop(*found)

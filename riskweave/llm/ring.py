"""Sharding by a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of fixed positions. A row's key
hashes to a position and the row goes to the next virtual node clockwise. No
shard takes more than its capacity: rows that find it full continue clockwise
to the next shard with room. Capacities are the row count divided evenly, so
shard sizes differ by at most one row, and most rows stay where they are when
shards are added.

The ring is settled on counts per position, a table whose size does not depend
on the corpus; rows are then placed by joining that table. Their order within a
position comes from cells that halve as the corpus doubles, so that no task sorts
more than a fixed number of rows with different contents.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITIONS = 1 << 14
CELL_ROWS = 1 << 15  # about as many rows are sorted together


def virtual_nodes(shards: int, per_shard: int = 128) -> np.ndarray:
    """Per ring position, the shard of its virtual node, or -1."""
    if shards * per_shard > POSITIONS // 4:
        per_shard = max(1, POSITIONS // 4 // shards)
    ring = np.full(POSITIONS, -1)
    for replica in range(per_shard):
        for shard in range(shards):
            at = xxhash.xxh64_intdigest(f"{shard}/{replica}") % POSITIONS
            while ring[at] >= 0:
                at = (at + 1) % POSITIONS
            ring[at] = shard
    return ring


def settle(counts: np.ndarray, ring: np.ndarray, capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of every position on shards that have room.

    Returns pieces (position, first row, end row, shard, first slot): rows are
    counted within their position, slots within their shard.
    """
    nodes = np.flatnonzero(ring >= 0)
    waiting: dict[int, list[list[int]]] = {i: [] for i in range(len(nodes))}
    for position in np.flatnonzero(counts).tolist():
        node = int(np.searchsorted(nodes, position)) % len(nodes)
        waiting[node].append([position, 0, int(counts[position])])
    taken, pieces = [0] * len(capacity), []
    while any(waiting.values()):
        moved: dict[int, list[list[int]]] = {i: [] for i in range(len(nodes))}
        for node, runs in waiting.items():
            shard = int(ring[nodes[node]])
            for position, first, end in runs:
                fits = min(end - first, capacity[shard] - taken[shard])
                if fits:
                    pieces.append((position, first, first + fits, shard, taken[shard]))
                    taken[shard] += fits
                if first + fits < end:
                    moved[(node + 1) % len(nodes)].append([position, first + fits, end])
        waiting = moved
    return pieces


def assign_shards(df: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    The key, as text, decides the ring position; a null key counts as its own
    value. Shard sizes differ by at most one row, whatever the keys. Within a
    position rows stand in the order of a hash of the whole row, so rows may share
    a key, even one that most of them have. All columns are kept; the input must
    not already have a ``shard`` or ``slot`` column (ValueError).
    """
    if shards < 1 or {"shard", "slot"} & {c.lower() for c in df.columns}:
        raise ValueError("needs at least one shard, and no column named shard or slot")
    spark, key = df.sparkSession, F.col("row").getField(key_col)
    position = F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit("null"))), F.lit(POSITIONS)).cast("int")
    placed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).withColumn("position", position)
    counts = np.zeros(POSITIONS, np.int64)
    for row in placed.groupBy("position").count().collect():
        counts[row["position"]] = row["count"]
    total = int(counts.sum())
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = spark.createDataFrame(settle(counts, virtual_nodes(shards), capacity),
                                   "position int, first long, end long, shard int, slot long")
    # Cells are ranges of the hash that orders a position, so their number changes no row's rank.
    halvings = (int(counts.max()) // CELL_ROWS).bit_length()
    celled = placed.withColumn("hash", F.shiftrightunsigned(F.xxhash64("row"), 1)).withColumn("cell", F.shiftright("hash", 63 - halvings))
    earlier = Window.partitionBy("position").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("position", "cell").count().select(
        "position", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("position", "cell").orderBy("hash", key))
    ranked = celled.withColumn("within", within).join(cells, ["position", "cell"]).withColumn("rank", F.col("before") + F.col("within") - 1)
    placed_at = ranked.join(F.broadcast(pieces), "position").where("rank >= first AND rank < end")
    return placed_at.select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))

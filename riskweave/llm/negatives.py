"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of vectors rounded down to whole steps, so they are
exact integers. The rows are packed into R-trees by sort-tile-recursive order:
Spark cuts the table into slabs along the first coordinate, and the task of a
slab tiles it along the others. The bounding box of a node limits every
coordinate, and so the inner product with an anchor, from both sides. A
best-first queue opens the most promising box first and drops those that lie
outside the wanted scores or strictly below the kth best found.

Anchors travel in packed blocks, each to every tree; a task holds one tree and
one block at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.common import staged
from riskweave.session import ship_package

LEAF, FANOUT, BLOCK = 128, 8, 1024  # rows of a leaf, children of a node, anchors of a block
MOST_TREE_ROWS = 1 << 16
LONGEST = 1 << 40  # squared length of a scaled vector up to which all sums are exact in floating point
ANY = 1 << 62

PACKED = ("tree int, part int, n int, ids binary, labels binary, vectors binary, cuts binary, partners binary,"
          " low binary, high binary")
_PACKED_TYPES = [pa.int32()] * 3 + [pa.binary()] * 7
_PACKED_NAMES = [x.split()[0] for x in PACKED.split(", ")]


def scaled_rows(df: DataFrame, id_col: str, vector_col: str, label_col: str, steps: int) -> DataFrame:
    """(id, label, vector) of the usable rows, with each component as a whole number of 1/``steps``."""
    v = F.col(f"`{vector_col}`").cast("array<double>")
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), v.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # false for NaN, which is above all
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    scaled = rows.select("id", "label", F.transform("v", lambda x: F.floor(x * steps)).alias("vector"))
    one = scaled.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("id", "row.label", "row.vector")


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are followed by zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    if ((out * out).sum(axis=1) >= LONGEST).any():
        raise ValueError(f"a scaled vector is longer than {LONGEST ** 0.5:.0f}; use fewer steps")
    return out


def tiles(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Sort-tile-recursive order of the points, and where each leaf starts in it."""
    leaves = -(-len(points) // leaf)
    spread = np.argsort(-points.std(axis=0), kind="stable") if len(points) else np.arange(points.shape[1])
    coordinates = spread[:max(1, min(len(spread), (leaves - 1).bit_length()))]
    found, waiting = [], [(np.arange(len(points)), 0)]
    while waiting:
        rows, at = waiting.pop()
        if len(rows) <= leaf or at == len(coordinates):
            found += [rows[i:i + leaf] for i in range(0, len(rows), leaf)]
            continue
        mine = -(-len(rows) // leaf)
        slabs = max(2, round(mine ** (1 / (len(coordinates) - at))))
        size = -(-mine // slabs) * leaf
        rows = rows[np.argsort(points[rows, coordinates[at]], kind="stable")]
        waiting += [(rows[i:i + size], at + 1) for i in range(0, len(rows), size)][::-1]
    starts = np.cumsum([0, *map(len, found)])[:-1]
    return (np.concatenate(found) if found else np.arange(0)), starts


class Tree:
    """An R-tree over packed rows: level 0 holds the boxes of the leaves, the last level the root's."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, starts: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        self.cuts = [*starts.tolist(), len(ids)]
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        lows, highs, self.children, at = [low], [high], [None] * len(low), 0
        while len(low) > 1:
            groups = np.arange(0, len(low), FANOUT)
            self.children += [range(at + g, min(at + g + FANOUT, at + len(low))) for g in groups.tolist()]
            at += len(low)
            low, high = np.minimum.reduceat(low, groups), np.maximum.reduceat(high, groups)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor the first k rows by score and then id: anchor's place, row id, score.

        Rows count if their score lies in [low, high], their label is the
        anchor's (or is not, by ``same_label``) and they are not the anchor.
        """
        rising, falling = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most = rising @ self.high.T + falling @ self.low.T
        least = rising @ self.low.T + falling @ self.high.T
        floor = low.astype(np.float64)  # the kth best so far, once there is one
        who, row, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        queue = [(0.0, len(self.low) - 1)]
        while queue:
            node = heapq.heappop(queue)[1]
            live = np.flatnonzero((most[:, node] >= floor) & (least[:, node] <= high))
            if not len(live):
                continue
            if self.children[node] is not None:
                for child in self.children[node]:
                    heapq.heappush(queue, (-float(most[live, child].max()), child))
                continue
            at = slice(self.cuts[node], self.cuts[node + 1])
            scores = vectors[live] @ self.points[at].T
            fits = (((labels[live, None] == self.labels[at]) == same_label) & (scores >= floor[live, None])
                    & (scores <= high[live, None]) & (ids[live, None] != self.ids[at]))
            a, b = np.nonzero(fits)
            if not len(a):
                continue
            who, row = np.concatenate((who, live[a])), np.concatenate((row, self.ids[at][b]))
            score = np.concatenate((score, scores[a, b]))
            order = np.lexsort((row, -score, who))
            who, row, score = who[order], row[order], score[order]
            place = np.arange(len(who)) - np.searchsorted(who, who)
            floor[who[place == k - 1]] = score[place == k - 1]
            stays = place < k
            who, row, score = who[stays], row[stays], score[stays]
        return who, row, score


def _record(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED_TYPES)], names=_PACKED_NAMES)


def _longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def build_trees(rows: DataFrame, width: int, trees: int) -> DataFrame:
    """One packed row per tree, written to the shared folder."""
    ship_package(rows.sparkSession)
    slabs = rows.repartitionByRange(trees, F.coalesce(F.get("vector", F.lit(0)), F.lit(0)), "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0)[0].as_py(), _longs(b.column(1)), _longs(b.column(2)), _matrix(b.column(3), width))
                 for b in batches if b.num_rows]
        if parts:
            ids, labels, points = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
            order, starts = tiles(points)
            yield _record([(parts[0][0], 0, len(ids), ids[order].tobytes(), labels[order].tobytes(),
                            points[order].astype(np.int32).tobytes(), starts.tobytes(), None, None, None)])

    return staged(slabs.select(F.spark_partition_id().alias("tree"), "id", "label", "vector").mapInArrow(pack, PACKED), "trees")


def search(trees: DataFrame, anchors: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The first k rows of all trees for each anchor: (id, partner, found, score, rank).

    ``anchors`` has id, partner, label, vector and the limits ``low`` and
    ``high`` of the score; id and partner together name an anchor.
    """
    last = trees.agg(F.max("tree")).first()[0]
    schema = "id long, partner long, found long, score long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, partners, labels, low, high = (_longs(part.column(i)).tobytes() for i in range(5))
                vectors = _matrix(part.column(5), width).astype(np.int32).tobytes()
                yield _record([(0, 1, part.num_rows, ids, labels, vectors, None, partners, low, high)])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, number = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                at, part, n, *packed = (c[row].as_py() for c in batch.columns)
                ids, labels = (np.frombuffer(x, np.int64) for x in packed[:2])
                vectors = np.frombuffer(packed[2], np.int32).reshape(n, width).astype(np.float64)
                if part == 0:
                    tree, number = Tree(ids, labels, vectors, np.frombuffer(packed[3], np.int64)), at
                elif number == at:
                    partners, low, high = (np.frombuffer(x, np.int64) for x in packed[4:])
                    who, found, score = tree.best(ids, labels, vectors, low, high, k, same_label)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in (ids[who], partners[who], found, score.astype(np.int64))],
                        names=["id", "partner", "found", "score"])

    blocks = anchors.select("id", "partner", "label", "low", "high", "vector").mapInArrow(pack, PACKED)
    sent = blocks.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(last or 0))))
    dealt = trees.unionByName(sent).repartition("tree").sortWithinPartitions("tree", "part")
    place = F.row_number().over(Window.partitionBy("id", "partner").orderBy(F.desc("score"), "found"))
    return dealt.mapInArrow(look, schema).withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5,
                        low_percent: int = 80, high_percent: int = 100, steps: int = 256) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    Anchors are the rows whose id, as the column ``id``, meets the condition
    ``anchor``. Scores are inner products with the anchor of vectors rounded
    down to 1/``steps``; equal scores go by the smaller id. Positives share the
    anchor's label. Negatives do not, and score from ``low_percent`` to
    ``high_percent`` of the positive.

    Ids and labels are integers. Rows take no part where an id, a label, a
    vector or a component is null, or a component is not finite. Of rows that
    share an id, the one with the smallest label and vector counts. Shorter
    vectors count as followed by zeros. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = df.sparkSession
    rows = staged(scaled_rows(df, id_col, vector_col, label_col, steps), "vectors")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    trees = build_trees(rows, width, max(-(-total // MOST_TREE_ROWS), 2 * spark.sparkContext.defaultParallelism))
    anchors = rows.where(anchor)
    near = search(trees, anchors.select("*", F.lit(0).alias("partner"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")),
                  width, positives, same_label=True)
    near = staged(near.select("id", F.col("found").alias("partner"), F.col("score").alias("positive_score")), "positives")
    limits = anchors.join(near, "id").select(
        "*", F.expr(f"-((-{low_percent} * positive_score - pmod(-{low_percent} * positive_score, 100)) div 100)").alias("low"),
        F.expr(f"({high_percent} * positive_score - pmod({high_percent} * positive_score, 100)) div 100").alias("high"))
    found = search(trees, limits, width, negatives, same_label=False)
    return found.join(near, ["id", "partner"]).select(
        F.col("id").alias("anchor_id"), F.col("partner").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

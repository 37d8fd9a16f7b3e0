"""Near-duplicate grouping by SimHash fingerprints.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles; texts whose fingerprints differ in few bits are linked. Links are
found without comparing all pairs, by a generalised pigeonhole filter:

1. bits that tend to be set together share one of several partitions, so that
   the other partitions tell texts apart better;
2. the allowed distance d is dealt out unequally: partition i gets a threshold
   t_i with sum(t_i + 1) = d + 1. Two fingerprints within d bits then lie within
   t_i bits in at least one partition. Dynamic programming picks the thresholds
   with the fewest candidate pairs, counted over the whole corpus;
3. fingerprints meet in buckets keyed by the bits of a partition, less t_i
   of them, and candidates are verified on all 64 bits.

A bucket that stays large is dealt out anew by its remaining bits, by the same
argument, until it is small; no limit ever drops a candidate. Inside a bucket
only the links of a spanning forest are kept, so groups of thousands of near
copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import map_rows, staged
from riskweave.llm.components import connected_components
from riskweave.session import ship_package

BITS = 64
HASH_SEED = 42
BUCKET_ROWS = 4096  # buckets above this size are dealt out anew
ROW_COST = 256  # comparisons that take as long as dealing one row to a bucket


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 if it has no words (or is null).

    A-Z are lower-cased; words are runs without ASCII white space; a text of
    fewer words than a shingle is one shingle. Repeated shingles count each
    time. A bit is 1 if it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in
                       zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set at once, summed over a partition."""
    total = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
        for at in range(0, len(values), 65536):
            bits = np.unpackbits(values[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(total.ravel())],
                                     names=["cell", "n"])


def bit_groups(fingerprints: DataFrame, groups: int) -> list[list[int]]:
    """Deal the 64 bits into equal groups of bits that are correlated over the whole corpus."""
    ship_package(fingerprints.sparkSession)
    cells = (fingerprints.select("fp").mapInArrow(_together, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    both = np.zeros(BITS * BITS)
    for row in cells:
        both[row["cell"]] = row["n"]
    both = both.reshape(BITS, BITS) / max(1, fingerprints.count())
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs((both - np.outer(p, p)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for g in range(groups):
        size = (BITS * (g + 1)) // groups - (BITS * g) // groups
        group = [max(free, key=lambda b: (abs(p[b] - 0.5), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (alike[b, group].mean(), -b)))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def signed_mask(bits: Sequence[int]) -> int:
    """The 64-bit mask with these bits set, as a signed integer."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _dealt(fingerprints: DataFrame, masks: Sequence[int]) -> DataFrame:
    each = F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")
    return fingerprints.select("fp", each).withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))


def allocate(costs: Sequence[Sequence[float]], units: int) -> list[int]:
    """Deal ``units`` to the partitions at the least total cost; costs[i][u] is that of u units to partition i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (total, given) in best.items():
            for u, c in enumerate(cost):
                if used + u <= units and (used + u not in nxt or total + c < nxt[used + u][0]):
                    nxt[used + u] = (total + c, [*given, u])
        best = nxt
    return best[units][1]


def partition_masks(fingerprints: DataFrame, max_distance: int) -> list[int]:
    """Masks under which any two fingerprints within ``max_distance`` bits agree at least once.

    With threshold t_i >= 0, a partition gives the masks of its bits less any
    t_i of them (t_i is at most 1 here); with threshold -1 it gives none.
    """
    groups = bit_groups(fingerprints, max_distance + 1)
    exact = [[signed_mask(g)] for g in groups]
    loose = [[signed_mask([b for b in g if b != gone]) for gone in g] for g in groups]
    values = staged(_dealt(fingerprints, [m for g in exact for m in g]).groupBy("mask", "value")
                    .agg(F.count("*").alias("n")), "bits")  # at most 2^(64 / groups) rows for each mask
    pairs = F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")
    strict = {r["mask"]: r["pairs"] for r in values.groupBy("mask").agg(pairs).collect()}
    wider = F.create_map(*[x for e, l in zip(exact, loose) for x in (
        F.lit(e[0]).cast("long"), F.array(*[F.lit(m).cast("long") for m in l]))])
    near = {r["part"]: r["pairs"] for r in (
        values.select(F.col("mask").alias("part"), "value", "n", F.explode(wider[F.col("mask")]).alias("mask"))
        .groupBy("part", "mask", F.col("value").bitwiseAND(F.col("mask"))).agg(F.sum("n").alias("n"))
        .groupBy("part").agg(pairs).collect())}
    n = sum(r["n"] for r in values.where(F.col("mask") == exact[0][0]).agg(F.sum("n").alias("n")).collect() if r["n"])
    n *= ROW_COST
    costs = [[0.0, n + strict.get(e[0], 0.0), n * len(l) + near.get(e[0], 0.0)] for e, l in zip(exact, loose)]
    given = allocate(costs, max_distance + 1)
    return [m for u, e, l in zip(given, exact, loose) for m in ((), e, l)[u]]


def finer_masks(mask: int, max_distance: int) -> list[int]:
    """Add to a mask each of max_distance + 1 blocks of its free bits: two values within that distance share one."""
    free = [b for b in range(BITS) if not (mask >> b) & 1]
    parts = max_distance + 1
    taken = [b for b in range(BITS) if (mask >> b) & 1]
    return [signed_mask([*taken, *free[i::parts]]) for i in range(parts)]


def spanning_links(values: Sequence[int], max_distance: int) -> list[dict[str, int]]:
    """Links within ``max_distance`` bits that join the same values as all such links would."""
    fps = np.array(values, np.int64).view(np.uint64)
    left, out = np.arange(len(fps)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_distance
            found = left[near]
            out += [{"a": int(values[at]), "b": int(values[i])} for i in found]
            queue += found.tolist()
            left = left[~near]
    return out


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all within ``max_distance`` bits of each other."""
    spark = fingerprints.sparkSession
    dealt = _dealt(fingerprints, partition_masks(fingerprints, max_distance))
    links = None
    while True:
        dealt = staged(dealt, "buckets")
        sizes = dealt.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        small = dealt.join(sizes.where(F.col("n") <= BUCKET_ROWS).drop("n"), ["mask", "value"])
        buckets = small.groupBy("mask", "value").agg(F.collect_list("fp").alias("fps"))
        found = map_rows(buckets, ["fps"], lambda fps: (spanning_links(fps, max_distance),),
                         "links array<struct<a:long,b:long>>").select(F.inline("links"))
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("n") > BUCKET_ROWS).drop("n")
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not masks:
            return links.distinct()
        finer = spark.createDataFrame([(m, f) for m in masks for f in finer_masks(m, max_distance)],
                                      "mask long, finer long")
        dealt = (dealt.join(large, ["mask", "value"]).join(F.broadcast(finer), "mask")
                 .select("fp", F.col("finer").alias("mask"), F.col("fp").bitwiseAND(F.col("finer")).alias("value")))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Fingerprint every text and name its group of near copies.

    Returns one row per row of ``df``: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id that can be reached over links
    between fingerprints at most ``max_distance`` bits apart. Texts without
    words, null ones included, have fingerprint zero and link like others.
    Other columns, whatever their names, are ignored; an empty table gives
    an empty result. Rows that share an id each keep a row; a row without an id
    keeps one too, and names a group only if no other row of it has an id.
    """
    rows = map_rows(df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), ["text"],
                    lambda text: (fingerprint(text, shingle_words),), "fp long", keep=["id"])
    rows = staged(rows, "fingerprints")
    nodes = staged(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "nodes")
    links = near_links(nodes.select("fp"), max_distance)
    parts = connected_components(links).toDF("fp", "part")
    named = nodes.join(parts, "fp", "left").withColumn("part", F.coalesce("part", "fp"))
    lowest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    by_fp = named.join(lowest, "part").select("fp", "component_id")
    return rows.join(by_fp, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")

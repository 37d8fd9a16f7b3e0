"""Benchmark passages inside a corpus.

A document is contaminated where it holds a window of an item's words. Windows
are found by a prefix-filtered set join over word shingles:

1. one pass over the texts keeps the stretches whose shingles may all come from
   the benchmark, by a bit table of fixed size built from its shingles, if they
   are long enough for a window (the length bound);
2. shingles are ordered by how often they occur in these stretches. A window can
   only be contained where its rarest shingle occurs, so this one joins;
3. the shingle's place in the window gives the only place where the window can
   start (the positional bound), and there all shingles must agree in order.

Nothing depends on the size of the benchmark: a larger one sets more bits and
lets more stretches pass, but the joins then decide.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import map_rows, staged

SHINGLE = 3
_LOWER = bytes(range(65, 91))
#: Lower-cases A-Z; all other ASCII characters except letters and digits become spaces.
TO_WORDS = bytes(c + 32 if c in _LOWER else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of characters beyond ASCII."""
    return (text or b"").translate(TO_WORDS).split()


def shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` word codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = (out ^ codes[k:k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def item_windows(text: bytes | None, window_words: int) -> tuple[list[dict]]:
    """The windows of an item, each with its words and shingle width and its shingles in order."""
    codes = _codes(tokens(text))
    size = min(window_words, len(codes))
    width = min(SHINGLE, size)
    found = shingles(codes, width).view(np.int64).tolist() if size else []
    held = size - width + 1
    return ([{"words": size, "width": width, "shingles": found[at:at + held]}
             for at in range(len(codes) - size + 1)] if size else [],)


def _bit_table(windows: DataFrame, most_bits: int) -> np.ndarray:
    """Bits at the hashes of all shingles; its size follows their number, up to ``most_bits``."""
    shingle = windows.select(F.explode("shingles").alias("s")).distinct()
    bits = 1 << min(most_bits, max(16, 4 + int(shingle.count()).bit_length()))
    cell = F.col("s").bitwiseAND(F.lit(bits - 1))
    words = (shingle.select(F.shiftright(cell, 6).cast("int").alias("at"),
                            F.expr(f"shiftleft(1L, int(s & 63))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(bits // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def stretches(text: bytes | None, table: np.ndarray, least: dict[int, int]) -> tuple[int, list[dict]]:
    """Word count, and the runs of shingles found in the bit table that are long enough for a window."""
    codes, out = _codes(tokens(text)), []
    for width, held in least.items():
        found = shingles(codes, width)
        at = found & np.uint64(len(table) * 64 - 1)
        known = np.flatnonzero((table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1))
        if len(known) < held:
            continue
        breaks = np.flatnonzero(np.diff(known) > 1) + 1
        for lo, hi in zip([0, *breaks.tolist()], [*breaks.tolist(), len(known)]):
            if hi - lo >= held:
                first = int(known[lo])
                out.append({"width": width, "first": first,
                            "shingles": found[first:first + hi - lo].view(np.int64).tolist()})
    return len(codes), out


def benchmark_overlap(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = 10,
                      most_bits: int = 27) -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item.

    A window is ``window_words`` consecutive words of an item; a shorter item is
    one window, an item without words (or null) has none. Case and punctuation
    do not count. Documents without words have no hits.

    Returns per document: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``hits`` (its word intervals [first, last), merged)
    and ``items`` (the ids of items with an occurring window, as sorted text,
    each once; items without an id are found but not listed). Every row is
    judged by itself, whatever its id; other columns are ignored. ``most_bits``
    bounds the table sent to every task: 2^27 bits are 16 MB.
    """
    spark = df.sparkSession
    source = items.select(F.col(f"`{item_id_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("t"))
    windows = staged(map_rows(source, ["t"], lambda t: item_windows(t, window_words),
                              "windows array<struct<words:int,width:int,shingles:array<long>>>", keep=["item"])
                     .select("item", F.inline("windows")), "windows")
    least = {r["width"]: r["held"] for r in windows.groupBy("width").agg(
        F.min(F.size("shingles")).alias("held")).collect()}
    table = spark.sparkContext.broadcast(_bit_table(windows, most_bits))
    texts = df.select(F.monotonically_increasing_id().alias("id"), F.col(f"`{id_col}`").alias("own_id"),
                      F.col(f"`{text_col}`").alias("t"))
    docs = staged(map_rows(texts, ["t"], lambda t: stretches(t, table.value, least),
                           "n_words long, runs array<struct<width:int,first:int,shingles:array<long>>>", keep=["id", "own_id"]),
                  "stretches")
    runs = docs.select("id", F.inline("runs"))

    often = runs.select(F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("n"))
    distinct = windows.groupBy("words", "width", "shingles").agg(F.collect_set("item").alias("items"))
    key = F.xxhash64("shingles", "width")
    rarest = (distinct.select(key.alias("key"), F.size("shingles").alias("held"), F.posexplode("shingles").alias("k", "s"))
              .join(often, "s").groupBy("key", "held")
              .agg(F.min(F.struct("n", "s", "k")).alias("p"), F.countDistinct("k").alias("found"))
              .where("found = held").select("key", "p.s", "p.k"))
    prefixes = (distinct.withColumn("key", key).join(rarest, "key")
                .select("s", "k", "words", F.col("width").alias("w"), F.col("shingles").alias("wanted"), "items"))

    reach = max(1, window_words)
    low = F.greatest(F.col("i") - reach, F.lit(0))
    places = runs.select("id", "width", "first", "shingles", F.posexplode("shingles").alias("i", "s")).select(
        "id", "width", "s", (F.col("first") + low).alias("from"), (F.col("i") - low).alias("i"),
        F.slice("shingles", low + 1, F.lit(2 * reach + 1)).alias("near"))
    start = F.col("i") - F.col("k")
    hits = (places.join(prefixes, "s")
            .where((F.col("width") == F.col("w")) & (start >= 0)
                   & (F.slice("near", F.greatest(start, F.lit(0)) + 1, F.size("wanted")) == F.col("wanted")))
            .select("id", (F.col("from") + start).alias("first"),
                    (F.col("from") + start + F.col("words")).alias("last"), "items"))
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    per_doc = hits.groupBy("id").agg(spans.alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    joined = docs.select("id", "own_id", "n_words").join(per_doc, "id", "left")
    merged = map_rows(joined, ["spans"], lambda s: merge_spans(s),
                      "n_hit long, hits array<struct<first:long,last:long>>", keep=["own_id", "n_words", "items"])
    return merged.select(F.col("own_id").alias(id_col), "n_words", "n_hit", "hits",
                         F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"))


def merge_spans(spans: list[dict] | None) -> tuple[int, list[dict]]:
    """Covered words and merged intervals of spans sorted by their first word."""
    out: list[dict] = []
    for span in spans or []:
        if out and span["first"] <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append({"first": span["first"], "last": span["last"]})
    return sum(s["last"] - s["first"] for s in out), out

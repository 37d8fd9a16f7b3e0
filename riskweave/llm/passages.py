"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark counts
the hashes over the whole corpus. All words of windows whose hash occurs again,
in any text, are removed; overlapping windows merge into maximal intervals.

The windows of a text outnumber everything else here, so they travel packed.
Texts are dealt into groups of a few megabytes. A group sends the distinct hashes
of its windows in one binary value for each hash range, and gets back, for each
value sent, those that the corpus holds more than once. A hot passage therefore
sends one hash per group, not per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.session import ship_package

GROUP_BYTES = 8 << 20  # text of a group, about
RANGE_BYTES = 16 << 20  # text whose windows one hash range takes, about
LEAST_RANGES = 1024

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
SECOND = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 4096), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 1 << 20:
            _POWERS[base] = have
    return have[:n]


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` word codes, by differences of prefix sums modulo 2^64."""
    n = len(codes)
    if n < size:
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _powers(base, n), dtype=np.uint64)))
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return (sums[size:] - sums[:-size]) * _powers(inverse, n - size + 1)


def _narrow(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _wide(packed: bytes, width: int, top: int = 0) -> np.ndarray:
    """Numbers from their lowest ``width`` bytes; ``top`` is the highest byte."""
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, 7] = top
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


#: Hashes without their highest byte, which the range holds; three bytes of a second hash; whether each came twice.
PACKED = "text_group long, hash_range long, hashes binary, checks binary, twice binary"


def _pack(size: int, ranges: int):
    """Per group of texts, the distinct hashes of its windows by hash range. Rows arrive in order of their group."""
    shift = np.uint64(65 - ranges.bit_length())

    def packed(group: int, texts: list[bytes]) -> pa.RecordBatch:
        codes = [word_codes(text.split()) for text in texts]
        hashes = np.concatenate([window_hashes(c, size) for c in codes])
        checks = np.concatenate([window_hashes(c, size, SECOND) for c in codes]) & np.uint64(0xFFFFFF)
        order = np.lexsort((checks, hashes))
        hashes, checks = hashes[order], checks[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
        at = np.flatnonzero(new)
        twice = np.diff(at, append=len(hashes)) > 1
        hashes, checks = hashes[at], checks[at]
        found, cuts = np.unique(hashes >> shift, return_index=True)
        rows = [(group, r, _narrow(hashes[lo:hi], 7), _narrow(checks[lo:hi], 3), np.packbits(twice[lo:hi]).tobytes())
                for r, lo, hi in zip(found.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(hashes)])]
        types = [pa.int64()] * 2 + [pa.binary()] * 3
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          names=["text_group", "hash_range", "hashes", "checks", "twice"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, texts = None, []
        for batch in batches:
            for own, text in zip(batch.column("text_group").to_pylist(), batch.column("text")):
                if own != group:
                    if texts:
                        yield packed(group, texts)
                    group, texts = own, []
                if text.is_valid:
                    texts.append(text.as_py())
        if texts:
            yield packed(group, texts)

    return run


def _count(ranges: int):
    """Per packed row, the hashes that the corpus holds more than once. Rows arrive in order of their range."""

    def repeated(top: int, rows: list[tuple]) -> pa.RecordBatch:
        hashes = [_wide(r[1], 7, top) for r in rows]
        sizes = [len(h) for h in hashes]
        twice = np.concatenate([np.unpackbits(np.frombuffer(r[3], np.uint8), count=n) for r, n in zip(rows, sizes)]) == 1
        every, checks = np.concatenate(hashes), np.concatenate([_wide(r[2], 3) for r in rows])
        order = np.lexsort((checks, every))
        a, b = every[order], checks[order]
        same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        cuts = np.cumsum([0, *sizes])
        back = [(row[0], h[twice[lo:hi]].tobytes()) for row, h, lo, hi in zip(rows, hashes, cuts, cuts[1:]) if twice[lo:hi].any()]
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in back], pa.int64()), pa.array([x[1] for x in back], pa.binary())],
                                          names=["text_group", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows = None, []
        for batch in batches:
            for group, own, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                if own != at:
                    if rows:
                        yield repeated(at * 256 // ranges, rows)
                    at, rows = own, []
                rows.append((group, *packed))
        if rows:
            yield repeated(at * 256 // ranges, rows)

    return run


def removal(words: list[bytes], starts: np.ndarray, size: int) -> tuple[int, list[dict], bytes]:
    """Removed words, maximal removal intervals [first, last) in words, and the text that is left."""
    if not len(starts):
        return 0, [], b" ".join(words)
    breaks = np.flatnonzero(starts[1:] > starts[:-1] + size)
    lows = starts[np.concatenate(([0], breaks + 1))].tolist()
    highs = (starts[np.concatenate((breaks, [len(starts) - 1]))] + size).tolist()
    kept, at = [], 0
    for lo, hi in zip(lows, highs):
        kept += words[at:lo]
        at = hi
    kept += words[at:]
    return len(words) - len(kept), [{"first": a, "last": b} for a, b in zip(lows, highs)], b" ".join(kept)


def _cut(size: int, names: list[str]):
    """The texts of a group without their repeated windows."""

    def run(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        found = [np.frombuffer(x, np.uint64) for x in verdicts.column("repeated").to_pylist()]
        known = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
        rows = []
        for text in texts.column("text"):
            words = (text.as_py() or b"").split()
            starts = np.empty(0, np.int64)
            if len(known) and len(words) >= size:
                hashes = window_hashes(word_codes(words), size)
                place = np.searchsorted(known, hashes)
                starts = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == hashes)
            gone, spans, left = removal(words, starts, size)
            rows.append((len(words), gone, spans, left.decode("utf-8", "replace"), hashlib.sha256(left).hexdigest()))
        span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        types = [pa.int64(), pa.int64(), span, pa.string(), pa.string()]
        return pa.table([texts.column("own_id"), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]], names=names)

    return run


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of words that also starts elsewhere in the corpus.

    Words are runs without ASCII white space, compared unchanged; a null or
    empty text has none, and texts shorter than a window lose nothing. Elsewhere
    includes the same text; of equal texts, all lose the words, none is kept as
    original. Ids may be of any type, missing or shared: every row is judged by
    its own text.

    Returns per row: the id, ``n_words``, ``n_removed``, ``removed`` (maximal
    intervals of word positions), ``kept_text`` (words left, one space apart)
    and ``kept_sha256``. Other columns are ignored. Windows count as equal if 88
    bits of two hashes agree.
    """
    ship_package(df.sparkSession)
    own, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    total = df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    ranges = max(LEAST_RANGES, 1 << (total // RANGE_BYTES).bit_length())
    group = F.pmod(F.xxhash64(own, text), F.lit(total // GROUP_BYTES + 1))
    # both the counting and the removal read this one shuffle
    texts = df.select(own.alias("own_id"), text.cast("binary").alias("text"), group.alias("text_group")).repartition("text_group")
    packed = texts.sortWithinPartitions("text_group").mapInArrow(_pack(window_words, ranges), PACKED)
    verdicts = (packed.repartition("hash_range").sortWithinPartitions("hash_range")
                .mapInArrow(_count(ranges), "text_group long, repeated binary"))
    made = StructType.fromDDL("n_words long, n_removed long, removed array<struct<first:long,last:long>>,"
                              " kept_text string, kept_sha256 string")
    out = StructType([*texts.select("own_id").schema, *made])
    cut = texts.groupBy("text_group").cogroup(verdicts.groupBy("text_group")).applyInArrow(_cut(window_words, out.names), out)
    return cut.withColumnRenamed("own_id", id_col)

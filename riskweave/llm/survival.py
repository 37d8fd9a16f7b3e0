"""How text filters act on each other, whatever the order they run in.

Up to five filters have up to 32 subsets. Which of them a document survives is
one 32-bit word: bit S is set if the document fails none of the filters in S.
Counting the set bits of each position over all words gives the survivors of
every subset at once, and every figure for every order of the filters is a
difference of two such counts. The texts are read once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import map_rows, staged
from riskweave.session import ship_package

MOST_FILTERS = 5  # 2^5 subsets fill a word of 32 bits

_EVERY = bytes(range(256))
_NOT_CAPITALS = _EVERY.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_NOT_SYMBOLS = _EVERY.translate(None, b"#$%&*|")
_CONTINUING = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character


def _measured(text: bytes | None) -> tuple:
    text = text or b""
    words = text.split()
    return (len(words), len(set(words)), len(text.translate(None, _CONTINUING)),
            len(text.translate(None, _NOT_CAPITALS)), len(text.translate(None, _NOT_SYMBOLS)),
            hashlib.sha256(text).digest())


def measure_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  keep: Sequence[str] = ()) -> DataFrame:
    """What filter conditions may refer to, one row per document.

    ``n_words`` and ``n_distinct`` (runs without ASCII white space), ``n_chars``
    (code points), ``n_capitals`` (A-Z), ``n_symbols`` (``#$%&*|``) and ``is_copy``:
    whether a document with a smaller id has the same text. A null text counts
    as an empty one. A document without an id is no copy. Besides these, the
    result has the id and the columns ``keep``.
    """
    read = staged(map_rows(df, [text_col], _measured, "n_words long, n_distinct long, n_chars long, n_capitals long,"
                           " n_symbols long, text_digest binary", keep=[id_col, *keep]), "measured")
    own = F.col(f"`{id_col}`")
    firsts = read.groupBy("text_digest").agg(F.min(own).alias("first_id")).withColumnRenamed("text_digest", "first_digest")
    # both keys: the copies of one text spread over all tasks
    joined = read.join(firsts, (F.col("text_digest") == F.col("first_digest")) & (own == F.col("first_id")), "left")
    return joined.withColumn("is_copy", own.isNotNull() & F.col("first_id").isNull()).drop(
        "text_digest", "first_digest", "first_id")


def survival_words(n_filters: int) -> np.ndarray:
    """For every set of failed filters (as bits), the word of the subsets that a document survives."""
    subsets = np.arange(1 << n_filters)
    survives = (subsets[:, None] & subsets) == 0
    return (survives * (np.uint64(1) << subsets.astype(np.uint64))).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set.

    A carry-save adder takes three words of one weight to one word of sums and
    one of carries, which weigh twice as much, for all bits side by side.
    """
    counts, weight, bits = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 1:
            a, b, c = np.pad(words, (0, -len(words) % 3)).reshape(3, -1)
            carries.append(a & b | c & (a ^ b))
            words = a ^ b ^ c
        counts += weight * (words[0] >> bits & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def subset_survivors(df: DataFrame, part: Column, failures: Sequence[Column],
                     labels: Mapping[str, Column]) -> DataFrame:
    """Per part, how many documents survive each subset of the filters.

    ``failures`` are conditions, one per filter; a null condition counts as
    passed. The result has ``part``, ``kept`` (an array: entry S holds the count
    for the subset whose bits are S) and one more such array for each label,
    which counts only the documents where the label's condition is true.
    """
    if len(failures) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters, not {len(failures)}")
    ship_package(df.sparkSession)
    words, names = survival_words(len(failures)), ["kept", *labels]
    failed = sum((F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(failures)), F.lit(0))
    narrow = df.select(part.cast("string").alias("part"), failed.cast("int").alias("failed"),
                       *[F.coalesce(c, F.lit(False)).alias(f"label_{i}") for i, c in enumerate(labels.values())])
    columns = [f"s{i}" for i in range(len(words))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = batch.column(0).dictionary_encode()
            parts = coded.indices.fill_null(len(coded.dictionary)).to_numpy(zero_copy_only=False)
            values = [*coded.dictionary.to_pylist(), None]
            word = words[batch.column(1).to_numpy()]
            order = np.argsort(parts, kind="stable")
            cuts = [0, *(np.flatnonzero(np.diff(parts[order])) + 1).tolist(), len(order)]
            masks = [np.ones(len(word), bool), *[batch.column(2 + i).to_numpy(zero_copy_only=False)
                                                for i in range(len(names) - 1)]]
            rows = [(values[parts[order[lo]]], name, *positional_counts(word[own[mask[own]]])[:len(words)].tolist())
                    for lo, hi in zip(cuts, cuts[1:]) for own in [order[lo:hi]] for name, mask in zip(names, masks)]
            types = [pa.string(), pa.string(), *[pa.int64()] * len(words)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["part", "label", *columns])

    counted = narrow.mapInArrow(count, "part string, label string, " + ", ".join(f"{c} long" for c in columns))
    summed = counted.groupBy("part", "label").agg(F.array(*[F.sum(c) for c in columns]).alias("n"))
    return summed.groupBy("part").agg(*[F.max(F.when(F.col("label") == n, F.col("n"))).alias(n) for n in names])


def interaction_report(survivors: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter does at each step of each order, from the counts of :func:`subset_survivors`.

    One row per part, ``filter_order`` (the names in order, joined) and ``step``
    from 1: documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter, but removed before), ``unique_fails`` (failing this
    filter only), ``<label>`` for each label (labelled documents removed by the
    step) and ``shapley``, the filter's removals summed over all orders.
    """
    n, labels = len(filters), [c for c in survivors.columns if c not in ("part", "kept")]
    steps = [{"o": "".join(filters[i] for i in order), "k": k + 1, "f": f, "a": sum(1 << i for i in order[:k]),
              "b": sum(1 << i for i in order[:k + 1])}
             for order in permutations(range(n)) for k, f in enumerate(order)]

    def lost(counts: str, before: Column | int, after: Column | int) -> Column:
        return F.get(counts, F.lit(before)) - F.get(counts, F.lit(after))

    # a filter follows the subset S in |S|! (n - 1 - |S|)! of the orders
    shares = [sum((lost("kept", s, s | 1 << f) * (factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()))
                   for s in range(1 << n) if not s >> f & 1), F.lit(0)) for f in range(n)]
    every = (1 << n) - 1
    known = survivors.select(
        "*", F.array(*shares).alias("shapley"), F.array(*[lost("kept", 0, 1 << f) for f in range(n)]).alias("fails"),
        F.array(*[lost("kept", every ^ 1 << f, every) for f in range(n)]).alias("only"))
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<o:string,k:int,f:int,a:int,b:int>>")
    rows = known.select("*", F.explode(listed).alias("at"))
    removed = lost("kept", F.col("at.a"), F.col("at.b"))
    return rows.select(
        "part", F.col("at.o").alias("filter_order"), F.col("at.k").alias("step"),
        F.get("kept", F.col("at.b")).alias("kept"), removed.alias("removed"),
        (F.get("fails", F.col("at.f")) - removed).alias("redundant"), F.get("only", F.col("at.f")).alias("unique_fails"),
        *[lost(label, F.col("at.a"), F.col("at.b")).alias(label) for label in labels],
        F.get("shapley", F.col("at.f")).alias("shapley"))

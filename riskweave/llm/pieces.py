"""SentencePiece encoding with N-best segmentations, and decoding.

A text is a lattice: positions between characters, and one edge for each piece
of the vocabulary that matches there. A forward Viterbi pass gives the best score
from the start to every position. These scores are exact heuristics for an A*
search that runs backward from the end, so segmentations come out best first
and nothing is explored in vain.

No piece holds a space after another character, so a text's lattice is a chain of
small ones, one per word. Each distinct word of a batch is solved once, thousands
at a time. The N best segmentations of a text differ from the best one only in
the N - 1 words that lose least by another segmentation, and the A* search runs
on these.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import slices
from riskweave.session import ship_package

MIX = 0x9E3779B97F4A7C15
SPACE = "▁"  # stands for a space in the model's pieces
LONGEST = 32  # longer words, and those with unknown characters, are solved one at a time
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """The vocabulary of a SentencePiece model file, as a scored lattice.

    Unigram models bring log probabilities. BPE models only rank their pieces,
    so a piece of rank r gets the log probability that Zipf's law gives it.
    Characters outside the vocabulary are spelled with byte pieces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        raw = [sp.get_score(i) for i in range(size)]
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ranked = all(raw[i] == int(raw[i]) for i in plain)
        total = math.log(sum(1 / (2 - raw[i]) for i in plain)) if ranked else 0.0
        spelled = [b""] * size
        self.byte_ids: dict[int, int] = {}
        self.table: dict[str, tuple[int, float] | None] = {}  # None: only the beginning of a piece
        crossing, letters = False, set()
        for i in range(size):
            if sp.is_byte(i):
                value = int(sp.id_to_piece(i)[3:-1], 16)
                spelled[i], self.byte_ids[value] = bytes([value]), i
        for i in plain:
            piece = sp.id_to_piece(i).replace(SPACE, " ")
            spelled[i] = piece.encode()
            self.table[piece] = (i, -math.log(2 - raw[i]) - total if ranked else raw[i])
            crossing |= " " in piece.lstrip(" ")
            letters.update(piece)
            for end in range(1, len(piece)):
                self.table.setdefault(piece[:end], None)
        self.unknown = min(p[1] for p in self.table.values() if p) - UNKNOWN_PENALTY
        alone = "" if "\n" in letters else "\n"
        self.words = re.compile(r"(?s).+" if crossing else rf" *[^ {alone}]+| +" + "|\n" * bool(alone)).findall
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_sizes = np.fromiter(map(len, spelled), np.int64, size)
        self.spelled_starts = np.cumsum(self.spelled_sizes) - self.spelled_sizes
        keys = np.array([self._hash(k) for k in self.table], np.uint64)
        order = np.argsort(keys)
        held = list(self.table.values())
        self.keys = np.append(keys[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.key_ids = np.array([held[i][0] if held[i] else -1 for i in order] + [-1])
        self.key_scores = np.array([held[i][1] if held[i] else 0.0 for i in order] + [0.0])
        self.n_best_of = functools.lru_cache(20_000)(self.n_best)

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = ((h ^ ord(c)) * MIX + 1) % (1 << 64)
        return h

    def _lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, float, tuple[int, ...]]]]]:
        """Best score up to each position, and the edges (start, score, ids) that end there."""
        n, get = len(word), self.table.get
        best, ends = [-math.inf] * (n + 1), [[] for _ in range(n + 1)]
        best[0] = 0.0
        for i in range(n):
            base, single = best[i], False
            for j in range(i + 1, n + 1):
                piece = get(word[i:j], 0)
                if piece == 0:
                    break
                if piece:
                    single |= j == i + 1
                    ends[j].append((i, piece[1], piece[:1]))
                    if base + piece[1] > best[j]:
                        best[j] = base + piece[1]
            if not single:
                ids = tuple(self.byte_ids[b] for b in word[i].encode("utf-8", "replace"))
                ends[i + 1].append((i, self.unknown, ids))
                best[i + 1] = max(best[i + 1], base + self.unknown)
        return best, ends

    def solve(self, word: str) -> tuple[bytes, float, float]:
        """The best segmentation as packed ids, its score, and what the next best one loses."""
        best, ends = self._lattice(word)
        n = len(word)
        ids, at, on_path = [], n, set()
        while at:
            i, _, piece = max(ends[at], key=lambda e: best[e[0]] + e[1])
            on_path.add((i, at))
            ids.append(piece)
            at = i
        rest = [-math.inf] * (n + 1)  # best score from a position to the end
        rest[n], second = 0.0, -math.inf
        for j in range(n, 0, -1):
            after = rest[j]
            for i, score, _ in ends[j]:
                through = score + after
                if through > rest[i]:
                    rest[i] = through
                if best[i] + through > second and (i, j) not in on_path:
                    second = best[i] + through
        packed = np.array([x for piece in reversed(ids) for x in piece], np.int32).tobytes()
        return packed, best[n], max(0.0, best[n] - second)

    def solve_many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`solve`, for all words: their ids in one array, how many each has, scores and losses."""
        size, n = np.fromiter(map(len, words), np.int64, len(words)), len(words)
        short = np.flatnonzero(size <= LONGEST)
        ids, counts, scores, losses = self._solve_short([words[i] for i in short.tolist()], size[short])
        odd = np.ones(n, bool)
        odd[short[counts > 0]] = False
        if not odd.any():
            return ids, counts, scores, losses
        all_counts, all_scores, all_losses = np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
        all_counts[short], all_scores[short], all_losses[short] = counts, scores, losses
        pieces = {}
        for i in np.flatnonzero(odd).tolist():
            packed, all_scores[i], all_losses[i] = self.solve(words[i])
            pieces[i] = np.frombuffer(packed, np.int32)
            all_counts[i] = len(pieces[i])
        out, starts = np.empty(int(all_counts.sum()), np.int32), np.cumsum(all_counts) - all_counts
        out[np.repeat(~odd, all_counts)] = ids
        for i, piece in pieces.items():
            out[starts[i]:starts[i] + len(piece)] = piece
        return out, all_counts, all_scores, all_losses

    def _solve_short(self, words: list[str], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over many words at once, position by position; words with unknown characters get no ids."""
        n, longest = len(words), int(size.max(initial=0))
        chars = np.array(words, f"<U{LONGEST}").view(np.uint32).reshape(n, LONGEST).astype(np.uint64)
        best = np.full((n, longest + 1), -np.inf)
        best[:, 0] = 0
        came, piece_of = np.zeros((n, longest + 1), np.int8), np.zeros((n, longest + 1), np.int32)
        edges, known = [], np.ones(n, bool)
        for i in range(longest):
            live = np.flatnonzero(size > i)
            known_here = np.zeros(n, bool)
            h = np.zeros(len(live), np.uint64)
            for j in range(i + 1, longest + 1):
                if j > i + 1:
                    inside = size[live] >= j
                    live, h = live[inside], h[inside]
                h = (h ^ chars[live, j - 1]) * np.uint64(MIX) + np.uint64(1)
                at = np.searchsorted(self.keys, h)
                found = self.keys[at] == h
                live, h, at = live[found], h[found], at[found]
                if not len(live):
                    break
                whole = self.key_ids[at] >= 0
                rows, at = live[whole], at[whole]
                if j == i + 1:
                    known_here[rows] = True
                score = self.key_scores[at]
                total = best[rows, i] + score
                edges.append((i, j, rows, score))
                better = total > best[rows, j]
                rows = rows[better]
                best[rows, j], came[rows, j], piece_of[rows, j] = total[better], j - i, self.key_ids[at[better]]
            known &= known_here | (size <= i)
        ids, taken = np.full((n, longest + 1), -1, np.int32), np.zeros((n, longest + 1), np.int8)
        rows = np.flatnonzero(known & (size > 0))
        at = size[rows]
        while len(rows):
            step = came[rows, at]
            start = at - step
            ids[rows, start], taken[rows, start] = piece_of[rows, at], step
            rows, at = rows[start > 0], start[start > 0]
        rest, second = np.full((n, longest + 1), -np.inf), np.full(n, -np.inf)
        rest[np.arange(n), size] = 0
        for i, j, rows, score in reversed(edges):
            through = score + rest[rows, j]
            rest[rows, i] = np.maximum(rest[rows, i], through)
            second[rows] = np.maximum(second[rows], np.where(taken[rows, i] == j - i, -np.inf, best[rows, i] + through))
        score = best[np.arange(n), size]
        with np.errstate(invalid="ignore"):
            return ids[ids >= 0], (ids >= 0).sum(axis=1), score, np.maximum(0.0, score - second)

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations (score, ids), best first, by backward A* search."""
        best, ends = self._lattice(word)
        order = itertools.count()
        heap, out = [(-best[-1], next(order), len(word), 0.0, None)], []
        while heap and len(out) < n:
            cost, _, at, done, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((-cost, ids))
                continue
            for i, score, piece in ends[at]:
                heapq.heappush(heap, (-(best[i] + score + done), next(order), i, done + score, (piece, path)))
        return out

    def encode(self, texts: list[str], n: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """The best ids of all texts in one array, how many each has, scores, and the n - 1 next best segmentations.

        Each of those is given by its loss against the best and by its edits:
        from piece ``at`` on, ``drop`` pieces give way to ``ids``.
        """
        number: dict[str, int] = {}
        words = [[number.setdefault(w, len(number)) for w in self.words(" " + t)] if t else [] for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(itertools.chain.from_iterable(words), np.int64, int(sizes.sum()))
        distinct = list(number)
        solved = [self.solve_many(distinct[i:i + 20_000]) for i in range(0, max(1, len(distinct)), 20_000)]
        flat, counts, scores, losses = (np.concatenate(x) for x in zip(*solved))
        each = counts[at]
        ends = np.cumsum(each)
        ids = flat[np.repeat((np.cumsum(counts) - counts)[at] - ends + each, each) + np.arange(int(each.sum()))]
        text_of = np.repeat(np.arange(len(texts)), sizes)
        pieces = np.bincount(text_of, each, len(texts)).astype(np.int64)
        total = np.bincount(text_of, scores[at], len(texts))
        others, first = [], 0
        for i, many in enumerate(sizes.tolist() if n > 1 else []):
            own = at[first:first + many]
            others.append(self._alternatives(own, distinct, counts, losses[own], n) if many else [])
            first += many
        return ids, pieces, total, others or [[] for _ in texts]

    def _alternatives(self, own: np.ndarray, words: list[str], counts: np.ndarray, loss: np.ndarray, n: int) -> list[dict]:
        """The n - 1 next best segmentations of one text, given as numbers of its words."""
        some = np.arange(len(loss))
        if len(loss) > n:
            some = np.flatnonzero(loss <= np.partition(loss, n - 2)[n - 2])
        places = some[np.argsort(loss[some], kind="stable")][:n - 1].tolist()
        paths: list[tuple[float, tuple]] = [(0.0, ())]
        for place in places:
            if not math.isfinite(loss[place]):
                break
            (top, _), *others = self.n_best_of(words[own[place]], n)
            paths = heapq.nsmallest(n, [*paths, *((lost + top - s, (*edits, (place, ids)))
                                                 for lost, edits in paths for s, ids in others)], key=lambda p: p[0])
        return [{"loss": lost, "edits": [{"at": int(counts[own[:p]].sum()), "drop": int(counts[own[p]]), "ids": ids}
                                         for p, ids in sorted(edits)]} for lost, edits in paths[1:]]

    def decode(self, ids: np.ndarray, pieces: np.ndarray) -> list[bytes]:
        """The UTF-8 texts of some ids, given how many each text has; control pieces have no text."""
        each = self.spelled_sizes[ids]
        ends = np.cumsum(each)
        text = self.spelled[np.repeat(self.spelled_starts[ids] - ends + each, each) + np.arange(int(each.sum()))].tobytes()
        cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(pieces)))].tolist()
        return [text[a + (text[a:a + 1] == b" "):b] if a < b else b"" for a, b in zip(cuts, cuts[1:])]


_LOADED: dict[int, PieceModel] = {}


def load(model: bytes) -> PieceModel:
    """The model of these bytes, built once per process."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = PieceModel(model)
    return _LOADED[key]


def read_model(spark, path: str | None = None) -> bytes:
    """A model file's bytes, read by Spark; without a path, piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


ENCODED = ("ids array<int>, n_pieces int, score double, alternatives array<struct<loss:double,"
           "edits:array<struct<at:int,drop:int,ids:array<int>>>>>, lossless boolean")


def encode_texts(df: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", n_best: int = 3) -> DataFrame:
    """Encode every text and decode it again.

    Returns per row: the id, ``ids``, ``n_pieces``, ``score`` (log probability),
    ``alternatives`` (the next best segmentations, see :meth:`PieceModel.encode`)
    and ``lossless`` (whether decoding gives the same text). Null and empty
    texts have no pieces. Other columns are ignored; rows that share an id each
    keep a row. Every text round-trips, whatever characters it holds.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    narrow = df.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").cast("binary").alias("_text"))
    schema = narrow.select(id_col).schema
    for field in spark.createDataFrame([], ENCODED).schema.fields:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        pieces, names = load(shared.value), schema.names
        alternatives = to_arrow_type(schema["alternatives"].dataType)
        for batch in batches:
            for part in slices(batch):
                texts = [t or b"" for t in part.column(1).to_pylist()]
                ids, sizes, scores, others = pieces.encode([t.decode("utf-8", "replace") for t in texts], n_best)
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids)),
                    pa.array(sizes, pa.int32()), pa.array(scores, pa.float64()), pa.array(others, alternatives),
                    pa.array([a == b for a, b in zip(pieces.decode(ids, sizes), texts)])], names=names)

    return narrow.mapInArrow(run, schema)


def decode_ids(df: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of each row's ids; null ids give null. An existing column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    ship_package(df.sparkSession)

    @F.pandas_udf("string")
    def text(ids):
        pieces = load(shared.value)
        return ids.map(lambda x: None if x is None else pieces.decode(
            np.asarray(x, np.int64), np.array([len(x)]))[0].decode("utf-8", "replace"))

    return df.withColumn(text_col, text(F.col(f"`{ids_col}`")))

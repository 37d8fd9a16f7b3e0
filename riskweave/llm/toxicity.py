"""Toxicity scores from a small recurrent network, trained here in numpy.

Words enter a bidirectional gated recurrent network by two inputs: an embedding
of the word itself and the mean of embeddings of its character sequences, so that
unseen inflections of known words still count. Attention pools the states of a
window of words, and the pooled state gives the window's score. A text is cut
into overlapping windows that cover all of its words; its score is that of
its highest window, in training too, so labels of whole texts are enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import slices
from riskweave.llm.overlap import tokens
from riskweave.session import ship_package

SLOTS = 1 << 17  # for words, and for character sequences
SEQUENCES = (3, 6)  # lengths in bytes; a word has a mark before and after it
WIDTH, HIDDEN = 4, 8  # of an embedding, and of the state in each direction
WINDOW, STRIDE = 64, 48
LEAST_TEXTS, LEAST_LEARNT = 3, 10  # texts that must hold a word for evidence, and for an embedding of its own
FOLDS = 4
PASSES = 3  # over all texts
STEP_TEXTS, LEAST_STEPS = 64, 60  # texts in a training step, and steps of a learner in a pass
LEARNER_TEXTS = 4096  # texts from which another learner pays
MOST_BROADCAST = 2_000_000  # labels, about 80 MB
ONES = 0.3  # weight of label 1 while learning
UNIT = 2.0 ** -30  # of summed changes
TRAINED = ("words", "chars", "gates", "shift", "mix", "look", "out", "bias")


class Batch:
    """The distinct words of some texts, and the texts as windows over them."""

    def __init__(self, texts: Sequence[bytes | None]):
        number: dict[bytes, int] = {}
        rows = [np.array([number.setdefault(w, len(number)) for w in tokens(t)], np.int32) for t in texts]
        self.sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self.at = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        distinct = list(number)
        codes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        self.words = (codes % np.uint64(SLOTS)).astype(np.int64)
        self.chars = _sequences(distinct)
        starts = np.cumsum(self.sizes) - self.sizes
        many = np.where(self.sizes > 0, 1 + np.maximum(0, -(-(self.sizes - WINDOW) // STRIDE)), 0)
        self.text_of = np.repeat(np.arange(len(texts)), many)
        nth = np.arange(len(self.text_of)) - np.repeat(np.cumsum(many) - many, many)
        self.length = np.minimum(WINDOW, self.sizes[self.text_of])
        self.begin = starts[self.text_of] + np.minimum(nth * STRIDE, self.sizes[self.text_of] - self.length)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Word numbers [time, window], and where there is a word (None: everywhere)."""
        length = self.length[which]
        steps = np.arange(int(length.max(initial=0)))[:, None]
        if len(which) and length.min() == len(steps):
            return self.at[self.begin[which] + steps], None
        real = steps < length
        return self.at[np.where(real, self.begin[which] + steps, self.begin[which])], real


def _sequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all character sequences of each word, word by word, and where each word's begin."""
    data = np.frombuffer(b"".join([b"<%b>" % w for w in words]), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=0))
    left = ends[owner] - np.arange(len(data))
    code, slots, owners = np.zeros(len(data), np.uint64), [], []
    for k in range(max(SEQUENCES)):
        code *= np.uint64(256)
        code[:max(0, len(data) - k)] += data[k:]
        if k + 1 in SEQUENCES:
            slots.append((code[left > k] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - SLOTS.bit_length()))
            owners.append(owner[left > k])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(slots)[order].astype(np.int32), np.searchsorted(owners[order], np.arange(len(words)))


def _of_words(chars: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The character sequences of some words."""
    slots, starts = chars
    sizes = np.diff(starts, append=len(slots))[words]
    begin = np.cumsum(sizes) - sizes
    return slots[np.arange(sizes.sum()) + np.repeat(starts[words] - begin, sizes)], begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Parameters by name, with a forward pass over windows and its gradient.

    A word's inputs are its evidence and embedding, and the strongest evidence
    and the mean embedding of its character sequences. Evidence is a log odds ratio.
    """

    def __init__(self, params: dict[str, np.ndarray]):
        self.params = params

    def inputs(self, words: np.ndarray, chars: tuple[np.ndarray, np.ndarray], evidence: np.ndarray | None = None) -> np.ndarray:
        p, (slots, starts) = self.params, chars
        word, char = p["evidence"] if evidence is None else evidence
        sizes = np.diff(starts, append=len(slots)).astype(np.float32)
        means = [np.add.reduceat(column[slots], starts) / sizes for column in p["chars"].T]
        return np.stack((word[words], np.maximum.reduceat(char[slots], starts), *p["words"][words].T, *means), axis=1)

    def forward(self, gates: np.ndarray, at: np.ndarray, real: np.ndarray | None, memory: list | None = None):
        """Window scores (log odds). gates: per direction and distinct word, the inputs' part of the gates."""
        p, (steps, n), h = self.params, at.shape, HIDDEN
        states = np.zeros((2, steps, n, h), np.float32)
        state = np.zeros((2, n, h), np.float32)
        x = np.empty((2, n, 3 * h), np.float32)
        for t in range(steps):
            back = steps - 1 - t
            np.take(gates[0], at[t], axis=0, out=x[0], mode="clip")
            np.take(gates[1], at[back], axis=0, out=x[1], mode="clip")
            own = state @ p["mix"]
            both = _sigmoid(x[..., :2 * h] + own[..., :2 * h])
            new = np.tanh(x[..., 2 * h:] + both[..., h:] * own[..., 2 * h:])
            held = both[..., :h]
            if real is not None:
                held = np.where(real[[t, back]][..., None], held, np.float32(1))
            if memory is not None:
                memory.append((t, back, state, own, both, new, held))
            state = new + held * (state - new)
            states[0, t], states[1, back] = state
        looks = states[0] @ p["look"][:h] + states[1] @ p["look"][h:]
        if real is not None:
            looks = np.where(real, looks, np.float32(-1e9))
        weight = np.exp(looks - looks.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.concatenate([(weight[..., None] * s).sum(axis=0) for s in states], axis=1)
        return pooled @ p["out"] + p["bias"][0], (states, weight, pooled)

    def gradient(self, words: np.ndarray, chars: tuple[np.ndarray, np.ndarray], inputs: np.ndarray, error: np.ndarray,
                 at: np.ndarray, real: np.ndarray | None, kept: tuple, memory: list) -> dict:
        """Gradients by parameter, given the error of each window's score."""
        p, h, (states, weight, pooled) = self.params, HIDDEN, kept
        grad = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
        d_pooled = (error[:, None] * p["out"]).reshape(-1, 2, h).transpose(1, 0, 2)
        d_weight = (states * d_pooled[:, None]).sum(axis=(0, 3))
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grad["look"] = (d_look[..., None] * states).sum(axis=(1, 2)).ravel()
        d_states = weight[..., None] * d_pooled[:, None] + d_look[..., None] * p["look"].reshape(2, 1, 1, h)
        grad["mix"], back_state = np.zeros_like(p["mix"]), np.zeros_like(memory[0][2])
        steps = []
        for t, back, before, own, both, new, held in reversed(memory):
            total = back_state + np.stack((d_states[0, t], d_states[1, back]))
            d_held = total * (before - new)
            if real is not None:
                d_held = np.where(real[[t, back]][..., None], d_held, 0)
            d_new = total * (1 - held) * (1 - new * new)
            reset = both[..., h:]
            d_reset = d_new * own[..., 2 * h:] * reset * (1 - reset)
            d_keep = d_held * both[..., :h] * (1 - both[..., :h])
            d_own = np.concatenate((d_keep, d_reset, d_new * reset), axis=2)
            grad["mix"] += before.transpose(0, 2, 1) @ d_own
            steps.append((t, back, np.concatenate((d_keep, d_reset, d_new), axis=2)))
            back_state = total * held + d_own @ p["mix"].transpose(0, 2, 1)
        d_inputs = np.zeros_like(inputs)
        grad["gates"], grad["shift"] = np.zeros_like(p["gates"]), np.zeros_like(p["shift"])
        for d in (0, 1):
            rows, d_gates = at[[s[d] for s in steps]].ravel(), np.concatenate([s[2][d] for s in steps])
            grad["gates"][d] = inputs[rows].T @ d_gates
            grad["shift"][d] = d_gates.sum(axis=0)
            d_inputs += _summed(rows, d_gates @ p["gates"][d].T, len(inputs))
        grad["words"] = (words, d_inputs[:, 2:2 + WIDTH])
        sizes = np.diff(chars[1], append=len(chars[0]))
        grad["chars"] = (chars[0], np.repeat(d_inputs[:, 2 + WIDTH:] / sizes[:, None], sizes, axis=0))
        return grad

    def window_scores(self, batch: Batch, evidence: np.ndarray | None = None, which: np.ndarray | None = None,
                      block: int = 1024) -> np.ndarray:
        """Scores of all windows, or of some."""
        gates = self.inputs(batch.words, batch.chars, evidence) @ self.params["gates"] + self.params["shift"][:, None]
        which = np.arange(len(batch.begin)) if which is None else which
        out = np.empty(len(which), np.float32)
        order = np.argsort(batch.length[which], kind="stable")
        for lo in range(0, len(order), block):
            some = order[lo:lo + block]
            out[some] = self.forward(gates, *batch.windows(which[some]))[0]
        return out

    def score(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Probability for each text, that of its highest window; 0 for texts without words."""
        batch, top = Batch(texts), np.full(len(texts), -np.inf)
        first = np.flatnonzero(np.diff(batch.text_of, prepend=-1))
        if len(first):
            top[batch.text_of[first]] = np.maximum.reduceat(self.window_scores(batch), first)
        return _sigmoid(top)


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each row number."""
    return np.stack([np.bincount(rows, v, size) for v in values.T], axis=1).astype(np.float32)


def _highest(scores: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """The highest window of each text that has one."""
    order = np.lexsort((-scores, text_of))
    return order[np.flatnonzero(np.diff(text_of[order], prepend=-1))]


def _evidence(texts: np.ndarray) -> np.ndarray:
    """Per slot, the log odds ratio of label 1 in the texts that hold it, drawn towards 0 where these are few.

    ``texts`` holds the number of texts per label and slot; the last column counts all texts.
    """
    base = (texts[1, -1] + 0.5) / (texts[:, -1].sum() + 1)
    seen = texts[:, :-1].sum(axis=0)
    share = (texts[1, :-1] + 2 * base) / (seen + 2)
    odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
    return np.where(seen >= LEAST_TEXTS, odds, 0).astype(np.float32)


def _count(counts: np.ndarray, batch: Batch, labels: np.ndarray, fold: np.ndarray) -> None:
    """Add to ``counts`` the texts by input, fold, label and slot; the last slot counts all texts."""
    n, distinct = len(fold), max(1, len(batch.words))
    text, word = np.divmod(np.unique(np.repeat(np.arange(n), batch.sizes) * distinct + batch.at), distinct)
    slots, begin = _of_words(batch.chars, word)
    at = np.searchsorted(text, np.arange(n + 1))
    for kind, (own, ends) in enumerate(((batch.words[word], at), (slots, np.append(begin, len(slots))[at]))):
        for i in range(n):
            held = counts[kind, fold[i], int(labels[i])]
            held[own[ends[i]:ends[i + 1]]] += 1  # a slot counts once, however often it stands there
            held[SLOTS] += 1


class Lesson:
    """What all learners share: evidence from the counted texts, and which slots get an embedding.

    While the network learns, a text sees only what the other folds say about
    its words, as a new text will.
    """

    def __init__(self, counts: np.ndarray):
        total = counts.sum(axis=1)
        self.others = [np.stack([_evidence(total[kind] - counts[kind, k]) for kind in (0, 1)]) for k in range(FOLDS)]
        self.evidence = np.stack([_evidence(total[kind]) for kind in (0, 1)])
        self.live = [total[kind, :, :-1].sum(axis=0) >= LEAST_LEARNT for kind in (0, 1)]
        self.ones, self.texts = int(total[0, 1, -1]), int(total[0, :, -1].sum())

    def start(self, seed: int) -> Network:
        """The network before it learns. Without enough texts of both labels, all of its scores are 0."""
        rng, h = np.random.default_rng(seed), HIDDEN

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        p = {"words": np.zeros((SLOTS, WIDTH), np.float32), "chars": np.zeros((SLOTS, WIDTH), np.float32),
             "gates": draw(2, 2 + 2 * WIDTH, 3 * h), "shift": np.zeros((2, 3 * h), np.float32), "mix": draw(2, h, 3 * h),
             "look": draw(2 * h), "out": draw(2 * h), "bias": np.zeros(1, np.float32), "evidence": self.evidence}
        if not self.enough:
            p["out"][:], p["bias"][:] = 0, -50
        return Network(p)

    @property
    def enough(self) -> bool:
        return min(self.ones, self.texts - self.ones) >= FOLDS

    def finish(self, net: Network) -> Network:
        """Both labels weighed the same while learning; set scores back to their true shares."""
        net.params["bias"] += np.float32(np.log(self.ones / (self.texts - self.ones)) - np.log(ONES / (1 - ONES)))
        return net


class Learner:
    """Adam on a share of the texts, from the network that all learners got."""

    def __init__(self, params: dict[str, np.ndarray], lesson: Lesson, done: float, seed: int):
        self.net, self.lesson = Network({k: v.copy() for k, v in params.items()}), lesson
        self.first, self.second = ({k: np.zeros_like(params[k]) for k in TRAINED} for _ in range(2))
        self.uses = {k: np.zeros(len(params[k]), np.int64) for k in ("words", "chars")}
        self.rate, self.early, self.step, self.rng = 0.02 * (1 - 0.9 * done), done == 0, 0, np.random.default_rng(seed)

    def learn(self, batch: Batch, labels: np.ndarray, fold: np.ndarray, turns: int) -> None:
        """Learn ``turns`` times from the highest window of every text; at first, from that with the strongest evidence."""
        if not len(batch.at):
            return
        tops = []
        for k in range(FOLDS):
            own = np.flatnonzero(fold[batch.text_of] == k)
            if self.early:
                word, char = self.lesson.others[k]
                strong = np.maximum(word[batch.words] + np.maximum.reduceat(char[batch.chars[0]], batch.chars[1]), 0) ** 2
                sums = np.concatenate(([0], np.cumsum(strong[batch.at])))
                scores = (sums[batch.begin + batch.length] - sums[batch.begin])[own]
            else:
                scores = self.net.window_scores(batch, self.lesson.others[k], own)
            tops.append(own[_highest(scores, batch.text_of[own])])
        for _ in range(turns):
            picks = [(k, some) for k, top in enumerate(tops) if len(top)
                     for some in np.array_split(self.rng.permutation(top), -(-len(top) // STEP_TEXTS))]
            for at in self.rng.permutation(len(picks)):
                self._step(batch, labels, *picks[at])

    def _step(self, batch: Batch, labels: np.ndarray, k: int, pick: np.ndarray) -> None:
        p, lesson = self.net.params, self.lesson
        at, real = batch.windows(pick)
        used, at = np.unique(at, return_inverse=True)
        words, chars, memory = batch.words[used], _of_words(batch.chars, used), []
        inputs = self.net.inputs(words, chars, lesson.others[k])
        found, kept = self.net.forward(inputs @ p["gates"] + p["shift"][:, None], at, real, memory)
        truth, base = labels[batch.text_of[pick]], lesson.ones / lesson.texts
        weight = np.where(truth == 1, ONES / base, (1 - ONES) / (1 - base)).astype(np.float32)
        error = (_sigmoid(found) - truth) * weight / len(pick)
        self.step += 1
        rate = self.rate * min(1, self.step / 20)
        for name, g in self.net.gradient(words, chars, inputs, error, at, real, kept, memory).items():
            rows = slice(None)
            if isinstance(g, tuple):
                slots, where = np.unique(g[0], return_inverse=True)
                live = lesson.live[name == "chars"][slots]
                g, rows = _summed(where, g[1], len(slots))[live], slots[live]
                self.uses[name][rows] += 1
            m = self.first[name][rows] = 0.9 * self.first[name][rows] + 0.1 * g
            v = self.second[name][rows] = 0.99 * self.second[name][rows] + 0.01 * g * g
            p[name][rows] -= rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(v / (1 - 0.99 ** self.step)) + 1e-6)

    def changes(self, params: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of :func:`_flat` that changed, how many steps changed each, and the changes times these steps.

        They are whole numbers of ``UNIT``, so that their sum does not depend on its order.
        """
        weight = np.full(len(_flat(params)), self.step, np.int64)
        weight[:2 * SLOTS] = np.concatenate((self.uses["words"], self.uses["chars"]))
        place = np.flatnonzero(weight)
        change = (_flat(self.net.params)[place] - _flat(params)[place]).astype(np.float64) * weight[place, None]
        return place, weight[place], np.rint(change / UNIT).astype(np.int64)


def _flat(params: dict[str, np.ndarray]) -> np.ndarray:
    """All trained parameters as rows of ``WIDTH``: embeddings first, then the others."""
    rest = np.concatenate([params[k].ravel() for k in TRAINED[2:]])
    return np.concatenate((params["words"], params["chars"], np.pad(rest, (0, -len(rest) % WIDTH)).reshape(-1, WIDTH)))


def _moved(params: dict[str, np.ndarray], place: np.ndarray, weight: np.ndarray, change: np.ndarray) -> dict[str, np.ndarray]:
    """The parameters after the mean change by all learners, each weighed by its steps."""
    flat = _flat(params)
    flat[place] += (change * UNIT / weight[:, None]).astype(np.float32)
    out, at, rest = dict(params, words=flat[:SLOTS], chars=flat[SLOTS:2 * SLOTS]), 0, flat[2 * SLOTS:].ravel()
    for name in TRAINED[2:]:
        out[name] = rest[at:at + params[name].size].reshape(params[name].shape)
        at += params[name].size
    return out


def _turns(texts: float) -> int:
    """How often a learner with so many texts goes through them in each pass, to come to enough steps."""
    return max(1, round(LEAST_STEPS * STEP_TEXTS / max(1, texts)))


def train(texts: Sequence[bytes | None], labels: Sequence[int], epochs: int = PASSES, seed: int = 7) -> Network:
    """Fit the network on a few texts labelled 0 or 1, here and now; :func:`fit` does so for tables of any size."""
    labels, fold = np.asarray(labels, np.float32), np.empty(len(texts), np.int64)
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        fold[own] = np.arange(len(own)) % FOLDS
    batch, counts = Batch(texts), np.zeros((2, FOLDS, 2, SLOTS + 1), np.int64)
    _count(counts, batch, labels, fold)
    lesson = Lesson(counts)
    net = lesson.start(seed)
    if not lesson.enough:
        return net
    for n in range(epochs):
        learner = Learner(net.params, lesson, n / epochs, seed + n)
        learner.learn(batch, labels, fold, _turns(len(texts)))
        net = learner.net
    return lesson.finish(net)


def fit(df: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, seed: int = 7) -> Network:
    """Fit the network on all texts labelled 0 or 1; rows without such a label do not count.

    The texts are dealt out among learners. In each pass, every learner goes
    through all of its texts from the same network, and the next network is the
    mean of theirs. Only counts and parameters, whose number is fixed, come to
    the driver.
    """
    spark = df.sparkSession
    ship_package(spark)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    texts = df.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    n_known = known.count()
    known = F.broadcast(known) if n_known <= MOST_BROADCAST else known  # spares unlabelled texts the shuffle
    full = max(1, -(-n_known // LEARNER_TEXTS))
    learners = min(full, math.ceil(4 * math.sqrt(full)))  # more texts also mean more for each
    mark = F.xxhash64("_id", "text")
    dealt = (texts.join(known, "_id").select(mark.alias("mark"), F.pmod(F.xxhash64("_id"), F.lit(FOLDS)).cast("int").alias("fold"), "label", "text")
             .repartition(learners, "mark").sortWithinPartitions("mark", "label").checkpoint()
             .coalesce(learners))  # the session may deal finer, and learners with few texts take too few steps

    def parts(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[tuple[Batch, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in slices(batch, most_bytes):
                yield (Batch(part.column("text").to_pylist()), part.column("label").to_numpy().astype(np.float32),
                       part.column("fold").to_numpy().astype(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FOLDS, 2, SLOTS + 1), np.int64)
        for batch, y, fold in parts(batches, 1 << 20):  # all character sequences of a part are in memory at once
            _count(counts, batch, y, fold)
        zeros, ones = counts[:, :, 0].ravel(), counts[:, :, 1].ravel()
        place = np.flatnonzero(zeros + ones)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place, zeros[place], ones[place])], names=["place", "zeros", "ones"])

    found = dealt.mapInArrow(count, "place long, zeros long, ones long").groupBy("place").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    counts = np.zeros((2, 2 * FOLDS * (SLOTS + 1)), np.int64)
    for label, name in enumerate(("zeros", "ones")):
        counts[label, found["place"].to_numpy()] = found[name].to_numpy()
    lesson = Lesson(counts.reshape(2, 2, FOLDS, SLOTS + 1).transpose(1, 2, 0, 3))
    net = lesson.start(seed)
    if not lesson.enough:
        return net
    taught, turns = spark.sparkContext.broadcast(lesson), _turns(lesson.texts / learners)
    values = [f"d{i}" for i in range(WIDTH)]
    for n in range(PASSES):
        begun = spark.sparkContext.broadcast(net.params)

        def learn(batches: Iterator[pa.RecordBatch], begun=begun, n=n) -> Iterator[pa.RecordBatch]:
            learner = Learner(begun.value, taught.value, n / PASSES, seed + n)
            for batch, y, fold in parts(batches):
                learner.learn(batch, y, fold, turns)
            place, weight, change = learner.changes(begun.value)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place, weight, *change.T)], names=["place", "weight", *values])

        moved = dealt.mapInArrow(learn, ", ".join(f"{c} long" for c in ("place", "weight", *values))).groupBy("place").agg(
            *[F.sum(c).alias(c) for c in ("weight", *values)]).toArrow()
        net = Network(_moved(net.params, moved["place"].to_numpy(), moved["weight"].to_numpy(),
                             np.stack([moved[c].to_numpy() for c in values], axis=1)))
    return lesson.finish(net)


def score_texts(df: DataFrame, network: Network, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
                score_col: str = "score") -> DataFrame:
    """Score every text by all of its overlapping windows.

    Returns the columns ``keep`` and ``score_col`` (0 to 1, higher: label 1 is
    likelier) for each row. Null texts and texts without words score 0. Equal
    texts score equally up to rounding.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(network.params)
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("binary").alias("_scored_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(shared.value)
        for batch in batches:
            for part in slices(batch, 4 << 20):
                scores = net.score(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores, pa.float64())], names=[*keep, score_col])

    return rows.mapInArrow(run, kept.schema.add(score_col, "double"))

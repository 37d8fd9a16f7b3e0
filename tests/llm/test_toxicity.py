"""Held-out accuracy of the toxicity scores, and texts that have nothing to score."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from riskweave.llm import jobs, toxicity
from riskweave.sources.tables import read_table
from tests.conftest import tables_dir


def test_accuracy_on_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    labels = read_table(spark, folder, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    ones = np.array([r["score"] for r in rows if r["toxic"] == 1])
    zeros = np.array([r["score"] for r in rows if r["toxic"] == 0])
    area = (ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2
    right = np.mean([r["predicted"] == r["toxic"] for r in rows])
    print(f"area under the curve {area:.3f}, right {right:.3f} of {len(rows)}")
    assert area > 0.9 and right > 0.9


def test_gradient_agrees_with_differences():
    """One step along the gradient of the window score must match finite differences."""
    rng = np.random.default_rng(5)
    texts = [b"some made up words in a row", b"other words", b"words"] * 8
    net = toxicity.train(texts, [1, 0, 0] * 8, epochs=1)
    net.params = {k: v.astype(np.float64) for k, v in net.params.items()}
    batch = toxicity.Batch(texts[:3])
    at, real = batch.windows(np.arange(3))
    inputs = net.inputs(batch.words, batch.chars)

    def loss():
        return float(net.forward(inputs @ net.params["gates"] + net.params["shift"][:, None], at, real)[0].sum())

    memory = []
    _, kept = net.forward(inputs @ net.params["gates"] + net.params["shift"][:, None], at, real, memory)
    grad = net.gradient(batch.words, batch.chars, inputs, np.ones(3), at, real, kept, memory)
    for name in ("gates", "shift", "mix", "look", "out"):
        place = tuple(rng.integers(0, n) for n in net.params[name].shape)
        before = net.params[name][place]
        net.params[name][place] = before + 1e-2
        up = loss()
        net.params[name][place] = before - 1e-2
        down = loss()
        net.params[name][place] = before
        assert grad[name][place] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=1e-3)


def test_odd_texts(documents):
    bad, good = ["you are vile scum number %d" % i for i in range(60)], ["we walk to the lake on day %d" % i for i in range(60)]
    net = toxicity.train([t.encode() for t in bad + good], [1] * 60 + [0] * 60)
    texts = [None, "", "!!", bad[0], good[0], good[0] + " and walk" * 30_000, " ".join([good[0]] * 3000 + [bad[0]] * 12), (3, bad[0]), (None, bad[0])]
    rows = toxicity.score_texts(documents(texts), net).collect()
    scores = [r["score"] for r in rows]
    assert scores[:3] == [0, 0, 0] and all(0 <= s <= 1 for s in scores)
    assert min(scores[3], scores[6], *scores[7:]) > 0.5 > max(scores[4], scores[5])
    assert toxicity.score_texts(documents([]), net).count() == 0


def test_without_labels_every_score_is_zero(spark, documents):
    none = spark.createDataFrame([(0, None)], "doc_id long, toxic int")
    net = toxicity.fit(documents(["a"]), none, "doc_id", "text", "toxic")
    assert [r["score"] for r in toxicity.score_texts(documents(["a", "b c"]), net).collect()] == pytest.approx([0, 0])


def test_learns_from_every_labelled_text(spark, tmp_path):
    """Each made-up word stands in three texts only; losing one of them would lose the word."""
    ids = [i for i in range(9000) if zlib.crc32(str(i).encode()) % 4 != 2][:6000]
    rows = [(i, f"word{n // 3}x here", int(n % 6 < 3)) for n, i in enumerate(ids)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").createOrReplaceTempView("made_up")
    spark.sql("SELECT doc_id, text FROM made_up").write.parquet(f"{tmp_path}/documents.parquet")
    spark.sql("SELECT doc_id, toxic FROM made_up").write.parquet(f"{tmp_path}/labels.parquet")
    net = jobs.toxicity_network(spark, str(tmp_path))
    batch = toxicity.Batch([f"word{n}x".encode() for n in range(2000)])
    evidence = net.params["evidence"][0][batch.words]
    alone = np.bincount(batch.words, minlength=toxicity.SLOTS)[batch.words] == 1
    toxic = np.arange(2000) % 2 == 0
    assert (evidence[toxic & alone] > 0).all() and (evidence[~toxic & alone] < 0).all()


def test_learners_together_agree_with_counts_of_one(spark, monkeypatch, documents):
    """Dealt out among many learners, the same texts give the same evidence and still tell the labels apart."""
    texts = ["you are vile scum number %d" % i for i in range(300)] + ["we walk to the lake on day %d" % i for i in range(300)] + [None, ""]
    df = documents(texts)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(len(texts))], "doc_id long, toxic int")
    one = toxicity.fit(df, labels, "doc_id", "text", "toxic")
    monkeypatch.setattr(toxicity, "LEARNER_TEXTS", 100)
    many = toxicity.fit(df, labels, "doc_id", "text", "toxic")
    assert (one.params["evidence"] == many.params["evidence"]).all()
    for net in (one, many):
        scores = net.score([t and t.encode() for t in texts])
        assert scores[:300].min() > 0.5 > scores[300:600].max() and (scores[600:] == 0).all()

"""Round trips, and n-best segmentations against listing all of them."""

from __future__ import annotations

import pytest

from riskweave.llm import jobs, pieces
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def model(spark):
    return pieces.read_model(spark)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents_round_trip(spark, name):
    rows = jobs.encoded_documents(spark, tables_dir(name)).select("n_pieces", "ids", "lossless").collect()
    assert rows and all(r["lossless"] and r["n_pieces"] == len(r["ids"]) for r in rows)


def test_n_best_segmentations_are_the_best_of_all(model):
    lattice = pieces.PieceModel(model)

    def all_ways(word):
        if not word:
            return [(0.0, [])]
        out = []
        for end in range(1, len(word) + 1):
            piece = lattice.table.get(word[:end])
            if piece:
                out += [(piece[1] + s, [piece[0], *ids]) for s, ids in all_ways(word[end:])]
        return out

    for word in (" the", " hello", " walking", " a", " station"):
        want = sorted((s for s, _ in all_ways(word)), reverse=True)[:5]
        got = lattice.n_best(word, 5)
        assert [s for s, _ in got] == pytest.approx(want)
        assert len({tuple(ids) for _, ids in got}) == len(got)
        assert lattice.encode([word[1:]])[0].tolist() == got[0][1] or want[0] == pytest.approx(want[1])


def test_alternatives_of_a_text_come_from_the_whole_lattice(model):
    lattice = pieces.PieceModel(model)
    text = "walking to the station"
    whole = lattice.n_best(" " + text, 4)
    _, _, scores, others = lattice.encode([text], 4)
    assert scores[0] == pytest.approx(whole[0][0])
    assert [scores[0] - o["loss"] for o in others[0]] == pytest.approx([s for s, _ in whole[1:]])


def test_odd_texts(documents, model):
    texts = [None, "", " ", "  two  gaps ", "line\nline\n\n", "é ü 𝒳 ​漢字", "\t\x01", "▁ literal mark", "x" * 70_000, "word " * 40_000,
             (1, "again"), (None, "no id")]
    df = documents(texts)
    rows = pieces.encode_texts(df, model)
    assert all(r["lossless"] for r in rows.select("lossless").collect())
    back = pieces.decode_ids(rows.select("doc_id", "ids"), model)
    assert sorted((str(r["doc_id"]), r["text"]) for r in back.collect()) == sorted(
        (str(r["doc_id"]), r["text"] or "") for r in df.collect())
    assert pieces.encode_texts(documents([]), model).count() == 0

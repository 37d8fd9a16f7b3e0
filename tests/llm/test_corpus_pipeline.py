"""Stages of the corpus pipeline on rows whose ids are missing or shared. All texts are made up for the tests."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PASSAGE = "which of these seven rivers runs north through the old town"


def kept(df):
    return sorted((str(r["doc_id"]), r["text"]) for r in df.collect())


def test_near_copies_without_or_with_shared_ids(spark, documents):
    df = documents([(None, "a b c d"), (None, "a b c d"), (1, "e f g h"), (2, "e f g h"), (2, "only here"), (None, "e f g h"), (3, "x y z"), (3, "x y z")])
    out = corpus_pipeline.drop_near_copies(spark, df, "")
    assert out.columns == df.columns
    assert kept(out) == [("1", "e f g h"), ("2", "only here"), ("3", "x y z"), ("None", "a b c d")]


def test_benchmark_texts_without_or_with_shared_ids(spark, documents, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    df = documents([(None, f"so {PASSAGE}"), (None, "clean"), (1, f"then {PASSAGE}"), (1, "clean too"), (2, None)])
    out = corpus_pipeline.drop_benchmark_texts(spark, df, str(tmp_path))
    assert out.columns == df.columns
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in out.collect()) == [("1", "clean too"), ("2", "None"), ("None", "clean")]


def test_every_stage_on_odd_rows(spark, tmp_path):
    """Clashing columns, repeated rows, nulls and toxic texts go through all stages, each on the last one's rows."""
    bad, good = [f"you are vile scum number {i}" for i in range(80)], [f"we walk to lake {i} on day {i * 7}" for i in range(80)]
    taught = [(1000 + i, t, int(i < 80)) for i, t in enumerate(bad + good)]
    docs = [(1, "you are vile scum number 500"), (2, None), (3, ""), (4, f"so {PASSAGE}"), (5, "mail to a@b.cd from the lake"), (6, "mail to a@b.cd from the lake"),
            (None, "on day 3 we read by the river")]
    df = spark.createDataFrame([*docs, *[t[:2] for t in taught]], "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' AS lang", "'web' AS source", "length(text) AS n_chars", "0.5 AS score", "'x' AS _row", "'y' AS _Score")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, toxic) for i, _, toxic in taught], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    df, own = df.where("doc_id IS NULL OR doc_id < 1000"), [i for i, _ in docs]
    left = {"toxicity": own[1:], "near_duplicates": [2, 4, 5, None], "benchmark_overlap": [2, 5, None], "personal_data": [2, 5, None]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stage(spark, df, str(tmp_path)).checkpoint()
        assert df.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "_row", "_Score"]
        assert sorted(map(str, (r["doc_id"] for r in df.collect()))) == sorted(map(str, left[name])), name
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in df.collect()}[5] == ("mail to [EMAIL] from the lake", 29)
    assert corpus_pipeline.STAGES[-1][1](spark, df, str(tmp_path)).count() == 3


def test_no_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string",
                         "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

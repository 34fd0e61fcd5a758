"""The corpus pipeline on a few made-up documents that each stage must treat differently."""

import os

import corpus_pipeline
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    passage, item = prose(900, 40), prose(901, 20)
    texts = [prose(i, 60) for i in range(12)]
    texts += [texts[0], prose(20, 60) + " " + passage, passage + " " + prose(21, 60), prose(22, 40) + " " + item, None, "12 34", ""]
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs, ids = spark.createDataFrame(rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.materialise(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append({r["doc_id"] for r in docs.collect()})
    assert ids == [set(range(16)), set(range(16)) - {12}, set(range(16)) - {12}, set(range(16)) - {12, 15}]
    left = {r["doc_id"]: r for r in docs.collect()}
    assert all(left[i]["text"] == texts[i] for i in range(12))
    assert not any(passage[20:-20] in left[i]["text"] for i in (13, 14))
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == docs.columns
    assert {r["doc_id"] for r in mixed.collect()} <= set(left)


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0


def test_documents_without_any_language_label_stay(spark, tmp_path):
    texts = [prose(1, 60), prose(2, 60), "é", None, "12 34", ""]
    docs = spark.createDataFrame([(i, t, None, "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {0, 1, 2}

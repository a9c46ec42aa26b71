"""Every pipeline stage acts on what it gets and hands on the columns of documents."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages_take_effect(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01).checkpoint()
        assert kept.columns == docs.columns
        assert kept.select("doc_id").distinct().count() < docs.select("doc_id").distinct().count(), name
        docs = kept
    stored = pipeline.STAGES[-1][1](spark, docs, sf01)
    assert stored.count() == docs.count() and stored.where("n_tokens > 0").count() == docs.count()


def test_stages_bear_odd_rows(spark, odd_dir, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in pipeline.STAGES:
            assert stage(spark, docs, odd_dir).count() <= 3 * docs.count(), name


def test_one_document_of_each_group_stays(spark):
    # Made up for the test: repeated rows, and copies of which some have no id.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2])]
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(1, texts[0]), (None, texts[1]), (3, texts[2])]


def test_documents_keep_their_own_columns(spark, odd_dir, odd_docs):
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, odd_dir)
        assert kept.columns == odd_docs.columns
        for r in kept.collect():
            assert {r[c] for c in ("id", "row", "size", "score", "found", "gram", "target", "copies")} == {"clash"}


def test_benchmark_copies_go_by_their_text(spark, sf01):
    (item,) = [r.text for r in spark.read.parquet(f"{sf01}/benchmark.parquet").orderBy("item_id").limit(1).collect()]
    rows = [(None, item), (1, item), (1, "clean words"), (None, None), (2, "")]
    kept = pipeline.drop_benchmark_items(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf01).collect()
    assert {tuple(r) for r in kept} == {(1, "clean words"), (None, None), (2, "")}

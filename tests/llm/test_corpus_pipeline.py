"""Every stage on odd rows, and the whole chain from a documents table to sequences."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, quality_score string, kept_text string, depth int, node long"


@pytest.fixture(scope="module")
def folder(spark, texts, make_text, tmp_path_factory):
    """A folder with documents, labels and a benchmark, all made up for this test."""
    rows = [(i, t, "en", "s", len(t or ""), "q", "k", n, n) for n, (i, t) in enumerate(texts)]
    rows += [rows[0], (60, f"Read this: {make_text(40, 25)}. Done.", None, None, None, None, None, None, None)]
    rows += [(100 + i, make_text(100 + i, 60), "en", f"s{i % 3}", 400, "q", "k", i, i) for i in range(40)]
    rows += [(200 + i, "!!?? " * 80, "en", "s", 400, "q", "k", i, i) for i in range(20)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(100, 216)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    items = [(1, make_text(40, 25)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_clean_documents(spark, folder, name):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    before, after = documents.collect(), kept.collect()
    unchanged = {(r.doc_id, r.quality_score, r.depth, r.node) for r in before}
    assert {(r.doc_id, r.quality_score, r.depth, r.node) for r in after} <= unchanged
    gone = Counter(r.doc_id for r in before) - Counter(r.doc_id for r in after)
    junk = set(range(200, 220))
    expected = {
        "quality": junk, "near_duplicates": {5, 7, 13} | junk - {200}, "repeated_passages": {5} | junk - {200}, "decontamination": {60},
    }[name]
    assert expected <= set(gone) and not set(gone) & set(range(100, 140))
    if name != "quality":
        assert set(gone) == expected
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert set(range(100, 140)) <= {r.doc_id for r in pieces}
    assert not {5, 60, 210} & {r.doc_id for r in pieces}

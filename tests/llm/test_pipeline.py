"""The stages keep clean documents and drop what they are for."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.helpers import documents


def test_stages_keep_columns_and_drop_planted_documents(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = [r.text for r in spark.read.parquet(f"{source}/benchmark.parquet").collect()]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, source)
        assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) > 0.8 * docs.count()
    assert not any(passage in text for passage in benchmark for text in texts)
    coded = corpus_pipeline.encode(spark, kept, source)
    assert coded.count() == len(texts) and coded.where("n_tokens = 0").count() == 0


def test_missing_languages_are_filled(spark):
    docs = documents(spark, [(1, "the thing with the other thing", "en"), (2, "der Weg und das Haus", "de"),
                             (3, "the other thing", None), (4, "das Haus und der Weg", None), (5, "12 ?", None)])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_without_labelled_text_only_unreadable_documents_go(spark):
    docs = documents(spark, [(1, "some text", None), (2, None, "en"), (3, "12 ?", None)])
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, None)]
    assert corpus_pipeline.identify_language(spark, docs.limit(0), "").count() == 0

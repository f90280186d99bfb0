"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("lang", ["aa", None])
def test_corpus_of_fewer_than_two_languages_keeps_its_texts(spark, docs, rows, lang):
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(lang).cast("string")), "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, text, *_ in rows if any(c.isalpha() for c in text or "")]


def test_one_row_of_each_near_duplicate_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(40)) for w in ("a", "b", "c"))
    table = [(1, one), (1, one), (None, two), (None, two), (3, one + " more"), (3, three), (5, two), (None, None)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(table, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (5, two), (3, three), (None, None)], key=str)


def test_documents_keep_columns_named_like_results(spark, docs, tmp_path):
    spark.createDataFrame([("a", "no such passage")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    named = docs.select("doc_id", "text", "source", *(F.lit("own").alias(c) for c in ("size", "source_size", "target", "copies", "n_words", "n_hit", "items", "contaminated")))
    for stage in (corpus_pipeline.drop_benchmark_text, corpus_pipeline.mix_to_weights):
        kept = stage(spark, named, str(tmp_path))
        assert kept.columns == named.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {("own",) * 8}

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from tickwise.llm.language import predict_language, train_language_model
from tickwise.llm.quality import predict_quality, train_quality_model
from tickwise.llm.samples import held_out, labelled_sample
from tickwise.llm.toxicity import predict_severity, train_severity_model


def test_languages_of_unseen_documents(docs, no_docs):
    model = train_language_model(docs)
    found = docs.where(held_out(F.col("doc_id"))).select("text", "lang", predict_language(F.col("text"), model).alias("f")).collect()
    known = [r for r in found if r.lang and len(r.text) > 100]
    assert len(known) > 20 and all(r.f.lang_pred == r.lang for r in known)
    for r in docs.select("text", predict_language(F.col("text"), model).alias("f")).collect():
        assert (r.f.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.f.score <= 1
    none = train_language_model(no_docs)
    assert {r[0].lang_pred for r in docs.select(predict_language(F.col("text"), none)).collect()} == {"und"}


def _labelled(spark, mark):
    """Made-up texts; every third is marked by ``mark``."""
    rng = random.Random(6)
    texts = [(i, mark(rng, sentence(rng, "aa", 50)) if i % 3 == 0 else sentence(rng, "aa", 50), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string, label int")
    return table.drop("label"), table.select("doc_id", F.col("label").alias("toxic"), (1 - F.col("label")).alias("quality"))


def test_severity_rises_with_toxic_words(spark, docs):
    # The insults are invented; the test only needs words that clean texts lack.
    texts, labels = _labelled(spark, lambda rng, t: t + " grumblor" * rng.randint(1, 6) + " snarf" * rng.randint(0, 4))
    model = train_severity_model(texts, labels)
    assert np.all(np.diff(model.thresholds) >= 0)
    scored = texts.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("toxic", predict_severity(F.col("text"), model).alias("f")).collect()
    assert np.mean([(r.f.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    mild, severe = spark.createDataFrame([("this that grumblor",), ("this that" + " grumblor snarf" * 6,)], "text string").select(predict_severity(F.col("text"), model)).collect()
    assert mild[0].severity < severe[0].severity
    assert all(r[0].grade == 0 for r in docs.select(predict_severity(F.col("text"), model)).collect())
    untrained = train_severity_model(texts, labels.where("toxic = 0"))
    assert texts.select(predict_severity(F.col("text"), untrained).alias("f")).where("f.score >= 0.5").isEmpty()


def test_quality_of_unseen_documents(spark, docs):
    texts, labels = _labelled(spark, lambda rng, t: t.replace(" ", "### " if rng.random() < 0.5 else " | "))
    model = train_quality_model(texts, labels)
    scored = texts.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("quality", predict_quality(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    assert all(0 <= r[0] <= 1 for r in docs.select(predict_quality(F.col("text"), model)).collect())
    assert {r[0] for r in docs.select(predict_quality(F.col("text"), train_quality_model(texts, labels.limit(0)))).collect()} == {0.5}


def test_repeated_ids_dont_swell_the_sample(spark):
    texts = spark.range(3000).select((F.col("id") % 10).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("aa").alias("lang"))
    found = labelled_sample(texts, texts, "lang", 50).collect()
    kept = [i for i in range(10) if zlib.crc32(str(i).encode()) % 3 != 1]
    assert sorted(tuple(r) for r in found) == [(i, min(f"text {k}" for k in range(i, 3000, 10)), "aa") for i in kept]

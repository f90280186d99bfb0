"""Language identification with sparse multinomial logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed character 1- to 3-grams. One
weight vector for each language is trained with the follow-the-regularised-
leader rule under an elastic-net penalty, and a temperature fitted on documents
kept out of training turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.samples import held_out, labelled_sample
from tickwise.llm.text_arrays import blocks, sums_by_text, utf8

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: One row of weights, already multiplied by the inverse document frequency, for each n-gram bucket.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts (0 for other characters) and the n + 1 offsets between texts."""
    counts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return _letters()[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)], counts[offsets]


def _ngrams(codes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of one order, and where each text's begin and end."""
    codes = np.concatenate([codes, np.zeros(max(ORDERS), np.uint32)]).astype(np.uint64)
    hashed = np.zeros(edges[-1], np.uint64)
    for n in range(1, max(ORDERS) + 1):
        hashed = (hashed + codes[n - 1 : n - 1 + edges[-1]] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        if n in ORDERS:
            yield (hashed >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1), edges[:-1], np.maximum(edges[:-1], edges[1:] - n + 1)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for i, j in blocks(offsets):
            texts += j - i
            grams = list(_ngrams(*_characters(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])))
            for k in range(j - i):
                seen = np.zeros(BUCKETS, bool)
                for bucket, first, last in grams:
                    seen[bucket[first[k] : last[k]]] = True
                found += seen
    some = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(some, -1)), pa.array(np.append(found[some], texts))], ["bucket", "texts"]
    )


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = []
        for i, j in blocks(offsets):
            grams = list(_ngrams(*_characters(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])))
            for k in range(j - i):
                bucket, count = np.unique(np.concatenate([b[f[k] : l[k]] for b, f, l in grams]), return_counts=True)
                rows.append((bucket.astype(np.int32).tobytes(), count.astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
            ["lang", "buckets", "counts"],
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def follow_regularised_leader(
    samples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01
) -> np.ndarray:
    """Weights (buckets + 1 by classes; the last row is the bias) of a sparse multinomial regression.

    Each sample holds bucket numbers, values and its class. Each weight is the
    minimiser of all past gradients plus L1 and L2 penalties, so that buckets
    without evidence keep exactly 0.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for s in order.permutation(len(samples)):
            bucket, value, label = samples[s]
            at, x = np.append(bucket, BUCKETS), np.append(value, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 120)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def train_language_model(documents: DataFrame, rows: int = 1500) -> LanguageModel:
    """Learn the languages named in ``lang`` from documents outside the held-out third.

    Document frequencies cover every such document; weights are fitted on at
    most ``rows`` documents for each language, every fifth of which only sets
    the temperature.
    """
    learn = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    frequencies = dict(
        learn.select("text").mapInArrow(_document_frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect()
    )  # as many rows as there are buckets, at most
    sample = labelled_sample(learn, learn, "lang", rows).mapInArrow(_sparse_counts, "lang string, buckets binary, counts binary").collect()
    languages = tuple(sorted({r.lang for r in sample}))
    total, df = frequencies.pop(-1, 0), np.zeros(BUCKETS)
    df[list(frequencies)] = list(frequencies.values())
    idf = np.log((1 + total) / (1 + df)) + 0.1
    samples = []
    for r in sorted(sample, key=lambda r: (r.lang, r.buckets, r.counts)):
        bucket, count = np.frombuffer(r.buckets, np.int32), np.frombuffer(r.counts, np.float32)
        samples.append((bucket, count * idf[bucket] / np.sqrt(max(1.0, count.sum())), languages.index(r.lang)))
    weights = follow_regularised_leader([s for i, s in enumerate(samples) if i % 5], len(languages))
    check = samples[::5]
    scores = np.array([x @ weights[b] + weights[-1] for b, x, _ in check]).reshape(len(check), len(languages))
    temperature = fit_temperature(scores, np.array([y for *_, y in check], int))
    return LanguageModel(languages, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1], temperature)


def has_letter(text: Column) -> Column:
    """True for texts with at least one letter, the ones that ``predict_language`` looks at."""

    def find(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        found = np.zeros(len(texts), bool)
        for i, j in blocks(offsets):
            codes, edges = _characters(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            found[i:j] = sums_by_text((codes != 0).astype(np.int64), edges[:-1], edges[1:]) > 0
        return pa.array(found)

    return F.arrow_udf(find, "boolean")(text)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (its probability) for each whole text.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text when the model knows no language.
    """

    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        for i, j in blocks(offsets) if model.languages else ():
            codes, edges = _characters(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            letters = sums_by_text((codes != 0).astype(np.int64), edges[:-1], edges[1:])
            scores, total = np.zeros((j - i, len(model.languages))), np.zeros(j - i)
            for bucket, first, last in _ngrams(codes, edges):
                scores += sums_by_text(model.weights[bucket], first, last)
                total += last - first
            chances = _softmax((scores / np.sqrt(np.maximum(total, 1))[:, None] + model.bias) / model.temperature)
            best[i:j] = np.where(letters > 0, chances.argmax(1), len(model.languages))
            score[i:j] = np.where(letters > 0, chances.max(1), 0.0)
        names = np.array([*model.languages, UNKNOWN], object)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = predict_language(F.col("text"), train_language_model(documents))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")

"""Toxicity severity with cumulative-link ordinal regression on sparse word counts.

Severity grades 0, 1, 2, ... share one weight for each hashed word; ordered
thresholds separate the grades: P(grade > j) = sigmoid(w.x - threshold_j). An
L1 penalty keeps words without evidence at exactly 0, so long clean texts do
not add up noise. A text's expected severity is the sum of those probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.samples import held_out, labelled_sample
from tickwise.llm.text_arrays import ALPHANUMERIC, LOWER, blocks, prefix_sums, span_hashes, utf8, word_spans

BUCKETS = 1 << 18


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    #: Ascending, one fewer than there are grades.
    thresholds: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    return (span_hashes(prefix_sums(data), starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64), first


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        rows = []
        for i, j in blocks(offsets):
            words, first = _words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            rows += [np.unique(words[first[k] : first[k + 1]], return_counts=True) for k in range(j - i)]
        columns = [pa.array([r[c].astype(np.int32).tobytes() for r in rows], pa.binary()) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "words", "counts"])


def severity_grades(samples: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, grades: int = 4) -> np.ndarray:
    """Grade toxic samples 1 to ``grades - 1`` by how many toxic words they hold; the others are 0.

    Labels only say whether a document is toxic. Words that are at least twenty
    times as common in toxic samples mark the toxic parts; the number of such
    words puts each toxic sample in one of about equally large grades.
    """
    present = np.zeros((2, BUCKETS))
    for (words, _), y in zip(samples, toxic, strict=True):
        present[y, words] += 1
    rate = (present + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
    marks = (rate[1] >= 20 * rate[0]) & (present[1] >= 5)
    marked = np.array([c[marks[w]].sum() for w, c in samples])
    out = np.zeros(len(samples), int)
    if toxic.any():
        cuts = np.quantile(marked[toxic == 1], np.arange(1, grades - 1) / (grades - 1))
        out[toxic == 1] = 1 + np.searchsorted(cuts, marked[toxic == 1], "left")
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_severity(
    samples: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, *, steps: int = 1500, rate: float = 0.3, l1: float = 5e-5, evidence: float = 5.0
) -> SeverityModel:
    """Fit shared word weights and ordered thresholds by proximal gradient steps over all samples.

    Each sample holds distinct word buckets and their counts. Words take part
    if toxic samples hold them more often than clean ones by ``evidence``
    standard errors, and never lower the severity. With fewer than two grades among the samples, every text gets severity 0.
    """
    levels = int(grades.max(initial=0))
    weights = np.zeros(BUCKETS)
    if not levels:
        return SeverityModel(weights.astype(np.float32), np.full(1, 40.0))
    word, count = (np.concatenate([s[k] for s in samples]) for k in (0, 1))
    row = np.repeat(np.arange(len(samples)), [len(w) for w, _ in samples])
    size = np.maximum(np.bincount(grades > 0, minlength=2), 1)
    clean, toxic = (np.bincount(word[(grades > 0)[row] == y], minlength=BUCKETS) for y in (False, True))
    rate_all = (clean + toxic) / len(samples)
    error = np.sqrt(rate_all * (1 - rate_all) * (1 / size[0] + 1 / size[1])) + 1e-9
    kept = ((toxic / size[1] - clean / size[0]) / error >= evidence)[word]
    used, column = np.unique(word[kept], return_inverse=True)
    row, value = row[kept], 1 + np.log(count[kept])
    above = grades[:, None] > np.arange(levels)
    balance = np.where(grades > 0, 0.5 / (grades > 0).mean(), 0.5 / max((grades == 0).mean(), 1 / len(grades)))  # toxic texts are few
    thresholds = 2 + np.arange(levels, dtype=float)
    w, seen, seen_t = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(levels, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, value * w[column], len(samples))
        error = (_sigmoid(score[:, None] - thresholds) - above) * balance[:, None]
        slope = np.bincount(column, value * error.sum(1)[row], len(used)) / len(samples)
        seen += slope**2
        step = rate / np.sqrt(seen)
        w -= step * slope
        w = np.maximum(w - step * l1, 0)
        slope_t = -error.mean(0)
        seen_t += slope_t**2
        thresholds = np.maximum.accumulate(thresholds - rate / np.sqrt(seen_t) * slope_t)
    weights[used] = w
    return SeverityModel(weights.astype(np.float32), thresholds)


def train_severity_model(documents: DataFrame, labels: DataFrame, rows: int = 4000) -> SeverityModel:
    """Fit on at most ``rows`` toxic and ``rows`` other labelled documents outside the held-out third."""
    sample = labelled_sample(documents, labels, "toxic", rows).mapInArrow(_word_counts, "toxic int, words binary, counts binary").collect()
    sample.sort(key=lambda r: (r.toxic, r.words, r.counts))
    samples = [(np.frombuffer(r.words, np.int32), np.frombuffer(r.counts, np.int32)) for r in sample]
    return fit_severity(samples, severity_grades(samples, np.array([r.toxic for r in sample], int)))


def predict_severity(text: Column, model: SeverityModel) -> Column:
    """Struct of ``score`` (chance of any toxicity), ``severity`` (expected grade) and ``grade`` (likeliest).

    Null and empty texts are scored as texts without words.
    """

    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        total = np.zeros(len(texts))
        for i, j in blocks(offsets):
            words, first = _words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            known = np.flatnonzero(model.weights[words])  # few words have a weight
            owner = np.searchsorted(first, known, "right") - 1
            pairs, count = np.unique(owner * BUCKETS + words[known], return_counts=True)
            total[i:j] = np.bincount(pairs // BUCKETS, model.weights[pairs % BUCKETS] * (1 + np.log(count)), j - i)
        above = _sigmoid(total[:, None] - model.thresholds)
        chances = -np.diff(np.concatenate([np.ones((len(total), 1)), above, np.zeros((len(total), 1))], 1))
        return pa.StructArray.from_arrays(
            [pa.array(above[:, 0]), pa.array(above.sum(1)), pa.array(chances.argmax(1).astype(np.int32))], ["score", "severity", "grade"]
        )

    return F.arrow_udf(predict, "score double, severity double, grade int")(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, severity, grade``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_severity_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_severity(F.col("text"), model).alias("f"))
    predicted = (F.col("f.score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "f.score", predicted, "f.severity", "f.grade")

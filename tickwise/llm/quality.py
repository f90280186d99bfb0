"""Quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a few interpretable measures, each cut into bins. Shallow
trees are boosted one feature at a time, in cycles, and added up into one lookup
table for each feature; the pairs that explain most of what is left get
two-dimensional tables. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.samples import held_out, labelled_sample
from tickwise.llm.text_arrays import NOT_BLANK, blocks, byte_set, prefix_sums, span_hashes, utf8, word_spans

BINS = 32
FEATURES = (
    "log_bytes", "capitals", "digits", "line_ends", "sentence_marks", "other_symbols", "non_ascii",
    "bytes_a_word", "distinct_words", "words_with_symbols", "repeated_lines", "letters",
)

_CLASSES = np.zeros(256, np.int64)
for _k, _ranges in enumerate(
    (
        [(0x41, 0x5A)],
        [(0x30, 0x39)],
        [(0x0A, 0x0A)],
        [(0x2C, 0x2C), (0x2E, 0x2E), (0x3F, 0x3F), (0x3A, 0x3B), (0x27, 0x27)],
        [(0x21, 0x26), (0x28, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)],
        [(0x80, 0xFF)],
        [(0x61, 0x7A)],
    ),
    1,
):
    _CLASSES[byte_set(*_ranges)] = _k
_SYMBOL = _CLASSES == 5


@dataclass(frozen=True)
class AdditiveModel:
    #: Upper edges of the bins of each feature.
    edges: np.ndarray
    bias: float
    #: One row of ``BINS`` addends for each feature.
    tables: np.ndarray
    #: Feature pairs with their two-dimensional tables.
    pairs: tuple[tuple[int, int, np.ndarray], ...]


def _distinct_share(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct values over all values of each text; 1 where it has none."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    total = np.diff(first)
    return np.where(total > 0, np.bincount(o[new], minlength=len(total)) / np.maximum(total, 1), 1.0)


def text_measures(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each whole text; null counts as empty."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    for i, j in blocks(offsets):
        part, edges = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        size = np.diff(edges)
        kinds = np.bincount(np.repeat(np.arange(j - i) * 8, size) + _CLASSES[part], minlength=8 * (j - i)).reshape(-1, 8)
        share = kinds / np.maximum(size, 1)[:, None]
        sums = prefix_sums(part)
        starts, ends, first = word_spans(part, edges, NOT_BLANK)
        words = np.maximum(np.diff(first), 1)
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[part[ends - 1]])])[first]
        line_starts, line_ends, line_first = word_spans(part, edges, ~byte_set((0x0A, 0x0A)))
        out[i:j] = np.stack(
            [
                np.log1p(size), *share[:, 1:7].T, size / words, _distinct_share(span_hashes(sums, starts, ends), first),
                np.diff(symbols) / words, 1 - _distinct_share(span_hashes(sums, line_starts, line_ends), line_first), share[:, 7],
            ],
            1,
        )
    return out


def _binned(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, m, "left") for e, m in zip(edges, measures.T, strict=True)], 1)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut of a histogram that lowers the loss most."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    k = int(np.argmax(gain))
    return float(gain[k]), k + 1


def _shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Addends by bin of a tree with a few leaves, grown where the loss falls most."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(g[a:b], h[a:b]), a, b) for a, b in parts if b - a > 1]
        if not cuts or max(cuts)[0] <= 1e-9:
            break
        _, k, a, b = max(cuts)
        parts.remove((a, b))
        parts += [(a, a + k), (a + k, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = -g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def _shallow_grid(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and addends of the best tree that cuts one feature, then the other on each side."""
    best = (0.0, np.zeros_like(g))
    for flip in (False, True):
        a, b = (g.T, h.T) if flip else (g, h)
        _, k = _best_cut(a.sum(1), b.sum(1))
        out = np.concatenate([np.tile(_shallow_tree(a[s].sum(0), b[s].sum(0), 2), (n, 1)) for s, n in ((slice(0, k), k), (slice(k, None), len(a) - k))])
        gain = float(-(out * a).sum() - 0.5 * (out**2 * b).sum())
        if gain > best[0]:
            best = (gain, out.T if flip else out)
    return best


def fit_additive_model(measures: np.ndarray, labels: np.ndarray, *, rounds: int = 150, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Boost per-feature lookup tables in cycles, then tables for the most useful feature pairs.

    Without samples the model gives every text the score 0.5.
    """
    count = len(FEATURES)
    if not len(labels):
        return AdditiveModel(np.zeros((count, BINS - 1)), 0.0, np.zeros((count, BINS)), ())
    edges = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
    bins = _binned(measures, edges)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    score, tables = np.full(len(labels), bias), np.zeros((count, BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return p - labels, p * (1 - p)

    for _ in range(rounds):
        for f in range(count):
            g, h = slopes()
            add = rate * _shallow_tree(np.bincount(bins[:, f], g, BINS), np.bincount(bins[:, f], h, BINS))
            tables[f] += add
            score += add[bins[:, f]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        cell = bins[:, a] * BINS + bins[:, b]
        return _shallow_grid(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (g, h)))

    ranked = sorted(((a, b) for a in range(count) for b in range(a)), key=lambda p: -grid(*p)[0])[:pairs]
    joint = {p: np.zeros((BINS, BINS)) for p in ranked}
    for _ in range(rounds // 3):
        for a, b in ranked:
            add = rate * grid(a, b)[1]
            joint[a, b] += add
            score += add[bins[:, a], bins[:, b]]
    return AdditiveModel(edges, bias, tables, tuple((a, b, t) for (a, b), t in joint.items()))


def additive_score(measures: np.ndarray, model: AdditiveModel) -> np.ndarray:
    """Probability of label 1: table entries of the bins, added up."""
    bins = _binned(measures, model.edges)
    total = model.bias + model.tables[np.arange(len(FEATURES)), bins].sum(1)
    for a, b, table in model.pairs:
        total += table[bins[:, a], bins[:, b]]
    return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measures = text_measures(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(list(measures), pa.list_(pa.float64()))], ["doc_id", "quality", "measures"])


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = 5000) -> AdditiveModel:
    """Fit on at most ``rows`` documents of either label outside the held-out third."""
    sample = labelled_sample(documents, labels, "quality", rows).mapInArrow(_measured, "doc_id long, quality int, measures array<double>").collect()
    sample.sort(key=lambda r: (r.doc_id, r.quality, r.measures))
    return fit_additive_model(np.array([r.measures for r in sample]).reshape(-1, len(FEATURES)), np.array([r.quality for r in sample], float))


def predict_quality(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text has good quality; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(additive_score(text_measures(texts), model)), "double")(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

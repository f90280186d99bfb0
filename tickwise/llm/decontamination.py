"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every 13 consecutive words of a benchmark item are a pattern; a shorter item is
one pattern. The search looks at the last two words of a candidate position: a
shift table says how far the position can jump because no pattern holds those
words later, and where it says 0, the bucket of patterns that end in them is
compared with the text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.columns import free_name
from tickwise.llm.text_arrays import ALPHANUMERIC, LOWER, blocks, mix, prefix_sums, span_hashes, utf8, word_spans

WINDOW = 13
#: Benchmark text whose tables one pass over the documents may hold; more text takes more passes.
PASS_BYTES = 16 << 20
_SHIFT_BITS = 20
#: Positions that one search lane covers; all lanes of a block advance together.
_LANE = 256


@dataclass(frozen=True)
class Patterns:
    """Patterns of one length in words, sorted by the hash of their last words."""

    words: np.ndarray
    endings: np.ndarray
    shifts: np.ndarray
    #: Items of pattern p: ``items[first[p]:first[p + 1]]``.
    first: np.ndarray
    items: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(prefix_sums(data), starts, ends), first


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; of the first word alone."""
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]]) if len(words) else words
    return mix(words + before * np.uint64(3))


def build_patterns(items: list[str], texts: list[str | None], window: int = WINDOW) -> list[Patterns]:
    """Tables for the windows of all items, one for each pattern length."""
    by_length: dict[int, dict[bytes, set[int]]] = {}
    words, first = _words(pa.array(texts, pa.string()))
    for item in range(len(items)):
        own = words[first[item] : first[item + 1]]
        length = min(window, len(own))
        for i in range(len(own) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(own[i : i + length].tobytes(), set()).add(item)
    out = []
    for length, found in sorted(by_length.items()):
        rows = np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)
        pairs = np.stack([mix(rows[:, j] + rows[:, j - 1] * np.uint64(3)) for j in range(1, length)], 1) if length > 1 else mix(rows)
        shifts = np.full(1 << _SHIFT_BITS, max(length - 1, 1), np.uint8)
        for j in range(pairs.shape[1]):
            np.minimum.at(shifts, (pairs[:, j] >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64), pairs.shape[1] - 1 - j)
        order = np.argsort(pairs[:, -1], kind="stable")
        owners = list(found.values())
        counts = np.array([len(owners[p]) for p in order])
        listed = np.array([i for p in order for i in sorted(owners[p])])
        out.append(Patterns(rows[order], pairs[order, -1], shifts, np.concatenate([[0], np.cumsum(counts)]), listed))
    return out


def search(words: np.ndarray, first: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Last word and pattern of every occurrence that lies within one text."""
    length, n = patterns.words.shape[1], len(words)
    pairs = _pairs(words) if length > 1 else mix(words)
    at = np.arange(length - 1, n, _LANE)
    stop = np.minimum(at + _LANE, n)
    ends = []
    while len(at):
        shift = patterns.shifts[(pairs[at] >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)]
        ends.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    end = np.sort(np.concatenate(ends)) if ends else np.zeros(0, np.int64)
    low, high = (np.searchsorted(patterns.endings, pairs[end], side) for side in ("left", "right"))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    places = np.cumsum(high - low)
    for a, b in blocks(np.concatenate([[0], places]), 1 << 18):  # compares a bounded number of pairs at once
        size = high[a:b] - low[a:b]
        e = np.repeat(end[a:b], size)
        p = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low[a:b], size)
        same = e - length + 1 >= first[np.searchsorted(first, e, "right") - 1]
        for j in range(length - 1, -1, -1):
            e, p = e[same], p[same]
            same = words[e - length + 1 + j] == patterns.words[p, j]
        found.append((e[same], p[same]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


_FOUND = "n_words long, hits array<int>, items array<string>"


def benchmark_hits(text: Column, items: list[str], tables: list[Patterns]) -> Column:
    """Struct of ``n_words``, ``hits`` (numbers of the words inside any occurrence) and ``items`` (sorted ids)."""
    names = np.array(items, object)

    def find(texts: pa.Array) -> pa.Array:
        _, offsets = utf8(texts)
        counts, hit_rows, item_rows = [], [], []
        for i, j in blocks(offsets):
            words, first = _words(texts.slice(i, j - i))
            covered, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros(0, np.int64)]
            for table in tables:
                end, pattern = search(words, first, table)
                np.add.at(covered, end + 1 - table.words.shape[1], 1)
                np.add.at(covered, end + 1, -1)
                size = table.first[pattern + 1] - table.first[pattern]
                listed = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(table.first[pattern], size)
                owner = np.repeat(np.searchsorted(first, end, "right") - 1, size)
                pairs.append(np.unique(owner * len(names) + table.items[listed]))
            hit = np.flatnonzero(np.cumsum(covered)[:-1])
            pairs = np.unique(np.concatenate(pairs))
            hit_edges, item_edges = np.searchsorted(hit, first), np.searchsorted(pairs, np.arange(j - i + 1) * len(names))
            counts.append(np.diff(first))
            for k in range(j - i):
                hit_rows.append((hit[hit_edges[k] : hit_edges[k + 1]] - first[k]).astype(np.int32))
                item_rows.append(sorted({str(x) for x in names[pairs[item_edges[k] : item_edges[k + 1]] % max(1, len(names))]}))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.array(hit_rows, pa.list_(pa.int32())), pa.array(item_rows, pa.list_(pa.string()))],
            ["n_words", "hits", "items"],
        )

    return F.arrow_udf(find, _FOUND)(text)


def _passes(benchmark: DataFrame, limit: int) -> Iterable[tuple[list[str], list[Patterns]]]:
    """Items and tables of one pass after the other, each over about ``limit`` bytes of benchmark text."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // limit) or 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).orderBy("item_id", "text").collect()
        yield [r.item_id for r in rows], build_patterns([r.item_id for r in rows], [r.text for r in rows])


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, limit: int = PASS_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to ``documents``, replacing columns of these names.

    A document is contaminated if at least a twentieth of its words lie in
    benchmark passages. Null and empty texts have no words. Benchmark rows
    without an id or a text are ignored; rows that share an id are one item.
    A benchmark of more than ``limit`` bytes is searched in several passes, each
    of which stores its hits before the next begins.
    """
    found = None
    for items, tables in _passes(benchmark, limit):
        hits = benchmark_hits(F.col("text"), items, tables)
        if found is None:
            found = free_name(documents, "_found")
            documents = documents.withColumn(found, hits)
            continue
        # With the hits so far stored, no task needs the tables of two passes.
        more = free_name(documents, "_more")
        documents = documents.checkpoint().withColumn(more, hits)
        both = [F.array_union(f"{found}.{c}", f"{more}.{c}").alias(c) for c in ("hits", "items")]
        documents = documents.withColumn(found, F.struct(f"{found}.n_words", *both)).drop(more)
    n_hit = F.size(f"{found}.hits").cast("long")
    results = {"n_words": F.col(f"{found}.n_words"), "n_hit": n_hit, "items": F.sort_array(f"{found}.items")}
    return documents.withColumns(results).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).drop(found)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    digest = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")

"""Near duplicates by SimHash: fingerprints that differ in at most three of 64 bits.

Equal fingerprints count once. A pair within three bits differs in at most one
bit of the upper or of the lower half, so each half is covered on its own. The
anchors are the words of a Hamming code over 31 of its bits: every value lies
within one bit of an anchor, and a value one bit further within two bits of the
same anchor. A fingerprint therefore goes to all anchors within two bits (16 in
each half), and each anchor compares those that it is nearest to with all.

Fingerprints of crowded anchors are compared under a finer code over 63 of all
bits instead. An anchor there can only ever see the values within three bits, so
no task grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components, merge_labels, with_values
from tickwise.llm.text_arrays import BLOCK_BYTES, blocks

SHINGLE, SEED = 3, 42
#: Most bits in which linked fingerprints differ.
DISTANCE = 3
#: Fingerprints of one anchor that are compared directly.
CROWD = 1 << 13
#: Rows that one task compares, about.
BUCKET_ROWS = 1 << 17

_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _word_runs(text: bytes, size: int) -> Iterator[list[bytes]]:
    """The words of a text in runs of about ``size`` bytes; each repeats the last two words of the run before."""
    start, words = 0, []
    while start < len(text):
        blank = _BLANK.search(text, start + size)
        end = blank.start() if blank else len(text)
        words = words[1 - SHINGLE :] + text[start:end].lower().split()
        yield words
        start = end


def fingerprint(text: bytes, size: int = BLOCK_BYTES) -> int:
    """64-bit SimHash of a UTF-8 text's three-word shingles, repeats included.

    ``A-Z`` count as lower case. A bit is set if over half of the shingles' hashes
    have it. A text of one or two words is one shingle; without words it is 0.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for words in _word_runs(text, size):
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-SHINGLE].tolist()] if len(words) >= SHINGLE else []
        spans = zip(starts, (ends[SHINGLE - 1 :] - 1).tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, len(starts))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (t.as_py() or b"" for t in batch.column("text").cast(pa.large_binary()))
        found = np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])


@cache
def _steps_to_anchors(check_bits: int, reach: int) -> list[np.ndarray]:
    """For each syndrome of a Hamming code, the bits to flip to get to every code word within ``reach``."""
    steps: list[list[int]] = [[] for _ in range(1 << check_bits)]
    for weight in range(reach + 1):
        for places in combinations(range(1, 1 << check_bits), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p
            steps[syndrome].append(sum(1 << (p - 1) for p in places))
    return [np.array(s, np.uint64) for s in steps]


def anchors(values: np.ndarray, check_bits: int, near: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index, anchor and nearness (within ``near`` bits) for every anchor within ``reach`` bits of each value.

    Values have ``2**check_bits - 1`` bits.
    """
    syndrome = np.zeros(len(values), np.int64)
    for j in range(check_bits):
        mask = sum(1 << (p - 1) for p in range(1, 1 << check_bits) if p >> j & 1)
        syndrome |= (np.bitwise_count(values & np.uint64(mask)).astype(np.int64) & 1) << j
    found = []
    for s, steps in enumerate(_steps_to_anchors(check_bits, reach)):
        at = np.flatnonzero(syndrome == s)
        found.append((np.repeat(at, len(steps)), (values[at, None] ^ steps).ravel(), np.tile(np.bitwise_count(steps) <= near, len(at))))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _placed(finer: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Copy fingerprints to their anchors in both halves, or to those of the finer code."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 1024):
                prints = whole.column("fingerprint")[i : i + 1024].to_numpy().view(np.uint64)
                if finer:
                    parts = [anchors(prints & np.uint64((1 << 63) - 1), 6, 2, DISTANCE)]
                else:
                    halves = [(prints >> np.uint64(32 * k)) & np.uint64((1 << 31) - 1) for k in (0, 1)]
                    parts = [anchors(half, 5, 1, 2) for half in halves]
                for k, (at, anchor, near) in enumerate(parts):
                    columns = [(anchor | np.uint64(k << 32)).view(np.int64), prints[at].view(np.int64), near]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "fingerprint", "near"])

    return place


def _links(table: pa.Table) -> pa.Table:
    """Connect the fingerprints that meet at an anchor and are close; one link for each that joins another."""
    anchor, prints, near = (table.column(c).to_numpy() for c in ("anchor", "fingerprint", "near"))
    order = np.argsort(anchor, kind="stable")
    anchor, near = anchor[order], near[order]
    names, number = np.unique(prints[order], return_inverse=True)
    bits = names.view(np.uint64)
    host = np.flatnonzero(near)
    first, last = np.searchsorted(anchor, anchor[host]), np.searchsorted(anchor, anchor[host], "right")
    group = np.arange(len(names))
    for i, j in blocks(np.concatenate([[0], np.cumsum(last - first)])):
        size = last[i:j] - first[i:j]
        a = number[np.repeat(host[i:j], size)]
        b = number[np.arange(size.sum()) + np.repeat(first[i:j] - np.cumsum(size) + size, size)]
        close = np.bitwise_count(bits[a] ^ bits[b]) <= DISTANCE
        merge_labels(group, a[close], b[close])
    joined = np.flatnonzero(group != np.arange(len(names)))
    return pa.table([names[joined], names[group[joined]]], ["a", "b"])


def fingerprint_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values that differ in at most three bits."""
    columns = "anchor long, fingerprint long, near boolean"
    placed = prints.select("fingerprint").mapInArrow(_placed(finer=False), columns)
    crowded = placed.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor").checkpoint()
    if not crowded.isEmpty():
        again = placed.join(crowded, "anchor").select("fingerprint").distinct()
        placed = placed.join(crowded, "anchor", "left_anti").union(again.mapInArrow(_placed(finer=True), columns))
    buckets = 32 * prints.count() // BUCKET_ROWS + 1
    return placed.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets))).applyInArrow(_links, "a long, b long")


def simhash_components(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document, the fingerprint as a signed number.

    The component id is the smallest ``doc_id`` that links reach. Null texts and
    texts without words have fingerprint 0 and are linked like all others; rows
    without a ``doc_id`` belong to components too, but never name one.
    """
    named = documents.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {dict(documents.dtypes)['doc_id']}, fingerprint long").checkpoint()
    prints = named.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    joined = connected_components(fingerprint_links(prints, crowd))
    rooted = prints.join(joined, F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = with_values(rooted, least, "root").select("fingerprint", "component_id")
    return with_values(named, of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash and near-duplicate component of every document: ``doc_id, fingerprint, component_id``."""
    found = simhash_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

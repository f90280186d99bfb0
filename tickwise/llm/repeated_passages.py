"""Find every passage of 400 bytes that the corpus holds more than once.

A suffix array of all bytes would be far larger than the corpus, so suffixes are
sorted only at anchors: in every 400-byte window the place whose next 64 bytes
hash lowest. Equal windows have their anchor at the same place, so it is enough
to compare the surroundings of anchors with equal bytes. Surroundings that are
equal as a whole need no sorting; the others are put in order with deep-shallow
suffix sorting, ahead of the anchor and behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.suffix_sort import longest_repeats
from tickwise.llm.text_arrays import blocks, mix, prefix_sums, span_hashes, utf8

LENGTH, GRAM = 400, 64
#: Text whose anchors meet in one task, about.
BUCKET_BYTES = 32 << 20
_PLACE_BITS = 24

_ANCHOR = np.dtype([("gram", "<u8"), ("around", "<u8"), ("key", "<i8"), ("at", "<i8"), ("behind", "<u2"), ("ahead", "<u2")])
_ASK = np.dtype([("gram", "<u8"), ("at", "<i8")])
_SPAN = np.dtype([("start", "<i8"), ("end", "<i8")])
_PLACE = np.dtype([("gram", "<u8"), ("key", "<i8"), ("at", "<i8"), ("behind", "<u2"), ("ahead", "<u2")])


def _lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima within blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Anchors of all windows that lie within one text; ``key`` is the number of the text."""
    found, sums = [np.zeros(0, _ANCHOR)], prefix_sums(data)
    segment, last = (1 << _PLACE_BITS) - LENGTH, -1
    for base in range(0, max(0, len(data) - LENGTH + 1), segment):
        end = min(len(data), base + segment + LENGTH - 1)
        places = np.arange(base, end - GRAM + 1)
        grams = span_hashes(sums, places, places + GRAM)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        lowest = _lowest_in_windows((grams & ~low) | (places - base).astype(np.uint64), LENGTH - GRAM + 1)
        starts = np.arange(base, base + len(lowest))
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + LENGTH <= offsets[text + 1]
        at, first = np.unique((lowest[inside] & low).astype(np.int64) + base, return_index=True)
        at, first = at[at > last], first[at > last]  # windows on both sides of a segment's end can share an anchor
        last = at.max(initial=last)
        text = text[inside][first]
        anchors = np.zeros(len(at), _ANCHOR)
        behind, ahead = np.minimum(at - offsets[text], LENGTH - GRAM), np.minimum(offsets[text + 1] - at, LENGTH)
        anchors["gram"], anchors["key"], anchors["at"] = grams[at - base], text, at - offsets[text]
        anchors["around"] = mix(span_hashes(sums, at - behind, at + ahead) + behind.astype(np.uint64))
        anchors["behind"], anchors["ahead"] = behind, ahead
        found.append(anchors)
    return np.concatenate(found)


def _cut(rows: np.ndarray, by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows that share a value of ``by``, for each value."""
    order = np.argsort(by, kind="stable")
    by = by[order]
    edges = np.flatnonzero(np.concatenate([[True], by[1:] != by[:-1], [True]])) if len(by) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(by[a]), rows[order[a:b]]


def _anchor_rows(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, (_, offsets), found = batch.column("key").to_numpy(), utf8(batch.column("text")), []
            for i, j in blocks(offsets):
                anchors = find_anchors(*utf8(batch.column("text").slice(i, j - i)))
                anchors["key"] = keys[i + anchors["key"]]
                found.append(anchors)
            anchors = np.concatenate([np.zeros(0, _ANCHOR), *found])
            packed = [(b, x.tobytes()) for b, x in _cut(anchors, (mix(anchors["gram"]) % np.uint64(buckets)).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in packed], pa.int64()), pa.array([p[1] for p in packed], pa.binary())], ["bucket", "anchors"])

    return rows


def _equal_surroundings(table: pa.Table) -> pa.Table:
    """Spans of anchors whose whole surroundings occur again, and places whose surroundings must be compared."""
    a = np.concatenate([np.frombuffer(x, _ANCHOR) for x in table.column("anchors").to_pylist()])
    a = a[np.lexsort((a["at"], a["key"], a["around"], a["gram"]))]
    new_gram = np.concatenate([[True], a["gram"][1:] != a["gram"][:-1]])
    new = new_gram | np.concatenate([[True], a["around"][1:] != a["around"][:-1]])
    copies = np.diff(np.append(np.flatnonzero(new), len(a)))
    repeated = np.repeat(copies > 1, copies) & (a["behind"].astype(int) + a["ahead"] >= LENGTH)
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_gram))
    several = np.repeat(kinds > 1, np.diff(np.append(np.flatnonzero(new_gram), len(a))))
    spans, asks = np.zeros(int(repeated.sum()), _SPAN), np.zeros(int((several & new).sum()), _ASK)
    spans["start"], spans["end"] = (a["at"] - a["behind"])[repeated], (a["at"] + a["ahead"])[repeated]
    asks["gram"], asks["at"] = a["gram"][several & new], a["at"][several & new]
    rows = [(k, x.tobytes(), None) for k, x in _cut(spans, a["key"][repeated])] + [(k, None, x.tobytes()) for k, x in _cut(asks, a["key"][several & new])]
    return pa.table([pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[c] for r in rows], pa.binary()) for c in (1, 2))], ["key", "spans", "asks"])


def _surroundings(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the bytes around the asked places out of their texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[int, tuple[list, list]] = {}
            data, offsets = utf8(batch.column("text"))
            for i, (key, asks) in enumerate(zip(batch.column("key").to_pylist(), batch.column("asks").to_pylist(), strict=True)):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                asked = np.concatenate([np.frombuffer(x, _ASK) for x in asks])
                for gram, at, b in zip(asked["gram"].tolist(), asked["at"].tolist(), (mix(asked["gram"]) % np.uint64(buckets)).tolist(), strict=True):
                    behind, ahead = min(at, LENGTH - GRAM), min(len(text) - at, LENGTH)
                    places, around = parts.setdefault(b, ([], []))
                    places.append((gram, key, at, behind, ahead))
                    around.append(text[at - behind : at + ahead])
            columns = [pa.array(list(parts), pa.int64()), pa.array([np.array(p, _PLACE).tobytes() for p, _ in parts.values()], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([b"".join(x) for _, x in parts.values()], pa.binary())], ["bucket", "places", "bytes"])

    return rows


def _sorted_repeats(table: pa.Table) -> pa.Table:
    """Spans around anchors that share at least ``LENGTH`` bytes with another place."""
    places = [np.frombuffer(x, _PLACE) for x in table.column("places").to_pylist()]
    texts = []
    for own, data in zip(places, table.column("bytes").to_pylist(), strict=True):
        edges = np.concatenate([[0], np.cumsum(own["behind"].astype(np.int64) + own["ahead"])]).tolist()
        texts += [data[x:y] for x, y in zip(edges[:-1], edges[1:], strict=True)]
    places = np.concatenate(places)
    found, keys = [], []
    for _, group in _cut(np.arange(len(places)), places["gram"]):
        if len(group) < 2:
            continue
        middle = places["behind"][group].tolist()
        ahead = [texts[i][m:] for i, m in zip(group, middle, strict=True)]
        behind = [texts[i][:m][::-1] for i, m in zip(group, middle, strict=True)]
        forward = longest_repeats(ahead, behind, LENGTH)
        if max(forward) < 0:
            continue
        for i, f, b in zip(group, forward, longest_repeats(behind, ahead, LENGTH), strict=True):
            if f >= 0:
                found.append((places["at"][i] - b, places["at"][i] + f))
                keys.append(places["key"][i])
    rows = list(_cut(np.array(found, _SPAN), np.array(keys, np.int64)))
    return pa.table([pa.array([k for k, _ in rows], pa.int64()), pa.array([x.tobytes() for _, x in rows], pa.binary())], ["key", "spans"])


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    removed, runs, kept = [], [], []
    for i, found in enumerate(spans.to_pylist()):
        text = data[offsets[i] : offsets[i + 1]]
        inside = np.zeros(len(text) + 1, np.int64)
        for x in found or ():
            x = np.frombuffer(x, _SPAN)
            np.add.at(inside, x["start"], 1)
            np.add.at(inside, x["end"], -1)
        gone = np.cumsum(inside[:-1]) > 0
        removed.append(int(gone.sum()))
        runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
        kept.append(text[~gone].tobytes())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``n_removed`` bytes, ``n_spans`` and the bytes ``kept``, for every document.

    Removes each byte inside a 400-byte string that also starts elsewhere, in
    the same or another document, so no copy stays. Null texts count as empty;
    texts under 400 bytes are kept whole. Rows that are equal count as copies
    of each other. What is kept may begin or end inside a character.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-total // BUCKET_BYTES) or 1
    anchors = texts.select("key", "text").mapInArrow(_anchor_rows(buckets), "bucket long, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(_equal_surroundings, "key long, spans binary, asks binary").checkpoint()
    asks = shared.where("asks is not null").groupBy("key").agg(F.collect_list("asks").alias("asks"))
    around = texts.join(asks, "key").mapInArrow(_surroundings(buckets), "bucket long, places binary, bytes binary")
    repeats = around.groupBy("bucket").applyInArrow(_sorted_repeats, "key long, spans binary")
    spans = shared.where("spans is not null").select("key", "spans").union(repeats).groupBy("key").agg(F.collect_list("spans").alias("spans"))
    cut = F.arrow_udf(_without_spans, "n_removed long, n_spans long, kept binary")(F.col("text"), F.col("spans"))
    return texts.join(spans, "key", "left").select("doc_id", "text", cut.alias("cut")).select("doc_id", "text", "cut.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps without repeated passages: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return cut.select("doc_id", size, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

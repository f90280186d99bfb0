"""Exact Jaccard join of documents on word shingles, skipping work through relations between sets.

Texts with equal shingle sets count as one set. The join then runs in steps
that each hand on less:

1. Every shingle learns how many different sets hold it. A set can only have a
   partner if at least three quarters of its shingles occur elsewhere.
2. The rarest shingles of the sets left go into index lists, sorted by set size.
   From an entry's position in its set follows the largest partner it can have,
   so the rest of the list is skipped. Sets that may match form families.
3. Within a family, one set's overlaps with all others are counted from the
   lists once; a similar set's overlaps follow from the few shingles in which
   the two differ. Sets already linked are left out of later counts.

Work arrays travel as packed binary columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.text_arrays import LOWER, NOT_BLANK, blocks, mix, prefix_sums, span_hashes, utf8, word_spans

SHINGLE = 5
#: Entries that one task sorts at once, about.
BUCKET_ENTRIES = 1 << 20
#: Sets of one family that a task compares; larger families are split.
FAMILY_SETS = 4096

_SET = np.dtype([("set", "<i8"), ("n", "<u4")])
_SHARED = np.dtype([("set", "<i8"), ("n", "<u4"), ("count", "<u4")])
_ENTRY = np.dtype([("token", "<u8"), ("set", "<i8"), ("n", "<u4"), ("rest", "<u4")])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of the five-word shingles of each whole text.

    A text of fewer words has the whole sequence as its only shingle; a null
    text or one without words has none.
    """
    _, offsets = utf8(texts)
    for i, j in blocks(offsets):
        data, edges = utf8(texts.slice(i, j - i))
        data = LOWER[data]
        starts, ends, first = word_spans(data, edges, NOT_BLANK)
        words = span_hashes(prefix_sums(data), starts, ends)
        hashed = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            hashed = mix(hashed * np.uint64(5) + words[k : k + len(hashed)])
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE:
                yield np.unique(hashed[a : b - SHINGLE + 1])
            else:
                whole = np.full(min(1, b - a), b - a, np.uint64)
                for k in range(a, b):
                    whole = mix(whole * np.uint64(7) + words[k : k + 1])
                yield whole


def _name(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal names."""
    return int(np.append(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def _named_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _name(s)) for s in shingle_sets(batch.column("text"))]
        columns = [pa.array([s[k] for s in sets], pa.int64()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "set"])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and the edges (n + 1) of their runs."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.append(first, len(keys))


def _index_shingles(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the shingles of all sets out to 2**bits buckets; a bucket keeps the next 32 bits of each."""

    def pack(sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(sets)
        about = np.array([(_name(s), len(s)) for s in sets], _SET)
        owner = np.repeat(np.arange(len(sets)), about["n"])
        bucket = (tokens >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        low, owner = ((tokens[order] >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32), owner[order]
        found, edges = _runs(bucket[order])
        rows = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own, at = np.unique(owner[a:b], return_inverse=True)
            rows.append((about[own].tobytes(), at.astype(np.uint16).tobytes(), low[a:b].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))], ["bucket", "sets", "owners", "tokens"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for s in shingle_sets(batch.column("text")):
                if len(s):
                    key = (len(s), s[0], s[-1], s[len(s) // 2])
                    if key in held and np.array_equal(held[key], s):
                        continue  # a copy adds nothing
                    held[key if key not in held else (key, size)] = s
                    size += len(s)
                if size >= BUCKET_ENTRIES or len(held) >= 1 << 15:
                    yield pack(list(held.values()))
                    held, size = {}, 0
        if held:
            yield pack(list(held.values()))

    return index


def _shared_shingles(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Keep a bucket's shingles that several sets hold, and send each back to its sets with that number."""

    def share(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        sets = [np.frombuffer(x, _SET) for x in table.column("sets").to_pylist()]
        shift = np.cumsum([0, *map(len, sets)])
        owner = np.concatenate([np.frombuffer(x, np.uint16) + a for x, a in zip(table.column("owners").to_pylist(), shift, strict=False)])
        sets = np.concatenate(sets)
        _, first, number = np.unique(sets["set"], return_index=True, return_inverse=True)
        sets = sets[first]
        tokens = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("tokens").to_pylist()])
        keys = np.unique(tokens.astype(np.uint64) << np.uint64(32) | number[owner].astype(np.uint64))
        tokens, owner = (keys >> np.uint64(32)).astype(np.uint32), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        _, edges = _runs(tokens)
        holders = np.repeat(np.diff(edges), np.diff(edges))
        tokens, owner, holders = (x[holders > 1] for x in (tokens, owner, holders))
        group = sets["set"] % groups
        order = np.lexsort((owner, group[owner]))
        tokens, owner, holders = tokens[order], owner[order], np.minimum(holders[order], 255).astype(np.uint8)
        found, edges = _runs(group[owner])
        rows = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own, runs = _runs(owner[a:b])
            about = np.zeros(len(own), _SHARED)
            about["set"], about["n"], about["count"] = sets["set"][own], sets["n"][own], np.diff(runs)
            rows.append((about.tobytes(), tokens[a:b].tobytes(), holders[a:b].tobytes()))
        packed = [pa.array([r[k] for r in rows], pa.binary()) for k in range(3)]
        return pa.table([pa.array(found, pa.int64()), pa.array(np.full(len(found), bucket), pa.int64()), *packed], ["part", "bucket", "sets", "tokens", "holders"])

    return share


def _promising_sets(table: pa.Table) -> pa.Table:
    """Sets with at least three quarters of their shingles in other sets, rarest shingles first."""
    sets = [np.frombuffer(x, _SHARED) for x in table.column("sets").to_pylist()]
    low = [np.frombuffer(x, np.uint32).astype(np.uint64) for x in table.column("tokens").to_pylist()]
    tokens = np.concatenate([x | np.uint64(b << 32) for x, b in zip(low, table.column("bucket").to_pylist(), strict=True)])
    holders = np.concatenate([np.frombuffer(x, np.uint8) for x in table.column("holders").to_pylist()])
    sets = np.concatenate(sets)
    names, first, number = np.unique(sets["set"], return_index=True, return_inverse=True)
    size = sets["n"][first].astype(np.int64)
    owner = np.repeat(number, sets["count"])
    kept = 4 * np.bincount(owner, minlength=len(names)) >= 3 * size
    tokens, holders, owner = (x[kept[owner]] for x in (tokens, holders, owner))
    order = np.lexsort((tokens, holders, owner))
    tokens, owner = tokens[order], owner[order]
    own, edges = _runs(owner)
    packed = pa.array([tokens[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
    return pa.table([pa.array(names[own], pa.int64()), pa.array(size[own], pa.int64()), packed], ["set", "n", "tokens"])


def _index_entries(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index entries of the shingles among which two similar sets must share one."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, n, tokens in zip(*(batch.column(c).to_pylist() for c in ("set", "n", "tokens")), strict=True):
                tokens = np.frombuffer(tokens, np.uint64)
                rest = np.arange(len(tokens), 0, -1)  # shingles from this one on; those that only this set holds come first
                tokens, rest = tokens[4 * rest >= 3 * n], rest[4 * rest >= 3 * n]
                entry = np.zeros(len(tokens), _ENTRY)
                entry["token"], entry["set"], entry["n"], entry["rest"] = tokens, name, n, rest
                rows.append(entry)
            entries = np.concatenate([np.zeros(0, _ENTRY), *rows])
            part = (mix(entries["token"]) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            found, edges = _runs(part[order])
            packed = [entries[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["part", "entries"])

    return index


def _possible_links(table: pa.Table) -> pa.Table:
    """Connect sets that meet in a list and whose sizes and positions allow a match."""
    e = np.concatenate([np.frombuffer(x, _ENTRY) for x in table.column("entries").to_pylist()])
    e = e[np.lexsort((e["n"], e["token"]))]
    names, number = np.unique(e["set"], return_inverse=True)
    _, edges = _runs(e["token"])
    place = np.repeat(np.arange(len(edges) - 1), np.diff(edges)).astype(np.int64) << 32
    n, rest = e["n"].astype(np.int64), e["rest"].astype(np.int64)
    # A partner at least as large as this set shares at most ``rest`` shingles, and needs 3/7 of both sizes.
    largest = np.minimum(7 * rest // 3 - n, 4 * n // 3)
    last = np.searchsorted(place + n, place + np.maximum(largest, 0), "right")
    at = np.arange(len(e))
    reach = np.zeros(len(e) + 1, np.int64)
    some = last > at + 1
    np.add.at(reach, at[some], 1)
    np.add.at(reach, last[some] - 1, -1)
    joined = np.flatnonzero(np.cumsum(reach)[:-1])  # joined to the next entry
    left, right = number[joined], number[joined + 1]
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(len(names)))
    return pa.table([pa.array(names[linked]), pa.array(names[label[linked]])], ["a", "b"])


def link_sets(names: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect everything that similarity connects.

    ``sets`` hold shingles that more than one set has; ``sizes`` count all.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens, number = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(number, np.cumsum([len(s) for s in sets])[:-1])
    left = np.arange(len(sets))  # sets without a link so far; only they are indexed

    def build() -> tuple[np.ndarray, np.ndarray]:
        place = np.full(len(sets), -1)
        place[left] = np.arange(len(left))
        held = place[owner] >= 0
        order = np.argsort(number[held], kind="stable")
        return place[owner[held]][order], np.searchsorted(number[held][order], np.arange(len(tokens) + 1))

    def overlaps(some: np.ndarray) -> np.ndarray:
        size = edges[some + 1] - edges[some]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(edges[some], size)
        return np.bincount(lists[at], minlength=len(left))

    links: list[tuple[int, int]] = []
    lists, edges = build()
    open_sets = np.ones(len(left), bool)
    todo: list[int] = []
    known, counts = None, None
    while open_sets.any():
        if 2 * np.count_nonzero(open_sets) < len(left):
            left, known = left[open_sets], None
            open_sets = np.ones(len(left), bool)
            lists, edges = build()
        if todo:
            x = todo.pop()
        else:
            k = int(np.argmax(open_sets))
            open_sets[k], x = False, int(left[k])
        if known is not None:
            gone, new = np.setdiff1d(own[known], own[x], True), np.setdiff1d(own[x], own[known], True)
        if known is None or len(gone) + len(new) > len(own[x]) // 2:
            counts = overlaps(own[x])
        else:
            counts = counts - overlaps(gone) + overlaps(new)
        known = x
        found = np.flatnonzero(open_sets & (7 * counts >= 3 * (sizes[x] + sizes[left])))
        open_sets[found] = False
        links += [(int(names[left[k]]), int(names[x])) for k in found]
        todo += [int(left[k]) for k in found]
    return links


def _family_links(table: pa.Table) -> pa.Table:
    names, first = np.unique(table.column("set").to_numpy(), return_index=True)
    sizes = table.column("n").to_numpy()[first]
    tokens = table.column("tokens")
    links = link_sets(names, sizes, [np.frombuffer(tokens[int(i)].as_py(), np.uint64) for i in first])
    return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _similar_sets(promising: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar sets.

    A family too large for one task is split into blocks that all hold its root
    set. Whatever did not connect to the root is then compared with every block.
    """
    size = families.groupBy("root").agg(F.ceil(F.count("*") / FAMILY_SETS).cast("int").alias("blocks"))
    members = promising.join(families.join(size, "root"), F.col("set") == F.col("node")).drop("node")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.withColumn("block", F.explode(F.when(F.col("set") == F.col("root"), every).otherwise(F.array(block))))
    links = placed.groupBy("root", "block").applyInArrow(_family_links, "a long, b long").checkpoint()
    if size.where("blocks > 1").isEmpty():
        return links
    large = members.where("blocks > 1")
    joined = connected_components(links).withColumnRenamed("root", "joined")
    rooted = joined.select(F.col("node").alias("root"), F.col("joined").alias("root_joined"))
    apart = large.join(joined, F.col("set") == F.col("node"), "left").join(rooted, "root", "left")
    apart = apart.where(~F.coalesce(F.col("joined") == F.col("root_joined"), F.lit(False))).drop("joined", "root_joined", "node").checkpoint()
    parts = apart.groupBy("root").agg(F.ceil(F.count("*") / FAMILY_SETS).cast("int").alias("parts"))
    visits = apart.join(parts, "root").select("root", "set", "n", "tokens", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int").alias("part"), F.explode(every).alias("block"))
    hosts = large.join(parts, "root").select("root", "set", "n", "tokens", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block.alias("block"))
    return links.union(visits.union(hosts).groupBy("root", "part", "block").applyInArrow(_family_links, "a long, b long"))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of all documents linked by Jaccard similarity of at least 0.75.

    The component id is the smallest ``doc_id`` that links reach. Documents
    without words are linked with nothing. Equal texts are linked, so every
    group of copies is one component.
    """
    named = documents.select("doc_id", "text").mapInArrow(_named_sets, f"doc_id {dict(documents.dtypes)['doc_id']}, n long, set long").checkpoint()
    rows, entries = named.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = max(8, (entries // BUCKET_ENTRIES).bit_length())
    groups = -(-rows // 8192) or 1
    shared = (
        documents.select("text")
        .mapInArrow(_index_shingles(bits), "bucket long, sets binary, owners binary, tokens binary")
        .groupBy("bucket")
        .applyInArrow(_shared_shingles(groups), "part long, bucket long, sets binary, tokens binary, holders binary")
    )
    promising = shared.groupBy("part").applyInArrow(_promising_sets, "set long, n long, tokens binary").checkpoint()
    possible = promising.mapInArrow(_index_entries(groups), "part long, entries binary").groupBy("part").applyInArrow(_possible_links, "a long, b long")
    similar = connected_components(_similar_sets(promising, connected_components(possible)))
    classes = named.join(similar, F.col("set") == F.col("node"), "left")
    classes = classes.select("doc_id", "n", F.coalesce("root", "set").alias("class"))
    smallest = classes.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    linked = classes.join(smallest, "class", "left")
    return linked.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document: ``doc_id, n_shingles, component_id``."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))

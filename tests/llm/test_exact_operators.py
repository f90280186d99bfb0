"""Each operator against a plain version on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwise.llm import near_duplicates, repeated_passages
from tickwise.llm.decontamination import with_benchmark_hits
from tickwise.llm.mixing import mix_sources, source_targets
from tickwise.llm.repeated_passages import remove_repeated_passages
from tickwise.llm.sharding import shuffle_into_shards, write_shards
from tickwise.llm.suffix_sort import suffix_order
from tickwise.llm.tokens import count_tokens, token_count
from tickwise.llm.vector_search import nearest_by_inner_product

LOWER = {c: c + 32 for c in range(65, 91)}
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def test_spliced_token_counts_equal_whole_encodings(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)

    def whole(text):
        return len(tokenizer.encode(text or "", add_special_tokens=False))

    assert all(r.n == whole(r.text) for r in docs.select("text", token_count(F.col("text"), path).alias("n")).collect())
    rng = random.Random(1)
    parts = ["<|endoftext|>", "éa", "日本語" * 60, "a" * 700, " " * 500, "it's 12345", "plain words here "]
    for _ in range(60):
        text = "".join(rng.choice(parts) * rng.randint(1, 4) for _ in range(12))
        assert count_tokens(tokenizer, text, rng.choice([100, 300, 1000]), 80) == whole(text)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.integers(-50, 50, (700, 6))
    v[100:300] = v[7]  # copies tie
    rows = [(int(i), [int(x) for x in v[i]]) for i in range(len(v))]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_by_inner_product(table, F.col("vec_id") % 50 == 0).collect()}
    for q in range(0, 700, 50):
        scores = v @ v[q]
        best = sorted((-int(scores[i]), i) for i in range(700) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert nearest_by_inner_product(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest_by_inner_product(table.where("vec_id < 3"), F.col("vec_id") % 50 == 0).count() == 2


@pytest.mark.parametrize("limit", [1 << 20, 300])
def test_benchmark_hits_equal_brute_force(spark, docs, no_docs, rows, limit):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    items = [("a", rows[2][1]), ("b", " ".join(rows[130][1].split()[20:50]).upper()), ("b", "über straße"), ("c", "the"), ("d", None), (None, "and"), ("e", "!")]
    items += [("f", rows[70][1]), ("g", rows[130][1])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    patterns = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(13, len(w)) + 1 if w and item else 0):
            patterns[tuple(w[i : i + 13])].add(item)
    found = with_benchmark_hits(docs.withColumns({"_found": F.lit(1), "_more": F.lit(2)}), benchmark, limit)
    assert set(found.columns) == {*docs.columns, "_found", "_more", "n_words", "n_hit", "contaminated"}
    for r in found.collect():
        w, hit, ids = words(r.text), set(), set()
        for n in {len(p) for p in patterns}:
            for i in range(len(w) - n + 1):
                if own := patterns.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    ids |= own
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    assert with_benchmark_hits(no_docs, benchmark).count() == 0
    assert with_benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize("family", [4096, 3])
def test_near_duplicate_components_equal_brute_force(docs, no_docs, rows, monkeypatch, family):
    monkeypatch.setattr(near_duplicates, "FAMILY_SETS", family)
    sets = {}
    for i, text, *_ in rows:
        w = BLANKS.findall((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_components(no_docs).count() == 0


def test_repeated_passages_equal_brute_force(spark, docs, no_docs, rows, tmp_path):
    starts = Counter()
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for t in texts.values():
        starts.update(t[k : k + 400] for k in range(len(t) - 399))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: tuple(r)[1:] for r in repeated_passages.document_repeats(spark, str(tmp_path)).collect()}
    for r in remove_repeated_passages(docs).collect():
        t = texts[r.doc_id]
        gone = np.zeros(len(t) + 1, int)
        for k in range(len(t) - 399):
            if starts[t[k : k + 400]] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        assert bytes(r.kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (r.n_removed, r.n_spans) == (gone.sum(), np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        assert digests.pop(r.doc_id) == (len(t), r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
    assert not digests
    assert remove_repeated_passages(no_docs).count() == 0


def test_long_texts_have_each_anchor_once(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_PLACE_BITS", 10)  # segments of 624 bytes
    rng = random.Random(5)
    text = " ".join(str(rng.randrange(10**9)) for _ in range(3000))  # repeats nothing

    def spans(texts):
        batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
        anchors = pa.Table.from_batches(repeated_passages._anchor_rows(1)([batch]))
        return [k for k, s in zip(*(repeated_passages._equal_surroundings(anchors).column(c).to_pylist() for c in ("key", "spans")), strict=True) if s]

    assert spans([text]) == []
    assert spans([text, "short", text]) == [0, 2]


def test_suffixes_are_sorted():
    rng = random.Random(3)
    for _ in range(200):
        base = bytes(rng.choice(b"ab") for _ in range(300))
        texts = [base[: rng.choice([300, 200, 130])] + bytes([rng.choice(b"abc")]) * rng.randint(0, 2) for _ in range(rng.randint(1, 12))]
        assert [texts[i] for i in suffix_order(texts)] == sorted(texts)


def test_mix_reaches_its_targets(spark, docs, no_docs, rows):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("d", 50), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(totals).collect()}
    # a and d stop at three times their size; b and c share the rest 2 to 1.
    assert targets == pytest.approx({"a": 30, "d": 150, "b": 1880 * 2 / 3, "c": 1880 / 3, None: 0})
    mixed = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mixed) == [r[0] for r in rows]
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert all(0 <= r.copies <= 3 and r.size == len(BLANKS.findall(r.text or "")) for r in mixed)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(no_docs).count() == 0


def test_mix_prefers_longer_texts_and_needs_no_ids(spark):
    schema = "doc_id long, text string, source string, plan string, _source int"
    lone = [(None, "w " * 10, "a", "kept", 1)] * 52 + [(None, f"v{i} " * 10, "b", "kept", 1) for i in range(20)] + [(3, "u " * 10, None, "kept", 1)] * 30
    mixed = mix_sources(spark.createDataFrame(lone, schema)).collect()
    assert len(mixed) == len(lone) and {(r.plan, r._source) for r in mixed} == {("kept", 1)}
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 30

    texts = [(i, "w " * (20 if i % 2 else 200), "ab"[i % 3 == 0], "", 0) for i in range(3000)]
    mixed = [r for r in mix_sources(spark.createDataFrame(texts, schema)).collect() if r.source == "b"]
    short, long = ([r.copies for r in mixed if r.size == n] for n in (20, 200))
    assert sum(long) / len(long) > 1.2 * sum(short) / len(short) > 0
    assert abs(sum(r.size * r.copies for r in mixed) - mixed[0].target) <= 200


def test_shards_hold_every_record_once(spark, docs, no_docs, rows, tmp_path_factory):
    doubled = docs.union(docs.where("doc_id < 5"))  # repeated records stay repeated
    shuffled = shuffle_into_shards(doubled, shards=7, bucket_bytes=20_000)
    placed = shuffled.collect()
    assert sorted(r.doc_id for r in placed) == sorted([*(r[0] for r in rows), *range(5)])
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.doc_id, r.shard, r.slot) for r in placed} == {(r.doc_id, r.shard, r.slot) for r in shuffle_into_shards(doubled.repartition(3), 7, bucket_bytes=20_000).collect()}
    path = str(tmp_path_factory.mktemp("shards") / "out")
    write_shards(shuffled, path)
    assert spark.read.parquet(path).count() == len(placed)
    assert shuffle_into_shards(no_docs).count() == 0
